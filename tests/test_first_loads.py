"""Loads on ordinary days that stored tables do not show: new months, emptied months, unreadable times, empty tables.

All rows are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from kedai.functions.parsing import clean_amount, parse_order_time
from kedai.functions.weather import rounded_sum
from kedai.plans import forecast, revenue, weather
from kedai.schemas import HOURLY_COLUMNS
from kedai.sources.store import TableStore
from tests.oracle import data_dir

DAYS = "tanggal date, kota string, total_pendapatan bigint"
HOURS = ("waktu timestamp_ntz, kota string, suhu double, suhu_terasa double, kelembapan double, kondisi string, "
         "deskripsi string, kecepatan_angin double, curah_hujan double, cloudiness double")
PAYLOADS = ("payload_id bigint, kota string, latitude double, longitude double, diambil_pada timestamp_ntz, hourly struct<"
            "time array<string>, temperature_2m array<double>, apparent_temperature array<double>, "
            "relative_humidity_2m array<double>, weather_code array<int>, wind_speed_10m array<double>, "
            "precipitation array<double>, cloud_cover array<double>>")


def hour(at, site="A", value=1.0):
    return (at, site, value, value, value, "Clear", "Cerah", value, 0.0, value)


def payload(times, fetched=dt.datetime(2026, 3, 20, 6), site="A"):
    n = len(times)
    return (1, site, 0.0, 0.0, fetched, (times, [5.0] * n, [5.0] * n, [5.0] * n, [0] * n, [5.0] * n, [0.0] * n, [5.0] * n))


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="kedai-test-store-"))


def seeded(spark, store, rows):
    frame = spark.createDataFrame(rows, HOURS).select(*HOURLY_COLUMNS)
    store.seed("cuaca_historis", weather.with_month(frame), partition_by=["bulan"])


@pytest.mark.parametrize("old", [[], [(dt.date(2026, 1, 5), "A", 7)], [(dt.date(2026, 3, 5), "A", 7), (dt.date(2026, 3, 5), "B", 8)]])
def test_revenue_reaches_a_month_without_rows(spark, store, old):
    store.seed(revenue.TABLE, revenue.with_month(spark.createDataFrame(old, DAYS)), partition_by=["bulan"])
    new = spark.createDataFrame([(dt.date(2026, 3, 1), "A", 5)], DAYS)
    replaced = sum(d.month == 3 and k == "A" for d, k, _ in old)
    assert revenue.reload_months(store, new) == {"inserted": 1, "removed": replaced}
    assert store.read(revenue.TABLE).count() == len(old) + 1 - replaced


def test_forecast_reaches_an_empty_table(spark, store):
    seeded(spark, store, [])
    counts = forecast.ingest_into_store(store, spark.createDataFrame([payload(["2026-03-20T00:00"])], PAYLOADS))
    assert (counts["inserted"], counts["removed"]) == (1, 0)
    assert store.read("cuaca_historis").count() == 1


def test_an_unreadable_time_leaves_stored_undated_rows(spark, store):
    seeded(spark, store, [hour(None, "A"), hour(None, "B"), hour(dt.datetime(2026, 3, 20, 1))])
    forecast.ingest_into_store(store, spark.createDataFrame([payload(["2026-03-20T00:00", "broken"])], PAYLOADS))
    rows = store.read("cuaca_historis").groupBy(F.col("waktu").isNull().alias("undated")).count().collect()
    assert {r["undated"]: r["count"] for r in rows} == {True: 3, False: 1}


def test_a_month_that_a_load_empties_is_empty(spark, store):
    seeded(spark, store, [hour(dt.datetime(2026, 4, 1, 5)), hour(dt.datetime(2026, 5, 1, 5))])
    counts = forecast.ingest_into_store(store, spark.createDataFrame([payload(["2026-03-20T00:00"])], PAYLOADS))
    assert counts["removed"] == 1
    rows = store.read("cuaca_historis").select("waktu").orderBy("waktu").collect()
    assert [r["waktu"].month for r in rows] == [3, 5]
    assert TableStore(spark, store.root).read("cuaca_historis").count() == 2


def test_deduplication_keeps_what_loads_have_stored(spark, store):
    twice = hour(dt.datetime(2026, 3, 1, 5))
    seeded(spark, store, [twice, twice, hour(dt.datetime(2026, 3, 2, 5))])
    assert weather.weather_hourly_dedup(spark, data_dir("odd"), store_root=store.root).count() == 2


def test_a_line_break_after_a_value_makes_it_unreadable(spark):
    row = spark.range(1).select(clean_amount(F.lit("22.000\n")), parse_order_time(F.lit("2026-01-01 10:00:00\n"))).first()
    assert tuple(row) == (0, None)


def test_large_measures_are_kept(spark):
    assert spark.range(1).select(rounded_sum(F.lit(2e12))).first()[0] == 2e12
