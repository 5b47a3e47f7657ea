"""Load laws: reruns change nothing, validation fails before writing, stops are recovered."""

import datetime as dt
import tempfile

import pytest

from kedai.plans import calendar, forecast, revenue
from kedai.plans.sales import SalesModel
from kedai.plans.weather import merge_weather_files, type_weather_files
from kedai.sources.store import TableStore
from kedai.sources.tables import read_table
from tests.oracle import data_dir


def snapshot(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="kedai-test-store-"))


def test_forecast_ingest_rerun_changes_nothing(spark, store):
    folder = data_dir("odd")
    forecast.weather_forecast_ingest(spark, folder, store_root=store.root)
    first = snapshot(store.read("cuaca_historis"))
    forecast.ingest_into_store(store, read_table(spark, folder, "prakiraan_cuaca"))
    assert snapshot(store.read("cuaca_historis")) == first


def test_revenue_reload_rerun_and_untouched_months(spark, store):
    folder = data_dir("odd")
    before = snapshot(read_table(spark, folder, "pendapatan_harian").select(*revenue.COLUMNS))
    revenue.revenue_month_reload(spark, folder, store_root=store.root)
    first = snapshot(store.read(revenue.TABLE).select(*revenue.COLUMNS))
    revenue.reload_months(store, SalesModel.read(spark, folder).current_daily().select(*revenue.COLUMNS))
    assert snapshot(store.read(revenue.TABLE).select(*revenue.COLUMNS)) == first
    # Outlet-months no current export covers keep their rows (October 2025 predates every export).
    october = [r for r in before if r[0] < dt.date(2025, 11, 1)]
    assert october and set(october) <= set(first)


def test_revenue_reload_rejects_null_dates_and_changes_nothing(spark, store):
    folder = data_dir("odd")
    revenue.revenue_store(spark, folder, store.root)
    before = snapshot(store.read(revenue.TABLE))
    bad = spark.createDataFrame([(None, "X", 5)], "tanggal date, kota string, total_pendapatan bigint")
    with pytest.raises(ValueError):
        revenue.reload_months(store, bad)
    assert snapshot(store.read(revenue.TABLE)) == before


def test_calendar_load_rerun_inserts_nothing_and_missing_file_is_skipped(spark, store):
    folder = data_dir("odd")
    table = calendar.calendar_load(spark, folder, store_root=store.root)
    staged = f"{store.root}/_incoming/hari_libur_2026-01-01_2026-12-31.csv"
    assert calendar.load_calendar(store, staged)["inserted"] == 0
    assert snapshot(store.read("hari_libur")) == snapshot(table)
    assert calendar.load_calendar(store, f"{store.root}/_incoming/absent.csv") == {
        "inserted": 0, "present": 0, "rejected": 0}
    tanggal = [r.tanggal for r in table.collect()]
    assert len(tanggal) == len(set(tanggal))


def test_weather_file_load_twice_changes_nothing(spark):
    folder = data_dir("odd")
    typed = type_weather_files(read_table(spark, folder, "cuaca_berkas"))
    once = merge_weather_files(read_table(spark, folder, "cuaca_historis"), typed)
    twice = merge_weather_files(once, typed)
    assert snapshot(once) == snapshot(twice)


def test_store_recovers_an_interrupted_publish(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    store.overwrite("t", df)
    # Stage a new version and log it, as if the run stopped before publishing.
    staged = f"{store.root}/_staging/t/manual"
    spark.createDataFrame([(3, "c")], "k int, v string").write.parquet(staged)
    store._log("t", "manual", "staged", "overwrite", (), staged)
    # The next run opens the store afresh and finishes the publish before reading.
    restarted = TableStore(spark, store.root)
    assert snapshot(restarted.read("t")) == [(3, "c")]
    restarted.append("t", spark.createDataFrame([(3, "c"), (4, "d")], "k int, v string"), key=["k"])
    assert snapshot(restarted.read("t")) == [(3, "c"), (4, "d")]


def test_calendar_build_with_made_up_holidays(spark):
    # A made-up holiday list for the test: 1 January, and leave days on a Friday and a Tuesday.
    holidays = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "Tahun Baru"), (2, dt.date(2024, 1, 5), "Cuti Bersama Satu"),
         (3, dt.date(2024, 1, 16), "Cuti Bersama Dua"), (4, dt.date(2024, 1, 16), "Cuti Bersama Dua (revisi)")],
        "urutan bigint, tanggal date, nama string")
    cal = {r.tanggal: r for r in calendar.build_calendar(spark, holidays, "2024-01-01", "2024-12-31").collect()}
    assert len(cal) == 366
    assert tuple(cal[dt.date(2024, 1, 1)])[1:] == ("Senin", True, False, True, False, "Tahun Baru")
    assert tuple(cal[dt.date(2024, 1, 5)])[1:] == ("Jumat", True, True, True, True, "Cuti Bersama Satu")
    assert tuple(cal[dt.date(2024, 1, 6)])[1:] == ("Sabtu", True, True, False, False, "Akhir Pekan (Sabtu)")
    assert tuple(cal[dt.date(2024, 1, 8)])[1:] == ("Senin", False, False, False, False, "")
    assert cal[dt.date(2024, 1, 16)].keterangan == "Cuti Bersama Dua (revisi)"
    totals = calendar.calendar_totals(spark.createDataFrame(list(cal.values()))).first()
    assert (totals.jumlah_hari, totals.jumlah_weekend, totals.jumlah_libur_nasional, totals.jumlah_cuti_bersama) == (
        366, 156, 3, 2)
    assert totals.jumlah_libur == 156 + 2  # 5 January falls on a Friday, so only two add a day off


def test_daily_refresh_twice_gives_same_tables_and_rows(spark, store):
    from kedai.plans import refresh

    folder = data_dir("odd")
    first, _ = refresh.daily_refresh(spark, folder, store)
    first_rows = snapshot(first)
    tables = {name: snapshot(store.read(name).drop("bulan")) for name in ("cuaca_historis", revenue.TABLE,
                                                                          "hari_libur")}
    again = TableStore(spark, store.root)
    second, counts = refresh.daily_refresh(spark, folder, again)
    assert snapshot(second) == first_rows
    assert counts["hari_libur"]["inserted"] == 0
    for name, rows in tables.items():
        assert snapshot(again.read(name).drop("bulan")) == rows


def test_seed_never_touches_a_foreign_table_and_redoes_its_own(spark, store):
    foreign = spark.createDataFrame([(1,)], "k int")
    foreign.write.parquet(store.path("foreign"))
    store.seed("foreign", spark.createDataFrame([(2,)], "k int"))
    assert snapshot(store.read("foreign")) == [(1,)]
    # An interrupted seed: logged as started, folder partly there, never published.
    store._log("own", "run1", "seeding", "overwrite", (), store.path("own"))
    spark.createDataFrame([(9,)], "k int").write.parquet(store.path("own"))
    restarted = TableStore(spark, store.root)
    restarted.seed("own", spark.createDataFrame([(3,)], "k int"))
    assert snapshot(restarted.read("own")) == [(3,)]


def partition_files(path):
    import os

    out = {}
    for part in sorted(os.listdir(path)):
        if part.startswith("bulan="):
            folder = os.path.join(path, part)
            out[part] = sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder)
                               if f.endswith(".parquet"))
    return out


def test_month_reload_keeps_untouched_partition_files(spark, store):
    folder = data_dir("odd")
    revenue.revenue_store(spark, folder, store.root)
    before = partition_files(store.path(revenue.TABLE))
    new = spark.createDataFrame([(dt.date(2025, 12, 3), "Kedai_Induk_Alun_Alun", 1)],
                                "tanggal date, kota string, total_pendapatan bigint")
    revenue.reload_months(store, new)
    after = partition_files(store.path(revenue.TABLE))
    assert after["bulan=2025-12-01"] != before["bulan=2025-12-01"]
    for part, files in before.items():
        if part != "bulan=2025-12-01":
            assert after[part] == files, part


def test_empty_revenue_batch_is_a_no_op_and_calendar_table_is_created(spark, store):
    folder = data_dir("odd")
    revenue.revenue_store(spark, folder, store.root)
    before = snapshot(store.read(revenue.TABLE))
    empty = spark.createDataFrame([], "tanggal date, kota string, total_pendapatan bigint")
    assert revenue.reload_months(store, empty) == {"inserted": 0, "removed": 0}
    assert snapshot(store.read(revenue.TABLE)) == before
    fresh = TableStore(spark, store.root + "-calendar")
    staged = f"{fresh.root}/_incoming/cal.csv"
    calendar.calendar_build(spark, folder, "2026-01-01", "2026-01-31", stage_path=staged)
    assert calendar.load_calendar(fresh, staged)["inserted"] == 31
    ids = sorted(r.id for r in fresh.read("hari_libur").collect())
    assert ids == list(range(1, 32))


def test_loads_with_nothing_to_load_change_nothing(spark, store):
    from kedai.plans import weather as weather_plans

    folder = data_dir("odd")
    weather_plans.hourly_store(spark, folder, store.root)
    before = snapshot(store.read("cuaca_historis"))
    no_payloads = read_table(spark, folder, "prakiraan_cuaca").limit(0)
    assert forecast.ingest_into_store(store, no_payloads)["inserted"] == 0
    no_files = read_table(spark, folder, "cuaca_berkas").limit(0)
    assert weather_plans.load_weather_files(store, no_files) == {"loaded": 0, "quarantined": 0}
    assert snapshot(store.read("cuaca_historis")) == before
