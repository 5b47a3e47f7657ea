"""Versions, month close, gap filling and customer reports on small tables made up for the tests."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from kedai.operators.versions import version_history
from kedai.plans import customers, forecast, month_close, outlets, planning
from kedai.plans.weather import hourly_store
from kedai.schemas import FORECAST_HOURLY


def day(n):
    return dt.date(2024, 2, n)


def test_versions_start_when_a_value_changes_and_end_with_the_next(spark):
    at = lambda h: dt.datetime(2024, 2, 1, h)
    loads = [("a", 1.0, None, at(1), 1), ("a", 1.0, None, at(2), 2), ("a", 2.0, None, at(3), 4), ("a", 9.0, None, at(3), 3),
             ("a", 1.0, None, at(4), 5), ("b", math.nan, "x", at(1), 6), ("b", math.nan, "x", at(5), 7), ("b", None, "x", at(6), 8)]
    df = spark.createDataFrame(loads, "k string, v double, t string, at timestamp_ntz, id long")
    got = version_history(df, ["k"], ["v", "t"], "at", "id", "since", "until").collect()
    hours = lambda r: (r.since.hour, r.until and r.until.hour)
    assert sorted((r.k, str(r.v), *map(str, hours(r))) for r in got) == [
        ("a", "1.0", "1", "3"), ("a", "1.0", "4", "None"), ("a", "2.0", "3", "4"), ("b", "None", "6", "None"), ("b", "nan", "1", "6")]


def test_month_close_names_the_first_fault(spark):
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    exports = spark.createDataFrame([
        (1, "A", "r1", jan, dt.date(2024, 1, 31), dt.datetime(2024, 2, 1)),
        (2, "A", "r1", mar, dt.date(2024, 3, 30), dt.datetime(2024, 4, 1)),  # a day short; February is missing
        (3, "A", "r2", feb, dt.date(2024, 2, 29), dt.datetime(2024, 3, 1)),  # its lines count for another month
        (4, "A", "r2", mar, dt.date(2024, 3, 31), dt.datetime(2024, 4, 1))],
        "export_id long, kota string, kasir string, periode_mulai date, periode_akhir date, diekspor_pada timestamp_ntz")
    months = spark.createDataFrame([(1, jan), (2, mar), (3, dt.date(2062, 2, 1)), (4, mar)], "export_id long, bulan date")
    versions = months.join(exports, "export_id").select("kota", "kasir", "bulan", "export_id")
    got = month_close.incomplete_months(exports, months, versions).collect()
    assert sorted(map(tuple, got)) == [("A", "r1", feb, "tidak_ada", None, None), ("A", "r1", mar, "sebagian", 2, mar),
                                       ("A", "r2", feb, "salah_bulan", 3, dt.date(2062, 2, 1))]


def test_gaps_take_the_weather_of_the_nearest_outlet(spark):
    weather = spark.createDataFrame(
        [("far", day(1), 1.0, 1.0), ("b", day(1), 2.0, 2.0), ("a", day(1), 3.0, 3.0), ("me", day(1), None, 5.0),
         ("lost", day(1), 4.0, 4.0), ("lost", day(2), 4.0, 4.0), ("me", day(3), 6.0, 6.0)],
        "kota string, tanggal date, avg_suhu double, total_hujan double").select(
        "*", *(F.lit(None).cast("double").alias(c) for c in ("avg_suhu_terasa", "avg_kelembapan", "avg_angin", "avg_cloudiness")),
        *(F.lit("x").alias(c) for c in ("kondisi_dominan", "deskripsi_dominan")))
    places = spark.createDataFrame(
        [(1, "me", 0.0, 179.9), (2, "a", 0.0, -179.9), (3, "b", 0.0, 179.7), (4, "far", 1.0, 100.0), (5, "lost", 91.0, 0.0),
         (6, "me", 50.0, 50.0), (7, "lost", None, 1.0)], "site_id long, kota string, latitude double, longitude double")
    got = {(r.kota, r.tanggal.day): (r.kota_sumber, r.avg_suhu, round(r.jarak_km, 3))
           for r in outlets.fill_weather_gaps(weather, places).collect()}
    assert got[("me", 1)] == ("a", 3.0, round(6371 * math.radians(0.2), 3))  # equally near as b, across the date line
    assert got[("lost", 2)] == ("lost", 4.0, 0.0)  # keeps its own weather but gives none
    assert {k for k in got if k[1] == 3} == {("me", 3), ("a", 3), ("b", 3), ("far", 3)}
    assert ("a", 2) not in got and len(got) == 4 + 1 + 1 + 4


def test_likely_names_of_unknown_outlets(spark):
    known = spark.createDataFrame([("Kedai A",), ("kedai a",), ("B",)], "kota string")
    rows = spark.createDataFrame([("\tKEDAI A ",), ("\tKEDAI A ",), ("B",), (None,), ("C",)], "kota string")
    got = outlets.unknown_names({"t": rows, "u": rows.where("kota = 'B'")}, known).collect()
    assert sorted((r.tabel, r.kota or "", r.baris, r.saran) for r in got if r.kota != "C") == [
        ("t", "", 1, None), ("t", "\tKEDAI A ", 2, "Kedai A")]
    assert len(got) == 3


def test_pairs_ignore_repeated_lines(spark):
    lines = [(1, "r", "x"), (1, "r", "x"), (1, "r", "é"), (1, "r", "Z"), (1, "s", "x"), (2, "r", "x"), (2, "r", "Z"), (2, None, "x"), (2, "t", None)]
    got = customers.product_pairs(customers.basket_kinds(spark.createDataFrame(lines, "export_id long, receipt string, produk string")))
    assert sorted((r.produk_a, r.produk_b, r.struk, round(r.dukungan, 4), round(r.lift, 4)) for r in got.collect()) == [
        ("Z", "x", 2, 0.6667, 1.0), ("Z", "é", 1, 0.3333, 1.5), ("x", "é", 1, 0.3333, 1.0)]


def test_days_without_a_product_count_as_none_sold(spark):
    lines = spark.createDataFrame([("A", day(1), "tea", " 2 "), ("A", day(2), "tea", "-1"), ("A", day(3), None, "1"), ("A", day(4), "tea", "9")],
                                  "kota string, tanggal date, produk string, qty string")
    weather = spark.createDataFrame([("A", day(1), 0.0), ("A", day(2), 0.0), ("A", day(3), 0.0), ("A", day(4), None)],
                                    "kota string, tanggal date, total_hujan double")
    outlook = spark.createDataFrame([("A", day(9), "Tidak Hujan"), ("A", day(10), "Hujan Lebat")], "kota string, tanggal date, kategori_hujan string")
    got = planning.expected_quantities(lines, weather, outlook).collect()
    assert [tuple(r) for r in got] == [("A", day(9), "tea", "Tidak Hujan", 3, 2 / 3)]


def response(times, rain):
    names = [f.name for f in FORECAST_HOURLY.fields]
    return json.dumps({"hourly": {n: [0] * len(times) for n in names} | {"time": times, "precipitation": rain}})


def test_responses_replace_their_range_once(spark, tmp_path):
    hourly = "waktu timestamp_ntz, kota string, suhu double, suhu_terasa double, kelembapan double, kondisi string, deskripsi string, " \
             "kecepatan_angin double, curah_hujan double, cloudiness double"
    old = [(dt.datetime(2024, 2, d, 5), k, *[None] * 6, -1.0, None) for d, k in ((1, "A"), (15, "A"), (16, "A"), (1, "B"))] + [
        (None, "A", *[None] * 6, -1.0, None)]
    spark.createDataFrame(old, hourly).write.parquet(str(tmp_path / "cuaca_historis.parquet"))
    store = hourly_store(spark, str(tmp_path), str(tmp_path / "store"))
    body = response(["2024-02-01T00:00", "2024-02-01T00:00", "2024-02-16T00:00", None, "2024-01-31T23:00"], [1, 2, 3, 4, 5])
    fetched = dt.datetime(2024, 2, 1, 9)
    bodies = spark.createDataFrame([(1, "A", fetched, body), (2, "A", fetched, body), (3, "B", fetched, "{"), (4, "A", fetched, response([], []))],
                                   "mentah_id long, kota string, diambil_pada timestamp_ntz, body string")
    for removed in (2, 1):  # the second run replaces what the first one loaded
        assert forecast.load_responses(store, bodies) == {"bodies_rejected": 1, "removed": removed, "inserted": 1}
        rows = sorted((str(r.waktu), r.kota, r.curah_hujan) for r in store.read("cuaca_historis").collect())
        assert rows == [("2024-02-01 00:00:00", "A", 2.0), ("2024-02-01 05:00:00", "B", -1.0), ("2024-02-16 05:00:00", "A", -1.0), ("None", "A", -1.0)]
    rejected = spark.read.parquet(store.path("prakiraan_mentah_jam_ditolak")).groupBy("alasan").count().collect()
    assert {r.alasan: r["count"] for r in rejected} == {"waktu_tidak_valid": 2, "di_luar_rentang": 4}
