"""Column expressions on small hand-made inputs, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kedai.functions import (
    amount_column_choice, clean_amount, day_name, day_type, decode_condition, decode_description, header_names,
    is_weekend, parse_decimal, parse_order_time, parse_weather_time, rain_bucket, rounded_mean, rounded_sum,
    temperature_bucket, within_hours,
)


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_rain_bucket_edges(spark):
    got = col_values(spark, [0.0, 0.01, 2.0, 2.01, 5.0, 5.01, None], rain_bucket, "double")
    assert got == ["Tidak Hujan", "Hujan Ringan", "Hujan Ringan", "Hujan Sedang", "Hujan Sedang", "Hujan Lebat",
                   "Hujan Lebat"]


def test_temperature_bucket_edges(spark):
    got = col_values(spark, [25.99, 26.0, 27.0, 27.01, 28.0, 28.01, None], temperature_bucket, "double")
    assert got == ["Dingin", "Hangat", "Hangat", "Normal", "Normal", "Panas", "Panas"]


def test_day_type(spark):
    assert col_values(spark, [True, False, None], day_type, "boolean") == ["Weekend", "Weekday", "Weekday"]


def test_clean_amount(spark):
    values = ["25.000", "1.250.000", "-5.000", "12.500,50", "Rp 5.000", "", None, "-", " 22.000", "+5"]
    assert col_values(spark, values, clean_amount) == [25000, 1250000, -5000, 1250050, 0, 0, 0, 0, 0, 0]


def test_parse_order_time(spark):
    values = ["2026-01-31 20:00:00", "2026-02-01T14:05:00", "01/05/2026 10:00", "not a date", "#N/A", "",
              None, "0000-00-00 00:00:00", "2026-02-30 10:00:00", "2062-03-01 10:00:00", "2026-01-01 10:00"]
    assert col_values(spark, values, parse_order_time) == [
        dt.datetime(2026, 1, 31, 20), dt.datetime(2026, 2, 1, 14, 5), None, None, None, None, None, None, None,
        dt.datetime(2062, 3, 1, 10), None]


def test_parse_weather_time(spark):
    values = ["2026-01-01T10:00", " 2026-01-01 10:00:30 ", "2026-01-01", "garbage", None, "2026-13-01T00:00"]
    assert col_values(spark, values, parse_weather_time) == [
        dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 10, 0, 30), None, None, None, None]


def test_parse_decimal(spark):
    values = ["24.6", " -3 ", "abc", "NaN", "-", "", None, "24,6", ".5", "+1.25", "Infinity"]
    assert col_values(spark, values, parse_decimal) == [24.6, -3.0, None, None, None, None, None, None, 0.5, 1.25,
                                                        None]


def test_weather_decode(spark):
    codes = [0, 95, 53, None, 48, 80]
    assert col_values(spark, codes, decode_condition, "int") == ["Clear", "Thunderstorm", "Unknown", "Unknown",
                                                                 "Fog", "Rain"]
    assert col_values(spark, codes, decode_description, "int") == ["Cerah", "Badai Petir", "Tidak Diketahui",
                                                                   "Tidak Diketahui", "Kabut", "Hujan Lokal"]


def test_within_hours(spark):
    times = [dt.datetime(2024, 1, 5, 13, 59), dt.datetime(2024, 1, 5, 14), dt.datetime(2024, 1, 5, 23, 59, 59),
             dt.datetime(2024, 1, 6, 0), None]
    assert col_values(spark, times, within_hours, "timestamp_ntz") == [False, True, True, False, False]


def test_day_names_and_weekend(spark):
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 4), dt.date(2026, 1, 5)]
    assert col_values(spark, days, day_name, "date") == ["Kamis", "Jumat", "Minggu", "Senin"]
    assert col_values(spark, days, is_weekend, "date") == [False, True, True, False]


def test_header_choice(spark):
    headers = ["Receipt; Order Date ;Total Amount;NET AMOUNT", " Receipt ; Total Amount ", "a;b"]
    names = col_values(spark, headers, header_names)
    assert names[0] == ["receipt", "order date", "total amount", "net amount"]
    choice = col_values(spark, headers, lambda c: amount_column_choice(header_names(c)))
    assert choice == ["net amount", "total amount", None]


def test_rounding_aggregates(spark):
    df = spark.createDataFrame([("a", 25.99), ("a", 26.0), ("b", None), ("c", float("nan")), ("c", 1.005)],
                               "k string, x double")
    out = {r["k"]: (r["m"], r["s"]) for r in df.groupBy("k").agg(
        rounded_mean(F.col("x")).alias("m"), rounded_sum(F.col("x")).alias("s")).collect()}
    assert out["a"] == (26.0, 51.99)
    assert out["b"] == (None, None)
    assert out["c"] == (1.01, 1.01)


def test_mode_ties_lowest(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", None, None, None]], "x string")
    assert df.agg(F.mode("x", True)).first()[0] == "a"


@pytest.mark.parametrize("mean_input,expected", [([25.99, 26.0], "Hangat")])
def test_bucket_uses_rounded_mean(spark, mean_input, expected):
    df = spark.createDataFrame([(v,) for v in mean_input], "x double")
    assert df.agg(temperature_bucket(rounded_mean(F.col("x")))).first()[0] == expected
