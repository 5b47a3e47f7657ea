"""The text parsers against plain-Python statements of the same rules, on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kedai.functions import clean_amount, parse_decimal, parse_order_time, rain_bucket, temperature_bucket

TEXT = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.,-+ RpNaeT:/", max_size=14)),
                min_size=1, max_size=120)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def amount_rule(text):
    if text is None:
        return 0
    digits = text.replace(".", "").replace(",", "")
    if re.fullmatch(r"-?\d+", digits) and -(2 ** 63) <= int(digits) < 2 ** 63:
        return int(digits)
    return 0


def decimal_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None


def order_time_rule(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def evaluate(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@SETTINGS
@given(values=TEXT)
def test_clean_amount_rule(spark, values):
    assert evaluate(spark, values, clean_amount) == [amount_rule(v) for v in values]


@SETTINGS
@given(values=TEXT)
def test_parse_decimal_rule(spark, values):
    assert evaluate(spark, values, parse_decimal) == [decimal_rule(v) for v in values]


TIMES = st.lists(st.one_of(
    st.none(),
    st.builds(lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
              st.integers(1, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 60),
              st.integers(0, 60), st.sampled_from([" ", "T", "_"])),
    st.text(alphabet="0123456789-: T/", max_size=20)), min_size=1, max_size=120)


@SETTINGS
@given(values=TIMES)
def test_parse_order_time_rule(spark, values):
    assert evaluate(spark, values, parse_order_time) == [order_time_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-100, 4000).map(lambda n: n / 100)), min_size=1,
                       max_size=120))
def test_bucket_rules(spark, values):
    def rain(x):
        if x is None or x > 5:
            return "Hujan Lebat"
        return "Tidak Hujan" if x == 0 else "Hujan Ringan" if x <= 2 else "Hujan Sedang"

    def temp(x):
        if x is None or x > 28:
            return "Panas"
        return "Dingin" if x < 26 else "Hangat" if x <= 27 else "Normal"

    assert evaluate(spark, values, rain_bucket, "double") == [rain(v) for v in values]
    assert evaluate(spark, values, temperature_bucket, "double") == [temp(v) for v in values]
