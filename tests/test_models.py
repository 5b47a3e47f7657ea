"""Approximate aggregates and fitted models, checked against exact brute-force versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kedai.plans import  sales
from tests.oracle import data_dir


def test_approx_member_count_within_five_percent(spark):
    d = data_dir("sf0.01")
    lines = sales.SalesModel.read(spark, d).current_lines()
    exact = {(r.kota, r.bulan): r.n for r in lines.groupBy("kota", F.trunc("tanggal", "month").alias("bulan"))
             .agg(F.count_distinct("pelanggan").alias("n")).collect()}
    got = {(r.kota, r.bulan): r.anggota for r in sales.approx_member_count(spark, d).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def made_up_report(spark, outlets):
    """Report rows made up for the tests: ``outlets`` maps a name to its (rain, temperature, weekend, day off, revenue) by day."""
    rows = [(kota, f"2024-01-{i + 1:02d}" if i < 31 else f"2024-02-{i - 30:02d}", *day) for kota, days in outlets.items()
            for i, day in enumerate(days)]
    return spark.createDataFrame(rows, "kota string, tanggal string, total_hujan double, avg_suhu double, is_weekend boolean, "
                                       "is_libur boolean, total_pendapatan bigint").withColumn("tanggal", F.to_date("tanggal"))
