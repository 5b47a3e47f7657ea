"""Raw landed files: sales export CSV and forecast JSON; small files written by the test."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kedai.plans import sales
from kedai.plans.forecast import payload_rows
from kedai.sources import (
    export_amounts, read_forecast_files, read_sales_export,
)

# A made-up export in the layout of a point-of-sale download.
EXPORT = """Receipt; Order Date ;Total Amount;NET AMOUNT
1;2024-01-31 20:00:00;99.000;90.000
2;2024-02-01 14:05:00;30.000;25.000
3;2024-02-01 23:59:59;1.300.000;1.250.000
4;2024-02-02 00:00:00;8.000;
5;not a date;5.000;5.000
"""


def write(tmp, name, text):
    path = os.path.join(tmp, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_sales_export_daily_revenue(spark):
    tmp = tempfile.mkdtemp(prefix="kedai-export-")
    lines = read_sales_export(spark, write(tmp, "export.csv", EXPORT))
    assert lines.columns == ["receipt", "order date", "total amount", "net amount"]
    amounts = export_amounts(lines)
    month = amounts.where(F.col("waktu_order").isNotNull()).agg(F.max(F.trunc("waktu_order", "month"))).first()[0]
    daily = (amounts.where(F.trunc("waktu_order", "month") == F.lit(month))
             .groupBy(F.to_date("waktu_order").alias("d")).agg(F.sum("jumlah").alias("s")))
    assert sorted(tuple(r) for r in daily.collect()) == [(dt.date(2024, 2, 1), 1275000), (dt.date(2024, 2, 2), 0)]
    without_net = read_sales_export(spark, write(tmp, "export2.csv", "\n".join(
        ";".join(line.split(";")[:3]) for line in EXPORT.splitlines())))
    totals = sorted(tuple(r) for r in export_amounts(without_net).groupBy(F.to_date("waktu_order"))
                    .agg(F.sum("jumlah")).collect() if r[0] and r[0] >= dt.date(2024, 2, 1))
    assert totals == [(dt.date(2024, 2, 1), 1330000), (dt.date(2024, 2, 2), 8000)]


def test_forecast_files(spark):
    tmp = tempfile.mkdtemp(prefix="kedai-json-")
    # Made-up responses: one usable, one error body.
    good = {"latitude": -7.5, "hourly": {"time": ["2024-01-05T14:00", "2024-01-05T15:00"],
                                         "temperature_2m": [29.5, 28.0], "apparent_temperature": [33.0, 31.5],
                                         "relative_humidity_2m": [70, 81], "weather_code": [2, 53],
                                         "wind_speed_10m": [6.0, 9.5], "precipitation": [0.0, 0.6],
                                         "cloud_cover": [60, None]}}
    write(tmp, "a.json", json.dumps(good))
    write(tmp, "b.json", json.dumps({"error": True, "reason": "quota"}))
    files = read_forecast_files(spark, tmp).withColumns(
        {"payload_id": F.lit(1).cast("bigint"), "kota": F.lit("K"), "diambil_pada": F.lit(dt.datetime(2024, 1, 5))})
    rows = payload_rows(files).orderBy("waktu").collect()
    assert [(r.waktu, r.kondisi, r.deskripsi, r.cloudiness) for r in rows] == [
        (dt.datetime(2024, 1, 5, 14), "Clouds", "Berawan", 60.0),
        (dt.datetime(2024, 1, 5, 15), "Unknown", "Tidak Diketahui", None)]


def test_many_small_files_are_written_by_several_tasks(spark, tmp_path):
    day = dt.date(2024, 2, 1)
    daily = spark.createDataFrame([(i, "A", day, i) for i in range(40)], "export_id long, kota string, tanggal date, total_pendapatan long")
    sales.stage_daily_revenue(daily, str(tmp_path / "staged"))
    files = [f.name for f in (tmp_path / "staged").rglob("part-*.csv")]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1
