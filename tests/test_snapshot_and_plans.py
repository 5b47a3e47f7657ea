"""Snapshot merge against a brute-force version, and physical plan checks."""

import json
import re

import pandas as pd
from pyspark.sql import functions as F

from kedai.plans import forecast
from kedai.plans.forecast import payload_rows, snapshot_upsert
from kedai.schemas import FORECAST_HOURLY, HOURLY_COLUMNS
from kedai.sources.tables import read_table, table_path
from tests.oracle import data_dir


def test_snapshot_upsert_matches_brute_force(spark):
    d = data_dir("odd")
    got = snapshot_upsert(read_table(spark, d, "cuaca_historis"), read_table(spark, d, "prakiraan_cuaca")).toPandas()
    snap = pd.read_parquet(table_path(d, "cuaca_historis"))
    batch = payload_rows(read_table(spark, d, "prakiraan_cuaca")).toPandas()
    expected = {}
    for row in snap[snap["waktu"].notna()].itertuples(index=False):
        expected[(row.kota, row.waktu)] = tuple(getattr(row, c) for c in HOURLY_COLUMNS)
    best = {}
    for row in batch.itertuples(index=False):
        key = (row.kota, row.waktu)
        order = (row.diambil_pada, row.payload_id)
        if key not in best or order > best[key][0]:
            best[key] = (order, tuple(getattr(row, c) for c in HOURLY_COLUMNS))
    expected.update({k: v for k, (_, v) in best.items()})
    undated = len(snap[snap["waktu"].isna()])
    assert len(got) == len(expected) + undated

    def norm(t):
        return tuple(None if (isinstance(v, float) and v != v) or v is None or v is pd.NaT else v for v in t)

    got_rows = {(r.kota, r.waktu): norm(tuple(getattr(r, c) for c in HOURLY_COLUMNS))
                for r in got[got["waktu"].notna()].itertuples(index=False)}
    assert got_rows == {k: norm(v) for k, v in expected.items()}


def test_forecast_hours_without_a_time_add_no_rows(spark, tmp_path):
    # One stored row and one payload made up for the test; the payload's second hour has no readable time.
    hourly = read_table(spark, data_dir("sf0.001"), "cuaca_historis")
    hourly.where("waktu is null").limit(1).unionByName(hourly.where("waktu is not null").limit(1)).coalesce(1).write.parquet(str(tmp_path / "s"))
    values = {f.name: [1, 2] for f in FORECAST_HOURLY.fields} | {"time": ["2030-01-01T00:00", "soon"]}
    payload = spark.createDataFrame([(1, "A", "{}", json.dumps(values))], "payload_id long, kota string, x string, hourly string").select(
        "payload_id", "kota", F.lit("2030-01-01").cast("timestamp_ntz").alias("diambil_pada"), F.from_json("hourly", FORECAST_HOURLY).alias("hourly"))
    stored = spark.read.parquet(str(tmp_path / "s"))
    got = snapshot_upsert(stored, payload)
    assert got.count() == stored.count() + 1
    assert got.where("waktu is null").count() == stored.where("waktu is null").count()


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_range_deletion_is_an_equi_join(spark):
    d = data_dir("sf0.001")
    df = forecast.forecast_ingest(read_table(spark, d, "cuaca_historis"), read_table(spark, d, "prakiraan_cuaca"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "LeftAnti" in plan
