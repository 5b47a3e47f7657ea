"""Streaming loads: shuffled arrival, many micro-batches and a restart give the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kedai.plans import forecast, revenue, weather
from kedai.sources.tables import read_table
from kedai.streaming import sales as sales_stream
from kedai.streaming import weather as weather_stream
from tests.oracle import assert_same_rows, data_dir

STATIC = ("cuaca_historis", "ekspor_penjualan", "pendapatan_harian", "hari_libur", "daftar_libur", "lokasi")


def split_tables(spark, source, streamed, parts, seed):
    """Copy the tables to a fresh folder; ``streamed`` is split into ``parts`` files in shuffled order."""
    root = tempfile.mkdtemp(prefix="kedai-stream-in-")
    for name in STATIC:
        if name != streamed:
            read_table(spark, source, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    df = read_table(spark, source, streamed).orderBy(F.rand(seed)).repartition(parts)
    df.write.parquet(os.path.join(root, f"{streamed}.parquet"))
    return root


@pytest.mark.parametrize("job,streamed,sql", [
    (weather_stream.forecast_stream_upsert, "prakiraan_cuaca", forecast.WEATHER_FORECAST_INGEST_SQL),
    (weather_stream.weather_file_stream_load, "cuaca_berkas", weather.WEATHER_FILE_LOAD_SQL),
    (weather_stream.weather_stream_daily_summary, "cuaca_historis", weather.DAILY_WEATHER_SUMMARY_SQL),
    (sales_stream.sales_stream_daily_revenue, "rincian_penjualan", revenue.DAILY_REVENUE_REBUILD_SQL),
], ids=["forecast", "files", "summary", "sales"])
def test_stream_equals_batch(spark, job, streamed, sql):
    folder = split_tables(spark, data_dir("odd"), streamed, parts=4, seed=11)
    assert_same_rows(job(spark, folder), data_dir("odd"), sql, rel=1e-7)


def test_forecast_stream_restart_resumes(spark):
    source = data_dir("odd")
    full = split_tables(spark, source, "prakiraan_cuaca", parts=4, seed=3)
    # First run sees only half of the files; the second run, on the same store and
    # checkpoint, sees the rest.
    partial = tempfile.mkdtemp(prefix="kedai-stream-part-")
    files = sorted(f for f in os.listdir(os.path.join(full, "prakiraan_cuaca.parquet")) if f.endswith(".parquet"))
    os.makedirs(os.path.join(partial, "prakiraan_cuaca.parquet"))
    for name in STATIC:
        os.symlink(os.path.join(full, f"{name}.parquet"), os.path.join(partial, f"{name}.parquet"))
    for f in files[:2]:
        os.symlink(os.path.join(full, "prakiraan_cuaca.parquet", f), os.path.join(partial, "prakiraan_cuaca.parquet", f))
    store_root = tempfile.mkdtemp(prefix="kedai-stream-store-")
    weather_stream.forecast_stream_upsert(spark, partial, store_root=store_root)
    for f in files[2:]:
        os.symlink(os.path.join(full, "prakiraan_cuaca.parquet", f), os.path.join(partial, "prakiraan_cuaca.parquet", f))
    result = weather_stream.forecast_stream_upsert(spark, partial, store_root=store_root)
    assert_same_rows(result, source, forecast.WEATHER_FORECAST_INGEST_SQL, rel=1e-7)


def test_sales_stream_with_many_small_batches(spark):
    folder = split_tables(spark, data_dir("odd"), "rincian_penjualan", parts=8, seed=29)
    assert_same_rows(sales_stream.sales_stream_daily_revenue(spark, folder), data_dir("odd"),
                     revenue.DAILY_REVENUE_REBUILD_SQL, rel=1e-7)
