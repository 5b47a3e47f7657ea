"""Streaming weather loads: forecast payloads, landed weather files and the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.operators.dedup import latest_per_key
from kedai.operators.weather import daily_weather
from kedai.plans.forecast import fetch_ranges, payload_rows, rejected_payloads
from kedai.plans.weather import DAILY_WEATHER_COLUMNS, type_weather_files
from kedai.schemas import HOURLY_COLUMNS
from kedai.session import scratch_dir
from kedai.sources.store import TableStore
from kedai.sources.tables import read_table
from kedai.streaming.common import merge_months, run_to_completion, stream_table, with_month

TABLE = "cuaca_historis"


def _seed_hourly(store: TableStore, spark: SparkSession, data_dir: str) -> None:
    """Start the table from the stored hourly rows; ``_t`` and ``_o`` (load order) stay NULL for them."""
    hourly = read_table(spark, data_dir, TABLE).select(*HOURLY_COLUMNS)
    seeded = hourly.withColumns({"_t": F.lit(None).cast("timestamp_ntz"), "_o": F.lit(None).cast("bigint")})
    store.seed(TABLE, with_month(seeded, "waktu"), partition_by=["bulan"])


def merge_forecast_batch(current: DataFrame, rows: DataFrame, covered: DataFrame) -> DataFrame:
    """Fold one batch of payload rows into the table.

    Rows loaded before the stream are removed where a payload's range covers them; rows
    from payloads are kept per (kota, waktu) by the latest fetch, whatever the arrival order.
    """
    original = current.where(F.col("_t").isNull())
    loaded = current.where(F.col("_t").isNotNull())
    kept = (original.withColumn("_day", F.to_date("waktu"))
            .join(covered, ["kota", "_day"], "left_anti").drop("_day"))
    newest = latest_per_key(loaded.unionByName(rows), ["kota", "waktu"], ["_t", "_o"])
    return kept.unionByName(newest.select(*kept.columns))


def forecast_stream_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Streaming forecast ingest into the hourly table; the final table equals the batch ingest."""
    store = TableStore(spark, store_root or scratch_dir(spark, "stream-forecast"))
    _seed_hourly(store, spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        store.append(f"{TABLE}_prakiraan_ditolak", rejected_payloads(batch), key=["payload_id"])
        rows = (payload_rows(batch).drop("weather_code")
                .withColumnRenamed("diambil_pada", "_t").withColumnRenamed("payload_id", "_o"))
        covered = fetch_ranges(batch)
        staged = with_month(rows, "waktu").select(*HOURLY_COLUMNS, "_t", "_o", "bulan")
        extra = covered.select(F.trunc("_day", "month").alias("bulan"))
        merge_months(store, TABLE, staged, "bulan",
                     lambda cur, new: with_month(merge_forecast_batch(cur.drop("bulan"), new.drop("bulan"), covered),
                                                 "waktu"),
                     extra_months=extra)
        batch.unpersist()

    run_to_completion(stream_table(spark, data_dir, "prakiraan_cuaca"), handle, f"{store.root}/_checkpoints/forecast")
    return store.read(TABLE).select(*HOURLY_COLUMNS)


def merge_file_batch(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Fold typed file rows into the table: per (kota, waktu) the latest landing (then line) wins,
    and every pre-stream row with a loaded key goes."""
    original = current.where(F.col("_t").isNull())
    loaded = current.where(F.col("_t").isNotNull())
    newest = latest_per_key(loaded.unionByName(rows), ["kota", "waktu"], ["_t", "_o"])
    keys = newest.select(F.col("kota").alias("_k"), F.col("waktu").alias("_w"))
    kept = original.join(keys, original["kota"].eqNullSafe(keys["_k"]) & (original["waktu"] == keys["_w"]),
                         "left_anti")
    return kept.unionByName(newest.select(*kept.columns))


def weather_file_stream_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Streaming load of landed weather files; the final table equals the batch file load."""
    store = TableStore(spark, store_root or scratch_dir(spark, "stream-files"))
    _seed_hourly(store, spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_weather_files(batch).cache()
        bad = typed.where(F.col("waktu").isNull()).withColumn("alasan", F.lit("waktu_tidak_valid"))
        store.append("cuaca_berkas_ditolak", bad, key=["berkas", "dimuat_pada", "baris"])
        rows = (typed.where(F.col("waktu").isNotNull())
                .select(*HOURLY_COLUMNS, F.col("dimuat_pada").alias("_t"), F.col("baris").alias("_o")))
        merge_months(store, TABLE, with_month(rows, "waktu"), "bulan",
                     lambda cur, new: with_month(merge_file_batch(cur.drop("bulan"), new.drop("bulan")), "waktu"))
        typed.unpersist()

    run_to_completion(stream_table(spark, data_dir, "cuaca_berkas"), handle, f"{store.root}/_checkpoints/files")
    return store.read(TABLE).select(*HOURLY_COLUMNS)


def weather_stream_daily_summary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Streaming daily afternoon summary; late rows are never dropped, so it equals the batch summary.

    The aggregation state (one entry per outlet-day) lives in the stream's state store;
    each micro-batch upserts the updated outlet-days into the summary table.
    """
    store = TableStore(spark, store_root or scratch_dir(spark, "stream-summary"))
    summary = daily_weather(stream_table(spark, data_dir, TABLE)).select(*DAILY_WEATHER_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = with_month(batch, "tanggal").cache()
        if store.exists("cuaca_harian"):
            merge_months(store, "cuaca_harian", updates, "bulan",
                         lambda cur, new: cur.join(new.select("kota", "tanggal"), ["kota", "tanggal"], "left_anti")
                         .unionByName(new))
        else:
            store.overwrite("cuaca_harian", updates, partition_by=["bulan"])
        updates.unpersist()

    run_to_completion(summary, handle, f"{store.root}/_checkpoints/summary", output_mode="update")
    return store.read("cuaca_harian").select(*DAILY_WEATHER_COLUMNS)
