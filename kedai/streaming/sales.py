"""Streaming daily revenue from sales lines arriving in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.plans.sales import clean_lines, export_daily_revenue, export_versions
from kedai.session import materialize, scratch_dir
from kedai.sources.store import TableStore, distinct_values
from kedai.sources.tables import read_table
from kedai.streaming.common import merge_months, run_to_completion, stream_table

PARTIALS = "jumlah_ekspor_harian"
EXPORT_MONTHS = "bulan_ekspor"
OUTPUT = "pendapatan_harian"


def revenue_for_months(partials: DataFrame, export_months: DataFrame, exports: DataFrame) -> DataFrame:
    """Daily revenue per (kota, tanggal) over current exports, from per (export, day) sums.

    ``export_months`` gives each export's month; only exports listed there contribute, so
    restricting both inputs to some months gives exactly those months' rows.
    """
    current = export_versions(export_months, exports).select("export_id", "kota")
    daily = export_daily_revenue(partials, export_months).join(current, "export_id")
    return (daily.groupBy("kota", "tanggal").agg(F.sum("total_pendapatan").alias("total_pendapatan"))
            .withColumn("bulan", F.trunc("tanggal", "month")))


def sales_stream_daily_revenue(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Streaming daily revenue; after the whole stream it equals the batch rebuild.

    Lines are joined to the (static) export table and summed per (export, day) by a
    stateful streaming aggregation, exactly once through the checkpoint. Each micro-batch:

    * upserts the updated (export, day) sums - absolute values, so a replay is harmless -
      into the month partitions they touch;
    * moves each touched export's month forward (an export's month is the latest month of
      its lines, so it only ever grows) in the small export-month table;
    * recomputes the daily revenue of the months whose exports changed (an export's old
      and new month) and replaces just those partitions.
    """
    store = TableStore(spark, store_root or scratch_dir(spark, "stream-sales"))
    exports = read_table(spark, data_dir, "ekspor_penjualan")
    lines = clean_lines(stream_table(spark, data_dir, "rincian_penjualan"), exports)
    sums = (lines.where(F.col("waktu_order").isNotNull())
            .groupBy("export_id", F.to_date("waktu_order").alias("tanggal"))
            .agg(F.sum("jumlah").alias("jumlah"), F.count(F.lit(1)).alias("baris")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("bulan", F.trunc("tanggal", "month")).cache()
        if updates.isEmpty():
            updates.unpersist()
            return
        if store.exists(PARTIALS):
            merge_months(store, PARTIALS, updates, "bulan",
                         lambda cur, new: cur.join(new.select("export_id", "tanggal"), ["export_id", "tanggal"],
                                                   "left_anti").unionByName(new))
        else:
            store.overwrite(PARTIALS, updates, partition_by=["bulan"])

        touched = updates.groupBy("export_id").agg(F.max("bulan").alias("baru"))
        if store.exists(EXPORT_MONTHS):
            old = store.read(EXPORT_MONTHS)
        else:
            old = spark.createDataFrame([], "export_id bigint, bulan date")
        joined = materialize(old.join(touched, "export_id", "full").select(
            "export_id", "bulan", F.greatest("bulan", "baru").alias("kini"), F.col("baru").isNotNull().alias("berubah")),
            "export-months")
        months = distinct_values(joined.where("berubah").select(F.explode(F.array("bulan", "kini")).alias("bulan"))
                                 .where(F.col("bulan").isNotNull()))
        current = joined.select("export_id", F.col("kini").alias("bulan"))
        partials = store.read_partitions(PARTIALS, "bulan", months).drop("bulan")
        fresh = revenue_for_months(partials, current.where(F.col("bulan").isin(months)), exports)
        store.replace_partitions(OUTPUT, fresh, ["bulan"], months)
        # Saved last: a batch that is repeated after a stop must still see the month an export comes from.
        store.overwrite(EXPORT_MONTHS, current)
        updates.unpersist()

    run_to_completion(sums, handle, f"{store.root}/_checkpoints/sales", output_mode="update")
    return store.read(OUTPUT).select("kota", "tanggal", "total_pendapatan")
