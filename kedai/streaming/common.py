"""Shared pieces of the streaming jobs: file-stream sources, running to completion, merging."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.sources.store import TableStore, distinct_values
from kedai.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A file stream over a landed table (a Parquet file or a folder of Parquet files)."""
    path = table_path(data_dir, name)
    static = spark.read.parquet(path)
    files = static.inputFiles()
    reader = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        # A single file: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(data_dir)
    return reader.parquet(path)


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` (foreachBatch), then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def with_month(df: DataFrame, date_col: str, month_col: str = "bulan") -> DataFrame:
    return df.withColumn(month_col, F.trunc(F.to_date(date_col), "month"))


def merge_months(store: TableStore, table: str, batch: DataFrame, month_col: str,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], extra_months: DataFrame | None = None) -> None:
    """Rewrite only the month partitions ``batch`` touches: ``merge(current rows, batch)``.

    ``extra_months`` adds months a batch affects without having rows in them.
    """
    months = batch.select(month_col)
    if extra_months is not None:
        months = months.union(extra_months)
    touched = distinct_values(months)
    current = store.read_partitions(table, month_col, touched)
    store.replace_partitions(table, merge(current, batch), [month_col], touched)
