"""Number all rows of a table in order, with running totals, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.session import materialize


def running_totals(df: DataFrame, order: list[Column], total: Column) -> DataFrame:
    """``df`` with ``row_index`` (from 0, in the given order) and ``total_before`` (sum of ``total`` over earlier rows).

    Rows are dealt to partitions by ranges of the order and numbered within them; each partition then adds the rows
    and totals of those before it, of which there is one pair per partition. The dealt rows are written once, so a
    lost task finds the same partitions again. Pass narrow rows. Rows that tie are numbered in any order.
    """
    parts = materialize(
        df.withColumn("_total", total).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum("_total").alias("_sum"))
              .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before")))
    within = Window.partitionBy("_part").orderBy(*order)
    sums = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parts.withColumn("_row", F.row_number().over(within)).withColumn("_upto", F.sum("_total").over(sums))
            .join(before, "_part")
            .withColumn("row_index", (F.col("_row") - 1 + F.col("_rows_before")).cast("long"))
            .withColumn("total_before", F.col("_upto") - F.col("_total") + F.col("_sum_before"))
            .drop("_part", "_row", "_rows_before", "_sum_before", "_upto", "_total"))
