"""From repeated loads of the same keys to the versions that held over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.operators.dedup import latest_per_key


def version_history(loads: DataFrame, keys: Sequence[str], values: Sequence[str], loaded_at: str, load_id: str,
                    valid_from: str = "berlaku_dari", valid_to: str = "berlaku_sampai") -> DataFrame:
    """One row per version of each key: its values, and from when until when they held.

    A load starts a version when a value differs from the load just before it (NULL equals NULL, NaN equals NaN). Of
    loads at the same time only the one with the greatest id counts. The current version has no end.
    """
    per_time = latest_per_key(loads.select(*keys, *values, loaded_at, load_id), [*keys, loaded_at], [load_id])
    by_time = Window.partitionBy(*keys).orderBy(loaded_at)
    now = F.struct(*values)
    changes = per_time.withColumn("_before", F.lag(now).over(by_time)).where(~now.eqNullSafe(F.col("_before")))
    return changes.select(*keys, *values, F.col(loaded_at).alias(valid_from), F.lead(loaded_at).over(by_time).alias(valid_to))
