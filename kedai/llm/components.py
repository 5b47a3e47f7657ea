"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the links ``a``, ``b``.

    Each round gives a node the smallest label among its neighbours, then follows labels one step further, so the
    rounds grow with the logarithm of a component's width. Labels are written after every round.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        moved = materialize(labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")), "labels")
        further = moved.select(F.col("node").alias("next"), F.col("next").alias("component"))
        labels = materialize(moved.join(further, "next").select("node", "old", "component"), "labels")
        if labels.where("component < old").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("old")
