"""Integer means are exact sums over counts, whatever the partitioning."""

from pyspark.sql import functions as F

from kedai.functions import whole_mean


def test_whole_mean_matches_exact_division(spark):
    values = [10_000_001 + 7 * i for i in range(1000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    exact = sum(v for v in values if v is not None) / 1000
    for parts in (1, 7):
        assert df.repartition(parts).agg(whole_mean(F.col("x"))).first()[0] == exact
    assert df.where("x is null").agg(whole_mean(F.col("x"))).first()[0] is None
