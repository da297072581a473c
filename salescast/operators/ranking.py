"""Ranking within a few very large groups without a one-task window.

``rank() over (partition by g order by v desc)`` sends a whole group to one
task. When the groups are few and large (all stores of a calendar year),
the values of each group are cut into buckets at approximate quantiles:
a row's rank is its rank inside its bucket plus the number of rows in the
higher buckets of its group. Equal values always share a bucket, so ties
keep equal ranks and the result equals the plain window's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc_within(df: DataFrame, groups: list[str], value: str, out: str = "rank",
                     buckets: int = 64) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same group with a strictly
    greater ``value`` (non-null values)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*groups).agg(
        F.percentile_approx(value, probs, 10_000).alias("_bounds"))
    bucket = F.size(F.filter("_bounds", lambda b: b > F.col(value)))
    rows = df.join(bounds, groups).withColumn("_bucket", bucket).drop("_bounds")
    # One row per (group, bucket): the rows of all higher buckets come first.
    higher = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(higher), F.lit(0)))
        .drop("_n")
    )
    local = Window.partitionBy(*groups, "_bucket").orderBy(F.desc(value))
    return (
        rows.join(offsets, [*groups, "_bucket"])
        .withColumn(out, (F.rank().over(local) + F.col("_offset")).cast("int"))
        .drop("_bucket", "_offset")
    )
