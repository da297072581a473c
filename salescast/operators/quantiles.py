"""Exact and approximate quantiles of many columns, computed distributedly.

Spark's exact ``percentile`` keeps every value of a group in one task. For a
whole column of a large table that is one task holding the column, so exact
quantiles here select by rank, in three passes whatever the data:

1. Equal values are counted, and the counts written in order of column and value,
   cut into ranges that tasks share.
2. The total of each range tells in which one a wanted rank lies. Only these
   totals reach the driver: one number for each range and column.
3. Running counts inside those ranges give the value.

Quantiles interpolate linearly between order statistics at position (n - 1) q.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.session import new_work_path

_ACCURACY = 2_000


def value_counts(long_df: DataFrame, group_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """``group``, ``value``, its count ``n`` and ``part``, the number of its range, which
    grows with group and value. Nulls are left out. Written, so that ranges stay as they are."""
    spark = long_df.sparkSession
    path = new_work_path(spark, "value-counts")
    (long_df.select(F.col(group_col).cast("string").alias("group"), F.col(value_col).cast("double").alias("value"))
     .where("value IS NOT NULL").groupBy("group", "value").agg(F.count("*").alias("n"))
     .repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()).write.parquet(path))
    return spark.read.parquet(path)


def exact_quantiles(long_df: DataFrame, probs: list[float], group_col: str = "column_name",
                    value_col: str = "value") -> DataFrame:
    """Exact linear-interpolated quantiles of every group of a long table.

    ``long_df`` holds (group, value) rows; null values are ignored. Returns
    (group, n, prob, quantile) with one row per group and probability.
    """
    return quantiles_of(value_counts(long_df, group_col, value_col), probs, group_col)


def quantiles_of(counts: DataFrame, probs: list[float], group_col: str = "column_name") -> DataFrame:
    """The quantiles of what ``value_counts`` has counted."""
    spark = counts.sparkSession
    ranges: dict[str, list[tuple[int, int]]] = {}
    for r in counts.groupBy("group", "part").agg(F.sum("n").alias("n")).collect():
        ranges.setdefault(r.group, []).append((r.part, r.n))
    wanted, sizes = set(), {}
    for group, parts in ranges.items():
        sizes[group] = sum(n for _, n in parts)
        ranks = {f((sizes[group] - 1) * p) for p in probs for f in (math.floor, math.ceil)}
        before = 0
        for part, n in sorted(parts):
            wanted |= {(group, part, rank, rank - before) for rank in ranks if before <= rank < before + n}
            before += n
    wants = spark.createDataFrame(sorted(wanted), "group string, part int, rank long, place long")
    running = Window.partitionBy("group", "part").orderBy("value")
    inside = (counts.where(F.col("part").isin(sorted({w[1] for w in wanted})))
              .withColumn("upto", F.sum("n").over(running)))
    found = {(r.group, r.rank): r.value for r in inside.join(F.broadcast(wants), ["group", "part"])
             .where("upto - n <= place AND place < upto").collect()}
    rows = []
    for group, n in sizes.items():
        for p in probs:
            low, high = (found[group, f((n - 1) * p)] for f in (math.floor, math.ceil))
            rows.append((group, n, float(p), low + (high - low) * ((n - 1) * p % 1)))
    return spark.createDataFrame(rows, f"{group_col} string, n long, prob double, quantile double")


def approx_quantiles(long_df: DataFrame, probs: list[float], group_col: str = "column_name",
                     value_col: str = "value", accuracy: int = _ACCURACY) -> DataFrame:
    """Approximate quantiles per group with one partial aggregation.

    Each result is a value of the group whose rank is within n/accuracy of
    the wanted rank. Returns (group, n, quantiles array in the order of
    ``probs``).
    """
    v = F.col(value_col).cast("double")
    return (
        long_df.where(v.isNotNull())
        .groupBy(group_col)
        .agg(F.count(v).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("quantiles"))
    )
