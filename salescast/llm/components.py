"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.session import ensure_checkpoint_dir


def _star(pairs: DataFrame, smaller_only: bool) -> DataFrame:
    """Join each node's neighbours to the smallest of them and itself.

    ``pairs`` has ``high`` > ``low``. With ``smaller_only`` a node's smaller
    neighbours are joined, else its larger ones.
    """
    if smaller_only:
        sides = pairs.select(F.col("high").alias("node"), F.col("low").alias("near"))
    else:
        sides = pairs.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("near")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("near")))).alias("s")).select("s.*")
    least = sides.groupBy("node").agg(F.min("near").alias("least")).select(
        F.col("node").alias("of"), F.least("node", "least").alias("least"))
    joined = sides.join(least, sides["node"] == least["of"])
    if smaller_only:
        moved = joined.where("near <> least").select(F.col("near").alias("high"), F.col("least").alias("low"))
        own = least.select(F.col("of").alias("high"), F.col("least").alias("low"))
        return moved.union(own).distinct()
    return joined.where("near > node").select(
        F.col("near").alias("high"), F.col("least").alias("low")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is joined to, for all linked nodes.

    ``links`` has two columns of numbers. Alternating star operations shorten
    every component to one star in a number of steps that grows with the
    logarithm of its size. Each step is cut off from those before by a
    checkpoint in the shared folder. Roots themselves are included.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    seen = None
    while True:
        mark = pairs.agg(F.count("*"), F.expr("sum(xxhash64(high, low)::decimal(38))")).first()
        if mark == seen:
            break
        seen = mark
        pairs = _star(_star(pairs, False), True).checkpoint()
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
