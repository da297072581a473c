"""Exact copies of documents, found by splitting on successive bytes.

As in a radix sort that starts at the first byte, documents are dealt into branches
by the bytes that come next, and each branch is split again until it holds a single
document or its texts have ended. Texts are compared themselves, not digests of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.session import new_work_path

#: Bytes that the first split looks at, and how many times more each further one does.
#: Most texts are told apart by the first split; a text of n bytes takes part in log n.
FIRST_BYTES, GROWTH = 128, 64


def exact_copies(docs: DataFrame, carry: list[str] | None = None, first_bytes: int = FIRST_BYTES) -> DataFrame:
    """Which documents have the same ``text``, and which one of them stays.

    Returns for every row the columns ``carry`` (all but ``text`` if not given), which
    must include ``doc_id``, and ``keep_id`` (the largest ``doc_id`` of its group),
    ``group_size`` and ``kept``. A null text is empty. Rows that repeat the text and the
    ``doc_id`` are alike in this and are all marked as kept; rows without a ``doc_id`` are
    kept if no copy has one.

    Branches are counted before they meet the texts again, so a branch with a large part
    of all rows is one row on one side of the join, and its texts are spread over tasks
    by adaptive execution on the other.
    """
    spark = docs.sparkSession
    carry = carry or [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*carry).alias("row"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("rest"),
                       F.lit(0).cast("long").alias("branch"))
    size, written = first_bytes, []
    while True:
        digit = F.substring("rest", 1, size)
        path = new_work_path(spark, "text-branches")
        # Numbered as they are written: a number must not change when a task is repeated.
        (rows.groupBy(F.col("branch").alias("of"), digit.alias("digit"))
         .agg(F.count("*").alias("n"), F.max("row.doc_id").alias("keep_id")).where("n > 1")
         .withColumn("number", F.monotonically_increasing_id()).write.parquet(path))
        # Merged at every size, so that a small table does not get another plan than a large one.
        shared = spark.read.parquet(path).hint("merge")
        more = F.coalesce(F.length("digit") == size, F.lit(False))
        path = new_work_path(spark, "text-splits")
        (rows.join(shared, (F.col("branch") == F.col("of")) & (digit == F.col("digit")), "left")
         .select("row", more.alias("more"), F.coalesce("n", F.lit(1)).alias("group_size"),
                 F.when(F.col("n").isNull(), F.col("row.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                 F.when(more, F.expr(f"substring(rest, {size + 1})")).alias("rest"),
                 F.when(more, F.col("number")).alias("branch"))
         .write.parquet(path))
        split = spark.read.parquet(path)
        written.append(split.where("NOT more"))
        rows = split.where("more").select("row", "rest", "branch")
        if rows.isEmpty():
            break
        size *= GROWTH
    out = written[0]
    for part in written[1:]:
        out = out.unionAll(part)
    return out.select("row.*", "keep_id", "group_size", F.expr("row.doc_id <=> keep_id").alias("kept"))
