"""Quality rules for documents, in DataFrame functions only.

Beside plain counts, a document is judged by how much its words are those of
trusted text. Token n-grams are hashed into buckets; two multinomials over the
buckets, one of trusted documents and one of the whole corpus, give each bucket
a log-likelihood ratio, and a document scores the mean ratio of its n-grams. Every
document is held against one threshold, without chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 16_384
#: The mean log-likelihood ratio that a document needs.
LEAST_RATIO = -0.25
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
_REPEAT = 8


def word_list(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; none for a null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _with_next(column: str, step: int, merge: str) -> Column:
    """``merge`` of each element ``a`` and the one ``step`` further, ``b``, or null."""
    return F.expr(f"zip_with({column}, slice({column}, {step + 1}, size({column})), (a, b) -> {merge})")


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the words and the counts that the plain rules take.

    Windows of eight words are hashed by doubling: pairs, pairs of pairs, and
    pairs of these. Those that occur twice are neighbours when sorted, and each
    covers its words up to the start of the next one.
    """
    same = _with_next("by_hash", 1, "if(a.h = b.h, array(a.i, b.i), array())")
    covered = F.aggregate(_with_next("places", 1, f"least({_REPEAT}, coalesce(b - a, {_REPEAT}))"),
                          F.lit(0).cast("long"), lambda a, n: a + n)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumn("words", word_list(F.col("text")))
            .withColumn("twos", _with_next("words", 1, "xxhash64(a, b)"))
            .withColumn("fours", _with_next("twos", 2, "xxhash64(a, b)"))
            .withColumn("eights", _with_next("fours", 4, "xxhash64(a, b)"))
            .withColumn("windows", F.slice("eights", 1, F.greatest(F.size("words") - _REPEAT + 1, F.lit(0))))
            .withColumn("by_hash", F.expr("if(size(array_distinct(windows)) < size(windows), "
                                          "array_sort(transform(windows, (h, i) -> struct(h, i))), null)"))
            .withColumn("places", F.array_sort(F.array_distinct(F.flatten(same))))
            .withColumn("lines", lines)
            .select(
                *docs.columns,
                F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(covered, F.lit(0)).alias("n_repeat_words")))


def gram_buckets(df: DataFrame, buckets: int) -> DataFrame:
    """``df`` with ``grams``, the buckets of the tokens of its ``text`` and of each
    token with the next. A token is a run of letters and digits or of neither.
    There can be 32,768 buckets, so that each n-gram takes two bytes."""
    single = F.transform("tokens", lambda t: F.pmod(F.xxhash64(t), F.lit(buckets)).cast("short"))
    pairs = _with_next("tokens", 1, f"cast(pmod(xxhash64(a, b), {buckets}) AS short)")
    return (df.withColumn("tokens", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_TOKEN), 0))
            .withColumn("grams", F.concat(single, pairs)).drop("tokens"))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """The log-likelihood ratio of each bucket, trusted text against all text.

    All documents are counted, and all that ``trusted`` names by ``doc_id`` for the
    trusted text. Only the buckets of a document meet its mark, not its text, in a
    merge join at every size: marks grow with the corpus. One more occurrence is
    added to each bucket. The list is as long as there are
    buckets, whatever the size of the corpus.
    """
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)).hint("merge")
    # Outer, as Spark would else compute the n-grams twice to drop empty lists early.
    counts = (gram_buckets(docs.select("doc_id", "text"), buckets).select("doc_id", "grams")
              .join(marks, "doc_id", "left")
              .select("trusted", F.explode_outer("grams").alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted")))
    spread = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    plus = spread.select("bucket", *((F.coalesce(c, F.lit(0)) + 1).alias(c) for c in ("n", "n_trusted")))
    totals = plus.agg(F.sum("n").alias("all_n"), F.sum("n_trusted").alias("all_trusted"))
    rows = plus.crossJoin(totals).selectExpr("bucket", "ln(n_trusted / all_trusted) - ln(n / all_n) AS ratio")
    return [r.ratio for r in rows.orderBy("bucket").collect()]


def judge_quality(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The counts and the verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than 20 words, or
    over 30 % of them in repeated runs of 8), ``ratio`` and ``kept``.

    ``trusted`` holds the ``doc_id`` of documents to take as a model. A null text
    has no words, a ratio of 0 and fails the plain rules.
    """
    weights = F.expr("array(" + ",".join(f"{x!r}D" for x in log_ratios(docs, trusted)) + ")")
    rows = docs.select("doc_id", "text")
    scored = (gram_buckets(_counted(rows), BUCKETS)
              .withColumn("total", F.aggregate("grams", F.lit(0.0), lambda a, g: a + F.get(weights, g.cast("int"))))
              .withColumn("ratio", F.expr("coalesce(total / nullif(size(grams), 0), 0D)")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "ratio", (~F.col("base_failed") & (F.col("ratio") >= least_ratio)).alias("kept"))
