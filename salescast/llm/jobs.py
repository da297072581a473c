"""The corpus operators applied to whole tables, each a function of
``(spark, data_dir)``.

``data_dir`` holds Parquet tables: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages``
(page_id, url). Texts are read whole, every row once per pass. Where a result
would repeat long texts, it carries their SHA-256 instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.decontamination import find_benchmark_text
from salescast.llm.exact_dedup import exact_copies
from salescast.llm.language import identify_languages, learn_languages
from salescast.llm.near_duplicates import near_duplicates
from salescast.llm.personal_data import KINDS, find_personal_data, learn_personal_data
from salescast.llm.pieces import encode_pieces
from salescast.llm.quality_model import learn_quality, score_quality
from salescast.llm.quality_rules import judge_quality
from salescast.llm.substring_dedup import remove_repeated_passages
from salescast.llm.token_counts import count_tokens
from salescast.llm.url_filter import judge_urls

#: Tokens that a training sequence holds.
CONTEXT_TOKENS = 512

#: Host, path and verdict of the rules for crawled pages.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier document already holds, and
    the digest of what stays."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and the group of near duplicates of each document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training
    sequence. The tokenizer is read from the folder named by ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, data_dir, "documents"), file).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of how many items."""
    found = find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "longest")


def _part(parts: int) -> Column:
    """The part of a deal by ``doc_id`` that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for plain quality rules and the verdict on each document, with
    documents labelled as good for trusted text."""
    labels = _table(spark, data_dir, "labels")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    return judge_quality(_table(spark, data_dir, "documents"), good)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = _part(4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _part(3) == 1
    model = learn_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind the
    patterns alone find."""
    docs = _table(spark, data_dir, "documents")
    found = find_personal_data(docs, learn_personal_data(docs))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"),
                        F.expr(listed.format("spans")).alias("spans"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece encoding of each document. The model is read from the
    folder named by ``TOKENIZER_DIR``."""
    return encode_pieces(_table(spark, data_dir, "documents"), piece_model())


def piece_model() -> str:
    """The file of the piece model that documents are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact copies of each document and which of them stays."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
