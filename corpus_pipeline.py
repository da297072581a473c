"""Cleaning a corpus in stages, from raw documents to pieces for training.

Each stage takes the documents that the one before kept and is written to the
shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.decontamination import remove_contaminated
from salescast.llm.jobs import piece_model
from salescast.llm.language import UNKNOWN, identify_languages, learn_languages
from salescast.llm.near_duplicates import first_of_each_group
from salescast.llm.personal_data import learn_personal_data, mask_personal_data
from salescast.llm.pieces import encode_pieces
from salescast.session import new_work_path

#: A document of whose n-grams every known language has a smaller share is in none
#: of them. Held-out documents have 0.68 at least; sentences in Polish, Finnish,
#: Turkish, Russian and Chinese have 0.57 at most.
LEAST_FAMILIAR = 0.6


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are in a known language. Rows without ``doc_id`` stay."""
    found = identify_languages(docs, learn_languages(docs.select("text", "lang")))
    other = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("familiar") < LEAST_FAMILIAR))
    gone = other.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return first_of_each_group(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not contaminated by benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked in their text."""
    masked = mask_personal_data(docs, learn_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each document."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
