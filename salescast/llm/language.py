"""Language identification with string kernels.

Two texts are as alike as the n-grams of one to three bytes that occur in both
(a blended-spectrum presence kernel). A text is compared with some landmark texts
only; the Nyström method makes features of these likenesses, and one ridge
regression per language scores them. Whole blocks of texts are scored by two
matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import blocks, utf8
from salescast.session import ship_package

#: Labelled texts that each language is learned from, about, and the landmarks among them.
PER_LANGUAGE = 300
LANDMARKS = 32
UNKNOWN = "und"
_RIDGE = 1e-2
_OTHERS = re.compile(r"[\W\d_]+")


def _codes(data: np.ndarray) -> Iterator[np.ndarray]:
    """A number for the n-gram that starts at each byte, for one to three bytes."""
    wide = data.astype(np.int32)
    yield wide
    yield (wide[:-1] << 8 | wide[1:]) + (1 << 8)
    yield (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) + (1 << 16) + (1 << 8)


_ALL_CODES = (1 << 24) + (1 << 16) + (1 << 8)
#: Texts whose n-grams are marked at once.
_ROWS = 256


def grams_of(text: str) -> np.ndarray:
    """The distinct n-grams of a text, in lower case and with single spaces."""
    return np.unique(np.concatenate(list(_codes(np.frombuffer(_plain(text), np.uint8)))))


@dataclass
class LanguageModel:
    """``grams`` are the n-grams of the landmarks, ``landmarks`` marks which one
    holds which, ``held`` which language's landmarks do, and ``weights`` scores
    likenesses to the landmarks."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    held: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        """The column of every possible n-gram; the last column for unknown ones."""
        table = np.full(_ALL_CODES, len(self.grams), np.int32)
        table[self.grams] = np.arange(len(self.grams))
        return table

    def likeness(self, texts: list[np.ndarray], table: np.ndarray) -> np.ndarray:
        """The normalised kernel of each text, given by its n-grams, with each landmark."""
        own = np.sqrt(np.maximum(self.landmarks.sum(axis=1), 1))
        parts = [np.zeros((0, len(own)), np.float32)]
        for at in range(0, len(texts), _ROWS):
            some = texts[at:at + _ROWS]
            present = np.zeros((len(some), len(self.grams) + 1), np.float32)
            for row, codes in zip(present, some):
                row[table[codes]] = 1
            present = present[:, :-1]
            sizes = np.sqrt(np.maximum(present.sum(axis=1), 1))
            parts.append(present @ self.landmarks.T / sizes[:, None] / own)
        return np.concatenate(parts)

    def scores(self, texts: list[np.ndarray], table: np.ndarray) -> np.ndarray:
        likeness = self.likeness(texts, table)
        return np.clip(np.c_[likeness, np.ones(len(texts))] @ self.weights, 0, 1)

    def familiar(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        """The share of each text's n-grams that the landmarks of one language
        hold, for the language that holds most. Only letters count. Unlike scores,
        which add up to 1, it is low for a text in none of the languages."""
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = np.frombuffer(_plain(_OTHERS.sub(" ", text)), np.uint8)
            if not len(data):
                continue
            codes = np.concatenate(list(_codes(data)))
            columns = table[codes]
            strange = columns == len(self.grams)
            present = np.zeros(len(self.grams) + 1, bool)
            present[columns] = True
            known = np.flatnonzero(present[:-1])
            out[i] = self.held[:, known].sum(axis=1).max() / (len(known) + len(np.unique(codes[strange])))
        return out


def _plain(text: str) -> bytes:
    return " ".join(text.lower().split()).encode()


def _sampled_grams(labelled: DataFrame, per_language: int) -> dict[str, list[np.ndarray]]:
    """The n-grams of about ``per_language`` different texts of each language, from tasks."""
    rows = labelled.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text", F.xxhash64("text").alias("h"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()
    share = F.pmod("h", F.lit(1 << 30)) / (1 << 30)
    taken = F.lit(False)
    for lang, n in counts:
        taken |= (F.col("lang") == lang) & (share < per_language / max(n, 1))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [grams_of(x.decode()) for x in utf8(batch.column("text"))]
            yield pa.record_batch([batch.column("lang"), batch.column("h"), pa.array(found, pa.list_(pa.int32()))],
                                  names=["lang", "h", "grams"])

    # Copies of a text are one text, however many there are.
    sample = rows.where(taken).dropDuplicates(["lang", "h"]).mapInArrow(work, "lang string, h long, grams array<int>")
    texts: dict[str, list[np.ndarray]] = {}
    for lang, _, grams in sorted(sample.collect(), key=lambda r: r[:2]):
        texts.setdefault(lang, []).append(np.array(grams, np.int32))
    return texts


def learn_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` different texts of each ``lang``, read whole.

    Which are taken depends on a hash of their text alone. ``labelled`` has ``text``
    and ``lang``; rows without either are passed over. Without any other row the model
    knows no language, and every text is ``und``.
    """
    ship_package(labelled.sparkSession)
    texts = _sampled_grams(labelled, per_language)
    if not texts:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32), np.zeros((0, 0), bool), np.zeros((1, 0)))
    held = [grams for own in texts.values() for grams in own[:LANDMARKS]]
    grams = np.unique(np.concatenate(held))
    landmarks = np.zeros((len(held), len(grams)), np.float32)
    for row, codes in zip(landmarks, held):
        row[np.searchsorted(grams, codes)] = 1
    owner = np.repeat(np.arange(len(texts)), [len(own[:LANDMARKS]) for own in texts.values()])
    by_language = np.stack([landmarks[owner == i].any(axis=0) for i in range(len(texts))])
    model = LanguageModel(list(texts), grams, landmarks, by_language, np.zeros(0))
    table = model.table()
    # Nyström features: likenesses times the inverse root of the landmarks' own kernel.
    values, vectors = np.linalg.eigh(model.likeness(held, table).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    every = [t for own in texts.values() for t in own]
    features = np.c_[model.likeness(every, table) @ root, np.ones(len(every))]
    target = np.repeat(np.eye(len(texts)), [len(t) for t in texts.values()], axis=0)
    # Each language counts alike, however many of its texts there are.
    weight = target @ (1 / target.sum(axis=0))
    penalty = _RIDGE * np.eye(features.shape[1]) / len(every)
    solved = np.linalg.solve((features.T * weight) @ features + penalty, (features.T * weight) @ target)
    model.weights = np.r_[root @ solved[:-1], solved[-1:]].astype(np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``familiar`` of every whole text.

    ``score`` (0 to 1) compares the languages with each other; ``familiar`` (0 to 1)
    tells how much of the text's n-grams any of them has. A null text, or one
    without a letter, is ``und`` with 0 for both, as are all if the model knows no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in blocks(batches):
            model = shared.value
            table = model.table() if table is None else table
            texts = [x.decode() for x in utf8(batch.column("text"))]
            known = [bool(model.languages) and any(map(str.isalpha, x)) for x in texts]
            scores = model.scores([grams_of(x) for x in texts], table) if model.languages else np.zeros((len(texts), 1))
            yield pa.record_batch([
                batch.column("doc_id"),
                pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(scores.argmax(axis=1), known)], pa.string()),
                pa.array(np.where(known, scores.max(axis=1), 0).astype(float)),
                pa.array(model.familiar(texts, table) if model.languages else np.zeros(len(texts))),
            ], names=["doc_id", "lang_pred", "score", "familiar"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(work, "doc_id long, lang_pred string, score double, familiar double"))
