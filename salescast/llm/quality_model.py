"""A quality score learned from whole documents, given by their passages.

Labels say of a document that it is good or bad, not where. Each passage is
encoded on its own; learned gates decide how much attention it gets, and the
weighted mean of the passages is scored (attention-based multiple-instance
learning).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import Words, blocks, utf8
from salescast.session import ship_package

#: Words of a passage.
PASSAGE = 100
#: Labelled documents that the model is fitted on, about.
FITTED = 3_000
#: Numbers that describe a passage.
_MEASURES = 131
_WIDTH = 24
_STEPS = 300
_RATE = 0.02
_DECAY = 1e-4


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What is measured of every passage, and how many passages each text has.

    The shares of each ASCII character and of all others among the passage's
    characters, the share of its words that stand there for the first time, and
    the mean length of its words.
    """
    words = Words(texts)
    counts = np.diff(words.first)
    sizes = -(-counts // PASSAGE)
    place = np.arange(len(words.text)) - words.first[words.text]
    passage = (np.cumsum(sizes) - sizes)[words.text] + place // PASSAGE
    n = int(sizes.sum())
    lengths = words.ends - words.starts
    total = np.maximum(np.bincount(passage, lengths, n), 1)
    owner = np.repeat(passage, lengths)
    offsets = np.cumsum(lengths) - lengths
    at = np.arange(len(owner)) + np.repeat(words.starts - offsets, lengths)
    kinds = np.minimum(words.buffer[at], 128).astype(np.int64)
    shares = np.bincount(owner * 129 + kinds, minlength=n * 129).reshape(n, 129) / total[:, None]
    hashes = words.hashes()
    order = np.lexsort((hashes, passage))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    held = np.maximum(np.bincount(passage, minlength=n), 1)
    fresh = np.bincount(passage[order][new], minlength=n) / held
    return np.c_[np.sqrt(shares), fresh, np.log(total / held + 1)], sizes


class QualityModel:
    """An encoder of passages, gated attention over them and a logistic score."""

    def __init__(self, features: np.ndarray) -> None:
        self.learned = False
        random = np.random.default_rng(7)
        width = features.shape[1]
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.01
        shapes = {"encode": (width, _WIDTH), "shift": (_WIDTH,), "look": (_WIDTH, _WIDTH),
                  "gate": (_WIDTH, _WIDTH), "attend": (_WIDTH,), "score": (_WIDTH,), "bias": (1,)}
        self.weights = {k: random.normal(0, 1 / np.sqrt(v[0]), v) for k, v in shapes.items()}

    def _forward(self, features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """``sizes`` are above zero."""
        w = self.weights
        heads = np.cumsum(sizes) - sizes
        encoded = np.tanh((features - self.mean) / self.scale @ w["encode"] + w["shift"])
        look = np.tanh(encoded @ w["look"])
        gate = 1 / (1 + np.exp(-encoded @ w["gate"]))
        force = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
        attention = force / np.repeat(np.add.reduceat(force, heads), sizes)
        bag = np.add.reduceat(encoded * attention[:, None], heads)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["bias"], -30, 30)))
        return encoded, look, gate, attention, bag, score

    def scores(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The score of every text; 0 for one without passages, 0.5 for all if nothing was learned."""
        if not self.learned:
            return np.full(len(sizes), 0.5)
        out = np.zeros(len(sizes))
        if (some := sizes > 0).any():
            out[some] = self._forward(features, sizes[some])[-1]
        return out

    def fit(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> None:
        """Least log loss by gradient steps (Adam), either label counting alike."""
        self.learned = True
        w = self.weights
        scaled = (features - self.mean) / self.scale
        heads = np.cumsum(sizes) - sizes
        share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
        first = {k: np.zeros_like(v) for k, v in w.items()}
        second = {k: np.zeros_like(v) for k, v in w.items()}
        for step in range(1, _STEPS + 1):
            encoded, look, gate, attention, bag, score = self._forward(features, sizes)
            error = (score - labels) * share
            to_bag = np.repeat(error[:, None] * w["score"], sizes, axis=0)
            pull = (to_bag * encoded).sum(axis=1)
            pull -= np.repeat(np.add.reduceat(attention * pull, heads), sizes)
            force = (attention * pull)[:, None] * w["attend"]
            to_look = force * gate * (1 - look**2)
            to_gate = force * look * gate * (1 - gate)
            to_code = attention[:, None] * to_bag + to_look @ w["look"].T + to_gate @ w["gate"].T
            to_code *= 1 - encoded**2
            slopes = {
                "encode": scaled.T @ to_code, "shift": to_code.sum(axis=0), "look": encoded.T @ to_look,
                "gate": encoded.T @ to_gate, "attend": (look * gate).T @ (attention * pull),
                "score": bag.T @ error, "bias": error.sum(keepdims=True),
            }
            for k, slope in slopes.items():
                slope = slope + _DECAY * w[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                w[k] = w[k] - _RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of labelled documents, as numbers one after another."""
    for batch in blocks(batches, limit=2_000_000):
        features, sizes = passages(utf8(batch.column("text")))
        ends = np.concatenate([[0], np.cumsum(sizes * _MEASURES)]).astype(np.int32)
        flat = pa.ListArray.from_arrays(pa.array(ends), pa.array(features.astype(np.float32).ravel()))
        yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), flat], names=["doc_id", "quality", "measures"])


def learn_quality(docs: DataFrame, labels: DataFrame, fitted: int = FITTED) -> QualityModel:
    """Fit on about ``fitted`` labelled documents, at most twice as many, read whole.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); the sample depends on a
    hash of ``doc_id``. Of documents labelled both ways the lower label counts.
    Tasks measure the passages; only these numbers are fitted on. Unless there are
    documents of both labels, nothing is learned and every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality"))
    share = fitted / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = (docs.where("length(text) > 0").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(chosen, "doc_id").select("doc_id", "quality", "text").limit(2 * fitted)
            .mapInArrow(_measured, "doc_id long, quality int, measures array<float>").where("size(measures) > 0").collect())
    rows.sort()
    target = np.array([r.quality for r in rows], float)
    if len(set(target)) < 2:
        return QualityModel(np.zeros((1, _MEASURES)))
    features = np.concatenate([np.array(r.measures) for r in rows]).reshape(-1, _MEASURES)
    model = QualityModel(features)
    model.fit(features, np.array([len(r.measures) // _MEASURES for r in rows]), target)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    A null text or one without words has no passages and scores 0, or 0.5 as all do if
    the model has learned nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=2_000_000):
            scores = shared.value.scores(*passages(utf8(batch.column("text"))))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(work, "doc_id long, score double"))
