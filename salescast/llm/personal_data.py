"""Personal data in documents: patterns, and a skip-chain random field.

Patterns find e-mail and IP addresses, card and phone numbers that are whole. The
field labels the tokens around them that hold a digit or an ``@``: neighbours
influence each other, and so do distant tokens that repeat the same digits or
letters, by belief propagation over the whole document. So a number that is
written out once is also found where it is cut short or lacks its sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import blocks, utf8
from salescast.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Documents with digits that the field is fitted on, about.
FITTED = 2_000
#: How sure the field must be of a span that no pattern finds.
LEAST_BELIEF = 0.9

_TOKEN = re.compile(r"\S+")
_TELLING = re.compile(r"[0-9@]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

#: Numbers that describe the shape of a token.
_SHAPES = 13

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of what the patterns find, by kind and start."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        # What stands before the sign, read backwards, so long texts take linear time.
        start = at - _LOCAL.match(text[end:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    for m in _IP.finditer(text):
        parts = [x.lstrip("0") or "0" for x in m[0].split(".")]
        if all(len(x) <= 3 and int(x) <= 255 for x in parts):
            found.append((1, *m.span()))
    for kind, pattern, low, high in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NO_DIGIT.sub("", m[0])
            if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


class Graph:
    """The telling tokens of some texts, what speaks for their labels, and which
    influence each other: neighbours (0) and the next alike one of a text (1)."""

    def __init__(self, texts: list[str]) -> None:
        self.tokens: list[Span] = []
        self.shapes: list[list[float]] = []
        self.links: list[Span] = []
        for text_at, text in enumerate(texts):
            last, seen = -1, {}
            for m in _TOKEN.finditer(text) if _TELLING.search(text) else ():
                word = m[0]
                if not _TELLING.search(word):
                    last = -1
                    continue
                node = len(self.tokens)
                self.tokens.append((text_at, *m.span()))
                digits = _NO_DIGIT.sub("", word)
                n = len(digits)
                self.shapes.append([
                    1, "@" in word, word.count(".") == 3, word[0] == "+", "(" in word, "-" in word,
                    any(x.isalpha() for x in word), n < 4, 4 <= n < 9, 9 <= n < 13, 13 <= n < 20, n > 19,
                    13 <= n < 20 and _luhn(digits)])
                if last >= 0:
                    self.links.append((last, node, 0))
                last = node
                key = digits[-7:] if n > 6 else word.lower()
                if key in seen:
                    self.links.append((seen[key], node, 1))
                seen[key] = node


def example(text: str) -> tuple[list[float], list[int], list[int]]:
    """What the field learns from a text: the shapes of its tokens, one after another,
    the kind that the patterns give each (0 for none) and its links."""
    graph, spans = Graph([text]), sorted((a, b, k) for k, a, b in pattern_spans(text))
    kinds, at = [], 0
    for _, start, end in graph.tokens:
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        kinds.append(spans[at][2] + 1 if at < len(spans) and spans[at][0] < end else 0)
    return [float(x) for shape in graph.shapes for x in shape], kinds, [x for link in graph.links for x in link]


class PersonalDataField:
    """Weights of token shapes and the pull between linked labels."""

    def __init__(self, texts: list[str] = ()) -> None:
        """Fit on what the patterns find in ``texts``."""
        labels = len(KINDS) + 1
        self.weights, self.pull = np.zeros((_SHAPES, labels)), np.zeros((2, labels, labels))
        self.weights[0, 0] = 5.0
        self.fit([example(x) for x in texts])

    def fit(self, examples: list[tuple[list[float], list[int], list[int]]]) -> None:
        """Learn from the shapes, kinds and links of the tokens of some texts."""
        labels = len(KINDS) + 1
        shapes = np.concatenate([np.zeros(0), *(np.array(x[0], float) for x in examples)]).reshape(-1, _SHAPES)
        target = np.concatenate([np.zeros(0, int), *(np.array(x[1], int) for x in examples)])
        if not len(target):
            return
        before = np.cumsum([0, *(len(x[1]) for x in examples)])
        links = np.concatenate([np.array(x[2], int).reshape(-1, 3) + [n, n, 0] for x, n in zip(examples, before)])
        wanted = np.eye(labels)[target]
        for _ in range(300):
            force = np.exp(shapes @ self.weights)
            error = force / force.sum(axis=1, keepdims=True) - wanted
            self.weights -= shapes.T @ error / len(target) + 1e-4 * self.weights
        # How much more often than by chance two linked tokens have these labels.
        share = (wanted.sum(axis=0) + 1) / (len(target) + labels)
        for kind in (0, 1):
            pairs = np.full((labels, labels), 0.1) + 5 * np.outer(share, share)
            one, other = target[links[links[:, 2] == kind, :2]].T
            np.add.at(pairs, (np.r_[one, other], np.r_[other, one]), 1)
            self.pull[kind] = np.log(pairs / pairs.sum() / np.outer(share, share)).clip(-4, 4)

    def beliefs(self, graph: Graph, rounds: int = 12) -> np.ndarray:
        """The probability of each label of each token, by loopy message passing."""
        own = np.array(graph.shapes, float) @ self.weights
        total = own
        if graph.links:
            one, other, kind = np.array(graph.links).T
            source, target = np.r_[one, other], np.r_[other, one]
            pull = self.pull[np.r_[kind, kind]]
            back = np.roll(np.arange(len(source)), len(one))
            said = np.zeros((len(source), own.shape[1]))
            for _ in range(rounds):
                heard = (total[source] - said[back])[:, :, None] + pull
                top = heard.max(axis=1)
                new = top + np.log(np.exp(heard - top[:, None]).sum(axis=1))
                said = 0.5 * said + 0.5 * (new - new.max(axis=1, keepdims=True))
                total = own.copy()
                np.add.at(total, target, said)
        force = np.exp(total - total.max(axis=1, keepdims=True))
        return force / force.sum(axis=1, keepdims=True)

    def spans(self, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """For each text what the patterns find, and that with what the field adds."""
        base = [pattern_spans(x) if _TELLING.search(x) else [] for x in texts]
        graph = Graph(texts)
        every = [list(x) for x in base]
        if graph.tokens:
            beliefs = self.beliefs(graph)
            beside = {b for a, b, kind in graph.links if kind == 0}
            last = None
            for node in np.flatnonzero(beliefs[:, 1:].max(axis=1) >= LEAST_BELIEF).tolist():
                text, start, end = graph.tokens[node]
                if not any(a < end and start < b for _, a, b in base[text]):
                    while not texts[text][end - 1].isalnum() and end - 1 > start:
                        end -= 1
                    kind = int(beliefs[node, 1:].argmax())
                    if last == (node - 1, kind) and node in beside:
                        start = every[text].pop()[1]  # neighbours of one kind are one number
                    every[text].append((kind, start, end))
                    last = (node, kind)
        return base, [sorted(x) for x in every]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        columns = zip(*(example(x.decode()) for x in utf8(batch.column("text"))))
        yield pa.record_batch([batch.column("h"), *(pa.array(c, pa.list_(t)) for c, t in zip(columns, (pa.float32(), pa.int32(), pa.int32())))],
                              names=["h", "shapes", "kinds", "links"])


def learn_personal_data(docs: DataFrame) -> PersonalDataField:
    """A field fitted on about ``FITTED`` different texts with a digit or an ``@``, read whole.

    Tasks describe their tokens; texts don't leave them. Without such texts the field
    adds nothing to the patterns.
    """
    ship_package(docs.sparkSession)
    rows = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("h"), "text")
    share = min(1.0, FITTED / max(rows.agg(F.approx_count_distinct("h")).first()[0], 1))
    sample = (rows.where(F.pmod("h", F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["h"])
              .mapInArrow(_examples, "h long, shapes array<float>, kinds array<int>, links array<int>").collect())
    field = PersonalDataField()
    field.fit([tuple(r)[1:] for r in sorted(sample)])
    return field


_FOUND = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, field: PersonalDataField) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every whole text.

    Both are lists of kind, start and end (in characters, the end not included),
    by kind and start: what the patterns find, and that with what the field adds.
    A null text is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def named(spans: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in x] for x in spans], kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = shared.value.spans([x.decode() for x in utf8(batch.column("text"))])
            yield pa.record_batch([batch.column("doc_id"), *map(named, found)], names=["doc_id", "base", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(work, f"doc_id long, base {_FOUND}, spans {_FOUND}"))


def mask_personal_data(docs: DataFrame, field: PersonalDataField) -> DataFrame:
    """``docs`` with ``[kind]`` in place of each span; other columns and null texts stay."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(field)

    def masked(text: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b in spans):
            if end > done:
                parts += [text[done:max(start, done)], f"[{KINDS[kind]}]" if start >= done else ""]
                done = end
        return "".join([*parts, text[done:]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            column = batch.column("text")
            texts = [x.decode() for x in utf8(column)]
            out = [masked(t, s) if s else t for t, s in zip(texts, shared.value.spans(texts)[1])]
            valid = column.is_valid().to_pylist()
            new = pa.array([t if v else None for t, v in zip(out, valid)], column.type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", new)

    return docs.mapInArrow(work, docs.schema)
