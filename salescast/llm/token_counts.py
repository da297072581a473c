"""Token counts of a byte-level BPE tokenizer, mostly without merging.

A text is first parted into pre-tokens. Most of these are strings of the
vocabulary that encode alone as one token; which strings do is settled once per
task for the whole vocabulary, and such pre-tokens count as one without more ado.
Only the distinct rest is merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import blocks, utf8
from salescast.session import ship_package

#: How byte-level BPE tokenizers part a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters beyond those that every version of Unicode classes alike.
_LATER = regex.compile("[^\\x00-\u024f]")

#: Merged pre-tokens that a task remembers before it starts anew.
_REMEMBERED = 400_000


def _special(definition: str) -> list[str]:
    """The added tokens, after a check that the tokenizer parts texts as above."""
    parts = json.loads(definition)
    before = parts["pre_tokenizer"] or {}
    plain = (parts["normalizer"] is None and before.get("type") == "ByteLevel"
             and before.get("use_regex", True) and not before["add_prefix_space"])
    added = parts["added_tokens"]
    if not plain or any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in added):
        raise ValueError("only byte-level BPE tokenizers with plain added tokens are supported")
    return [x["content"] for x in added]


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's own library would."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, decoders

        special = sorted(_special(definition), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._parts = regex.compile(PRE_TOKEN)
        self._tokenizer = Tokenizer.from_str(definition)
        decode = decoders.ByteLevel().decode
        strings = [decode([x]) for x in self._tokenizer.get_vocab(with_added_tokens=False)]
        self._whole = {x: 1 for x, n in zip(strings, self._merged(strings)) if n == 1}
        self._known = dict(self._whole)
        self._alike: dict[str, bool] = {}

    def _merged(self, parts: list[str]) -> list[int]:
        return [len(x) for x in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _parted_alike(self, text: str) -> bool:
        """Whether the library's own Unicode tables part the text as ours do."""
        return all(self._alike.get(x) or self._check(x) for x in set(_LATER.findall(text)))

    def _check(self, char: str) -> bool:
        if char not in self._alike:
            probe = f"a{char}1{char}!{char} "
            parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(probe)
            self._alike[char] = [x[1][1] for x in parts] == [x.end() for x in self._parts.finditer(probe)]
        return self._alike[char]

    def counts(self, texts: list[str]) -> list[int]:
        extra, parted = [], []
        for text in texts:
            if not self._parted_alike(text):
                extra.append(self._merged([text])[0])
                parted.append([])
                continue
            pieces = self._special.split(text) if self._special else [text]
            extra.append(len(pieces) - 1)
            parted.append([x for piece in pieces for x in self._parts.findall(piece)])
        if len(self._known) > len(self._whole) + _REMEMBERED:
            self._known = dict(self._whole)
        rest = [x for x in set().union(*parted) if x not in self._known]
        self._known.update(zip(rest, self._merged(rest)))
        return [n + sum(map(self._known.__getitem__, x)) for n, x in zip(extra, parted)]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every whole text.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, read on
    the driver and sent to the tasks (a few megabytes). No begin or end token is
    counted; the string of an added token counts as that token, as the library
    has it by default. A null text is empty and has no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in blocks(batches):
            counter = counter or TokenCounter(definition.value)
            texts = utf8(batch.column("text"))
            yield pa.record_batch([
                batch.column("doc_id"), pa.array([len(x) for x in texts], pa.int64()),
                pa.array(counter.counts([x.decode() for x in texts]), pa.int64()),
            ], names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(work, "doc_id long, n_bytes long, n_tokens long"))
