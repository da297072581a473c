"""Benchmark passages in documents, found with suffix arrays.

Each task turns its documents, block by block, into a suffix array: the places
in the text sorted by the words that follow. Every suffix of a benchmark item is
looked up in it by binary search, which gives all places where its next words
stand verbatim. Places whose first words begin no item suffix cannot match and
are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import Words, blocks, runs_of, utf8
from salescast.session import ship_package

WINDOW = 13
#: Characters of benchmark text that a task searches for at once; a longer item stands alone.
MAX_ITEM_CHARS = 5_000_000
#: A document is contaminated if at least one in so many of its words is hit.
HIT_ONE_IN = 20
_LEAD = 4

#: Bytes that part words: ASCII other than letters and digits. Capitals are lowered first.
_APART = np.ones(256, bool)
_APART[np.r_[48:58, 65:91, 97:123, 128:256]] = False

_RESULT = ("doc_id {}, n_words long, n_hit long, item_ids array<string>, "
           "longest int, hits array<struct<start:int,size:int>>")


def _words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    words = Words([x.lower() for x in texts], _APART)
    return words, words.hashes()


class Items:
    """The distinct windows of benchmark items and which items hold them.

    An item with fewer words than a window is one window. Window ``w`` is held by
    the items ``held[first[w]:first[w + 1]]``, each once.
    """

    def __init__(self, names: list[str | None], texts: list[bytes]) -> None:
        words, hashes = _words(texts)
        place = np.arange(len(hashes)) - words.first[words.text]
        left = words.first[words.text + 1] - np.arange(len(hashes))
        at = np.flatnonzero((left >= WINDOW) | (place == 0))
        rows, inverse = np.unique(_ahead(hashes, words, at), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([inverse.ravel(), words.text[at]], axis=1), axis=0)
        self.names = np.array(names, object)
        self.suffixes = rows
        self.sizes = np.zeros(len(rows), np.int64)
        self.sizes[inverse] = np.minimum(left[at], WINDOW)
        self.held = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
        self.lead = int(min(_LEAD, self.sizes.min())) if len(rows) else 0
        bits = max(20, 3 + len(rows).bit_length())
        self._mask = np.uint64((1 << bits) - 1)
        self._leads = np.zeros(1 << bits, bool)
        self._lead_of = np.zeros(0, np.uint64)
        if len(rows):
            leads = runs_of(np.ascontiguousarray(rows[:, :self.lead]).ravel(), self.lead)[::self.lead]
            self._lead_of = leads & self._mask
            self._leads[self._lead_of] = True

    def named(self, windows: np.ndarray) -> list[str]:
        """The items that hold any of the windows, sorted; those without a name are left out."""
        held = [self.held[self.first[w]:self.first[w + 1]] for w in np.unique(windows)]
        return sorted({self.names[i] for i in np.unique(np.concatenate(held))} - {None})

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the first words of a window may stand, and the windows that may."""
        leads = runs_of(hashes, self.lead) & self._mask
        places = np.flatnonzero(self._leads[leads])
        seen = np.zeros(len(self._leads), bool)
        seen[leads[places]] = True
        return places, np.flatnonzero(seen[self._lead_of])


def _ahead(hashes: np.ndarray, words: Words, places: np.ndarray) -> np.ndarray:
    """The hashes of the next words of each place; 0 behind the end of its text."""
    at = places[:, None] + np.arange(WINDOW)
    inside = at < words.first[words.text[places] + 1][:, None]
    return np.where(inside, hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else 0, np.uint64(0))


class SuffixArray:
    """Places of a block sorted by the hashes of their next words."""

    def __init__(self, hashes: np.ndarray, words: Words, places: np.ndarray) -> None:
        rows = _ahead(hashes, words, places)
        order = np.lexsort(rows.T[::-1])
        self.places, self._rows = places[order], rows[order]

    def bounds(self, suffixes: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
        """For each suffix the first place that doesn't sort before its words, or
        with ``after`` the first that sorts behind all that start with them."""
        low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(self.places))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            rows = self._rows[np.minimum(middle, len(self.places) - 1)]
            differs = (rows != suffixes) & (np.arange(WINDOW) < sizes[:, None])
            first = differs.argmax(axis=1)
            at = np.arange(len(suffixes))
            before = np.where(differs.any(axis=1), rows[at, first] < suffixes[at, first], after)
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low


def _matches(words: Words, hashes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Places in the block where a window stands, and the window's number."""
    if not len(items.sizes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, windows = items.candidates(hashes)
    if not len(places):
        return places, places
    array = SuffixArray(hashes, words, places)
    low, high = (array.bounds(items.suffixes[windows], items.sizes[windows], after) for after in (False, True))
    found = high - low
    window = np.repeat(np.arange(len(found)), found)
    rank = np.arange(len(window)) + np.repeat(low - np.cumsum(found) + found, found)
    return array.places[rank], windows[window]


def _search(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words, hashes = _words(utf8(batch.column("text")))
        places, windows = _matches(words, hashes, items)
        sizes = items.sizes[windows]
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, places, 1)
        np.add.at(cover, places + sizes, -1)
        hit = np.cumsum(cover)[:-1] > 0
        before = np.concatenate([[0], np.cumsum(hit)])
        order = np.argsort(words.text[places], kind="stable")
        windows, owners = windows[order], words.text[places][order]
        names, longest, hits = [], [], []
        for text in range(batch.num_rows):
            first, end = np.searchsorted(owners, [text, text + 1])
            low, high = words.first[text:text + 2]
            edges = np.flatnonzero(np.diff(hit[low:high], prepend=False, append=False)) if end > first else np.zeros(0, int)
            names.append(items.named(windows[first:end]) if end > first else [])
            longest.append(int((edges[1::2] - edges[::2]).max(initial=0)))
            hits.append([{"start": int(a), "size": int(b - a)} for a, b in zip(edges[::2], edges[1::2])])
        yield pa.record_batch([
            batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(before[words.first])),
            pa.array(names, pa.list_(pa.string())), pa.array(longest, pa.int32()),
            pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())]))),
        ], names=["doc_id", "n_words", "n_hit", "item_ids", "longest", "hits"])


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """All items in blocks of up to ``MAX_ITEM_CHARS``, at least one block."""
    names, texts, size = [], [], 0
    wanted = benchmark.where("length(text) > 0").select(F.col("item_id").cast("string"), "text")
    for name, text in wanted.toLocalIterator():
        if texts and size + len(text) > MAX_ITEM_CHARS:
            yield Items(names, texts)
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text.encode())
        size += len(text)
    yield Items(names, texts)


def _found(texts: DataFrame, items: Broadcast[Items], key: str = "long") -> DataFrame:
    return texts.mapInArrow(lambda batches: _search(batches, items.value), _RESULT.format(key))


def _found_in_turn(texts: DataFrame, parts: list[Broadcast[Items]]) -> DataFrame:
    """What ``_found`` gives for the items of all parts together.

    Hits depend on the text alone, so its digest joins those of the parts: ids may
    be missing or repeated.
    """
    keyed = texts.select(F.struct("doc_id", F.sha2("text", 256).alias("digest")).alias("doc_id"), "text")
    first, *others = (_found(keyed, items, "struct<doc_id:long,digest:string>") for items in parts)
    more = (reduce(DataFrame.unionAll, others).where("n_hit > 0").groupBy(F.col("doc_id.digest").alias("same"))
            .agg(F.flatten(F.collect_set("item_ids")).alias("more_ids"),
                 F.flatten(F.collect_set("hits")).alias("more_hits")))
    both = "flatten(filter(array({}, {}), x -> x IS NOT NULL))"
    return (first.join(more, F.col("doc_id.digest") == F.col("same"), "left")
            .withColumn("places", F.expr("array_sort(array_distinct(flatten(transform("
                                         f"{both.format('hits', 'more_hits')}, "
                                         "h -> sequence(h.start, h.start + h.size - 1)))))"))
            .withColumn("starts", F.expr("filter(places, (p, i) -> i = 0 OR get(places, i - 1) < p - 1)"))
            .withColumn("ends", F.expr("filter(places, (p, i) -> coalesce(get(places, i + 1) > p + 1, true))"))
            .selectExpr("doc_id.doc_id", "n_words", "cast(size(places) AS long) AS n_hit",
                        f"array_sort(array_distinct({both.format('item_ids', 'more_ids')})) AS item_ids",
                        "coalesce(array_max(zip_with(starts, ends, (a, b) -> b - a + 1)), 0) AS longest",
                        "zip_with(starts, ends, (a, b) -> struct(a AS start, b - a + 1 AS size)) AS hits"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where the words of benchmark items stand in each document.

    Words are runs of ASCII letters and digits and all other characters beyond
    ASCII, in lower case (A to Z). A word is hit inside any verbatim occurrence of
    13 consecutive words of an item, or of a whole item that has fewer. Returns for
    every row ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (the items found, as
    sorted strings), ``longest`` (words of the longest run that is hit), ``hits``
    (all such runs) and ``contaminated``: whether at least 5 % of the words are hit.

    Null and empty texts have no words and match nothing. An item without
    ``item_id`` counts for its hits only. The items are sent to every task, in
    blocks of up to 5 million characters; all documents are searched for each block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = [spark.sparkContext.broadcast(items) for items in _item_blocks(benchmark)]
    found = _found(texts, parts[0]) if len(parts) == 1 else _found_in_turn(texts, parts)
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 AND {HIT_ONE_IN} * n_hit >= n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold little or no benchmark text, with all their
    columns. Rows without ``doc_id`` cannot be named and stay."""
    found = find_benchmark_text(docs, benchmark).where("contaminated")
    gone = found.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
