"""Removal of passages that an earlier document already holds.

A window is a fixed number of consecutive words. Consecutive windows of a
document that share their minimiser (the four-word run with the smallest hash)
travel as one packed string to the minimiser's bucket, so every copy of a window
meets there although its words are sent about three times, not thirteen. Sorting
a bucket's windows shows which ones start in an earlier document. As a copy also
shares the minimiser, only strings whose minimiser occurs in two documents are
packed at all; numbers alone find those first. Windows of a very frequent minimiser are
dealt by a hash of all their words instead, so that no bucket outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import Words, blocks, runs_of, utf8
from salescast.session import new_work_path, ship_package

WINDOW = 13
_ANCHOR = 4
#: A minimiser with a greater share of all runs is split, so at most 1,000 are.
HEAVY_SHARE = 0.001
_SECOND = 0xA0761D6478BD642F
_NOTHING = np.zeros(0, np.int64)


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width * 2 <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    shift = length - width
    return np.minimum(values[:-shift], values[shift:]) if shift else values


def _later(low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows, given by 128 bits of hash, also start in a document with a
    smaller id, and one position of each distinct window: that of its smallest id."""
    order = np.lexsort((ids, low))
    l, h = low[order], high[order]
    new = np.ones(len(order), bool)
    new[1:] = (l[1:] != l[:-1]) | (h[1:] != h[:-1])
    heads = order[new]
    out = np.empty(len(order), bool)
    out[order] = ids[order] > ids[heads][np.cumsum(new) - 1]
    return out, heads


def _spans(words: Words, ids: np.ndarray, found: np.ndarray,
           offsets: np.ndarray = _NOTHING) -> pa.RecordBatch:
    """One row for each run of found windows: the words they cover in the
    document, and a digest of these words. ``offsets`` is where each text starts
    in its document."""
    text = words.text[:len(found)]
    parted = np.append(True, text[1:] != text[:-1])
    begin = np.flatnonzero(found & (parted | ~np.append(False, found[:-1])))
    last = np.flatnonzero(found & (np.append(parted[1:], True) | ~np.append(found[1:], False)))
    start = begin - words.first[text[begin]]
    if len(offsets):
        start = start + offsets[text[begin]]
    data = memoryview(words.buffer)
    digests = [xxhash.xxh64_intdigest(data[a:b]) for a, b in
               zip(words.starts[begin].tolist(), words.ends[last + WINDOW - 1].tolist())]
    return pa.record_batch([
        pa.array(ids[begin]), pa.array(start.astype(np.int32)),
        pa.array((last - begin + WINDOW).astype(np.int32)),
        pa.array(np.array(digests, np.uint64).view(np.int64)),
    ], names=["id", "start", "size", "digest"])


def _spaced(text: bytes) -> bytes:
    return b" ".join(text.split())


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of windows with one minimiser, without their words.

    Windows that an earlier document of the same block holds are settled here
    and leave as spans with a digest, so thousands of copies leave a block as one.
    """
    for batch in blocks(batches):
        words = Words([_spaced(x) for x in utf8(batch.column("text"))])
        count = len(words.starts) - WINDOW + 1
        if count <= 0:
            continue
        whole = words.text[:count] == words.text[WINDOW - 1:]
        where = np.flatnonzero(whole)
        ids = batch.column("id").to_numpy()[words.text[:count]]
        hashes = words.hashes()
        settled = np.zeros(count, bool)
        settled[where] = _later(runs_of(hashes, WINDOW)[where],
                                runs_of(hashes, WINDOW, _SECOND)[where], ids[where])[0]
        spans = _spans(words, ids, settled)
        yield spans.add_column(0, "anchor", pa.array(np.arange(spans.num_rows)))
        least = _sliding_min(runs_of(hashes, _ANCHOR), WINDOW - _ANCHOR + 1)
        open_ = whole & ~settled
        edge = np.ones(count, bool)
        edge[1:] = ((least[1:] != least[:-1]) | (open_[1:] != open_[:-1])
                    | (words.text[1:count] != words.text[:count - 1]))
        begin = np.flatnonzero(edge)
        end = np.append(begin[1:], count)
        begin, end = begin[open_[begin]], end[open_[begin]]
        yield pa.record_batch([
            pa.array(least[begin].view(np.int64)), pa.array(ids[begin]),
            pa.array((begin - words.first[words.text[begin]]).astype(np.int32)),
            pa.array((end - begin + WINDOW - 1).astype(np.int32)),
            pa.nulls(len(begin), pa.int64()),
        ], names=["anchor", "id", "start", "size", "digest"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs whose minimiser occurs in two documents, and all settled spans.

    Rows come sorted by minimiser and id. Those of one minimiser wait only as
    long as they are all of one document.
    """
    waiting, shared = None, None
    for batch in batches:
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        anchors, ids = batch.column("anchor").to_numpy(), batch.column("id").to_numpy()
        if not len(anchors):
            continue
        heads = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        tails = np.append(heads[1:], len(anchors)) - 1
        several = (ids[heads] != ids[tails]) | (anchors[heads] == shared)
        keep = np.repeat(several, tails - heads + 1)
        keep |= batch.column("digest").is_valid().to_numpy(zero_copy_only=False)
        yield batch.filter(pa.array(keep))
        shared = anchors[-1] if several[-1] else None
        waiting = None if several[-1] else batch.slice(heads[-1]).filter(pa.array(~keep[heads[-1]:]))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each run, for the bucket of its minimiser; if that is heavy, the words of
    each window, for a bucket of their own."""
    for batch in blocks(batches):
        buckets, ids, starts, packed = [], [], [], []
        for key, text, runs in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")),
                                   batch.column("runs").to_pylist()):
            words = text.split() if runs else []
            for run in runs or ():
                size = WINDOW if run["heavy"] else run["size"]
                for start in range(run["start"], run["start"] + run["size"] - size + 1):
                    packed.append(b" ".join(words[start:start + size]))
                    buckets.append(xxhash.xxh64_intdigest(packed[-1]) - (1 << 63) if run["heavy"] else run["anchor"])
                    ids.append(key)
                    starts.append(start)
        yield pa.record_batch([pa.array(buckets, pa.int64()), pa.array(ids, pa.int64()),
                               pa.array(starts, pa.int32()), pa.array(packed, pa.binary())],
                              names=["bucket", "id", "start", "words"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated words from packed strings sorted by bucket and id.

    Only the distinct windows of the bucket at hand are kept from one block to
    the next; their ids are the smallest, as a bucket comes in order of id.
    """
    bucket, low, high, ids = None, *(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64))
    for batch in blocks(batches, "words"):
        words = Words(utf8(batch.column("words")))
        count = max(0, len(words.starts) - WINDOW + 1)
        whole = np.flatnonzero(words.text[:count] == words.text[WINDOW - 1:][:count])
        if not len(whole):
            continue
        buckets = batch.column("bucket").to_numpy()
        hashes = words.hashes()
        own = batch.column("id").to_numpy()[words.text[:count]]
        if buckets[0] != bucket:
            low, high, ids = low[:0], high[:0], ids[:0]
        kept = len(low)
        low = np.concatenate([low, runs_of(hashes, WINDOW)[whole]])
        high = np.concatenate([high, runs_of(hashes, WINDOW, _SECOND)[whole]])
        ids = np.concatenate([ids, own[whole]])
        later, heads = _later(low, high, ids)
        found = np.zeros(count, bool)
        found[whole] = later[kept:]
        yield _spans(words, own, found, batch.column("start").to_numpy())
        bucket = buckets[-1]
        last = np.concatenate([np.full(kept, buckets[0]), buckets[words.text[whole]]]) == bucket
        heads = heads[last[heads]]
        low, high, ids = low[heads], high[heads], ids[heads]


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the words of their spans."""
    for batch in blocks(batches):
        sizes, gone, kept = [], [], []
        for text, spans in zip(utf8(batch.column("text")), batch.column("spans").to_pylist()):
            words = text.split()
            drop = bytearray(len(words))
            for span in spans or ():
                low, high = span["start"], span["start"] + span["size"]
                # Rows that share an id have their spans together: a span counts
                # where its words stand.
                own = xxhash.xxh64_intdigest(b" ".join(words[low:high]))
                if own == span["digest"] % (1 << 64):
                    drop[low:high] = b"\1" * (high - low)
            sizes.append(len(words))
            gone.append(sum(drop))
            kept.append(b" ".join(w for w, d in zip(words, drop) if not d))
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                               pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                              names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Each document without the words that an earlier document already holds.

    A word goes if a window of 13 words over it also starts in a document with a
    smaller ``doc_id``; windows are judged on the texts as they come. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words that stay
    joined by one space, for every row.

    Words are parted by ASCII white space. A null text has no words. Rows with
    the same ``doc_id`` don't count as earlier than each other; a row without
    one stays whole and removes nothing elsewhere. No task needs more memory
    than a block of text and the distinct windows of one bucket. Buckets of minimisers with
    over ``heavy_share`` of all runs are split, which changes no result. The runs that
    may repeat are written to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    outline = rows.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text").mapInArrow(
        _outline, "anchor long, id long, start int, size int, digest long")
    path = new_work_path(spark, "shared-runs")
    (outline.repartition("anchor").sortWithinPartitions("anchor", "id")
     .mapInArrow(_shared, outline.schema).write.parquet(path))
    shared = spark.read.parquet(path)
    open_ = shared.where("digest IS NULL")
    heavy = open_.groupBy("anchor").count().where(F.col("count") > heavy_share * open_.count()).select("anchor", F.lit(True).alias("heavy"))
    # Fewer than 1 / heavy_share rows.
    runs = (open_.join(F.broadcast(heavy), "anchor", "left").groupBy(F.col("id").alias("run_id"))
            .agg(F.collect_list(F.struct("anchor", "start", "size", "heavy")).alias("runs")))
    # Both joins deal the texts by doc_id, so Spark shuffles them once.
    packed = rows.join(runs, rows["doc_id"] == runs["run_id"], "left").select(
        "doc_id", "text", "runs").mapInArrow(_pack, "bucket long, id long, start int, words binary")
    found = (packed.repartition("bucket").sortWithinPartitions("bucket", "id")
             .mapInArrow(_settle, "id long, start int, size int, digest long"))
    spans = (found.union(shared.where("digest IS NOT NULL").select(found.columns))
             .groupBy("id").agg(F.collect_list(F.struct("start", "size", "digest")).alias("spans")))
    return (rows.join(spans, rows["doc_id"] == spans["id"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_strip, "doc_id long, n_words long, n_removed long, kept_text string"))
