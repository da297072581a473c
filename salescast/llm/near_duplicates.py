"""Near duplicates by SimHash fingerprints, with a pigeonring filter.

A fingerprint is a ring of 16 segments of 4 bits. If two fingerprints differ in
at most 3 bits, some chain of consecutive segments keeps within its share of
those bits at every length: no difference in the first 5 segments, one in 10,
two in 15. The first 5 segments are the key on which candidates meet; the longer
chains prune them before the whole distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import connected
from salescast.llm.texts import blocks, utf8
from salescast.session import new_work_path, ship_package

SHINGLE = 3
MAX_BITS = 3
_SEGMENTS = 16
_WIDTH = 64 // _SEGMENTS
#: Groups above this size are searched from member to member, not pair by pair.
_SMALL_GROUP = 32


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64 bits that over half of the text's shingle hashes have set."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), 42) for x in runs], ">u8")
    counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row."""
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [simhash(x, shingle) for x in utf8(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"),
                                   pa.array(np.array(found, np.uint64).view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(work, "doc_id long, fingerprint long"))


def _turned(values: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
    """The ring of bits read from another start."""
    bits = np.asarray(bits, np.uint64)
    return (values << bits) | (values >> ((np.uint64(64) - bits) % np.uint64(64)))


def _near(one: np.ndarray, other: np.ndarray, limit: int) -> np.ndarray:
    """Which pairs keep within the budget of every longer chain and in all.

    Both come turned so that the chain's start is on top."""
    differ = one ^ other
    near = np.ones(len(differ), bool)
    for budget in range(1, limit + 1):
        segments = (_SEGMENTS * (budget + 1) - 1) // limit if budget < limit else _SEGMENTS
        left = np.flatnonzero(near)
        near[left] = np.bitwise_count(differ[left] >> np.uint64(64 - _WIDTH * segments)) <= budget
    return near


def _links(values: np.ndarray, group: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked values that join each group's near ones.

    ``group`` numbers the groups in order. Small groups are compared at each
    distance of positions. In a large one, what a member reaches is taken out of
    what is left to reach, so a crowd of near copies costs little more than
    its size and no pair is held.
    """
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(heads, len(group)))
    one, other = [], []
    small = np.repeat(sizes <= _SMALL_GROUP, sizes)
    at = np.flatnonzero(small)
    for step in range(1, _SMALL_GROUP):
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        hit = at[_near(values[at], values[at + step], limit)]
        one.append(hit)
        other.append(hit + step)
    for head, size in zip(heads[sizes > _SMALL_GROUP], sizes[sizes > _SMALL_GROUP]):
        rest = np.arange(head, head + size)
        queue: list[int] = []
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            member = queue.pop()
            hit = _near(values[rest], np.full(len(rest), values[member]), limit)
            one.append(np.full(int(hit.sum()), member))
            other.append(rest[hit])
            queue.extend(rest[hit])
            rest = rest[~hit]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *one]).astype(np.int64), np.concatenate([empty, *other]).astype(np.int64)


def linked_fingerprints(distinct: DataFrame, limit: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``limit`` bits.

    Fingerprints that are near each other are linked directly or through others
    of their group, so links stay in proportion to the fingerprints.
    """
    ship_package(distinct.sparkSession)
    key_bits = _WIDTH * ((_SEGMENTS - 1) // limit)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((2, 0), np.int64)
        for batch in batches:
            keys = np.concatenate([kept[0], batch.column("chain").to_numpy()])
            values = np.concatenate([kept[1], batch.column("fingerprint").to_numpy()])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            kept = np.stack([keys[last:], values[last:]])
            yield from found(keys[:last], values[:last])
        yield from found(*kept)

    def found(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(keys) > 1:
            start = (keys >> key_bits).astype(np.uint64) * np.uint64(_WIDTH)
            one, other = _links(_turned(values.view(np.uint64), start), keys, limit)
            yield pa.record_batch([pa.array(values[one]), pa.array(values[other])], names=["a", "b"])

    # chain: the segment that it starts at, then the bits of its first segments.
    turned = "shiftleft(fingerprint, {0}) | shiftrightunsigned(fingerprint, 64 - {0})"
    chains = F.array(*(F.expr(f"shiftrightunsigned({turned.format(_WIDTH * k) if k else 'fingerprint'}, "
                              f"{64 - key_bits}) + {k << key_bits}L") for k in range(_SEGMENTS)))
    return (distinct.select("fingerprint", F.explode(chains).alias("chain"))
            .repartition("chain").sortWithinPartitions("chain")
            .mapInArrow(work, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near duplicates of every document.

    Fingerprints are taken of the text in lower case (A to Z only), words parted
    by ASCII white space. Texts whose fingerprints differ in at most ``max_bits``
    bits are linked, and a group holds all that links reach. Returns ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    of the group, for every row.

    A null text or one without words has the fingerprint zero, which links like
    any other. A row without ``doc_id`` counts for no ``component_id``; a group of
    such rows alone has none. Fingerprints are written to the shared checkpoint
    folder, so texts are read once.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected(linked_fingerprints(distinct, max_bits))
    labelled = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest
    ``doc_id``, with all its columns. Of rows that repeat that ``doc_id`` in
    full, and of rows without any ``doc_id``, every row stays."""
    groups = near_duplicates(docs, shingle, max_bits)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("later_id")).distinct()
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")
