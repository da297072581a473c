"""Words of many texts at once, as offsets into one byte array, and helpers
that keep the memory of a Python task bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at once; one longer text stands alone.
BLOCK_BYTES = 4_000_000

#: The bytes that part words: space, tab, newline, vertical tab, form feed, return.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_PAD = 8
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


class Words:
    """The words of several texts.

    ``starts`` and ``ends`` are byte offsets into ``buffer``; the words of text
    ``i`` are ``first[i]:first[i + 1]``. ``apart`` marks the bytes that part words.
    """

    def __init__(self, texts: list[bytes], apart: np.ndarray = SPACES) -> None:
        buffer = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n" * _PAD, np.uint8)
        inside = ~apart[buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.buffer, self.starts, self.ends = buffer, edges[::2], edges[1::2]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.concatenate([[0], np.cumsum(sizes + 1)]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a time."""
        wide = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        left, at = self.ends - self.starts, self.starts
        out = (left.astype(np.uint64) + np.uint64(seed * 2 + 1)) * _MIX
        rest = None
        while len(at):
            lane = wide[at] & _KEEP[np.minimum(left, 8)]
            mixed = ((out if rest is None else out[rest]) ^ lane) * _MIX
            mixed = (mixed ^ (mixed >> _HALF)) * _FOLD
            mixed ^= mixed >> _HALF
            if rest is None:
                out = mixed
            else:
                out[rest] = mixed
            more = np.flatnonzero(left > 8)
            rest = more if rest is None else rest[more]
            at, left = at[more] + 8, left[more] - 8
        return out


def runs_of(hashes: np.ndarray, length: int, factor: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(factor) + hashes[k:k + n]
    out ^= out >> _HALF
    return out * _MIX
