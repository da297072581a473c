"""Encoding into the pieces of a SentencePiece model, and back.

All ways to cut a word into pieces form a lattice. A forward pass (Viterbi) gives
the best score up to each place; these are exact estimates for a search from the
end (A*), which yields the best segmentations in order without trying others. No
piece reaches over a space, so each distinct word is cut once, and the new words
of many texts are cut together.

The next best segmentations of a text change the words that lose least by it. What
each word would lose follows from the best scores up to and from each place, so only
the words that are changed need the search.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.texts import blocks, utf8
from salescast.session import ship_package

#: Stands for a space in front of a word.
MARK = "▁"
INFINITE = float("inf")
#: Words that a task remembers before it starts anew.
_REMEMBERED = 1_000_000
#: Words cut together, and the length from which a word is cut alone: cutting
#: together takes as many steps as the longest word has characters.
_TOGETHER, _LONG = 50_000, 200
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PieceLattice:
    """Cuts words into scored pieces; characters without a piece into bytes."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces: dict[str, tuple[tuple[int, ...], float]] = {}
        self.raw: list[bytes] = []
        self.bytes = [0] * 256
        for i in range(own.get_piece_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
                continue
            self.raw.append(piece.replace(MARK, " ").encode())
            if MARK not in piece[1:] and not (own.is_control(i) or own.is_unknown(i)):
                self.pieces[piece] = ((i,), own.get_score(i))
        if all(score.is_integer() for _, score in self.pieces.values()):
            # The scores of a BPE model are ranks of merges, not log-probabilities:
            # fewer pieces come first, and ranks decide between as many.
            self.pieces = {p: (i, s - len(self.raw)) for p, (i, s) in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        self.least = min(s for _, s in self.pieces.values()) - 10
        self._known: dict[str, tuple[bytes, float, float]] = {}
        self._ways: dict[tuple[str, int], list[tuple[float, bytes]]] = {}
        self._index_starts()

    def _index_starts(self) -> None:
        """A sorted table of all starts of pieces by hash: the piece that ends
        there, or -1, and its score. ``_from`` has the first row of each value of a
        hash's upper 20 bits, ``_maybe`` whether there is one, and ``_run`` the most."""
        starts = {piece[:n]: (-1, 0.0) for piece in self.pieces for n in range(1, len(piece))}
        starts |= {piece: (ids[0], score) for piece, (ids, score) in self.pieces.items()}
        keys = []
        for start in starts:
            key = 0
            for char in start:
                key = (key + ord(char)) * int(_FACTOR) % (1 << 64)
            keys.append(key)
        hashes = np.array(keys, np.uint64)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._ids = np.array([i for i, _ in starts.values()])[order]
        self._scores = np.array([x for _, x in starts.values()])[order]
        rows = np.bincount((self._hashes >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        self._from, self._maybe, self._run = (np.cumsum(rows) - rows).astype(np.int32), rows > 0, int(rows.max())

    def best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word that starts with the mark."""
        size, get, longest = len(word), self.pieces.get, self.longest
        into: list[list[tuple[int, tuple[int, ...], float]]] = [[]]
        ahead = [0.0]
        for end in range(1, size + 1):
            ways, most = [], -INFINITE
            for start in range(end - longest if end > longest else 0, end):
                found = get(word[start:end])
                if found and (start == 0 or word[start] != MARK):
                    ways.append((start, found[0], found[1]))
                    if (score := ahead[start] + found[1]) > most:
                        most = score
            if not ways or ways[-1][0] != end - 1:
                ways.append((end - 1, tuple(self.bytes[b] for b in word[end - 1].encode()), self.least))
                most = max(most, ahead[end - 1] + self.least)
            into.append(ways)
            ahead.append(most)
        if n == 1:  # the estimates are exact, so the search never turns back
            ids, end = [], size
            while end:
                start, own, _ = next(x for x in into[end] if ahead[x[0]] + x[2] == ahead[end])
                ids += own[::-1]
                end = start
            return [(ahead[-1], ids[::-1])]
        found, count = [], 0
        # Of equal ways the newest goes first, or all their beginnings would be tried.
        queue = [(-ahead[-1], 0, len(word), 0.0, None)]
        while queue and len(found) < n:
            _, _, end, score, tail = heapq.heappop(queue)
            if end == 0:
                ids = []
                while tail:
                    ids += tail[0]
                    tail = tail[1]
                found.append((score, ids))
                continue
            for start, own, x in reversed(into[end]):
                count -= 1
                heapq.heappush(queue, (-(ahead[start] + score + x), count, start, score + x, (own, tail)))
        return found

    def _edges(self, chars: np.ndarray, left: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece and score of all pieces in ``chars``, long ones
        first; -1 for a character without a piece. ``left`` counts the characters
        up to the end of the word, and ``inner`` marks those after its first."""
        at = np.arange(len(chars))
        single, worth = np.full(len(chars), -1), np.full(len(chars), self.least)
        found = [(at, np.ones(len(chars), np.int64), single, worth)]
        at = at[~(inner & (chars == ord(MARK)))]
        hashes, length = np.zeros(len(at), np.uint64), 0
        while len(at):
            hashes = (hashes + chars[at + length]) * _FACTOR
            length += 1
            upper = (hashes >> np.uint64(44)).astype(np.int32)
            alive = np.flatnonzero(self._maybe[upper])
            at, hashes, place = at[alive], hashes[alive], self._from[upper[alive]]
            for _ in range(self._run - 1):
                place += (self._hashes[place] < hashes) & (place < len(self._hashes) - 1)
            same = self._hashes[place] == hashes
            at, hashes, place = at[same], hashes[same], place[same]
            ends = self._ids[place] >= 0
            start, ids, scores = at[ends], self._ids[place[ends]], self._scores[place[ends]]
            if length == 1:
                single[start], worth[start] = ids, scores
            else:
                found.append((start, np.full(len(start), length), ids, scores))
            more = left[at] > length
            at, hashes = at[more], hashes[more]
        return tuple(map(np.concatenate, zip(*found[::-1])))

    def best_of_each(self, words: list[str]) -> list[tuple[bytes, float]]:
        """The best segmentation of each word, as 32-bit numbers, and its score:
        what ``best`` gives, for many words at once."""
        return [(ids, score) for ids, score, _ in self._cut(words)]

    def _cut(self, words: list[str]) -> list[tuple[bytes, float, float]]:
        """The best segmentation of each word, its score, and what the second best
        scores less; infinite if there is none.

        A place is a gap between characters; each word has one more than characters.
        """
        marked = [MARK + word for word in words]
        chars = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        word_of = np.repeat(np.arange(len(words)), sizes)
        first = np.cumsum(sizes) - sizes
        offset = np.arange(len(chars)) - first[word_of]
        start, length, piece, worth = self._edges(chars, sizes[word_of] - offset, offset > 0)
        source = start + word_of[start]
        target, depth = source + length, offset[start] + length
        order = np.argsort(depth * (len(chars) + len(words) + 1) + target, kind="stable")
        start, piece, worth, source, target = (x[order] for x in (start, piece, worth, source, target))
        # Forward: the best score up to each place, by distance from the word's start.
        ahead = np.zeros(len(chars) + len(words))
        choice = np.zeros(len(ahead), np.int64)
        limits = np.concatenate([[0], np.cumsum(np.bincount(depth)[1:])])
        for low, high in zip(limits, limits[1:]):
            goal, score = target[low:high], ahead[source[low:high]] + worth[low:high]
            heads = np.flatnonzero(np.diff(goal, prepend=-1))
            ahead[goal[heads]] = np.maximum.reduceat(score, heads)
            ties = np.flatnonzero(score == ahead[goal])[::-1]
            choice[goal[ties]] = ties + low  # the last one written, so the longest piece
        # Backward: the scores are exact estimates, so each word takes one way.
        begin = first + np.arange(len(words))
        place, active, steps = begin + sizes, np.arange(len(words)), []
        total = ahead[place]
        while len(active):
            taken = choice[place]
            steps.append((active, taken))
            place = source[taken]
            more = place > begin[active]
            active, place = active[more], place[more]
        # The second best takes a piece that the best doesn't: the best way through each.
        behind = np.full(len(ahead), -INFINITE)
        behind[begin + sizes] = 0
        for low, high in zip(limits[-2::-1], limits[:0:-1]):
            # Pieces that end as far from the start of their words have different starts.
            goal = source[low:high]
            behind[goal] = np.maximum(behind[goal], worth[low:high] + behind[target[low:high]])
        through = ahead[source] + worth + behind[target]
        for _, taken in steps:
            through[taken] = -INFINITE
        second = np.full(len(ahead), -INFINITE)
        heads = np.flatnonzero(np.diff(target, prepend=-1))
        second[target[heads]] = np.maximum.reduceat(through, heads)
        loss = total - np.maximum.reduceat(second, begin)
        owner, taken = (np.concatenate(x) for x in zip(*steps[::-1]))
        order = np.argsort(owner, kind="stable")
        owner, taken = owner[order], taken[order]
        ids = np.full((len(taken), 4), -1, np.int32)
        ids[:, 0] = piece[taken]
        bare = np.flatnonzero(ids[:, 0] < 0)
        kinds, which = np.unique(chars[start[taken[bare]]], return_inverse=True)
        spelled = [[self.bytes[b] for b in chr(c).encode()] for c in kinds.tolist()]
        ids[bare] = np.array([(x + [-1] * 4)[:4] for x in spelled], np.int32).reshape(-1, 4)[which]
        used = ids >= 0
        ends = np.cumsum(np.bincount(owner, used.sum(1), len(words)).astype(np.int64)) * 4
        flat, ends = ids[used].tobytes(), ends.tolist()
        return [(flat[a:b], x, y) for a, b, x, y in zip([0, *ends], ends, total.tolist(), loss.tolist())]

    def _other_ways(self, word: str, n: int) -> list[tuple[float, bytes]]:
        """Up to ``n`` segmentations of a known word after its best, and what each scores less."""
        if (word, n) not in self._ways:
            best, score, _ = self._known[word]
            ways = [(score - x, array("i", ids).tobytes()) for x, ids in self.best(MARK + word, n + 1)]
            self._ways[word, n] = [way for way in ways if way[1] != best][:n]
        return self._ways[word, n]

    def _next_best(self, words: list[str], parts: list[bytes], losses: list[float], score: float,
                   n: int) -> list[tuple[bytes, float]]:
        """Up to ``n`` segmentations of a text after its best, with their scores.

        They change no other words than the ``n`` that lose least, as each of these
        alone gives one that is no worse.
        """
        least = [losses.index(min(losses))] if n == 1 else heapq.nsmallest(n, range(len(words)), losses.__getitem__)
        found: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        for at in least:
            if losses[at] < INFINITE:
                changed = [(a + b, x | {at: ids}) for b, ids in self._other_ways(words[at], n) for a, x in found]
                found = [found[0], *heapq.nsmallest(n, found[1:] + changed, key=lambda way: way[0])]
        out = []
        for less, changes in found[1:]:
            own = parts.copy()
            for at, ids in changes.items():
                own[at] = ids
            out.append((b"".join(own), score - less))
        return out

    def encode(self, texts: list[str]) -> list[tuple[bytes, float]]:
        """The best pieces of each text as 32-bit numbers, and their score."""
        return [ways[0] for ways in self.n_best_of_each(texts, 1)]

    def n_best_of_each(self, texts: list[str], n: int) -> list[list[tuple[bytes, float]]]:
        """The ``n`` best segmentations of each text, best first: pieces as 32-bit
        numbers, and their score. There are fewer if the text has no more."""
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
            self._ways.clear()
        split = [text.split(" ") if text else [] for text in texts]
        new = list(set().union(*split).difference(known))
        short = [word for word in new if len(word) < _LONG]
        for at in range(0, len(short), _TOGETHER):
            part = short[at:at + _TOGETHER]
            known.update(zip(part, self._cut(part)))
        for word in new:
            if len(word) >= _LONG:
                (score, ids), *more = self.best(MARK + word, 2)
                known[word] = (array("i", ids).tobytes(), score, score - more[0][0] if more else INFINITE)
        out = []
        for words in split:
            found = [known[word] for word in words]
            parts, score = [x[0] for x in found], sum([x[1] for x in found])
            ways = [(b"".join(parts), score)]
            if n > 1 and words:
                ways += self._next_best(words, parts, [x[2] for x in found], score, n - 1)
            out.append(ways)
        return out

    def n_best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a text, with their scores. Each word
        adds its own best ones to those of the words before it."""
        found: list[tuple[float, list[int]]] = [(0.0, [])]
        for word in text.split(" ") if text else ():
            own = self.best(MARK + word, n)
            found = heapq.nlargest(n, ((a + b, x + y) for a, x in found for b, y in own), key=lambda x: x[0])
        return found

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of pieces."""
        return b"".join(map(self.raw.__getitem__, array("i", ids)))[1:]


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = array("i", [0])
    for x in ids:
        offsets.append(offsets[-1] + len(x) // 4)
    flat = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def encode_pieces(docs: DataFrame, model_file: str, n: int = 2) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``score``, ``exact`` and ``others`` of every whole text.

    The pieces are those of the best-scored segmentation, and ``exact`` tells
    whether they decode to the same text. ``others`` holds ``piece_ids`` and
    ``score`` of the next best, so that there are ``n`` in all, or as many as the
    text has. ``model_file`` is read on the driver and sent to the tasks. Null and
    empty texts have no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None
        for batch in blocks(batches):
            lattice = lattice or PieceLattice(model.value)
            texts = utf8(batch.column("text"))
            ways = lattice.n_best_of_each([x.decode() for x in texts], n)
            ids, scores = zip(*(x[0] for x in ways))
            others = [way for x in ways for way in x[1:]]
            ends = np.cumsum([0, *(len(x) - 1 for x in ways)])
            listed = pa.StructArray.from_arrays(
                [_lists([x for x, _ in others]), pa.array([x for _, x in others], pa.float64())], ["piece_ids", "score"])
            yield pa.record_batch([
                batch.column("doc_id"), _lists(ids), pa.array(map(float, scores), pa.float64()),
                pa.array([lattice.decode(i) == t for i, t in zip(ids, texts)]),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed),
            ], names=["doc_id", "piece_ids", "score", "exact", "others"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(work, "doc_id long, piece_ids array<int>, score double, exact boolean, "
                              "others array<struct<piece_ids:array<int>,score:double>>"))
