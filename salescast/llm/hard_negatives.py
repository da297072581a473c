"""Hard negatives for contrastive training, found with a tree of split points.

A row belongs to the nearest of a node's split points, and so on down the tree: the
borders between siblings are hyperplanes. Each split point stores how near and how far
the rows of every sibling are (a geometric near-neighbour access tree). A search for
scores in a window is one for distances in a ring around the anchor; siblings whose
stored ranges can't meet the ring are passed over. Leaves that may hold a match are
compared in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.session import new_work_path, ship_package

#: Rows that split points are chosen from; all rows are put into the tree.
SAMPLE = 4_096
#: Split points of a node, and sample rows that a leaf has at most if there are enough.
FAN, LEAF = 8, 128
#: Anchors that are sent to every task at once.
BLOCK = 8_192
POSITIVES, NEGATIVES = 5, 3
#: A negative has from 50 % to 95 % of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
_CHUNK = 512
_SLACK = 1e-6
_FAR = np.iinfo(np.int64).max // 4


@dataclass
class Node:
    """Split points and, for each pair of them, the range of distances from the first to
    the rows of the second. ``norms`` are the least and greatest squared lengths there."""

    points: np.ndarray
    below: list[int | Node] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    norms: np.ndarray | None = None

    def walk(self, path: tuple[int, ...] = ()) -> Iterator[tuple[tuple[int, ...], Node]]:
        yield path, self
        for i, child in enumerate(self.below):
            if isinstance(child, Node):
                yield from child.walk((*path, i))


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def split_tree(sample: np.ndarray) -> tuple[Node, list[tuple[int, ...]]]:
    """A tree over distinct rows of ``sample`` and the path to each leaf.

    Split points are taken far from each other: each next one is the row farthest from
    those before.
    """
    leaves: list[tuple[int, ...]] = []

    def grow(rows: np.ndarray, path: tuple[int, ...]) -> int | Node:
        if len(rows) <= LEAF and path:
            leaves.append(path)
            return len(leaves) - 1
        chosen = [0]
        away = distances(rows, rows[:1])[:, 0]
        while len(chosen) < min(FAN, len(rows)):
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(rows, rows[chosen[-1:]])[:, 0])
        node = Node(rows[chosen])
        owner = distances(rows, node.points).argmin(axis=1)
        node.below = [grow(rows[owner == i], (*path, i)) for i in range(len(chosen))]
        return node

    return grow(np.unique(sample, axis=0), ()), leaves


def place(rows: np.ndarray, node: Node) -> tuple[np.ndarray, dict[tuple[int, ...], np.ndarray]]:
    """The leaf of each row, and for every node on the way what its ranges must cover:
    per pair of split points the least and greatest distance, per split point the squared lengths."""
    leaf, ranges = np.zeros(len(rows), np.int32), {}
    squares = (rows**2).sum(axis=1)

    def down(node: Node, at: np.ndarray, path: tuple[int, ...]) -> None:
        away = distances(rows[at], node.points)
        owner = away.argmin(axis=1)
        m = len(node.points)
        found = np.tile(np.array([np.inf, -np.inf]), (m + 1, m, 1))
        for i, child in enumerate(node.below):
            own = np.flatnonzero(owner == i)
            if not len(own):
                continue
            found[:m, i, 0], found[:m, i, 1] = away[own].min(axis=0), away[own].max(axis=0)
            found[m, i] = squares[at[own]].min(), squares[at[own]].max()
            if isinstance(child, Node):
                down(child, at[own], (*path, i))
            else:
                leaf[at[own]] = child
        ranges[path] = found

    down(node, np.arange(len(rows)), ())
    return leaf, ranges


def may_hold(tree: Node, path: tuple[int, ...], anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which anchors may score between ``low`` and ``high`` with a row of the leaf at ``path``."""
    wanted = low <= high
    own = (anchors**2).sum(axis=1)
    node: int | Node = tree
    for i in path:
        away = distances(anchors, node.points)
        short, long_ = node.norms[i]
        outer = own + long_ - 2.0 * low
        inner = np.sqrt(np.maximum(own + short - 2.0 * np.minimum(high, _FAR), 0))
        wanted &= outer >= 0
        outer = np.sqrt(np.maximum(outer, 0))
        least = np.maximum(away - outer[:, None], inner[:, None] - away)
        slack = _SLACK * (1 + away + outer[:, None])
        wanted &= ((node.far[:, i] >= least - slack) & (node.near[:, i] <= away + outer[:, None] + slack)).all(axis=1)
        node = node.below[i]
    return wanted


class Best:
    """The ``k`` highest scores of each anchor within its window; of equal ones the smaller id."""

    def __init__(self, k: int, low: np.ndarray, high: np.ndarray) -> None:
        self.k, self.low, self.high = k, low.copy(), high
        self.found = np.zeros((0, 3), np.int64)

    def add(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate([self.found, np.stack([anchors, -scores, ids], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        rank = np.arange(len(rows)) - first
        self.found = rows[rank < self.k]
        full = rows[rank == self.k - 1]
        self.low[full[:, 0]] = np.maximum(self.low[full[:, 0]], -full[:, 1])


@dataclass
class Anchors:
    """A block of anchors and the windows of scores that are searched for each."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    same_label: bool
    k: int
    windows: list[tuple[np.ndarray, np.ndarray]]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(float)


def _search(batches: Iterator[pa.RecordBatch], tree: Node, leaves: list, anchors: Anchors) -> Iterator[pa.RecordBatch]:
    best = [Best(anchors.k, low, high) for low, high in anchors.windows]
    for batch in batches:
        ids, labels, leaf = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label", "leaf"))
        rows = _matrix(batch.column("point")) if batch.num_rows else None
        cuts = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1)) if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            low, high = np.min([b.low for b in best], axis=0), np.max([b.high for b in best], axis=0)
            near = np.flatnonzero(may_hold(tree, leaves[leaf[start]], anchors.rows, low, high))
            for at in range(start, end if len(near) else start, _CHUNK):
                part = slice(at, min(end, at + _CHUNK))
                scores = anchors.rows[near] @ rows[part].T
                fits = (anchors.labels[near][:, None] == labels[part]) == anchors.same_label
                fits &= anchors.ids[near][:, None] != ids[part]
                for b in best:
                    which, row = np.nonzero(fits & (scores >= b.low[near][:, None]) & (scores <= b.high[near][:, None]))
                    if len(which):
                        b.add(near[which], ids[part][row], scores[which, row].astype(np.int64))
    for window, b in enumerate(best):
        yield pa.record_batch([pa.array(b.found[:, 0]), pa.array(np.full(len(b.found), window)), pa.array(b.found[:, 2]),
                               pa.array(-b.found[:, 1])], names=["anchor", "window", "vec_id", "score"])


class NearTree:
    """All rows of a table in the leaves of one tree, written below the shared folder."""

    def __init__(self, rows: DataFrame, scale: int) -> None:
        spark = rows.sparkSession
        ship_package(spark)
        whole = (rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0")
                 .where("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity') AND NOT isnan(x))")
                 .selectExpr("cast(vec_id AS long) AS vec_id", "cast(label AS long) AS label",
                             f"transform(embedding, x -> cast(floor({scale} * cast(x AS double)) AS long)) AS point"))
        lengths = whole.groupBy(F.size("point").alias("d")).count().orderBy(F.desc("count"), "d").first()
        self.empty = lengths is None
        if self.empty:
            return
        whole = whole.where(F.size("point") == lengths.d)
        sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").select("point").limit(SAMPLE).collect()
        self.tree, self.leaves = split_tree(np.array([r.point for r in sample], float))
        shared = spark.sparkContext.broadcast(self.tree)

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaf = place(_matrix(batch.column("point")), shared.value)[0]
                    yield pa.record_batch([*batch.columns, pa.array(leaf)], names=["vec_id", "label", "point", "leaf"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = place(_matrix(batch.column("point")), shared.value)[1]
                    flat = [(list(path), i, j, *r[i, j]) for path, r in found.items() for i, j in np.ndindex(r.shape[:2])]
                    yield pa.record_batch([pa.array(x) if n else pa.array(x, pa.list_(pa.int64()))
                                           for n, x in enumerate(zip(*flat))], names=["path", "i", "j", "low", "high"])

        # In order of leaves, so that a task can pass over most of what it holds. A leaf with
        # many rows is cut by their ids.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = new_work_path(spark, "near-tree")
        (whole.mapInArrow(placed, "vec_id long, label long, point array<long>, leaf int")
         .repartitionByRange(tasks, "leaf", "vec_id").sortWithinPartitions("leaf", "vec_id").write.parquet(path))
        self.rows = spark.read.parquet(path)
        covered = (self.rows.select("point").mapInArrow(ranges, "path array<long>, i long, j long, low double, high double")
                   .groupBy("path", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect())
        nodes = dict(self.tree.walk())
        for node in nodes.values():
            m = len(node.points)
            node.near, node.far = np.full((m, m), np.inf), np.full((m, m), -np.inf)
            node.norms = np.tile([np.inf, -np.inf], (m, 1))
        for path_, i, j, low, high in covered:
            node = nodes[tuple(path_)]
            if i == len(node.points):
                node.norms[j] = low, high
            else:
                node.near[i, j], node.far[i, j] = low, high
        self.shared = spark.sparkContext.broadcast((self.tree, self.leaves))

    def best(self, anchors: Anchors) -> DataFrame:
        """``anchor`` (its place in the block), ``window``, ``rank`` (from 1), ``vec_id`` and ``score``."""
        tree, wanted = self.shared, self.rows.sparkSession.sparkContext.broadcast(anchors)
        found = self.rows.mapInArrow(lambda x: _search(x, *tree.value, wanted.value),
                                     "anchor long, window long, vec_id long, score long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.k)


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _blocks(anchors: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and rows of up to ``BLOCK`` anchors at a time."""
    held: list = []
    for row in anchors.select("vec_id", "label", "point").toLocalIterator():
        held.append(row)
        if len(held) == BLOCK:
            yield tuple(np.array(x) for x in zip(*held))
            held = []
    if held:
        yield tuple(np.array(x) for x in zip(*held))


def hard_negatives(rows: DataFrame, anchors: str, scale: int = 256) -> DataFrame:
    """Rows of another label that look much like each anchor's nearest rows of its own.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``, whose components are multiplied by
    ``scale`` and rounded down; scores are inner products of these. ``anchors`` is a condition on
    ``vec_id``. An anchor's positives are the 5 other rows of its label with the highest
    scores. For each, the 3 rows of other labels with the highest scores from 50 % to 95 % of
    the positive's are returned, with ``rank`` from 1; of equal scores the smaller ``vec_id`` is
    first. Fewer are returned where there are no more.

    Rows with a null, a component that is no finite number, or another number of components
    than most are left out. An anchor that is given twice is answered twice, and isn't its own
    positive. Without rows the result is empty.

    Anchors are searched for in blocks, each in two passes over the tree's rows.
    """
    spark = rows.sparkSession
    index = NearTree(rows, scale)
    if index.empty:
        return spark.createDataFrame([], _RESULT)
    path = new_work_path(spark, "hard-negatives")
    spark.createDataFrame([], _RESULT).write.parquet(path)
    for ids, labels, points in _blocks(index.rows.where(anchors)):
        points = points.astype(float)
        least, most = np.full(len(ids), -_FAR), np.full(len(ids), _FAR)
        positives = index.best(Anchors(ids, labels, points, True, POSITIVES, [(least, most)])).collect()
        # The k-th positive of each anchor makes the k-th window; one that is missing is shut.
        score, known = np.full((POSITIVES, len(ids)), -1), []
        for r in positives:
            score[r["rank"] - 1, r.anchor] = r.score
            known.append((r.anchor, r["rank"] - 1, int(ids[r.anchor]), r.vec_id, r.score))
        low, high = -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100
        found = index.best(Anchors(ids, labels, points, False, NEGATIVES, list(zip(low, high))))
        pairs = spark.createDataFrame(known, "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        (found.join(pairs, ["anchor", "window"])
         .selectExpr("anchor_id", "positive_id", "rank", "vec_id AS negative_id", "positive_score", "score AS negative_score")
         .write.mode("append").parquet(path))
    return spark.read.parquet(path)
