"""Repair of chat conversations at the least cost.

A conversation should be an optional system turn and then user and assistant in
turn. Edits that make it so are arcs of a lattice: its nodes are how many turns have
been read and which role came last. The cheapest path is found by Bertsekas' auction
algorithm. Every node has a price, at most its distance to the goal. A path grows
from its origin along the arc with the least cost and price; where the price of its
end is below that, the price is raised and the path gives way. Along arcs whose cost
is exactly the difference of settled prices, the cheapest edits are read off.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.session import new_work_path, ship_package

#: What each edit costs: delete, insert, keep, change the role.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: What a truncated turn costs beside that if it isn't deleted.
TRUNCATED_COST = 1
#: Turns of a conversation whose edits are remembered for others that are alike.
FEW = 16

# The role that came last. A conversation can end before any turn or after the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_STATES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: The code of a turn that must go. Others have their role's initial, in capitals if truncated.
_MUST_GO, _OTHER = "-", "x"


def _expected(last: int) -> int:
    """The role that an inserted or changed turn gets."""
    return _ASSISTANT if last == _USER else _USER


class Lattice:
    """The edits of one conversation, given as one code for each turn.

    Nodes are settled from the last turn to the first, so time grows with the turns.
    """

    def __init__(self, codes: str) -> None:
        self.codes = codes
        self.prices = array("i", bytes(16 * (len(codes) + 1)))
        self.settled = bytearray(4 * (len(codes) + 1))
        self.goals = (4 * len(codes) + _START, 4 * len(codes) + _ASSISTANT)
        for goal in self.goals:
            self.settled[goal] = 1
        for at in range(len(codes), -1, -1):
            if at < len(codes):
                # No arc leads back, so no node is nearer to the goal than the nearest one behind it.
                self.prices[4 * at:4 * at + 4] = array("i", [min(self.prices[4 * at + 4:4 * at + 8])] * 4)
            for last in range(4):
                self.distance(4 * at + last)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edit, cost and next node of each arc, by the initial of the edit."""
        at, last = divmod(node, 4)
        role = _expected(last)
        out = [("I", COSTS["I"], 4 * at + role)]
        if at < len(self.codes):
            out.insert(0, ("D", COSTS["D"], node + 4))
            code = self.codes[at]
            if code != _MUST_GO:
                extra = TRUNCATED_COST if code.isupper() else 0
                own = _STATES.get(code.lower())
                if own == role or own == _SYSTEM and last == _START:
                    out.append(("K", COSTS["K"] + extra, 4 * at + 4 + own))
                out.append(("R", COSTS["R"] + extra, 4 * at + 4 + role))
        return out

    def distance(self, origin: int) -> int:
        """The distance of a node to the goal, by an auction that starts there."""
        path = [origin]
        while not self.settled[path[-1]]:
            end = path[-1]
            least, nearest = min((cost + self.prices[to], to) for _, cost, to in self.arcs(end))
            if self.prices[end] < least:
                self.prices[end] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(nearest)
        for node in path:
            self.settled[node] = 1
        return self.prices[origin]

    def cheapest(self) -> tuple[int, str]:
        """The least cost and its edits; of several, those that come first in ASCII."""
        node, edits = _START, []
        while node not in self.goals:
            left = self.distance(node)
            edit, _, node = next(x for x in self.arcs(node) if x[1] + self.distance(x[2]) == left)
            edits.append(edit)
        return self.prices[_START], "".join(edits)


@lru_cache(100_000)
def _cheapest_of_few(codes: str) -> tuple[int, str]:
    return Lattice(codes).cheapest()


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits. Short conversations are often alike."""
    return _cheapest_of_few(codes) if len(codes) <= FEW else Lattice(codes).cheapest()


_SPACE = r"[\x20\x09-\x0D]"


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one task, its turns one after another."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def _filled(turns: DataFrame) -> DataFrame:
    """The columns of a turn, a space for a null role or text, and a digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def _fault(text: Column) -> Column:
    """Whether a text has no word, or doesn't end as a sentence does."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
            .when(~text.rlike(rf"[.!?]{_SPACE}*\z"), "truncated"))


class _Audit:
    """What is known of a conversation while its turns pass by."""

    def __init__(self, conv: object) -> None:
        self.counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.conv, self.codes, self.seen = conv, [], set()
        self.turn = self.initial = None

    def add(self, turn: int | None, role: str, digest: bytes, fault: str | None) -> None:
        if fault != "blank" and (role, digest) in self.seen:
            fault = "duplicate"
        self.seen.add((role, digest))
        if fault:
            self.counts[fault] += 1
        if self.turn is not None and turn > self.turn:
            self.counts["gaps"] += turn - self.turn - 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.turn, self.initial = turn, initial
        code = initial if initial in _STATES else _OTHER
        self.codes.append(_MUST_GO if fault in ("blank", "duplicate") else code.upper() if fault else code)

    def row(self) -> dict:
        cost, audit = cheapest_edits("".join(self.codes))
        return {"conv_id": self.conv, **self.counts, "cost": cost, "audit": audit}


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, open_ = ["conv_id", *_COUNTS, "audit"], None

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * len(_COUNTS), pa.string()]
        return pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "digest", "fault"))):
            if open_ is None or open_.conv != conv:
                done += [open_.row()] if open_ else []
                open_ = _Audit(conv)
            open_.add(*turn)
        if done:
            yield batch_of(done)
    if open_:
        yield batch_of([open_.row()])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is one
    space. Turns are taken by number, those without one first, then by role and text
    digest. Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``
    (role and text seen before) and ``truncated`` turns, each counted for its first fault,
    ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit``, the
    initials of the edits: delete, insert, keep, change the role. Blank and repeated turns
    must go. A table without turns gives no rows.

    Only role, digest and fault of a turn are shuffled. A task keeps about a hundred bytes
    for each turn of one conversation, never its texts.
    """
    ship_package(turns.sparkSession)
    short = _filled(turns).withColumn("fault", _fault(F.col("text"))).drop("text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(short).mapInArrow(
        _audits, f"conv_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the audit that comes ahead of each conversation's turns."""
    audit, at, last, place = "", 0, _START, 0
    for batch in batches:
        out: dict[str, list] = {"conv_id": [], "place": [], "edit": [], "role": [], "text": []}

        def put(conv: object, edit: str, role: str, text: str) -> None:
            nonlocal place
            for column, value in zip(out.values(), (conv, place, edit, role, text)):
                column.append(value)
            place += 1

        def inserted(conv: object) -> None:
            nonlocal at, last
            while audit[at:at + 1] == "I":
                last = _expected(last)
                put(conv, "I", _NAMES[last], "")
                at += 1

        for conv, head, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "head", "role", "text"))):
            if head == 0:
                audit, at, last, place = role, 0, _START, 0
            else:
                edit, at = audit[at], at + 1
                if edit == "R":
                    role = _NAMES[_expected(last)]
                if edit != "D":
                    last = _STATES[role[0]]
                    put(conv, edit, role, text)
            inserted(conv)
        if out["conv_id"]:
            yield pa.record_batch([pa.array(out["conv_id"], batch.schema.field("conv_id").type), pa.array(out["place"], pa.int64()),
                                   *(pa.array(out[c], pa.string()) for c in ("edit", "role", "text"))], names=list(out))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.

    ``audits`` comes from ``audit_conversations``. It is put ahead of the turns of its
    conversation, which pass by once. Each conversation stays in one partition, in order.
    """
    ship_package(turns.sparkSession)
    heads = audits.selectExpr("conv_id", "0 AS head", "cast(null AS long) AS turn", "audit AS role",
                              "cast(null AS string) AS text", "cast(null AS binary) AS digest")
    both = heads.unionByName(_filled(turns).withColumn("head", F.lit(1)))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(both, "head").mapInArrow(
        _edited, f"conv_id {kind}, place long, edit string, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for key, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                done += [(conv, digest.hexdigest())] if digest else []
                conv, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.record_batch([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string())],
                              names=["conv_id", "sha256"])
    if digest:
        yield pa.record_batch([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for the result of
    ``repair_conversations`` as it is. Conversations without turns are left out."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of each conversation and, as ``repaired_sha256``, the digest of what
    repair makes of it; that of an empty text if nothing is left."""
    path = new_work_path(turns.sparkSession, "conversation-audits")
    audit_conversations(turns).write.parquet(path)
    audits = turns.sparkSession.read.parquet(path)
    digests = digest_conversations(repair_conversations(turns, audits)).withColumnRenamed("conv_id", "of")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")
