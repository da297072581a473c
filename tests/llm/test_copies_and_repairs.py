"""Exact copies, conversation repair and hard negatives against plain Python."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from salescast.llm import hard_negatives as H
from salescast.llm.conversation_repair import (
    audit_conversations,
    cheapest_edits,
    repair_conversations,
    repair_report,
)
from salescast.llm.exact_dedup import exact_copies
from salescast.llm.jobs import COPY_GROUPS_SQL, copy_groups

# Made up for the test: copies, common beginnings, nulls, an id given twice, no id.
TEXTS = [(1, "same"), (2, "same"), (3, "same "), (4, None), (5, ""), (6, "é" * 500), (7, "é" * 500), (8, "é" * 499 + "e"),
         (9, "x" * 8), (10, "x" * 8), (11, "x" * 16), (12, "x" * 9), (2, "same"), (None, "same"), (None, "none"), (None, "none")]


@pytest.mark.parametrize("first_bytes", [1, 8, 128])
def test_copies_are_those_with_equal_text(spark, first_bytes):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in TEXTS], "doc_id long, text string, keep_ string").repartition(3)
    groups = defaultdict(list)
    for key, text in TEXTS:
        groups[text or ""].append(key)
    wanted = []
    for key, text in TEXTS:
        same = groups[text or ""]
        keep = max((x for x in same if x is not None), default=None)
        wanted.append((key, "clash", keep, len(same), key == keep))
    got = [tuple(r) for r in exact_copies(docs, first_bytes=first_bytes).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert exact_copies(docs.limit(0)).count() == 0


def test_copy_groups_of_a_table_equal_sql(spark, mid_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{mid_dir}/documents.parquet')")
    assert sorted(map(tuple, copy_groups(spark, mid_dir).collect())) == sorted(con.execute(COPY_GROUPS_SQL).fetchall())


def plain_edits(codes: str) -> tuple[int, str]:
    """The cheapest and then the first edits, by trying all in that order."""
    after, role = {"s": 1, "u": 2, "a": 3}, {0: "u", 1: "u", 2: "a", 3: "u"}
    queue, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(codes) and last in (0, 3):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        nexts = [(2, "I", at, after[role[last]])]
        if at < len(codes):
            nexts.append((3, "D", at + 1, last))
            code, cut = codes[at].lower(), codes[at].isupper()
            if code != "-":
                nexts.append((2 + cut, "R", at + 1, after[role[last]]))
                if code == role[last] or code == "s" and last == 0:
                    nexts.append((cut, "K", at + 1, after[code]))
        for step, edit, to, state in nexts:
            heapq.heappush(queue, (cost + step, edits + edit, to, state))


def test_auction_finds_the_cheapest_and_first_edits():
    draw = np.random.default_rng(3)
    for size in [*range(12)] * 60 + [80] * 5:
        codes = "".join(draw.choice(list("suaxSUAX-uaua"), size))
        assert cheapest_edits(codes) == plain_edits(codes)


def test_long_conversations_take_time_in_proportion():
    cost, edits = cheapest_edits("ua-" * 20_000)
    assert cost == 60_000 and edits == "KKD" * 20_000


# Made up for the test: chat turns with faults of every kind.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 5, "assistant", "cut off"),
    (3, None, None, None), (3, 4, "tool", "42."), (3, 7, "user", " \n"), (3, 8, "assistant", "Done! \t"),
    (4, 1, "", "no role."), (None, 1, "user", "lost?"),
]


def test_conversations_are_audited_and_repaired(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, digest string")
    audits = audit_conversations(turns.repartition(3))
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 0, 1, 1, 1, 4, "KDK"), 3: (2, 2, 0, 0, 2, 8, "DRDK"),
                   4: (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI")}
    repaired = defaultdict(list)
    for r in repair_conversations(turns, audits).orderBy("place").collect():
        repaired[r.conv_id].append((r.edit, r.role, r.text))
    assert repaired[2] == [("K", "user", "Hi?"), ("K", "assistant", "cut off")]
    assert repaired[3] == [("R", "user", "42."), ("K", "assistant", "Done! \t")]
    assert repaired[None] == [("K", "user", "lost?"), ("I", "assistant", "")]
    assert repair_report(turns).count() == 5 and repair_report(turns.limit(0)).count() == 0


def plain_negatives(rows: list[tuple], scale: int) -> list[tuple]:
    points = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows]
    out = []
    for i, label, v in points:
        if i % 5 == 0:
            scored = sorted((-sum(map(int.__mul__, v, w)), j, other == label) for j, other, w in points if j != i)
            for p, j, same in [x for x in scored if x[2]][:5]:
                fits = [x for x in scored if not x[2] and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
                out += [(i, j, rank + 1, k, -p, -n) for rank, (n, k, _) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_are_exact(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 4))
    rows = [(i, int(i % 3), (centres[i % 6] + 0.2 * draw.normal(size=4)).tolist()) for i in range(300)]
    rows += [(i, 1, [0.5, 0.5, 0.5, 0.5]) for i in range(300, 420)]  # many equal rows
    odd = [(1000, None, [1.0] * 4), (1005, 1, None), (1010, 1, [1.0, None, 1.0, 1.0]), (1015, 1, [math.nan] * 4),
           (1020, 1, [math.inf] * 4), (1025, 1, [1.0]), (1030, 1, [])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    monkeypatch.setattr(H, "LEAF", 10)
    monkeypatch.setattr(H, "BLOCK", 50)  # several blocks
    got = sorted(map(tuple, H.hard_negatives(table, "vec_id % 5 = 0", 16).collect()))
    assert got == plain_negatives(rows, 16) and got
    assert H.hard_negatives(table.limit(0), "vec_id % 5 = 0").count() == 0


def test_siblings_out_of_reach_are_passed_over():
    draw = np.random.default_rng(7)
    rows = np.concatenate([draw.normal(size=(200, 3)) + 50 * c for c in np.eye(3)])
    tree, leaves = H.split_tree(rows)
    leaf, ranges = H.place(rows, tree)
    for path, node in tree.walk():
        m = len(node.points)
        node.near, node.far, node.norms = ranges[path][:m, :, 0], ranges[path][:m, :, 1], ranges[path][m]
    scores = rows @ rows.T
    low, high = np.full(len(rows), 2400.0), np.full(len(rows), 2600.0)
    passed = 0
    for i, path in enumerate(leaves):
        reach = H.may_hold(tree, path, rows, low, high)
        inside = ((scores[:, leaf == i] >= 2400) & (scores[:, leaf == i] <= 2600)).any(axis=1)
        assert not (inside & ~reach).any()
        passed += (~reach).sum()
    assert passed > len(rows)
