"""The conversation trie against a plain one; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from adlens.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth long, length string"


def _turns() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for c in range(0, 400, 2):
        base = rng.randrange(4)
        for turn in range(rng.randint(1, 7)):
            text = f"hello {base}" if turn < 3 else rng.choice([f"turn {turn}", "", None, "é" * turn])
            rows.append((c, turn or None, rng.choice(["user", "assistant"]) if turn > 1 else "user", text, 9, "clash"))
    for c in range(1000, 1060):  # copies of one conversation, longer than most
        rows += [(c, turn, "user", f"copied {turn}", 9, None) for turn in range(30)]
    rows += [(7, 1, "user", "one", 0, None), (7, 1, "user", "one", 0, None), (7, 1, None, "one", 0, None), (7, 1, "user", None, 0, None)]
    rows += [(None, 1, "user", "nobody's", 0, None), (9, 0, "user", "long " * 5000, 0, None)]
    return rows


def _expected(rows: list[tuple], more: list[int]) -> set[tuple]:
    talks: dict[int, list] = {c: [] for c in more}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [(r, t) for *_, r, t in sorted(v)] for c, v in talks.items()}
    members: dict[tuple, list[int]] = {}
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members.setdefault(tuple(talks[c][:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node: tuple) -> tuple[int, int]:
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below(n) for n in children.get(node, [])]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.add((convs[0], len(node), parent, len(convs), len(children.get(node, [])), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("most_turns", [10_000, 25])
def test_trie_matches_a_plain_one(spark, most_turns):
    rows, more = _turns(), [5, 7, 2000]
    want = _expected(rows, more)
    ids = spark.createDataFrame([(c,) for c in [*more, None]], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, most_turns).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (2, 5000), np.uint64)
    keys[0, :100] = 5  # equal in one half
    table = prefix_trie.SlotTable(*keys)
    assert sorted(table.find(*keys)) == list(range(5000))
    assert (table.find(keys[0], keys[1] + np.uint64(1)) == -1).all()
    with pytest.raises(ValueError):
        prefix_trie.SlotTable(np.ones(2, np.uint64), np.ones(2, np.uint64))
