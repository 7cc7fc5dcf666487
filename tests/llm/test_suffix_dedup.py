"""Suffix arrays and the removal of repeated bytes against brute-force versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from adlens.llm import suffix_dedup
from adlens.llm.suffix_array import common_prefixes, suffix_array


def _strings(count: int) -> list[list[int]]:
    rng = random.Random(1)
    out = [[], [0], [7] * 40, [1, 0] * 30, [0, 1, 1] * 20]
    for _ in range(count):
        symbols = rng.choice([1, 2, 3, 5, 50, 250])
        text = [rng.randrange(symbols) for _ in range(rng.randint(0, 60))]
        out.append(text * rng.choice([1, 1, 3]))
    return out


def test_suffix_array_and_common_prefixes():
    for text in _strings(1500):
        order = suffix_array(np.array(text, np.int64))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, shared = common_prefixes(np.array(text, np.uint8), order, 9)
        for a, b in zip([-1, *order.tolist()], order.tolist()):
            common = 0
            while a >= 0 and common < 9 and max(a, b) + common < len(text) and text[a + common] == text[b + common]:
                common += 1
            assert (before[b], shared[b]) == (a, common)


def _texts() -> list[str | None]:
    rng = random.Random(3)

    def fresh(n: int) -> str:
        return "".join(rng.choices("abcdefghij é\n", k=n))

    passage, line = fresh(90), fresh(33)
    texts: list[str | None] = [fresh(rng.randint(0, 200)) for _ in range(20)]
    texts += [fresh(rng.randint(0, 60)) + passage[rng.randint(0, 30) :] + fresh(rng.randint(0, 60)) for _ in range(20)]
    texts += [fresh(50) + line + fresh(50) for _ in range(30)]  # many contexts of one line
    base = fresh(400)
    for _ in range(12):  # near copies
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = "X"
        texts.append("".join(copy))
    texts += [base] * 4 + ["a" * 41, "a" * 300, "ab" * 30, "é" * 25, fresh(39), fresh(40), fresh(3000) * 2]
    return [*texts, None, "", None]


@pytest.mark.parametrize("common", [4000, 3])
def test_repeated_bytes_match_brute_force(spark, common):
    length, texts = 40, _texts()
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for key, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want.append((key if key % 17 else None, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    rows = [(key if key % 17 else None, t, "clash", 1) for key, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sha string, copies int").repartition(3)
    got = suffix_dedup.remove_repeated_bytes(docs, length, bytes_per_shard=3000, common=common)
    assert sorted(map(tuple, got.drop("kept").collect()), key=repr) == sorted(want, key=repr)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got.where("kept is not null").collect())


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x" * 30 + "y" * 30), (1, "x" * 30 + "y" * 30), (2, "x" * 20 + "z" * 9)], "doc_id long, text string")
    got = suffix_dedup.remove_repeated_bytes(docs, 20)
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in got.collect()) == [(1, 60, 1), (1, 60, 1), (2, 20, 1)]
    assert suffix_dedup.remove_repeated_bytes(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        suffix_dedup.remove_repeated_bytes(docs, 7)
