"""Spelling variants against a brute-force version; all words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from adlens.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words() -> dict[str, int]:
    rng = random.Random(4)
    words = {}
    for _ in range(60):
        base = "".join(rng.choices("abcé", k=rng.randint(6, 11)))
        words[base] = rng.randint(5, 3000)
        for _ in range(5):
            at, letter = rng.randrange(len(base) + 1), rng.choice("abcéx")
            base = rng.choice([base[:at] + letter + base[at:], base[:at] + base[at + 1 :], base[:at] + letter + base[at + 1 :]])
            words[base] = rng.choice([5, 6, 30, 150, 900])
    return words | {"a" * n: 10**n for n in range(4, 9)} | {"z" * 3000: 5, "z" * 3001: 25}


@pytest.mark.parametrize("words_per_shard", [20_000, 40])
def test_variants_match_brute_force(spark, words_per_shard):
    words = {w: n for w, n in _words().items() if len(w) >= 6}
    form, near = {}, {}
    for w, n in words.items():
        others = [(-words[v], v) for v in words if _near(w, v)]
        near[w] = len(others)
        best = min(others, default=None)
        form[w] = best[1] if best and -best[0] >= 5 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, near[w], words.get(form[w])) for w, n in words.items()}
    rows = [(w, n, "clash") for w, n in _words().items()] + [(None, 9, None), ("nocount", None, None)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n int, part string"), words_per_shard=words_per_shard)
    assert got.count() == len(want) and set(map(tuple, got.collect())) == want
    assert any(form[form[w]] for w in words if form[w])


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Éclair éclair ÉCLAIR étude-étude9Études", "x" * 7 + " " + "X" * 7 + "×÷abcdef", None, "", "short", "longer\nlonger " * 500]
    want = Counter()
    for t in texts:
        want.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    lower = Counter()
    for w, n in want.items():
        lower["".join(c.lower() if c < "\x80" else c for c in w)] += n
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == lower
    empty = spelling.group_variants(spelling.count_words(docs.limit(0)))
    assert empty.count() == 0
