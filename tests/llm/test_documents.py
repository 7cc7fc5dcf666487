"""Operators on documents against brute-force versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import decontaminate, quality, shingle_join, substring_dedup, token_counts

SCHEMA = "doc_id long, text string, component_id string, words int"


def _corpus(seed: int = 5) -> list[tuple]:
    """Random texts with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]

    def fresh(n: int) -> list[str]:
        return rng.choices(words, k=n)

    passage, texts = fresh(60), []
    for _ in range(25):
        texts.append(fresh(rng.randint(1, 120)))
    for _ in range(12):
        texts.append(fresh(rng.randint(0, 40)) + passage + fresh(rng.randint(0, 40)))
    base = fresh(150)
    for _ in range(40):  # near copies at many distances
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(copy[: rng.randint(120, 150)])
    texts += [base] * 15 + [["again", "and"] * 60] + [["one"]] * 3 + [["two", "words"]] * 2
    rows = [(i, " ".join(t), "clash", 1) for i, t in enumerate(texts)]
    rows += [(900, None, None, None), (901, "", None, None), (902, " \t\n", None, None), (903, "É é\u00a0x " * 50, None, None), (None, "no id", None, None)]
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rows = _corpus()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _sets(rows: list[tuple], length: int) -> dict[int, frozenset]:
    out = {}
    for key, text, *_ in rows:
        w = (text or "").encode().lower().split()
        out[key] = frozenset(tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))) if w else frozenset()
    return out


@pytest.mark.parametrize(("length", "percent", "block"), [(4, 85, 512), (5, 80, 7)])
def test_similar_documents_match_all_pairs(corpus, length, percent, block):
    rows, docs = corpus
    sets = {k: s for k, s in _sets(rows, length).items() if k is not None}
    label, links = {k: k for k in sets}, Counter()
    pairs = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
        low, high = sorted((label[a], label[b]))
        label = {k: low if v == high else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.links) for r in shingle_join.join_similar(docs, length, percent, block).collect()}
    assert got.pop(None) == (1, None, 0)
    assert got == {k: (len(sets[k]), label[k], links[k]) for k in sets}


def test_large_groups_never_share_a_task(spark, monkeypatch):
    similar = shingle_join._similar

    def alone(percent):
        linked = similar(percent)

        def checked(tile):
            assert (tile["b"] == -1).all() or tile["group"].nunique() == 1
            return linked(tile)

        return checked

    monkeypatch.setattr(shingle_join, "_similar", alone)
    rows = [(20 * g + i, " ".join(f"g{g}w{j}" for j in range(60)) + f" end{i}") for g in range(6) for i in range(20)]
    got = shingle_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), block=15).collect()
    assert all(r.component_id == r.doc_id // 20 * 20 and r.links == 19 for r in got)


def test_shared_passages_do_not_chain_groups(spark, monkeypatch):
    similar = shingle_join._similar

    def small(percent):
        linked = similar(percent)

        def checked(tile):
            assert tile.groupby("group").size().max() <= 2
            return linked(tile)

        return checked

    monkeypatch.setattr(shingle_join, "_similar", small)
    # Each text ends with the passage that the next one starts with; the last two are near copies.
    texts = [" ".join([*(f"p{i}w{j}" for j in range(30)), *(f"own{i}w{j}" for j in range(60)), *(f"p{i + 1}w{j}" for j in range(30))]) for i in range(40)]
    rows = list(enumerate([*texts, texts[-1] + " end"]))
    got = {r.doc_id: (r.component_id, r.links) for r in shingle_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (i, 0) for i in range(39)} | {39: (39, 1), 40: (39, 1)}


@pytest.mark.parametrize("sizes", [(1, 1), (40, 47), (60, 70), (900, 1050), (4000, 4200)])
def test_sketches_differ_in_no_more_bits_than_sets_in_shingles(sizes):
    draw = np.random.default_rng(3)
    every = draw.integers(0, 2**63, sum(sizes), dtype=np.uint64)
    for shared in {0, sizes[0] // 2, sizes[0]}:
        first, second = every[: sizes[0]], every[sizes[0] - shared : sizes[0] - shared + sizes[1]]
        bits = shingle_join._different_bits([shingle_join._sketch(first)], [shingle_join._sketch(second)])[0, 0]
        assert bits <= sum(sizes) - 2 * shared
        assert shared or bits > min(sizes) / 4


def test_one_document_of_each_group_stays(corpus):
    rows, docs = corpus
    kept = shingle_join.one_of_each(docs)
    assert kept.columns == docs.columns
    groups = {r.doc_id: r.component_id for r in shingle_join.join_similar(docs).collect()}
    assert {r.doc_id for r in kept.collect()} == {*(k for k, v in groups.items() if k == v), None}


@pytest.mark.parametrize("common", [3, 500])
def test_repeated_passages_match_counted_windows(corpus, common):
    rows, docs = corpus
    window = 35
    words = {k: (t or "").encode().split() for k, t, *_ in rows if k is not None}
    count = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, window, common=common).collect()}
    for key, w in words.items():
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            if count[tuple(w[i : i + window])] > 1:
                keep[i : i + window] = [False] * window
        kept = b" ".join(x for x, k in zip(w, keep, strict=True) if k)
        assert (got[key].n_words, got[key].n_removed) == (len(w), keep.count(False))
        assert got[key].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[key].kept in (None, kept.decode()) and (got[key].kept is not None or all(keep))


def test_automaton_counts_every_window():
    rng = random.Random(2)
    for _ in range(500):
        window = rng.randint(1, 4)
        texts = [np.array(rng.choices(range(3), k=rng.randint(window, 12)), np.uint64) for _ in range(rng.randint(1, 5))]
        count = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
        for text, marks in zip(texts, substring_dedup.repeated_windows(texts, window), strict=True):
            assert marks.tolist() == [count[tuple(text[i : i + window])] > 1 for i in range(len(text) - window + 1)]


def test_reordered_benchmark_passages_are_found(spark):
    item = [f"q{i}" for i in range(30)]
    filler = [f"f{i}" for i in range(50)]
    docs = [
        (1, " ".join(filler + item[15:] + filler + item[:15])),  # both halves, in the other order
        (2, " ".join(filler + item[:10])),  # a third of the item
        (3, ", ".join(w.upper() for w in item)),
        (4, None), (5, ""), (6, " ".join(filler * 300)),
    ]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, "!"), (None, "x")], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    report = {r.doc_id: r for r in decontaminate.leak_report(frame, bench).collect()}
    assert {k: (r.item_id, r.coverage) for k, r in report.items()} == {1: (7, 1.0), 3: (7, 1.0)}
    assert [tuple(t) for t in report[1].tiles] == [(50, 15, 15), (115, 0, 15)]
    assert sorted(r.doc_id for r in decontaminate.clean_documents(frame, bench).collect()) == [2, 4, 5, 6]
    assert decontaminate.leak_report(frame, bench.limit(0)).count() == 0


def _longest_first(doc: list[str], item: list[str], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles found by trying every pair of places."""
    free_d, free_i, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and free_d[d + n] and free_i[i + n] and doc[d + n] == item[i + n]:
                    n += 1
                if n > best[2]:
                    best = (d, i, n)
        d, i, n = best
        if n < least:
            return tiles
        free_d[d : d + n], free_i[i : i + n] = [False] * n, [False] * n
        tiles.append(best)


def test_leaks_equal_plain_tiling(spark):
    rng = random.Random(8)
    items = [(i % 25, " ".join(rng.choices("abcd", k=rng.randint(1, 14)))) for i in range(30)]  # five ids repeat
    docs = [(i, " ".join(rng.choices("abcde", k=rng.randint(0, 30)))) for i in range(60)]
    docs += docs[:5] + [(100, items[3][1]), (None, items[4][1])]
    want = Counter()
    for doc_id, text in docs:
        for item_id, item in set(items):
            words = item.split()
            tiles = _longest_first(text.split(), words, min(3, len(words)))
            if (share := sum(t[2] for t in tiles) / len(words)) >= 0.6:
                want[(doc_id, item_id, share, tuple(tiles))] += 1
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.leak_report(frame, bench, least=3).collect()
    assert Counter((r.doc_id, r.item_id, r.coverage, tuple(map(tuple, r.tiles))) for r in got) == want
    leaked = Counter(d for d in docs if any(w[0] == d[0] for w in want))
    assert Counter(map(tuple, decontaminate.clean_documents(frame, bench, least=3).collect())) == Counter(docs) - leaked


def _greedy(word: str, pieces: set[str]) -> int:
    word, count, at = token_counts.WORD_START + word, 0, 0
    while at < len(word):
        fits = [n for n in range(1, len(word) - at + 1) if word[at : at + n] in pieces]
        count += 1 if fits else len(word[at].encode())
        at += max(fits, default=1)
    return count


def test_token_counts_equal_greedy_cutting(spark):
    rng = random.Random(1)
    for _ in range(300):
        pieces = {"".join(rng.choices("▁abcé", k=rng.randint(1, 5))) for _ in range(rng.randint(0, 12))}
        counter = token_counts.PieceCounter(pieces)
        for _ in range(8):
            word = "".join(rng.choices("abcéz", k=rng.randint(0, 12)))
            assert counter[word] == _greedy(word, pieces), (pieces, word)
    docs = spark.createDataFrame([(1, "ab abc"), (2, None), (3, ""), (4, "x" * 50_000)], "doc_id long, text string")
    got = {r.doc_id: (r.words, r.tokens) for r in token_counts.count_tokens(docs, ["▁ab", "c"]).collect()}
    assert got == {1: (2, 3), 2: (0, 0), 3: (0, 0), 4: (1, 50_003)}


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1500):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
        good = rng.random() < 0.8
        rows.append((i, " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)))
        if i % 2:
            labels.append((i, int(good)))
    rows += [(5000, None), (5001, ""), (None, "text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality.score_documents(docs, quality.train_quality_model(docs, marks)).collect()}
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored.values())
    held = [(r.predicted, q) for i, q in labels if (r := scored[i]).held_out]
    assert len(held) > 150 and sum(p == q for p, q in held) / len(held) > 0.95


def test_few_labels_among_many_documents_all_count(spark, monkeypatch):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Text number "), "id").alias("text"))
    marks = docs.where("doc_id % 100 < 2").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    seen = []
    monkeypatch.setattr(quality, "fit", lambda positive, unlabelled, prior: seen.append((len(positive), len(unlabelled))))
    trusted = marks.where(~quality.held_out() & (F.col("quality") == 1)).count()
    quality.train_quality_model(docs, marks, max_training_rows=200)
    quality.train_quality_model(docs, marks, max_training_rows=200, max_trusted_rows=trusted // 2)
    assert seen[0][0] == trusted > 10 and 140 < seen[0][1] < 260
    assert 0 < seen[1][0] < trusted and seen[1][1] == seen[0][1]


def test_empty_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert shingle_join.join_similar(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert quality.score_documents(none, quality.train_quality_model(none, labels)).count() == 0
