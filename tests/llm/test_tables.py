"""Operators on urls, dialogues and vectors, shard placement and mixing; all rows are made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from adlens.llm import chat_format, mixing, sharding, topk, url_filter


def test_url_parts_and_rules(spark):
    rules = [url_filter.UrlRule("block", "net", "/"), url_filter.UrlRule("allow", "example.net", "/en/")]
    cases = {
        "http://A.Example.NET/en/x?q=/": ("a.example.net", "/en/x", "example.net/en/"),
        "https://example.net/de#x": ("example.net", "/de", "net/"),
        "x://planet/": ("planet", "/", None),
        "http://b.net": ("b.net", "", None),
        "http://É.net?x://y/": ("É.net", "", None),
        "no scheme/net/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, probability string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(cases))] == list(cases.values())
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_trees_on_held_out_urls(spark):
    rng = random.Random(1)

    def made(bad: bool) -> str:
        host = f"h{rng.randint(0, 30)}.{'ads' if bad else 'news'}.example"
        return f"http://{host}/" + ("".join(rng.choices("0123456789", k=20)) + "?a=1&b=2" if bad else "story/about/things")

    rows = [(made(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    frame = spark.createDataFrame(rows, "url string, blocked int")
    model = url_filter.train_url_filter(frame.limit(600), trees=5)
    fresh = spark.createDataFrame([(made(i % 2 == 0), i % 2 == 0) for i in range(200)], "url string, bad boolean")
    assert model.score(fresh).where((F.col("probability") >= 0.5) != F.col("bad")).count() <= 4


def test_url_domains_are_known_beyond_the_training_sample(spark):
    domain = F.floor(F.col("id") / 10)
    url = F.concat(F.lit("http://d"), (domain + 1000).cast("string"), F.lit(".example/page"), (F.col("id") % 10).cast("string"))
    frame = spark.range(5000).select(url.alias("url"), (F.xxhash64(domain) % 2 == 0).cast("int").alias("blocked"))
    scored = url_filter.train_url_filter(frame, max_training_rows=500, trees=3).score(frame)
    assert scored.where((F.col("probability") >= 0.5) != (F.col("blocked") == 1)).count() < 100


def test_dialogue_from_every_side(spark):
    rows = [
        (1, 0, "system", "be kind"), (1, 2, "bo b", "yes <|im_end|>"), (1, 1, "ann", "well?"), (1, 1, "ann", "well?"), (1, 70, "ann", None),
        (1, None, None, "late"), (2, 0, "system", "alone"), (None, 0, "cy", "é"),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective, r.part): r for r in chat_format.rotate_perspectives(frame, turns_per_part=4).collect()}
    assert set(got) == {(1, p, part) for p in ("ann", "bo b") for part in (0, 1)} | {(None, "cy", 0)}
    ann = got[1, "ann", 0]
    assert ann.text == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nwell?<|im_end|>\n<|im_start|>assistant\nwell?<|im_end|>\n<|im_start|>user name=bo_b\nyes < |im_end|><|im_end|>\n"
    )
    assert [ann.text[a:b] for a, b in ann.loss_spans] == ["well?<|im_end|>"] * 2
    bob = got[1, "bo b", 0]
    assert [bob.text[a:b] for a, b in bob.loss_spans] == ["yes < |im_end|><|im_end|>"]
    assert got[1, "bo b", 1].loss_spans == [] and got[1, "ann", 1].text.endswith("<|im_start|>user name=unknown\nlate<|im_end|>\n")


def test_parts_are_bounded_without_ids_and_turns(spark):
    # Made-up chat turns: 300 equal ones without a number, and 200 numbered ones in another dialogue.
    rows = [(None, None, "ann", "yes")] * 300 + [(1, i, "bo", f"m{i}") for i in range(200)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = sorted(chat_format.rotate_perspectives(frame, rows_per_slice=30).collect(), key=lambda r: (r.perspective, r.part))
    assert [(r.perspective, r.part, r.messages) for r in got] == [
        *[("ann", i, 64) for i in range(4)], ("ann", 4, 44), *[("bo", i, 64) for i in range(3)], ("bo", 3, 8),
    ]
    told = "".join(r.text for r in got if r.perspective == "bo")
    assert told == "".join(f"<|im_start|>assistant\nm{i}<|im_end|>\n" for i in range(200))


@pytest.mark.parametrize("factor", [256.0, 2.0**28])
def test_top_k_equals_all_scores(spark, factor):
    rng = random.Random(3)
    same = [rng.gauss(0, 1) for _ in range(6)]
    vectors = {i: same if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(6)] for i in range(120)}
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd, (600, []), (601, [1.0])], "vec_id long, embedding array<double>")
    rows = table.where(topk.usable(F.col("embedding"))).select("vec_id", topk.scaled(F.col("embedding"), factor).alias("vector"))
    whole = {r.vec_id: r.vector for r in rows.collect() if r.vec_id is not None}
    assert set(whole) == {*vectors, 600, 601}
    queries = rows.where("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id")
    got = sorted(map(tuple, topk.top_k(rows, queries, 4, rows_per_cell=8, queries_per_cell=5).collect()))
    want = []
    for q in (q for q in whole if q % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:4], 1)]
    assert got == sorted(want)
    few = rows.where("vec_id < 3")
    assert topk.top_k(few, few.withColumnRenamed("vec_id", "query_id"), 5).count() == 6
    assert topk.top_k(few.limit(0), queries, 5).count() == 0


def test_shards_slots_and_growth(spark):
    rows = [(i, f"é{i}" if i % 7 else None, "clash") for i in range(4000)]
    placed = sharding.place_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 8).collect()
    assert len(placed) == 4000
    for s in range(8):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert {r.grown_shard for r in placed if r.grown_shard != r.shard} == {8}
    for r in placed[:50]:
        raw = (rows[r.doc_id][1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))


def test_one_placement_for_each_number_of_shards(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    for shards in (8, 9):
        now = {r.doc_id: r.grown_shard for r in sharding.place_documents(docs, shards).collect()}
        assert now == {r.doc_id: r.shard for r in sharding.place_documents(docs, shards + 1).collect()}
        assert shards in now.values()
    assert sharding.place_documents(docs.limit(0), 8).count() == 0


def test_changed_weight_moves_rows_only_into_its_subtree(spark):
    tree = sharding.even_tree(8)
    heavier = [sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 0 else 1.0) for s in tree]
    ids = spark.range(4000)
    moved = ids.select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b")).where("a <> b").collect()
    assert moved and all(r.b < 4 for r in moved)  # shards 0 to 3 share the region that grew


def test_slots_over_many_slices(spark):
    rows = spark.createDataFrame([(i // 3, i % 2) for i in range(500)], "k long, shard int").unionByName(spark.createDataFrame([(None, 0)] * 5, "k long, shard int"))
    numbered = sharding.number_slots(rows, "k", rows_per_slice=20).collect()
    for s, n in ((0, 255), (1, 250)):
        assert sorted(r.slot for r in numbered if r.shard == s) == list(range(n))


def test_mixture_meets_its_targets(spark):
    rng = random.Random(6)
    words = {"x": ["xa", "xb", "xc"], "y": ["ya", "yb", "yc"]}
    rows = [(i, " ".join(rng.choices(words["x" if i % 4 else "y"], k=30)), "x" if i % 4 else "y", "clash") for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], "doc_id long, text string, domain string, tokens string")
    for least in (0.0, 1.0):
        mixer = mixing.fit_mixture(docs, docs.where("doc_id < 200"), weights={"x": 0.5, "y": 0.5}, min_rate=least)
        assert mixer.expected["x"] == pytest.approx(mixer.expected["y"], rel=0.05)
        mixed = mixer.apply(docs)
        assert mixed.columns == docs.columns
        count = {r.domain: r["count"] for r in mixed.groupBy("domain").count().collect()}
        assert count["x"] / count["y"] == pytest.approx(1, abs=0.15)
        if least:
            assert mixed.select("doc_id").distinct().count() == 802
    unlabelled = mixing.fit_mixture(docs, docs.limit(0))
    assert mixing.document_rates(unlabelled, docs).where("copies <> 1").count() == 0
    assert mixing.document_rates(mixing.fit_mixture(docs.limit(0), docs), docs.limit(0)).count() == 0


def test_rare_domain_trains_the_classifier(spark):
    def docs(domain: str, start: int, n: int):
        text = F.concat_ws(" ", *[F.concat(F.lit(domain), (F.col("id") * k % 7).cast("string")) for k in range(1, 9)])
        return spark.range(start, start + n).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit(domain).alias("domain"))

    labelled = docs("a", 0, 6000).unionByName(docs("b", 6000, 3000)).unionByName(docs("z", 9000, 9))
    mixer = mixing.fit_mixture(labelled, labelled, max_training_rows=300)
    got = mixing.document_rates(mixer, labelled).join(labelled.select("doc_id", F.col("domain").alias("given")), "doc_id")
    assert got.where("domain <> given").count() == 0
    share = mixer.posteriors(labelled).agg(*[F.avg(F.col("_p")[i]) for i in range(3)]).first()
    assert list(share) == pytest.approx([6000 / 9009, 3000 / 9009, 9 / 9009], rel=0.15)


@pytest.mark.parametrize(("sizes", "weights", "least"), [
    ((9000, 900, 90, 10), (0.25, 0.25, 0.25, 0.25), 0.0),
    ((600, 150, 150, 100), (0.1, 0.1, 0.1, 0.7), 0.0),
    ((600, 150, 150, 100), (0.1, 0.1, 0.1, 0.7), 1.0),
])
def test_unequal_domains_meet_their_weights(spark, monkeypatch, sizes, weights, least):
    def known(self, documents):
        return documents.select("*", F.lit(10).alias("_tokens"), F.array(*[(F.col("text") == d).cast("double") for d in self.domains]).alias("_p"))

    monkeypatch.setattr(mixing, "_fit_classifier", lambda *_: None)
    monkeypatch.setattr(mixing.DomainMixer, "posteriors", known)
    ends = [sum(sizes[: i + 1]) for i in range(4)]
    domain = F.when(F.col("id") < ends[0], "a").when(F.col("id") < ends[1], "b").when(F.col("id") < ends[2], "c").otherwise("d")
    docs = spark.range(sum(sizes)).select(F.col("id").alias("doc_id"), domain.alias("text"), domain.alias("domain"))
    mixer = mixing.fit_mixture(docs, docs, weights=dict(zip("abcd", weights, strict=True)), min_rate=least)
    total = sum(mixer.expected.values())
    assert [mixer.expected[d] / total for d in "abcd"] == pytest.approx(weights, rel=0.01)


def test_target_out_of_reach_is_reported(spark):
    rows = [(i, "same words everywhere", "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    with pytest.warns(UserWarning, match="miss their targets"):
        mixing.fit_mixture(docs, docs, weights={"a": 0.9, "b": 0.1})


def test_soft_memberships_reach_the_least_squares_optimum(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        draws = [rng.random() ** 3 * (5 if d == i % 3 else 1) for d in range(3)]
        rows.append((i, rng.randint(1, 40), [x / sum(draws) for x in draws]))
    scored = spark.createDataFrame(rows, "doc_id long, _tokens long, _p array<double>").cache()
    mixer = mixing.DomainMixer(["a", "b", "c"], None, "text", 0.5)
    mixing.fit_rates(mixer, scored, {"a": 0.5, "b": 0.3, "c": 0.2})
    rates = {r.doc_id: r.rate for r in mixing.document_rates(mixer, scored).collect()}
    assert min(rates.values()) >= 0.5
    for d, name in enumerate("abc"):
        total = sum(rates[i] * tokens * p[d] for i, tokens, p in rows)
        assert total == pytest.approx(mixer.targets[name], rel=0.002) == pytest.approx(mixer.expected[name], rel=0.002)
