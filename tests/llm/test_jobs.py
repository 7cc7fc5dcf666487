"""The registered text jobs against plain Python on the given tables, and stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm import jobs

FOLDERS = ["sf0.001", "odd"]


def _table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(params=FOLDERS)
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def test_similar_documents(spark, folder):
    sets = {}
    for r in _table(folder, "documents"):
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    by_size = sorted((k for k in sets if sets[k]), key=lambda k: len(sets[k]))
    for at, a in enumerate(by_size):
        for b in by_size[at + 1 :]:
            if 100 * len(sets[a]) < 85 * len(sets[b]):
                break
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jobs.similar_documents(spark, folder).collect()}
    assert got == {(k, len(s), find(k)) for k, s in sets.items()}


def test_repeated_passages(spark, folder):
    words = {r["doc_id"]: (r["text"] or "").encode().split() for r in _table(folder, "documents")}
    count = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = set()
    for key, w in words.items():
        keep = [True] * len(w)
        for i in range(len(w) - 34):
            if count[tuple(w[i : i + 35])] > 1:
                keep[i : i + 35] = [False] * 35
        kept = b" ".join(x for x, k in zip(w, keep, strict=True) if k)
        want.add((key, len(w), keep.count(False), hashlib.sha256(kept).hexdigest()))
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, folder).collect()} == want


def test_nearest_vectors(spark, folder):
    vectors = {
        r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
        for r in _table(folder, "embeddings") if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    want = set()
    for query in (k for k in vectors if k % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(v, vectors[query], strict=False)), k) for k, v in vectors.items() if k != query]
        want |= {(query, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in jobs.nearest_vectors(spark, folder).collect()} == want


def test_shard_placement(spark, folder):
    placed = jobs.shard_placement(spark, folder).collect()
    texts = Counter((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in _table(folder, "documents"))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == texts
    for shard in range(8):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 8) for r in placed)


@pytest.fixture(scope="module")
def messy(spark, data_root):
    """Documents with rows made up for the test: without id or text, repeated, and with a benchmark item."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    item = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").where("length(text) > 100").orderBy("item_id").first()["text"]
    one = docs.where("text is not null").orderBy("doc_id").limit(1)
    odd = [
        one.withColumn("doc_id", F.lit(None).cast("long")), one.withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(-1).cast("long")),
        one.withColumn("text", F.lit("")).withColumn("doc_id", F.lit(-2).cast("long")), one,
        one.withColumn("text", F.lit(item)).withColumn("doc_id", F.lit(-3).cast("long")),
    ]
    for rows in odd:
        docs = docs.unionByName(rows.select([F.col(c).cast(docs.schema[c].dataType) for c in docs.columns]))
    # Names that the stages could use themselves.
    return docs.withColumns({"component_id": F.lit("clash"), "score": F.lit(1.5), "tiles": F.lit(None).cast("int")}).cache()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, data_root, messy, name, stage):
    folder = f"{data_root}/sf0.001"
    result = stage(spark, messy, folder)
    assert result.columns == messy.columns + ["shard"] * (name == "sharding")
    before, after = (Counter((r.doc_id, r.text) for r in d.select("doc_id", "text").collect()) for d in (messy, result))
    assert after.keys() <= before.keys()
    if name == "decontamination":
        assert -3 not in {k for k, _ in after} and {-1, -2, None} <= {k for k, _ in after}
    if name == "near copies":
        assert {-1, -2, None} <= {k for k, _ in after}
    if name == "mixing":
        assert all(after[row] >= n for row, n in before.items())
    if name == "sharding":
        assert after == before
    assert stage(spark, messy.limit(0), folder).count() == 0
