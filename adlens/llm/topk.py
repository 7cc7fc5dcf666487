"""Exact top-k search by inner product with a uniform threshold, in three phases.

A vector's score is the sum of its partial scores on slices of the dimensions.

1. Every block of rows lists its best rows on each slice; the k-th best full
   score among all listed rows is a cutoff that the final results can't fall
   below.
2. The cutoff goes to every block.  A row whose score reaches it must reach an
   equal share of it on at least one slice, so the rows that do so on any slice
   are sufficient.
3. The missing slices of those rows are added, which gives exact scores, and the
   best k of them are merged.

Rows and queries meet in cells of bounded size; nothing depends on the size of
the table but the number of cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.storage import stored

SLICES = 2


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def scaled(vector: Column, factor: float = 256.0) -> Column:
    """Each component as the integer ``floor(factor * x)``, computed in doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(factor)))


def _matrices(*columns: pd.Series) -> list[np.ndarray]:
    """One integer matrix per column, all of one width; short vectors end in zeros."""
    width = max((len(v) for c in columns for v in c), default=0)
    out = []
    for c in columns:
        m = np.zeros((len(c), width), np.int64)
        for i, v in enumerate(c):
            m[i, : len(v)] = v
        out.append(m)
    # Doubles multiply faster and are exact while no sum can pass 2^53.
    top = math.prod(float(np.abs(m).max(initial=1)) for m in out)
    return [m.astype(np.float64) for m in out] if top * max(width, 1) < 2**53 else out


def _slice_scores(rows: pd.DataFrame, queries: pd.DataFrame) -> list[np.ndarray]:
    """Partial scores, rows by queries, for each slice."""
    x, q = _matrices(rows["vector"], queries["vector"])
    return [x[:, d] @ q[:, d].T for d in np.array_split(np.arange(x.shape[1]), SLICES)]


def _listed(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "score": []})
        partial = _slice_scores(rows, queries)
        own = rows["vec_id"].to_numpy()[:, None] == queries["query_id"].to_numpy()[None, :]
        listed = np.zeros(own.shape, bool)
        for p in partial:
            for_order = np.where(own, -np.inf, p)
            top = np.argpartition(-for_order, min(k, len(rows)) - 1, axis=0)[:k]
            np.put_along_axis(listed, top, True, axis=0)
        r, q = np.nonzero(listed & ~own)
        return _first_k(k, q, sum(p[r, q] for p in partial), rows["vec_id"].to_numpy()[r], queries)[["query_id", "score"]]

    return best


def _first_k(k: int, q: np.ndarray, score: np.ndarray, ids: np.ndarray, queries: pd.DataFrame) -> pd.DataFrame:
    order = np.lexsort((ids, -score, q))
    q, score, ids = q[order], score[order], ids[order]
    starts = np.searchsorted(q, q)  # where each query's entries begin
    keep = np.arange(len(q)) - starts < k
    return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[q[keep]], "vec_id": ids[keep], "score": score[keep].astype(np.int64)})


def _resolved(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def resolve(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        partial = _slice_scores(rows, queries)
        cutoff = queries["cutoff"].to_numpy(np.float64, na_value=-np.inf)
        enough = np.zeros(partial[0].shape, bool)
        for p in partial:
            enough |= p >= cutoff / SLICES
        enough &= rows["vec_id"].to_numpy()[:, None] != queries["query_id"].to_numpy()[None, :]
        r, q = np.nonzero(enough)
        score = sum(p[r, q] for p in partial)
        reach = score >= cutoff[q]
        r, q, score = r[reach], q[reach], score[reach]
        return _first_k(k, q, score, rows["vec_id"].to_numpy()[r], queries)

    return resolve


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, rows_per_cell: int = 2048, queries_per_cell: int = 1024, least_cells: int = 32) -> DataFrame:
    """The ``k`` best rows for every query, exactly.

    ``rows`` has ``vec_id`` and ``vector`` (integers), ``queries`` ``query_id``
    and ``vector``.  A query never finds rows with its own id; fewer than ``k``
    other rows give a shorter list.  Ties go to the smaller ``vec_id``.  Rows
    with a null id or vector take no part; a query id that repeats counts once,
    with its smallest vector.  Vectors of unequal length are compared as if the
    shorter ended in zeros.  Scores have to fit a 64-bit integer.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    rows = stored(rows.where("vec_id is not null and vector is not null").select("vec_id", "vector"), "vectors")
    queries = stored(
        queries.where("query_id is not null and vector is not null").groupBy("query_id").agg(F.min("vector").alias("vector")), "queries"
    )
    cells = max(least_cells, math.ceil(rows.count() / rows_per_cell))
    blocks = max(1, math.ceil(queries.count() / queries_per_cell))

    spread = rows.select(
        "vec_id", "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(cells)).alias("cell"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    ).groupBy("cell", "block")

    def asked(q: DataFrame):
        return q.withColumns({
            "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"),
            "cell": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))),
        }).groupBy("cell", "block")

    listed = spread.cogroup(asked(queries)).applyInPandas(_listed(k), "query_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (
        listed.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        .groupBy("query_id").agg(F.min(F.when(F.col("rank") == k, F.col("score"))).alias("cutoff"))
    )
    limited = stored(queries.join(cutoffs, "query_id", "left"), "cutoffs")
    found = spread.cogroup(asked(limited)).applyInPandas(_resolved(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
