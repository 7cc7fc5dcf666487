"""Connected components of an undirected graph as an iterated DataFrame job.

Spark has no built-in connected components for DataFrames in Python, so the
components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is a few aggregations and equi-joins; the number of rounds grows
with the logarithm of the component size, not with the graph's diameter, so
long chains stay cheap.

Each node keeps only the minimum of its neighbours (a partial aggregation),
never its neighbour list, so a hub with millions of neighbours costs no more
memory in one task than any other node.  The minima are stored before they are
joined back, so that a hub's edges are split over tasks.  Edges are written to a fresh folder
under the checkpoint root after every round: that cuts the lineage, keeps
plan sizes flat, and lets a lost executor recompute from the last round.

Labels are the smallest vertex of each component in the key type's natural
order (binary order for strings).  Vertices other than whole numbers are numbered
in that order first, so that the rounds move numbers instead of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adlens.session import remove_own_folder, stored, work_folder

DEFAULT_MAX_ROUNDS = 100


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges as (u, v) with u >= v; self-loops are kept as (u, u) so
    that vertices seen only on a self-loop are still known."""
    return edges.select(
        F.greatest("src", "dst").alias("u"),
        F.least("src", "dst").alias("v"),
    ).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _minima(e: DataFrame) -> DataFrame:
    """Each node with the smallest of its neighbours and itself."""
    return e.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(e: DataFrame, minima: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the node's smallest neighbour.

    ``minima`` is read from storage: adaptive execution splits a hub's rows only
    when both sides of the join come straight from a shuffle.
    """
    bigger = _both_ways(e).where(F.col("v") > F.col("u"))
    # Duplicates are removed once, at the end of the following small-star step.
    return bigger.join(minima, on="u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame, minima: DataFrame) -> DataFrame:
    """Attach a node's smaller neighbours to the smallest of them (``minima`` as above)."""
    return e.join(minima, on="u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one parent and no parent has a parent.

    One aggregation over both edge ends answers both questions in one job.
    """
    ends = e.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        e.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inn"))
    )
    degrees = ends.groupBy("node").agg(F.sum("out").alias("out"), F.sum("inn").alias("inn"))
    bad = degrees.where((F.col("out") > 1) | ((F.col("out") >= 1) & (F.col("inn") >= 1)))
    return bad.limit(1).count() == 0


def connected_components(
    spark: SparkSession,
    edges: DataFrame,
    vertices: DataFrame | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst`` (direction, repeats and
    self-loops do not matter); ``vertices`` (column ``id``) adds isolated
    vertices.  Returns ``(id, component)`` with one row per vertex.  Raises if
    the rounds do not converge within ``max_rounds`` rather than returning
    partial labels.
    """
    if isinstance(edges.schema["src"].dataType, IntegralType):
        return _labels(spark, edges, vertices, max_rounds)
    links = stored(_oriented(edges), "links")
    ends = links.select(F.col("u").alias("id")).unionByName(links.select(F.col("v").alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select("id"))
    # Sorted partitions are numbered one after the other, so numbers are in the order of the vertices.
    numbers = stored(ends.distinct().orderBy("id").select("id", F.monotonically_increasing_id().alias("no")), "vertex-numbers")
    numbered = (
        links.join(numbers.select(F.col("id").alias("u"), F.col("no").alias("src")), "u")
        .join(numbers.select(F.col("id").alias("v"), F.col("no").alias("dst")), "v")
    )
    labels = _labels(spark, numbered.select("src", "dst"), numbers.select(F.col("no").alias("id")), max_rounds)
    named = labels.select(F.col("id").alias("no"), F.col("component").alias("first")).join(numbers, "no")
    firsts = stored(named.where(F.col("no") == F.col("first")).select("first", F.col("id").alias("component")), "component-names")
    return stored(named.join(firsts, "first").select("id", "component"), "components-by-name")


def _labels(spark: SparkSession, edges: DataFrame, vertices: DataFrame | None, max_rounds: int) -> DataFrame:
    """:func:`connected_components` on the vertices as they are."""
    folder = work_folder(spark, "components")
    path = f"{folder}/round-0"
    _oriented(edges).write.parquet(path)
    base = spark.read.parquet(path)
    current = base.where(F.col("u") != F.col("v"))
    converged = False
    for round_no in range(1, max_rounds + 1):
        path = f"{folder}/round-{round_no}"

        def kept(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{path}/{name}")
            return spark.read.schema(df.schema).parquet(f"{path}/{name}")

        large = kept(_large_star(current, kept(_minima(_both_ways(current)), "large-minima")), "large-star")
        minima = kept(_minima(large), "small-minima")
        moved = _small_star(large, minima).unionByName(minima.select("u", F.col("m").alias("v")))
        current = kept(moved.distinct(), "edges")
        if _is_star_forest(current):
            converged = True
            break
    if not converged:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")

    # Every endpoint, from the stored first round rather than the source plan.
    ends = base.select(F.col("u").alias("id")).unionByName(base.select(F.col("v").alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select("id"))
    all_ids = ends.distinct()
    labelled = current.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = all_ids.join(labelled.select("id"), on="id", how="left_anti").select(
        "id", F.col("id").alias("component")
    )
    result = labelled.unionByName(roots)
    final_path = f"{folder}/labels"
    result.write.parquet(final_path)
    for r in range(0, round_no + 1):
        remove_own_folder(spark, f"{folder}/round-{r}")
    return spark.read.parquet(final_path)
