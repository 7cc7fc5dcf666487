"""A hub's edges are split over tasks in both star joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.operators import components

SPLIT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _plan_after_run(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hub_is_split_in_both_joins(spark, tmp_path):
    before = {k: spark.conf.get(k, None) for k in SPLIT}
    try:
        for k, v in SPLIT.items():
            spark.conf.set(k, v)
        hub = spark.range(1, 200_001).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
        star = hub.select(F.lit(500_000).cast("long").alias("u"), F.col("u").alias("v"))
        for name, edges in (("large", hub), ("small", star)):
            edges.repartition(16).write.parquet(f"{tmp_path}/{name}")
            edges = spark.read.parquet(f"{tmp_path}/{name}")
            both = components._both_ways(edges) if name == "large" else edges
            components._minima(both).write.parquet(f"{tmp_path}/{name}-minima")
            minima = spark.read.parquet(f"{tmp_path}/{name}-minima")
            step = components._large_star if name == "large" else components._small_star
            assert "skew=true" in _plan_after_run(step(edges, minima)), name
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_only_labels_stay_on_disk(spark):
    from pathlib import Path

    from adlens.session import checkpoint_root

    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "src long, dst long")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    known = set(root.glob("components-*"))
    rows = components.connected_components(spark, edges).collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]
    (made,) = set(root.glob("components-*")) - known
    assert [p.name for p in made.iterdir()] == ["labels"]
