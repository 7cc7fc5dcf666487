"""Merged identities kept up to date day by day.

A new day's links are lifted from identifiers to the labels they have already.
Components over those few links say which stored labels merge, so neither
earlier events nor the inside of stored components are looked at again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.components import connected_components
from adlens.session import stored

LABELS = "id string, component string, label_day string"


def add_links(spark: SparkSession, labels: DataFrame, edges: DataFrame, day: str) -> DataFrame:
    """The labels after ``edges`` (``src``, ``dst``; a self-loop for a lone identifier) of ``day``.

    ``labels`` has ``id``, ``component`` (the smallest linked identifier) and
    ``label_day``, the day that gave the identifier this label.  Only rows whose
    label changes get ``day``, so adding the same links again changes nothing.
    """
    links = stored(edges.select("src", "dst"), "day-links")
    known = labels.select("id", "component")
    lifted = (
        links.join(known.toDF("src", "src_label"), "src", "left").join(known.toDF("dst", "dst_label"), "dst", "left")
        .select(F.coalesce("src_label", "src").alias("src"), F.coalesce("dst_label", "dst").alias("dst")).distinct()
    )
    merged = connected_components(spark, lifted).toDF("label", "merged")
    moved = F.col("merged") < F.col("component")
    kept = labels.join(merged, labels["component"] == merged["label"], "left").select(
        "id", F.when(moved, F.col("merged")).otherwise(F.col("component")).alias("component"),
        F.when(moved, F.lit(day)).otherwise(F.col("label_day")).alias("label_day"),
    )
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    new = ends.join(known.select("id"), "id", "left_anti").join(merged, F.col("id") == F.col("label"))
    return kept.unionByName(new.select("id", F.col("merged").alias("component"), F.lit(day).alias("label_day")))


def read_labels(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The newest labels in the store at ``path`` and their version; none, version 0, without a store."""
    try:
        versions = spark.read.schema(f"{LABELS}, version long").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LABELS), 0
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version"), newest


def update_labels(spark: SparkSession, edges: DataFrame, day: str, path: str) -> None:
    """Add a day's links to the labels stored at ``path``.

    The result is a new version beside the earlier ones: readers that have begun
    are not disturbed, and a run that fails half-way leaves the last version in
    force.
    """
    labels, version = read_labels(spark, path)
    add_links(spark, labels, edges, day).write.parquet(f"{path.rstrip('/')}/version={version + 1}")
