"""Turns raw documents into a sharded training corpus.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  Stages return the columns of ``documents``; the last one adds
the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import decontaminate, jobs, mixing, quality, sharding, shingle_join
from adlens.session import stored
from adlens.sources.tables import read_table

SHARDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, quality.train_quality_model(docs, read_table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return shingle_join.one_of_each(docs, words=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontaminate.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small languages until each has its share; none is dropped."""
    labelled = jobs.labelled_languages(docs, read_table(spark, data_dir, "labels"))
    mixer = mixing.train_domains(labelled, min_rate=1.0)
    scored = stored(mixer.posteriors(docs), "posteriors")
    mixing.fit_rates(mixer, scored)
    return mixer.apply(scored)


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that stores each document."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.even_tree(SHARDS)).cast("int"))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix_languages),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
