"""Jobs that prepare training text: one operator over one table of a data folder.

Each takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` as a whole
and returns the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    chat_format, decontaminate, mixing, quality, sharding, shingle_join, substring_dedup, suffix_dedup, token_counts,
    topk, url_filter,
)
from adlens.session import stored
from adlens.sources.tables import read_table

#: Hosts and paths with a settled verdict.
URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages a crawl may keep, judged by their URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training dialogues, one for each speaker as the assistant."""
    return chat_format.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every fiftieth vector.

    Components count as ``floor(256 * x)``, so scores are integers.  Vectors with
    null or non-finite components take no part.
    """
    table = read_table(spark, data_dir, "embeddings")
    vectors = table.where(topk.usable(F.col("embedding"))).select("vec_id", topk.scaled(F.col("embedding")).alias("vector"))
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return topk.top_k(vectors, queries, k)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return shingle_join.join_similar(read_table(spark, data_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that repeat."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"), window=35).drop("kept")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes or more that repeat."""
    return suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"), length=200).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain most of a benchmark item, with the matching passages."""
    return decontaminate.leak_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out to measure it."""
    documents = read_table(spark, data_dir, "documents")
    return quality.score_documents(documents, quality.train_quality_model(documents, read_table(spark, data_dir, "labels")))


def shard_placement(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard once another is added."""
    return sharding.place_documents(read_table(spark, data_dir, "documents"), shards)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a SentencePiece vocabulary.

    ``vocabulary`` is the path of a model file; the default is
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), token_counts.sentencepiece_vocabulary(path))


def labelled_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Reviewed documents (those with a row in ``labels``) with their language as the domain."""
    return documents.join(labels.select("doc_id"), "doc_id", "left_semi").select("doc_id", "text", F.col("lang").alias("domain"))


def domain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that languages meet their share of the tokens."""
    documents = read_table(spark, data_dir, "documents")
    mixer = mixing.train_domains(labelled_languages(documents, read_table(spark, data_dir, "labels")))
    scored = stored(mixer.posteriors(documents.select("doc_id", "text")).drop("text"), "posteriors")
    mixing.fit_rates(mixer, scored)
    return mixing.document_rates(mixer, scored)
