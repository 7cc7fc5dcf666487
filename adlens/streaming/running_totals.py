"""Running totals over a stream of ad events, kept exactly once.

The totals live in Spark's streaming state store inside the checkpoint: a
streaming aggregation in update mode emits, for every micro-batch, the keys
whose totals changed together with their new totals.  Each batch's changes
are written to the results folder under ``batch_id=<n>``, replacing that
partition only, so a batch that is replayed after a failure rewrites the
same files instead of adding to them.  The current totals of a key are its
row from the highest batch.

A stop and restart resumes from the checkpoint: files already processed are
not read again and none are skipped.

Totals of many keys outgrow executor memory in the default state store.  Long
streams should set ``spark.sql.streaming.stateStore.providerClass`` to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``
before their first run, which keeps state on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def run_running_totals(
    spark: SparkSession,
    stream: DataFrame,
    keys: list[str | Column],
    aggregations: list,
    checkpoint: str,
    output: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start (and with ``available_now`` run to completion) the totals query.

    ``keys`` are column names, or a time window that lets old totals leave the state.
    """
    totals = stream.groupBy(*keys).agg(*aggregations)
    return run_to_folder(totals, "update", checkpoint, output, query_name, available_now, processing_time)


def run_to_folder(
    rows: DataFrame,
    mode: str,
    checkpoint: str,
    output: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
):
    """Write each micro-batch of ``rows`` once, to its own partition of ``output``.

    ``reduce`` may shrink a batch before it is written.
    """

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        changes = reduce(batch) if reduce else batch
        (
            changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output)
        )

    writer = (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


# Batch number of compacted rows: older than every batch, so a replayed batch still wins.
_COMPACTED = -1


def compact_totals(spark: SparkSession, output: str, keys: list[str], compacted: str) -> None:
    """Write each key's latest totals from ``output`` to the new folder ``compacted``.

    The results folder grows with every batch.  Run this while the stream is
    stopped, then restart it with its old checkpoint and ``compacted`` as its
    output; the old folder is no longer needed.
    """
    changes = spark.read.parquet(output)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = current_totals(spark, output, keys, values)
    latest.withColumn("batch_id", F.lit(_COMPACTED).cast("long")).write.mode("errorifexists").partitionBy("batch_id").parquet(compacted)


def current_totals(
    spark: SparkSession,
    output: str,
    keys: list[str],
    values: list[str],
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The latest totals per key from the results folder."""
    changes = spark.read.parquet(output)
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__latest")
    )
    out = latest.select(*keys, *[F.col("__latest")[v].alias(v) for v in values])
    return finish(out) if finish else out
