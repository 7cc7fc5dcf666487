"""Streaming jobs: the region report, user profiles, credited clicks and visits kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.measures import MONEY_SUFFIX, final_measures, measure_columns, sum_measures
from adlens.operators import tagging as tg
from adlens.operators.events import region_keys
from adlens.schema import AD_EVENTS, APP_DICTIONARY, COUNT_MEASURES, GEO_CELLS, MONEY_MEASURES, STOPWORDS
from adlens.session import work_folder
from adlens.sources.lookups import app_dictionary
from adlens.sources.tables import read_table, table_path
from adlens.streaming.clicks import attribute_clicks
from adlens.streaming.running_totals import current_totals, run_running_totals
from adlens.streaming.visits import count_slots, read_slots, visits


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream watches a folder; a single-file table is watched through a
    glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ad events read as a file stream; the schema comes from the files' footers."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def _folders(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    if checkpoint and output:
        return checkpoint, output
    base = work_folder(spark, name)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/totals"


def region_report_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Region report maintained as events stream in; returns the current totals.

    ``source`` defaults to the ad event table of ``data_dir``.  Passing the
    same ``checkpoint`` and ``output`` on a later run resumes where the last
    run stopped.
    """
    ckpt, out = _folders(spark, "region-report-stream", checkpoint, output)
    stream = event_stream(spark, source or table_path(data_dir, AD_EVENTS), max_files_per_trigger)
    keys = region_keys()
    per_event = stream.select(
        *[c.alias(k) for k, c in keys.items()],
        *[c.alias(n) for n, c in measure_columns().items()],
    )
    run_running_totals(spark, per_event, list(keys), sum_measures(), ckpt, out, "region_report_stream")
    values = COUNT_MEASURES + [m + MONEY_SUFFIX for m in MONEY_MEASURES]
    return current_totals(
        spark, out, list(keys), values, lambda df: df.select(*keys, *final_measures())
    )


def user_profiles_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """User tag profiles maintained as events stream in; returns the current weights.

    The app dictionary, stop words and geo-cell cache are fixed lookups
    joined to the stream.
    """
    ckpt, out = _folders(spark, "user-profiles-stream", checkpoint, output)
    stream = event_stream(spark, source or table_path(data_dir, AD_EVENTS), max_files_per_trigger)
    keyed = tg.with_ids(stream)
    tagged = tg.event_tags(
        keyed,
        tg.ALL_FAMILIES,
        dictionary=app_dictionary(read_table(spark, data_dir, APP_DICTIONARY)),
        cells=read_table(spark, data_dir, GEO_CELLS),
    )
    rows = tg.explode_tags(tagged, ["user_id"], read_table(spark, data_dir, STOPWORDS))
    run_running_totals(
        spark,
        rows,
        ["user_id", "tag"],
        [F.count(F.lit(1)).alias("weight")],
        ckpt,
        out,
        "user_profiles_stream",
    )
    return current_totals(
        spark, out, ["user_id", "tag"], ["weight"],
        lambda df: df.select("user_id", "tag", F.col("weight").cast("long")),
    )


def click_attribution_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    wait: str = "30 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each click with the latest impression of its session in the week before it.

    ``wait`` is how long after later events a row may still arrive; shorter waits
    need less state.  Passing the same ``checkpoint`` and ``output`` resumes.
    """
    ckpt, out = _folders(spark, "click-attribution", checkpoint, output)
    stream = event_stream(spark, source or table_path(data_dir, AD_EVENTS), max_files_per_trigger)
    return attribute_clicks(spark, stream, ckpt, out, wait)


def user_visits_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    checkpoint: str | None = None,
    output: str | None = None,
    wait: str = "30 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each user's visits, separated by half an hour without events; options as above."""
    ckpt, out = _folders(spark, "user-visits", checkpoint, output)
    count_slots(spark, event_stream(spark, source or table_path(data_dir, AD_EVENTS), max_files_per_trigger), ckpt, out, wait)
    return visits(read_slots(spark, out))
