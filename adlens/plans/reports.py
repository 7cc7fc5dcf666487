"""Report jobs: funnel and spend by region, app, device and channel; counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import events as ev
from adlens.operators import reports as rp
from adlens.operators import sessions
from adlens.operators.channel_credit import channel_credit as credited_channels
from adlens.plans.ingest import log_to_parquet
from adlens.schema import AD_EVENTS, APP_DICTIONARY
from adlens.session import work_folder
from adlens.sinks.files import write_region_counts_json, write_report_text
from adlens.sinks.jdbc import append_to_table
from adlens.sources.lookups import app_dictionary
from adlens.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS)


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_dictionary(read_table(spark, data_dir, APP_DICTIONARY))


def region_report(spark: SparkSession, data_dir: str, text_output: str | None = None) -> DataFrame:
    """Funnel, impressions, clicks, bids, wins and spend per province and city.

    With ``text_output`` the report is also written as lines
    ``(province,city),m1,...,m9``.
    """
    report = rp.region_report(_events(spark, data_dir))
    if text_output:
        write_report_text(rp.report_lines(report, ["provincename", "cityname"], True), text_output)
    return report


def region_report_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The region report as lines ``(province,city),m1,...,m9``.

    With ``output`` the lines are written there as text files; the job fails if
    the folder exists.
    """
    lines = rp.report_lines(rp.region_report(_events(spark, data_dir)), ["provincename", "cityname"], True)
    if output:
        write_report_text(lines, output)
    return lines


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from request to impression and from impression to click, per ad session."""
    return sessions.session_funnel(_events(spark, data_dir))


def app_report(spark: SparkSession, data_dir: str, text_output: str | None = None) -> DataFrame:
    """The nine measures per app name resolved through the dictionary.

    With ``text_output`` the report is also written as lines ``app,m1,...,m9``.
    """
    report = rp.app_report(_events(spark, data_dir), _dictionary(spark, data_dir))
    if text_output:
        write_report_text(rp.report_lines(report, ["app"], False), text_output)
    return report


def region_app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures for every app within every province and city."""
    return rp.region_app_report(_events(spark, data_dir), _dictionary(spark, data_dir))


def device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures by operating system, network and carrier code."""
    return rp.device_report(_events(spark, data_dir))


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine measures per ad platform channel."""
    return rp.channel_report(_events(spark, data_dir))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of events and of the nine measures."""
    return rp.report_totals(_events(spark, data_dir))


def top_apps_by_clicks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten apps with the most clicks."""
    return rp.top_apps_by_clicks(app_report(spark, data_dir), k)


def region_event_counts(spark: SparkSession, data_dir: str, json_output: str | None = None) -> DataFrame:
    """Event counts per province and city; optionally stored as partitioned JSON."""
    counts = rp.region_counts(_events(spark, data_dir))
    if json_output:
        write_region_counts_json(counts, json_output)
    return counts


def region_counts_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Event counts per province and city, appended to a database table when given one.

    Returns the rows one run appends.  Without ``url`` and ``table`` nothing is
    written; one without the other is an error.
    """
    counts = rp.region_counts(_events(spark, data_dir))
    if url or table:
        append_to_table(counts, url or "", table or "", properties)
    return counts


def event_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event funnel, delivery, bid and spend indicators."""
    return ev.event_measures(_events(spark, data_dir))


def event_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event device identifier list and primary identifier."""
    return ev.event_user_ids(_events(spark, data_dir))


def event_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event resolved app name."""
    return ev.event_app_names(_events(spark, data_dir), _dictionary(spark, data_dir))


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a geohash cell inside the covered area."""
    return ev.located_events(_events(spark, data_dir))


def campaign_report_from_text(
    spark: SparkSession, data_dir: str, log_text: str | None = None, events_output: str | None = None, rejected_output: str | None = None
) -> DataFrame:
    """From a day's raw log lines, re-deliveries removed, to the report for each advertiser.

    The log is read from the text files at ``log_text``, or from the stored table
    of its lines.  The typed events are written as Snappy Parquet to
    ``events_output`` and the lines with too few fields to ``rejected_output``;
    without these, both go to the checkpoint folder.
    """
    events_path = events_output or work_folder(spark, "typed-events")
    log_to_parquet(spark, data_dir, events_path, rejected_output or work_folder(spark, "short-lines"), log_text, once=True)
    return rp.campaign_report(spark.read.parquet(events_path))


def channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicks, shared among the ad channels by how many would be lost without each."""
    return credited_channels(_events(spark, data_dir))
