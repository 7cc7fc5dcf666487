"""Profile jobs: tag families, daily user profiles, merged identities, stored profiles."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlens.functions.tags import app_tags
from adlens.functions.text import non_blank
from adlens.functions.times import leading_date, store_day
from adlens.operators import audience
from adlens.operators import identity as idn
from adlens.operators import profiles as pf
from adlens.operators import tagging as tg
from adlens.operators.components import connected_components
from adlens.operators.events import with_app
from adlens.operators.identity_updates import read_labels, update_labels
from adlens.operators.quality import identified_user
from adlens.operators.segments import audience_segments as divide_audience
from adlens.plans.ingest import log_to_parquet
from adlens.schema import (
    AD_EVENTS,
    APP_DICTIONARY,
    GEO_CELLS,
    GRAPH_EDGES,
    GRAPH_VERTICES,
    PROFILE_HISTORY,
    STOPWORDS,
)
from adlens.session import stored, work_folder
from adlens.sinks.profile_store import read_store, upsert_day, upsert_days
from adlens.sources.lookups import app_dictionary, read_dictionary_text, read_stopword_text
from adlens.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_PROFILE_DAY = "20261207"
DEFAULT_UPSERT_DAY = "20261130"
# Android on Wifi: the default audience of the audience selection job.
DEFAULT_AUDIENCE = ("D00010001", "D00020001")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS)


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_dictionary(read_table(spark, data_dir, APP_DICTIONARY))


def _stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STOPWORDS)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GEO_CELLS)


def profiles_for(spark: SparkSession, data_dir: str, families: Sequence[str]) -> DataFrame:
    """``(user_id, tag, weight)`` from the given tag families."""
    return tg.user_profiles(
        _events(spark, data_dir),
        families,
        dictionary=_dictionary(spark, data_dir) if tg.APP in families else None,
        stopwords=_stopwords(spark, data_dir) if tg.KEYWORD in families else None,
        cells=_cells(spark, data_dir) if tg.BUSINESS_AREA in families else None,
    )


def tags_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users profiled by ad slot type and slot name."""
    return profiles_for(spark, data_dir, [tg.AD_SLOT])


def tags_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users profiled by ad platform channel."""
    return profiles_for(spark, data_dir, [tg.CHANNEL])


def tags_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users profiled by app."""
    return profiles_for(spark, data_dir, [tg.APP])


def tags_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users profiled by operating system, network and carrier."""
    return profiles_for(spark, data_dir, [tg.DEVICE])


def tags_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users profiled by request keywords (stop words and odd lengths left out)."""
    return profiles_for(spark, data_dir, [tg.KEYWORD])


def tags_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users profiled by province and city."""
    return profiles_for(spark, data_dir, [tg.REGION])


def tags_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users profiled by the business areas of the cells their events fall in."""
    return profiles_for(spark, data_dir, [tg.BUSINESS_AREA])


def user_profiles_daily(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_PROFILE_DAY,
    store_path: str | None = None,
) -> DataFrame:
    """All seven tag families summed per user.

    With ``store_path`` the profiles are packed and upserted into the profile
    store for ``day``; ``day`` only labels the stored value.
    """
    profiles = profiles_for(spark, data_dir, tg.ALL_FAMILIES)
    if store_path:
        upsert_day(spark, pf.pack_profiles(profiles), day, store_path)
    return profiles


def profile_store_upsert(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_UPSERT_DAY,
    store_path: str | None = None,
) -> DataFrame:
    """The profile store after writing the day's profiles over the stored history.

    Without ``store_path`` the stored history table is the store and the
    result is computed without writing.  With it, the day is upserted into
    that store and the store is read back.
    """
    packed = pf.pack_profiles(profiles_for(spark, data_dir, tg.ALL_FAMILIES))
    if store_path:
        upsert_day(spark, packed, day, store_path)
        return read_store(spark, store_path).select("user_id", "day", "tags")
    history = read_table(spark, data_dir, PROFILE_HISTORY)
    return pf.merge_day(history, packed, day).select("user_id", "day", "tags")


def profile_store_history_merge(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The profile store after writing the profiles of every event day over the stored history.

    An event belongs to the day in its ``requestdate``; the job warns how many
    events have no usable date and so belong to none.  With ``store_path`` the
    days are upserted into that store, which is created when absent, and the
    store is read back.
    """
    dates = Observation("event dates")
    dated = _events(spark, data_dir).withColumn("day", store_day(leading_date("requestdate")))
    events = dated.observe(dates, F.count_if(F.col("day").isNull()).alias("missing"))
    profiles = tg.user_profiles(
        events.where("day is not null"),
        dictionary=_dictionary(spark, data_dir),
        stopwords=_stopwords(spark, data_dir),
        cells=_cells(spark, data_dir),
        by=["day"],
    )
    packed = stored(pf.pack_profiles(profiles, "user_id", "day"), "profiles-by-day")
    if missing := dates.get["missing"]:
        log.warning("%d events have no usable date and are in no profile", missing)
    if store_path:
        upsert_days(spark, packed, store_path)
        return read_store(spark, store_path).select("user_id", "day", "tags")
    return pf.merge_days(read_table(spark, data_dir, PROFILE_HISTORY), packed)


def rolling_profiles(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_PROFILE_DAY, half_life: float = 7.0
) -> DataFrame:
    """The day's profiles merged with the stored earlier days, whose weights halve every ``half_life`` days."""
    today = profiles_for(spark, data_dir, tg.ALL_FAMILIES)
    return pf.fading_profiles(today, read_table(spark, data_dir, PROFILE_HISTORY), day, half_life)


def lookalike_users(spark: SparkSession, data_dir: str, seed: DataFrame | None = None) -> DataFrame:
    """Every other user's resemblance to a ``seed`` audience (``user_id``); by default, the users who clicked."""
    if seed is None:
        seed = audience.clicking_users(_events(spark, data_dir))
    return audience.lookalikes(profiles_for(spark, data_dir, tg.ALL_FAMILIES), seed)


def audience_segments(spark: SparkSession, data_dir: str, segments: int = 8) -> DataFrame:
    """All identified users divided into segments of similar tag profiles."""
    return divide_audience(profiles_for(spark, data_dir, tg.ALL_FAMILIES), segments)


def tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules from tags that a tenth of the users carry together to a further tag that half of them have."""
    return audience.tag_rules(profiles_for(spark, data_dir, tg.ALL_FAMILIES))


def engagement_profiles(spark: SparkSession, data_dir: str, rule: tg.TagRule | None = None) -> DataFrame:
    """Profiles from a caller's rule that also gives weights.

    ``rule`` sees the events with ``app``, their resolved app name.  The default
    grades interest in an app from request to click.
    """
    named = with_app(_events(spark, data_dir), _dictionary(spark, data_dir))
    return tg.user_profiles(named, families=(), extra=rule or app_engagement_rule)


def app_engagement_rule(events: DataFrame) -> Column:
    """The event's app tag, weighing 1 for a request, 2 for an impression and 3 for a click."""
    graded = F.transform(app_tags(F.col("app")), lambda t: F.struct(t.alias("tag"), F.col("requestmode").alias("weight")))
    return F.when(F.col("requestmode").isin(1, 2, 3), graded)


def custom_tag_profiles(spark: SparkSession, data_dir: str, rule: tg.TagRule | None = None) -> DataFrame:
    """Profiles from a caller's own tag rule instead of the built-in families.

    ``rule`` maps the event DataFrame to a column with an array of tags for each
    event, or of structs of a tag and its weight.  The default rule tags the device model (``DV`` + model)
    when it is non-blank.
    """
    chosen = rule or device_model_rule
    return tg.user_profiles(_events(spark, data_dir), families=(), extra=chosen)


def device_model_rule(events: DataFrame) -> Column:
    """Example tag rule: 'DV' + the device model when non-blank."""
    return F.array_compact(F.array(F.when(non_blank("device"), F.concat(F.lit("DV"), F.col("device")))))


def tag_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience size of every tag."""
    return pf.tag_user_counts(profiles_for(spark, data_dir, tg.ALL_FAMILIES))


def tag_audience(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = DEFAULT_AUDIENCE
) -> DataFrame:
    """Users carrying every target tag."""
    return pf.tag_audience(profiles_for(spark, data_dir, tg.ALL_FAMILIES), targets)


def user_top_tags(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each user's strongest tags."""
    return pf.user_top_tags(profiles_for(spark, data_dir, tg.ALL_FAMILIES), k)


def top_keywords(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent request keywords."""
    return tg.top_keywords(_events(spark, data_dir), _stopwords(spark, data_dir), k)


def profile_history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles totalled per user and tag over all days."""
    return pf.history_totals(read_table(spark, data_dir, PROFILE_HISTORY))


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest stored profile."""
    return pf.latest_profiles(read_table(spark, data_dir, PROFILE_HISTORY))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links from each event's first identifier to all its identifiers."""
    return idn.identity_edges(_events(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event tags on first identifiers, plus identifiers at weight 0."""
    return idn.identity_vertices(
        _events(spark, data_dir), _dictionary(spark, data_dir), _stopwords(spark, data_dir)
    )


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged identity label of every device identifier."""
    return idn.identity_components(spark, _events(spark, data_dir))


def identity_updates_daily(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merged identities after adding every event day's links to the stored labels, one day at a time.

    ``label_day`` is the day since which an identifier has its label: profiles
    stored under an earlier label must move on that day.  Days already in the
    store at ``store_path`` may be taken again.
    """
    path = store_path or work_folder(spark, "identity-labels")
    dated = _events(spark, data_dir).withColumn("day", store_day(leading_date("requestdate"))).where("day is not null")
    links = work_folder(spark, "day-links")
    idn.identity_edges(dated, "day").write.partitionBy("day").parquet(links)
    by_day = spark.read.schema("src string, dst string, day string").parquet(links)
    for row in sorted(by_day.select("day").distinct().collect()):  # one row per calendar day
        update_labels(spark, by_day.where(F.col("day") == row["day"]), row["day"], path)
    return read_labels(spark, path)[0]


def split_fused_identities(spark: SparkSession, data_dir: str, devices: int = 3) -> DataFrame:
    """Merged identities without the links of placeholder identifiers, beside those with them."""
    return idn.split_identities(spark, _events(spark, data_dir), devices)


def profiles_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified, dated event with the latest profile stored before its day, for training models."""
    events = _events(spark, data_dir).select(
        "sessionid", "requestmode", "requestdate", identified_user().alias("user_id"), leading_date("requestdate").alias("date")
    )
    return pf.profiles_at_event(events.where("user_id is not null and date is not null"), read_table(spark, data_dir, PROFILE_HISTORY)).select(
        "sessionid", "requestmode", "requestdate", "user_id", "profile_day", "tags"
    )


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers and events per merged identity."""
    events = _events(spark, data_dir)
    return idn.component_sizes(events, idn.identity_components(spark, events))


def largest_identity_components(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The merged identities with most identifiers."""
    return idn.largest_components(component_sizes(spark, data_dir), k)


def identity_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted identifiers of each merged identity."""
    return idn.component_members(identity_components(spark, data_dir))


def identifier_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct co-occurring identifiers per identifier."""
    return idn.identifier_fanout(_events(spark, data_dir))


def unified_profiles_daily(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_PROFILE_DAY,
    store_path: str | None = None,
    business_areas: bool = False,
) -> DataFrame:
    """Tags summed per merged identity; optionally upserted into a store keyed by component.

    Business areas are left out unless ``business_areas`` asks for them.
    """
    events = _events(spark, data_dir)
    labels = idn.identity_components(spark, events)
    cells = _cells(spark, data_dir) if business_areas else None
    vertices = idn.identity_vertices(events, _dictionary(spark, data_dir), _stopwords(spark, data_dir), cells)
    unified = idn.unified_profiles(vertices, labels)
    if store_path:
        upsert_day(spark, pf.pack_profiles(unified, "component"), day, store_path, key="component")
    return unified


def unified_profile_store(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_UPSERT_DAY, store_path: str | None = None
) -> DataFrame:
    """The profile store after writing each merged identity's packed profile for ``day``.

    An identity's ``user_id`` is its component label.  Without ``store_path`` the
    stored history is the store and nothing is written.
    """
    if store_path:
        unified_profiles_daily(spark, data_dir, day, store_path)
        return read_store(spark, store_path).select("user_id", "day", "tags")
    packed = pf.pack_profiles(unified_profiles_daily(spark, data_dir), "component")
    return pf.merge_day(read_table(spark, data_dir, PROFILE_HISTORY), packed, day, key="component")


def person_profiles_from_text(
    spark: SparkSession,
    data_dir: str,
    log_text: str | None = None,
    dictionary_text: str | None = None,
    stopword_text: str | None = None,
    events_output: str | None = None,
    rejected_output: str | None = None,
) -> DataFrame:
    """From a day's raw log lines to tags, business areas included, per merged identity.

    The log, the app dictionary and the stop words are read from text files, or
    from the stored tables of their lines.  The typed events are written as
    Snappy Parquet to ``events_output`` and the lines with too few fields to
    ``rejected_output``; without these, both go to the checkpoint folder.
    """
    events_path = events_output or work_folder(spark, "typed-events")
    log_to_parquet(
        spark, data_dir, output=events_path, rejected_output=rejected_output or work_folder(spark, "short-lines"), text_input=log_text
    )
    events = spark.read.parquet(events_path)
    dictionary = app_dictionary(read_dictionary_text(spark, dictionary_text)) if dictionary_text else _dictionary(spark, data_dir)
    stopwords = read_stopword_text(spark, stopword_text) if stopword_text else _stopwords(spark, data_dir)
    vertices = idn.identity_vertices(events, dictionary, stopwords, _cells(spark, data_dir))
    return idn.unified_profiles(vertices, idn.identity_components(spark, events))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label of every vertex of the person graph."""
    vertices = read_table(spark, data_dir, GRAPH_VERTICES)
    edges = read_table(spark, data_dir, GRAPH_EDGES)
    return connected_components(spark, edges.select("src", "dst"), vertices.select("id"))


def graph_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of each component's vertices, sorted by id."""
    vertices = read_table(spark, data_dir, GRAPH_VERTICES)
    labels = graph_components(spark, data_dir)
    return (
        vertices.join(labels, on="id")
        .groupBy("component")
        .agg(F.sort_array(F.collect_list(F.struct("id", "name", "age"))).alias("members"))
    )
