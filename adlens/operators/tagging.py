"""User tag profiles: per-event tag occurrences summed per user.

An event yields tags from seven families.  The lookups (app dictionary,
geo-cell cache, stop words) are joined at event level; Spark broadcasts them by
their measured size.  The tag lists are exploded and one hash aggregation sums
the weights per (key, tag).  The aggregation is partial before the shuffle, so the shared
"other" user of identifier-less events - a hot key - sends one row per tag
per task, never one row per event.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.functions import tags as tg
from adlens.functions.ids import device_ids, primary_id
from adlens.operators.events import with_app, with_location
from adlens.sources.lookups import geo_cell_areas

AD_SLOT = "ad_slot"
CHANNEL = "channel"
APP = "app"
DEVICE = "device"
KEYWORD = "keyword"
REGION = "region"
BUSINESS_AREA = "business_area"
# Slot types, with an 'LN' tag only for slots that have no name; not among the usual families.
UNNAMED_AD_SLOT = "unnamed_ad_slot"

ALL_FAMILIES = (AD_SLOT, CHANNEL, APP, DEVICE, KEYWORD, REGION, BUSINESS_AREA)
# Families that count toward merged identities (business areas are left out).
IDENTITY_FAMILIES = (AD_SLOT, CHANNEL, APP, DEVICE, KEYWORD, REGION)

_TAG_TYPE = "array<struct<tag:string,kw:string,weight:bigint>>"

TagRule = Callable[[DataFrame], Column]


def _tag(tag: Column, kw: Column | None = None, weight: Column | None = None) -> Column:
    return F.struct(
        tag.cast("string").alias("tag"),
        (F.lit(None) if kw is None else kw).cast("string").alias("kw"),
        (F.lit(1) if weight is None else weight).cast("long").alias("weight"),
    )


def _plain(arr: Column) -> Column:
    return F.transform(arr, lambda t: _tag(t))


def _keyword(arr: Column) -> Column:
    return F.transform(arr, lambda t: _tag(F.concat(F.lit("K"), t), kw=t))


def _from_rule(events: DataFrame, rule: TagRule) -> Column:
    """A caller's tags: texts that weigh 1, or structs of a tag and its integer weight."""
    given = rule(events)
    element = events.select(given.alias("given")).schema["given"].dataType.elementType
    if isinstance(element, StructType):
        tag, weight = element.names
        given = F.transform(given, lambda t: _tag(t[tag], weight=t[weight]))
    else:
        given = _plain(given)
    return F.coalesce(given, F.array().cast(_TAG_TYPE))


def with_ids(events: DataFrame) -> DataFrame:
    """Add ``ids`` (all non-blank prefixed identifiers) and ``user_id`` (the first, or "other")."""
    return events.withColumn("ids", device_ids()).withColumn("user_id", primary_id(F.col("ids")))


def event_tags(
    events: DataFrame,
    families: Sequence[str] = ALL_FAMILIES,
    dictionary: DataFrame | None = None,
    cells: DataFrame | None = None,
    extra: TagRule | None = None,
) -> DataFrame:
    """Add ``tags``: the event's tag occurrences as ``array<struct<tag, kw, weight>>``.

    ``kw`` holds the raw keyword token for keyword tags (NULL otherwise) so
    stop words can be removed by a join.  ``extra`` is a caller's own tag rule:
    a function of the event DataFrame that returns a column of type
    ``array<string>``, or ``array<struct<tag, weight>>`` with integer weights.
    """
    df = events
    parts: list[Column] = []
    if AD_SLOT in families:
        parts.append(_plain(tg.ad_slot_tags()))
    if UNNAMED_AD_SLOT in families:
        parts.append(_plain(tg.ad_slot_tags(blank_names=True)))
    if CHANNEL in families:
        parts.append(_plain(tg.channel_tags()))
    if APP in families:
        if dictionary is None:
            raise ValueError("the app family needs the app dictionary")
        df = with_app(df, dictionary, "__app")
        parts.append(_plain(tg.app_tags(F.col("__app"))))
    if DEVICE in families:
        parts.append(_plain(tg.device_tags()))
    if REGION in families:
        parts.append(_plain(tg.region_tags()))
    if KEYWORD in families:
        parts.append(_keyword(tg.keyword_tokens()))
    if BUSINESS_AREA in families:
        if cells is None:
            raise ValueError("the business-area family needs the geo-cell cache")
        df = with_location(df).join(geo_cell_areas(cells), on="geohash", how="left")
        parts.append(_plain(tg.area_tags(F.col("area_names"))))
    if extra is not None:
        parts.append(_from_rule(df, extra))
    tags = F.concat(*parts) if parts else F.array().cast(_TAG_TYPE)
    return df.withColumn("tags", tags)


def without_stopwords(rows: DataFrame, token: str, stopwords: DataFrame) -> DataFrame:
    """Rows whose ``token`` equals no stop word; rows without a token stay."""
    return rows.join(stopwords.select("word"), rows[token] == F.col("word"), "left_anti")


def explode_tags(tagged: DataFrame, keys: Sequence[str], stopwords: DataFrame | None) -> DataFrame:
    """``(*keys, tag, weight)`` per occurrence, keyword tokens equal to a stop word removed."""
    rows = tagged.select(*keys, F.inline("tags"))
    if stopwords is not None:
        rows = without_stopwords(rows, "kw", stopwords)
    return rows.select(*keys, "tag", "weight")


def user_profiles(
    events: DataFrame,
    families: Sequence[str] = ALL_FAMILIES,
    dictionary: DataFrame | None = None,
    stopwords: DataFrame | None = None,
    cells: DataFrame | None = None,
    extra: TagRule | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """``(user_id, *by, tag, weight)``: tag weights summed per primary identifier.

    ``by`` names further columns of the events to keep apart, such as the day.
    """
    keys = ["user_id", *by]
    tagged = event_tags(with_ids(events), families, dictionary, cells, extra)
    rows = explode_tags(tagged, keys, stopwords if KEYWORD in families else None)
    return rows.groupBy(*keys, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def keyword_occurrences(events: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Kept keyword tokens, one row per occurrence."""
    tokens = events.select(F.explode(tg.keyword_tokens()).alias("keyword"))
    return without_stopwords(tokens, "keyword", stopwords)


def top_keywords(events: DataFrame, stopwords: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent kept keywords, ties by keyword in binary order, ranked."""
    from pyspark.sql import Window

    counts = keyword_occurrences(events, stopwords).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    order = [F.col("occurrences").desc(), F.col("keyword").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "keyword",
        "occurrences",
    )
