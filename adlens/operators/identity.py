"""Identity resolution: device identifiers seen on one event belong to one person.

An event's identifiers are linked to its first identifier; connected
components over those links merge identifiers into persons, labelled by the
smallest identifier.  Tags of each event are attached to its first
identifier before the merge, so every event counts once.

A placeholder identifier shared by many devices joins them into one large
component; that is the defined result.  The jobs never collect a
component's members except where the output itself is that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.ids import device_ids, id_columns
from adlens.functions.text import non_blank
from adlens.operators.components import connected_components
from adlens.operators.tagging import BUSINESS_AREA, IDENTITY_FAMILIES, event_tags, without_stopwords
from adlens.session import stored


def events_with_ids(events: DataFrame) -> DataFrame:
    """Events that carry an identifier, with ``ids`` (distinct, priority order) and ``first_id``."""
    return (
        events.withColumn("ids", F.array_distinct(device_ids()))
        .where(F.size("ids") > 0)
        .withColumn("first_id", F.col("ids")[0])
    )


def identity_edges(events: DataFrame, *by: str) -> DataFrame:
    """Distinct links from each event's first identifier to each of its identifiers.

    ``by`` names columns of the events to keep apart, such as the day.
    """
    linked = events_with_ids(events.select(*id_columns(), *by))
    return linked.select(
        F.col("first_id").alias("src"), F.explode("ids").alias("dst"), *by
    ).distinct()


def identity_components(spark: SparkSession, events: DataFrame) -> DataFrame:
    """``(id, component)`` for every identifier; component is the smallest linked identifier."""
    return connected_components(spark, identity_edges(events))


def identity_vertices(
    events: DataFrame, dictionary: DataFrame, stopwords: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """``(id, tag, weight)``: each event's tags on its first identifier, plus its identifiers at weight 0.

    With ``cells``, the geo-cell cache, business areas are among the tags.
    """
    keyed = events_with_ids(events)
    families = IDENTITY_FAMILIES if cells is None else (*IDENTITY_FAMILIES, BUSINESS_AREA)
    tagged = event_tags(keyed, families, dictionary, cells)
    entries = F.concat(
        F.col("tags"),
        F.transform(
            "ids",
            lambda i: F.struct(
                i.alias("tag"), F.lit(None).cast("string").alias("kw"), F.lit(0).cast("long").alias("weight")
            ),
        ),
    )
    rows = tagged.select(F.col("first_id").alias("id"), F.inline(entries))
    return without_stopwords(rows, "kw", stopwords).groupBy("id", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def unified_profiles(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """``(component, tag, weight)``: vertex tags summed over each merged identity."""
    return (
        vertices.join(labels, on="id")
        .groupBy("component", "tag")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )


def component_sizes(events: DataFrame, labels: DataFrame) -> DataFrame:
    """``(component, id_count, event_count)`` per merged identity.

    Events are counted per first identifier before the join, so the join
    sees one row per identifier rather than one per event.
    """
    per_first = (
        events_with_ids(events.select(*id_columns()))
        .groupBy("first_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    event_counts = (
        per_first.join(labels, per_first["first_id"] == labels["id"])
        .groupBy("component")
        .agg(F.sum("n").cast("long").alias("event_count"))
    )
    id_counts = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("id_count"))
    return id_counts.join(event_counts, on="component", how="left").select(
        "component", "id_count", F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count")
    )


def largest_components(sizes: DataFrame, k: int = 20) -> DataFrame:
    """The k components with most identifiers, ties by smaller label, ranked 1..k."""
    order = [F.col("id_count").desc(), F.col("component").asc()]
    top = sizes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "component",
        "id_count",
        "event_count",
    )


def component_members(labels: DataFrame) -> DataFrame:
    """``(component, ids)`` with the sorted identifiers of each merged identity.

    The output row is the full member list, so one task holds each
    component's list; sizes are reported by :func:`component_sizes` without
    building lists.
    """
    return labels.groupBy("component").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def identifier_fanout(events: DataFrame) -> DataFrame:
    """``(id, linked_ids)``: distinct other identifiers seen on a shared event.

    An event holds at most fifteen identifiers, so its pairs are bounded.
    Identifier sets are de-duplicated first (a device's repeated events give
    one set, not one set per event), then pairs are de-duplicated with a
    shuffle on the pair itself, which spreads a hot identifier over all
    partitions, before the per-identifier count.
    """
    ids = (
        events_with_ids(events.select(*id_columns()))
        .select(F.array_sort("ids").alias("ids"))
        .distinct()
    )
    pairs = (
        ids.select("ids", F.explode("ids").alias("id"))
        .select("id", F.explode("ids").alias("other"))
        .where(F.col("id") != F.col("other"))
        .distinct()
    )
    counts = pairs.groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("linked_ids"))
    all_ids = ids.select(F.explode("ids").alias("id")).distinct()
    return all_ids.join(counts, on="id", how="left").select(
        "id", F.coalesce("linked_ids", F.lit(0)).cast("long").alias("linked_ids")
    )


def shared_identifiers(events: DataFrame, devices: int = 3) -> DataFrame:
    """``id`` of placeholders: identifiers seen with ``devices`` or more values of one identifier column.

    A device has one value per column, so more of them mean more devices.  Equal
    sets of identifiers are looked at once, and only identifiers in enough of them.
    Distinct values are spread over all tasks before they are counted, so a
    placeholder on most events is no hot key.
    """
    columns = [F.when(non_blank(c), F.struct(F.lit(i).alias("column"), F.xxhash64(c).alias("value"))) for i, c in enumerate(id_columns())]
    sets = stored(events_with_ids(events.select(*id_columns())).select("ids", F.array_compact(F.array(*columns)).alias("values")).distinct(), "identifier-sets")
    # A set has one value per column, so it takes as many sets as values.
    often = sets.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") >= devices)
    seen = (
        sets.select(F.explode("ids").alias("id"), "values").join(stored(often.select("id"), "frequent-identifiers"), "id", "left_semi")
        .select("id", F.inline("values")).distinct()
    )
    return seen.groupBy("id", "column").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= devices).select("id").distinct()


def split_identities(spark: SparkSession, events: DataFrame, devices: int = 3) -> DataFrame:
    """``(id, component, fused_component)``: merged identities without and with the links of placeholders.

    ``component`` is null for a placeholder (see ``shared_identifiers``), which
    belongs to no one.
    """
    fused = identity_components(spark, events).withColumnRenamed("component", "fused_component")
    shared = stored(shared_identifiers(events, devices), "shared-identifiers")
    sets = events_with_ids(events.select(*id_columns())).select(F.array_sort("ids").alias("ids")).distinct()
    numbered = stored(sets.select(F.monotonically_increasing_id().alias("set"), "ids"), "numbered-sets")
    own = numbered.select("set", F.explode("ids").alias("id")).join(shared, "id", "left_anti")
    # The other identifiers of an event, at most fifteen, are linked to the smallest of them.
    kept = own.groupBy("set").agg(F.collect_list("id").alias("ids"))
    links = kept.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst")).distinct()
    return fused.join(connected_components(spark, links), "id", "left").select("id", "component", "fused_component")
