"""Stored reverse-geocoding responses.

Responses are parsed once into Spark's semi-structured ``variant`` type.
Unlike a fixed ``from_json`` schema, a variant keeps each array element's own
type, so a stray number or ``[]`` inside ``pois`` does not void the whole
array, and a field given as ``[]`` where text is expected can be told apart
from the text ``"[]"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import non_blank


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _whole_document(text: Column) -> Column:
    """The JSON document that makes up all of ``text``, else NULL.

    The parser stops at the end of the first document and would accept text
    after it.  Inside an array and inside an object no rest can hide: what is
    valid in one of them is not in the other.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(held, "$.d", "variant"))


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed JSON object or NULL), ``parsed`` and ``status``.

    ``status`` is the integer value of the status field, whether number or
    numeric text; 0 when missing; NULL when the document does not parse as an
    object.  Text after the object, or an object that repeats a key, makes a
    response that does not parse.
    """
    doc = _whole_document(F.col("response"))
    with_doc = responses.withColumn("__doc", doc)
    ok = is_object(F.col("__doc"))
    status_value = F.try_variant_get(F.col("__doc"), "$.status", "variant")
    status = F.when(
        ok,
        F.when(
            status_value.isNull() | F.is_variant_null(status_value), F.lit(0)
        ).otherwise(F.try_variant_get(F.col("__doc"), "$.status", "int")),
    )
    return (
        with_doc.withColumn("parsed", ok)
        .withColumn("doc", F.when(ok, F.col("__doc")))
        .withColumn("status", status.cast("int"))
        .drop("__doc")
    )


def _elements(doc: Column, path: str) -> Column:
    return F.coalesce(
        F.try_variant_get(doc, path, "array<variant>"), F.array().cast("array<variant>")
    )


def pois(doc: Column) -> Column:
    """Object elements of ``regeocode.pois`` (non-objects skipped)."""
    return F.filter(_elements(doc, "$.regeocode.pois"), is_object)


def all_pois(doc: Column) -> Column:
    return _elements(doc, "$.regeocode.pois")


def area_names(doc: Column) -> Column:
    """Non-blank string ``name`` of each object in ``businessAreas``, in order."""
    objects = F.filter(_elements(doc, "$.regeocode.addressComponent.businessAreas"), is_object)
    names = F.transform(
        F.filter(
            objects,
            lambda e: F.coalesce(
                _type_of(F.try_variant_get(e, "$.name", "variant")) == F.lit("STRING"), F.lit(False)
            ),
        ),
        lambda e: F.try_variant_get(e, "$.name", "string"),
    )
    return F.filter(names, non_blank)


def field_text(element: Column, field: str) -> Column:
    """A field of a POI object as text: strings as they are, other values as compact JSON.

    A missing field or JSON null gives NULL.
    """
    return F.try_variant_get(element, f"$.{field}", "string")


def field_is_string(element: Column, field: str) -> Column:
    return F.coalesce(
        _type_of(F.try_variant_get(element, f"$.{field}", "variant")) == F.lit("STRING"), F.lit(False)
    )


def response_check(responses: DataFrame) -> DataFrame:
    """Per response: parsed flag, status, object POIs and usable area names."""
    p = parsed_responses(responses)
    return p.select(
        "lon",
        "lat",
        "parsed",
        "status",
        F.when(F.col("parsed"), F.size(pois(F.col("doc")))).otherwise(0).cast("int").alias("poi_objects"),
        F.when(F.col("parsed"), F.size(area_names(F.col("doc")))).otherwise(0).cast("int").alias("area_names"),
    )


def usable(p: DataFrame) -> Column:
    return F.col("parsed") & (F.coalesce(F.col("status"), F.lit(0)) != 0)


def business_areas(responses: DataFrame) -> DataFrame:
    """``(lon, lat, areas)`` for usable responses with at least one area name."""
    p = parsed_responses(responses)
    return (
        p.where(usable(p))
        .select("lon", "lat", area_names(F.col("doc")).alias("areas"))
        .where(F.size("areas") > 0)
    )


def poi_rows(responses: DataFrame) -> DataFrame:
    """``(lon, lat, businessarea, poi_type, type_is_string)`` per object POI of a counting response."""
    p = parsed_responses(responses)
    counting = p.where(usable(p) & (F.size(all_pois(F.col("doc"))) > 0))
    exploded = counting.select("lon", "lat", F.explode(pois(F.col("doc"))).alias("poi"))
    return exploded.select(
        "lon",
        "lat",
        field_text(F.col("poi"), "businessarea").alias("businessarea"),
        field_text(F.col("poi"), "type").alias("poi_type"),
        field_is_string(F.col("poi"), "type").alias("type_is_string"),
    )
