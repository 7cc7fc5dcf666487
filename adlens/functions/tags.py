"""Tag families of one ad event as array columns.

A tag is a text; every occurrence weighs 1.  Families that need a lookup
(app names, stop words, business areas) take the looked-up column as input;
the join itself is done by the operators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import non_blank, number_or_zero, text_or_empty, utf16_length
from adlens.schema import (
    APP_TAG_FALLBACK,
    CARRIER_CODES,
    CARRIER_OTHER,
    KEYWORD_MAX_LENGTH,
    KEYWORD_MIN_LENGTH,
    NETWORK_CODES,
    NETWORK_OTHER,
    OS_CODES,
    OS_OTHER,
)


def _code(c: Column, codes: dict, other: str) -> Column:
    out = None
    for key, code in codes.items():
        out = F.when(c == F.lit(key), F.lit(code)) if out is None else out.when(c == F.lit(key), F.lit(code))
    return out.otherwise(F.lit(other))


def os_code() -> Column:
    return _code(number_or_zero("client"), OS_CODES, OS_OTHER)


def network_code() -> Column:
    return _code(text_or_empty("networkmannername"), NETWORK_CODES, NETWORK_OTHER)


def carrier_code() -> Column:
    return _code(text_or_empty("ispname"), CARRIER_CODES, CARRIER_OTHER)


def ad_slot_tags(blank_names: bool = False) -> Column:
    """'LC' + slot type padded to two digits when positive; 'LN' + slot name when non-blank.

    With ``blank_names`` only slots whose name is blank get an 'LN' tag, to find unnamed slots.
    """
    slot = F.col("adspacetype")
    lc = F.when(number_or_zero(slot) > 0, F.format_string("LC%02d", slot))
    named = non_blank("adspacetypename")
    ln = F.when(~named if blank_names else named, F.concat(F.lit("LN"), text_or_empty("adspacetypename")))
    return F.array_compact(F.array(lc, ln))


def channel_tags() -> Column:
    """'CN' + the ad platform channel (NULL read as 0)."""
    return F.array(F.concat(F.lit("CN"), number_or_zero("adplatformproviderid").cast("string")))


def app_tags(app: Column) -> Column:
    """'APP' + the resolved app name, or the fallback when there is none."""
    return F.array(F.concat(F.lit("APP"), F.coalesce(app, F.lit(APP_TAG_FALLBACK))))


def device_tags() -> Column:
    """Operating system, network type and carrier codes."""
    return F.array(os_code(), network_code(), carrier_code())


def region_tags() -> Column:
    """'ZP' + province and 'ZC' + city, each only when non-blank."""
    zp = F.when(non_blank("provincename"), F.concat(F.lit("ZP"), F.col("provincename")))
    zc = F.when(non_blank("cityname"), F.concat(F.lit("ZC"), F.col("cityname")))
    return F.array_compact(F.array(zp, zc))


def keyword_tokens() -> Column:
    """Tokens of ``keywords`` split on '|' whose UTF-16 length is 3 to 8, repeats kept.

    Stop words are removed afterwards by an anti join on the token.
    """
    tokens = F.split(F.col("keywords"), r"\|", -1)
    kept = F.filter(
        tokens,
        lambda t: utf16_length(t).between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH),
    )
    return F.coalesce(kept, F.array().cast("array<string>"))


def area_tags(areas: Column) -> Column:
    """Business-area names (already split and cleaned) as unprefixed tags."""
    return F.coalesce(areas, F.array().cast("array<string>"))
