"""Text predicates and measures with the exact semantics the jobs need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for the blank test: Unicode space separators other than the
# no-break spaces (U+00A0, U+2007, U+202F), plus tab, LF, VT, FF, CR and the
# information separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a\u205f\u3000"
)

# Field separators of the app dictionary: each single ASCII white-space
# character (space, tab, LF, VT, FF, CR).
DICTIONARY_SEPARATOR = r"[ \t\n\x0B\f\r]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_blank(c: str | Column) -> Column:
    """True when the text holds a character other than white space; NULL is blank."""
    return F.coalesce(F.ltrim(col_(c), F.lit(WHITESPACE)) != F.lit(""), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """Empty, only white space, or NULL."""
    return ~non_blank(c)


def text_or_empty(c: str | Column) -> Column:
    """NULL text read as the empty string."""
    return F.coalesce(col_(c), F.lit(""))


def number_or_zero(c: str | Column) -> Column:
    """NULL number read as 0."""
    return F.coalesce(col_(c), F.lit(0))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units (an emoji counts 2), as Java strings count it."""
    return (F.octet_length(F.encode(col_(c), "UTF-16BE")) / 2).cast("int")
