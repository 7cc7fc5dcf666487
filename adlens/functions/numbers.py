"""Parsing of numeric log text and safe handling of prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import col_

# An integer field: optional sign then ASCII digits, nothing else (no
# surrounding white space, no decimal point).  Range is checked by the cast.
INT_TEXT = r"^[+-]?[0-9]+\z"
# A floating-point field: surrounding control characters and spaces allowed,
# then a signed decimal or exponent number, NaN or Infinity, with an optional
# f/d type suffix.
DOUBLE_TEXT = (
    r"^[\x00-\x20]*([+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)"
    r"[\x00-\x20]*\z"
)
# Coordinates: a plain decimal or exponent number with optional surrounding
# white space.
DECIMAL_TEXT = r"^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z"

# Prices at or beyond this magnitude (and NaN or infinite ones) add nothing.
PRICE_LIMIT = 1e22
# Money is summed exactly with six decimal places.
MONEY_TYPE = "decimal(28,6)"
SUM_TYPE = "decimal(38,6)"


def parse_int(c: str | Column) -> Column:
    """Integer value of the text, or NULL when it is not a 32-bit integer."""
    c = col_(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """Double value of the text, or NULL when it does not parse."""
    c = col_(c)
    core = F.regexp_extract(c, DOUBLE_TEXT, 1)
    return F.when(c.rlike(DOUBLE_TEXT), core.try_cast("double"))


def parse_decimal_number(c: str | Column) -> Column:
    """Value of a plain decimal text such as a coordinate, or NULL."""
    c = col_(c)
    core = F.regexp_extract(c, DECIMAL_TEXT, 1)
    return F.when(c.rlike(DECIMAL_TEXT), core.try_cast("double"))


def usable_price(c: str | Column) -> Column:
    """True for a finite price below the limit; NULL, NaN and infinities are not."""
    c = col_(c)
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(PRICE_LIMIT)), F.lit(False))


def price_as_money(c: str | Column, condition: Column | None = None) -> Column:
    """Price rounded to six places as an exact decimal; 0 when unusable or not selected."""
    c = col_(c)
    ok = usable_price(c) if condition is None else (condition & usable_price(c))
    return F.when(ok, c.cast(MONEY_TYPE)).otherwise(F.lit(0).cast(MONEY_TYPE))


def money_to_units(c: str | Column) -> Column:
    """Exact sum of prices (thousandths) to the nearest double amount in currency units.

    Going through text moves the decimal point exactly; dividing doubles would round twice.
    """
    return F.concat(col_(c).cast(SUM_TYPE).cast("string"), F.lit("e-3")).cast("double")


def double_texts(*columns: str | Column) -> Column:
    """An array with each finite number as the shortest decimal that reads back as the same double.

    Each has at least one digit after the point; from 10000000 on, and below
    0.001 except 0.0, one digit before the point and an exponent, as in
    ``1.2345678E7``.  A plain cast to text may add digits that aren't needed;
    beyond 1e17 the last digit can still differ from the nearest choice.
    """

    def shortest(value: Column) -> Column:
        tries = [F.format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)]
        return F.when(value == 0, F.lit("0.0")).otherwise(
            F.coalesce(*[F.when(t.cast("double") == value, t) for t in tries], value.cast("string"))
        )

    def laid_out(text: Column) -> Column:
        exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int")
        plain = F.when(exponent.between(-3, 6), _short(text.try_cast("decimal(38,20)").cast("string")))
        scientific = F.concat(_short(F.regexp_extract(text, r"^[^eE]+", 0)), F.lit("E"), exponent.cast("string"))
        return F.coalesce(plain, scientific, text)

    return F.transform(F.transform(F.array(*[col_(c).cast("double") for c in columns]), shortest), laid_out)


def _short(text: Column) -> Column:
    """Decimal text without closing zeros, one digit after the point kept."""
    return F.regexp_replace(text, r"(\.[0-9]+?)0+\z", "$1")
