"""Days and seconds from the date text of log events.

Dates are written ``2026-12-01`` or ``2026/12/01``; text that isn't a real date
gives NULL.  Times carry no zone, and every day has 86400 seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import col_

_DATE = r"^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}\z"
_CLOCK = r"^ ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_STORE_DAY = r"^[0-9]{8}\z"


def leading_date(c: str | Column) -> Column:
    """The date in the first ten characters, whatever follows them."""
    text = F.substring(col_(c), 1, 10)
    return F.when(text.rlike(_DATE), F.translate(text, "/", "-").try_cast("date"))


def store_day(date: Column) -> Column:
    """A date as the ``yyyyMMdd`` text that the profile store uses."""
    return F.date_format(date, "yyyyMMdd")


def stored_date(c: str | Column) -> Column:
    """The date behind a ``yyyyMMdd`` text."""
    c = col_(c)
    dashed = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(_STORE_DAY), dashed.try_cast("date"))


def event_seconds(c: str | Column) -> Column:
    """Seconds since 1970 of a text that is exactly a date, a space and ``HH:MM:SS``."""
    c = col_(c)
    clock = F.substring(c, 11, 1_000)
    in_day = F.substring(c, 12, 2).try_cast("long") * 3600 + F.substring(c, 15, 2).try_cast("long") * 60 + F.substring(c, 18, 2).try_cast("long")
    return F.when(clock.rlike(_CLOCK), F.unix_date(leading_date(c)).cast("long") * 86_400 + in_day)


def written_time(seconds: str | Column) -> Column:
    """Seconds since 1970 as ``2026-12-01 23:34:21``."""
    seconds = col_(seconds)
    clock = [F.lpad((F.pmod(seconds, F.lit(86_400)) / size % most).cast("int").cast("string"), 2, "0") for size, most in ((3600, 24), (60, 60), (1, 60))]
    return F.concat_ws(" ", F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")).cast("string"), F.concat_ws(":", *clock))
