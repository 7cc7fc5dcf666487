"""Device identifiers of an ad event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import non_blank
from adlens.schema import ID_COLUMNS, NO_ID_USER


def device_ids() -> Column:
    """All non-blank identifiers of the event, prefixed, untrimmed, in priority order.

    The list may be empty and may repeat a value (for example a raw and an MD5
    column holding the same text).
    """
    return F.array_compact(
        F.array(
            *[
                F.when(non_blank(column), F.concat(F.lit(prefix), F.col(column)))
                for column, prefix in ID_COLUMNS
            ]
        )
    )


def primary_id(ids: Column) -> Column:
    """First identifier of the list, or the shared "other" user when there is none."""
    return F.coalesce(F.get(ids, 0), F.lit(NO_ID_USER))


def id_columns() -> list[str]:
    return [column for column, _ in ID_COLUMNS]
