"""Per-event funnel, delivery, bid and spend indicators.

Counts are 0/1 longs.  Money is kept as an exact decimal (thousandths of a
currency unit, rounded to six places) so that sums are independent of the
order in which partitions are combined; reports convert the sum to a double
amount at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.numbers import money_to_units, price_as_money
from adlens.functions.text import number_or_zero
from adlens.schema import COUNT_MEASURES, MONEY_MEASURES

# Suffix of the exact money columns carried between the per-event step and
# the final report projection.
MONEY_SUFFIX = "_money"


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("long")


def win_condition() -> Column:
    effective = number_or_zero("iseffective") == 1
    billing = number_or_zero("isbilling") == 1
    bid = number_or_zero("isbid") == 1
    return effective & billing & bid & (number_or_zero("iswin") == 1) & (
        number_or_zero("adorderid") != 0
    )


def measure_columns() -> dict[str, Column]:
    """Seven 0/1 counts and two exact money amounts for one event.

    The money amounts are decimals named ``win_cost_money`` and
    ``ad_payment_money``; use :func:`final_measures` to turn sums of them into
    the reported doubles.
    """
    mode = number_or_zero("requestmode")
    node = number_or_zero("processnode")
    effective = number_or_zero("iseffective") == 1
    billing = number_or_zero("isbilling") == 1
    bid = number_or_zero("isbid") == 1
    win = win_condition()
    return {
        "raw_requests": _flag((mode == 1) & node.isin(1, 2, 3)),
        "valid_requests": _flag((mode == 1) & node.isin(2, 3)),
        "ad_requests": _flag((mode == 1) & (node == 3)),
        "impressions": _flag(effective & (mode == 2)),
        "clicks": _flag(effective & (mode == 3)),
        "bids": _flag(effective & billing & bid),
        "wins": _flag(win),
        "win_cost" + MONEY_SUFFIX: price_as_money("winprice", win),
        "ad_payment" + MONEY_SUFFIX: price_as_money("adpayment", win),
    }


def sum_measures() -> list[Column]:
    """Aggregate expressions summing the per-event columns of :func:`measure_columns`."""
    sums = [F.sum(name).alias(name) for name in COUNT_MEASURES]
    sums += [F.sum(name + MONEY_SUFFIX).alias(name + MONEY_SUFFIX) for name in MONEY_MEASURES]
    return sums


def final_measures() -> list[Column]:
    """The nine reported measures from summed columns (counts as longs, money as doubles)."""
    out = [F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in COUNT_MEASURES]
    out += [
        money_to_units(F.coalesce(F.col(name + MONEY_SUFFIX), F.lit(0))).alias(name)
        for name in MONEY_MEASURES
    ]
    return out
