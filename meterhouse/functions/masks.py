"""Sets of periods represented as bitmasks.

Periods are split into blocks of ``MASK_BITS``. In block ``b``, bit ``i`` of a long represents period
``b * MASK_BITS + i``. The sign bit is never set, and a null mask is treated as the empty set.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.scalars import column, or_zero

MASK_BITS = 63


def span(first: str, last: str) -> Column:
    """Return the mask of an inclusive period range in the row's ``block``; empty for null or reversed bounds."""

    def bits_from(period_expr: str) -> str:
        return f"shiftleft(-1L, greatest(least({period_expr} - block * {MASK_BITS}, {MASK_BITS}), 0))"

    return F.expr(
        f"if({first} <= {last}, {bits_from(first)} ^ {bits_from(f'{last} + 1')}, 0L)"
    )


def union(*masks: Column | str) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), map(or_zero, masks))


def intersection(*masks: Column | str) -> Column:
    return reduce(lambda left, right: left.bitwiseAND(right), map(or_zero, masks))


def difference(mask: Column | str, *others: Column | str) -> Column:
    return or_zero(mask).bitwiseAND(F.bitwise_not(union(*others)))


def earliest(mask: Column | str) -> Column:
    """Isolate the lowest set bit, which represents the earliest period."""
    return column(mask).bitwiseAND(-column(mask))


def shift_forward(mask: Column | str, previous_mask: Column | str) -> Column:
    """Shift the mask forward by one period, carrying in the highest bit of the previous block's mask."""
    shifted = F.shiftleft(column(mask), 1).bitwiseAND((1 << MASK_BITS) - 1)
    return union(shifted, F.shiftright(column(previous_mask), MASK_BITS - 1))


def shift_backward(mask: Column | str, next_mask: Column | str) -> Column:
    """Shift the mask backward by one period, carrying in the lowest bit of the next block's mask."""
    return union(
        F.shiftright(column(mask), 1),
        F.shiftleft(column(next_mask).bitwiseAND(1), MASK_BITS - 1),
    )
