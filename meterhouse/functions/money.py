"""Exact decimal arithmetic for monetary amounts.

Amounts usually have scale 2 and rates scale 8, so converted amounts have scale 10. Spark reduces the scale when a
result's precision would exceed 38; these helpers narrow the operands first to prevent that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.scalars import column

MONEY_TYPE = "decimal(38,10)"
CENTS_TYPE = "decimal(38,2)"


def converted_amount(amount: Column | str, rate: Column | str) -> Column:
    """Multiply an amount by an exchange rate. The result is exact if their combined precision is at most 37."""
    return column(amount) * column(rate)


def subtract_amounts(left: Column | str, right: Column | str) -> Column:
    return column(left).cast("decimal(37,10)") - column(right).cast("decimal(37,10)")


def multiply_amount(amount: Column | str, multiplier: Column | str) -> Column:
    return column(amount).cast("decimal(27,10)") * column(multiplier).cast(
        "decimal(10,0)"
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]
