"""Scalar expressions for null handling and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def indicator(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null, in a form that supports predicate pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    numerator = column(numerator)
    denominator = column(denominator)
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def quotient(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a long, truncated toward zero."""
    return F.call_function("div", column(dividend), F.lit(divisor))
