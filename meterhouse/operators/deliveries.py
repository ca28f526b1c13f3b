"""Expressions for late-arriving, duplicate and restated facts, keyed by campaign, ad group and report date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.dates import day_of
from meterhouse.sources.schemas import LOCAL_SALES

FACT_KEY = ["campaign_id", "ad_group_id", "report_date"]


def precedence() -> Column:
    """Return a struct of a delivery's values whose maximum is the record to keep when deduplicating.

    The latest load takes precedence. Ties are broken by the highest sales, cost and currency, with nulls lowest.
    """
    return F.struct("loaded_at", LOCAL_SALES, "cost", "currency_code_id")


def arrival_lag() -> Column:
    """Return the number of calendar days from a fact's report date to its load date."""
    return F.datediff(day_of("loaded_at"), "report_date")


def is_late(lag_days: Column) -> Column:
    """Return whether a fact missed its due date, the day after its report date."""
    return lag_days > 1
