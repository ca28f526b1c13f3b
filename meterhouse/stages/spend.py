"""Intermediate stages that transform campaign facts into billing report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_CURRENCY, BILLING_DAYS
from meterhouse.functions.dates import explode_days
from meterhouse.periods import Days
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables


def converted_facts(
    spark: SparkSession,
    source: Source,
    days: Days = BILLING_DAYS,
    currency: str = BILLING_CURRENCY,
) -> DataFrame:
    """Return the converted billing amounts of facts that have an exchange rate. Each counts ``rate_rows`` times."""
    converted = billing.converted_facts(Tables(spark, source), days, currency)
    return converted.select(
        "campaign_id",
        "ad_group_id",
        "report_date",
        "currency_code_id",
        "rate_rows",
        "sales",
        "cost",
    )


def campaign_calendar(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Build a date spine covering ``days`` for each billing entity's campaigns."""
    tables = Tables(spark, source)
    entity_campaigns = billing.get_billing_entity_profiles(tables).join(
        tables.campaigns, "profile_id"
    )
    day = explode_days(F.lit(days.first), F.lit(days.last))
    return entity_campaigns.select(
        "billing_entity_id", F.col("id").alias("campaign_id"), day.alias("report_date")
    )


def campaign_calendar_with_totals(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Left join the campaign date spine to the converted daily totals, leaving nulls on days without totals."""
    totals = billing.campaign_days(Tables(spark, source), days)
    return campaign_calendar(spark, source, days).join(
        totals, ["campaign_id", "report_date"], "left"
    )


def billing_entity_day_totals(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Return converted totals per billing entity and day, including days that the report omits."""
    return billing.aggregate_entity_days(Tables(spark, source), days)


def days_with_ad_activity(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Return converted totals per billing entity for days with positive sales or cost."""
    return billing.get_billed_days(Tables(spark, source), days)
