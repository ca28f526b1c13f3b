"""Billing report audits: cost reconciliation, double-counting detection, and audit sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS, BILLING_MONTHS
from meterhouse.functions.dates import month_start
from meterhouse.functions.money import subtract_amounts, sum_columns, multiply_amount
from meterhouse.functions.scalars import all_not_null, or_zero, quotient
from meterhouse.operators import ad_spend
from meterhouse.operators.deliveries import FACT_KEY, precedence
from meterhouse.operators.relational import join_totals
from meterhouse.operators.running import add_running_totals
from meterhouse.periods import Days, Months
from meterhouse.plans import billing
from meterhouse.sources.schemas import LOCAL_SALES
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize


def billing_reconciliation(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Reconcile each day's converted ad cost with the cost in the billing report.

    ``billed_cost = converted_cost - unowned_cost + shared_extra_cost - hidden_cost``: some campaigns have no billing
    entity, others are billed to several, and the report omits entity-days without a positive total.
    """
    tables = Tables(spark, source)
    cost = F.col("cost")
    payers = billing.get_billing_entity_profiles(tables)
    facts = ad_spend.convert_currency(
        billing.get_campaign_facts(tables, days),
        billing.get_exchange_rates(tables),
        how="left",
    )
    counters = {
        "fact_rows": F.lit(1),
        "unconverted_rows": F.isnull("rate_rows").cast("int"),
    }
    profile_days = materialize(
        ad_spend.profile_totals(
            facts.withColumns(counters),
            tables.campaigns,
            ["report_date"],
            *counters,
            "sales",
            "cost",
            how="left",
        )
    )
    source_totals = (
        profile_days.join(ad_spend.payers_per_profile(payers), "profile_id", "left")
        .groupBy("report_date")
        .agg(
            *sum_columns("fact_rows", "unconverted_rows"),
            F.sum(cost).alias("converted_cost"),
            F.sum(F.when(F.col("entity_count").isNull(), cost)).alias("unowned_cost"),
            F.sum(multiply_amount(cost, F.col("entity_count") - 1)).alias(
                "shared_extra_cost"
            ),
        )
    )
    allocated_totals = (
        ad_spend.allocate_to_payers(
            profile_days, payers, ["report_date"], "sales", "cost"
        )
        .groupBy("report_date")
        .agg(
            F.sum(F.when(~ad_spend.has_ad_activity(), cost)).alias("hidden_cost"),
            F.sum(F.when(ad_spend.has_ad_activity(), cost)).alias("billed_cost"),
        )
    )
    reconciled = source_totals.join(allocated_totals, "report_date", "left")
    return reconciled.withColumns(
        {name: or_zero(name) for name in reconciled.columns if name.endswith("_cost")}
    )


def restatement_overbilling(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Compute each billing entity's monthly overbilling from superseded deliveries that the report still counts."""
    tables = Tables(spark, source)
    surplus = _duplicate_adjustments(billing.get_campaign_facts(tables, months.days()))
    converted = ad_spend.convert_currency(
        surplus, billing.get_exchange_rates(tables)
    ).withColumn("month", month_start("report_date"))
    totals = ad_spend.entity_totals(
        converted,
        tables.campaigns,
        billing.get_billing_entity_profiles(tables),
        ["month"],
        "surplus_rows",
        "sales",
        "cost",
    )
    return totals.where(F.col("surplus_rows") > 0).select(
        "billing_entity_id",
        "month",
        "surplus_rows",
        or_zero("sales").alias("surplus_sales"),
        or_zero("cost").alias("surplus_cost"),
    )


def _duplicate_adjustments(facts: DataFrame) -> DataFrame:
    """Return rows that sum to the surplus: all deliveries of a duplicated fact, plus a reversal of the latest one."""
    valid_facts = facts.where(all_not_null(*FACT_KEY))
    duplicate_keys = valid_facts.groupBy(*FACT_KEY).count().where(F.col("count") > 1)
    # Counting keys is cheap and duplicates are rare, so only the duplicates are sorted to find the latest delivery.
    deliveries = materialize(
        join_totals(valid_facts, duplicate_keys.drop("count"), *FACT_KEY)
    )
    latest = (
        deliveries.groupBy(*FACT_KEY)
        .agg(F.max(precedence()).alias("standing"))
        .select(*FACT_KEY, "standing.*")
    )
    reversals = latest.withColumns(
        {amount: -F.col(amount) for amount in (LOCAL_SALES, "cost")}
    )
    return deliveries.withColumn("surplus_rows", F.lit(1)).unionByName(
        reversals.withColumn("surplus_rows", F.lit(-1))
    )


def billing_audit_sample(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS, step: int = 10_000
) -> DataFrame:
    """Select a monetary-unit sample: the campaign-days where cumulative cost crosses a multiple of ``step``.

    Rows are ordered by date and campaign, so the sample is deterministic and proportional to cost.
    """
    campaign_days = billing.campaign_days(Tables(spark, source), days).drop("sales")
    population = campaign_days.where(all_not_null("campaign_id") & (F.col("cost") > 0))
    running_totals = add_running_totals(
        population, [], ["report_date", "campaign_id"], cumulative_cost=F.col("cost")
    )
    before = subtract_amounts("cumulative_cost", "cost").cast("long")
    after = F.col("cumulative_cost").cast("long")
    points = quotient(after, step) - quotient(before, step)
    sample = running_totals.withColumn("points", points).where(F.col("points") > 0)
    return sample.withColumnRenamed("report_date", "report_date_day")
