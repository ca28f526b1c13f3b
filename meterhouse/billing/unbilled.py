"""Ad cost missing from the billing report: spend with no billing entity, and late-arriving cost."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS, BILLING_MONTHS
from meterhouse.functions.dates import timestamp_literal
from meterhouse.functions.money import sum_columns
from meterhouse.functions.scalars import all_not_null, or_zero, ratio
from meterhouse.operators import ad_spend, tenants
from meterhouse.operators.deliveries import arrival_lag
from meterhouse.operators.relational import join_totals, union_by_name
from meterhouse.periods import Days, Months
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize


def unbilled_campaign_spend(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Return monthly spend for campaigns that map to no billing entity, with a ``reason`` to help fix the mapping.

    The reason identifies where the most complete join path from the campaign to a billing entity fails.
    """
    tables = Tables(spark, source)
    active_links_df = billing.get_active_links(tables)
    # Each step pairs the profiles that reach it with the failure reason for those that don't reach the next.
    join_steps = [
        (tables.integration_profiles, "no_active_link"),
        (active_links_df, "unknown_organization"),
        (
            tenants.filter_known_organizations(active_links_df, tables.organizations),
            "unknown_agency",
        ),
        (billing.get_billing_entity_profiles(tables), None),
    ]
    steps_df = union_by_name(
        df.select("profile_id", F.lit(step).alias("step"))
        for step, (df, _) in enumerate(join_steps)
    )
    max_step_df = steps_df.groupBy("profile_id").agg(F.max("step").alias("step"))
    failure_reason = F.get(F.lit([reason for _, reason in join_steps]), "step")
    campaigns_df = join_totals(
        tables.campaigns, max_step_df, "profile_id", how="left"
    ).select(
        F.col("id").alias("campaign_id"),
        F.lit(True).alias("known"),
        F.when(all_not_null("step"), failure_reason)
        .otherwise("no_link")
        .alias("reason"),
    )
    return (
        billing.aggregate_campaign_months(tables, months)
        .join(campaigns_df, "campaign_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("known"), F.col("reason")).otherwise("unknown_campaign"),
        )
        .where(all_not_null("reason"))
        .select("campaign_id", "month", "reason", "sales", "cost")
    )


def late_cost_accrual(
    spark: SparkSession,
    source: Source,
    days: Days = BILLING_DAYS,
    settling_days: int = 120,
) -> DataFrame:
    """Estimate the outstanding late-arriving ad cost for each recent day, as of the end of the date range.

    Days at least ``settling_days`` old are treated as complete and give the cumulative ``arrived_share`` of cost at
    each age. A recent day's ``cost_so_far`` is assumed to be that share of its final cost.
    """
    tables = Tables(spark, source)
    loaded_df = billing.get_campaign_facts(tables, days).where(
        F.col("loaded_at") < timestamp_literal(days.last + timedelta(days=1))
    )
    arrivals_df = materialize(
        ad_spend.convert_currency(loaded_df, billing.get_exchange_rates(tables))
        .groupBy("report_date", arrival_lag().alias("lag"))
        .agg(*sum_columns("cost"))
        .withColumn("age_days", F.datediff(F.lit(days.last), "report_date"))
    )
    is_settled = F.col("age_days") >= settling_days
    has_arrived = F.col("lag") <= F.col("age_days")
    shares_df = (
        arrivals_df.where(is_settled)
        .groupBy("lag")
        .agg(*sum_columns("cost"))
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), F.lit(settling_days - 1)))
        )
        .groupBy("age_days")
        .agg(
            ratio(
                or_zero(F.sum(F.when(has_arrived, F.col("cost")))), F.sum("cost")
            ).alias("arrived_share")
        )
    )
    recent_df = (
        arrivals_df.where(~is_settled)
        .groupBy("report_date", "age_days")
        .agg(F.sum("cost").alias("cost_so_far"))
    )
    outstanding_cost = ratio("cost_so_far", "arrived_share") - F.col("cost_so_far")
    estimates_df = recent_df.join(shares_df, "age_days", "left")
    return estimates_df.select(
        *recent_df.columns, "arrived_share", outstanding_cost.alias("cost_to_come")
    )
