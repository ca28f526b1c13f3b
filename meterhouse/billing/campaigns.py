"""Campaign reports: billing entities, cost, and periods of activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS, BILLING_MONTHS
from meterhouse.functions.dates import explode_days
from meterhouse.functions.scalars import all_not_null, indicator, or_zero, ratio
from meterhouse.operators import ad_spend, tenants
from meterhouse.operators.intervals import find_consecutive_date_runs
from meterhouse.operators.relational import (
    join_totals,
    merge_measures,
    repartition_by_row_count,
    union_by_name,
)
from meterhouse.operators.running import get_top_n_per_key
from meterhouse.periods import Days, Months
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize


def billing_entity_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """List each billing entity's campaigns, with counts of its linked organizations and of all entities billed."""
    tables = Tables(spark, source)
    entity_profiles = (
        tenants.get_billing_entity_links(
            tables.organizations,
            tenants.get_distinct_org_profiles(billing.get_active_links(tables)),
        )
        .groupBy("billing_entity_id", "profile_id")
        .agg(F.count("*").alias("organization_count"))
    )
    campaigns = tables.campaigns.withColumnRenamed("id", "campaign_id")
    return (
        join_totals(
            entity_profiles, ad_spend.payers_per_profile(entity_profiles), "profile_id"
        )
        .join(campaigns, "profile_id")
        .select(
            "billing_entity_id", "campaign_id", "organization_count", "entity_count"
        )
    )


def campaign_day_totals(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Sum converted sales and cost per campaign and day. Facts with a null campaign id form one group."""
    return billing.campaign_days(Tables(spark, source), days).withColumnsRenamed(
        billing.REPORT_COLUMN_NAMES
    )


def campaign_calendar_coverage(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Build a gap-filled daily series for every entity with campaigns, including inactive days that billing omits."""
    tables = Tables(spark, source)
    payers = billing.get_billing_entity_profiles(tables)
    day = F.col("report_date")
    row_count = tables.count("campaign_facts")
    campaign_days = billing.campaign_days(tables, days).withColumns(
        {"reporting": F.lit(1), "spending": indicator(F.col("cost") > 0).cast("int")}
    )
    activity = ad_spend.entity_totals(
        campaign_days,
        tables.campaigns,
        payers,
        ["report_date"],
        "reporting",
        "spending",
        "cost",
        count=row_count,
    )
    owned_counts = ad_spend.allocate_to_payers(
        ad_spend.campaigns_per_profile(tables.campaigns), payers, [], "campaigns"
    )
    combined = repartition_by_row_count(
        union_by_name(
            [activity, owned_counts.withColumn("report_date", F.lit(days.first))]
        ),
        row_count,
        "billing_entity_id",
    )
    entity_window = Window.partitionBy("billing_entity_id").orderBy(day)
    spans = merge_measures(["billing_entity_id", "report_date"], combined).withColumns(
        {
            "campaigns": F.max("campaigns").over(entity_window),
            "last_spend": F.max(F.when(F.col("spending") > 0, day)).over(entity_window),
            "through": F.coalesce(
                F.date_sub(F.lead(day).over(entity_window), 1), F.lit(days.last)
            ),
        }
    )

    def null_if_gap_day(name: str) -> Column:
        return F.when(F.col("report_date_day") == day, F.col(name))

    # Fill the gaps last, so the generated rows are never shuffled or sorted.
    return spans.withColumn(
        "report_date_day", explode_days(day, F.col("through"))
    ).select(
        "billing_entity_id",
        "report_date_day",
        F.col("campaigns").alias("owned_campaigns"),
        or_zero(null_if_gap_day("reporting")).alias("reporting_campaigns"),
        or_zero(null_if_gap_day("spending")).alias("spending_campaigns"),
        null_if_gap_day("cost").alias("cost"),
        F.datediff("report_date_day", "last_spend").alias("days_since_spend"),
    )


def top_campaigns_per_entity(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS, count: int = 5
) -> DataFrame:
    """Return the top campaigns by cost per billing entity and month, with their share of the entity's total cost."""
    tables = Tables(spark, source)
    payers = billing.get_billing_entity_profiles(tables)
    order_by = [F.desc("cost"), "campaign_id"]
    monthly_spend = billing.aggregate_campaign_months(tables, months).where(
        F.col("cost") > 0
    )
    monthly_spend = materialize(ad_spend.with_profile(monthly_spend, tables.campaigns))
    profile_costs = monthly_spend.groupBy("profile_id", "month").agg(
        F.sum("cost").alias("entity_cost")
    )
    entity_costs = ad_spend.allocate_to_payers(
        profile_costs, payers, ["month"], "entity_cost"
    )
    # An entity's top N is a subset of its profiles' top N, so rank per profile first to limit the join fan-out.
    candidates = get_top_n_per_key(
        monthly_spend, ["profile_id", "month"], order_by, count, "profile_rank"
    ).join(payers, "profile_id")
    keys = ["billing_entity_id", "month"]
    return (
        get_top_n_per_key(candidates, keys, order_by, count, "cost_rank")
        .join(entity_costs, keys)
        .select(
            *keys,
            "cost_rank",
            "campaign_id",
            "cost",
            "sales",
            ratio("cost", "entity_cost").alias("cost_share")
        )
    )


def campaign_spend_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find each campaign's runs of consecutive days with a positive-cost fact, and the gap before each run."""
    facts = Tables(spark, source).campaign_facts.where(
        all_not_null("campaign_id", "report_date") & (F.col("cost") > 0)
    )
    runs = find_consecutive_date_runs(
        facts.select("campaign_id", "report_date").distinct(),
        "campaign_id",
        "report_date",
    )
    previous_end = F.lag("run_end").over(
        Window.partitionBy("campaign_id").orderBy("run_start")
    )
    return runs.withColumn("gap_days", F.datediff("run_start", previous_end) - 1)
