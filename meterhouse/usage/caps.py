"""Compare usage with caps. A null cap means unlimited; a cap of 0 is a limit of zero."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import LAST_CLOSED_DAY, REPORT_DAYS
from meterhouse.functions.scalars import or_zero, ratio
from meterhouse.operators import resources, tenants
from meterhouse.operators.intervals import find_consecutive_date_runs
from meterhouse.operators.period_sets import explode_spans
from meterhouse.operators.relational import join_dimension, join_metrics
from meterhouse.periods import Days
from meterhouse.plans import billing, usage
from meterhouse.sources.tables import Source, Tables

CAPPED_RESOURCES = ("asin", "sov_keyword", "ad_account", "dashboard", "user")


def cap_utilization(
    spark: SparkSession, source: Source, day: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Return each open account's usage of the five capped resources, with billable products as of ``day`` at 00:00."""
    tables = Tables(spark, source)
    kind = F.col("kind")
    paid_keywords = tables.keyword_subscriptions.where(
        resources.is_enabled_subscription() & resources.is_non_free_keyword()
    )
    accounts = join_metrics(
        tenants.build_roster(
            tenants.filter_eligible_organizations(tables.organizations)
        ),
        usage.compute_usage_spans(tables, Days(day, day)).select(
            "organization_id", F.col("usage").alias("asin")
        ),
        paid_keywords.groupBy("organization_id").agg(
            F.count_distinct("keyword_id").alias("sov_keyword")
        ),
        billing.get_active_links(tables)
        .groupBy("organization_id")
        .agg(F.count_distinct("profile_id").alias("ad_account")),
        tables.org_resources.where(kind.isin("dashboard", "member"))
        .groupBy("organization_id")
        .agg(
            F.count_if(kind == "dashboard").alias("dashboard"),
            F.count_if(kind == "member").alias("user"),
        ),
    )
    resource_structs = [
        F.struct(
            F.lit(name).alias("resource"),
            or_zero(name).alias("used"),
            F.col(f"{name}_cap").alias("cap"),
        )
        for name in CAPPED_RESOURCES
    ]
    return accounts.select(
        "organization_id", F.inline(F.array(*resource_structs))
    ).withColumns(
        {
            "over_by": F.greatest(F.col("used") - F.col("cap"), F.lit(0)),
            "utilization": ratio("used", "cap"),
        }
    )


def cap_breach_episodes(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Find runs of consecutive days on which an organization's billable product count exceeded its current cap."""
    tables = Tables(spark, source)
    spans = join_dimension(
        usage.compute_usage_spans(tables, days),
        tables.organizations,
        "organization_id",
        "asin_cap",
    )
    episodes = find_consecutive_date_runs(
        explode_spans(spans.where(F.col("usage") > F.col("asin_cap")), days),
        "organization_id",
        "period",
        F.max("usage").alias("peak_usage"),
        F.sum(F.col("usage") - F.col("asin_cap")).alias("excess_product_days"),
    )
    renamed = episodes.withColumnsRenamed(
        {"run_start": "first_day", "run_end": "last_day", "run_days": "days_over"}
    )
    return renamed.withColumn("ongoing", F.col("last_day") == days.last)
