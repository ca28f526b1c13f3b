"""Checks that flag unauthorized, duplicate or dormant accounts for review."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import LAST_CLOSED_DAY
from meterhouse.functions.dates import day_of, timestamp_literal
from meterhouse.functions.scalars import or_zero
from meterhouse.operators import ad_spend, tenants
from meterhouse.operators.relational import join_metrics, join_totals, union_by_name
from meterhouse.operators.similarity import find_lowest_id_within_one_edit
from meterhouse.plans import billing, usage
from meterhouse.sources.tables import Source, Tables

WHITESPACE_PATTERN = r"[ \t\r\n]"
MIN_MATCH_NAME_LENGTH = 5


def segment_access_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each organization's source of segment access, and whether it tracks products without a direct grant.

    ``group_id_only`` marks access that the usage report infers only because a group has the same id.
    """
    tables = Tables(spark, source)
    grants = tenants.filter_grants_by_codename(tables.permission_grants).groupBy(
        F.col("holder_id").alias("organization_id")
    )
    open_versions = (
        usage.versions(tables)
        .where(F.col("inactive_at").isNull())
        .groupBy("organization_id")
    )
    accounts = join_metrics(
        tenants.build_roster(tables.organizations),
        grants.agg(
            F.count_if(F.col("holder_type") == "organization").alias("own_grants")
        ),
        open_versions.agg(F.count_distinct("product_id").alias("open_products")),
    )
    access = (
        F.when(F.col("own_grants") > 0, "direct")
        .when(F.col("own_grants") == 0, "group_id_only")
        .otherwise("none")
    )
    return accounts.select(
        "organization_id",
        access.alias("access_source"),
        or_zero("open_products").alias("open_products"),
        ((or_zero("open_products") > 0) & (access != "direct")).alias(
            "uses_without_grant"
        ),
    )


def duplicate_organizations(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely duplicate organizations, each with the lowest id that it matches directly.

    Two organizations match if they share a CRM id, or if their names are within an edit distance of one, ignoring
    case and whitespace.
    """
    organizations = Tables(spark, source).organizations
    names = organizations.select(
        "id", F.regexp_replace(F.lower("name"), WHITESPACE_PATTERN, "").alias("text")
    )
    by_name = find_lowest_id_within_one_edit(
        names.where(F.length("text") >= MIN_MATCH_NAME_LENGTH)
    )
    by_crm = (
        organizations.where(F.col("salesforce_id") != "")
        .groupBy("salesforce_id")
        .agg(F.min("id").alias("crm_id"))
    )
    min_match_id = F.least("crm_id", "lowest_id")
    return (
        join_totals(organizations, by_crm, "salesforce_id", how="left")
        .join(by_name, "id", "left")
        .where(min_match_id < F.col("id"))
        .select(
            F.col("id").alias("organization_id"),
            min_match_id.alias("duplicate_of"),
            min_match_id.eqNullSafe(F.col("crm_id")).alias("same_crm_id"),
            min_match_id.eqNullSafe(F.col("lowest_id")).alias("similar_name"),
        )
    )


def dormant_organizations(
    spark: SparkSession,
    source: Source,
    day: date = LAST_CLOSED_DAY,
    min_idle_days: int = 90,
) -> DataFrame:
    """Find open accounts with no new products, spend or resource updates for ``min_idle_days`` as of ``day``."""
    tables = Tables(spark, source)

    def get_last_activity(output_col: str, *inputs: tuple[DataFrame, str]) -> DataFrame:
        events = union_by_name(
            df.select("organization_id", F.col(name).alias("stamp"))
            for df, name in inputs
        )
        before_cutoff = events.where(
            F.col("stamp") < timestamp_literal(day + timedelta(days=1))
        )
        return before_cutoff.groupBy("organization_id").agg(
            day_of(F.max("stamp")).alias(output_col)
        )

    accounts = join_metrics(
        tenants.build_roster(
            tenants.filter_eligible_organizations(tables.organizations)
        ).select("organization_id"),
        get_last_activity("last_product_day", (usage.versions(tables), "created_at")),
        _last_spend(tables, day),
        get_last_activity(
            "last_update_day",
            (tables.account_integrations, "updated_at"),
            (tables.keyword_subscriptions, "updated_date"),
            (tables.org_resources, "updated_at"),
        ),
    )
    idle_days = F.datediff(
        F.lit(day), F.greatest("last_product_day", "last_spend_day", "last_update_day")
    )
    return accounts.withColumn("idle_days", idle_days).where(
        idle_days.isNull() | (idle_days >= min_idle_days)
    )


def _last_spend(tables: Tables, day: date) -> DataFrame:
    """Return each organization's ``last_spend_day``, pre-aggregating by campaign and by profile before the joins."""
    max_day = F.max("last_spend_day").alias("last_spend_day")
    spend_facts = tables.campaign_facts.where(
        (F.col("cost") > 0) & (F.col("report_date") <= day)
    )
    per_campaign = spend_facts.groupBy("campaign_id").agg(
        F.max("report_date").alias("last_spend_day")
    )
    per_profile = (
        ad_spend.with_profile(per_campaign, tables.campaigns)
        .groupBy("profile_id")
        .agg(max_day)
    )
    return (
        join_totals(billing.get_active_links(tables), per_profile, "profile_id")
        .groupBy("organization_id")
        .agg(max_day)
    )
