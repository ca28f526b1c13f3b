"""Count metrics used by the reports, broken out by resource type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import REPORT_DAYS
from meterhouse.operators import metering, resources, tenants
from meterhouse.operators.relational import (
    join_metrics,
    filter_at_midnights,
    convert_period_to_timestamp,
)
from meterhouse.periods import Days
from meterhouse.plans import billing, organization
from meterhouse.sources.tables import Source, Tables


def _count_resources_of_kind(kind: str, tables: Tables, days: Days) -> DataFrame:
    return convert_period_to_timestamp(
        resources.count_resources(tables.org_resources, days, [kind]), "day"
    )


def _count_keywords(
    subscriptions: DataFrame, days: Days, metric_prefix: str
) -> DataFrame:
    counts = convert_period_to_timestamp(
        resources.count_keywords(subscriptions, days), "day"
    )
    return counts.select(
        "day",
        "organization_id",
        f"{metric_prefix}_enabled",
        f"{metric_prefix}_disabled",
    )


def midnight_resources(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Return the resource rows included in the daily counts: those whose ``updated_at`` is exactly midnight."""
    countable_resources = resources.filter_countable_resources(
        Tables(spark, source).org_resources
    )
    midnight_updates = convert_period_to_timestamp(
        filter_at_midnights(countable_resources, "updated_at", days), "day"
    )
    return midnight_updates.select(
        "day",
        "organization_id",
        "kind",
        "enabled_int",
        "capability_id",
        "seller_account_id",
    )


def segment_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count enabled segments per organization."""
    return metering.count_enabled_segments(Tables(spark, source).segments)


def member_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count members per organization."""
    return resources.count_members(Tables(spark, source).org_resources)


def undated_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date-independent counts for every organization, with null where there is nothing to count."""
    tables = Tables(spark, source)
    organization_ids = tenants.build_roster(tables.organizations).select(
        "organization_id"
    )
    metrics = organization.undated_measures(tables, billing.get_active_links(tables))
    return join_metrics(
        organization_ids, metering.count_enabled_segments(tables.segments), *metrics
    )


def integration_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count advertising integrations timestamped at each midnight."""
    return convert_period_to_timestamp(
        resources.count_integrations(Tables(spark, source).account_integrations, days),
        "day",
    )


def automation_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count enabled automations timestamped at each midnight, in total and by capability."""
    return _count_resources_of_kind("automation_task", Tables(spark, source), days)


def seller_account_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count seller and vendor account links timestamped at each midnight, and their marketplaces."""
    return _count_resources_of_kind("seller_account", Tables(spark, source), days)


def rulebook_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count rulebooks timestamped at each midnight."""
    return _count_resources_of_kind("rulebook", Tables(spark, source), days)


def dashboard_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count dashboards timestamped at each midnight."""
    return _count_resources_of_kind("dashboard", Tables(spark, source), days)


def keyword_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count keyword subscriptions timestamped at each midnight, split by enabled status."""
    return _count_keywords(
        Tables(spark, source).keyword_subscriptions, days, "sov_keywords"
    )


def non_free_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct IDs of subscribed keywords that are known not to be platform-managed."""
    paid_subscriptions = Tables(spark, source).keyword_subscriptions.where(
        resources.is_non_free_keyword()
    )
    return paid_subscriptions.select("keyword_id").distinct()


def non_free_keyword_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count non-free keyword subscriptions timestamped at each midnight, split by enabled status."""
    paid_subscriptions = Tables(spark, source).keyword_subscriptions.where(
        resources.is_non_free_keyword()
    )
    return _count_keywords(paid_subscriptions, days, "non_free_sov_keywords")


def organization_rollup(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Aggregate the organization report by day and billing entity: max for caps and seller marketplaces, else sum."""
    report = organization.REPORT.records(Tables(spark, source), days)
    metric_columns = report.columns[report.columns.index("advertising_integrations") :]
    max_columns = {name for name in metric_columns if name.endswith("_cap")} | {
        "spapi_marketplaces"
    }
    aggregates = [
        (F.max(name) if name in max_columns else F.sum(name)).alias(name)
        for name in metric_columns
    ]
    return report.groupBy("day", "billing_entity_id").agg(*aggregates)
