"""Intermediate metering datasets, and the live versions left after applying each exclusion in isolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_MONTHS, REPORT_DAYS
from meterhouse.functions import masks
from meterhouse.operators import metering
from meterhouse.operators.period_sets import (
    build_mask_array_aggregates,
    attach_membership,
    explode_periods,
    union_masks,
)
from meterhouse.periods import Days, Months, Periods
from meterhouse.plans import usage
from meterhouse.sources.tables import Source, Tables

VERSION_COLUMNS = ("version_id", "segment_id", "organization_id", "product_id")


def _select_by_period(
    df: DataFrame, periods: Periods, mask: Column, *columns: str
) -> DataFrame:
    return explode_periods(df.where(mask != 0), periods, mask).select(
        "period", *columns
    )


def _filter_removed(timelines: DataFrame) -> DataFrame:
    return timelines.where(F.col("removed") != 0)


def non_demo_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions in scope for metering, with their organization and their segment's migration flag."""
    tables = Tables(spark, source)
    return usage.versions(tables).select(
        *tables.segment_versions.columns, "organization_id", "migrated"
    )


def live_versions_in_month(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Return the versions whose validity interval overlaps each month."""
    return _select_by_period(
        usage.build_timelines(Tables(spark, source), months),
        months,
        F.col("live"),
        *VERSION_COLUMNS
    )


def live_versions_as_of(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Return the versions that are live as of midnight on each report day."""
    return _select_by_period(
        usage.build_timelines(Tables(spark, source), days),
        days,
        F.col("live"),
        *VERSION_COLUMNS
    )


def deactivated_products(
    spark: SparkSession, source: Source, periods: Periods = BILLING_MONTHS
) -> DataFrame:
    """Return the products removed by any tenant in each period. A null ID excludes all usage in that period."""
    removals = _filter_removed(usage.build_timelines(Tables(spark, source), periods))
    return _select_by_period(
        union_masks(removals, ["product_id"], "removed"),
        periods,
        F.col("removed"),
        "product_id",
    )


def migration_baseline(
    spark: SparkSession, source: Source, periods: Periods = BILLING_MONTHS
) -> DataFrame:
    """Return the version IDs exempt in each period because they are the oldest in a migrated segment."""
    oldest_versions = metering.get_oldest_migrated_versions(
        usage.build_timelines(Tables(spark, source), periods)
    )
    return _select_by_period(
        union_masks(oldest_versions, ["version_id"], "baseline"),
        periods,
        F.col("baseline"),
        "version_id",
    )


def paused_versions(
    spark: SparkSession, source: Source, periods: Periods = BILLING_MONTHS
) -> DataFrame:
    """Return the versions classified as paused in each period."""
    timelines = usage.build_timelines(Tables(spark, source), periods)
    stopped_versions = metering.get_stopped_versions(
        timelines, metering.compute_migration_baseline(timelines, periods)
    )
    return _select_by_period(
        stopped_versions, periods, F.col("paused"), *VERSION_COLUMNS
    )


def exclude_deactivated(
    spark: SparkSession, source: Source, periods: Periods = BILLING_MONTHS
) -> DataFrame:
    """Return live versions whose product was not removed in the period, using SQL ``NOT IN`` null semantics."""
    timelines = usage.build_timelines(Tables(spark, source), periods)
    removed_products = (
        _filter_removed(timelines)
        .groupBy("product_id")
        .agg(*build_mask_array_aggregates(periods, deactivated="removed"))
    )
    flagged_versions = attach_membership(
        metering.filter_live_versions(timelines), removed_products, "product_id"
    )
    return _select_by_period(
        flagged_versions,
        periods,
        masks.difference("live", "deactivated"),
        *VERSION_COLUMNS
    )


def exclude_migration_baseline(
    spark: SparkSession, source: Source, periods: Periods = BILLING_MONTHS
) -> DataFrame:
    """Return live versions whose ID is not in the period's baseline, using SQL ``NOT IN`` null semantics."""
    timelines = usage.build_timelines(Tables(spark, source), periods)
    baseline = metering.compute_migration_baseline(timelines, periods)
    flagged_versions = attach_membership(
        metering.filter_live_versions(timelines), baseline, "version_id"
    )
    return _select_by_period(
        flagged_versions,
        periods,
        masks.difference("live", "baseline"),
        *VERSION_COLUMNS
    )


def exclude_paused(
    spark: SparkSession, source: Source, periods: Periods = BILLING_MONTHS
) -> DataFrame:
    """Return live versions where either the product or the segment has no paused version in the period.

    Both checks use SQL ``NOT IN`` null semantics.
    """
    metered_versions = usage.meter_versions(Tables(spark, source), periods)
    return _select_by_period(
        metered_versions, periods, masks.difference("live", "paused"), *VERSION_COLUMNS
    )
