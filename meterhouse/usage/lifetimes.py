"""Product tracking durations. These jobs ignore pauses and baselines, and use microsecond precision."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_MONTHS, LAST_CLOSED_DAY
from meterhouse.functions.dates import (
    start_of_day,
    explode_months,
    timestamp_literal,
    month_start,
    seconds_between,
)
from meterhouse.functions.scalars import all_not_null, indicator, ratio
from meterhouse.operators.intervals import assign_spells
from meterhouse.operators.metering import PRODUCT_KEY
from meterhouse.operators.running import add_running_totals
from meterhouse.periods import Months
from meterhouse.plans import usage
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize


def merge_tracking_intervals(versions: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent version intervals for each organization and product, across segments."""
    interval_end = F.coalesce("inactive_at", timestamp_literal(datetime.max))
    # Duplicates and bulk imports share a start time, so pre-aggregate them to one interval per segment before sorting.
    intervals = (
        versions.where(
            all_not_null(*PRODUCT_KEY) & (interval_end > F.col("created_at"))
        )
        .groupBy(*PRODUCT_KEY, "segment_id", "created_at")
        .agg(
            F.max(interval_end).alias("until"),
            F.bool_and(all_not_null("inactive_at")).alias("closed"),
        )
    )
    spell_end = F.when(F.bool_and("closed"), F.max("until"))
    return (
        assign_spells(intervals, PRODUCT_KEY, "created_at", "until")
        .groupBy(*PRODUCT_KEY, "spell_start")
        .agg(
            spell_end.alias("spell_end"),
            F.count_distinct("segment_id").alias("segment_count"),
        )
    )


def product_tracking_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return continuous tracking intervals (spells) per organization and product. Open intervals have a null end."""
    return merge_tracking_intervals(usage.versions(Tables(spark, source)))


def peak_and_prorated_usage(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Compute two alternative monthly usage metrics: the peak and the time-weighted average tracked product count."""
    changes = _compute_product_count_changes(
        merge_tracking_intervals(usage.versions(Tables(spark, source))), months
    )
    running_counts = add_running_totals(
        changes, ["organization_id"], ["at"], level=F.col("change")
    )
    start = start_of_day("month")
    end = start_of_day(F.add_months("month", 1))
    # The opening count applies to the whole month; each later change applies to the rest of the month.
    weight = (
        F.when(F.col("at") == start, F.col("level"))
        .otherwise(F.col("change"))
        .cast("decimal(15,0)")
    )
    monthly = (
        running_counts.withColumn("month", month_start("at"))
        .groupBy("month", "organization_id")
        .agg(
            F.max("level").alias("peak_products"),
            F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
            ratio(
                F.sum(weight * seconds_between("at", end)), seconds_between(start, end)
            ).alias("average_products"),
        )
    )
    return monthly.where(F.col("peak_products") > 0)


def _compute_product_count_changes(intervals: DataFrame, months: Months) -> DataFrame:
    """Compute the net ``change`` in product count per organization and timestamp, with a row for each month start."""
    first_month = months.start(F.lit(0))
    last_month = months.start(F.lit(months.count - 1))
    boundaries = intervals.unpivot(
        "organization_id", ["spell_start", "spell_end"], "edge", "at"
    )
    changes = materialize(
        boundaries.where(F.col("at") < start_of_day(months.start(F.lit(months.count))))
        .groupBy("organization_id", F.greatest("at", months.lo).alias("at"))
        .agg(
            F.sum(F.when(F.col("edge") == "spell_start", 1).otherwise(-1)).alias(
                "change"
            )
        )
    )
    month_starts = (
        changes.select("organization_id")
        .distinct()
        .withColumn("at", explode_months(first_month, last_month))
        .withColumns({"at": start_of_day("at"), "change": F.lit(0)})
    )
    merged = changes.unionByName(month_starts).where(month_start("at") <= last_month)
    return merged.groupBy("organization_id", "at").agg(F.sum("change").alias("change"))


def product_retention_curve(
    spark: SparkSession,
    source: Source,
    horizon: date = LAST_CLOSED_DAY + timedelta(days=1),
) -> DataFrame:
    """Compute Kaplan-Meier survival curves of versions by age in days, for migrated and native segments.

    A version that is still active at ``horizon`` is right-censored at its age on that date.
    """
    created_at = F.col("created_at")
    ended_at = F.col("ended_at")
    cutoff = timestamp_literal(horizon)
    versions = (
        usage.versions(Tables(spark, source))
        .where(all_not_null("version_id") & (created_at < cutoff))
        .groupBy("migrated", "segment_id", "version_id", "created_at")
        .agg(F.min("inactive_at").alias("ended_at"))
        .where(~indicator(ended_at < created_at))
    )
    age_days = F.extract(F.lit("DAY"), F.least(ended_at, cutoff) - created_at)
    counts_by_age = versions.groupBy("migrated", age_days.alias("age_days")).agg(
        F.count("*").alias("versions"), F.count_if(ended_at < cutoff).alias("removed")
    )
    window = Window.partitionBy("migrated")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("versions").over(window.orderBy(F.desc("age_days")))
        )
        .where(F.col("removed") > 0)
        .withColumn(
            "survival",
            F.product(1 - F.col("removed") / F.col("at_risk")).over(
                window.orderBy("age_days")
            ),
        )
        .select("migrated", "age_days", "at_risk", "removed", "survival")
    )
