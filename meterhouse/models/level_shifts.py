"""Detect sustained level shifts in an entity's ad cost."""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS
from meterhouse.periods import Days
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize


def spend_level_shifts(
    spark: SparkSession,
    source: Source,
    days: Days = BILLING_DAYS,
    span: int = 28,
    min_factor: float = 1.5,
) -> DataFrame:
    """Return the days on which a billing entity's ad cost shifted to a sustained new level.

    After seasonal adjustment, the ``span`` spending days starting at ``shift_day`` are compared with the previous
    ``span``. A shift is reported if their medians, ``level_before`` and ``level_after``, differ by at least
    ``min_factor`` and their interquartile ranges don't overlap, which rules out spikes and short-lived changes. Days
    without spend are skipped because the billing report can't distinguish a pause from a missing exchange rate.
    """
    spend_df = billing.get_billed_days(Tables(spark, source), days).where(
        F.col("cost") > 0
    )
    return detect_level_shifts(seasonally_adjusted(spend_df), span, min_factor)


def seasonally_adjusted(spend_df: DataFrame) -> DataFrame:
    """Compute ``level`` per entity and day: log cost minus that day's median deviation of entities from their means.

    This removes market-wide effects such as weekends, holidays and growth. A median over n entities is shrunk by
    (n - 1) / n, because with few entities it reflects their own behavior more than seasonality.
    """
    log_cost = F.log("cost")
    deviation = log_cost - F.avg(log_cost).over(Window.partitionBy("billing_entity_id"))
    log_costs_df = materialize(
        spend_df.select(
            "billing_entity_id",
            "report_date",
            log_cost.alias("level"),
            deviation.alias("excess"),
        )
    )
    # Round to reduce cardinality, since the exact median stores one count per distinct value.
    seasonal_effect = F.median(F.round("excess", 2)) * (1 - 1 / F.count("*"))
    daily_effects_df = log_costs_df.groupBy("report_date").agg(
        seasonal_effect.alias("season")
    )
    return log_costs_df.join(F.broadcast(daily_effects_df), "report_date").select(
        "billing_entity_id",
        "report_date",
        (F.col("level") - F.col("season")).alias("level"),
    )


def detect_level_shifts(
    levels_df: DataFrame, span: int, min_factor: float
) -> DataFrame:
    """Detect shifts in each entity's log ``level`` series. Expects at most one row per entity and day."""
    entity_window = Window.partitionBy("billing_entity_id").orderBy("report_date")
    lookahead_levels = F.collect_list("level").over(
        entity_window.rowsBetween(0, span - 1)
    )
    lookahead_df = levels_df.withColumns(
        {"position": F.row_number().over(entity_window), "ahead": lookahead_levels}
    )
    comparison_df = (
        lookahead_df.where(F.size("ahead") == span)
        .select(
            "billing_entity_id",
            "report_date",
            "position",
            F.sort_array("ahead").alias("after"),
        )
        .withColumn("before", F.lag("after", span).over(entity_window))
    )
    before, after = F.col("before"), F.col("after")
    q1_index = span // 4
    median_index = span // 2
    q3_index = span - 1 - span // 4
    log_change = after[median_index] - before[median_index]
    iqrs_disjoint = (after[q1_index] > before[q3_index]) | (
        after[q3_index] < before[q1_index]
    )

    def clipped_sum(values: Column) -> Column:
        lower = F.least(before[median_index], after[median_index])
        upper = F.greatest(before[median_index], after[median_index])
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + F.greatest(lower, F.least(upper, x)),
        )

    # Days near a shift also qualify. The change point is where the two windows differ most after clipping outliers.
    candidates_df = comparison_df.where(
        iqrs_disjoint & (F.abs(log_change) >= log(min_factor))
    ).select(
        "billing_entity_id",
        F.col("report_date").alias("shift_day"),
        F.when(log_change > 0, "up").otherwise("down").alias("direction"),
        F.exp(before[median_index]).alias("level_before"),
        F.exp(after[median_index]).alias("level_after"),
        F.exp(log_change).alias("change_factor"),
        "position",
        F.struct(F.abs(clipped_sum(after) - clipped_sum(before)), "position").alias(
            "contrast"
        ),
    )
    neighbor_window = (
        Window.partitionBy("billing_entity_id", "direction")
        .orderBy("position")
        .rangeBetween(1 - span, span - 1)
    )
    flagged_df = candidates_df.withColumn(
        "is_sharpest", F.col("contrast") == F.max("contrast").over(neighbor_window)
    )
    return flagged_df.where("is_sharpest").drop("position", "contrast", "is_sharpest")
