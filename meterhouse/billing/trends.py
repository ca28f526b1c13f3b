"""Trends in billed ad spend. Windows partitioned by entity contain at most one row per day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS, BILLING_MONTHS
from meterhouse.functions.dates import month_start, months_apart
from meterhouse.functions.money import subtract_amounts, multiply_amount
from meterhouse.functions.scalars import all_not_null, or_zero, quotient, ratio
from meterhouse.operators.running import add_running_totals
from meterhouse.periods import Days, Months
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables


def entity_date_window() -> WindowSpec:
    """Return a window partitioned by billing entity and ordered by date, for range frames in calendar days."""
    return Window.partitionBy("billing_entity_id").orderBy(F.unix_date("report_date"))


def ad_spend_trailing_windows(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Compute 7-day, 30-day and month-to-date cost and 30-day return on ad spend per entity and billed day."""
    date_window = entity_date_window()

    def trailing_sum(amount_col: str, window_days: int) -> Column:
        """Subtract two running totals, since a sliding frame would re-aggregate its rows for every day."""
        preceding_window = date_window.rangeBetween(
            Window.unboundedPreceding, -window_days
        )
        return subtract_amounts(
            or_zero(F.sum(amount_col).over(date_window)),
            or_zero(F.sum(amount_col).over(preceding_window)),
        )

    month_to_date_window = Window.partitionBy(
        "billing_entity_id", month_start("report_date")
    ).orderBy("report_date")
    trailing_df = billing.get_billed_days(Tables(spark, source), days).select(
        "billing_entity_id",
        F.col("report_date").alias("report_date_day"),
        trailing_sum("cost", 7).alias("cost_7d"),
        trailing_sum("cost", 30).alias("cost_30d"),
        trailing_sum("sales", 30).alias("sales_30d"),
        or_zero(F.sum("cost").over(month_to_date_window)).alias("cost_month_to_date"),
    )
    return trailing_df.withColumn("return_30d", ratio("sales_30d", "cost_30d"))


def ad_spend_anomalies(
    spark: SparkSession,
    source: Source,
    days: Days = BILLING_DAYS,
    lookback_days: int = 28,
    min_history_days: int = 14,
    factor: int = 3,
) -> DataFrame:
    """Return billed days whose cost is more than ``factor`` times above or below the entity's trailing median."""
    recent_costs = F.collect_list("cost").over(
        entity_date_window().rangeBetween(-lookback_days, -1)
    )
    history_days = F.col("history_days")
    cost = F.col("cost")
    median = F.col("median_cost")
    with_median_df = (
        billing.get_billed_days(Tables(spark, source), days)
        .where(all_not_null("cost"))
        .withColumn("history", recent_costs)
        .withColumn("history_days", F.size("history"))
        .where(history_days >= min_history_days)
        # Use ``explode`` so the median is evaluated once instead of being inlined into each condition that uses it.
        .withColumn(
            "median_cost",
            F.explode(
                F.slice(
                    F.sort_array("history"),
                    quotient(history_days + 1, 2).cast("int"),
                    1,
                )
            ),
        )
    )
    direction = F.when(cost > multiply_amount(median, F.lit(factor)), "spike").when(
        multiply_amount(cost, F.lit(factor)) < median, "drop"
    )
    return with_median_df.where((median > 0) & direction.isNotNull()).select(
        "billing_entity_id",
        F.col("report_date").alias("report_date_day"),
        "cost",
        "median_cost",
        "history_days",
        direction.alias("direction"),
    )


def _spending_periods(
    tables: Tables, days: Days, unit: str, period_col: str
) -> DataFrame:
    """Sum billed ``cost`` per entity and month or quarter, keeping only positive totals."""
    grouped = billing.get_billed_days(tables, days).groupBy(
        F.trunc("report_date", unit).alias(period_col), "billing_entity_id"
    )
    return grouped.agg(F.sum("cost").alias("cost")).where(F.col("cost") > 0)


def spend_concentration(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Rank billing entities by quarterly cost, with the cumulative share of the quarter's cost at each rank."""
    quarter = F.col("quarter_start")
    ranked_df = add_running_totals(
        _spending_periods(Tables(spark, source), days, "quarter", "quarter_start"),
        ["quarter_start"],
        [F.desc("cost"), "billing_entity_id"],
        cost_rank=F.lit(1),
        cost_so_far=F.col("cost"),
    )
    quarter_totals_df = ranked_df.groupBy(quarter).agg(
        F.sum("cost").alias("quarter_cost")
    )
    entity_window = Window.partitionBy("billing_entity_id").orderBy(quarter)
    is_consecutive = F.lag(quarter).over(entity_window) == F.add_months(quarter, -3)
    return ranked_df.join(F.broadcast(quarter_totals_df), "quarter_start").select(
        quarter,
        "billing_entity_id",
        "cost",
        "cost_rank",
        ratio("cost_so_far", "quarter_cost").alias("cumulative_share"),
        F.when(is_consecutive, F.lag("cost_rank").over(entity_window)).alias(
            "previous_rank"
        ),
    )


def advertiser_cohort_retention(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Group billing entities into cohorts by first month of spend and track active entities and cost retention."""
    cohort_month = F.min("month").over(Window.partitionBy("billing_entity_id"))
    activity_df = (
        _spending_periods(Tables(spark, source), months.days(), "month", "month")
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_apart("cohort_month", "month").alias("age"))
        .agg(F.count("*").alias("entities"), F.sum("cost").alias("cost"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    max_age = months_apart("cohort_month", F.lit(months.last))
    # Fill gaps: each active month also generates rows for the inactive months that follow it.
    filled_df = activity_df.withColumns(
        {
            "cohort_size": F.first("entities").over(cohort_window),
            "first_cost": F.first("cost").over(cohort_window),
            "silent_until": F.coalesce(F.lead("age").over(cohort_window) - 1, max_age),
        }
    ).withColumn("months_since", F.explode(F.sequence("age", "silent_until")))
    is_active = F.col("months_since") == F.col("age")
    cost = or_zero(F.when(is_active, F.col("cost")))
    return filled_df.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        or_zero(F.when(is_active, F.col("entities"))).alias("active_entities"),
        cost.alias("cost"),
        ratio(cost, "first_cost").alias("cost_retention"),
    )
