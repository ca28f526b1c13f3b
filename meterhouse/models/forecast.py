"""Forecast daily ad cost as a per-entity level times a weekday seasonality factor shared by all entities.

The level is an exponentially weighted median of recent days, which makes the forecast robust to spikes. The half-life
of the weights is selected by backtesting each candidate on every earlier period of the history.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_START, LAST_CLOSED_DAY
from meterhouse.functions.dates import explode_days
from meterhouse.functions.scalars import all_not_null, or_zero, ratio
from meterhouse.periods import Days
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize

HORIZON_DAYS = 14
LEVEL_DAYS = 28
HALF_LIVES = (3, 6, 12)


def ad_cost_forecast(
    spark: SparkSession,
    source: Source,
    origin: date = LAST_CLOSED_DAY - timedelta(days=HORIZON_DAYS),
    first_day: date = BILLING_START,
) -> DataFrame:
    """Forecast the two weeks after ``origin`` for each entity billed in the four weeks up to it.

    The weekday factors and half-life are fitted on all entities' history since ``first_day``. For comparison, the
    output includes the actual cost (not used by the forecast) and the simple mean of those four weeks as a baseline.
    """
    days = Days(first_day, origin + timedelta(days=HORIZON_DAYS))
    series_df = materialize(
        _daily_series(
            billing.get_billed_days(Tables(spark, source), days), days, origin
        )
    )
    series_df = series_df.withColumn(
        "weekday_factor", _weekday_factor(series_df.where(F.col("age") >= 0))
    )
    # Span 0 is the forecast period; span n is the backtest period n horizons earlier.
    span = F.floor(F.col("age") / HORIZON_DAYS) + 1
    with_levels_df = series_df.withColumn("span", span).join(
        materialize(_smoothed_levels(series_df)), ["billing_entity_id", "span"]
    )
    forecasts = [
        F.greatest(F.col(f"level_{half_life}"), F.lit(0.0)) * F.col("weekday_factor")
        for half_life in HALF_LIVES
    ]
    error_exprs = [
        or_zero(F.sum(F.abs(forecast - F.col("cost")))) for forecast in forecasts
    ]
    backtest_errors = with_levels_df.where(F.col("span") > 0).agg(*error_exprs).first()
    best_index = min(range(len(HALF_LIVES)), key=lambda i: round(backtest_errors[i], 2))
    return with_levels_df.where(
        (F.col("span") == 0) & all_not_null("baseline_cost")
    ).select(
        "billing_entity_id",
        F.col("report_date").alias("report_date_day"),
        F.col("cost").cast("double").alias("actual_cost"),
        "baseline_cost",
        forecasts[best_index].alias("forecast_cost"),
    )


def _daily_series(billed_df: DataFrame, days: Days, origin: date) -> DataFrame:
    """Return each entity's zero-filled daily ``cost`` since it was first billed, with ``age`` in days before ``origin``."""
    age = F.datediff(F.lit(origin), "report_date")
    recent_cost = F.sum(F.when(age.between(0, LEVEL_DAYS - 1), or_zero("cost")))
    entities_df = billed_df.groupBy("billing_entity_id").agg(
        F.map_from_entries(F.collect_list(F.struct("report_date", "cost"))).alias(
            "costs"
        ),
        (recent_cost.cast("double") / LEVEL_DAYS).alias("baseline_cost"),
        F.min("report_date").alias("first_billed"),
    )
    return (
        entities_df.where(F.col("first_billed") <= origin)
        .withColumn(
            "report_date", explode_days(F.col("first_billed"), F.lit(days.last))
        )
        .withColumns(
            {"age": age, "cost": or_zero(F.try_element_at("costs", "report_date"))}
        )
        .drop("costs", "first_billed")
    )


def _weekday_factor(history_df: DataFrame) -> Column:
    """Return each weekday's median daily total divided by the mean of those medians, or 1 if none is positive."""
    daily_totals_df = history_df.groupBy("report_date").agg(
        F.sum("cost").alias("total")
    )
    medians = dict(
        daily_totals_df.groupBy(F.weekday("report_date"))
        .agg(F.median("total"))
        .collect()
    )
    clipped_medians = [max(medians.get(weekday, 0.0), 0.0) for weekday in range(7)]
    factors = [
        7 * median / sum(clipped_medians) if any(clipped_medians) else 1.0
        for median in clipped_medians
    ]
    return F.get(F.lit(factors), F.weekday("report_date"))


def _smoothed_levels(series_df: DataFrame) -> DataFrame:
    """Return each entity's deseasonalized level before each span, with one column per half-life."""
    age = F.col("age") - F.col("span") * HORIZON_DAYS
    max_span = F.floor(F.col("age") / HORIZON_DAYS)
    lookback_df = (
        series_df.withColumn(
            "span",
            F.explode(F.sequence(max_span - LEVEL_DAYS // HORIZON_DAYS, max_span)),
        )
        .withColumn("level", ratio("cost", "weekday_factor"))
        .where(
            (F.col("span") >= 0)
            & age.between(0, LEVEL_DAYS - 1)
            & all_not_null("level")
        )
    )
    window = Window.partitionBy("billing_entity_id", "span")

    def mask_below_weighted_median(half_life: int) -> Column:
        weight = F.pow(0.5, age / half_life)
        return F.when(
            2 * F.sum(weight).over(window.orderBy("level"))
            >= F.sum(weight).over(window),
            F.col("level"),
        )

    level_cols = [f"level_{half_life}" for half_life in HALF_LIVES]
    masked_df = lookback_df.withColumns(
        dict(zip(level_cols, map(mask_below_weighted_median, HALF_LIVES)))
    )
    return masked_df.groupBy("billing_entity_id", "span").agg(
        *(F.min(name).alias(name) for name in level_cols)
    )
