"""Model the response of sales to cost with a log-log linear regression per campaign."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS
from meterhouse.functions.money import sum_columns
from meterhouse.functions.scalars import all_not_null, or_zero, ratio
from meterhouse.periods import Days
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize

# Prior weights for shrinking a campaign's fit toward the pooled fit: in days for the intercept, and in centred sum of
# squares of log cost for the slope.
PRIOR_DAYS = 1.0
PRIOR_SPREAD = 3.0


def _spending_days(tables: Tables, days: Days) -> DataFrame:
    return billing.campaign_days(tables, days).where(
        all_not_null("campaign_id") & (F.col("cost") > 0)
    )


def _regression_statistics() -> list[Column]:
    """Return the count, means and centred sums of products of x = ln(cost) and y = ln(sales), over days with sales."""
    x, y = F.log("cost"), F.log("sales")
    agg_funcs = {
        "fitted_days": F.regr_count,
        "mean_x": F.regr_avgx,
        "mean_y": F.regr_avgy,
        "sxx": F.regr_sxx,
        "sxy": F.regr_sxy,
        "syy": F.regr_syy,
    }
    return [agg_func(y, x).alias(name) for name, agg_func in agg_funcs.items()]


def spend_elasticity(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS, min_days: int = 30
) -> DataFrame:
    """Estimate each campaign's elasticity of sales to cost by least squares. Values below 1 mean diminishing returns."""
    with_sales_df = _spending_days(Tables(spark, source), days).where(
        F.col("sales") > 0
    )
    has_variance = (F.min("cost") < F.max("cost")) & (F.min("sales") < F.max("sales"))
    stats_df = with_sales_df.groupBy("campaign_id").agg(
        *_regression_statistics(), has_variance.alias("varies")
    )
    slope = ratio("sxy", "sxx")
    return stats_df.where((F.col("fitted_days") >= min_days) & F.col("varies")).select(
        "campaign_id",
        "fitted_days",
        slope.alias("elasticity"),
        (slope * ratio("sxy", "syy")).alias("r_squared"),
        F.exp(F.col("mean_y") + slope * F.log(F.lit(2.0))).alias(
            "sales_at_double_cost"
        ),
    )


def missing_sales_estimates(
    spark: SparkSession,
    source: Source,
    days: Days = BILLING_DAYS,
    held_out_from: date = BILLING_DAYS.last.replace(day=1),
) -> DataFrame:
    """Impute missing daily campaign sales, and predict all days from ``held_out_from`` onward as a holdout set.

    Campaigns with little history are shrunk toward the pooled fit, and those with none use it directly.
    ``baseline_sales`` is cost times the overall return on spend.
    """
    spend_df = materialize(_spending_days(Tables(spark, source), days))
    is_training_row = (F.col("report_date") < held_out_from) & all_not_null("sales")
    stats_df = materialize(
        spend_df.where(is_training_row)
        .groupBy("campaign_id")
        .agg(*_regression_statistics(), *sum_columns("sales", "cost"))
    )
    pooled = stats_df.agg(
        ratio(F.sum("sales"), F.sum("cost")).alias("return_on_spend"),
        (
            (or_zero(F.sum("sxy")) + PRIOR_SPREAD)
            / (or_zero(F.sum("sxx")) + PRIOR_SPREAD)
        ).alias("slope"),
        F.avg("mean_x").alias("x"),
        F.avg("mean_y").alias("y"),
    ).first()

    fitted_days = or_zero("fitted_days")
    x_centre = F.coalesce("mean_x", F.lit(pooled.x))
    pooled_intercept = (x_centre - F.lit(pooled.x)) * pooled.slope + F.lit(pooled.y)
    intercept = (fitted_days * or_zero("mean_y") + PRIOR_DAYS * pooled_intercept) / (
        fitted_days + PRIOR_DAYS
    )
    slope = (or_zero("sxy") + PRIOR_SPREAD * pooled.slope) / (
        or_zero("sxx") + PRIOR_SPREAD
    )
    cost = F.col("cost").cast("double")
    return (
        spend_df.where(~is_training_row)
        .join(stats_df.drop("sales", "cost"), "campaign_id", "left")
        .select(
            "campaign_id",
            F.col("report_date").alias("report_date_day"),
            cost.alias("cost"),
            F.col("sales").cast("double").alias("actual_sales"),
            (cost * F.lit(pooled.return_on_spend)).alias("baseline_sales"),
            or_zero(F.exp(intercept + slope * (F.log(cost) - x_centre))).alias(
                "estimated_sales"
            ),
        )
    )
