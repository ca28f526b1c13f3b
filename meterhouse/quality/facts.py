"""Data quality checks for campaign facts: exchange rate coverage and arrival lag."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_CURRENCY
from meterhouse.functions.money import CENTS_TYPE
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators.ad_spend import RATE_KEY, rates_to
from meterhouse.operators.deliveries import arrival_lag, is_late
from meterhouse.operators.relational import join_lookup
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize


def exchange_rate_audit(
    spark: SparkSession, source: Source, currency: str = BILLING_CURRENCY
) -> DataFrame:
    """Find the dates and currencies where a missing, null or duplicate rate makes billing drop or duplicate facts."""
    tables = Tables(spark, source)
    row_count = F.count("*")
    non_null_count = F.count("rate")
    all_equal = (non_null_count == 0) | (
        (non_null_count == row_count) & (F.min("rate") == F.max("rate"))
    )
    problem = F.when(
        row_count > 1, F.when(all_equal, "repeated").otherwise("conflicting")
    ).when(non_null_count == 0, "null_rate")
    grouped_rates = rates_to(tables.currency_conversions, currency).groupBy(*RATE_KEY)
    rate_checks = materialize(
        grouped_rates.agg(problem.alias("problem"), row_count.alias("rate_rows"))
    )
    return (
        join_lookup(
            tables.campaign_facts.where(all_not_null(*RATE_KEY)),
            rate_checks,
            RATE_KEY,
            "left",
        )
        .fillna(0, ["rate_rows"])
        .withColumn(
            "problem",
            F.when(F.col("rate_rows") == 0, "missing").otherwise(F.col("problem")),
        )
        .where(all_not_null("problem"))
        .groupBy(*RATE_KEY, "problem", "rate_rows")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("campaign_id").alias("campaigns"),
            F.sum("cost").cast(CENTS_TYPE).alias("local_cost"),
        )
    )


def fact_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize fact arrival lag in days per report date, to help determine when a billing day can be closed.

    Percentiles are exact, computed from a histogram with one row per date and lag.
    """
    facts = Tables(spark, source).campaign_facts.where(all_not_null("report_date"))
    date_window = Window.partitionBy("report_date")
    lag = F.col("lag")
    row_count = F.col("count")
    histogram = (
        facts.groupBy("report_date", arrival_lag().alias("lag"))
        .count()
        .withColumns(
            {
                "arrived": F.sum(row_count).over(date_window.orderBy(lag)),
                "total": F.sum(row_count).over(date_window),
            }
        )
    )

    def get_lag_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("arrived") * 100 >= F.col("total") * percent, lag)
        ).alias(f"days_to_{percent}")

    return histogram.groupBy("report_date").agg(
        F.sum(row_count).alias("fact_rows"),
        F.sum(F.when(is_late(lag), row_count).otherwise(0)).alias("late_rows"),
        get_lag_percentile(95),
        get_lag_percentile(99),
        F.max(lag).alias("max_lag"),
    )
