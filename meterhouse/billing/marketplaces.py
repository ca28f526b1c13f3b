"""Ad spend by marketplace (the country of a campaign's profile). Each campaign is counted once, regardless of payer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_MONTHS
from meterhouse.functions.dates import month_start
from meterhouse.functions.money import sum_columns
from meterhouse.functions.scalars import all_not_null, ratio
from meterhouse.operators.relational import join_dimension, join_totals
from meterhouse.periods import Months
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize

MARKET_KEY = ["month", "country_code"]
# Labels for the grouping sets of a cube over MARKET_KEY, indexed by grouping id.
GROUPING_LEVELS = ["month_country", "month", "country", "total"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_marketplace(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``country_code`` of each row's campaign; null if the campaign or its profile is unknown."""
    campaign_countries = join_dimension(
        tables.campaigns, tables.ad_profiles, "profile_id", "country_code"
    )
    return join_dimension(
        df, campaign_countries, "campaign_id", "country_code", how="left"
    )


def ad_spend_rollup(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Aggregate campaign counts, sales, cost and return on spend by month and marketplace, with all subtotals."""
    tables = Tables(spark, source)
    totals = (
        with_marketplace(billing.aggregate_campaign_months(tables, months), tables)
        .cube(*MARKET_KEY)
        .agg(
            F.get(F.lit(GROUPING_LEVELS), F.grouping_id().cast("int")).alias(
                "grouping_level"
            ),
            F.count_distinct("campaign_id").alias("campaigns"),
            *sum_columns("sales", "cost"),
        )
    )
    return totals.select(
        "grouping_level",
        *MARKET_KEY,
        "campaigns",
        "sales",
        "cost",
        ratio("sales", "cost").alias("return_on_spend"),
    )


def campaign_cost_quantiles(
    spark: SparkSession,
    source: Source,
    months: Months = BILLING_MONTHS,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate daily campaign cost quantiles per month and marketplace, within ``1 / accuracy`` of the true rank."""
    tables = Tables(spark, source)
    daily_spend = with_marketplace(
        billing.campaign_days(tables, months.days()).where(F.col("cost") > 0), tables
    )
    market_spend = daily_spend.where(all_not_null("country_code")).withColumn(
        "month", month_start("report_date")
    )
    costs = materialize(market_spend.select(*MARKET_KEY, "cost"))
    cost_as_double = F.col("cost").cast("double")
    estimates = costs.groupBy(*MARKET_KEY).agg(
        F.percentile_approx(cost_as_double, list(QUANTILES.values()), accuracy).alias(
            "estimates"
        )
    )
    # percentile_approx uses doubles, which lose precision. A second pass recovers each estimate's exact decimal cost.
    exact_values = [
        F.min(F.when(cost_as_double == F.col("estimates")[index], F.col("cost"))).alias(
            name
        )
        for index, name in enumerate(QUANTILES)
    ]
    per_market = join_totals(costs, estimates, *MARKET_KEY).groupBy(*MARKET_KEY)
    return per_market.agg(F.count("*").alias("campaign_days"), *exact_values)
