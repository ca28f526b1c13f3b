"""Ad spend converted with alternatives to the billing report's same-day exchange rate."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_CURRENCY, BILLING_MONTHS, LAST_CLOSED_DAY
from meterhouse.functions.dates import explode_days, month_start
from meterhouse.functions.scalars import all_not_null, indicator, or_zero, ratio
from meterhouse.operators import ad_spend
from meterhouse.periods import Days, Months
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables

YEAR_TO_DATE = Months(date(LAST_CLOSED_DAY.year, 1, 1), LAST_CLOSED_DAY)


def last_known_rates(rates: DataFrame, days: Days) -> DataFrame:
    """Forward-fill each currency's ``rate`` over ``days``, flagging filled rows as ``carried``.

    If a day has several rates, the lowest is used. Filling the gaps here lets the facts use a plain equi-join.
    """
    quotes = (
        rates.where(all_not_null("rate"))
        .groupBy("currency_code_id", F.col("report_date").alias("quoted_on"))
        .agg(F.min("rate").alias("rate"))
        .withColumn(
            "next_quote",
            F.lead("quoted_on").over(
                Window.partitionBy("currency_code_id").orderBy("quoted_on")
            ),
        )
    )
    effective_dates = explode_days(
        F.greatest("quoted_on", F.lit(days.first)),
        F.least(F.date_sub("next_quote", 1), F.lit(days.last)),
    )
    return quotes.withColumn("report_date", effective_dates).select(
        *ad_spend.RATE_KEY,
        "rate",
        (F.col("report_date") > F.col("quoted_on")).alias("carried")
    )


def billing_with_last_known_rates(
    spark: SparkSession,
    source: Source,
    months: Months = BILLING_MONTHS,
    currency: str = BILLING_CURRENCY,
) -> DataFrame:
    """Compute each billing entity's monthly ad totals, converting every fact once at the last known rate."""
    tables = Tables(spark, source)
    days = months.days()
    rates = last_known_rates(
        ad_spend.rates_to(tables.currency_conversions, currency), days
    )
    is_target_currency = F.col("currency_code_id") == currency
    facts_with_rates = (
        billing.get_campaign_facts(tables, days)
        .join(rates.where(~is_target_currency), ad_spend.RATE_KEY, "left")
        .withColumn("rate", F.when(is_target_currency, 1).otherwise(F.col("rate")))
    )
    counters = {
        "fact_rows": F.lit(1),
        "carried_rows": indicator(F.col("carried")).cast("int"),
        "unconverted_rows": F.col("rate").isNull().cast("int"),
    }
    converted = ad_spend.apply_rate(facts_with_rates).withColumns(
        {"month": month_start("report_date"), **counters}
    )
    return ad_spend.entity_totals(
        converted,
        tables.campaigns,
        billing.get_billing_entity_profiles(tables),
        ["month"],
        *counters,
        "sales",
        "cost"
    )


def constant_currency_growth(
    spark: SparkSession,
    source: Source,
    months: Months = YEAR_TO_DATE,
    currency: str = BILLING_CURRENCY,
) -> DataFrame:
    """Compute year-over-year ad cost growth per billing entity and month, at the prior-year month's mean rates.

    Only currencies with a rate in both months are included.
    """
    tables = Tables(spark, source)
    yoy_rates = _year_over_year_rates(
        ad_spend.rates_to(tables.currency_conversions, currency), months
    )
    in_range = months.days().contain(
        "report_date"
    ) | months.year_before().days().contain("report_date")
    facts = tables.campaign_facts.where(in_range & all_not_null("cost")).withColumn(
        "spent_in", month_start("report_date")
    )
    join_keys = ["spent_in", "currency_code_id"]
    local_costs = ad_spend.entity_totals(
        facts,
        tables.campaigns,
        billing.get_billing_entity_profiles(tables),
        join_keys,
        "cost",
    )
    rates_by_spend_month = yoy_rates.withColumn(
        "spent_in", F.explode(F.array("month", F.add_months("month", -12)))
    )
    is_current = F.col("spent_in") == F.col("month")

    def sum_converted_cost(condition: Column, rate_col: str) -> Column:
        return or_zero(
            F.sum(F.when(condition, F.col("cost").cast("double") * F.col(rate_col)))
        )

    return (
        local_costs.join(rates_by_spend_month, join_keys)
        .groupBy("billing_entity_id", "month")
        .agg(
            sum_converted_cost(~is_current, "prior_rate").alias("prior_cost"),
            sum_converted_cost(is_current, "rate").alias("current_cost"),
            sum_converted_cost(is_current, "prior_rate").alias("constant_cost"),
        )
        .withColumn("growth_factor", ratio("constant_cost", "prior_cost"))
    )


def _year_over_year_rates(rates: DataFrame, months: Months) -> DataFrame:
    """Return each currency's mean ``rate`` per ``month``, with the ``prior_rate`` from twelve months earlier."""
    monthly_rates = (
        rates.where(all_not_null("rate"))
        .groupBy("currency_code_id", month_start("report_date").alias("month"))
        .agg(ratio(F.sum("rate"), F.count("*")).alias("rate"))
    )
    prior_rates = monthly_rates.select(
        "currency_code_id",
        F.add_months("month", 12).alias("month"),
        F.col("rate").alias("prior_rate"),
    )
    return monthly_rates.where(months.days().contain("month")).join(
        prior_rates, ["currency_code_id", "month"]
    )
