"""Monthly cost allocation and statements for invoicing."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_MONTHS
from meterhouse.functions.dates import month_start
from meterhouse.functions.money import CENTS_TYPE
from meterhouse.functions.scalars import all_not_null, or_zero, quotient
from meterhouse.operators import ad_spend, tenants
from meterhouse.operators.period_sets import explode_spans
from meterhouse.operators.relational import join_totals
from meterhouse.operators.running import add_running_totals
from meterhouse.periods import Months
from meterhouse.plans import billing, usage
from meterhouse.sinks.batch_tables import KeyedTable
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import generate_output_path

STATEMENT_KEY = ["billing_entity_id", "month"]
STATEMENT_SCHEMA = """
    billing_entity_id BIGINT, month DATE, billing_entity_name STRING, metered_organizations BIGINT, asin_usage BIGINT,
    asin_overage BIGINT, sales DECIMAL(38,10), cost DECIMAL(38,10)
"""


def shared_campaign_cost_split(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Split each campaign's monthly cost evenly among its billing entities, so that their totals add up to the cent.

    The billing report charges a shared campaign to each entity in full, shown here as ``full_cost``. Remainder cents
    are allocated one each to the entities with the lowest ids.
    """
    tables = Tables(spark, source)
    payers = add_running_totals(
        billing.get_billing_entity_profiles(tables),
        ["profile_id"],
        ["billing_entity_id"],
        turn=F.lit(1),
    )
    costs = ad_spend.with_profile(
        billing.aggregate_campaign_months(tables, months).where(all_not_null("cost")),
        tables.campaigns,
    )
    cents = (F.round("cost", 2) * 100).cast("long")
    entity_count = F.col("entity_count")
    # A profile's campaigns with the same remainder are split the same way, so pre-aggregate them before the payer join.
    costs_by_remainder = (
        join_totals(costs, ad_spend.payers_per_profile(payers), "profile_id")
        .groupBy("profile_id", "month", F.abs(cents % entity_count).alias("leftover"))
        .agg(
            F.count("*").alias("campaigns"),
            F.sum(cents).alias("cents"),
            F.sum(quotient(cents, entity_count)).alias("even_share"),
            F.sum(F.signum(cents).cast("long")).alias("extra_cents"),
        )
    )
    share = F.col("even_share") + F.when(
        F.col("turn") <= F.col("leftover"), F.col("extra_cents")
    ).otherwise(0)
    return (
        costs_by_remainder.join(payers, "profile_id")
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.sum("campaigns").alias("campaigns"),
            _from_cents(F.sum("cents")).alias("full_cost"),
            _from_cents(F.sum(share)).alias("split_cost"),
        )
    )


def _from_cents(cents: Column) -> Column:
    return (cents * F.lit(Decimal("0.01"))).cast(CENTS_TYPE)


def monthly_statements(tables: Tables, months: Months) -> DataFrame:
    """Return one row per billing entity and month with product usage or billed ad data; missing measures are 0."""
    org_entities = tenants.resolve_billing_entity(tables.organizations)
    usage_totals = (
        explode_spans(
            usage.compute_usage_spans(tables, months).join(
                org_entities, "organization_id"
            ),
            months,
        )
        .where(F.col("usage") > 0)
        .groupBy("billing_entity_id", F.col("period").alias("month"))
        .agg(
            F.count("*").alias("metered_organizations"),
            F.sum("usage").alias("asin_usage"),
            F.sum(F.greatest(F.col("usage") - F.col("asin_cap"), F.lit(0))).alias(
                "asin_overage"
            ),
        )
    )
    billed_days = billing.get_billed_days(tables, months.days())
    ad_totals = ad_spend.money_totals(
        billed_days, "billing_entity_id", month_start("report_date").alias("month")
    )
    measures = ("metered_organizations", "asin_usage", "asin_overage", "sales", "cost")
    return (
        usage_totals.join(ad_totals, STATEMENT_KEY, "full")
        .join(
            tenants.select_billing_entities(tables.organizations, "name"),
            "billing_entity_id",
        )
        .select(
            *STATEMENT_KEY,
            "billing_entity_name",
            *(or_zero(name).alias(name) for name in measures)
        )
    )


def statement_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(
        spark, store, STATEMENT_SCHEMA, STATEMENT_KEY, partition_by=["month"]
    )


def billing_entity_monthly_statement(
    spark: SparkSession,
    source: Source,
    months: Months = BILLING_MONTHS,
    store: str | None = None,
) -> DataFrame:
    """Write each billing entity's statements of product usage, overage and ad data, overwriting only ``months``."""
    table = statement_table(spark, store or generate_output_path(spark, "statements"))
    requested_months = months.table(spark).select(F.col("period").alias("month"))
    table.replace(
        table.next_batch(),
        requested_months,
        monthly_statements(Tables(spark, source), months),
    )
    return table.read(where=months.days().contain("month"))
