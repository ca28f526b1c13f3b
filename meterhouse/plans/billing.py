"""The billing report, and converted ad spend over the source tables."""

from pyspark.sql import DataFrame

from meterhouse.defaults import BILLING_CURRENCY, BILLING_DAYS
from meterhouse.functions.dates import month_start
from meterhouse.operators import ad_spend, tenants
from meterhouse.operators.passes import should_broadcast_in_passes
from meterhouse.operators.relational import repartition_by_row_count
from meterhouse.periods import Days, Months
from meterhouse.plans.report import Report
from meterhouse.sinks.report_files import ReportLayout
from meterhouse.sources.tables import Tables
from meterhouse.storage import materialize

# What the report calls the columns of converted totals.
REPORT_COLUMN_NAMES = {
    "report_date": "report_date_day",
    "sales": "attributed_sales_14_day__sum",
    "cost": "cost__sum",
}


def get_active_links(tables: Tables) -> DataFrame:
    return tenants.get_active_profile_links(
        tables.account_integrations, tables.integration_profiles
    )


def get_billing_entity_profiles(tables: Tables) -> DataFrame:
    """Each ``billing_entity_id`` with each ``profile_id`` that it pays for, once however many links lead there."""
    links = tenants.get_billing_entity_links(
        tables.organizations, get_active_links(tables)
    )
    return links.select("billing_entity_id", "profile_id").distinct()


def get_exchange_rates(tables: Tables, currency: str = BILLING_CURRENCY) -> DataFrame:
    """The daily rates. Stored, they have a measured size for a broadcast, and a shuffled join to them can be split."""
    return materialize(
        ad_spend.daily_rates(ad_spend.rates_to(tables.currency_conversions, currency))
    )


def get_campaign_facts(tables: Tables, days: Days) -> DataFrame:
    return tables.campaign_facts.where(days.contain("report_date"))


def converted_facts(
    tables: Tables, days: Days, currency: str = BILLING_CURRENCY
) -> DataFrame:
    """Every fact of the days that has a rate, repeats and restatements included."""
    return ad_spend.convert_currency(
        get_campaign_facts(tables, days), get_exchange_rates(tables, currency)
    )


def campaign_days(tables: Tables, days: Days) -> DataFrame:
    """``sales`` and ``cost`` per ``campaign_id`` and ``report_date``."""
    key = ["campaign_id", "report_date"]
    return ad_spend.money_totals(
        repartition_by_row_count(
            converted_facts(tables, days), tables.count("campaign_facts"), *key
        ),
        *key
    )


def aggregate_campaign_months(tables: Tables, months: Months) -> DataFrame:
    """``sales`` and ``cost`` per ``campaign_id`` and ``month``."""
    month = month_start("report_date").alias("month")
    return ad_spend.money_totals(
        converted_facts(tables, months.days()), "campaign_id", month
    )


def aggregate_entity_days(
    tables: Tables, days: Days, currency: str = BILLING_CURRENCY
) -> DataFrame:
    """``sales`` and ``cost`` per ``billing_entity_id`` and ``report_date``, whether or not they are above zero."""
    converted = converted_facts(tables, days, currency)
    count = tables.count("campaign_facts")
    in_passes = should_broadcast_in_passes(
        tables.campaign_facts, tables.campaigns, count
    )
    totals = ad_spend.entity_totals_in_passes if in_passes else ad_spend.entity_totals
    return totals(
        converted,
        tables.campaigns,
        get_billing_entity_profiles(tables),
        ["report_date"],
        "sales",
        "cost",
        count=count,
    )


def get_billed_days(
    tables: Tables, days: Days, currency: str = BILLING_CURRENCY
) -> DataFrame:
    """The entity days that the billing report shows."""
    return aggregate_entity_days(tables, days, currency).where(
        ad_spend.has_ad_activity()
    )


def with_entity_details(billed: DataFrame, organizations: DataFrame) -> DataFrame:
    """Entity days with the report's values, and their date as ``period``."""
    named = billed.join(
        tenants.select_billing_entities(organizations, "name", "locked"),
        "billing_entity_id",
    )
    return named.withColumnsRenamed(REPORT_COLUMN_NAMES | {"report_date": "period"})


def billing_spans(
    tables: Tables, days: Days, currency: str = BILLING_CURRENCY
) -> DataFrame:
    """The report's values for each billing entity and day on which its converted sales or cost is above zero."""
    report = with_entity_details(
        get_billed_days(tables, days, currency), tables.organizations
    )
    # Next to each other, an entity's days compress well on their way to the files: they share its id and name.
    return report.sortWithinPartitions("billing_entity_id").withColumn(
        "through", report["period"]
    )


REPORT = Report(
    layout=ReportLayout(
        name="billing_entity_ad_daily",
        schema="""
            billing_entity_id BIGINT, billing_entity_name STRING, billing_entity_locked INT, report_date_day DATE,
            attributed_sales_14_day__sum DECIMAL(38,10), cost__sum DECIMAL(38,10)
        """,
        period_column="report_date_day",
        order=("billing_entity_id",),
    ),
    spans=billing_spans,
    source_tables=(
        "organizations",
        "account_integrations",
        "integration_profiles",
        "campaigns",
        "campaign_facts",
        "currency_conversions",
    ),
    usual_periods=BILLING_DAYS,
    record_id="billing_entity_id",
    control_column="cost__sum",
)
