"""Close billing months into an append-only journal."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_START, LAST_CLOSED_DAY
from meterhouse.functions.dates import day_of, month_start
from meterhouse.functions.money import subtract_amounts
from meterhouse.functions.scalars import or_zero
from meterhouse.operators import ad_spend
from meterhouse.operators.relational import union_by_name
from meterhouse.periods import Months
from meterhouse.plans import billing
from meterhouse.sinks.batch_tables import AppendTable
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize, generate_output_path, release

JOURNAL_SCHEMA = """
    billing_entity_id BIGINT, posting_month DATE, service_month DATE, entry_type STRING,
    sales DECIMAL(38,10), cost DECIMAL(38,10)
"""
ENTRY_KEY = ["billing_entity_id", "posting_month", "service_month"]
AMOUNTS = ("sales", "cost")
# A month closes at the start of this day of the following month.
CLOSING_DAY = 15


def billing_month_close(
    spark: SparkSession,
    source: Source,
    last_month: date = LAST_CLOSED_DAY,
    store: str | None = None,
) -> DataFrame:
    """Close every open month up to ``last_month`` in order, and return the full journal.

    Each close posts the billing report totals for the facts loaded by its cutoff, minus the amounts already posted: as
    a ``charge`` for the month being closed, and as an ``adjustment`` for earlier months. Closes are atomic and
    idempotent, so the job can be rerun or resumed. Later changes to the sources are posted in the next close.
    """
    journal = AppendTable(
        spark,
        store or generate_output_path(spark, "billing-journal"),
        JOURNAL_SCHEMA,
        ["posting_month"],
    )
    months = Months(BILLING_START, last_month)
    last_closed = max(journal.batches(), default=0)
    if open_months := [
        label.replace(day=1)
        for label in months.labels()
        if _month_key(label) > last_closed
    ]:
        next_close = F.lit(open_months[0])
        reversal = journal.read().withColumns(
            {"posting_month": next_close} | {name: -F.col(name) for name in AMOUNTS}
        )
        changes = _changes(Tables(spark, source), months, open_months[0])
        net_amounts = ad_spend.money_totals(
            union_by_name([changes, reversal]), *ENTRY_KEY
        )
        entry_type = F.when(
            F.col("posting_month") == F.col("service_month"), "charge"
        ).otherwise("adjustment")
        entries = materialize(
            net_amounts.where("sales != 0 OR cost != 0").withColumn(
                "entry_type", entry_type
            )
        )
        for month in open_months:
            journal.append(
                _month_key(month), entries.where(F.col("posting_month") == month)
            )
        release(entries)
    return journal.read()


def _month_key(month: date) -> int:
    return month.year * 100 + month.month


def _changes(tables: Tables, months: Months, first_close: date) -> DataFrame:
    """Compute report deltas per entity-day for every close from ``first_close`` on, in one pass over the facts."""
    arrival_close_month = month_start(F.date_sub(day_of("loaded_at"), CLOSING_DAY - 1))
    posting_month = F.greatest(
        arrival_close_month, month_start("report_date"), F.lit(first_close)
    )
    facts = billing.converted_facts(tables, months.days()).withColumn(
        "posting_month", posting_month
    )
    incremental_totals = ad_spend.entity_totals(
        facts,
        tables.campaigns,
        billing.get_billing_entity_profiles(tables),
        ["report_date", "posting_month"],
        *AMOUNTS,
    )
    posting_window = Window.partitionBy("billing_entity_id", "report_date").orderBy(
        "posting_month"
    )
    return (
        incremental_totals.withColumns(
            {name: F.sum(name).over(posting_window) for name in AMOUNTS}
        )
        .withColumns(
            {
                name: or_zero(F.when(ad_spend.has_ad_activity(), F.col(name)))
                for name in AMOUNTS
            }
        )
        .withColumns(
            {
                name: subtract_amounts(name, or_zero(F.lag(name).over(posting_window)))
                for name in AMOUNTS
            }
        )
        .withColumn("service_month", month_start("report_date"))
    )
