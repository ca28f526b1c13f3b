"""Backfill and incrementally refresh exports without rewriting files that are up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS
from meterhouse.functions.dates import timestamp_literal
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators.relational import create_literal_table
from meterhouse.periods import Days, Periods
from meterhouse.plans import billing
from meterhouse.plans.report import Report
from meterhouse.sinks.report_files import ReportFolder
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize, generate_output_path

SALES = billing.REPORT_COLUMN_NAMES["sales"]
COST = billing.REPORT_COLUMN_NAMES["cost"]
BILLING_KEY = ["billing_entity_id", "report_date_day"]


def catch_up(
    report: Report, tables: Tables, periods: Periods, output: str, batch_size: int = 126
) -> ReportFolder:
    """Backfill periods whose file is missing or incomplete, skipping completed periods.

    Periods are written in batches, so an interruption loses at most one batch of work.
    """
    report = report.fitted_to(tables)
    folder = report.folder(tables.spark, output)
    finished = folder.finished()
    pending = [label for label in periods.labels() if label not in finished]
    for offset in range(0, len(pending), batch_size):
        batch_labels = pending[offset : offset + batch_size]
        batch_periods = report.periods(batch_labels[0], batch_labels[-1])
        folder.write(
            report.layout.arrange_spans(report.spans(tables, batch_periods)),
            batch_periods,
            only=batch_labels,
        )
    return folder


def catch_up_billing_export(
    spark: SparkSession, source: Source, output: str, days: Days = BILLING_DAYS
) -> DataFrame:
    """Resume an interrupted billing export and return each daily file's totals and the run that wrote it."""
    folder = catch_up(billing.REPORT, Tables(spark, source), days, output)
    runs = [
        {"export_date": label, "written_by_run": run}
        for label, run in folder.finished().items()
    ]
    totals_df = folder.summary(
        F.sum(SALES).alias("sales_total"), F.sum(COST).alias("cost_total")
    )
    runs_df = create_literal_table(
        spark, runs, "export_date DATE, written_by_run INT"
    ).where(days.contain("export_date"))
    return runs_df.join(totals_df, "export_date")


def diff_billing_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the entity-day rows added, removed or changed between two versions of the billing report."""

    def nest_amounts(report_df: DataFrame, alias: str) -> DataFrame:
        return report_df.select(*BILLING_KEY, F.struct(SALES, COST).alias(alias))

    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(~all_not_null("old"), "added")
        .when(~all_not_null("new"), "removed")
        .otherwise("changed")
    )
    return (
        nest_amounts(old_df, "old")
        .join(nest_amounts(new_df, "new"), BILLING_KEY, "full")
        .where(~before.eqNullSafe(after))
        .select(
            *BILLING_KEY,
            change_type.alias("change_type"),
            before[SALES].alias("old_sales"),
            after[SALES].alias("new_sales"),
            before[COST].alias("old_cost"),
            after[COST].alias("new_cost"),
        )
    )


def refresh_billing_export(
    spark: SparkSession,
    source: Source,
    output: str,
    loaded_since: date,
    days: Days = BILLING_DAYS,
) -> DataFrame:
    """Rewrite billing export days that have facts loaded on or after ``loaded_since`` and return the corrections."""
    tables = Tables(spark, source)
    folder = billing.REPORT.folder(spark, output)
    tables.require(billing.REPORT.source_tables)
    facts_df = billing.get_campaign_facts(tables, days)
    late_dates_df = (
        facts_df.where(F.col("loaded_at") >= timestamp_literal(loaded_since))
        .select("report_date")
        .distinct()
    )
    # Collects at most one value per day in the range. Literal dates allow pruning of both the facts and stored files.
    stale_dates = {row.report_date for row in late_dates_df.collect()}
    filtered_tables = tables.using(
        campaign_facts=facts_df.where(F.col("report_date").isin(stale_dates))
    )
    refreshed_df = materialize(billing.REPORT.records(filtered_tables, days))
    corrections_df = materialize(
        diff_billing_reports(folder.read(only=stale_dates), refreshed_df)
    )
    folder.write(refreshed_df, days, only=stale_dates)
    return corrections_df


def billing_late_data_refresh(
    spark: SparkSession,
    source: Source,
    cutoff: date = BILLING_DAYS.last.replace(day=1),
    days: Days = BILLING_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Export the billing report as of ``cutoff``, refresh it with late-arriving facts and return the changes."""
    tables = Tables(spark, source)
    output = output or generate_output_path(spark, "exports")
    snapshot_df = tables.campaign_facts.where(
        F.col("loaded_at") < timestamp_literal(cutoff)
    )
    billing.REPORT.export(tables.using(campaign_facts=snapshot_df), days, output)
    return refresh_billing_export(spark, source, output, cutoff, days)
