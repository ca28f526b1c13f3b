"""Preview report records, sorted by period and then in output file order, without writing any files."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.defaults import BILLING_DAYS, REPORT_DAYS, REPORT_MONTHS
from meterhouse.periods import Days, Months, Periods
from meterhouse.plans import billing, organization, usage
from meterhouse.plans.report import Report
from meterhouse.sources.tables import Source, Tables


def _get_sorted_records(report: Report, tables: Tables, periods: Periods) -> DataFrame:
    return report.records(tables, periods).orderBy(
        report.layout.period_column, *report.layout.sort_keys()
    )


def preview_usage(
    spark: SparkSession, source: Source, months: Months = REPORT_MONTHS
) -> DataFrame:
    """Return the monthly usage report, sorted with organizations that have segment access first, then by name."""
    return _get_sorted_records(usage.MONTHLY_REPORT, Tables(spark, source), months)


def preview_billing(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Return the billing report, sorted by billing entity within each day."""
    return _get_sorted_records(billing.REPORT, Tables(spark, source), days)


def preview_organizations(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Return the organization report, sorted so that each billing entity's organizations are adjacent."""
    return _get_sorted_records(organization.REPORT, Tables(spark, source), days)
