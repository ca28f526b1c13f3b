"""Query plans for the product usage reports and usage metering."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.defaults import REPORT_DAYS, REPORT_MONTHS
from meterhouse.functions.dates import month_end
from meterhouse.operators import metering, tenants
from meterhouse.operators.metering import Exclusions
from meterhouse.operators.passes import should_broadcast_in_passes
from meterhouse.operators.period_sets import explode_spans, get_exploded_row_count
from meterhouse.operators.relational import join_metrics, union_by_name
from meterhouse.periods import Days, Months, Periods
from meterhouse.plans.report import Report
from meterhouse.session import run_concurrently
from meterhouse.sinks.report_files import ReportLayout
from meterhouse.sources.tables import Tables
from meterhouse.storage import materialize, materialize_partitioned, release


def versions(tables: Tables) -> DataFrame:
    """Return the versions of non-demo segments, along with their organization."""
    return metering.get_non_demo_versions(tables.segment_versions, tables.segments)


def build_timelines(tables: Tables, periods: Periods) -> DataFrame:
    return metering.build_version_timelines(versions(tables), periods)


def estimate_max_timeline_rows(tables: Tables, periods: Periods) -> int:
    """Return an upper bound on the number of timeline rows."""
    return get_exploded_row_count(tables.count("segment_versions"), periods)


def meter_versions(
    tables: Tables,
    periods: Periods,
    scope: tuple[str, ...] = metering.GLOBAL_SCOPE,
    exclusions: Exclusions | None = None,
) -> DataFrame:
    """Apply the full metering logic to all tenants' versions, reusing the periods' ``exclusions`` if provided."""
    exclusions = exclusions or _find_exclusions_by_range(tables, [periods], scope)[0]
    return metering.apply_exclusions(
        tables.segment_versions, tables.segments, periods, exclusions
    )


def _find_exclusions_by_range(
    tables: Tables, ranges: Sequence[Periods], scope: tuple[str, ...]
) -> list[Exclusions]:
    """Find the exclusions for each period range. Multiple ranges share a single search for candidate versions."""
    search_range = ranges[0] if len(ranges) == 1 else _get_covering_months(ranges)
    candidate_dfs = []
    if should_broadcast_in_passes(tables.segment_versions, tables.segments):
        candidate_dfs = metering.materialize_exclusion_candidates(
            tables.segment_versions, tables.segments, search_range
        )
    elif len(ranges) > 1:
        candidate_dfs = [
            materialize_partitioned(
                versions(tables).where(metering.is_exclusion_candidate(search_range)),
                "migrated",
                "zstd",
            )
        ]

    def find_range_exclusions(periods: Periods) -> Exclusions:
        timelines = (
            metering.build_version_timelines(union_by_name(candidate_dfs), periods)
            if candidate_dfs
            else build_timelines(tables, periods)
        )
        return metering.find_exclusions(timelines, periods, scope)

    exclusions_by_range = run_concurrently(tables.spark, find_range_exclusions, ranges)
    release(*candidate_dfs)
    return exclusions_by_range


def _get_covering_months(ranges: Collection[Periods]) -> Months:
    return Months(
        min(periods.first for periods in ranges),
        max(periods.last for periods in ranges),
    )


def get_billable_products(tables: Tables, periods: Periods) -> DataFrame:
    """Return the ``billable`` periods per organization and non-null ``product_id``, including unknown organizations."""
    products = metering.aggregate_billable_products(
        meter_versions(tables, periods), periods
    ).drop("seams")
    return products.where(F.col("product_id").isNotNull())


def compute_usage_spans(
    tables: Tables, periods: Periods, exclusions: Exclusions | None = None
) -> DataFrame:
    """Compute ``usage`` spans from ``period`` to ``through`` per organization, including unknown organizations."""
    return metering.aggregate_usage_spans(
        meter_versions(tables, periods, exclusions=exclusions), periods
    )


def compute_product_usage(tables: Tables, periods: Periods) -> DataFrame:
    """Compute ``usage`` for each known organization and ``period``."""
    return explode_spans(
        tenants.filter_known_organizations(
            compute_usage_spans(tables, periods), tables.organizations
        ),
        periods,
    )


def get_open_accounts(tables: Tables) -> DataFrame:
    """Return the usage report's eligible organizations with their segment access flag, regardless of creation date."""
    eligible_orgs = tenants.build_roster(
        tenants.filter_eligible_organizations(tables.organizations)
    )
    return tenants.add_segment_access_flag(
        eligible_orgs.select(
            "organization_id", "name", "salesforce_id", "agency_id", "asin_cap"
        ),
        tenants.get_segment_access_ids(tables.permission_grants),
    )


def _build_metered_accounts(
    tables: Tables, months: Months, usage_spans: DataFrame
) -> DataFrame:
    """Return open accounts with their segment count and a ``by_month`` map of product counts from ``usage_spans``."""
    usage_by_month = F.map_from_entries(
        F.collect_list(F.struct("period", "usage"))
    ).alias("by_month")
    monthly_usage = explode_spans(usage_spans, months).where(
        months.days().contain("period")
    )
    usage_history = monthly_usage.groupBy("organization_id").agg(usage_by_month)
    return join_metrics(
        get_open_accounts(tables),
        metering.count_enabled_segments(tables.segments),
        usage_history,
    )


def monthly_usage_spans(
    tables: Tables, months: Months, accounts: DataFrame | None = None
) -> DataFrame:
    """Build one report row per open account and month. Pass ``accounts`` to reuse metering results for these months."""
    if accounts is None:
        accounts = _build_metered_accounts(
            tables, months, compute_usage_spans(tables, months)
        )
    month = months.each(months.start(F.lit(0)), months.start(F.lit(months.count - 1)))
    return (
        accounts.withColumn("period", month)
        .withColumns(
            {
                "asin_count": F.try_element_at("by_month", "period"),
                "through": F.col("period"),
            }
        )
        .withColumnRenamed("organization_id", "org_id")
        .drop("by_month")
    )


def daily_usage_spans(
    tables: Tables, days: Days, accounts: DataFrame | None = None
) -> DataFrame:
    """Convert monthly report rows to spans within ``days``. Each day reports its full month's usage, metered once."""
    return monthly_usage_spans(
        tables, Months(days.first, days.last), accounts
    ).withColumns(
        {
            "period": F.greatest("period", F.lit(days.first)),
            "through": F.least(month_end("period"), F.lit(days.last)),
        }
    )


def with_shared_metering(
    tables: Tables, reports: Sequence[Report], first_day: date | None, last_day: date
) -> list[Report]:
    """Materialize the metering results that reports share for these dates, and return the reports bound to them.

    The usage reports share one accounts DataFrame, metered over all their months. Reports that meter other periods
    share only the exclusion search with them.
    """
    report_periods = [
        (report, periods)
        for report in reports
        if (periods := report.periods(first_day, last_day)).count
    ]
    usage_ranges = {
        report.spans: periods
        for report, periods in report_periods
        if report in (DAILY_REPORT, MONTHLY_REPORT)
    }
    other_ranges = {
        report.spans: periods
        for report, periods in report_periods
        if report.takes_exclusions
    }
    if not usage_ranges or len(usage_ranges | other_ranges) < 2:
        return list(reports)
    months = _get_covering_months(usage_ranges.values())
    usage_exclusions, *other_exclusions = _find_exclusions_by_range(
        tables, [months, *other_ranges.values()], metering.GLOBAL_SCOPE
    )
    usage_spans = materialize(compute_usage_spans(tables, months, usage_exclusions))
    accounts = materialize(_build_metered_accounts(tables, months, usage_spans))
    release(usage_spans)
    span_builders = {
        builder: partial(builder, accounts=accounts) for builder in usage_ranges
    }
    span_builders |= {
        builder: partial(builder, exclusions=exclusions)
        for builder, exclusions in zip(other_ranges, other_exclusions)
    }
    return [
        replace(report, spans=span_builders.get(report.spans, report.spans))
        for report in reports
    ]


DAILY_REPORT = Report(
    layout=ReportLayout(
        name="asin_usage_daily",
        schema="""
            org_id BIGINT, name STRING, salesforce_id STRING, agency_id BIGINT, asin_cap INT,
            has_access_to_segment BOOLEAN, segment_count BIGINT, asin_count BIGINT, date TIMESTAMP_NTZ
        """,
        period_column="date",
        order=("has_access_to_segment", "name", "org_id"),
        descending=("has_access_to_segment",),
    ),
    spans=daily_usage_spans,
    source_tables=(
        "organizations",
        "permission_grants",
        "segments",
        "segment_versions",
    ),
    usual_periods=REPORT_DAYS,
    record_id="org_id",
    control_column="asin_count",
)
MONTHLY_REPORT = replace(
    DAILY_REPORT,
    layout=replace(DAILY_REPORT.layout, name="asin_usage_monthly"),
    spans=monthly_usage_spans,
    usual_periods=REPORT_MONTHS,
    ends=REPORT_MONTHS.last,
)
