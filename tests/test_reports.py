"""Test the four reports' less obvious business rules against hand-computed results, and check their query plans."""

import re

import pytest

from meterhouse import Days, Months, Tables
from meterhouse.plans import billing, usage
from meterhouse.stages.previews import (
    preview_billing,
    preview_organizations,
    preview_usage,
)
from tests import support
from tests.support import (
    at,
    day,
    fact,
    make_integration,
    link,
    rate,
    collect_sorted_rows,
    segment,
    make_version,
)

NEW_YEAR = Days(day("2024-01-01"), day("2024-01-03"))
MIDNIGHT = at("2024-01-02")
tenant = support.organization


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_billing_charges_shared_campaign_in_full_once_per_entity(spark, source):
    source_dir = source(
        organizations=[
            tenant(1),
            tenant(2, agency_id=1),
            tenant(3, agency_id=1),
            tenant(4, locked=1),
            tenant(5, agency_id=9),
        ],
        account_integrations=[make_integration(id, id) for id in range(2, 6)],
        integration_profiles=[link(id, 10) for id in (2, 2, 3, 4, 5)],
        campaigns=[{"id": 100, "profile_id": 10}],
        currency_conversions=[
            rate("2024-01-01"),
            *(rate(f"2024-01-0{n}", "EUR", "1.10") for n in range(1, 5)),
        ],
        campaign_facts=[
            fact(100, "2024-01-01", 100, 10, "EUR"),
            fact(100, "2024-01-01", 50, 5),
            fact(100, "2024-01-02", 70, 7),
            fact(100, "2024-01-02", None, 20, "EUR"),
            fact(100, "2024-01-03", 0, 0, "EUR"),
            fact(100, "2024-01-04", 10, 1, "EUR"),
        ],
    )
    assert collect_sorted_rows(
        billing.REPORT.records(Tables(spark, source_dir), NEW_YEAR)
    ) == [
        (1, "Tenant 1", 0, day("2024-01-01"), 160, 16),
        (1, "Tenant 1", 0, day("2024-01-02"), None, 22),
        (4, "Tenant 4", 1, day("2024-01-01"), 160, 16),
        (4, "Tenant 4", 1, day("2024-01-02"), None, 22),
    ]


def test_usage_report_rules(spark, source):
    source_dir = source(
        organizations=[
            tenant(1),
            tenant(7, created_date=at("2025-01-01")),
            tenant(8, locked=1),
            tenant(9, enabled=None),
        ],
        permission_grants=[
            {
                "holder_id": 7,
                "holder_type": "group",
                "codename": "feature_manage_org_segments",
            }
        ],
        segments=[segment(1, 1, is_demo=1), segment(2, 1, enabled=0)],
        segment_versions=[
            make_version(1, 2, 1, "2023-01-01"),
            make_version(2, 2, 2, "2024-02-29"),
            make_version(3, 1, 3, "2023-01-01"),
        ],
    )
    tables = Tables(spark, source_dir)
    columns = ("date", "org_id", "has_access_to_segment", "segment_count", "asin_count")
    assert collect_sorted_rows(
        usage.DAILY_REPORT.records(tables, Days(day("2024-01-31"), day("2024-02-01"))),
        *columns,
    ) == [
        (at("2024-01-31"), 1, False, 1, 1),
        (at("2024-01-31"), 7, True, None, None),
        (at("2024-02-01"), 1, False, 1, 2),
        (at("2024-02-01"), 7, True, None, None),
    ]
    assert collect_sorted_rows(
        usage.MONTHLY_REPORT.records(
            tables, Months(day("2024-02-10"), day("2024-02-10"))
        ),
        *columns,
    ) == [
        (at("2024-02-01"), 1, False, 1, 2),
        (at("2024-02-01"), 7, True, None, None),
    ]


def test_billing_pushes_down_date_filter_and_prunes_fact_columns(spark, sample, capsys):
    plan = get_query_plan(
        billing.REPORT.records(Tables(spark, sample("sf0.001")), NEW_YEAR), capsys
    )
    assert (
        "GreaterThanOrEqual(report_date,2024-01-01), LessThanOrEqual(report_date,2024-01-03)"
        in plan
    )
    assert "loaded_at" not in plan and "ad_group_id" not in plan


def test_metering_plan_does_not_grow_with_date_range(spark, sample, capsys):
    tables = Tables(spark, sample("sf0.001"))
    ten_years = Days(day("2015-01-01"), day("2024-12-31"))
    short_range_plan, long_range_plan = (
        get_query_plan(usage.compute_usage_spans(tables, days), capsys)
        for days in (NEW_YEAR, ten_years)
    )
    assert re.findall(r"^\(\d+\) \w+", short_range_plan, re.MULTILINE) == re.findall(
        r"^\(\d+\) \w+", long_range_plan, re.MULTILINE
    )
