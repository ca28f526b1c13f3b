"""Test audits and cost allocation against hand-calculated results, and check that totals reconcile."""

from datetime import timedelta

import pytest

from meterhouse import Days
from meterhouse.billing.audits import billing_audit_sample, billing_reconciliation
from meterhouse.billing.invoicing import shared_campaign_cost_split
from meterhouse.billing.unbilled import late_cost_accrual, unbilled_campaign_spend
from meterhouse.quality.versions import version_history_validation
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_advertiser_tables,
    arrow_schema,
    at,
    day,
    fact,
    make_integration,
    link,
    to_decimal,
    organization,
    collect_sorted_rows,
)

JANUARY = Days(day("2024-01-01"), day("2024-01-31"))


def test_billed_cost_reconciles_exactly_for_each_day(spark, awkward):
    rows = billing_reconciliation(spark, awkward).collect()
    assert all(
        any(row[name] for row in rows)
        for name in ("unowned_cost", "shared_extra_cost", "hidden_cost")
    )
    for row in rows:
        assert (
            row.billed_cost
            == row.converted_cost
            - row.unowned_cost
            + row.shared_extra_cost
            - row.hidden_cost
        )


def test_cost_split_allocates_signed_remainder_cents_to_lowest_ids(spark, source):
    shared_campaign_tables = {
        "integration_profiles": [link(id, 1) for id in (1, 2, 3)],
        "campaigns": [{"id": id, "profile_id": 1} for id in (1, 2)],
        "campaign_facts": [
            fact(1, "2024-01-05", None, "10.01"),
            fact(2, "2024-01-05", None, "-0.04"),
        ],
    }
    split_df = shared_campaign_cost_split(
        spark, source(**make_advertiser_tables(3, JANUARY) | shared_campaign_tables)
    )
    assert collect_sorted_rows(
        split_df, "billing_entity_id", "full_cost", "split_cost"
    ) == [
        (1, to_decimal("9.97"), to_decimal("3.32")),
        (2, to_decimal("9.97"), to_decimal("3.33")),
        (3, to_decimal("9.97"), to_decimal("3.32")),
    ]


def test_audit_sample_selects_rows_where_cumulative_cost_reaches_sampling_point(
    spark, source
):
    facts = [
        fact(id, "2024-01-05", None, cost)
        for id, cost in enumerate(["9999.99", "0.01", "0.01", "25000"])
    ]
    sample_df = billing_audit_sample(
        spark, source(**make_advertiser_tables(0, JANUARY), campaign_facts=facts)
    )
    assert collect_sorted_rows(sample_df, "campaign_id", "points") == [(1, 1), (3, 2)]


def test_unbilled_spend_reports_reason_for_each_unmatched_campaign(spark, source):
    broken_link_tables = {
        "organizations": [organization(1), organization(2, agency_id=99)],
        "account_integrations": [
            make_integration(1, 1),
            make_integration(2, 2),
            make_integration(3, 99),
        ],
        "integration_profiles": [
            link(1, 1),
            link(2, 1),
            link(2, 2),
            link(3, 3),
            link(1, 4, status="revoked"),
        ],
        "campaign_facts": [fact(id, "2024-01-05", 1, 1) for id in range(1, 7)],
    }
    unbilled_df = unbilled_campaign_spend(
        spark, source(**make_advertiser_tables(5, JANUARY) | broken_link_tables)
    )
    assert collect_sorted_rows(unbilled_df, "campaign_id", "reason") == [
        (2, "unknown_agency"),
        (3, "unknown_organization"),
        (4, "no_active_link"),
        (5, "no_link"),
        (6, "unknown_campaign"),
    ]


def test_accrual_estimates_consistently_late_arriving_cost(spark, source):
    facts = [
        fact(1, label, None, cost, loaded_at=at(str(label)) + timedelta(days=lag))
        for label in JANUARY.labels()
        for cost, lag in [(80, 1), (20, 3)]
    ]
    accrual_df = late_cost_accrual(
        spark,
        source(**make_advertiser_tables(1, JANUARY), campaign_facts=facts),
        JANUARY,
        5,
    )
    assert dict(
        collect_sorted_rows(accrual_df, "age_days", "cost_to_come")
    ) == pytest.approx({1: 20, 2: 20, 3: 0, 4: 0})


def test_every_version_row_is_either_clean_or_quarantined(spark, awkward, tmp_path):
    columns = arrow_schema("segment_versions").names
    quarantined_rows = set(
        collect_sorted_rows(
            version_history_validation(spark, awkward, str(tmp_path)), *columns
        )
    )
    clean_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/clean"))
    distinct_rows = {
        tuple(row[name] for name in columns)
        for row in generate_edge_case_tables()["segment_versions"]
    }
    assert (
        len(clean_rows) + len(quarantined_rows) == len(distinct_rows)
        and {*clean_rows, *quarantined_rows} == distinct_rows
    )
