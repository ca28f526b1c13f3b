"""Test that jobs bound the number of rows per task and shuffle rows before widening them."""

import re

import pyarrow.parquet as pq
import pytest

from meterhouse import Days, Months, Tables
from meterhouse.billing.campaigns import campaign_calendar_coverage
from meterhouse.loads.current_facts import CurrentFacts
from meterhouse.models.keywords import keyword_recommendations
from meterhouse.operators import relational
from meterhouse.plans import usage
from meterhouse.streaming.facts import stream_fact_rate_matching
from meterhouse.streaming.metering import stream_usage_metering
from meterhouse.streaming.spend import stream_spend_alerts
from meterhouse.usage import products
from meterhouse.usage.changes import usage_change_attribution
from tests.support import (
    make_advertiser_tables,
    at,
    day,
    fact,
    organization,
    collect_sorted_rows,
    segment,
    make_version,
)

ROWS_PER_TASK = 10
IDS = range(1, 61)
DAYS = Days(day("2024-01-31"), day("2024-02-03"))


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def spending(source):
    """A source in which every campaign spends two dollars in January and three in February."""
    facts = [
        fact(n, date, 1, cost)
        for n in IDS
        for date, cost in (("2024-01-31", 2), ("2024-02-02", 3))
    ]
    return source(**make_advertiser_tables(len(IDS), DAYS), campaign_facts=facts)


def get_plan_after_last_shuffle(plan):
    return plan.partition("Exchange hashpartitioning")[0]


def get_max_rows_per_file(table_dir):
    return max(
        pq.read_metadata(path).num_rows for path in table_dir.rglob("part-*.parquet")
    )


@pytest.fixture
def tracking(source):
    """A source in which one organization adds all products on January 2 and later adds one to a second segment."""
    versions = [make_version(n, 1, n, "2024-01-02") for n in IDS] + [
        make_version(0, 2, 1, "2024-02-05")
    ]
    return source(
        organizations=[organization(1)],
        segments=[segment(1, 1), segment(2, 1)],
        segment_versions=versions,
    )


def test_products_are_shuffled_before_monthly_aggregation(spark, tracking, plan_of):
    billable_df = products.billable_products_monthly(
        spark, tracking, Months(DAYS.first, DAYS.last)
    )
    assert collect_sorted_rows(
        billable_df.where("product_id = 1"), "segment_count", "first_created_at"
    ) == [
        (1, at("2024-01-02")),
        (2, at("2024-01-02")),
    ]
    assert get_plan_after_last_shuffle(plan_of(billable_df)).count("HashAggregate") == 4
    assert billable_df.rdd.getNumPartitions() >= len(IDS) // ROWS_PER_TASK


def test_spend_alert_tasks_scale_with_campaign_count(spark, spending, tmp_path):
    alerts_df = stream_spend_alerts(spark, spending, str(tmp_path / "store"), days=DAYS)
    assert collect_sorted_rows(alerts_df) == [
        (n, day("2024-02-01"), day("2024-02-02"), 3, 2) for n in IDS
    ]
    assert get_max_rows_per_file(tmp_path / "store/alerts") <= ROWS_PER_TASK


def test_missing_dates_are_filled_after_last_shuffle(spark, spending, plan_of):
    coverage_df = campaign_calendar_coverage(
        spark, spending, Days(day("2024-01-30"), DAYS.last)
    )
    assert [row[2:] for row in collect_sorted_rows(coverage_df) if row[0] == 1] == [
        (1, 0, 0, None, None),
        (1, 1, 1, 2, 0),
        (1, 0, 0, None, 1),
        (1, 1, 1, 3, 0),
        (1, 0, 0, None, 1),
    ]
    assert "Generate explode" in get_plan_after_last_shuffle(plan_of(coverage_df))


def test_unchanged_usage_yields_single_span_across_blocks(spark, tracking):
    spans_df = usage.compute_usage_spans(
        Tables(spark, tracking), Days(day("2024-01-01"), day("2024-12-31"))
    )
    assert collect_sorted_rows(spans_df) == [
        (day("2024-01-02"), day("2024-12-31"), 1, len(IDS))
    ]


def test_keyword_ranking_does_not_broadcast_subscriptions(spark, source, plan_of):
    enabled_fields = {"subscription_state": "enabled", "updated_date": at("2024-01-01")}
    subscriptions = [
        {"organization_id": n, "keyword_id": k} | enabled_fields
        for n in IDS
        for k in range(4)
        if k != n % 4
    ]
    recommendations_df = keyword_recommendations(
        spark, source(keyword_subscriptions=subscriptions), count=1
    )
    assert collect_sorted_rows(recommendations_df, "organization_id", "keyword_id") == [
        (org_id, org_id % 4) for org_id in IDS
    ]
    assert "BroadcastHashJoin" not in plan_of(recommendations_df)


def test_usage_changes_shuffle_once_by_organization_and_product(
    spark, tracking, plan_of
):
    changes_df = usage_change_attribution(
        spark, tracking, Days(day("2024-01-01"), day("2024-03-31"))
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\((?:block\S+ )?organization_id\S+ product_id",
        plan_of(changes_df),
    )
    assert len(shuffles) == 1
    assert collect_sorted_rows(changes_df) == [
        (at("2024-01-02"), 1, "added", "own", len(IDS))
    ]


def test_delivery_merges_with_stored_facts_in_one_shuffle(
    spark, source, tmp_path, plan_of, monkeypatch
):
    current_facts = CurrentFacts(spark, str(tmp_path / "store"))
    plans = []
    original_upsert = current_facts.table.upsert

    def capture_plan_and_upsert(batch_id, df, **options):
        plans.append(plan_of(df))
        original_upsert(batch_id, df, **options)

    monkeypatch.setattr(current_facts.table, "upsert", capture_plan_and_upsert)
    for delivery_id in (2, 4, 1, 3):
        facts = [
            fact(
                1,
                DAYS.first,
                None,
                delivery_id,
                loaded_at=at(f"2024-03-0{delivery_id}"),
            )
        ]
        current_facts.apply(
            delivery_id, Tables(spark, source(campaign_facts=facts)).campaign_facts
        )
    assert collect_sorted_rows(current_facts.read(), "cost", "first_loaded_at") == [
        (4, at("2024-03-01"))
    ]
    assert current_facts.table.changed(3).isEmpty()
    assert plans[-1].count("Exchange") == 1


def test_large_version_bucket_is_written_by_multiple_tasks(spark, tracking, tmp_path):
    february = Months(DAYS.last, DAYS.last)
    counts_df = stream_usage_metering(
        spark, tracking, str(tmp_path / "store"), months=february, buckets=1
    )
    assert collect_sorted_rows(counts_df) == [(day("2024-02-01"), 1, len(IDS))]
    assert get_max_rows_per_file(tmp_path / "store/versions") <= 2 * ROWS_PER_TASK


def test_large_fact_file_is_buffered_by_multiple_tasks(spark, spending, tmp_path):
    totals_df = stream_fact_rate_matching(spark, spending, str(tmp_path / "store"))
    assert collect_sorted_rows(totals_df, "matched_pairs", "cost") == [
        (len(IDS), 2 * len(IDS)),
        (len(IDS), 3 * len(IDS)),
    ]
    assert get_max_rows_per_file(tmp_path / "store/held") <= 2 * ROWS_PER_TASK
