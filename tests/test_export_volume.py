"""Test that exports keep shuffle and intermediate data volume low."""

import csv
import re

import pytest

from meterhouse import Days, Tables
from meterhouse.defaults import BILLING_DAYS, BILLING_MONTHS, REPORT_DAYS
from meterhouse.operators import ad_spend, metering, passes, relational
from meterhouse.plans import billing, usage
from tests.support import (
    make_advertiser_tables,
    day,
    fact,
    organization,
    collect_sorted_rows,
    segment,
    make_version,
)


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture
def slices_of(monkeypatch):
    """Return a function that forces multi-pass broadcast joins on small inputs, with the given slice size."""

    def set_slice_size(size):
        monkeypatch.setattr(
            "meterhouse.operators.passes.tasks_for", lambda spark, count: 1
        )
        monkeypatch.setattr("meterhouse.operators.passes.BROADCAST_ROWS", size)

    return set_slice_size


def test_large_fact_table_is_not_shuffled_by_campaign(
    spark, source, plan_of, monkeypatch
):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2)
    one_day = Days(day("2024-01-01"), day("2024-01-01"))
    facts = [
        fact(campaign_id, one_day.first, 1, campaign_id) for campaign_id in (1, 2, 2, 3)
    ]
    totals_df = billing.aggregate_entity_days(
        Tables(
            spark, source(**make_advertiser_tables(3, one_day), campaign_facts=facts)
        ),
        one_day,
    )
    assert "hashpartitioning(campaign_id" not in plan_of(totals_df)
    assert collect_sorted_rows(totals_df, "billing_entity_id", "sales", "cost") == [
        (1, 1, 1),
        (2, 2, 4),
        (3, 1, 3),
    ]


@pytest.mark.parametrize("few_payers", [1, 4])
def test_multi_pass_totals_match_shuffle_totals(
    spark, awkward, slices_of, monkeypatch, few_payers
):
    tables = Tables(spark, awkward)
    shuffled_df = billing.aggregate_entity_days(tables, BILLING_DAYS)
    assert (
        ad_spend.payers_per_profile(billing.get_billing_entity_profiles(tables))
        .where("entity_count > 1")
        .count()
    )
    monkeypatch.setattr(ad_spend, "FEW_PAYERS", few_payers)
    slices_of(tables.count("campaigns") // 3)
    multi_pass_df = billing.aggregate_entity_days(tables, BILLING_DAYS)
    assert not set(multi_pass_df.inputFiles()) & set(tables.campaign_facts.inputFiles())
    assert multi_pass_df.dtypes == shuffled_df.dtypes
    assert collect_sorted_rows(multi_pass_df) == collect_sorted_rows(shuffled_df) != []


@pytest.mark.parametrize(
    ("periods", "scope"),
    [(REPORT_DAYS, metering.GLOBAL_SCOPE), (BILLING_MONTHS, metering.TENANT_SCOPE)],
)
def test_multi_pass_exclusions_match_shuffle_results(
    spark, awkward, slices_of, periods, scope
):
    tables = Tables(spark, awkward)
    shuffle_result = collect_sorted_rows(usage.meter_versions(tables, periods, scope))
    slices_of(tables.count("segments") // 3)
    assert (
        collect_sorted_rows(usage.meter_versions(tables, periods, scope))
        == shuffle_result
        != []
    )


def test_spans_are_shuffled_and_sorted_before_explode(spark, source, tmp_path, plan_of):
    days = Days(day("2024-01-30"), day("2024-12-31"))
    names = [f"Tenant {i * 7 % 20:02d}" for i in range(20)]
    tables = Tables(
        spark,
        source(
            organizations=[organization(id, name=name) for id, name in enumerate(names)]
        ),
    )
    original_conf = spark.conf.getAll
    export_folder = usage.DAILY_REPORT.export(tables, days, str(tmp_path / "exports"))
    for label in days.labels():
        with open(export_folder.path_of(label), newline="") as file:
            records = [
                (record["name"], record["date"]) for record in csv.DictReader(file)
            ]
        assert records == [(name, f"{label} 00:00:00") for name in sorted(names)]
    assert spark.conf.getAll == original_conf
    spans_df = export_folder.layout.arrange_spans(
        usage.DAILY_REPORT.spans(tables, days)
    )
    plan_nodes = re.findall(
        r"\b(Generate|Sort|Exchange) ", plan_of(export_folder.lines(spans_df, days))
    )
    assert plan_nodes[:3] == ["Generate", "Sort", "Exchange"]


def test_version_ids_are_shuffled_only_for_baseline_exclusion(
    spark, source, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    one_day = Days(day("2024-01-01"), day("2024-01-01"))
    versions = [
        make_version(1, 1, 1, "2023-01-01"),
        make_version(2, 1, 2, "2023-02-01"),
        make_version(None, 1, 3, "2023-03-01"),
    ]
    tables = Tables(
        spark,
        source(
            segments=[segment(1, 1) | {"legacy_segment_id": 9}],
            segment_versions=versions,
        ),
    )
    spans_df = usage.compute_usage_spans(tables, one_day)
    spans_df.explain("formatted")
    shuffle_key_pattern = (
        r"Exchange\nInput .*version_id.*\nArguments: hashpartitioning\((\w+)"
    )
    assert set(re.findall(shuffle_key_pattern, capsys.readouterr().out)) == {
        "version_id"
    }
    assert collect_sorted_rows(spans_df, "organization_id", "usage") == [(1, 1)]


def test_billing_spans_are_sorted_by_entity_within_partitions(spark, source):
    days = Days(day("2024-01-01"), day("2024-01-05"))
    facts = [
        fact(campaign_id, label, 1, 1)
        for label in days.labels()
        for campaign_id in (3, 1, 2)
    ]
    spans_df = billing.billing_spans(
        Tables(spark, source(**make_advertiser_tables(3, days), campaign_facts=facts)),
        days,
    )
    rows = [
        tuple(row)
        for row in spans_df.selectExpr(
            "spark_partition_id()", "billing_entity_id"
        ).collect()
    ]
    assert len(rows) == len(facts) and rows == sorted(rows)


def test_passes_are_fully_materialized_with_zstd_compression(spark, slices_of):
    slices_of(2)
    materialized_df = relational.union_by_name(
        passes.materialize_in_passes(
            spark.range(4), lambda ids_df: spark.range(9).join(ids_df, "id")
        )
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,), (3,)]
    assert {path.split(".")[-2] for path in materialized_df.inputFiles()} == {"zstd"}
