"""Test ingestion from databases, delivered files and application relations, and fact upserts."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterhouse import Tables
from meterhouse.definitions import build_sql
from meterhouse.loads.current_facts import CurrentFacts, campaign_fact_upsert
from meterhouse.loads.fact_files import FactIngestionStore, ingest_fact_files
from meterhouse.sources.relations import build_source_from_relations
from meterhouse.sources.tables import MissingSourceError
from meterhouse.streaming.metering import stream_usage_metering
from meterhouse.usage.products import product_usage_in_month
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    make_advertiser_tables,
    assert_matches_sql,
    at,
    day,
    fact,
    to_decimal,
    collect_sorted_rows,
)

FACT_HEADER = "campaign_id,report_date,ad_group_id,currency_code_id,combined_attributed_sales_14_day,cost,loaded_at"
SPLIT_COLUMNS = {
    "organizations": "id",
    "segment_versions": "version_id",
    "campaign_facts": "report_date",
}


@pytest.mark.parametrize("job", [product_usage_in_month, stream_usage_metering])
def test_job_fails_on_missing_source_column(spark, source, job):
    source_dir = source()
    [part_file] = Path(source_dir, "segment_versions.parquet").iterdir()
    pq.write_table(pq.read_table(part_file).drop_columns("inactive_at"), part_file)
    with pytest.raises(MissingSourceError, match="column segment_versions.inactive_at"):
        job(spark, source_dir)


def test_ingestion_reports_first_validation_error_per_row_and_loads_files_once(
    spark, source, tmp_path
):
    source_dir = source(campaigns=[{"id": 1}])
    landing_dir = tmp_path / "delivery"
    store_dir = str(tmp_path / "store")
    # Synthetic records, some of them deliberately invalid.
    records = [
        "1,2024-01-01,,USD,,-1.50",
        "1,2024-01-01,,USD,,-1.50",
        ",2024-01-01,1,usd,,1",
        "2,2024-01-01,1,usd,,2",
        "1,2024-01-01,1,USD ,,",
        '1,2024-01-01,1,"USD\n",,3',
        "1,2024-01-01,1,USD,,",
        "1,2024-01-01,1,USD,lots,4",
    ]
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text(
        "\n".join([FACT_HEADER, *(f"{r},2024-01-02T03:00:00" for r in records)])
    )
    expected = [
        (day("2024-01-02"), outcome, row_count, to_decimal(cost))
        for outcome, row_count, cost in [
            ("accepted", 2, -3),
            ("bad_currency", 2, 3),
            ("malformed", 1, 4),
            ("missing_key", 1, 1),
            ("no_amounts", 1, None),
            ("unknown_campaign", 1, 2),
        ]
    ]
    assert (
        collect_sorted_rows(
            ingest_fact_files(spark, source_dir, str(landing_dir), store_dir)
        )
        == expected
    )

    (landing_dir / "second.csv").write_text(
        f"{FACT_HEADER}\n1,2024-01-02,1,EUR,1,0,2024-01-03 03:00:00.000001\n"
    )
    expected.append((day("2024-01-03"), "accepted", 1, 0))
    assert (
        collect_sorted_rows(
            ingest_fact_files(spark, source_dir, str(landing_dir), store_dir)
        )
        == expected
    )
    assert collect_sorted_rows(
        FactIngestionStore(spark, store_dir).accepted.read(), "loaded_at"
    )[-1] == (at("2024-01-03 03:00:00.000001"),)


def test_upsert_result_is_independent_of_batch_order(spark, source, awkward, tmp_path):
    facts = generate_edge_case_tables()["campaign_facts"]
    current_facts = CurrentFacts(spark, str(tmp_path / "store"))
    for batch_id in (2, 0, 2, 1):
        current_facts.apply(
            batch_id,
            Tables(spark, source(campaign_facts=facts[batch_id::3])).campaign_facts,
        )
    merged_df = current_facts.read()
    assert_matches_sql(
        merged_df.columns,
        merged_df.collect(),
        awkward,
        build_sql("campaign_fact_upsert"),
    )
    null_key_facts = [
        row
        for row in facts
        if None in (row["campaign_id"], row["ad_group_id"], row["report_date"])
    ]
    assert current_facts.quarantine.read().count() == len(null_key_facts)


def test_incremental_upsert_processes_only_new_loads(spark, source, tmp_path):
    source_dir = source(
        campaign_facts=[fact(1, "2024-01-01", 5, 5), fact(None, "2024-01-01", 1, 1)]
    )
    store_dir = str(tmp_path / "store")
    campaign_fact_upsert(spark, source_dir, store_dir)
    add_file(
        source_dir,
        "campaign_facts",
        [fact(1, "2024-01-01", None, 4, loaded_at=at("2024-02-01"))],
    )
    assert collect_sorted_rows(campaign_fact_upsert(spark, source_dir, store_dir)) == [
        (
            1,
            1,
            day("2024-01-01"),
            "USD",
            None,
            4,
            at("2024-02-01"),
            at("2024-01-02 03:00"),
        )
    ]
    assert CurrentFacts(spark, store_dir).quarantine.read().count() == 1


def test_incremental_upsert_merges_facts_with_older_or_equal_timestamps(
    spark, source, tmp_path
):
    null_key_fact = fact(None, "2024-04-01", 1, 1)
    source_dir = source(campaign_facts=[fact(1, "2024-04-01", 1, 1), null_key_fact])
    store_dir = str(tmp_path / "store")
    campaign_fact_upsert(spark, source_dir, store_dir)
    late_facts = [
        fact(2, "2024-01-01", 1, 1),
        fact(1, "2024-04-01", 9, 9),
        null_key_fact,
        fact(None, "2024-01-01", 2, 2),
    ]
    add_file(source_dir, "campaign_facts", late_facts)
    assert collect_sorted_rows(
        campaign_fact_upsert(spark, source_dir, store_dir), "campaign_id", "cost"
    ) == [(1, 9), (2, 1)]

    campaign_fact_upsert(spark, source_dir, str(tmp_path / "fresh"))
    incremental_store = CurrentFacts(spark, store_dir)
    full_load_store = CurrentFacts(spark, str(tmp_path / "fresh"))
    assert collect_sorted_rows(incremental_store.read()) == collect_sorted_rows(
        full_load_store.read()
    )
    assert collect_sorted_rows(
        incremental_store.quarantine.read()
    ) == collect_sorted_rows(full_load_store.quarantine.read())
    assert incremental_store.quarantine.read().count() == 3


@pytest.fixture(scope="module")
def relations(spark, awkward):
    timestamp_sql = "TIMESTAMP_NTZ '2024-01-02'"
    source_tables = Tables(spark, awkward)
    values_clauses = {
        "permission": "(1, 'manage') t(id, codename)",
        "organization_permissions": "(1, 1), (2, 9) t(organization_id, permission_id)",
        "organizationgroup_permissions": "(1, 1) t(organizationgroup_id, permission_id)",
        "profile": "(1, 'US'), (2, NULL) t(id, country_code)",
        "dsp_advertiser": "(NULL, 1), (5, 9) t(id, profile_id)",
        "calendar": "(DATE '2024-01-01') t(date)",
        "campaign_fact": """(1, DATE '2024-01-01', 'USD', 2, 1), (1, DATE '2024-01-04', 'USD', 2, 1)
            t(campaign_id, report_date, currency_code_id, combined_attributed_sales_14_day, cost)""",
        "currency_conversion": "(DATE '2024-01-01', 'USD', 'USD', 1) t(date, from_currency_id, to_currency_id, rate)",
        "sov_keyword": "(1, false) t(id, platform_managed)",
        "sov_keyword_subscription": f"""(1, 1, 'enabled', {timestamp_sql}), (1, 9, NULL, NULL)
            t(organization_id, keyword_id, subscription_state, updated_date)""",
        "automation_task": f"""(1, 1, 'time_parting', {timestamp_sql})
            t(organization_id, enabled_int, capability_id, updated_at)""",
        "organization_members": "(1) t(organization_id)",
        "dashboard": f"(1, {timestamp_sql}) t(organization_id, updated_at)",
        "rulebook": "(1, DATE '2024-01-02') t(organization_id, updated_at)",
        "seller_central_account": "(1, 'vendor_central', 'US', 'NA') t(id, integration_type, country, region)",
        "seller_central_account_integration": f"""(1, 1, {timestamp_sql}), (1, 9, {timestamp_sql})
            t(organization_id, seller_central_account_id, updated_at)""",
    }
    return {
        name: spark.sql(f"SELECT * FROM VALUES {clause}")
        for name, clause in values_clauses.items()
    } | {
        "organization": source_tables.organizations,
        "segment": source_tables.segments,
        "segment_version": source_tables.segment_versions,
        "account_integration": source_tables.account_integrations,
        "account_integration_profiles": source_tables.integration_profiles,
        "campaign": source_tables.campaigns,
    }


def test_application_relations_map_to_source_tables(spark, awkward, relations):
    tables = Tables(spark, build_source_from_relations(relations.__getitem__))
    midnight = at("2024-01-02")
    assert collect_sorted_rows(tables.segments) == collect_sorted_rows(
        Tables(spark, awkward).segments
    )
    assert collect_sorted_rows(tables.permission_grants) == [
        (1, "group", 1, "manage"),
        (1, "organization", 1, "manage"),
        (2, "organization", 9, None),
    ]
    assert collect_sorted_rows(tables.ad_profiles) == [
        (1, "US", [None]),
        (2, None, None),
    ]
    assert collect_sorted_rows(tables.campaign_facts) == [
        (1, day("2024-01-01"), None, "USD", 2, 1, midnight)
    ]
    assert collect_sorted_rows(
        tables.keyword_subscriptions, "keyword_id", "platform_managed"
    ) == [(1, False), (9, None)]
    assert collect_sorted_rows(
        tables.org_resources, "kind", "updated_at", "seller_account.country"
    ) == [
        ("automation_task", midnight, None),
        ("dashboard", midnight, None),
        ("member", None, None),
        ("rulebook", midnight, None),
        ("seller_account", midnight, None),
        ("seller_account", midnight, "US"),
    ]
