"""Test that streaming jobs converge to the batch result regardless of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from meterhouse import Days
from meterhouse.cli import discover_jobs
from meterhouse.sinks.batch_tables import NUM_BUCKETS, compute_bucket
from meterhouse.streaming.metering import stream_usage_metering
from meterhouse.streaming.spend import (
    stream_billing_entity_ad_daily,
    stream_spend_alerts,
)
from meterhouse.streaming.versions import stream_cap_watch, stream_segment_edit_sessions
from tests import support
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    at,
    day,
    fact,
    organization,
    collect_sorted_rows,
    segment,
    make_version,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
TENANT_TABLES = {
    "organizations": [organization(id, asin_cap=1) for id in (1, 2, 3)],
    "segments": [segment(1, 1), segment(2, 2), segment(3, 3, legacy_segment_id=1)],
}
ADVERTISER_TABLES = support.make_advertiser_tables(
    1, Days(day("2024-01-01"), day("2024-02-29"))
)


def delete_last_checkpoint_commit(store_dir):
    """Simulate an interruption after a micro-batch was written but before Spark committed it to the checkpoint."""
    commits_dir = Path(store_dir, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in [last_commit, *commits_dir.glob(f".{last_commit.name}.crc")]:
        path.unlink()


def interrupted_run(spark, name, scratch):
    """Stream the edge-case tables in three parts, simulating an interruption during the second."""
    tables = generate_edge_case_tables()
    store_dir = str(scratch / "store")
    streamed_tables = ["campaign_facts", "segment_versions"] + [
        "currency_conversions"
    ] * (name == "stream_fact_rate_matching")
    source_dir = support.write_source(
        scratch / "source",
        tables | {table: tables[table][::3] for table in streamed_tables},
    )
    for table in streamed_tables:
        add_file(source_dir, table, tables[table][1::3])
    STREAMING_JOBS[name](spark, source_dir, store_dir, files_per_batch=1)
    delete_last_checkpoint_commit(store_dir)
    for table in streamed_tables:
        add_file(source_dir, table, tables[table][2::3])
    return STREAMING_JOBS[name](spark, source_dir, store_dir, files_per_batch=1)


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "resumed" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                interrupted_run, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in job_names
        }


@pytest.fixture
def feeder(spark, source, tmp_path):
    """Provide a factory for functions that append source rows, run a streaming job and return its result."""

    def make_batch_runner(job, static_tables, streamed_table):
        source_dir = source(**static_tables)

        def run_batch(*rows):
            add_file(source_dir, streamed_table, list(rows))
            return collect_sorted_rows(job(spark, source_dir, str(tmp_path / "store")))

        return run_batch

    return make_batch_runner


def test_offsetting_credit_retracts_daily_billing_row(feeder):
    run_batch = feeder(
        stream_billing_entity_ad_daily, ADVERTISER_TABLES, "campaign_facts"
    )
    assert run_batch(fact(1, "2024-01-05", 9, 2)) == [
        (1, "Tenant 1", 0, day("2024-01-05"), 9, 2)
    ]
    assert run_batch(fact(1, "2024-01-05", -9, -2)) == []


@pytest.mark.parametrize(
    ("job", "history", "needed"),
    [
        (stream_usage_metering, "versions", "lookup=segment_id/"),
        (stream_cap_watch, "sightings", ""),
    ],
)
def test_small_batch_reads_only_one_history_bucket(
    spark, feeder, tmp_path, job, history, needed
):
    ids = range(1, 60)
    tenant_tables = {
        "organizations": [organization(n, asin_cap=0) for n in ids],
        "segments": [segment(n, n) for n in ids],
    }
    run_batch = feeder(job, tenant_tables, "segment_versions")
    run_batch(*(make_version(n, n, 100 + n, "2024-03-05") for n in ids))
    [(bucket,)] = spark.range(1, 2).select(compute_bucket("id", NUM_BUCKETS)).collect()
    history_files = tmp_path.glob(f"store/{history}/**/part-*")
    other_bucket_files = [
        file for file in history_files if f"{needed}bucket={bucket}/" not in str(file)
    ]
    assert len(other_bucket_files) > NUM_BUCKETS / 2
    for file in other_bucket_files:
        file.write_text("Deliberately corrupted, so that reading it would fail.")
    assert [row[-1] for row in run_batch(make_version(99, 1, 1, "2024-03-06"))] == [
        2
    ] + [1] * 58


def test_late_facts_for_previous_month_update_then_retract_alert(feeder):
    run_batch = feeder(stream_spend_alerts, ADVERTISER_TABLES, "campaign_facts")
    february = day("2024-02-01")
    initial_facts = [
        fact(1, "2024-01-05", 0, 5),
        fact(1, "2024-02-02", 0, 6),
        fact(1, "2024-02-09", 0, 6),
    ]
    assert run_batch(*initial_facts) == [(1, february, day("2024-02-02"), 6, 5)]
    assert run_batch(fact(1, "2024-01-06", 0, 1)) == [
        (1, february, day("2024-02-09"), 12, 6)
    ]
    assert run_batch(fact(1, "2024-01-07", 0, 6)) == []


def test_late_version_lowers_counts_of_other_tenants(feeder):
    run_batch = feeder(stream_usage_metering, TENANT_TABLES, "segment_versions")
    march = day("2024-03-01")
    assert run_batch(
        make_version(1, 1, 7, "2024-03-05"), make_version(2, 1, 8, "2024-03-05")
    ) == [(march, 1, 2)]
    assert run_batch(make_version(3, 2, 7, "2024-03-01", inactive="2024-03-09")) == [
        (march, 1, 1)
    ]
    assert run_batch(make_version(2, 3, 9, "2024-03-01")) == []


def test_stale_duplicate_of_open_version_does_not_restore_cap_overage(feeder):
    run_batch = feeder(stream_cap_watch, TENANT_TABLES, "segment_versions")
    assert run_batch(
        make_version(1, 1, 7, "2024-01-01"), make_version(2, 1, 8, "2024-01-01")
    ) == [(1, 1, 2, 1)]
    assert run_batch(make_version(2, 1, 8, "2024-01-01", paused="2024-01-02")) == []
    assert run_batch(make_version(2, 1, 8, "2024-01-01")) == []


def test_late_edit_merges_two_sessions_across_midnight(feeder):
    run_batch = feeder(stream_segment_edit_sessions, TENANT_TABLES, "segment_versions")
    assert (
        len(
            run_batch(
                make_version(1, 1, 7, "2024-01-01 23:20"),
                make_version(2, 1, 8, "2024-01-02 00:20"),
            )
        )
        == 2
    )
    assert run_batch(make_version(3, 1, 9, "2024-01-01 23:50")) == [
        (1, at("2024-01-01 23:20"), at("2024-01-02 00:20"), 3, 1)
    ]
