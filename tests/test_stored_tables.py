"""Stored table tests: batch writes are idempotent and atomic, and reruns overwrite only the data they cover."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from meterhouse import Days, Months
from meterhouse.billing.invoicing import (
    billing_entity_monthly_statement,
    statement_table,
)
from meterhouse.quality.versions import version_history_validation
from meterhouse.sinks.batch_tables import AppendTable, KeyedTable
from meterhouse.storage import materialize, release, get_shared_folder
from meterhouse.usage.ledger import ProductLedger
from tests.support import (
    make_advertiser_tables,
    day,
    fact,
    collect_sorted_rows,
    segment,
    make_version,
)

SCHEMA = "owner INT, item INT, amount INT"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path, frame
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by=["owner"])
    assert collect_sorted_rows(table.read()) == []
    table.append(0, frame((1, 1, 1)))
    table.append(0, frame((9, 9, 9)))
    frame((8, 8, 8)).write.partitionBy("owner").parquet(
        f"{tmp_path}/batch=1/attempt=stopped"
    )
    assert table.batches() == [0]

    table.append(1, frame((2, 2, None)))
    assert collect_sorted_rows(table.read()) == [(1, 1, 1), (2, 2, None)]
    assert collect_sorted_rows(table.read_partitions_of(frame((2, 0, 0)))) == [
        (2, 2, None)
    ]


@pytest.mark.parametrize("snapshot_every", [2, 24])
def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, frame, snapshot_every):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["owner", "item"], snapshot_every=snapshot_every
    )
    table.upsert(
        0,
        frame((1, 1, 10), (1, 2, 20), (2, 1, 30), (3, 1, 0)),
        withdraw=F.col("amount") == 0,
    )
    table.upsert(1, frame((1, 1, 11), (2, 1, 0)), withdraw=F.col("amount") == 0)
    assert collect_sorted_rows(table.read()) == [(1, 1, 11), (1, 2, 20)]

    table.upsert(2, frame((2, 1, 31)))
    table.replace(3, frame((1, 0, 0)).select("owner"), frame((1, 2, 20), (1, 3, None)))
    table.upsert(4, frame())
    assert collect_sorted_rows(table.read()) == [(1, 2, 20), (1, 3, None), (2, 1, 31)]


def test_statement_rerun_overwrites_only_requested_months_including_empty_ones(
    spark, source, tmp_path
):
    quarter = Days(day("2024-01-01"), day("2024-03-31"))
    store_dir = str(tmp_path / "store")

    def run_statement(first_day, costs_by_month):
        facts = [
            fact(1, f"2024-0{month}-10", None, cost)
            for month, cost in costs_by_month.items()
        ]
        source_dir = source(**make_advertiser_tables(1, quarter), campaign_facts=facts)
        return collect_sorted_rows(
            billing_entity_monthly_statement(
                spark, source_dir, Months(first_day, quarter.last), store_dir
            ),
            "cost",
        )

    assert run_statement(quarter.first, {1: 1, 2: 2, 3: 3}) == [(1,), (2,), (3,)]
    assert run_statement(day("2024-02-01"), {3: 4}) == [(4,)]
    stored_df = statement_table(spark, store_dir).read()
    assert collect_sorted_rows(stored_df, "month", "cost") == [
        (day("2024-01-01"), 1),
        (day("2024-03-01"), 4),
    ]


@pytest.mark.parametrize("closes", [([1], [1, 3], [3], [4, 6]), ([4, 6], [1, 3])])
def test_ledger_counts_each_month_once_with_overlapping_or_late_closes(
    spark, tmp_path, closes
):
    ledger = ProductLedger(spark, str(tmp_path))
    for closed_months in closes:
        billed_rows = [(day(f"2024-0{month}-01"), 1, 7) for month in closed_months]
        ledger.post(
            spark.createDataFrame(
                billed_rows, "month DATE, organization_id LONG, product_id LONG"
            )
        )
    assert collect_sorted_rows(ledger.read()) == [
        (1, 7, day("2024-01-01"), day("2024-06-01"), 4)
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_specified_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    released_df = materialize(source_df)
    retained_df = materialize(source_df)
    released_file = Path(urlparse(released_df.inputFiles()[0]).path)
    release(released_df, released_df, source_df)
    assert (
        not released_file.parent.exists()
        and source_df.count() == retained_df.count() == 3
    )


def test_validation_rerun_overwrites_previous_output(spark, source, tmp_path):
    output_dir = tmp_path / "output"
    for product_id in (7, 8):
        versions = [
            make_version(1, 1, product_id, "2024-01-01"),
            make_version(2, 9, product_id, "2024-01-01"),
        ]
        source_dir = source(segments=[segment(1, 1)], segment_versions=versions)
        assert collect_sorted_rows(
            version_history_validation(spark, source_dir, str(output_dir)), "product_id"
        ) == [(product_id,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/clean"), "version_id", "product_id"
    ) == [(1, 8)]
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "_superseded",
        "clean",
        "quarantine",
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
