"""Test that jobs avoid redundant scans of large tables."""

import pytest
from pyspark.sql import functions as F

from meterhouse import Days, Tables
from meterhouse.loads.current_facts import CurrentFacts, campaign_fact_upsert
from meterhouse.operators import ad_spend, passes, relational
from meterhouse.plans import billing
from meterhouse.sources.schemas import SCHEMAS
from meterhouse.storage import materialize_partitioned
from tests.support import (
    make_advertiser_tables,
    at,
    day,
    fact,
    link,
    collect_sorted_rows,
)


@pytest.fixture
def watched(spark):
    """Provide a function that returns a copy of a DataFrame and an accumulator counting its scans."""

    def track_scans(df):
        scan_count = spark.sparkContext.accumulator(0)

        def count_scan(rows):
            scan_count.add(1)
            return rows

        rdd = spark.sparkContext.parallelize(df.collect(), 1).mapPartitions(count_scan)
        # This adds no rows, but makes the copy look like a file-backed table.
        empty_file_scan_df = df.where(F.spark_partition_id() < 0)
        return (
            spark.createDataFrame(rdd, df.schema).union(empty_file_scan_df),
            scan_count,
        )

    return track_scans


@pytest.fixture
def deliveries(source):
    """Three quarterly loads with duplicate, restated and null-key facts. The last has only a null-key fact."""
    restated_fact = fact(1, "2024-01-01", None, 4, None, loaded_at=at("2024-04-01"))
    null_key_facts = [fact(None, "2024-01-01", 1, 1)] * 2 + [
        fact(2, "2024-07-01", 1, 1) | {"report_date": None}
    ]
    return source(
        campaign_facts=[fact(1, "2024-01-01", 5, 5)] * 2
        + [restated_fact, *null_key_facts]
    )


def test_upsert_scans_facts_twice_plus_once_per_new_quarter(
    spark, deliveries, watched, tmp_path
):
    (facts_df, scan_count), store_dir = watched(
        Tables(spark, deliveries).campaign_facts
    ), str(tmp_path / "store")
    assert collect_sorted_rows(
        campaign_fact_upsert(spark, {"campaign_facts": facts_df}, store_dir)
    ) == [
        (
            1,
            1,
            day("2024-01-01"),
            None,
            None,
            4,
            at("2024-04-01"),
            at("2024-01-02 03:00"),
        )
    ]
    current_facts = CurrentFacts(spark, store_dir)
    assert collect_sorted_rows(current_facts.quarantine.read(), "campaign_id") == [
        (None,),
        (None,),
        (2,),
    ]
    # These IDs must stay stable: existing stores use them to identify quarters already merged.
    assert current_facts.deliveries() == [
        23426866178437262,
        45817202163095887,
        54254411675510599,
    ]
    assert scan_count.value == 2 + 3

    campaign_fact_upsert(spark, {"campaign_facts": facts_df}, store_dir)
    assert scan_count.value == 2 + 3 + 1


def test_upsert_of_empty_input_records_no_delivery(spark, empty, tmp_path):
    assert collect_sorted_rows(campaign_fact_upsert(spark, empty, str(tmp_path))) == []
    assert CurrentFacts(spark, str(tmp_path)).deliveries() == []


@pytest.mark.parametrize(("broadcast_rows", "slices"), [(3, 1), (2, 2)])
def test_billing_counts_facts_once(
    spark, source, watched, monkeypatch, broadcast_rows, slices
):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(passes, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(ad_spend, "FEW_PAYERS", 1)
    one_day = Days(day("2024-01-01"), day("2024-01-01"))
    campaign_amounts = [
        (1, None, 1),
        (2, 5, 2),
        (2, 5, 2),
        (3, None, 10),
        (None, 7, 7),
        (9, 7, 7),
    ]
    rows_by_table = make_advertiser_tables(3, one_day) | {
        "campaign_facts": [
            fact(id, one_day.first, *amounts) for id, *amounts in campaign_amounts
        ]
    }
    rows_by_table["integration_profiles"] += [link(1, 3), link(1, 3), link(2, None)]
    tables = Tables(spark, source(**rows_by_table))
    facts_df, scan_count = watched(tables.campaign_facts)
    totals_df = billing.aggregate_entity_days(
        tables.using(campaign_facts=facts_df), one_day
    )
    assert collect_sorted_rows(totals_df, "billing_entity_id", "sales", "cost") == [
        (1, None, 11),
        (2, 10, 4),
        (3, None, 10),
    ]
    assert scan_count.value == 1 + slices
    assert any("/is_shared=true/" in path for path in totals_df.inputFiles())


@pytest.mark.parametrize("count", [0, 5])
def test_materialize_partitioned_preserves_rows_and_separates_files_by_partition(
    spark, count
):
    materialized_df = materialize_partitioned(
        spark.range(0, count, numPartitions=1).withColumn("odd", F.col("id") % 2 == 1),
        "odd",
    )
    assert collect_sorted_rows(materialized_df) == [
        (number, number % 2 == 1) for number in range(count)
    ]
    assert materialized_df.select("odd", F.input_file_name()).distinct().count() == len(
        materialized_df.inputFiles()
    )
