"""Streaming jobs on product versions. Each micro-batch updates only the results that its rows can affect."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import interval
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators.intervals import assign_spells
from meterhouse.operators.metering import PRODUCT_KEY, is_ever_stopped
from meterhouse.operators.relational import join_dimension, join_totals, union_by_name
from meterhouse.plans import usage
from meterhouse.sinks.batch_tables import (
    NUM_BUCKETS,
    AppendTable,
    KeyedTable,
    compute_bucket,
)
from meterhouse.sources.streams import FILES_PER_BATCH, with_stream
from meterhouse.storage import generate_output_path
from meterhouse.streaming.batches import process_available_batches

VERSION_EVENT_SCHEMA = """
    organization_id BIGINT, product_id BIGINT, segment_id BIGINT, version_id BIGINT, stopped BOOLEAN, bucket INT
"""
CHANGE_SCHEMA = "organization_id BIGINT, change BIGINT, bucket INT"
OVER_CAP_SCHEMA = (
    "organization_id BIGINT, asin_cap INT, running_products BIGINT, over_by BIGINT"
)
BURST_SCHEMA = """
    organization_id BIGINT, segment_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, version_rows BIGINT
"""
SESSION_SCHEMA = """
    organization_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, version_rows BIGINT, segment_count BIGINT
"""


def compute_running_product_changes(
    previous_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Compute the net ``change`` in each organization's running product count caused by new version events.

    A version is running until any event marks it ``stopped``. Only previous events for the same products are used.
    """
    related_events = join_totals(
        previous_events, new_events.select(*PRODUCT_KEY).distinct(), *PRODUCT_KEY
    )
    return (
        union_by_name(
            [related_events.withColumn("was_stopped", F.col("stopped")), new_events]
        )
        .groupBy(*PRODUCT_KEY, "segment_id", "version_id")
        .agg(
            (~F.bool_or("stopped")).alias("runs"),
            (~F.bool_or("was_stopped")).alias("ran"),
        )
        .groupBy(*PRODUCT_KEY)
        .agg(F.bool_or("runs").alias("runs"), F.bool_or("ran").alias("ran"))
        .groupBy("organization_id")
        .agg((F.count_if("runs") - F.count_if("ran")).alias("change"))
    )


def stream_cap_watch(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain a table of organizations whose running products (neither removed nor paused) exceed their cap.

    State is partitioned into ``buckets``. A batch reads only those with its products' events and organizations' counts.
    """
    store = store or generate_output_path(spark, "cap-watch")
    tables = with_stream(spark, source, "segment_versions", files_per_batch)
    events_table = AppendTable(
        spark, f"{store}/sightings", VERSION_EVENT_SCHEMA, partition_by=["bucket"]
    )
    changes_table = AppendTable(
        spark, f"{store}/changes", CHANGE_SCHEMA, partition_by=["bucket"]
    )
    over_cap_table = KeyedTable(
        spark, f"{store}/over_cap", OVER_CAP_SCHEMA, ["organization_id"]
    )

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        events = versions.withColumn("stopped", is_ever_stopped())
        events_table.append(
            batch_id, events.select("*", compute_bucket("product_id", buckets))
        )
        new_events = events_table.read([batch_id])
        changes = compute_running_product_changes(
            events_table.read_partitions_of(new_events, range(batch_id)), new_events
        )
        changes_table.append(
            batch_id, changes.select("*", compute_bucket("organization_id", buckets))
        )
        affected_orgs = changes_table.read([batch_id]).select("organization_id")
        counts = (
            changes_table.read_partitions_of(changes_table.read([batch_id]))
            .join(affected_orgs, "organization_id", "left_semi")
            .groupBy("organization_id")
            .agg(F.sum("change").alias("running_products"))
        )
        with_caps = join_dimension(
            counts, tables.organizations, "organization_id", "asin_cap"
        )
        over_by = F.col("running_products") - F.col("asin_cap")
        over_cap_table.replace(
            batch_id,
            affected_orgs,
            with_caps.withColumn("over_by", over_by).where(over_by > 0),
        )

    process_available_batches(
        usage.versions(tables).where(all_not_null("version_id", *PRODUCT_KEY)),
        store,
        process_batch,
    )
    return over_cap_table.read()


def aggregate_edit_bursts(versions: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate additions by segment and tumbling window of length ``gap``, which can never span two sessions."""
    window_start = F.window(
        "created_at", f"{gap // timedelta(microseconds=1)} microseconds"
    ).start
    return versions.groupBy(
        "organization_id", "segment_id", window_start.alias("slot")
    ).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count("*").alias("version_rows"),
    )


def edit_sessions(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each organization's bursts by merging those that are at most ``gap`` apart."""
    with_timeout = bursts.withColumn("open_until", F.col("last_at") + interval(gap))
    return (
        assign_spells(with_timeout, ["organization_id"], "first_at", "open_until")
        .groupBy("organization_id", F.col("spell_start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("version_rows").alias("version_rows"),
            F.count_distinct("segment_id").alias("segment_count"),
        )
    )


def _filter_since_earliest_start(
    df: DataFrame, time_col: str, starts: DataFrame
) -> DataFrame:
    """Keep rows whose ``time_col`` is at or after their organization's earliest ``first_at`` in ``starts``."""
    # The filter on the global minimum is pushed down to the scan, which then skips older files.
    recent = df.where(F.col(time_col) >= starts.agg(F.min("first_at")).scalar())
    earliest = starts.groupBy("organization_id").agg(
        F.min("first_at").alias("earliest")
    )
    return (
        join_totals(recent, earliest, "organization_id")
        .where(F.col(time_col) >= F.col("earliest"))
        .drop("earliest")
    )


def stream_segment_edit_sessions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    gap_minutes: int = 30,
) -> DataFrame:
    """Group each organization's product additions into edit sessions to help identify bulk imports.

    ``session_window`` needs a watermark to emit a session and can't retract one. Instead, each batch recomputes the
    stored sessions that its rows could affect, so a late row that bridges two sessions merges them into one.
    """
    store = store or generate_output_path(spark, "edit-sessions")
    gap = timedelta(minutes=gap_minutes)
    bursts = AppendTable(spark, f"{store}/bursts", BURST_SCHEMA)
    sessions = KeyedTable(
        spark, f"{store}/sessions", SESSION_SCHEMA, ["organization_id", "first_at"]
    )

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        bursts.append(batch_id, aggregate_edit_bursts(versions, gap))
        new_bursts = bursts.read([batch_id])
        lookback_starts = new_bursts.withColumn(
            "first_at", F.col("first_at") - interval(gap)
        )
        affected_keys = _filter_since_earliest_start(
            sessions.read(), "last_at", lookback_starts
        ).select(*sessions.key)
        previous_bursts = _filter_since_earliest_start(
            bursts.read(range(batch_id)), "first_at", affected_keys
        )
        sessions.replace(
            batch_id,
            affected_keys,
            edit_sessions(new_bursts.unionByName(previous_bursts), gap),
        )

    versions = usage.versions(
        with_stream(spark, source, "segment_versions", files_per_batch)
    )
    process_available_batches(
        versions.where(all_not_null("organization_id", "created_at")),
        store,
        process_batch,
    )
    return sessions.read()
