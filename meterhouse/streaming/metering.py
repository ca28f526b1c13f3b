"""Incrementally update monthly product usage from a stream of segment versions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.defaults import BILLING_MONTHS
from meterhouse.operators import metering, tenants
from meterhouse.operators.period_sets import (
    build_mask_array_aggregates,
    explode_spans,
    union_masks,
)
from meterhouse.operators.relational import union_by_name
from meterhouse.periods import Months
from meterhouse.plans import usage
from meterhouse.sinks.batch_tables import (
    NUM_BUCKETS,
    AppendTable,
    KeyedTable,
    compute_bucket,
)
from meterhouse.sources.schemas import SCHEMAS
from meterhouse.sources.streams import FILES_PER_BATCH, with_stream
from meterhouse.sources.tables import Tables
from meterhouse.storage import materialize, generate_output_path, release
from meterhouse.streaming.batches import process_available_batches

LOOKUP_KEYS = ("segment_id", "product_id", "version_id")
MASK_ARRAY_TYPE = "ARRAY<BIGINT>"
HISTORY_SCHEMA = f"{SCHEMAS['segment_versions']}, organization_id BIGINT, migrated BOOLEAN, lookup STRING, bucket INT"


class VersionHistory:
    """Append-only history of received versions, with one bucketed copy per lookup key."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self._table = AppendTable(
            spark, folder, HISTORY_SCHEMA, partition_by=["lookup", "bucket"]
        )
        self._buckets = buckets

    def append(self, batch_id: int, versions: DataFrame) -> None:
        partitions = (
            F.struct(F.lit(key).alias("lookup"), compute_bucket(key, self._buckets))
            for key in LOOKUP_KEYS
        )
        self._table.append(
            batch_id,
            versions.select("*", F.inline(F.array(*partitions))),
            len(LOOKUP_KEYS) * versions.count(),
        )

    def read(self, batches: list[int] | None = None) -> DataFrame:
        return (
            self._table.read(batches)
            .where(F.col("lookup") == LOOKUP_KEYS[0])
            .drop("lookup", "bucket")
        )

    def sharing(self, key: str, df: DataFrame) -> DataFrame:
        """Return the versions whose ``key`` occurs in ``df`` (null-safe), reading only the matching buckets."""
        lookup_values = df.select(F.col(key).alias("wanted")).distinct()
        partitions = lookup_values.select(
            F.lit(key).alias("lookup"), compute_bucket("wanted", self._buckets)
        )
        stored_versions = self._table.read_partitions_of(partitions).drop(
            "lookup", "bucket"
        )
        return stored_versions.join(
            lookup_values.hint("rebalance"),
            F.col(key).eqNullSafe(F.col("wanted")),
            "left_semi",
        )


class LiveMeter:
    """Incremental metering state: the version history, the exclusions derived from it, and the usage ``counts``.

    A version can change other tenants' counts, but only through the exclusions. Each batch therefore updates the
    exclusions for its keys, then recomputes counts for its own organizations and those with a version whose exclusions
    changed. Exclusions are read in full, while history reads are pruned to the buckets of those keys. Each table is
    bucketed by its first key column.
    """

    def __init__(self, tables: Tables, store: str, months: Months, buckets: int):
        def build_keyed_table(name: str, key: str, value_ddl: str) -> KeyedTable:
            schema = f"{key}, {value_ddl}, bucket INT"
            key_columns = [*StructType.fromDDL(key).names, "bucket"]
            return KeyedTable(
                tables.spark,
                f"{store}/{name}",
                schema,
                key_columns,
                partition_by=["bucket"],
            )

        self.tables = tables
        self.months = months
        self.buckets = buckets
        self.history = VersionHistory(tables.spark, f"{store}/versions", buckets)
        self.oldest = build_keyed_table(
            "oldest",
            "segment_id BIGINT, version_id BIGINT, block INT",
            "baseline BIGINT",
        )
        self.products = build_keyed_table(
            "products",
            "product_id BIGINT",
            f"deactivated {MASK_ARRAY_TYPE}, paused_product {MASK_ARRAY_TYPE}",
        )
        self.segments = build_keyed_table(
            "segments", "segment_id BIGINT", f"paused_segment {MASK_ARRAY_TYPE}"
        )
        self.counts = build_keyed_table(
            "counts", "organization_id BIGINT, month DATE", "asin_count BIGINT"
        )

    def apply(self, versions: DataFrame, batch_id: int) -> None:
        self.history.append(batch_id, versions)
        new_versions = self.history.read([batch_id])
        self._revise(
            self.oldest, batch_id, new_versions.where("migrated"), _get_oldest_versions
        )
        baseline = materialize(
            self._unite(self.oldest.read(), "version_id", baseline="baseline")
        )
        candidate_versions = self._with_dependants(
            new_versions, batch_id, self.oldest, "version_id"
        )

        def build_exclusion_transform(
            key: str, **mask_columns: str
        ) -> Callable[[DataFrame], DataFrame]:
            return lambda timelines: self._unite(
                metering.get_stopped_versions(timelines, baseline), key, **mask_columns
            )

        stopped_versions = candidate_versions.where(metering.is_ever_stopped())
        self._revise(
            self.products,
            batch_id,
            stopped_versions,
            build_exclusion_transform(
                "product_id", deactivated="removed", paused_product="paused"
            ),
        )
        self._revise(
            self.segments,
            batch_id,
            stopped_versions,
            build_exclusion_transform("segment_id", paused_segment="paused"),
        )
        affected_versions = self._with_dependants(
            candidate_versions, batch_id, self.products, "product_id"
        )
        products, segments = (
            table.read().drop("bucket") for table in (self.products, self.segments)
        )
        self._recount(
            batch_id,
            affected_versions,
            metering.Exclusions(baseline, products, segments),
        )
        release(baseline, candidate_versions, affected_versions)

    def _unite(self, df: DataFrame, key: str, **mask_columns: str) -> DataFrame:
        return df.groupBy(key).agg(
            *build_mask_array_aggregates(self.months, **mask_columns)
        )

    def _revise(
        self,
        table: KeyedTable,
        batch_id: int,
        versions: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Recompute ``table`` for the keys in ``versions``, using the timelines of all versions with those keys."""
        related_versions = (
            self.history.sharing(table.key[0], versions) if batch_id else versions
        )
        self._replace(
            table,
            batch_id,
            versions,
            transform(metering.build_version_timelines(related_versions, self.months)),
        )

    def _with_dependants(
        self, versions: DataFrame, batch_id: int, table: KeyedTable, key: str
    ) -> DataFrame:
        """Return ``versions`` plus the earlier versions that may be affected by exclusion changes in ``table``."""
        changes = table.changed(batch_id)
        if not batch_id or changes.isEmpty():
            return versions
        if not changes.where(F.isnull(key)).isEmpty():
            # A null key in the exclusion set affects every version.
            return self.history.read()
        # Versions with a null key depend on whether the exclusion set is empty, so any change may affect them.
        keys_with_null = changes.select(F.explode(F.array(key, F.lit(None))).alias(key))
        return materialize(
            union_by_name([versions, self.history.sharing(key, keys_with_null)])
        )

    def _recount(
        self,
        batch_id: int,
        affected_versions: DataFrame,
        exclusions: metering.Exclusions,
    ) -> None:
        segments = self.tables.segments.join(
            affected_versions.select("organization_id").distinct(), "organization_id"
        )
        versions = (
            self.history.sharing("segment_id", segments.selectExpr("id AS segment_id"))
            if batch_id
            else affected_versions
        )
        raw_versions = versions.drop("organization_id", "migrated")
        metered_versions = metering.apply_exclusions(
            raw_versions, segments, self.months, exclusions
        )
        spans = (
            metering.aggregate_usage_spans(metered_versions, self.months)
            .where("usage > 0")
            .withColumnRenamed("usage", "asin_count")
        )
        counts = explode_spans(
            tenants.filter_known_organizations(spans, self.tables.organizations),
            self.months,
        )
        self._replace(
            self.counts,
            batch_id,
            affected_versions,
            counts.withColumnRenamed("period", "month"),
        )

    def _replace(
        self,
        table: KeyedTable,
        batch_id: int,
        scope: DataFrame,
        replacements: DataFrame,
    ) -> None:
        bucket = compute_bucket(table.key[0], self.buckets)
        table.replace(
            batch_id,
            scope.select(table.key[0], bucket).distinct(),
            replacements.select("*", bucket),
        )


def _get_oldest_versions(timelines: DataFrame) -> DataFrame:
    return union_masks(
        metering.get_oldest_migrated_versions(timelines),
        ["segment_id", "version_id"],
        "baseline",
    )


def stream_usage_metering(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    months: Months = BILLING_MONTHS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update monthly billable product counts per organization. Late data can also decrease a count."""
    store = store or generate_output_path(spark, "live-usage")
    meter = LiveMeter(Tables(spark, source), store, months, buckets)
    process_available_batches(
        usage.versions(with_stream(spark, source, "segment_versions", files_per_batch)),
        store,
        meter.apply,
    )
    return meter.counts.read().select("month", "organization_id", "asin_count")
