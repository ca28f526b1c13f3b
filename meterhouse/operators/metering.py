"""The metering rule, which determines the periods in which each product version is billable.

Only versions in non-demo segments are metered. In a period ``[lo, hi]`` a version is *live* if it was created
by ``hi`` and not removed by ``lo``. A live version is billable unless one of three exclusions applies:

deactivated
    Any version of its product, in any tenant, was removed within the period.
baseline
    Its ``version_id`` matches one of the oldest live versions of a migrated segment, including ties.
paused
    Its product and its segment each have a paused version, not necessarily the same one. Paused means
    live, not baseline, paused before ``lo`` and not removed by ``hi``.

The exclusions follow SQL three-valued logic, and an unknown result excludes the version. A removed version with a
null product therefore makes its period non-billable for all tenants.

All periods are metered together. Each version stores its live periods as a bitmask, and each exclusion is a table of
masks with one row per key. Skewed product and segment keys are partially aggregated before any shuffle, every join
is many-to-one, and each version is joined to the exclusions once, regardless of the number of periods.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions import masks
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators.period_sets import (
    build_mask_array_aggregates,
    attach_membership,
    explode_blocks,
    count_by_span,
    resolve_membership,
    union_nonempty_blocks,
)
from meterhouse.operators.passes import materialize_in_passes
from meterhouse.operators.relational import join_totals, join_lookup
from meterhouse.periods import Periods
from meterhouse.storage import materialize

PRODUCT_KEY = ["organization_id", "product_id"]
GLOBAL_SCOPE: tuple[str, ...] = ()
TENANT_SCOPE = ("organization_id",)
PERIOD_INDEX_COLUMNS = (
    "live_from",
    "live_to",
    "removed_from",
    "removed_to",
    "held_from",
)


@dataclass(frozen=True)
class Exclusions:
    """Lookup tables of excluded keys. Each has one row per ``scope`` and key, with one mask per block."""

    versions: DataFrame
    """``version_id`` and its ``baseline`` periods."""
    products: DataFrame
    """``product_id`` and its ``deactivated`` and ``paused_product`` periods."""
    segments: DataFrame
    """``segment_id`` and its ``paused_segment`` periods."""
    scope: tuple[str, ...] = GLOBAL_SCOPE


def get_non_demo_versions(versions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the versions in non-demo segments, with the segment's ``organization_id`` and ``migrated`` flag."""
    return join_lookup(versions, _get_metered_segments(segments), ["segment_id"])


def _get_metered_segments(segments: DataFrame) -> DataFrame:
    is_migrated = all_not_null("legacy_segment_id").alias("migrated")
    return segments.where(F.col("is_demo") == 0).select(
        F.col("id").alias("segment_id"), "organization_id", is_migrated
    )


def count_enabled_segments(segments: DataFrame) -> DataFrame:
    """Count enabled segments per organization, including demo segments."""
    enabled = segments.where((F.col("enabled") == 1) & all_not_null("organization_id"))
    return enabled.groupBy("organization_id").agg(F.count("*").alias("segment_count"))


def build_version_timelines(versions: DataFrame, periods: Periods) -> DataFrame:
    """Build the ``live``, ``removed`` and ``on_hold`` period masks for each version and block.

    On hold means paused for the entire period. Whether that causes an exclusion depends on the baseline.
    """
    return _convert_to_bitmasks(_add_period_indexes(versions, periods), periods)


def _overlaps_periods(periods: Periods) -> Column:
    created = F.col("created_at")
    inactive = F.col("inactive_at")
    return (inactive.isNull() | (inactive >= periods.lo)) & (
        (created <= periods.hi) | (inactive <= periods.hi)
    )


def _add_period_indexes(versions: DataFrame, periods: Periods) -> DataFrame:
    """Filter to versions that overlap the periods and derive ``PERIOD_INDEX_COLUMNS`` from their timestamps."""
    created = F.col("created_at")
    inactive = F.col("inactive_at")
    paused = F.col("paused_at")
    last_index = F.lit(periods.count - 1)
    # ``least`` skips nulls, so an open-ended version extends through the last period.
    return versions.where(_overlaps_periods(periods)).withColumns(
        {
            "live_from": F.when(created < periods.lo, 0).otherwise(
                periods.first_reaching(created)
            ),
            "live_to": F.least(periods.last_begun_before(inactive), last_index),
            "removed_from": periods.first_reaching(inactive),
            "removed_to": F.least(periods.last_begun(inactive), last_index),
            "held_from": periods.last_begun(paused) + 1,
        }
    )


def _convert_to_bitmasks(indexed: DataFrame, periods: Periods) -> DataFrame:
    last_index = F.lit(periods.count - 1)
    live_mask = masks.span("live_from", "live_to")
    hold_mask = masks.span("held_from", "held_to")
    return explode_blocks(
        indexed.withColumn("held_to", F.least(F.col("removed_from") - 1, last_index)),
        periods,
    ).select(
        *(name for name in indexed.columns if name not in PERIOD_INDEX_COLUMNS),
        "block",
        live_mask.alias("live"),
        masks.span("removed_from", "removed_to").alias("removed"),
        masks.intersection(live_mask, hold_mask).alias("on_hold"),
    )


def filter_live_versions(timelines: DataFrame) -> DataFrame:
    return timelines.where(F.col("live") != 0)


def get_oldest_migrated_versions(timelines: DataFrame) -> DataFrame:
    """Return each migrated segment's oldest live rows, with the periods in which they are oldest as ``baseline``."""
    migrated = filter_live_versions(timelines).where("migrated")
    # Among rows with the same live mask, only the oldest can be the baseline. Pre-aggregating limits each window
    # partition to one row per distinct interval in a block, regardless of segment size.
    candidates = migrated.groupBy("block", "segment_id", "live").agg(
        F.min("created_at").alias("created_at")
    )
    segment_window = Window.partitionBy("block", "segment_id")
    preceding_window = segment_window.orderBy("seniority").rangeBetween(
        Window.unboundedPreceding, -1
    )
    oldest = (
        candidates.withColumn(
            "seniority", F.dense_rank().over(segment_window.orderBy("created_at"))
        )
        .withColumn(
            "baseline",
            masks.difference("live", F.bit_or("live").over(preceding_window)),
        )
        .where(F.col("baseline") != 0)
        .drop("seniority")
    )
    return migrated.join(oldest, ["block", "segment_id", "live", "created_at"])


def compute_migration_baseline(
    timelines: DataFrame, periods: Periods, scope: tuple[str, ...] = GLOBAL_SCOPE
) -> DataFrame:
    """Compute the ``baseline`` periods per ``version_id``. IDs are reused, and the exclusion is per ID, not per row."""
    oldest = get_oldest_migrated_versions(timelines)
    return oldest.groupBy(*scope, "version_id").agg(
        *build_mask_array_aggregates(periods, baseline="baseline")
    )


def is_ever_stopped() -> Column:
    return all_not_null("inactive_at") | all_not_null("paused_at")


def get_stopped_versions(
    timelines: DataFrame, baseline: DataFrame, scope: tuple[str, ...] = GLOBAL_SCOPE
) -> DataFrame:
    """Return removed or on-hold rows, with a ``paused`` mask of on-hold periods known to be outside the baseline."""
    stopped = timelines.where(
        is_ever_stopped() & (masks.union("removed", "on_hold") != 0)
    )
    with_baseline = attach_membership(stopped, baseline, "version_id", scope)
    return with_baseline.withColumn(
        "paused", masks.difference("on_hold", "baseline")
    ).drop("baseline")


def is_exclusion_candidate(periods: Periods) -> Column:
    """Return whether a row from :func:`get_non_demo_versions` can cause an exclusion.

    It must overlap the periods and be migrated, removed or paused.
    """
    return _overlaps_periods(periods) & (F.col("migrated") | is_ever_stopped())


def materialize_exclusion_candidates(
    versions: DataFrame, segments: DataFrame, periods: Periods
) -> list[DataFrame]:
    """Materialize, in batches, the rows of :func:`get_non_demo_versions` that match :func:`is_exclusion_candidate`.

    The output is partitioned by ``migrated`` because the baseline reads only migrated rows.
    """
    return materialize_in_passes(
        _get_metered_segments(segments),
        lambda segment_batch: versions.join(segment_batch, "segment_id").where(
            is_exclusion_candidate(periods)
        ),
        apart="migrated",
    )


def find_exclusions(
    timelines: DataFrame, periods: Periods, scope: tuple[str, ...] = GLOBAL_SCOPE
) -> Exclusions:
    """Compute and materialize the exclusions. This requires all tenants' versions, even when metering only a few.

    With ``scope=TENANT_SCOPE``, an organization's exclusions are derived from its own versions only.
    """
    baseline = materialize(compute_migration_baseline(timelines, periods, scope))
    masks_by_key = materialize(
        get_stopped_versions(timelines, baseline, scope)
        .groupingSets(
            [[*scope, "product_id"], [*scope, "segment_id"]],
            *scope,
            "product_id",
            "segment_id",
        )
        .agg(
            *build_mask_array_aggregates(
                periods, deactivated="removed", paused="paused"
            )
        )
    )
    is_segment_row = all_not_null("segment_id")
    paused = F.col("paused")
    paused_segments = masks_by_key.where(is_segment_row & (F.array_max(paused) != 0))
    return Exclusions(
        versions=baseline,
        products=masks_by_key.where(~is_segment_row).select(
            *scope, "product_id", "deactivated", paused.alias("paused_product")
        ),
        segments=paused_segments.select(
            *scope, "segment_id", paused.alias("paused_segment")
        ),
        scope=scope,
    )


def apply_exclusions(
    versions: DataFrame, segments: DataFrame, periods: Periods, exclusions: Exclusions
) -> DataFrame:
    """Return the live timelines with ``deactivated``, ``baseline``, ``paused`` and ``billable`` period masks.

    A single segment join adds both the pause masks and the organization. Versions are exploded by block only after
    the last shuffle; until then they hold period indexes, which compress far better than timestamps.
    Product masks match many versions, so they are joined last to avoid shuffling or sorting them with those rows.
    The baseline is joined first, unless it is scoped by organization, so ``version_id`` can be pruned early.
    """
    scope = exclusions.scope

    def join_baseline(df: DataFrame) -> DataFrame:
        joined = df.join(exclusions.versions, [*scope, "version_id"], "left")
        return joined.withColumn("lacks_id", F.isnull("version_id"))

    # A metered version always has a segment, so this membership test needs no null handling.
    segments_with_pauses = _get_metered_segments(segments).join(
        exclusions.segments, [*scope, "segment_id"], "left"
    )
    if scope:
        df = join_baseline(
            join_totals(
                _add_period_indexes(versions, periods),
                segments_with_pauses,
                "segment_id",
            )
        )
    else:
        df = join_totals(
            join_baseline(_add_period_indexes(versions, periods)),
            segments_with_pauses,
            "segment_id",
        )
    df = filter_live_versions(
        _convert_to_bitmasks(
            df.join(exclusions.products, [*scope, "product_id"], "left"), periods
        )
    )
    df = resolve_membership(
        df, exclusions.versions, "version_id", scope, is_null="lacks_id"
    ).drop("lacks_id")
    df = resolve_membership(df, exclusions.products, "product_id", scope)
    paused = masks.intersection("paused_product", F.get("paused_segment", "block"))
    status_masks = {
        "paused": paused,
        "billable": masks.difference("live", "deactivated", "baseline", paused),
    }
    return df.withColumns(status_masks).drop("paused_product", "paused_segment")


def aggregate_billable_products(metered: DataFrame, periods: Periods) -> DataFrame:
    """Aggregate ``billable`` periods per organization and product. Versions with a null product form one group."""
    billable = metered.where((F.col("billable") != 0) & all_not_null("organization_id"))
    return union_nonempty_blocks(billable, periods, PRODUCT_KEY, "billable")


def aggregate_usage_spans(metered: DataFrame, periods: Periods) -> DataFrame:
    """Count distinct billable products as ``usage`` over the spans in which an organization has billable versions."""
    billable = F.col("billable")
    billable_with_product = F.when(all_not_null("product_id"), billable)
    products = aggregate_billable_products(metered, periods)
    spans = count_by_span(
        products,
        periods,
        ["organization_id"],
        F.col("seams"),
        usage=billable_with_product,
        named_or_not=billable,
    )
    return spans.drop("named_or_not")
