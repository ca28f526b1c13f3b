"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

A group that exceeds one block is split into several, and each pair of blocks is a *tile*. Tiling alone would be
quadratic for a large group of near-duplicates, so a centroid is computed first, and the members close to it form the
group's *core*. Core members are all linked to each other, so a single sum counts those links, and tiles only need to
compare them with non-core members.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.tasks import make_arrow_udf, map_batches, run_offsets
from meterhouse.operators.relational import join_totals
from meterhouse.operators.running import get_top_n_per_key
from meterhouse.storage import materialize, materialize_with_metric, release

# Number of members sampled to compute a centroid. A poor centroid shrinks the core but doesn't affect the result.
CENTRE_MEMBERS = 15


@dataclass(frozen=True)
class Comparison:
    """Strategy for comparing members by their ``content``."""

    order: Column
    """Sort key for the rows within a tile."""
    compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    """Given a table of complete tiles, return each row's link count and the root index of its connected component."""
    centre: Callable[[list], bytes]
    """Compute a centroid from the contents of sampled members."""
    are_close: Callable[[pa.Array, pa.Array], Iterable[bool]]
    """Flag the contents close enough to their centroid that any two such members are guaranteed to be linked."""


def with_group_blocks(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Drop singleton groups, and add each member's ``share`` of a block and the ``blocks`` count of its ``group``."""
    # Decimal sums are order-independent, so a retried task splits its group into the same blocks.
    block_fraction = block_fraction.cast("decimal(8,7)")
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), _block_count(block_fraction).alias("blocks")
    )
    return join_totals(
        members, group_sizes.where(F.col("size") > 1).drop("size"), "group"
    ).withColumn("share", block_fraction)


def link_members(members: DataFrame, comparison: Comparison) -> DataFrame:
    """Compare the members from :func:`with_group_blocks`, given their ``content`` and duplicate count (``copies``).

    Each linked ``text_id`` gets rows whose ``links`` sum to its total link count and whose ``other`` values connect it
    to its component.
    """
    materialized, max_blocks = materialize_with_metric(members, F.max("blocks"))
    tile_input = materialized.withColumns(
        {"in_core": F.lit(False), "outer": F.col("blocks")}
    )
    core_links = None
    intermediates = [materialized]
    if max_blocks > 1:
        intermediates.append(
            large_groups := _mark_cores(
                materialized.where(F.col("blocks") > 1).drop("blocks"), comparison
            )
        )
        with_totals = join_totals(large_groups, _core_totals(large_groups), "group")
        tile_input = tile_input.where(F.col("blocks") == 1).union(
            with_totals.select(*tile_input.columns)
        )
        core_links = with_totals.where("in_core").select(
            "text_id", F.col("core_copies") - F.col("copies"), "core_member"
        )
    tile_links = _compare_tiles(_assign_tiles(tile_input), comparison)
    all_links = materialize(
        tile_links if core_links is None else tile_links.union(core_links)
    )
    release(*intermediates)
    return all_links


def pair_members(
    members: DataFrame,
    find_pairs: Callable[[pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Return a (``text_id``, ``other``) row for each linked pair with at least one ``wanted`` member.

    The input otherwise matches :func:`link_members`. ``find_pairs`` returns the indices of the linked rows in a table
    of complete tiles.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_tiles(batches):
            ids = table["text_id"].combine_chunks()
            for left_indices, right_indices in find_pairs(table):
                yield pa.record_batch(
                    {
                        "text_id": ids.take(left_indices),
                        "other": ids.take(right_indices),
                    }
                )

    # Treat members that aren't ``wanted`` as the core, since they don't need to be compared with each other.
    materialized = materialize(
        members.withColumn("in_core", ~F.col("wanted")).drop("blocks")
    )
    tiles = _partition_and_sort_tiles(
        _assign_tiles(join_totals(materialized, _core_totals(materialized), "group")),
        F.col("text_id"),
    )
    pairs = materialize(
        map_batches(tiles, process_partition, "text_id bigint, other bigint")
    )
    release(materialized)
    return pairs


def _block_count(block_fraction: Column) -> Column:
    return F.ceil(F.sum(block_fraction)).cast("long")


def _mark_cores(members: DataFrame, comparison: Comparison) -> DataFrame:
    spark = members.sparkSession
    compute_centroid = comparison.centre
    centroid_udf = make_arrow_udf(
        spark,
        lambda samples: list(map(compute_centroid, samples.to_pylist())),
        "binary",
    )
    are_close_udf = make_arrow_udf(spark, comparison.are_close, "boolean")
    sampled = get_top_n_per_key(
        members, ["group"], [F.xxhash64("text_id")], CENTRE_MEMBERS, "draw"
    )
    centroids = sampled.groupBy("group").agg(
        centroid_udf(F.collect_list("content")).alias("centre")
    )
    with_centroid = join_totals(members, centroids, "group")
    return materialize(
        with_centroid.withColumn("in_core", are_close_udf("content", "centre")).drop(
            "centre"
        )
    )


def _core_totals(members: DataFrame) -> DataFrame:
    """Return each group's block counts, core size and core representative. Non-core (``outer``) blocks come first."""
    in_core = F.col("in_core")
    outer_blocks, core_blocks = (
        _block_count(F.when(condition, F.col("share")).otherwise(0))
        for condition in (~in_core, in_core)
    )
    return members.groupBy("group").agg(
        outer_blocks.alias("outer"),
        (outer_blocks + core_blocks).alias("blocks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("text_id"))).alias("core_member"),
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` of its block. In a diagonal tile, it is both left and right."""
    in_core = F.col("in_core")
    outer_blocks = F.col("outer")
    total_blocks = F.col("blocks")
    id_hash = F.xxhash64("text_id")
    block_id = F.when(
        in_core, outer_blocks + F.pmod(id_hash, total_blocks - outer_blocks)
    ).otherwise(F.pmod(id_hash, outer_blocks))
    partner_block_ids = F.sequence(
        F.lit(0), F.when(in_core, outer_blocks).otherwise(total_blocks) - 1
    )
    replicated = members.where(outer_blocks > 0).select(
        "*", block_id.alias("own"), F.explode(partner_block_ids).alias("partner")
    )
    return replicated.withColumns(
        {
            "tile": F.xxhash64(
                "group", F.least("own", "partner"), F.greatest("own", "partner")
            ),
            "is_left": F.col("own") <= F.col("partner"),
            "is_right": F.col("own") >= F.col("partner"),
        }
    )


def _compare_tiles(tiles: DataFrame, comparison: Comparison) -> DataFrame:
    compare = comparison.compare

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_tiles(batches):
            ids, (link_counts, roots) = table["text_id"].combine_chunks(), compare(
                table
            )
            is_linked = (link_counts > 0) | (roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"text_id": ids, "links": link_counts, "other": ids.take(roots)}
            ).filter(is_linked)

    return map_batches(
        _partition_and_sort_tiles(tiles, comparison.order),
        process_partition,
        "text_id bigint, links bigint, other bigint",
    )


def _partition_and_sort_tiles(tiles: DataFrame, sort_key: Column) -> DataFrame:
    projected = tiles.select(
        "tile",
        sort_key.alias("order"),
        "text_id",
        "content",
        "copies",
        "is_left",
        "is_right",
    )
    return projected.repartition("tile").sortWithinPartitions(*projected.columns[:3])


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered_batches = []
    for batch in batches:
        if last_tile_start := int(run_offsets(batch["tile"].to_numpy())[-2]):
            yield pa.Table.from_batches([*buffered_batches, batch[:last_tile_start]])
            buffered_batches = []
        buffered_batches.append(batch[last_tile_start:])
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)
