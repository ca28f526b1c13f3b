"""Sharding with a consistent-hash ring, virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018): a key is assigned to the
first virtual node clockwise whose shard has spare capacity. Keys are assigned in ring order, so those between two
virtual nodes have consecutive ranks, and their count alone determines which ranks overflow. Spark ranks the keys; the
ring traversal on the driver needs only one count per virtual node.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.running import add_running_totals
from meterhouse.storage import materialize, release


@dataclass(frozen=True)
class HashRing:
    """A ring whose shards may exceed the mean load by the fraction ``slack``. At 0, loads differ by at most one row."""

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs at least one shard and one virtual node, and no negative slack"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return (position, shard) for each virtual node in ring order. Adding shards doesn't move existing nodes."""

        def hash_node(shard: int, replica: int) -> int:
            return int.from_bytes(
                hashlib.sha256(f"{shard}/{replica}".encode()).digest()[:8], signed=True
            )

        replicas = range(self.virtual_nodes)
        return sorted(
            (hash_node(shard, replica), shard)
            for shard in range(self.shards)
            for replica in replicas
        )

    def capacities(self, num_keys: int) -> list[int]:
        if self.slack:
            return [ceil(num_keys * (1 + self.slack) / self.shards)] * self.shards
        return [
            num_keys // self.shards + (shard < num_keys % self.shards)
            for shard in range(self.shards)
        ]

    def place(self, arc_sizes: Mapping[int, int]) -> list[tuple[int, int, int]]:
        """Return (first rank, shard, first slot) for each run of consecutive keys, given each arc's key count."""
        node_shards = [shard for _, shard in self.nodes()]
        capacities = self.capacities(sum(arc_sizes.values()))
        runs, loads, rank = [], [0] * self.shards, 0
        for node, remaining in sorted(arc_sizes.items()):
            while remaining:
                shard = node_shards[node % len(node_shards)]
                if run_length := min(remaining, capacities[shard] - loads[shard]):
                    runs.append((rank, shard, loads[shard]))
                    loads[shard] += run_length
                node = node + 1
                rank = rank + run_length
                remaining = remaining - run_length
        return runs


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    The result is independent of input order and partitioning. Null keys are treated like any other key. Rows with
    duplicate keys each get a slot, ordered by content hash, and overflow like other rows, so loads stay bounded
    under key skew. All columns are shuffled; pass only those you need.
    """
    position = F.xxhash64(key).alias("position")
    hashed = materialize(
        df.select(
            F.struct("*").alias("row"),
            position,
            F.monotonically_increasing_id().alias("n"),
        )
    )
    arc = _count_below([position for position, _ in ring.nodes()], F.col("position"))
    runs = ring.place(dict(hashed.groupBy(arc.alias("arc")).count().collect()))
    first_ranks, shards, first_slots = (
        [run[field] for run in runs] for field in range(3)
    )

    with_tiebreaker = hashed.withColumn(
        "content", F.xxhash64(F.col("row").cast("string"))
    )
    ranked = add_running_totals(
        with_tiebreaker, [], ["position", "content", "n"], keys_so_far=F.lit(1)
    )
    release(hashed)
    with_run_index = ranked.withColumn(
        "run", _count_below(first_ranks, F.col("keys_so_far")) - 1
    )
    first_rank, shard, first_slot = (
        F.get(_bigint_array_literal(values), "run")
        for values in (first_ranks, shards, first_slots)
    )
    slot = first_slot + F.col("keys_so_far") - 1 - first_rank
    output_row = (
        F.col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return with_run_index.select(output_row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are less than ``value``, using binary search."""
    sorted_array = _bigint_array_literal(sorted_values)
    steps = [1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_array, count + step) < value, count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
