"""Parquet tables with atomic, idempotent batch writes.

Each batch attempt writes to its own directory and commits by adding a completion marker. Readers see only committed
directories, so a job can fail at any point and safely retry the batch. Files are never overwritten or deleted.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.operators.relational import (
    cast_to_schema,
    create_literal_table,
    union_by_name,
    tasks_for,
)
from meterhouse.storage import FileSystem

COMPLETION_MARKER = "_COMPLETE"
NUM_BUCKETS = 16


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a filter on the partition values in ``df``, using literals to enable partition pruning."""
    partition_values = df.select(*partition_by).distinct().collect()
    return reduce(
        and_,
        (
            F.col(name).isin({row[name] for row in partition_values})
            for name in partition_by
        ),
    )


def compute_bucket(key: str, num_buckets: int) -> Column:
    """Hash ``key`` into a ``bucket`` partition column, so a batch with few keys scans few partitions.

    The number of buckets must not change after a store is created.
    """
    return F.pmod(F.hash(key), F.lit(num_buckets)).alias("bucket")


def _build_null_safe_condition(join_keys: Sequence[str]) -> str:
    return " AND ".join(f"old.{name} <=> new.{name}" for name in join_keys)


class AppendTable:
    """An append-only table written in batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self._files = FileSystem(spark, folder)

    def batches(self) -> list[int]:
        return sorted(self._complete())

    def append(self, batch_id: int, df: DataFrame, row_count: int = 0) -> None:
        """Write a batch, unless it is already committed.

        Each write task sorts its rows by partition. If ``row_count`` is given, a large batch is first range-partitioned
        into evenly sized, bounded tasks that each cover one or a few table partitions.
        """
        if self._files.glob(
            f"{self.folder}/batch={batch_id}/attempt=*/{COMPLETION_MARKER}"
        ):
            return
        attempt_path = f"{self.folder}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
        if num_tasks := tasks_for(self.spark, row_count):
            df = df.repartitionByRange(
                num_tasks, *self.partition_by, F.hash(*df.columns)
            )
        elif "bucket" in self.partition_by:
            # Rebalance to avoid small files: otherwise every task writes a file to every bucket.
            df = df.hint("rebalance", *self.partition_by)
        cast_to_schema(df, self.schema).write.partitionBy(*self.partition_by).parquet(
            attempt_path
        )
        self._files.touch(f"{attempt_path}/{COMPLETION_MARKER}")

    def read(
        self, batches: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all by default. If ``numbered`` is set, include the ``batch`` column."""
        committed = self._complete()
        batch_schema = f"{self.schema}, batch BIGINT"
        paths = [
            committed[batch]
            for batch in (committed if batches is None else batches)
            if batch in committed
        ]
        if paths:
            df = (
                self.spark.read.schema(batch_schema)
                .option("basePath", self.folder)
                .parquet(*paths)
            )
        else:
            df = create_literal_table(self.spark, [], batch_schema)
        return df.select(
            *StructType.fromDDL(batch_schema if numbered else self.schema).names
        )

    def read_partitions_of(
        self, df: DataFrame, batches: Sequence[int] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but pruned to the partition values in ``df``."""
        if not (self.batches() if batches is None else batches):
            return self.read([])
        return self.read(batches).where(build_partition_filter(df, self.partition_by))

    def _complete(self) -> dict[int, str]:
        markers = sorted(
            file.path
            for file in self._files.glob(
                f"{self.folder}/batch=*/attempt=*/{COMPLETION_MARKER}"
            )
        )
        matches = (
            re.fullmatch(rf"(.*/batch=(\d+)/attempt=\w+)/{COMPLETION_MARKER}", marker)
            for marker in markers
        )
        return {int(match[2]): match[1] for match in matches}


class KeyedTable:
    """A merge-on-read table with one row per key, supporting batched inserts, updates and deletes.

    Each batch stores only its changes. A full snapshot is written every ``snapshot_every`` batches, which limits the
    number of batches a reader has to merge on top of a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 24,
    ):
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = partition_by
        self.snapshot_every = snapshot_every
        self._changes = AppendTable(
            spark,
            f"{folder}/changes",
            f"{schema}, change STRING",
            [*partition_by, "change"],
        )
        self._snapshots = AppendTable(
            spark, f"{folder}/snapshots", schema, partition_by
        )

    def batches(self) -> list[int]:
        return self._changes.batches()

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current rows. ``where`` prunes files and must only use columns that are immutable for a key."""
        where = F.lit(True) if where is None else where
        snapshot, deltas = self._since_snapshot()
        df = self._written(snapshot, deltas).where(where)
        # Only updates and deletes supersede a row, and the table's first batch has no earlier rows to supersede.
        changes_df = self._changes.read(
            deltas if snapshot else deltas[1:], numbered=True
        ).where("change != 'insert'")
        is_superseded = (
            f"{_build_null_safe_condition(self.key)} AND old.batch < new.batch"
        )
        current_df = df.alias("old").join(
            changes_df.where(where).alias("new"), F.expr(is_superseded), "left_anti"
        )
        return current_df.select(*self.columns)

    def editions(self, where: Column) -> DataFrame:
        """Like :meth:`read`, but include row versions superseded since the last snapshot, which avoids a shuffle."""
        return self._written(*self._since_snapshot()).where(where).select(*self.columns)

    def changed(self, batch_id: int) -> DataFrame:
        """Return the keys that a batch inserted, updated or deleted."""
        return self._changes.read([batch_id]).select(*self.key)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        withdraw: Column | bool = False,
        is_new: Column | bool = False,
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys for which ``withdraw`` is true.

        Use ``is_new`` to flag keys that are known not to be in the table yet, which makes reads cheaper.
        """
        change_type = (
            F.when(F.lit(withdraw), "withdraw")
            .when(F.lit(is_new), "insert")
            .otherwise("update")
        )
        self._changes.append(batch_id, df.withColumn("change", change_type))
        _, deltas = self._since_snapshot()
        if len(deltas) >= self.snapshot_every:
            self._snapshots.append(deltas[-1], self.read())

    def replace(self, batch_id: int, scope_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows that match ``scope_df`` with ``df``, writing only the differences.

        ``scope_df`` holds a subset of the key columns, including the partition columns. Only its partitions are read.
        """
        if not self.batches():
            self.upsert(batch_id, df)
            return
        current_df = self.read(
            where=(
                build_partition_filter(scope_df, self.partition_by)
                if self.partition_by
                else None
            )
        )
        matched_df = current_df.alias("old").join(
            scope_df.alias("new"),
            F.expr(_build_null_safe_condition(scope_df.columns)),
            "left_semi",
        )
        value_struct = F.struct(
            *(name for name in self.columns if name not in self.key)
        )
        old_df, new_df = (
            side.select(F.struct(*self.key).alias("key"), value_struct)
            for side in (matched_df, df)
        )
        diff_df = (
            old_df.toDF("key", "old")
            .join(new_df.toDF("key", "new"), "key", "full")
            .where("NOT old <=> new")
        )
        self.upsert(
            batch_id,
            diff_df.select("*", "key.*", "new.*"),
            withdraw=F.isnull("new"),
            is_new=F.isnull("old"),
        )

    def _written(self, snapshot: list[int], deltas: list[int]) -> DataFrame:
        upserts_df = self._changes.read(deltas, numbered=True).where(
            "change != 'withdraw'"
        )
        return union_by_name(
            [upserts_df, self._snapshots.read(snapshot, numbered=True)]
        )

    def _since_snapshot(self) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the batches committed after it."""
        snapshot = self._snapshots.batches()[-1:]
        return snapshot, [
            batch for batch in self.batches() if not snapshot or batch > snapshot[0]
        ]
