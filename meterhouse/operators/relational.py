"""Generic DataFrame helpers for joins, unions and partitioning."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from meterhouse.functions.dates import day_of, start_of_day
from meterhouse.periods import Days

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000
# Target row count per task for aggregations and sorts.
ROWS_PER_TASK = 400_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema in order and cast them to their declared types."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return rows.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in column_types.items()
        )
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as settings or file labels, that is read without a Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(rows, default=str)), ArrayType(StructType.fromDDL(schema))
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(parsed))
        .where(F.lit(bool(rows)))
    )


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if ``count`` narrow rows fit within ``BROADCAST_ROWS``, otherwise a sort-merge join."""
    return rows.hint("broadcast" if count <= BROADCAST_ROWS else "merge")


def tasks_for(spark: SparkSession, count: int) -> int | None:
    """Return the number of tasks to use for ``count`` rows, or ``None`` if they fit in a single task."""
    if count <= ROWS_PER_TASK:
        return None
    return max(ceil(count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_row_count(
    rows: DataFrame, count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated row ``count``.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to aggregate or sort them.
    Later aggregations and windows over these keys, or a superset, reuse this shuffle. Small inputs are left unchanged.
    """
    num_partitions = tasks_for(rows.sparkSession, count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, allowing Spark to split skewed keys across tasks.

    By default Spark skips skew join optimization if the next step could reuse the join's partitioning. Returning the
    join keys as new expressions prevents that reuse.
    """
    condition = F.expr(" AND ".join(f"{key} = entry_{key}" for key in keys))
    joined = rows.join(
        lookup.withColumnsRenamed({key: f"entry_{key}" for key in keys}), condition, how
    )
    non_key_columns = [
        name for name in (*rows.columns, *lookup.columns) if name not in keys
    ]
    return joined.selectExpr(
        *(f"coalesce({key}, entry_{key}) AS {key}" for key in keys), *non_key_columns
    )


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add ``columns`` from a dimension table by joining its ``id`` to the foreign key ``key``."""
    return join_lookup(rows, dimension.selectExpr(f"id AS {key}", *columns), [key], how)


def join_totals(
    rows: DataFrame, totals: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates to each row, avoiding a window that would process each key in a single task.

    Spark only splits a skewed key if both join sides come directly from a shuffle, so the totals are rebalanced.
    """
    return join_lookup(rows, totals.hint("rebalance"), keys, how)


def join_metrics(rows: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left join metrics on ``organization_id`` and, where present, ``period``. Missing metrics stay null."""
    for metric in metrics:
        rows = rows.join(
            metric,
            [key for key in ("period", "organization_id") if key in metric.columns],
            "left",
        )
    return rows


def merge_measures(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Merge DataFrames into one row per key using each column's maximum, emulating a full outer join in one shuffle."""
    rows = union_by_name(dfs)
    return rows.groupBy(*keys).agg(
        *(F.expr(f"max({name}) AS {name}") for name in rows.columns if name not in keys)
    )


def filter_at_midnights(rows: DataFrame, ts_col: str, days: Days) -> DataFrame:
    """Keep rows whose ``ts_col`` is exactly midnight on one of ``days``, and add that date as ``period``."""
    is_midnight = F.col(ts_col) == start_of_day(day_of(ts_col))
    return rows.where(F.col(ts_col).between(days.lo, days.hi) & is_midnight).withColumn(
        "period", day_of(ts_col)
    )


def convert_period_to_timestamp(rows: DataFrame, name: str) -> DataFrame:
    """Convert the ``period`` date column to a midnight timestamp and rename it to ``name``."""
    return rows.withColumn("period", start_of_day("period")).withColumnRenamed(
        "period", name
    )


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``other`` on ``columns``, using null-safe equality."""
    conditions = [
        F.col(f"kept.{name}").eqNullSafe(F.col(f"other.{name}")) for name in columns
    ]
    return rows.alias("kept").join(other.alias("other"), conditions, "left_anti")
