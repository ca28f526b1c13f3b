"""Running totals and ranks over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.relational import union_by_name
from meterhouse.storage import materialize_with_metric


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column] = F.sum,
    **measures: Column,
) -> DataFrame:
    """Add a per-key running total of each named measure, including the current row. Summing 1 gives row numbers.

    A plain window would sort all of a key's rows in one task. Instead, rows are range-partitioned and each partition
    is summed independently, starting from an offset that holds the key's total over the preceding partitions.
    Materializing the partitions gives both passes the same boundaries. Use ``agg_func=F.max`` for running maxima.
    """
    range_partitioned = df.withColumns(measures).repartitionByRange(*keys, *order_by)
    materialized, max_partition_id = materialize_with_metric(
        range_partitioned.withColumn("slice", F.spark_partition_id()), F.max("slice")
    )

    # For each key, this window processes at most one row per range partition.
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(*keys, "slice")
        .agg(*(agg_func(name).alias(name) for name in measures))
        .withColumns({name: agg_func(name).over(offset_window) for name in measures})
        .dropna(how="all", subset=list(measures))
        .withColumn("is_balance", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(F.desc_nulls_last("is_balance"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = union_by_name([materialized, offsets]).repartitionById(
        max_partition_id + 1, "slice"
    )
    totals = with_offsets.withColumns(
        {name: agg_func(name).over(running_window) for name in measures}
    )
    return totals.where(F.col("is_balance").isNull()).drop("slice", "is_balance")


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1. Spark applies the per-key limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
