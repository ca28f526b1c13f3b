"""Iterative broadcast join: join a large table to a dimension of a few million rows without shuffling the table.

The dimension is broadcast one batch at a time, and the table is scanned once per batch. This is worthwhile only when
the result is much smaller than the joined data and there are few batches. Larger dimensions use a regular join.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.relational import BROADCAST_ROWS, tasks_for
from meterhouse.storage import materialize, materialize_partitioned, release

MAX_PASSES = 8


def should_broadcast_in_passes(
    table: DataFrame, dimension: DataFrame, count: int | None = None
) -> bool:
    """Return whether to use an iterative broadcast join.

    Broadcasts must be enabled, the table must be large and file-backed, and the dimension must fit in ``MAX_PASSES``
    batches. Pass ``count`` to avoid counting the table's rows.
    """
    spark = table.sparkSession
    return (
        not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
        and bool(table.inputFiles())
        and tasks_for(spark, table.count() if count is None else count) is not None
        and dimension.count() <= MAX_PASSES * BROADCAST_ROWS
    )


def materialize_in_passes(
    dimension: DataFrame, transform: Callable[[DataFrame], DataFrame], apart: str = ""
) -> list[DataFrame]:
    """Apply ``transform`` to each broadcast batch of a narrow dimension and materialize the results.

    Batches are roughly equal range partitions over the dimension's columns, in column order. They run sequentially
    so that only one broadcast is in use at a time. ``apart`` optionally names a boolean column to partition the
    results by, for readers that filter on it.
    """

    def materialize_batch(batch: DataFrame) -> DataFrame:
        result = transform(F.broadcast(batch))
        return (
            materialize_partitioned(result, apart, "zstd")
            if apart
            else materialize(result, "zstd")
        )

    num_passes = ceil(dimension.count() / BROADCAST_ROWS)
    if num_passes <= 1:
        return [materialize_batch(dimension)]
    partitioned = dimension.repartitionByRange(num_passes, *dimension.columns)
    with_batch_id = materialize(partitioned.withColumn("slice", F.spark_partition_id()))
    batches = (
        with_batch_id.where(F.col("slice") == batch_id).drop("slice")
        for batch_id in range(num_passes)
    )
    results = [materialize_batch(batch) for batch in batches]
    release(with_batch_id)
    return results
