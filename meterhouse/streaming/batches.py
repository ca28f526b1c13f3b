"""Write streaming micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterhouse.sinks.batch_tables import KeyedTable


def process_available_batches(
    stream: DataFrame,
    store: str,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available data, then stop.

    If interrupted mid-batch, Spark replays that batch with the same rows and batch ID. The tables in
    :mod:`meterhouse.sinks.batch_tables` commit each batch ID only once, so replays are idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store}/checkpoint"
    )
    writer.foreachBatch(apply_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def upsert_streaming_totals(totals: DataFrame, store: str, table: KeyedTable) -> None:
    """Upsert a streaming aggregation into a table, writing only the keys that each batch changes."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # The batch is already committed, but its rows must still be consumed to advance the aggregation state.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, updates)

    process_available_batches(totals, store, upsert_batch, output_mode="update")
