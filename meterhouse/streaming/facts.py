"""Streaming deduplication, currency conversion and load monitoring for campaign facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_CURRENCY
from meterhouse.functions.dates import month_start
from meterhouse.functions.money import sum_columns
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators import ad_spend
from meterhouse.operators.deliveries import arrival_lag, is_late
from meterhouse.operators.relational import (
    broadcast_if_small,
    union_by_name,
    anti_join_null_safe,
)
from meterhouse.plans import billing
from meterhouse.sinks.batch_tables import AppendTable, KeyedTable
from meterhouse.sources.schemas import SCHEMAS
from meterhouse.sources.streams import FILES_PER_BATCH, stream_table
from meterhouse.sources.tables import Tables
from meterhouse.storage import materialize, generate_output_path, release
from meterhouse.streaming.batches import (
    process_available_batches,
    upsert_streaming_totals,
)

ARRIVAL_SCHEMA = (
    f"{SCHEMAS['campaign_facts']}, rate DECIMAL(18,8), kind STRING, month DATE"
)
CONVERTED_SCHEMA = """
    campaign_id BIGINT, ad_group_id BIGINT, report_date DATE, currency_code_id STRING, loaded_at TIMESTAMP_NTZ,
    rate_rows BIGINT, sales DECIMAL(38,10), cost DECIMAL(38,10)
"""
SPAN_SCHEMA = "window_start TIMESTAMP_NTZ, fact_rows BIGINT, late_rows BIGINT, unconvertible_rows BIGINT"


def stream_fact_dedup(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate fact rows, regardless of how far apart the duplicates arrive.

    ``dropDuplicates`` without a watermark would keep every fact in the state store indefinitely. Duplicates share the
    same load time, so each batch only needs an anti-join against the stored partitions for its load months.
    """
    store = store or generate_output_path(spark, "distinct-facts")
    deduplicated_table = AppendTable(
        spark,
        f"{store}/facts",
        f"{SCHEMAS['campaign_facts']}, month DATE",
        partition_by=["month"],
    )

    def append_new_facts(facts: DataFrame, batch_id: int) -> None:
        batch_df = facts.withColumn("month", month_start("loaded_at"))
        deduplicated_table.append(
            batch_id,
            anti_join_null_safe(
                batch_df.distinct(),
                deduplicated_table.read_partitions_of(batch_df),
                facts.columns,
            ),
        )

    process_available_batches(
        stream_table(spark, source, "campaign_facts", files_per_batch),
        store,
        append_new_facts,
    )
    return deduplicated_table.read().drop("month")


def stream_fact_rate_matching(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    currency: str = BILLING_CURRENCY,
) -> DataFrame:
    """Join each fact to every rate for its day and currency, in any arrival order, and sum the converted amounts.

    Rates can arrive arbitrarily late, so a stream-stream join would keep all facts in state under a few hot keys.
    Instead, both streams are stored in a table and joined incrementally: new facts with all rates so far, and earlier
    facts with new rates. A fact's matches within one batch are combined into a single row.
    """
    store = store or generate_output_path(spark, "converted-facts")
    history_table = AppendTable(
        spark, f"{store}/held", ARRIVAL_SCHEMA, partition_by=["kind", "month"]
    )
    converted_table = AppendTable(spark, f"{store}/converted", CONVERTED_SCHEMA)

    def materialize_daily_rates(df: DataFrame) -> DataFrame:
        return materialize(ad_spend.daily_rates(df.where(F.col("kind") == "rate")))

    def convert_facts(df: DataFrame, rates: DataFrame) -> DataFrame:
        return ad_spend.convert_currency(
            df.where(F.col("kind") == "fact").drop("rate"), rates
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(batch_id, batch_df, batch_df.count())
        new_records = history_table.read([batch_id])
        fact_partitions = new_records.where(F.col("kind") == "rate").withColumn(
            "kind", F.lit("fact")
        )
        previous_facts = history_table.read_partitions_of(
            fact_partitions, batches=range(batch_id)
        )
        all_rates = materialize_daily_rates(history_table.read())
        new_rates = materialize_daily_rates(new_records)
        converted_table.append(
            batch_id,
            convert_facts(new_records, all_rates).unionByName(
                convert_facts(previous_facts, new_rates)
            ),
        )
        release(all_rates, new_rates)

    fact_stream = stream_table(spark, source, "campaign_facts", files_per_batch).where(
        all_not_null(*ad_spend.RATE_KEY)
    )
    rate_stream = ad_spend.rates_to(
        stream_table(spark, source, "currency_conversions", files_per_batch), currency
    )
    combined_stream = union_by_name(
        [
            fact_stream.withColumn("kind", F.lit("fact")),
            rate_stream.withColumn("kind", F.lit("rate")),
        ]
    )
    process_available_batches(
        combined_stream.withColumn("month", month_start("report_date")),
        store,
        process_batch,
    )
    matched_pairs = F.sum("rate_rows").alias("matched_pairs")
    return (
        converted_table.read()
        .groupBy(*ad_spend.RATE_KEY)
        .agg(matched_pairs, *sum_columns("sales", "cost"))
    )


def stream_load_monitor(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count all facts, late facts and facts without a usable exchange rate over sliding windows of load time."""
    store = store or generate_output_path(spark, "load-monitor")
    metrics_table = KeyedTable(spark, f"{store}/spans", SPAN_SCHEMA, ["window_start"])
    rates = billing.get_exchange_rates(Tables(spark, source))
    counts = (
        stream_table(spark, source, "campaign_facts", files_per_batch)
        .join(broadcast_if_small(rates, rates.count()), ad_spend.RATE_KEY, "left")
        .groupBy(
            F.window("loaded_at", window_duration, slide_duration).start.alias(
                "window_start"
            )
        )
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(is_late(arrival_lag())).alias("late_rows"),
            F.count_if(F.col("rate").isNull()).alias("unconvertible_rows"),
        )
    )
    upsert_streaming_totals(counts, store, metrics_table)
    return metrics_table.read()
