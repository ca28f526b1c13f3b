"""Ingest delivered CSV files of campaign facts, accepting valid rows and quarantining invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import day_of
from meterhouse.functions.money import CENTS_TYPE
from meterhouse.functions.scalars import all_not_null, indicator
from meterhouse.operators.relational import join_dimension, union_by_name
from meterhouse.sinks.batch_tables import AppendTable
from meterhouse.sources.schemas import LOCAL_SALES, SCHEMAS
from meterhouse.sources.streams import FILES_PER_BATCH, create_file_stream_reader
from meterhouse.sources.tables import Source, Tables
from meterhouse.streaming.batches import process_available_batches

ACCEPTED = "accepted"
CURRENCY_CODE_PATTERN = r"\A[A-Z]{3}\z"
DELIVERY_SCHEMA = f"{SCHEMAS['campaign_facts']}, unparsed_record STRING"
DELIVERY_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "columnNameOfCorruptRecord": "unparsed_record",
}


def validate_facts(facts_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each row's first failed validation rule, or ``accepted`` if all pass."""
    known_campaigns_df = campaigns_df.withColumn("known_campaign", F.lit(True))
    outcome = (
        F.when(all_not_null("unparsed_record"), "malformed")
        .when(~all_not_null("campaign_id", "report_date"), "missing_key")
        .when(F.col("known_campaign").isNull(), "unknown_campaign")
        .when(
            ~indicator(F.col("currency_code_id").rlike(CURRENCY_CODE_PATTERN)),
            "bad_currency",
        )
        .when(F.coalesce(LOCAL_SALES, "cost").isNull(), "no_amounts")
        .otherwise(ACCEPTED)
    )
    joined_df = join_dimension(
        facts_df, known_campaigns_df, "campaign_id", "known_campaign", how="left"
    )
    return joined_df.select(*facts_df.columns, outcome.alias("outcome"))


class FactIngestionStore:
    """Output tables for one delivery directory: ``accepted`` facts and a ``quarantine`` with rejection reasons."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self.accepted = AppendTable(
            spark, f"{store}/accepted", SCHEMAS["campaign_facts"]
        )
        self.quarantine = AppendTable(
            spark, f"{store}/quarantine", f"{DELIVERY_SCHEMA}, outcome STRING"
        )

    def load(
        self,
        delivery_dir: str,
        campaigns_df: DataFrame,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        """Incrementally load new files from the directory. A header mismatch fails the load."""
        stream_df = (
            create_file_stream_reader(self.spark, DELIVERY_SCHEMA, files_per_batch)
            .options(**DELIVERY_OPTIONS)
            .csv(delivery_dir)
        )
        process_available_batches(
            validate_facts(stream_df, campaigns_df), self.store, self._store_batch
        )

    def receipt(self) -> DataFrame:
        """Return the stored row count and unconverted cost total per load day and outcome."""
        stored_df = union_by_name(
            [
                self.accepted.read().withColumn("outcome", F.lit(ACCEPTED)),
                self.quarantine.read(),
            ]
        )
        return stored_df.groupBy(day_of("loaded_at").alias("load_day"), "outcome").agg(
            F.count("*").alias("row_count"),
            F.sum("cost").cast(CENTS_TYPE).alias("cost_checksum"),
        )

    def _store_batch(self, validated_df: DataFrame, batch_id: int) -> None:
        validated_df.persist()
        try:
            self.accepted.append(
                batch_id, validated_df.where(F.col("outcome") == ACCEPTED)
            )
            self.quarantine.append(
                batch_id, validated_df.where(F.col("outcome") != ACCEPTED)
            )
        finally:
            validated_df.unpersist()


def ingest_fact_files(
    spark: SparkSession, source: Source, delivery: str, store: str
) -> DataFrame:
    """Ingest new files from the ``delivery`` directory into ``store``, and return control totals for all stored rows."""
    ingestion_store = FactIngestionStore(spark, store)
    ingestion_store.load(delivery, Tables(spark, source).campaigns)
    return ingestion_store.receipt()
