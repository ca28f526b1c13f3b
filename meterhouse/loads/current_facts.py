"""Maintain a deduplicated table with the current fact record for each campaign, ad group and day."""

import hashlib

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import day_of, timestamp_literal, month_start
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators.deliveries import FACT_KEY, precedence
from meterhouse.operators.relational import (
    create_literal_table,
    repartition_by_row_count,
    union_by_name,
)
from meterhouse.sinks.batch_tables import (
    AppendTable,
    KeyedTable,
    build_partition_filter,
)
from meterhouse.sources.schemas import SCHEMAS
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize, generate_output_path, release

CURRENT_SCHEMA = """
    campaign_id BIGINT, ad_group_id BIGINT, report_date DATE, currency_code_id STRING,
    combined_attributed_sales_14_day DECIMAL(18,2), cost DECIMAL(18,2), loaded_at TIMESTAMP_NTZ,
    first_loaded_at TIMESTAMP_NTZ, report_month DATE
"""


class CurrentFacts:
    """The current facts table, partitioned by report month, and a ``quarantine`` for rows with a null key column."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = KeyedTable(
            spark,
            f"{store}/current",
            CURRENT_SCHEMA,
            FACT_KEY,
            partition_by=["report_month"],
        )
        self.quarantine = AppendTable(
            spark, f"{store}/quarantine", SCHEMAS["campaign_facts"]
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("report_month")

    def deliveries(self) -> list[int]:
        """Return the ids of the deliveries already merged, in ascending order."""
        return self.quarantine.batches()

    def apply(
        self,
        delivery_id: int,
        facts_df: DataFrame,
        months_df: DataFrame | None = None,
        row_count: int | None = None,
        null_key_df: DataFrame | None = None,
    ) -> None:
        """Upsert a delivery, skipping it if already merged. Deliveries may overlap and arrive out of order.

        Each optional argument avoids a scan of the facts: ``months_df`` (``report_month`` values) and ``row_count``
        describe the rows with a complete key, and ``null_key_df`` holds the rows to quarantine.
        """
        if delivery_id in self.deliveries():
            return
        valid_df = facts_df.where(all_not_null(*FACT_KEY))
        months_df = (
            valid_df.withColumn("report_month", month_start("report_date"))
            if months_df is None
            else months_df
        )
        changes_df = self._changes(
            valid_df, months_df, valid_df.count() if row_count is None else row_count
        )
        self.table.upsert(self.table.next_batch(), changes_df, is_new=F.col("is_new"))
        # Written last because it also commits the delivery. If the job fails before this, repeating the upsert is a no-op.
        self.quarantine.append(
            delivery_id,
            (
                facts_df.where(~all_not_null(*FACT_KEY))
                if null_key_df is None
                else null_key_df
            ),
        )

    def _changes(
        self, facts_df: DataFrame, months_df: DataFrame, row_count: int
    ) -> DataFrame:
        """Return the inserts and updates for ``row_count`` incoming facts, reading only the ``months_df`` partitions.

        A key's precedence never decreases and its first load time never increases, so superseded row versions don't
        affect the result and everything can be merged in a single shuffle.
        """
        partition_filter = build_partition_filter(months_df, ["report_month"])
        stored_df = self.table.editions(partition_filter).drop("report_month")
        combined_df = union_by_name(
            [
                stored_df.withColumn("is_stored", F.lit(True)),
                facts_df.withColumn("is_stored", F.lit(False)),
            ]
        )
        is_stored = F.col("is_stored")
        return (
            repartition_by_row_count(
                combined_df, stored_df.count() + row_count, *FACT_KEY
            )
            .groupBy(*FACT_KEY)
            .agg(
                F.max(F.when(is_stored, precedence())).alias("stored"),
                F.min(F.when(is_stored, F.col("first_loaded_at"))).alias(
                    "stored_first"
                ),
                F.max(F.when(~is_stored, precedence())).alias("best"),
                F.min(F.when(~is_stored, F.col("loaded_at"))).alias("first"),
            )
            .where("stored IS NULL OR best > stored OR first < stored_first")
            .withColumn("standing", F.greatest("best", "stored"))
            .select(
                *FACT_KEY,
                "standing.*",
                F.least("first", "stored_first").alias("first_loaded_at"),
                month_start("report_date").alias("report_month"),
                F.isnull("stored").alias("is_new"),
            )
        )


def campaign_fact_upsert(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Upsert the facts into the current facts table, one load quarter at a time, and return that table.

    Each delivery id is a fingerprint of the quarter's rows, so a rerun only reprocesses quarters with new rows,
    including late-arriving rows with old timestamps.
    """
    facts_df = Tables(spark, source).campaign_facts
    loaded_at = F.col("loaded_at")
    current_facts = CurrentFacts(
        spark, store or generate_output_path(spark, "current-facts")
    )
    merged_ids = current_facts.deliveries()
    if pending := [
        quarter
        for quarter in _summarize_load_quarters(facts_df)
        if _fingerprint(quarter) not in merged_ids
    ]:
        null_key_df = materialize(
            facts_df.where(
                (loaded_at >= timestamp_literal(pending[0].first_load))
                & ~all_not_null(*FACT_KEY)
            )
        )
        for quarter in pending:
            in_quarter = loaded_at.between(
                timestamp_literal(quarter.first_load),
                timestamp_literal(quarter.last_load),
            )
            months_df = create_literal_table(
                spark,
                [{"report_month": month} for month in quarter.months],
                "report_month DATE",
            )
            # Quarters are disjoint, so only a previous run can have quarantined any of these rows.
            new_null_key_df = null_key_df.where(in_quarter).exceptAll(
                current_facts.quarantine.read(merged_ids).where(in_quarter)
            )
            current_facts.apply(
                _fingerprint(quarter),
                facts_df.where(in_quarter),
                months_df,
                quarter.keyed,
                new_null_key_df,
            )
        release(null_key_df)
    return current_facts.read()


def _summarize_load_quarters(facts_df: DataFrame) -> list[Row]:
    """Summarize each load quarter in order, with the count (``keyed``) and report ``months`` of fully keyed rows."""
    loaded_at = F.col("loaded_at")
    has_complete_key = all_not_null(*FACT_KEY)
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*facts_df.columns, *map(F.isnull, facts_df.columns))
    daily_df = facts_df.groupBy(
        F.trunc(day_of(loaded_at), "quarter").alias("start"), "report_date"
    ).agg(
        F.min(loaded_at).alias("first_load"),
        F.max(loaded_at).alias("last_load"),
        F.sum(row_hash.cast("decimal(20)")).alias("checksum"),
        F.count_if(has_complete_key).alias("keyed"),
    )
    quarterly_df = daily_df.groupBy("start").agg(
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.sum("checksum").alias("checksum"),
        F.sum("keyed").alias("keyed"),
        F.collect_set(F.when(F.col("keyed") > 0, month_start("report_date"))).alias(
            "months"
        ),
    )
    return sorted(quarterly_df.collect())


def _fingerprint(quarter: Row) -> int:
    hash_input = (
        f"{quarter.start} {quarter.first_load} {quarter.last_load} {quarter.checksum}"
    )
    return int.from_bytes(hashlib.sha256(hash_input.encode()).digest()[:7])
