"""Validate the product version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_MONTHS
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators import metering
from meterhouse.operators.period_sets import explode_periods
from meterhouse.operators.relational import join_dimension, join_totals, union_by_name
from meterhouse.periods import Periods
from meterhouse.plans import usage
from meterhouse.sinks.plain_tables import replace_table
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize, generate_output_path, release


def diagnose_versions(versions_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Deduplicate version rows, adding an occurrence count (``copies``) and a list of failed checks (``problems``)."""
    deduped_df = versions_df.groupBy(*versions_df.columns).agg(
        F.count("*").alias("copies")
    )
    reused_ids_df = (
        deduped_df.groupBy("version_id")
        .agg(F.count("*").alias("id_uses"))
        .where(F.col("id_uses") > 1)
    )
    segment_lookup_df = segments_df.withColumn("known_segment", F.lit(True))
    joined_df = join_totals(deduped_df, reused_ids_df, "version_id", how="left")
    joined_df = join_dimension(
        joined_df, segment_lookup_df, "segment_id", "known_segment", how="left"
    )
    created_at = F.col("created_at")
    inactive_at = F.col("inactive_at")
    paused_at = F.col("paused_at")
    checks = {
        "missing_value": ~all_not_null(
            "version_id", "segment_id", "product_id", "created_at"
        ),
        "unknown_segment": all_not_null("segment_id") & F.col("known_segment").isNull(),
        "empty_lifetime": inactive_at <= created_at,
        "pause_outside_lifetime": (paused_at < created_at) | (paused_at > inactive_at),
        "repeated_row": F.col("copies") > 1,
        "reused_version_id": all_not_null("id_uses"),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    return joined_df.select(*versions_df.columns, problems.alias("problems"), "copies")


def version_history_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split version rows into ``clean`` and ``quarantine`` tables and return the quarantine table.

    A rerun overwrites both tables. The quarantine has one row per failed check for each distinct invalid row.
    """
    tables = Tables(spark, source)
    output = output or generate_output_path(spark, "version-validation")
    columns = tables.segment_versions.columns
    checked_df = materialize(
        diagnose_versions(tables.segment_versions, tables.segments)
    )
    invalid_df = checked_df.select(
        *columns, F.explode("problems").alias("problem"), "copies"
    )
    replace_table(
        checked_df.where(F.size("problems") == 0).select(*columns), f"{output}/clean"
    )
    quarantine_df = replace_table(invalid_df, f"{output}/quarantine")
    release(checked_df)
    return quarantine_df


def voiding_versions(
    spark: SparkSession, source: Source, periods: Periods = BILLING_MONTHS
) -> DataFrame:
    """Return version rows whose null id voids every tenant's usage for a period. Fix these before invoicing.

    Each row is labeled ``removed_without_product`` or ``baseline_without_id`` for the affected period.
    """
    timelines_df = usage.build_timelines(Tables(spark, source), periods)
    null_product_df = timelines_df.where("product_id IS NULL").withColumnRenamed(
        "removed", "voided"
    )
    null_version_df = metering.get_oldest_migrated_versions(timelines_df).where(
        "version_id IS NULL"
    )
    invalid_df = union_by_name(
        [
            null_product_df.withColumn("problem", F.lit("removed_without_product")),
            null_version_df.withColumns(
                {"voided": F.col("baseline"), "problem": F.lit("baseline_without_id")}
            ),
        ]
    )
    columns = [
        "organization_id",
        "segment_id",
        "version_id",
        "product_id",
        "created_at",
        "inactive_at",
    ]
    return (
        explode_periods(invalid_df, periods, "voided")
        .select("period", "problem", *columns)
        .distinct()
    )
