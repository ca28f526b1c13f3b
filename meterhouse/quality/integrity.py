"""Audit referential integrity by counting orphaned foreign keys. The reports silently drop orphaned rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.scalars import all_not_null
from meterhouse.operators.relational import create_literal_table, union_by_name
from meterhouse.sources.tables import Source, Tables

# (child table, foreign key column, parent table). Each column references the parent's ``id``.
FOREIGN_KEYS = (
    ("organizations", "agency_id", "organizations"),
    ("segments", "organization_id", "organizations"),
    ("segment_versions", "segment_id", "segments"),
    ("account_integrations", "organization_id", "organizations"),
    ("integration_profiles", "account_integration_id", "account_integrations"),
    ("integration_profiles", "profile_id", "ad_profiles"),
    ("campaigns", "profile_id", "ad_profiles"),
    ("campaign_facts", "campaign_id", "campaigns"),
    ("keyword_subscriptions", "organization_id", "organizations"),
    ("org_resources", "organization_id", "organizations"),
)


def reference_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count total rows, null rows, orphaned rows and distinct orphaned ids for each foreign key.

    Values are pre-aggregated before the lookup, and all foreign keys share one aggregation and one join.
    """
    tables = Tables(spark, source)
    parents = sorted({parent for _, _, parent in FOREIGN_KEYS})
    fk_values_df = union_by_name(
        tables[table].selectExpr(
            f"{index} AS key", f"{parents.index(parent)} AS target", f"{column} AS id"
        )
        for index, (table, column, parent) in enumerate(FOREIGN_KEYS)
    )
    parent_ids_df = union_by_name(
        tables[parent].select(
            F.lit(index).alias("target"), "id", F.lit(True).alias("known")
        )
        for index, parent in enumerate(parents)
    )
    row_count = F.col("count")
    is_orphan = all_not_null("id") & F.col("known").isNull()
    metrics_df = (
        fk_values_df.groupBy("key", "target", "id")
        .count()
        .join(parent_ids_df, ["target", "id"], "left")
        .groupBy("key")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.col("id").isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )
    fk_rows = [
        {"key": i, "table_name": table, "column_name": name}
        for i, (table, name, _) in enumerate(FOREIGN_KEYS)
    ]
    foreign_keys_df = create_literal_table(
        spark, fk_rows, "key INT, table_name STRING, column_name STRING"
    )
    return foreign_keys_df.join(metrics_df, "key", "left").drop("key").fillna(0)
