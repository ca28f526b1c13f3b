"""Split the source tables into active data and an archive of closed tenants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.scalars import all_not_null, indicator, or_zero
from meterhouse.operators import hierarchies
from meterhouse.operators.relational import union_by_name
from meterhouse.session import run_concurrently
from meterhouse.sinks.plain_tables import replace_table
from meterhouse.sources.tables import Source, Tables, get_table_path
from meterhouse.storage import materialize, generate_output_path, release


def closed_tenant_archive(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write ``kept`` and ``archived`` splits of every tenant table, and return each split's row count and id checksum.

    An organization and everything it owns are archived if it is disabled, locked, and not a direct or indirect agency
    of any open organization. An ad profile and its campaigns and facts are archived once all its links are. Every row
    is written unchanged to exactly one split. Source tables are not modified, and a rerun overwrites both splits.
    """
    output = output or generate_output_path(spark, "tenant-archive")
    flagged_tables = mark_archived(Tables(spark, source))

    def split_table(table_name: str) -> DataFrame:
        flagged_df = materialize(flagged_tables[table_name])
        splits = {
            "kept": flagged_df.where("NOT archived"),
            "archived": flagged_df.where("archived"),
        }
        summaries = [
            _summarize_table(
                replace_table(
                    df.drop("archived"), get_table_path(f"{output}/{split}", table_name)
                ),
                table_name,
                split,
            )
            for split, df in splits.items()
        ]
        release(flagged_df)
        return union_by_name(summaries)

    return union_by_name(run_concurrently(spark, split_table, list(flagged_tables)))


def mark_archived(tables: Tables) -> dict[str, DataFrame]:
    """Return each tenant table with a boolean ``archived`` column, keyed by table name."""
    archived_orgs_df = _archived_organizations(tables.organizations)
    holder_org_id = F.when(F.col("holder_type") == "organization", F.col("holder_id"))
    flagged_tables = {
        "organizations": _with_archived_flag(
            tables.organizations, F.col("id"), archived_orgs_df
        ),
        "permission_grants": _with_archived_flag(
            tables.permission_grants, holder_org_id, archived_orgs_df
        ),
    }
    for table_name in (
        "segments",
        "account_integrations",
        "keyword_subscriptions",
        "org_resources",
    ):
        flagged_tables[table_name] = _with_archived_flag(
            tables[table_name], F.col("organization_id"), archived_orgs_df
        )

    def cascade_flag(child: str, foreign_key: str, parent: str) -> None:
        flagged_tables[child] = _with_archived_flag(
            tables[child],
            F.col(foreign_key),
            materialize(flagged_tables[parent].where("archived").select("id")),
        )

    cascade_flag("segment_versions", "segment_id", "segments")
    cascade_flag(
        "integration_profiles", "account_integration_id", "account_integrations"
    )
    profile_flags_df = (
        flagged_tables["integration_profiles"]
        .groupBy("profile_id")
        .agg(F.bool_and("archived").alias("archived"))
    )
    archived_profiles_df = materialize(
        profile_flags_df.where("archived").select("profile_id")
    )
    flagged_tables["ad_profiles"] = _with_archived_flag(
        tables.ad_profiles, F.col("id"), archived_profiles_df
    )
    flagged_tables["campaigns"] = _with_archived_flag(
        tables.campaigns, F.col("profile_id"), archived_profiles_df
    )
    cascade_flag("campaign_facts", "campaign_id", "campaigns")
    return flagged_tables


def _archived_organizations(organizations_df: DataFrame) -> DataFrame:
    is_closed = indicator(~F.col("enabled") & (F.col("locked") == 1))
    closed_df = organizations_df.where(is_closed).selectExpr(
        "id AS node", "agency_id AS above"
    )
    referenced_df = hierarchies.reachable_nodes(
        closed_df, organizations_df.where(~is_closed).selectExpr("agency_id AS node")
    )
    return materialize(
        closed_df.join(referenced_df, "node", "left_anti").select("node")
    )


def _with_archived_flag(
    df: DataFrame, join_key: Column, archived_ids_df: DataFrame
) -> DataFrame:
    joined_df = df.join(
        archived_ids_df.toDF("archived"), join_key == F.col("archived"), "left"
    )
    return joined_df.withColumn("archived", all_not_null("archived"))


def _summarize_table(df: DataFrame, table_name: str, split: str) -> DataFrame:
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(split).alias("side"),
        F.count("*").alias("row_count"),
        or_zero(F.sum(df[0].cast("decimal(38,0)"))).alias("id_checksum"),
    )
