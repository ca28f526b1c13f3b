"""Build the twelve source tables from the application's 22 normalized relations.

Use this to run reports directly against the application database or its extracts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.relational import join_dimension, union_by_name
from meterhouse.session import run_concurrently
from meterhouse.sources.database import Database
from meterhouse.sources.schemas import LOCAL_SALES
from meterhouse.sources.tables import (
    MissingSourceError,
    conform_to_schema,
    find_missing_inputs,
    read_raw_table,
)

ReadRelation = Callable[[str], DataFrame]

# The columns the reports require from each relation. Database reads are partitioned on the first column.
RELATIONS = {
    "organization": (
        "id",
        "name",
        "salesforce_id",
        "agency_id",
        "enabled",
        "locked",
        "created_date",
        "asin_cap",
        "sov_keyword_cap",
        "ad_account_cap",
        "dashboard_cap",
        "user_cap",
    ),
    "permission": ("id", "codename"),
    "organization_permissions": ("organization_id", "permission_id"),
    "organizationgroup_permissions": ("organizationgroup_id", "permission_id"),
    "organization_members": ("organization_id",),
    "segment": ("id", "organization_id", "enabled", "is_demo", "legacy_segment_id"),
    "segment_version": (
        "version_id",
        "segment_id",
        "product_id",
        "created_at",
        "inactive_at",
        "paused_at",
    ),
    "account_integration": ("id", "organization_id", "active_int", "updated_at"),
    "account_integration_profiles": (
        "account_integration_id",
        "profile_id",
        "status",
        "selected_status",
        "updated_at",
    ),
    "profile": ("id", "country_code"),
    "campaign": ("id", "profile_id"),
    "dsp_advertiser": ("id", "profile_id"),
    "campaign_fact": (
        "report_date",
        "campaign_id",
        "currency_code_id",
        LOCAL_SALES,
        "cost",
    ),
    "calendar": ("date",),
    "currency_conversion": ("date", "from_currency_id", "to_currency_id", "rate"),
    "automation_task": (
        "organization_id",
        "enabled_int",
        "capability_id",
        "updated_at",
    ),
    "seller_central_account": ("id", "integration_type", "country", "region"),
    "seller_central_account_integration": (
        "organization_id",
        "seller_central_account_id",
        "updated_at",
    ),
    "sov_keyword": ("id", "platform_managed"),
    "sov_keyword_subscription": (
        "organization_id",
        "keyword_id",
        "subscription_state",
        "updated_date",
    ),
    "rulebook": ("organization_id", "updated_at"),
    "dashboard": ("organization_id", "updated_at"),
}
MONEY_COLUMNS = (LOCAL_SALES, "cost", "rate")


@dataclass(frozen=True)
class Naming:
    """Overrides for a deployment whose schema differs from ``RELATIONS``, keyed by the canonical names used there."""

    tables: Mapping[str, str] = field(default_factory=dict)
    """The physical table name for each relation."""
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    """The physical column names for each relation."""
    decimals: Mapping[str, str] = field(default_factory=dict)
    """The type to cast an amount or ``rate`` to, such as ``decimal(18,4)``. Defaults to its source decimal type."""


def read_relations(
    spark: SparkSession, source: str | Database, overrides: Naming = Naming()
) -> dict[str, DataFrame]:
    """Build a batch job source from a database or a directory of relations. Fail fast on missing tables or columns."""
    column_maps = {
        relation: {
            name: overrides.columns.get(relation, {}).get(name, name) for name in names
        }
        for relation, names in RELATIONS.items()
    }
    table_names = {
        relation: overrides.tables.get(relation, relation) for relation in RELATIONS
    }

    def find_table(table: str) -> DataFrame | None:
        return (
            source.find(spark, table)
            if isinstance(source, Database)
            else read_raw_table(spark, source, table)
        )

    raw_dfs = dict(
        zip(
            table_names, run_concurrently(spark, find_table, list(table_names.values()))
        )
    )
    missing = [
        find_missing_inputs(table_names[name], df, column_maps[name].values())
        for name, df in raw_dfs.items()
    ]
    if any(missing):
        raise MissingSourceError(item for items in missing for item in items)

    def read_relation(relation: str) -> DataFrame:
        df, column_map = raw_dfs[relation], column_maps[relation]
        if isinstance(source, Database):
            df = source.read(
                spark, table_names[relation], column_map[RELATIONS[relation][0]]
            )
        df = df.withColumnsRenamed(
            {physical: canonical for canonical, physical in column_map.items()}
        )
        return df.withColumns(
            {
                name: _as_decimal(df, name, overrides)
                for name in MONEY_COLUMNS
                if name in column_map
            }
        )

    return build_source_from_relations(read_relation)


def _as_decimal(df: DataFrame, name: str, overrides: Naming) -> Column:
    if name in overrides.decimals:
        return F.col(name).cast(overrides.decimals[name])
    if dict(df.dtypes)[name] in ("float", "double", "string"):
        raise ValueError(
            f"{name} isn't stored as a decimal; name the decimal type that holds it without rounding"
        )
    return F.col(name)


def build_source_from_relations(read: ReadRelation) -> dict[str, DataFrame]:
    """Build a batch job source using a function that reads a relation by name."""
    tables = {
        "organizations": read("organization"),
        "permission_grants": _read_permission_grants(read),
        "segments": read("segment"),
        "segment_versions": read("segment_version"),
        "account_integrations": read("account_integration"),
        "integration_profiles": read("account_integration_profiles"),
        "ad_profiles": _read_ad_profiles(read),
        "campaigns": read("campaign"),
        "campaign_facts": _read_campaign_facts(read),
        "currency_conversions": read("currency_conversion").withColumnRenamed(
            "date", "rate_date"
        ),
        "keyword_subscriptions": join_dimension(
            read("sov_keyword_subscription"),
            read("sov_keyword"),
            "keyword_id",
            "platform_managed",
            how="left",
        ),
        "org_resources": _read_org_resources(read),
    }
    # The reports count advertisers from these rows, which avoids collecting them into an array per profile.
    advertisers_df = read("dsp_advertiser").selectExpr(
        "bigint(profile_id) AS profile_id", "bigint(id) AS advertiser_id"
    )
    matched_advertisers_df = join_dimension(
        advertisers_df, read("profile"), "profile_id"
    )
    return {name: conform_to_schema(df, name) for name, df in tables.items()} | {
        "dsp_advertisers": matched_advertisers_df
    }


def _read_permission_grants(read: ReadRelation) -> DataFrame:
    grants_df = union_by_name(
        read(relation).selectExpr(
            f"{holder_column} AS holder_id",
            f"'{holder_type}' AS holder_type",
            "permission_id",
        )
        for relation, holder_column, holder_type in [
            ("organization_permissions", "organization_id", "organization"),
            ("organizationgroup_permissions", "organizationgroup_id", "group"),
        ]
    )
    return join_dimension(
        grants_df, read("permission"), "permission_id", "codename", how="left"
    )


def _read_ad_profiles(read: ReadRelation) -> DataFrame:
    # Wrap the id in a struct so that collect_set keeps null advertiser ids.
    advertisers_by_profile = read("dsp_advertiser").groupBy(
        F.col("profile_id").alias("id")
    )
    advertiser_ids_df = advertisers_by_profile.agg(
        F.collect_set(F.struct("id"))["id"].alias("dsp_advertiser_ids")
    )
    return read("profile").join(advertiser_ids_df, "id", "left")


def _read_campaign_facts(read: ReadRelation) -> DataFrame:
    """Read the facts whose report date is in the calendar table.

    If the source lacks the columns, ``ad_group_id`` defaults to null and ``loaded_at`` to the next day (on time).
    """
    facts_df = read("campaign_fact")
    defaults = {"ad_group_id": F.lit(None), "loaded_at": F.date_add("report_date", 1)}
    source_columns = {name.lower() for name in facts_df.columns}
    filled_df = facts_df.withColumns(
        {name: value for name, value in defaults.items() if name not in source_columns}
    )
    return filled_df.join(
        read("calendar").select(F.col("date").alias("report_date")),
        "report_date",
        "left_semi",
    )


def _read_org_resources(read: ReadRelation) -> DataFrame:
    accounts_df = read("seller_central_account").withColumn(
        "seller_account", F.struct("integration_type", "country", "region")
    )
    links_df = read("seller_central_account_integration").withColumnRenamed(
        "seller_central_account_id", "seller_account_id"
    )
    base_columns = ["organization_id", "updated_at"]
    dfs_by_kind = {
        "automation_task": read("automation_task").select(
            *base_columns, "enabled_int", "capability_id"
        ),
        "member": read("organization_members").select("organization_id"),
        "dashboard": read("dashboard").select(*base_columns),
        "rulebook": read("rulebook").select(*base_columns),
        "seller_account": join_dimension(
            links_df.select(*base_columns, "seller_account_id"),
            accounts_df,
            "seller_account_id",
            "seller_account",
            how="left",
        ),
    }
    return union_by_name(
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
