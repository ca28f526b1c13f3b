"""Build resource count features for each organization."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators import tenants
from meterhouse.operators.relational import union_by_name
from meterhouse.sources.tables import Tables

RESOURCE_KINDS = (
    "automation_task",
    "member",
    "dashboard",
    "rulebook",
    "seller_account",
)

Conditions = Mapping[str, Mapping[str, Column]]
"""Maps each table name to its feature names and the predicates that select the rows to count."""


def resource_conditions() -> Conditions:
    """Return the conditions for counting the eight resource types, regardless of status."""
    return {
        "segments": {"segments": F.lit(True)},
        "account_integrations": {"integrations": F.lit(True)},
        "keyword_subscriptions": {"keywords": F.lit(True)},
        "org_resources": {f"{kind}s": F.col("kind") == kind for kind in RESOURCE_KINDS},
    }


def count_names(conditions: Conditions) -> list[str]:
    return [name for predicates in conditions.values() for name in predicates]


def resource_profile(tables: Tables, conditions: Conditions) -> DataFrame:
    """Return the organization roster with one count column per feature, filling missing counts with 0."""
    feature_cols = count_names(conditions)
    flags_df = union_by_name(
        tables[table_name]
        .withColumns(dict(predicates))
        .select("organization_id", *predicates)
        for table_name, predicates in conditions.items()
    )
    counts_df = flags_df.groupBy("organization_id").agg(
        *(F.count_if(name).alias(name) for name in feature_cols)
    )
    return (
        tenants.build_roster(tables.organizations)
        .join(counts_df, "organization_id", "left")
        .fillna(0, feature_cols)
    )
