"""Agency hierarchies and shared-profile groups, beyond the direct parent agency that billing uses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS
from meterhouse.functions.money import sum_columns
from meterhouse.functions.scalars import all_not_null, indicator, or_zero
from meterhouse.operators import ad_spend, graphs, hierarchies, tenants
from meterhouse.operators.relational import (
    join_dimension,
    join_totals,
    join_lookup,
    merge_measures,
    union_by_name,
)
from meterhouse.periods import Days
from meterhouse.plans import billing
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize


def agency_links(organizations: DataFrame) -> DataFrame:
    return organizations.select(
        F.col("id").alias("node"), F.col("agency_id").alias("parent")
    )


def agency_root_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each organization's root agency, flagging broken chains, cycles and billing below the root."""
    return graphs.resolve_roots(
        agency_links(Tables(spark, source).organizations)
    ).select(
        F.col("node").alias("organization_id"),
        "status",
        F.col("root").alias("root_id"),
        F.col("hops").cast("int"),
        indicator(F.col("hops") > 1).alias("billed_below_root"),
    )


def agency_hierarchy_spend(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Roll up campaign counts and cost over each agency's client tree, counting shared campaigns once.

    Single-owner profiles are summed up the tree; only shared profiles are propagated by id for deduplication. All
    members of a cycle have the same tree, which is aggregated once.
    """
    tables = Tables(spark, source)
    nodes = tables.organizations.selectExpr("id AS node", "agency_id AS above")
    edges = materialize(
        join_dimension(nodes.where("node != above"), tables.organizations, "above")
    )
    cycles = hierarchies.cycle_members(edges)
    profiles = materialize(_profile_spend(tables, days))
    node_measures = union_by_name(
        [
            nodes.select("node", F.lit(1).alias("tree_size")),
            _spend_by_ownership(tables, profiles),
        ]
    )
    measures = ["tree_size", "campaigns", "cost"]
    subtrees = hierarchies.subtree_totals(
        edges.join(cycles, "node", "left_anti"),
        node_measures,
        ["profile_id"],
        *measures
    )
    subtrees = join_lookup(subtrees, cycles, ["node"], "left").withColumn(
        "tree", F.coalesce("loop", "node")
    )

    unshared = subtrees.where(F.isnull("profile_id"))
    shared = join_lookup(
        subtrees.select("tree", "profile_id").distinct(), profiles, ["profile_id"]
    )
    trees = (
        union_by_name([unshared, shared])
        .groupBy("tree")
        .agg(*sum_columns(*measures))
        .where(F.col("tree_size") > 1)
    )
    depths = unshared.join(
        hierarchies.cycle_heights(unshared.where(all_not_null("loop"))), "node", "left"
    )
    return join_totals(depths.drop(*measures), trees, "tree").select(
        F.col("node").alias("organization_id"),
        "tree_size",
        F.coalesce("loop_height", "height").alias("tree_depth"),
        or_zero("campaigns").alias("campaigns"),
        or_zero("cost").alias("cost"),
    )


def _profile_spend(tables: Tables, days: Days) -> DataFrame:
    costs = ad_spend.money_totals(
        billing.converted_facts(tables, days), F.col("campaign_id").alias("id")
    )
    per_profile = tables.campaigns.join(costs, "id", "left").groupBy("profile_id")
    return per_profile.agg(F.count("*").alias("campaigns"), *sum_columns("cost"))


def _spend_by_ownership(tables: Tables, profiles: DataFrame) -> DataFrame:
    """Return one row per ``node`` and profile, with ``profile_id`` if it is shared, otherwise campaigns and cost."""
    owners = tenants.get_distinct_org_profiles(billing.get_active_links(tables)).toDF(
        "node", "profile_id"
    )
    with_counts = join_totals(
        owners,
        owners.groupBy("profile_id").count().join(profiles, "profile_id"),
        "profile_id",
    )
    is_shared = F.col("count") > 1
    unshared_measures = (
        F.when(~is_shared, F.col(name)).alias(name) for name in ("campaigns", "cost")
    )
    return with_counts.select(
        "node",
        F.when(is_shared, F.col("profile_id")).alias("profile_id"),
        *unshared_measures
    )


def shared_profile_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of organizations that share ad profiles, where cost can be billed more than once."""
    tables = Tables(spark, source)
    org_profiles = tenants.get_distinct_org_profiles(billing.get_active_links(tables))
    owners = materialize(
        join_dimension(
            org_profiles, tables.organizations, "organization_id", "agency_id"
        )
    )
    # Linking each owner to the profile's lowest owner id connects them all with one edge per owner.
    min_owner_ids = owners.groupBy("profile_id").agg(
        F.min("organization_id").alias("low")
    )
    edges = join_totals(owners, min_owner_ids, "profile_id").select(
        F.col("organization_id").alias("high"), "low"
    )
    components = graphs.lowest_connected(
        edges.where(F.col("high") > F.col("low"))
    ).toDF("organization_id", "lowest")
    labeled_owners = join_lookup(
        owners, components, ["organization_id"], "left"
    ).select(
        "organization_id",
        F.coalesce("lowest", "organization_id").alias("group_id"),
        tenants.payer_id().alias("payer_id"),
        "profile_id",
    )
    members = labeled_owners.drop("profile_id").distinct()
    group_counts = merge_measures(
        ["group_id"],
        members.groupBy("group_id").agg(
            F.count("*").alias("group_size"),
            F.count_distinct("payer_id").alias("group_entities"),
        ),
        labeled_owners.groupBy("group_id").agg(
            F.count_distinct("profile_id").alias("group_profiles")
        ),
    )
    return join_totals(members, group_counts, "group_id").select(
        "organization_id", "group_id", "group_size", "group_profiles", "group_entities"
    )
