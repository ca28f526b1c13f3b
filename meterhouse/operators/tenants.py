"""Organization rosters, segment access, billing entities and advertising profile links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.defaults import SEGMENT_PERMISSIONS
from meterhouse.functions.scalars import all_not_null, indicator
from meterhouse.operators.relational import join_dimension, join_lookup
from meterhouse.periods import Days


def build_roster(organizations: DataFrame) -> DataFrame:
    """Rename ``id`` to ``organization_id`` to match the join key used by other tables."""
    return organizations.withColumnRenamed("id", "organization_id")


def filter_eligible_organizations(organizations: DataFrame) -> DataFrame:
    """Keep organizations that are enabled and not locked."""
    return organizations.where(F.col("enabled") & (F.col("locked") == 0))


def filter_known_organizations(df: DataFrame, organizations: DataFrame) -> DataFrame:
    """Keep rows whose ``organization_id`` exists in ``organizations``."""
    return join_dimension(df, organizations, "organization_id").select(*df.columns)


def with_first_midnight(tenants: DataFrame, days: Days) -> DataFrame:
    """Keep tenants that existed at any midnight in ``days``, and add the earliest such date as ``first_midnight``."""
    created_date = F.col("created_date")
    first_midnight = days.start(F.greatest(days.first_reaching(created_date), F.lit(0)))
    return tenants.where(created_date <= days.hi).withColumn(
        "first_midnight", first_midnight
    )


def filter_grants_by_codename(
    grants: DataFrame, codenames: Sequence[str] = SEGMENT_PERMISSIONS
) -> DataFrame:
    """Keep permission grants whose codename exactly matches one of ``codenames``."""
    return grants.where(F.col("codename").isin(*codenames))


def get_segment_access_ids(
    grants: DataFrame, codenames: Sequence[str] = SEGMENT_PERMISSIONS
) -> DataFrame:
    """Return the distinct ids granted segment access. Group ids are treated as organization ids of the same value."""
    segment_grants = filter_grants_by_codename(grants, codenames).where(
        all_not_null("holder_id")
    )
    return segment_grants.select(F.col("holder_id").alias("organization_id")).distinct()


def add_segment_access_flag(tenants: DataFrame, access_ids: DataFrame) -> DataFrame:
    """Add a non-null ``has_access_to_segment`` flag to each tenant."""
    flag_col = "has_access_to_segment"
    flagged = tenants.join(
        access_ids.withColumn(flag_col, F.lit(True)), "organization_id", "left"
    )
    return flagged.withColumn(flag_col, indicator(F.col(flag_col)))


def payer_id() -> Column:
    """Return the billing entity id: ``agency_id`` if set, otherwise ``organization_id``."""
    return F.coalesce("agency_id", "organization_id")


def select_billing_entities(organizations: DataFrame, *attributes: str) -> DataFrame:
    """Select each organization's ``id`` and ``attributes``, prefixing the column names with ``billing_entity_``."""
    return organizations.select(
        *(F.col(name).alias(f"billing_entity_{name}") for name in ("id", *attributes))
    )


def resolve_billing_entity(organizations: DataFrame, *attributes: str) -> DataFrame:
    """Join each organization to its billing entity (its direct agency or itself). Drop those with an unknown agency."""
    roster = build_roster(organizations).withColumn("billing_entity_id", payer_id())
    return roster.join(
        select_billing_entities(organizations, *attributes), "billing_entity_id"
    )


def get_active_profile_links(integrations: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``organization_id``, ``profile_id`` and ``updated_at`` for each active link of an active integration.

    Duplicate links are preserved.
    """
    active_links = links.where(
        (F.col("status") == "active") & (F.col("selected_status") == "active")
    )
    active_integrations = integrations.where(F.col("active_int") == 1)
    return (
        join_dimension(
            active_links,
            active_integrations,
            "account_integration_id",
            "organization_id",
        )
        .where(all_not_null("organization_id", "profile_id"))
        .select("organization_id", "profile_id", "updated_at")
    )


def get_distinct_org_profiles(links: DataFrame) -> DataFrame:
    return links.select("organization_id", "profile_id").distinct()


def get_billing_entity_links(organizations: DataFrame, links: DataFrame) -> DataFrame:
    """Join each active link to its organization's ``billing_entity_id``."""
    entity_lookup = resolve_billing_entity(organizations).select(
        "organization_id", "billing_entity_id"
    )
    return join_lookup(links, entity_lookup, ["organization_id"])
