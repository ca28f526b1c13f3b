"""Organizations included in the reports, with their permissions, billing entities and ad profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import REPORT_DAYS
from meterhouse.functions.dates import explode_days
from meterhouse.operators import tenants
from meterhouse.operators.relational import join_dimension, convert_period_to_timestamp
from meterhouse.periods import Days
from meterhouse.plans import billing, usage
from meterhouse.sources.tables import Source, Tables


def eligible_organizations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the enabled, unlocked organizations listed in the usage reports."""
    eligible = tenants.filter_eligible_organizations(
        Tables(spark, source).organizations
    )
    return eligible.select("id", "name", "salesforce_id", "agency_id", "asin_cap")


def permission_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct IDs of permissions that grant segment access."""
    return (
        tenants.filter_grants_by_codename(Tables(spark, source).permission_grants)
        .select("permission_id")
        .dropna()
        .distinct()
    )


def grant_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the organizations and groups that hold a segment access permission."""
    grants = tenants.filter_grants_by_codename(Tables(spark, source).permission_grants)
    return grants.select("holder_type", "holder_id").dropna().distinct()


def segment_access_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the holder IDs with segment access. The usage reports treat even group IDs as organization IDs."""
    return tenants.get_segment_access_ids(Tables(spark, source).permission_grants)


def segment_access_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the eligible organizations with a segment access flag."""
    return usage.get_open_accounts(Tables(spark, source))


def organizations_as_of(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Return the organizations that existed at each midnight, regardless of their enabled and locked flags."""
    organizations = tenants.with_first_midnight(
        tenants.build_roster(Tables(spark, source).organizations), days
    )
    organization_days = organizations.withColumn(
        "period", explode_days(F.col("first_midnight"), F.lit(days.last))
    )
    return convert_period_to_timestamp(organization_days, "day").select(
        "day", "organization_id", "enabled", "locked"
    )


def organization_payers(spark: SparkSession, source: Source) -> DataFrame:
    """Map organizations to billing entities. Those with an unknown agency have none and are omitted from reports."""
    resolved = tenants.resolve_billing_entity(
        Tables(spark, source).organizations, "name"
    )
    return resolved.select(
        "organization_id", "billing_entity_id", "billing_entity_name"
    )


def active_profile_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return all active links between organizations and ad profiles, including duplicates."""
    return billing.get_active_links(Tables(spark, source))


def distinct_org_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct ad profiles linked to each organization."""
    return tenants.get_distinct_org_profiles(
        billing.get_active_links(Tables(spark, source))
    )


def linked_marketplaces(spark: SparkSession, source: Source) -> DataFrame:
    """Join active links to known ad profiles to add each profile's marketplace."""
    tables = Tables(spark, source)
    return join_dimension(
        billing.get_active_links(tables),
        tables.ad_profiles,
        "profile_id",
        "country_code",
    )
