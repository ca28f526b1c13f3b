"""Resource usage counts per organization.

Daily counts include only rows timestamped exactly at that day's midnight; they aren't running totals. A measure is
null if an organization has no rows of the relevant kind, and 0 if it has rows but none meet the condition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.defaults import AUTOMATION_CAPABILITIES
from meterhouse.functions.scalars import all_not_null, indicator
from meterhouse.operators.ad_spend import campaigns_per_profile
from meterhouse.operators.relational import (
    join_dimension,
    join_totals,
    filter_at_midnights,
)
from meterhouse.operators.tenants import get_distinct_org_profiles
from meterhouse.periods import Days

DAY_KEY = ["period", "organization_id"]
DATED_KINDS = ("seller_account", "rulebook", "dashboard", "automation_task")


def is_enabled_automation() -> Column:
    return (F.col("kind") == "automation_task") & (F.col("enabled_int") == 1)


def is_enabled_subscription() -> Column:
    return F.col("subscription_state") == "enabled"


def is_non_free_keyword() -> Column:
    """Check that a subscription has a keyword that is explicitly not platform-managed."""
    return all_not_null("keyword_id") & F.col("platform_managed").eqNullSafe(False)


def _count_if_or_null(in_scope: Column, condition: Column) -> Column:
    """Count the ``in_scope`` rows that meet ``condition``, or return null if no rows are in scope."""
    return F.sum(F.when(in_scope, indicator(condition).cast("long")))


def _aggregate_at_midnights(
    df: DataFrame, ts_col: str, days: Days, measures: dict[str, Column]
) -> DataFrame:
    midnight_rows = filter_at_midnights(
        df.where(all_not_null("organization_id")), ts_col, days
    )
    return midnight_rows.groupBy(*DAY_KEY).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def count_integrations(integrations: DataFrame, days: Days) -> DataFrame:
    """Count the integrations updated at each midnight, including inactive ones."""
    return _aggregate_at_midnights(
        integrations, "updated_at", days, {"advertising_integrations": F.count("*")}
    )


def count_linked_accounts(
    links: DataFrame, profiles: DataFrame, campaigns: DataFrame, days: Days
) -> DataFrame:
    """Count the profiles, marketplaces and campaigns of active links updated at each midnight.

    Profiles without campaigns are excluded, and each duplicate link counts its profile's campaigns again.
    """
    profile_campaigns = join_dimension(
        campaigns_per_profile(campaigns), profiles, "profile_id", "country_code"
    )
    measures = {
        "advertising_accounts": F.count_distinct("profile_id"),
        "advertising_marketplaces": F.count_distinct("country_code"),
        "advertising_campaigns": F.sum("campaigns"),
    }
    return _aggregate_at_midnights(
        links.join(profile_campaigns, "profile_id"), "updated_at", days, measures
    )


def dsp_account_counts(links: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Count each organization's actively linked profiles that have DSP advertisers, and those advertisers.

    Advertisers listed by a single profile can't be double-counted, so they are pre-aggregated per profile. This avoids
    repeating a long advertiser list for every linked organization. Only shared advertisers are deduplicated by id.
    """
    shared_advertisers = advertisers.groupBy("advertiser_id").count().where("count > 1")
    advertiser_counts = (
        join_totals(advertisers, shared_advertisers, "advertiser_id", how="left")
        .groupBy(
            "profile_id",
            F.when(all_not_null("count"), F.col("advertiser_id")).alias("shared_id"),
        )
        .agg(
            F.count_if(all_not_null("advertiser_id") & F.isnull("count")).alias(
                "unshared"
            )
        )
    )
    return (
        get_distinct_org_profiles(links)
        .join(advertiser_counts, "profile_id")
        .groupBy("organization_id")
        .agg(
            F.count_distinct("profile_id").alias("dsp_advertising_accounts"),
            (F.sum("unshared") + F.count_distinct("shared_id")).alias(
                "dsp_advertisers"
            ),
        )
    )


def count_keywords(subscriptions: DataFrame, days: Days) -> DataFrame:
    """Count enabled and disabled subscriptions updated at each midnight, overall and for non-free keywords.

    Any non-null state other than ``enabled`` counts as disabled.
    """
    is_enabled = is_enabled_subscription()
    measures = {
        "sov_keywords_enabled": F.count_if(is_enabled),
        "sov_keywords_disabled": F.count_if(~is_enabled),
        "non_free_sov_keywords_enabled": _count_if_or_null(
            is_non_free_keyword(), is_enabled
        ),
        "non_free_sov_keywords_disabled": _count_if_or_null(
            is_non_free_keyword(), ~is_enabled
        ),
    }
    return _aggregate_at_midnights(subscriptions, "updated_date", days, measures)


def _build_seller_account_measures() -> dict[str, Column]:
    account = F.col("seller_account")
    is_seller_link = F.col("kind") == "seller_account"
    return {
        "seller_central_accounts": _count_if_or_null(
            is_seller_link, account.integration_type == "seller_central"
        ),
        "vendor_central_accounts": _count_if_or_null(
            is_seller_link, account.integration_type == "vendor_central"
        ),
        "spapi_marketplaces": F.when(
            F.bool_or(is_seller_link),
            F.count_distinct(
                F.when(is_seller_link, F.coalesce(account.country, account.region))
            ),
        ),
    }


def _build_automation_measures(capabilities: Sequence[str]) -> dict[str, Column]:
    is_task = F.col("kind") == "automation_task"
    is_enabled = is_enabled_automation()
    capability_measures = {
        f"enabled_{capability}_automations": _count_if_or_null(
            is_task, is_enabled & (F.col("capability_id") == capability)
        )
        for capability in capabilities
    }
    return {
        "enabled_automations": _count_if_or_null(is_task, is_enabled),
        **capability_measures,
    }


def filter_countable_resources(
    resources: DataFrame, kinds: Sequence[str] = DATED_KINDS
) -> DataFrame:
    """Keep resources of the given ``kinds`` that have an organization id, excluding seller links with no account."""
    kind = F.col("kind")
    is_valid = all_not_null("organization_id") & (
        (kind != "seller_account") | all_not_null("seller_account")
    )
    return resources.where(kind.isin(*kinds) & is_valid)


def count_resources(
    resources: DataFrame,
    days: Days,
    kinds: Sequence[str] = DATED_KINDS,
    capabilities: Sequence[str] = AUTOMATION_CAPABILITIES,
) -> DataFrame:
    """Compute the measures for all ``kinds`` in a single pass over the resources updated at each midnight."""
    kind = F.col("kind")
    measures_by_kind = {
        "seller_account": _build_seller_account_measures(),
        "rulebook": {"rulebooks": _count_if_or_null(kind == "rulebook", F.lit(True))},
        "dashboard": {
            "dashboards": _count_if_or_null(kind == "dashboard", F.lit(True))
        },
        "automation_task": _build_automation_measures(capabilities),
    }
    measures = {
        name: measure
        for kind_name in kinds
        for name, measure in measures_by_kind[kind_name].items()
    }
    return _aggregate_at_midnights(
        filter_countable_resources(resources, kinds), "updated_at", days, measures
    )


def count_members(resources: DataFrame) -> DataFrame:
    members = resources.where(
        (F.col("kind") == "member") & all_not_null("organization_id")
    )
    return members.groupBy("organization_id").agg(F.count("*").alias("org_members"))
