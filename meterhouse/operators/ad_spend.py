"""Currency conversion and billing entity attribution for campaign facts.

Converted rows hold ``sales`` and ``cost`` as exact decimals. A campaign belongs to one profile, and entities pay
for whole profiles, so amounts are aggregated per profile before fanning out to payers. The aggregation functions'
``count`` argument is an estimated row count used to size partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from meterhouse.defaults import BILLING_CURRENCY
from meterhouse.functions.money import converted_amount, sum_columns
from meterhouse.functions.scalars import all_not_null, indicator
from meterhouse.operators.passes import materialize_in_passes
from meterhouse.operators.relational import (
    join_dimension,
    join_totals,
    join_lookup,
    repartition_by_row_count,
    union_by_name,
)
from meterhouse.sources.schemas import LOCAL_SALES
from meterhouse.storage import materialize, release

RATE_KEY = ["report_date", "currency_code_id"]
# Maximum number of payers a row may fan out to before aggregation.
FEW_PAYERS = 4


def rates_to(conversions: DataFrame, currency: str = BILLING_CURRENCY) -> DataFrame:
    """Return the exchange rates into ``currency``, keyed by ``RATE_KEY``. Duplicates are kept."""
    valid_rates = conversions.where(
        (F.col("to_currency_id") == currency)
        & all_not_null("rate_date", "from_currency_id")
    )
    return valid_rates.select(
        F.col("rate_date").alias("report_date"),
        F.col("from_currency_id").alias("currency_code_id"),
        "rate",
    )


def daily_rates(rates: DataFrame) -> DataFrame:
    """Aggregate rates per day and currency into a summed ``rate`` and a ``rate_rows`` count.

    A fact counts once per matching rate row. Multiplying by the summed rate gives the same total without join fan-out.
    """
    rate_type = rates.schema["rate"].dataType
    rate_sum = F.sum("rate").cast(
        DecimalType(min(rate_type.precision + 1, 38), rate_type.scale)
    )
    return rates.groupBy(*RATE_KEY).agg(
        rate_sum.alias("rate"), F.count("*").alias("rate_rows")
    )


def apply_rate(facts: DataFrame) -> DataFrame:
    """Set ``sales`` and ``cost`` to the local-currency amounts multiplied by ``rate``."""
    precisions = {
        name: facts.schema[name].dataType.precision
        for name in (LOCAL_SALES, "cost", "rate")
    }
    if precisions.pop("rate") + max(precisions.values()) > 37:
        raise ValueError(
            "amounts and rates have too many digits to be multiplied exactly; give them narrower types"
        )
    return facts.withColumns(
        {
            "sales": converted_amount(LOCAL_SALES, "rate"),
            "cost": converted_amount("cost", "rate"),
        }
    )


def convert_currency(
    facts: DataFrame, rates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Convert each fact using the exchange rate for its report date.

    Facts without a rate are dropped, even if already in the target currency. ``how="left"`` keeps them with null
    amounts.
    """
    return apply_rate(join_lookup(facts, rates, RATE_KEY, how))


def money_totals(converted: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``sales`` and ``cost`` per key. A sum with no non-null inputs is null."""
    return converted.groupBy(*keys).agg(*sum_columns("sales", "cost"))


def campaigns_per_profile(campaigns: DataFrame) -> DataFrame:
    return campaigns.groupBy("profile_id").agg(F.count("*").alias("campaigns"))


def payers_per_profile(payers: DataFrame) -> DataFrame:
    return payers.groupBy("profile_id").agg(F.count("*").alias("entity_count"))


def with_profile(
    rows: DataFrame, campaigns: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``profile_id`` of each row's campaign."""
    return join_dimension(rows, campaigns, "campaign_id", "profile_id", how=how)


def profile_totals(
    rows: DataFrame,
    campaigns: DataFrame,
    keys: Sequence[str],
    *measures: str,
    how: str = "inner",
    count: int = 0
) -> DataFrame:
    """Sum campaign-level measures per profile and ``keys``, pre-aggregating by campaign to limit join skew."""
    per_campaign = rows.groupBy("campaign_id", *keys).agg(*sum_columns(*measures))
    return _sum_by_keys(
        with_profile(per_campaign, campaigns, how),
        ["profile_id", *keys],
        measures,
        count,
    )


def allocate_to_payers(
    per_profile: DataFrame,
    payers: DataFrame,
    keys: Sequence[str],
    *measures: str,
    count: int = 0
) -> DataFrame:
    """Sum profile-level measures per billing entity and ``keys``. A shared profile counts in full for each payer."""
    return _sum_by_keys(
        per_profile.join(payers, "profile_id"),
        ["billing_entity_id", *keys],
        measures,
        count,
    )


def entity_totals(
    rows: DataFrame,
    campaigns: DataFrame,
    payers: DataFrame,
    keys: Sequence[str],
    *measures: str,
    count: int = 0
) -> DataFrame:
    """Sum campaign-level measures per billing entity and ``keys``."""
    per_profile = profile_totals(rows, campaigns, keys, *measures, count=count)
    return allocate_to_payers(per_profile, payers, keys, *measures, count=count)


def entity_totals_in_passes(
    rows: DataFrame,
    campaigns: DataFrame,
    payers: DataFrame,
    keys: Sequence[str],
    *measures: str,
    count: int = 0
) -> DataFrame:
    """Compute :func:`entity_totals` with an iterative broadcast join, for inputs that are cheap to rescan.

    Rows are aggregated map-side per payer. Only profiles with more than ``FEW_PAYERS`` payers are aggregated per
    profile first and then joined to their payers.
    """
    payers = materialize(join_totals(payers, payers_per_profile(payers), "profile_id"))
    has_few_payers = F.col("entity_count") <= FEW_PAYERS
    is_shared = F.col("is_shared")
    shared = (
        payers.where(~has_few_payers)
        .selectExpr("profile_id", "profile_id AS shared_id")
        .distinct()
    )
    owners = union_by_name([payers.where(has_few_payers), shared])
    owner_keys = ["billing_entity_id", "shared_id"]

    def aggregate_by_owner(campaign_owners: DataFrame) -> DataFrame:
        joined = rows.select("campaign_id", *keys, *measures).join(
            campaign_owners, "campaign_id"
        )
        return (
            joined.groupBy(*owner_keys, *keys)
            .agg(*sum_columns(*measures))
            .withColumn("is_shared", all_not_null("shared_id"))
        )

    campaign_owners = materialize(
        campaigns.join(owners, "profile_id").selectExpr(
            *owner_keys, "id AS campaign_id"
        )
    )
    per_owner = union_by_name(
        materialize_in_passes(campaign_owners, aggregate_by_owner, apart="is_shared")
    )
    release(campaign_owners)
    per_profile = per_owner.where(is_shared).selectExpr(
        "shared_id AS profile_id", *keys, *measures
    )
    allocated = allocate_to_payers(
        per_profile, payers.where(~has_few_payers), keys, *measures, count=count
    )
    subtotals = union_by_name(
        [per_owner.where(~is_shared).drop("shared_id", "is_shared"), allocated]
    )
    # Partitioning by entity is safe from skew: even the largest now has only a few rows per combination of keys.
    return (
        repartition_by_row_count(subtotals, count, "billing_entity_id")
        .groupBy("billing_entity_id", *keys)
        .agg(*sum_columns(*measures))
    )


def _sum_by_keys(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], count: int
) -> DataFrame:
    return (
        repartition_by_row_count(rows, count, *keys)
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )


def has_ad_activity() -> Column:
    """Return whether a total is reportable: either ``sales`` or ``cost`` is positive, regardless of the other."""
    return indicator((F.col("sales") > 0) | (F.col("cost") > 0))
