"""Frequent itemset mining of the automation capabilities that organizations enable together."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.scalars import all_not_null
from meterhouse.operators import resources
from meterhouse.operators.relational import join_totals, create_literal_table
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize

BUNDLE_SCHEMA = (
    "bundle STRING, bundle_size INT, organization_count BIGINT, support DOUBLE"
)


def automation_bundles(
    spark: SparkSession,
    source: Source,
    min_support: Fraction = Fraction(1, 50),
    min_organizations: int = 5,
) -> DataFrame:
    """Find sets of capabilities that are frequently enabled together, as candidates for packaged plans."""
    tasks = Tables(spark, source).org_resources.where(
        resources.is_enabled_automation()
        & all_not_null("organization_id", "capability_id")
    )
    org_capabilities = materialize(
        tasks.select("organization_id", "capability_id").distinct()
    )
    org_count = org_capabilities.select("organization_id").distinct().count()
    min_count = max(min_organizations, ceil(org_count * min_support), 1)
    if min_count > org_count:
        return create_literal_table(spark, [], BUNDLE_SCHEMA)

    # An infrequent capability cannot be in a frequent itemset. Pruning these bounds the basket size, even if the
    # tasks contain arbitrary capability ids.
    frequent_capabilities = (
        org_capabilities.groupBy("capability_id")
        .count()
        .where(F.col("count") >= min_count)
    )
    baskets = (
        join_totals(
            org_capabilities, frequent_capabilities, "capability_id", how="left"
        )
        .groupBy("organization_id")
        .agg(
            F.collect_list(F.when(all_not_null("count"), F.col("capability_id"))).alias(
                "items"
            )
        )
    )
    # FPGrowth rounds minSupport up to a count; subtract 0.5 so floating-point error cannot raise the threshold by one.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / org_count).fit(baskets).freqItemsets
    )
    return itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("organization_count"),
        (F.col("freq") / org_count).alias("support"),
    )
