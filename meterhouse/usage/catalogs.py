"""Tracked product catalogs before billing exclusions: distinct counts, most tracked products and catalog similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_MONTHS
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators import metering, tenants
from meterhouse.operators.period_sets import count_by_period
from meterhouse.operators.relational import join_lookup, union_by_name
from meterhouse.operators.similarity import find_similar_sets
from meterhouse.periods import Months
from meterhouse.plans import usage
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize


def tracked_products_approx(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Count distinct tracked products per billing entity and month; a null entity or month marks a rollup total.

    An estimate would suffice, but the counts are exact: most entities are small, so one bitmask per entity and product
    shuffles less data than one sketch per entity and month.
    """
    tables = Tables(spark, source)
    entity_col = "billing_entity_id"
    entities = tenants.resolve_billing_entity(tables.organizations).select(
        "organization_id", entity_col
    )
    # Join billing entities to segments rather than to the much larger versions table.
    segments = join_lookup(tables.segments, entities, ["organization_id"]).withColumn(
        "organization_id", F.col(entity_col)
    )
    live_versions = metering.filter_live_versions(
        usage.build_timelines(tables.using(segments=segments), months)
    )
    products = materialize(
        live_versions.where(all_not_null("product_id"))
        .withColumnRenamed("organization_id", entity_col)
        .groupingSets(
            [["block", "product_id", entity_col], ["block", "product_id"]],
            "block",
            "product_id",
            entity_col,
        )
        .agg(F.bit_or("live").alias("live"))
    )
    monthly = count_by_period(
        products, months, [entity_col], approx_products=F.col("live")
    )
    overall = products.groupBy(entity_col).agg(
        F.count_distinct("product_id").alias("approx_products")
    )
    return union_by_name([monthly, overall]).select(
        entity_col, F.col("period").alias("month"), "approx_products"
    )


def most_tracked_products(
    spark: SparkSession, source: Source, share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return products with at least ``share`` of all version rows. Removing one of these affects the most tenants."""
    versions = Tables(spark, source).segment_versions.where(all_not_null("product_id"))
    counts = versions.groupBy("product_id").agg(F.count("*").alias("approx_rows"))
    return counts.withColumn("total_rows", versions.agg(F.count("*")).scalar()).where(
        F.col("approx_rows") * share.denominator
        >= F.col("total_rows") * share.numerator
    )


def similar_product_catalogs(
    spark: SparkSession,
    source: Source,
    threshold: Fraction = Fraction(1, 2),
    min_products: int = 10,
) -> DataFrame:
    """Find pairs of organizations with similar sets of tracked products, such as one customer's duplicate accounts."""
    versions = usage.versions(Tables(spark, source)).where(
        all_not_null("organization_id", "product_id")
    )
    catalogs = versions.select(
        F.col("organization_id").alias("owner"), F.col("product_id").alias("item")
    )
    pairs = find_similar_sets(catalogs, threshold, min_products)
    return pairs.toDF(
        "organization_a", "organization_b", "shared_products", "similarity"
    )
