"""Billable product counts and the product-level detail behind them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS, BILLING_MONTHS
from meterhouse.functions import masks
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators import tenants
from meterhouse.operators.metering import PRODUCT_KEY
from meterhouse.operators.period_sets import (
    get_adjacent_block_mask,
    explode_periods,
    count_by_period,
    aggregate_per_bit,
)
from meterhouse.operators.relational import (
    repartition_by_row_count,
    convert_period_to_timestamp,
)
from meterhouse.periods import Days, Months
from meterhouse.plans import usage
from meterhouse.sources.tables import Source, Tables


def product_usage_as_of(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Count each organization's billable products at every midnight in a date range of any length."""
    counts = usage.compute_product_usage(Tables(spark, source), days)
    return convert_period_to_timestamp(counts, "day").withColumnRenamed(
        "usage", "asin_usage"
    )


def product_usage_in_month(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Count each organization's billable products per month, whether or not its account is open."""
    counts = usage.compute_product_usage(Tables(spark, source), months)
    return counts.withColumnsRenamed({"period": "month", "usage": "asin_count"})


def billable_products_monthly(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Return invoice detail: each product billed per month, with its billable segment count and first creation time."""
    tables = Tables(spark, source)
    max_rows = usage.estimate_max_timeline_rows(tables, months)
    billable = usage.meter_versions(tables, months).where(
        (F.col("billable") != 0) & all_not_null(*PRODUCT_KEY)
    )
    # Repartition first so that the per-month arrays are built only after the last shuffle.
    per_segment = (
        repartition_by_row_count(
            tenants.filter_known_organizations(billable, tables.organizations),
            max_rows,
            *PRODUCT_KEY,
        )
        .groupBy("block", *PRODUCT_KEY, "segment_id")
        .agg(
            F.bit_or("billable").alias("billable"),
            aggregate_per_bit(
                months, "min(if(bit_get(billable, {bit}) = 1, created_at, null))"
            ).alias("added"),
        )
    )
    per_product = per_segment.groupBy("block", *PRODUCT_KEY).agg(
        F.bit_or("billable").alias("billable"),
        aggregate_per_bit(months, "sum(bit_get(billable, {bit}))").alias("segments"),
        aggregate_per_bit(months, "min(added[{bit}])").alias("added"),
    )
    return explode_periods(per_product, months, "billable").select(
        F.col("period").alias("month"),
        *PRODUCT_KEY,
        F.get("segments", "bit").alias("segment_count"),
        F.get("added", "bit").alias("first_created_at"),
    )


def usage_monthly_movement(
    spark: SparkSession, source: Source, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Reconcile each organization's opening and closing billable product counts for every month after the first.

    A newly billable product is ``returned`` if it was billable in any earlier month of the range, otherwise ``added``.
    """
    tables = Tables(spark, source)
    billable = F.col("billable")
    products = usage.get_billable_products(tables, months)
    is_first_block = (
        F.row_number().over(Window.partitionBy(*PRODUCT_KEY).orderBy("block")) == 1
    )
    prev_billable = masks.shift_forward(
        billable, get_adjacent_block_mask("billable", PRODUCT_KEY, -1)
    )
    movements = products.withColumns(
        {
            "kept": masks.intersection(billable, prev_billable),
            "added": F.when(is_first_block, masks.earliest(billable)),
        }
    )
    counts = count_by_period(
        movements,
        months,
        ["organization_id"],
        closing=billable,
        kept=F.col("kept"),
        added=F.col("added"),
    )
    # Carry each closing count forward as the next month's opening count, even if that month has no rows of its own.
    is_same_month = F.col("step") == 0
    monthly = (
        tenants.filter_known_organizations(counts, tables.organizations)
        .withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("period", "step").alias("month"), "organization_id")
        .agg(
            F.sum(F.when(is_same_month, 0).otherwise(F.col("closing"))).alias(
                "opening"
            ),
            *(
                F.sum(F.when(is_same_month, F.col(c)).otherwise(0)).alias(c)
                for c in ("added", "kept", "closing")
            ),
        )
    )
    return monthly.where(
        months.last_begun(F.col("month")).between(1, months.count - 1)
    ).select(
        "month",
        "organization_id",
        "opening",
        "added",
        (F.col("closing") - F.col("kept") - F.col("added")).alias("returned"),
        "kept",
        (F.col("opening") - F.col("kept")).alias("dropped"),
        "closing",
    )
