"""Attribute each day-to-day change in billable usage to its cause."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS
from meterhouse.functions import masks
from meterhouse.functions.dates import start_of_day
from meterhouse.operators import tenants
from meterhouse.operators.metering import PRODUCT_KEY
from meterhouse.operators.period_sets import get_adjacent_block_mask, explode_periods
from meterhouse.periods import Days
from meterhouse.sources.tables import Source, Tables
from meterhouse.usage.explanations import reported_and_isolated

# Metering stages in order, each mapped to the causes reported when a product starts and stops passing it.
CAUSES = {
    "live": ("added", "removed"),
    "not_deactivated": ("deactivation_passed", "deactivated"),
    "not_baseline": ("left_baseline", "entered_baseline"),
    "billable": ("resumed", "paused"),
}


def usage_change_attribution(
    spark: SparkSession, source: Source, days: Days = BILLING_DAYS
) -> DataFrame:
    """Break down the change in each organization's billable products since the previous midnight by cause.

    Returns one row per ``day``, organization, ``cause`` and ``origin``. The signed ``usage_change`` values sum exactly
    to the difference in usage between the two midnights. A product that is billable on only one of the two days is
    attributed to the metering stage that excluded it on the other. Its origin is ``other_tenant`` if it would have
    been billable on that day too with the organization metered in isolation; otherwise it is ``own``.
    """
    tables = Tables(spark, source)
    mask_cols = [*CAUSES, "isolated"]
    shifted = reported_and_isolated(tables, days).select(
        "block",
        "organization_id",
        "billable",
        F.struct(
            *(
                masks.shift_forward(
                    c, get_adjacent_block_mask(c, PRODUCT_KEY, -1)
                ).alias(c)
                for c in mask_cols
            )
        ).alias("before"),
        F.struct(
            *(
                masks.shift_backward(
                    c, get_adjacent_block_mask(c, PRODUCT_KEY, 1)
                ).alias(c)
                for c in mask_cols
            )
        ).alias("after"),
    )
    edges = shifted.select(
        "block", "organization_id", F.inline(F.array(*_edges()))
    ).where(F.col("edge") != 0)
    # An increase is dated to the first billable day, a decrease to the day after the last billable day.
    daily_edges = explode_periods(edges, days, "edge").withColumn(
        "day", F.date_add("period", (F.col("step") < 0).cast("int"))
    )
    origin = F.when(F.bit_get("isolated", "bit") == 1, "other_tenant").otherwise("own")
    changes = (
        daily_edges.where((F.col("day") > days.first) & (F.col("day") <= days.last))
        .groupBy(
            start_of_day("day").alias("day"),
            "organization_id",
            "cause",
            origin.alias("origin"),
        )
        .agg(F.sum("step").alias("usage_change"))
    )
    return tenants.filter_known_organizations(changes, tables.organizations)


def _edges() -> Iterator[Column]:
    """Yield a struct per cause with a bitmask of billable days adjacent to a day its stage excluded the product."""
    for cause_index, (adjacent_masks, step) in enumerate(
        [(F.col("before"), 1), (F.col("after"), -1)]
    ):
        passed_prior_stages = F.col("billable")
        for stage, causes in CAUSES.items():
            yield F.struct(
                F.lit(causes[cause_index]).alias("cause"),
                F.lit(step).alias("step"),
                masks.difference(passed_prior_stages, adjacent_masks[stage]).alias(
                    "edge"
                ),
                adjacent_masks["isolated"].alias("isolated"),
            )
            passed_prior_stages = masks.intersection("billable", adjacent_masks[stage])
