"""Resource counts per organization.

The daily counts are sections of the organization report, computed for every organization id present in the data.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import REPORT_DAYS
from meterhouse.functions.dates import explode_days
from meterhouse.operators import resources, tenants
from meterhouse.operators.relational import (
    merge_measures,
    union_by_name,
    convert_period_to_timestamp,
)
from meterhouse.periods import Days
from meterhouse.plans import billing, organization
from meterhouse.sources.tables import Source, Tables


def advertising_account_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count integrations and linked accounts, marketplaces and campaigns per organization and day.

    Only integrations and links timestamped at that day's midnight are included.
    """
    tables = Tables(spark, source)
    measures = organization.advertising_measures(
        tables, billing.get_active_links(tables), days
    )
    return convert_period_to_timestamp(
        merge_measures(resources.DAY_KEY, *measures), "day"
    )


def dsp_account_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the DSP accounts and DSP advertisers that each organization can access through active links."""
    tables = Tables(spark, source)
    return resources.dsp_account_counts(
        billing.get_active_links(tables), tables.dsp_advertisers()
    )


def keyword_subscription_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count enabled and disabled subscriptions timestamped at each midnight, for all and for non-free keywords."""
    return convert_period_to_timestamp(
        resources.count_keywords(Tables(spark, source).keyword_subscriptions, days),
        "day",
    )


def resource_update_counts(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Count the seller accounts, rulebooks, dashboards and automations timestamped at each midnight."""
    return convert_period_to_timestamp(
        resources.count_resources(Tables(spark, source).org_resources, days), "day"
    )


def resource_running_totals(
    spark: SparkSession, source: Source, days: Days = REPORT_DAYS
) -> DataFrame:
    """Return cumulative resource counts per organization as of each midnight, including rows that predate ``days``.

    Running totals are computed only for days with changes, then forward-filled over the days in between.
    """
    tables = Tables(spark, source)
    kind = F.col("kind")
    resource_measure = (
        F.when(resources.is_enabled_automation(), "enabled_automations")
        .when(kind == "rulebook", "rulebooks")
        .when(kind == "dashboard", "dashboards")
    )
    enabled_keywords = tables.keyword_subscriptions.where(
        resources.is_enabled_subscription()
    )
    events = union_by_name(
        df.select(
            "organization_id",
            F.col(timestamp_col).alias("stamp"),
            F.lit(measure).alias("measure"),
        )
        for df, timestamp_col, measure in [
            (tenants.build_roster(tables.organizations), "created_date", "created"),
            (tables.account_integrations, "updated_at", "integrations"),
            (enabled_keywords, "updated_date", "enabled_keywords"),
            (tables.org_resources, "updated_at", resource_measure),
        ]
    )
    measures = [
        "integrations",
        "enabled_keywords",
        "enabled_automations",
        "rulebooks",
        "dashboards",
    ]
    effective_date = days.start(
        F.greatest(days.first_reaching(F.col("stamp")), F.lit(0))
    )
    changes = (
        events.where((F.col("stamp") <= days.hi) & F.col("measure").isNotNull())
        .groupBy("organization_id", effective_date.alias("since"))
        .agg(
            *(
                F.count_if(F.col("measure") == name).alias(name)
                for name in ("created", *measures)
            )
        )
    )
    org_window = Window.partitionBy("organization_id").orderBy("since")
    totals = changes.withColumns(
        {
            "until": F.coalesce(
                F.date_sub(F.lead("since").over(org_window), 1), F.lit(days.last)
            ),
            **{name: F.sum(name).over(org_window) for name in ("created", *measures)},
        }
    )
    daily = totals.where(F.col("created") > 0).withColumn(
        "period", explode_days(F.col("since"), F.col("until"))
    )
    return convert_period_to_timestamp(daily, "day").select(
        "day", "organization_id", *measures
    )
