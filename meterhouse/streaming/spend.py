"""Incrementally update currency-converted ad spend from a stream of campaign facts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_DAYS
from meterhouse.functions.dates import month_start
from meterhouse.functions.money import sum_columns
from meterhouse.functions.scalars import all_not_null
from meterhouse.operators import ad_spend
from meterhouse.operators.relational import repartition_by_row_count
from meterhouse.periods import Days
from meterhouse.plans import billing
from meterhouse.sinks.batch_tables import AppendTable, KeyedTable
from meterhouse.sources.streams import FILES_PER_BATCH, with_stream
from meterhouse.storage import generate_output_path
from meterhouse.streaming.batches import process_available_batches

ENTITY_DAY_SCHEMA = "billing_entity_id BIGINT, report_date DATE, sales DECIMAL(38,10), cost DECIMAL(38,10)"
ENTITY_DAY_KEY = ["billing_entity_id", "report_date"]
CAMPAIGN_DAY_SCHEMA = (
    "campaign_id BIGINT, report_date DATE, cost DECIMAL(38,10), month DATE"
)
CAMPAIGN_DAY_KEY = ["campaign_id", "report_date"]
ALERT_SCHEMA = """
    campaign_id BIGINT, month DATE, alert_day DATE, cost_to_date DECIMAL(38,10), previous_cost DECIMAL(38,10)
"""
ALERT_KEY = ["campaign_id", "month"]


def get_live_billing_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the six-column report table maintained by :func:`stream_billing_entity_ad_daily`."""
    return KeyedTable(
        spark,
        f"{store}/report",
        billing.REPORT.layout.schema,
        ["billing_entity_id", "report_date_day"],
    )


def stream_billing_entity_ad_daily(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    days: Days = BILLING_DAYS,
) -> DataFrame:
    """Incrementally update the billing report, deleting an entity's daily row if credits cancel out its totals.

    Each batch appends its deltas per billing entity and day, then recomputes the totals for only those keys.
    """
    store = store or generate_output_path(spark, "live-billing")
    tables = with_stream(spark, source, "campaign_facts", files_per_batch)
    deltas_table = AppendTable(
        spark,
        f"{store}/additions",
        f"{ENTITY_DAY_SCHEMA}, month DATE",
        partition_by=["month"],
    )
    report_table = get_live_billing_table(spark, store)

    def update_report(facts: DataFrame, batch_id: int) -> None:
        entity_profiles = billing.get_billing_entity_profiles(tables)
        batch_totals = ad_spend.entity_totals(
            facts, tables.campaigns, entity_profiles, ["report_date"], "sales", "cost"
        )
        deltas_table.append(
            batch_id, batch_totals.withColumn("month", month_start("report_date"))
        )
        new_deltas = deltas_table.read([batch_id])
        previous_deltas = deltas_table.read_partitions_of(
            new_deltas, range(batch_id)
        ).join(new_deltas, ENTITY_DAY_KEY, "left_semi")
        totals = ad_spend.money_totals(
            new_deltas.unionByName(previous_deltas), *ENTITY_DAY_KEY
        )
        flagged_totals = totals.withColumn("shown", ad_spend.has_ad_activity())
        enriched_totals = billing.with_entity_details(
            flagged_totals, tables.organizations
        )
        report_table.upsert(
            batch_id,
            enriched_totals.withColumnRenamed("period", "report_date_day"),
            withdraw=~F.col("shown"),
        )

    process_available_batches(
        billing.converted_facts(tables, days).select(
            "campaign_id", "report_date", "sales", "cost"
        ),
        store,
        update_report,
    )
    return report_table.read()


def spend_alerts(costs: DataFrame) -> DataFrame:
    """Find the first day of each ``month`` when a campaign's month-to-date cost exceeds its previous month's total."""
    daily_costs = costs.groupBy(*ALERT_KEY, "report_date").agg(*sum_columns("cost"))
    month_number = F.year("month") * 12 + F.month("month")
    previous_month_window = (
        Window.partitionBy("campaign_id").orderBy(month_number).rangeBetween(-1, -1)
    )
    month_to_date_window = Window.partitionBy(*ALERT_KEY).orderBy("report_date")
    return (
        daily_costs.withColumn("cost_to_date", F.sum("cost").over(month_to_date_window))
        .withColumn("previous_cost", F.sum("cost").over(previous_month_window))
        .where("previous_cost > 0 AND cost_to_date > previous_cost")
        .withColumn("breach", F.row_number().over(month_to_date_window))
        .where(F.col("breach") == 1)
        .select(
            *ALERT_KEY,
            F.col("report_date").alias("alert_day"),
            "cost_to_date",
            "previous_cost",
        )
    )


def stream_spend_alerts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    days: Days = BILLING_DAYS,
) -> DataFrame:
    """Maintain alerts for campaigns that exceed their previous month's spend. Late facts may update or delete alerts.

    A fact affects the alerts for its own month and the following month, so each batch recomputes only those.
    """
    store = store or generate_output_path(spark, "spend-alerts")
    costs_table = AppendTable(
        spark, f"{store}/campaign_days", CAMPAIGN_DAY_SCHEMA, partition_by=["month"]
    )
    alerts_table = KeyedTable(
        spark, f"{store}/alerts", ALERT_SCHEMA, ALERT_KEY, partition_by=["month"]
    )

    def update_alerts(facts: DataFrame, batch_id: int) -> None:
        batch_costs = (
            repartition_by_row_count(facts, facts.count(), *CAMPAIGN_DAY_KEY)
            .groupBy(*CAMPAIGN_DAY_KEY)
            .agg(*sum_columns("cost"))
        )
        costs_table.append(
            batch_id, batch_costs.withColumn("month", month_start("report_date"))
        )
        batch_keys = costs_table.read([batch_id]).select(*ALERT_KEY).distinct()
        affected_keys = batch_keys.withColumn(
            "month", F.explode(F.array("month", F.add_months("month", 1)))
        )
        start_month, end_month = batch_keys.agg(
            F.add_months(F.min("month"), -1), F.add_months(F.max("month"), 1)
        ).first()
        costs_in_range = costs_table.read().where(
            F.col("month").between(start_month, end_month)
        )
        # Costs are pre-aggregated to one row per campaign, day and batch, regardless of the number of facts.
        costs_by_campaign = repartition_by_row_count(
            costs_in_range, costs_in_range.count(), "campaign_id"
        )
        alerts = spend_alerts(
            costs_by_campaign.join(
                batch_keys.select("campaign_id").distinct(), "campaign_id"
            )
        )
        alerts_table.replace(
            batch_id, affected_keys, alerts.join(affected_keys.distinct(), ALERT_KEY)
        )

    converted_facts = billing.converted_facts(
        with_stream(spark, source, "campaign_facts", files_per_batch), days
    )
    process_available_batches(
        converted_facts.where(all_not_null("campaign_id")), store, update_alerts
    )
    return alerts_table.read()
