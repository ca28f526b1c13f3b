"""Test the reports' physical plans when no table is small enough to broadcast."""

import re

import pytest

from meterhouse import Days, Tables
from meterhouse.defaults import BILLING_DAYS
from meterhouse.plans import billing, usage
from tests.support import make_advertiser_tables, day, fact


@pytest.fixture
def plan_of(setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_facts_are_aggregated_before_shuffle_by_campaign(spark, awkward, plan_of):
    plan = plan_of(billing.aggregate_entity_days(Tables(spark, awkward), BILLING_DAYS))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(campaign_id.*\n\W*(\w+)", plan
    )
    assert set(shuffle_inputs) == {"HashAggregate"}


def test_rate_join_splits_skewed_date_and_currency_key(spark, source, plan_of, setting):
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    days = Days(day("2024-01-01"), day("2024-01-31"))
    facts = [fact(1, days.first, amount, amount) for amount in range(10_000)]
    tables = Tables(
        spark, source(**make_advertiser_tables(1, days), campaign_facts=facts)
    )
    totals_df = billing.campaign_days(
        tables.using(campaign_facts=tables.campaign_facts.repartition(4)), days
    )
    assert [row.cost for row in totals_df.collect()] == [sum(range(10_000))]
    assert re.search(r"Join\(skew=true\) \[report_date", plan_of(totals_df))


def test_versions_are_exploded_into_blocks_only_after_shuffles(spark, awkward, plan_of):
    plan = plan_of(usage.meter_versions(Tables(spark, awkward), BILLING_DAYS))
    last_operator, *upstream_operators = re.findall(
        r"Generate explode|Exchange hashpartitioning\(\w+_id", plan
    )
    assert (
        last_operator == "Generate explode"
        and last_operator not in upstream_operators
        and len(upstream_operators) >= 3
    )
