"""Test jobs against hand-calculated results, with one input row for each business rule condition."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meterhouse import Days
from meterhouse.cli import discover_jobs
from meterhouse.defaults import BILLING_DAYS
from tests import support
from tests.support import (
    at,
    day,
    fact,
    make_integration,
    link,
    organization,
    rate,
    collect_sorted_rows,
    segment,
    make_version,
)

JOBS = discover_jobs()
MIDNIGHT = at("2024-01-02")
ADVERTISER_TABLES = support.make_advertiser_tables(1, BILLING_DAYS)


@pytest.fixture
def run(spark, source):
    return lambda job, *args, **tables: JOBS[job](spark, source(**tables), *args)


def resource(organization_id, kind, **columns):
    return {
        "organization_id": organization_id,
        "kind": kind,
        "updated_at": MIDNIGHT,
    } | columns


def make_seller_account(organization_id, integration_type, country, region, **columns):
    account = {
        "integration_type": integration_type,
        "country": country,
        "region": region,
    }
    return resource(
        organization_id, "seller_account", seller_account=account, **columns
    )


def test_counts_seller_links_by_type_and_marketplaces_by_country_or_region(run):
    links = [
        *[make_seller_account(1, "seller_central", "US", "NA")] * 2,
        make_seller_account(1, "vendor_central", None, "EU"),
        make_seller_account(1, "sandbox", "DE", "EU"),
        make_seller_account(
            1, "seller_central", "JP", "FE", updated_at=at("2024-01-02 00:00:01")
        ),
        make_seller_account(2, None, None, None),
        make_seller_account(None, "seller_central", "US", "NA"),
        resource(3, "seller_account"),
    ]
    counts_df = run("seller_account_counts", org_resources=links)
    assert collect_sorted_rows(counts_df) == [
        (MIDNIGHT, 1, 2, 1, 3),
        (MIDNIGHT, 2, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        run("midnight_resources", org_resources=links), "organization_id"
    ) == [(1,)] * 4 + [(2,)]


def test_dsp_counts_deduplicate_advertisers_and_include_accounts_with_null_advertiser(
    run,
):
    advertisers_by_profile = {1: [7, 7, 8], 2: [8, 9], 3: [None], 4: [], 5: [5]}
    first_integration_links = [
        link(1, profile_id) for profile_id in (1, 1, 2, 4, 6)
    ] + [link(1, 5, status="Active")]
    counts_df = run(
        "dsp_account_counts",
        ad_profiles=[
            {"id": id, "dsp_advertiser_ids": advertiser_ids}
            for id, advertiser_ids in advertisers_by_profile.items()
        ],
        account_integrations=[
            make_integration(1, 1),
            make_integration(2, 2),
            make_integration(3, 3, active_int=0),
            make_integration(4, 4),
        ],
        integration_profiles=[
            *first_integration_links,
            link(2, 3),
            link(3, 1),
            link(4, 2),
        ],
    )
    assert collect_sorted_rows(counts_df) == [(1, 2, 3), (2, 1, 0), (4, 1, 2)]


def test_rollup_sums_counts_and_takes_max_of_cap_and_marketplace_count(run):
    rollup_df = run(
        "organization_rollup",
        Days(MIDNIGHT.date(), MIDNIGHT.date()),
        organizations=[
            organization(1, asin_cap=5),
            organization(2, agency_id=1, asin_cap=9),
            organization(3),
        ],
        org_resources=[
            make_seller_account(id, "seller_central", country, None)
            for id, country in [(1, "US"), (2, "DE"), (2, "FR")]
        ],
    )
    columns = (
        "billing_entity_id",
        "seller_central_accounts",
        "spapi_marketplaces",
        "asin_cap",
        "dashboards",
    )
    assert collect_sorted_rows(rollup_df, *columns) == [
        (1, 3, 2, 9, None),
        (3, None, None, None, None),
    ]


def test_calendar_covers_every_billing_day(run):
    facts = [fact(1, "2023-01-01", 0, 2), fact(1, "2024-03-31", 0, 3)]
    calendar_df = run(
        "campaign_calendar_with_totals", **ADVERTISER_TABLES, campaign_facts=facts
    )
    billed_df = run(
        "billing_entity_day_totals", **ADVERTISER_TABLES, campaign_facts=facts
    )
    assert collect_sorted_rows(calendar_df.agg(F.count("*"), F.sum("cost"))) == [
        (456, 5)
    ] and collect_sorted_rows(billed_df, "cost") == [(2,), (3,)]


def test_open_ended_version_is_live_in_every_daily_snapshot(run):
    live_df = run(
        "live_versions_as_of",
        segments=[segment(1, 1)],
        segment_versions=[make_version(1, 1, 7, "2023-05-05")],
    )
    assert live_df.select("period").distinct().count() == 91


def test_duplicate_and_superseded_facts_count_as_overbilling(run):
    facts = [
        *[fact(1, "2024-01-05", 10, 4)] * 2,
        fact(1, "2024-01-05", 1, 1, loaded_at=at("2024-02-01")),
        fact(1, "2024-01-06", None, 7),
        fact(1, "2024-01-06", 0, 1),
        *[fact(1, "2024-01-07", 50, 50, ad_group_id=None)] * 2,
        *[fact(1, "2024-01-08", 50, 50, "EUR")] * 2,
    ]
    overbilling_df = run(
        "restatement_overbilling", **ADVERTISER_TABLES, campaign_facts=facts
    )
    assert collect_sorted_rows(overbilling_df) == [(1, day("2024-01-01"), 3, 20, 15)]


def test_last_known_rate_is_minimum_on_latest_day_with_non_null_rate(run):
    rates = [
        rate("2024-01-02", "EUR", 3),
        rate("2024-01-02", "EUR", 2),
        rate("2024-01-04", "EUR", None),
    ]
    costs = [
        ("01", 1000, "EUR"),
        ("02", 1, "EUR"),
        ("04", 10, "EUR"),
        ("04", 100, "USD"),
        ("04", 1000, "eur"),
    ]
    facts = [
        fact(1, f"2024-01-{day_of_month}", None, cost, currency)
        for day_of_month, cost, currency in costs
    ]
    billed_df = run(
        "billing_with_last_known_rates",
        **ADVERTISER_TABLES | {"currency_conversions": rates},
        campaign_facts=facts,
    )
    assert collect_sorted_rows(billed_df) == [
        (1, day("2024-01-01"), 5, 1, 2, None, 122)
    ]


def test_constant_currency_growth_uses_prior_year_mean_rate(run):
    quotes = [
        ("2023-01-03", "EUR", 1),
        ("2023-01-20", "EUR", 3),
        ("2024-01-09", "EUR", 5),
        ("2024-01-09", "GBP", 1),
    ]
    costs = [
        ("2023-01-05", 10, "EUR"),
        ("2024-01-05", 15, "EUR"),
        ("2024-01-05", 99, "GBP"),
    ]
    growth_df = run(
        "constant_currency_growth",
        **ADVERTISER_TABLES
        | {"currency_conversions": [rate(*quote) for quote in quotes]},
        campaign_facts=[
            fact(1, date, None, cost, currency) for date, cost, currency in costs
        ],
    )
    assert collect_sorted_rows(growth_df) == [(1, day("2024-01-01"), 20, 75, 30, 1.5)]


def test_anomalies_require_two_weeks_of_history_and_more_than_threefold_change(run):
    costs = [6] * 7 + [9] * 6 + [99, 19, 27, 3, 1]
    facts = [
        fact(1, day("2024-01-01") + timedelta(days=n), 1, cost)
        for n, cost in enumerate(costs)
    ]
    assert collect_sorted_rows(
        run("ad_spend_anomalies", **ADVERTISER_TABLES, campaign_facts=facts)
    ) == [
        (1, day("2024-01-15"), 19, 6, 14, "spike"),
        (1, day("2024-01-18"), 1, 9, 17, "drop"),
    ]


def test_trailing_windows_span_calendar_days(run):
    amounts = [
        ("01-03", 50, 1000),
        ("01-04", None, 100),
        ("01-26", 0, 10),
        ("01-27", 4, 1),
        ("02-02", 220, 1),
    ]
    facts = [fact(1, f"2024-{date}", sales, cost) for date, sales, cost in amounts]
    windows = collect_sorted_rows(
        run("ad_spend_trailing_windows", **ADVERTISER_TABLES, campaign_facts=facts)
    )
    assert len(windows) == 5 and windows[-1] == (
        1,
        day("2024-02-02"),
        2,
        112,
        224,
        1,
        2.0,
    )


def test_overlapping_versions_and_simultaneous_changes_do_not_inflate_peak_usage(run):
    lifetimes = [(7, "01", "21"), (7, "05", "16"), (8, "11", "16"), (9, "16", "21")]
    versions = [
        make_version(1, 1, product_id, f"2023-04-{start}", f"2023-04-{end}")
        for product_id, start, end in lifetimes
    ]
    usage_df = run(
        "peak_and_prorated_usage", segments=[segment(1, 1)], segment_versions=versions
    )
    assert collect_sorted_rows(usage_df) == [
        (day("2023-04-01"), 1, 2, at("2023-04-11"), 1.0)
    ]


def test_retention_curve_right_censors_active_versions(run):
    versions = [
        make_version(1, 1, 7, "2024-03-01", "2024-03-03 23:00"),
        make_version(1, 1, 7, "2024-03-01"),
        make_version(2, 1, 7, "2024-03-29"),
        make_version(3, 1, 7, "2024-03-01", "2024-03-11"),
        make_version(4, 1, 7, "2024-03-01", "2024-04-01"),
        make_version(5, 1, 7, "2024-03-01", "2024-02-01"),
    ]
    retention_df = run(
        "product_retention_curve", segments=[segment(1, 1)], segment_versions=versions
    )
    assert collect_sorted_rows(retention_df) == [
        (False, 2, 4, 1, pytest.approx(0.75)),
        (False, 10, 2, 1, pytest.approx(0.375)),
    ]


def test_utilization_is_reported_for_all_five_caps(run):
    subscriptions = [
        (1, "enabled", False),
        (1, "enabled", False),
        (2, "enabled", None),
        (3, "Enabled", False),
    ]
    capped_org = organization(
        1, asin_cap=4, sov_keyword_cap=1, ad_account_cap=0, user_cap=2
    )
    utilization_df = run(
        "cap_utilization",
        organizations=[capped_org, organization(2, locked=1)],
        segments=[segment(1, 1)],
        segment_versions=[
            make_version(1, 1, 7, "2024-03-31"),
            make_version(2, 1, 8, "2024-03-31 00:01"),
        ],
        keyword_subscriptions=[
            {
                "organization_id": 1,
                "keyword_id": id,
                "subscription_state": state,
                "platform_managed": managed,
            }
            for id, state, managed in subscriptions
        ],
        account_integrations=[make_integration(1, 1)],
        integration_profiles=[link(1, 5), link(1, 5), link(1, None)],
        org_resources=[resource(1, "dashboard"), *[resource(1, "member")] * 3],
    )
    assert collect_sorted_rows(utilization_df) == [
        (1, "ad_account", 1, 0, 1, None),
        (1, "asin", 1, 4, 0, 0.25),
        (1, "dashboard", 1, None, 0, None),
        (1, "sov_keyword", 1, 1, 0, 1.0),
        (1, "user", 3, 2, 1, 1.5),
    ]


def test_breach_ends_when_usage_returns_to_cap(run):
    lifetimes = [
        (1, "01-01", None),
        (2, "03-01", "03-04"),
        (3, "03-02", "03-03"),
        (4, "03-30", None),
    ]
    episodes_df = run(
        "cap_breach_episodes",
        organizations=[organization(1, asin_cap=1)],
        segments=[segment(1, 1)],
        segment_versions=[
            make_version(n, 1, n, f"2024-{start}", end and f"2024-{end}")
            for n, start, end in lifetimes
        ],
    )
    assert collect_sorted_rows(episodes_df) == [
        (1, day("2024-03-01"), day("2024-03-03"), 3, 3, 4, False),
        (1, day("2024-03-30"), day("2024-03-31"), 2, 2, 2, True),
    ]


def test_closed_months_are_immutable_and_late_facts_become_adjustments(
    spark, source, tmp_path
):
    def close_month(month):
        return collect_sorted_rows(
            JOBS["billing_month_close"](
                spark, source_dir, month, str(tmp_path / "journal")
            )
        )

    january, february, march = (day(f"2023-0{month}-01") for month in (1, 2, 3))
    facts = [
        fact(1, "2023-01-10", 5, 4),
        fact(1, "2023-01-11", None, 2, loaded_at=at("2023-02-14 23:59:59")),
        fact(1, "2023-01-10", -9, -9, loaded_at=at("2023-02-15")),
        fact(1, "2023-01-12", 50, 50, loaded_at=at("2023-04-15")),
    ]
    source_dir = source(**ADVERTISER_TABLES, campaign_facts=facts)
    posted_entries = [
        (1, january, january, "charge", 5, 6),
        (1, february, january, "adjustment", -5, -4),
    ]
    assert close_month(february) == posted_entries
    support.add_file(source_dir, "campaign_facts", [fact(1, "2023-02-01", 0, 7)])
    assert close_month(february) == posted_entries
    assert close_month(march) == [
        *posted_entries,
        (1, march, february, "adjustment", 0, 7),
    ]


def test_archive_excludes_agencies_and_profiles_still_in_use(run, spark, tmp_path):
    agency_by_org = {2: 3, 3: 2, 4: 5, 5: 4}
    closed_orgs = [
        organization(id, agency_id=agency_id, enabled=False, locked=1)
        for id, agency_id in agency_by_org.items()
    ]
    summary_df = run(
        "closed_tenant_archive",
        str(tmp_path / "split"),
        organizations=[
            organization(1, agency_id=2, enabled=None, locked=1),
            *closed_orgs,
        ],
        account_integrations=[make_integration(1, 1), make_integration(4, 4)],
        integration_profiles=[
            link(4, 7),
            link(4, 8),
            link(1, 8, status="revoked"),
            link(4, None),
        ],
        campaigns=[
            {"id": 70, "profile_id": 7},
            {"id": 80, "profile_id": 8},
            {"id": 90},
        ],
        campaign_facts=[
            fact(campaign_id, "2024-01-01", 1, 1)
            for campaign_id in (70, 70, 80, 90, None)
        ],
    )
    assert summary_df.count() == 22
    assert collect_sorted_rows(
        summary_df.where("side = 'archived' AND row_count > 0").drop("side")
    ) == [
        ("account_integrations", 1, 4),
        ("campaign_facts", 2, 140),
        ("campaigns", 1, 70),
        ("integration_profiles", 3, 12),
        ("organizations", 2, 9),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/split/kept/organizations.parquet"), "id"
    ) == [(1,), (2,), (3,)]
