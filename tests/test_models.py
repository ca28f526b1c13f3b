"""Model tests: holdout accuracy, no data leakage, and valid output on edge-case rows."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from meterhouse import Days
from meterhouse.models.clusters import organization_usage_clusters
from meterhouse.models.features import RESOURCE_KINDS
from meterhouse.models.forecast import ad_cost_forecast
from meterhouse.models.keywords import keyword_recommendations
from meterhouse.models.level_shifts import spend_level_shifts
from meterhouse.models.response import missing_sales_estimates
from meterhouse.models.risks import account_lock_risk, cap_overage_risk
from meterhouse.sources.schemas import LOCAL_SALES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_advertiser_tables,
    at,
    day,
    fact,
    to_decimal,
    collect_sorted_rows,
    run_sql,
)


def as_pandas(df):
    return df.toArrow().to_pandas()


def sum_absolute_errors(pdf, predicted_col, actual_col):
    return (pdf[predicted_col] - pdf[actual_col]).abs().sum()


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def collect_by_key(df, *columns):
    """Collect the last column into a dict keyed by a tuple of the preceding columns."""
    return {row[:-1]: row[-1] for row in collect_sorted_rows(df, *columns)}


def make_modified_source(source, table_name, get_overrides):
    """Build a source from the edge-case tables, merging ``get_overrides(row)`` into each row of ``table_name``."""
    tables = generate_edge_case_tables()
    return source(
        **tables
        | {table_name: [row | get_overrides(row) for row in tables[table_name]]}
    )


def test_forecast_beats_recent_mean_baseline(spark, sample):
    pdf = as_pandas(ad_cost_forecast(spark, sample("sf0.1")))
    assert (pdf.groupby("billing_entity_id").size() == 14).all()
    assert sum_absolute_errors(
        pdf, "forecast_cost", "actual_cost"
    ) <= 0.95 * sum_absolute_errors(pdf, "baseline_cost", "actual_cost")


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_holdout(
    spark, source
):
    days = Days(day("2024-01-01"), day("2024-03-31"))
    typical_costs = {date: 50 if date.weekday() >= 5 else 100 for date in days.labels()}
    costs = (
        typical_costs
        | {day("2024-03-12"): 2900}
        | dict.fromkeys(days.labels()[-14:], 7)
    )
    facts = [
        *(fact(1, date, None, cost) for date, cost in costs.items()),
        fact(2, "2024-03-20", 1, 1),
    ]
    rows = collect_sorted_rows(
        ad_cost_forecast(
            spark, source(**make_advertiser_tables(2, days), campaign_facts=facts)
        )
    )
    assert rows == [
        (1, date, 7, pytest.approx(5200 / 28), pytest.approx(typical_costs[date]))
        for date in days.labels()[-14:]
    ]


def test_sales_estimates_beat_overall_roas_baseline(spark, sample):
    pdf = as_pandas(missing_sales_estimates(spark, sample("sf0.01"))).dropna(
        subset="actual_sales"
    )
    assert len(pdf) >= 2000
    assert sum_absolute_errors(
        pdf, "estimated_sales", "actual_sales"
    ) <= 0.85 * sum_absolute_errors(pdf, "baseline_sales", "actual_sales")


def test_holdout_sales_do_not_leak_into_estimates(spark, source, awkward):
    def inflate_holdout_sales(row):
        return (
            {LOCAL_SALES: to_decimal(1_000_000)}
            if str(row["report_date"]).startswith("2024-03")
            else {}
        )

    columns = "campaign_id", "report_date_day", "estimated_sales"
    estimates = collect_by_key(missing_sales_estimates(spark, awkward), *columns)
    assert estimates and all(
        0 <= estimate < math.inf for estimate in estimates.values()
    )
    inflated_df = missing_sales_estimates(
        spark, make_modified_source(source, "campaign_facts", inflate_holdout_sales)
    )
    assert collect_by_key(inflated_df, *columns) == pytest.approx(estimates)


def test_overage_risk_ranks_actual_overages_first(spark, sample):
    pdf = as_pandas(cap_overage_risk(spark, sample("sf0.1")))
    assert pdf.risk.between(0, 1).all() and (pdf.tracked_products <= pdf.asin_cap).all()
    assert area_under_curve(pdf.went_over, pdf.risk) >= 0.8


def test_post_cutoff_data_does_not_leak_into_overage_risk(spark, source, awkward):
    def nullify_after_cutoff(row):
        return {
            column: None
            for column in ("created_at", "inactive_at")
            if row[column] and row[column] > at("2024-01-01")
        }

    columns = "organization_id", "tracked_products", "risk"
    risks = collect_by_key(cap_overage_risk(spark, awkward), *columns)
    pre_cutoff_df = cap_overage_risk(
        spark, make_modified_source(source, "segment_versions", nullify_after_cutoff)
    )
    assert risks and collect_by_key(pre_cutoff_df, *columns) == pytest.approx(risks)


def test_lock_scores_rank_locked_accounts_first(spark, sample):
    pdf = as_pandas(account_lock_risk(spark, sample("sf0.1")))
    assert len(pdf) == 3000 and pdf.lock_score.between(0, 1).all()
    labelled_pdf = pdf[pdf.locked.isin([0, 1])]
    assert area_under_curve(labelled_pdf.locked == 1, labelled_pdf.lock_score) >= 0.65


def test_organization_flags_do_not_leak_into_own_lock_score(spark, source):
    def get_lock_score(flags):
        source_dir = make_modified_source(
            source,
            "organizations",
            lambda row: flags if row["id"] == 1 else {"locked": row["id"] % 2},
        )
        return (
            account_lock_risk(spark, source_dir)
            .where("organization_id = 1")
            .first()
            .lock_score
        )

    assert get_lock_score({"locked": 0, "enabled": True}) == pytest.approx(
        get_lock_score({"locked": 1, "enabled": False})
    )


def test_clusters_halve_variance_and_report_squared_distance_to_centroid(spark, sample):
    relations = ["segments", "account_integrations", "keyword_subscriptions"]
    relations += [
        f"(FROM org_resources WHERE kind = '{kind}')" for kind in RESOURCE_KINDS
    ]
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM {relation} WHERE organization_id = o.id)"
        for relation in relations
    )
    counts_pdf = pd.DataFrame(
        run_sql(sample("sf0.01"), f"SELECT id, {count_exprs} FROM organizations o")[1]
    ).set_index(0)
    clusters_df = organization_usage_clusters(spark, sample("sf0.01"))
    pdf = as_pandas(clusters_df).set_index("organization_id").loc[counts_pdf.index]
    features = np.log1p(counts_pdf)
    centroids = features.groupby(pdf.cluster_id).transform("mean")
    assert set(pdf.cluster_id) == set(range(6))
    assert list(pdf.resource_rows) == list(counts_pdf.sum(axis=1))
    assert np.allclose(pdf.squared_distance, ((features - centroids) ** 2).sum(axis=1))
    assert (
        pdf.squared_distance.sum()
        <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def load_keyword_pairs(source_dir):
    """Return the training keywords by organization and the holdout (organization, keyword) pairs."""
    _, pairs = run_sql(
        source_dir,
        """SELECT organization_id, keyword_id, min(updated_date) < '2024-03-01' FROM keyword_subscriptions
        WHERE subscription_state = 'enabled' GROUP BY ALL""",
    )
    train_keywords, holdout_pairs = {}, set()
    for org_id, keyword, is_train in (pair for pair in pairs if None not in pair):
        if is_train:
            train_keywords.setdefault(org_id, set()).add(keyword)
        else:
            holdout_pairs.add((org_id, keyword))
    return train_keywords, holdout_pairs


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_keywords, holdout_pairs = load_keyword_pairs(sample("sf0.1"))
    subscriber_counts = Counter(
        keyword for keywords in train_keywords.values() for keyword in keywords
    )
    ranked_keywords = sorted(
        subscriber_counts, key=lambda keyword: (-subscriber_counts[keyword], keyword)
    )
    baseline_pairs = {
        (org_id, keyword)
        for org_id, org_keywords in train_keywords.items()
        for keyword in [
            keyword
            for keyword in ranked_keywords[: len(org_keywords) + 10]
            if keyword not in org_keywords
        ][:10]
        if len(org_keywords) >= 3
    }
    recommended_pairs = set(
        collect_sorted_rows(
            keyword_recommendations(spark, sample("sf0.1")),
            "organization_id",
            "keyword_id",
        )
    )
    assert len(recommended_pairs) == len(baseline_pairs)
    assert len(recommended_pairs & holdout_pairs) >= 1.2 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommendations_are_new_ranked_and_independent_of_holdout(
    spark, source, awkward
):
    train_keywords, _ = load_keyword_pairs(awkward)
    recommendations = collect_sorted_rows(keyword_recommendations(spark, awkward))
    for org_id, org_keywords in train_keywords.items():
        rows, candidates = [
            row for row in recommendations if row[0] == org_id
        ], set().union(*train_keywords.values()) - org_keywords
        assert [row[1] for row in rows] == list(
            range(1, min(len(candidates), 10) + 1 if len(org_keywords) >= 3 else 1)
        )
        assert len({row[2] for row in rows} & candidates) == len(rows)
        assert rows == sorted(rows, key=lambda row: -row[3])

    def replace_holdout_keyword(row):
        return (
            {"keyword_id": 1}
            if row["updated_date"] and row["updated_date"] >= at("2024-03-01")
            else {}
        )

    assert (
        collect_sorted_rows(
            keyword_recommendations(
                spark,
                make_modified_source(
                    source, "keyword_subscriptions", replace_holdout_keyword
                ),
            )
        )
        == recommendations
    )


def test_level_shift_detection_finds_exact_day_and_ignores_seasonality_and_spikes(
    spark, source
):
    days = Days(day("2023-01-01"), day("2023-07-31"))
    rng = random.Random(5)
    shift_day = day("2023-03-15")
    entity_multipliers = {
        1: lambda date: 3 if date >= shift_day else 1,
        2: lambda date: 0.4 if date >= shift_day + timedelta(days=60) else 1,
        3: lambda date: 40 if date == shift_day else 1,
        4: lambda date: 5 if 0 <= (date - shift_day).days < 9 else 1,
    }

    def simulate_cost(entity_id, date):
        seasonal_factor = (0.5 if date.weekday() >= 5 else 1) * (
            2.5 if date >= day("2023-05-01") else 1
        )
        return round(
            100
            * entity_id
            * seasonal_factor
            * entity_multipliers.get(entity_id, lambda _: 1)(date)
            * rng.uniform(0.92, 1.08),
            2,
        )

    facts = [
        fact(entity_id, date, None, simulate_cost(entity_id, date))
        for entity_id in range(1, 13)
        for date in days.labels()
    ]
    edge_case_facts = [
        fact(5, "2023-04-02", 1, -99_999),
        fact(None, "2023-04-02", 1, 1),
        fact(6, "2023-04-02", None, None),
    ]
    shifts_df = spend_level_shifts(
        spark,
        source(
            **make_advertiser_tables(12, days), campaign_facts=facts + edge_case_facts
        ),
    )
    assert collect_sorted_rows(
        shifts_df, "billing_entity_id", "shift_day", "direction", "change_factor"
    ) == [
        (1, shift_day, "up", pytest.approx(3, rel=0.1)),
        (2, shift_day + timedelta(days=60), "down", pytest.approx(0.4, rel=0.1)),
    ]


@pytest.mark.parametrize(
    "model",
    [
        ad_cost_forecast,
        missing_sales_estimates,
        cap_overage_risk,
        account_lock_risk,
        organization_usage_clusters,
        keyword_recommendations,
        spend_level_shifts,
    ],
)
def test_model_returns_no_rows_for_empty_input(spark, empty, model):
    assert model(spark, empty).collect() == []
