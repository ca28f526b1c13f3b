"""Test metering against hand-calculated results and, for generated histories, a reference implementation."""

from collections import Counter
from datetime import datetime, time, timedelta

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from meterhouse import Days, Months, Tables
from meterhouse.plans import usage
from meterhouse.usage.changes import usage_change_attribution
from meterhouse.usage.products import usage_monthly_movement
from tests.awkward import generate_edge_case_tables
from tests.support import (
    at,
    day,
    organization,
    collect_sorted_rows,
    segment,
    make_version,
)

SEGMENT_OWNERS = {10: 1, 11: 1, 20: 2, 30: 3, 50: 5, 51: 5, 60: 6}
HISTORY_TABLES = {
    "organizations": [organization(id) for id in range(1, 7)],
    "segments": [
        *map(segment, SEGMENT_OWNERS, SEGMENT_OWNERS.values()),
        segment(12, 1, is_demo=1),
        segment(40, 4, legacy_segment_id=9),
    ],
    "segment_versions": [
        make_version(1, 10, 100, "2023-12-01"),
        make_version(2, 11, 100, "2023-12-01"),
        make_version(3, 10, 101, "2024-01-31 23:59:59"),
        make_version(4, 10, 102, "2024-01-31 23:59:59.5"),
        make_version(5, 12, 103, "2023-12-01"),
        make_version(6, 20, 200, "2023-12-01", inactive="2024-01-20"),
        make_version(7, 30, 200, "2023-12-01"),
        make_version(8, 30, 300, "2023-12-01"),
        make_version(9, 40, 400, "2023-10-01", inactive="2023-11-15"),
        make_version(10, 40, 401, "2023-11-01"),
        make_version(11, 40, 402, "2023-11-01"),
        make_version(12, 40, 403, "2023-12-01"),
        make_version(13, 50, 500, "2023-11-01", paused="2023-12-01"),
        make_version(14, 51, 501, "2023-11-01", paused="2023-12-01"),
        make_version(15, 51, 500, "2023-11-01"),
        make_version(16, 51, 502, "2023-11-01", paused="2024-01-01"),
        make_version(17, 60, 500, "2023-11-01"),
    ],
}
WINTER_MONTHS = Months(day("2024-01-01"), day("2024-02-29"))


def collect_metered_usage(spark, source_dir, periods):
    usage_by_period = {}
    for row in usage.compute_product_usage(
        Tables(spark, source_dir), periods
    ).collect():
        usage_by_period.setdefault(str(row.period), {})[row.organization_id] = row.usage
    return usage_by_period


def with_versions(*extra_versions):
    return HISTORY_TABLES | {
        "segment_versions": [*HISTORY_TABLES["segment_versions"], *extra_versions]
    }


def reference_usage(tables, start, end):
    """Compute the expected usage per organization for one period using Python sets."""

    def sql_not_in(value, members):
        return not members or not ({value, None} & members or value is None)

    segments = {row["id"]: row for row in tables["segments"] if row["is_demo"] == 0}
    versions = [
        segments[row["segment_id"]] | row
        for row in tables["segment_versions"]
        if row["segment_id"] in segments
    ]
    live_versions = [
        v
        for v in versions
        if (v["created_at"] or datetime.max) <= end
        and (v["inactive_at"] or datetime.max) > start
    ]
    removed_product_ids = {
        v["product_id"]
        for v in versions
        if v["inactive_at"] and start <= v["inactive_at"] <= end
    }
    earliest_created_at = {
        v["segment_id"]: v["created_at"]
        for v in sorted(live_versions, key=lambda v: v["created_at"], reverse=True)
    }
    baseline_version_ids = {
        v["version_id"]
        for v in live_versions
        if v.get("legacy_segment_id")
        and v["created_at"] == earliest_created_at[v["segment_id"]]
    }
    eligible_versions = [
        v for v in live_versions if sql_not_in(v["version_id"], baseline_version_ids)
    ]
    paused_versions = [
        v
        for v in eligible_versions
        if (v["paused_at"] or datetime.max) < start
        and (v["inactive_at"] or datetime.max) > end
    ]
    products_by_org = {}
    for v in eligible_versions:
        is_unpaused = any(
            sql_not_in(v[key], {p[key] for p in paused_versions})
            for key in ("product_id", "segment_id")
        )
        if is_unpaused and sql_not_in(v["product_id"], removed_product_ids):
            products_by_org.setdefault(v["organization_id"], set()).add(v["product_id"])
    known_org_ids = {row["id"] for row in tables["organizations"]}
    return {
        org_id: len(product_ids - {None})
        for org_id, product_ids in products_by_org.items()
        if org_id in known_org_ids
    }


def reference_usage_by_period(tables, periods):
    windows = [
        (
            (at(f"{label:%Y-%m}-01"), at(f"{label} 23:59:59"))
            if isinstance(periods, Months)
            else (at(str(label)),) * 2
        )
        for label in periods.labels()
    ]
    return {
        str(start.date()): counts
        for start, end in windows
        if (counts := reference_usage(tables, start, end))
    }


def test_monthly_usage_matches_expected_counts(spark, source):
    assert collect_metered_usage(spark, source(**HISTORY_TABLES), WINTER_MONTHS) == {
        "2024-01-01": {1: 2, 3: 1, 4: 1, 5: 1, 6: 1},
        "2024-02-01": {1: 3, 3: 2, 4: 1, 6: 1},
    }


def test_daily_snapshot_usage_matches_expected_counts(spark, source):
    actual = collect_metered_usage(
        spark, source(**HISTORY_TABLES), Days(day("2024-01-15"), day("2024-01-20"))
    )
    assert actual["2024-01-15"] == {1: 1, 2: 1, 3: 2, 4: 1, 6: 1}
    assert actual["2024-01-20"] == {1: 1, 3: 1, 4: 1, 6: 1}


def test_removing_version_with_null_product_excludes_all_usage_for_month(spark, source):
    tables = with_versions(
        make_version(18, 20, None, "2023-12-01", inactive="2024-01-10")
    )
    assert list(collect_metered_usage(spark, source(**tables), WINTER_MONTHS)) == [
        "2024-02-01"
    ]


def test_billable_version_with_null_product_yields_zero_usage_row(spark, source):
    actual = collect_metered_usage(
        spark,
        source(**with_versions(make_version(18, 20, None, "2023-12-01"))),
        WINTER_MONTHS,
    )
    assert 2 not in actual["2024-01-01"]
    assert actual["2024-02-01"][2] == 0


def test_removal_within_last_second_of_month_falls_between_periods(spark, source):
    tables = with_versions(
        make_version(18, 20, 300, "2023-12-01", inactive="2024-01-31 23:59:59.5")
    )
    actual = collect_metered_usage(spark, source(**tables), WINTER_MONTHS)
    assert (
        actual["2024-01-01"][2],
        actual["2024-01-01"][3],
        actual["2024-02-01"][3],
    ) == (1, 1, 2)


@pytest.mark.parametrize("kind", [Days, Months])
def test_reversed_range_has_no_periods(spark, source, kind):
    reversed_range = kind(day("2024-01-20"), day("2024-01-10"))
    assert reversed_range.table(spark).count() == 0
    assert collect_metered_usage(spark, source(**HISTORY_TABLES), reversed_range) == {}


def test_month_periods_have_bounds_and_labels(spark):
    assert collect_sorted_rows(
        Months(day("2024-02-10"), day("2024-02-11")).table(spark)
    ) == [
        (
            day("2024-02-01"),
            at("2024-02-01"),
            at("2024-02-29 23:59:59"),
            day("2024-02-29"),
        )
    ]


# For the ranges tested below, the second block starts on 2024-03-04 (days) and 2024-03-01 (months).
TIMESTAMP_STRATEGY = st.builds(
    lambda midnight, seconds: at(midnight) + timedelta(seconds=seconds),
    st.sampled_from(
        [
            "2023-12-01",
            "2024-01-01",
            "2024-02-01",
            "2024-03-01",
            "2024-03-03",
            "2024-03-04",
            "2024-05-01",
        ]
    ),
    st.sampled_from([0, -1, -0.5, 1e-6]),
)
VERSION_STRATEGY = st.fixed_dictionaries(
    {
        "version_id": st.sampled_from([*range(30), None]),
        "segment_id": st.sampled_from([40, 40, 10, 11, 20, 12, None]),
        "product_id": st.sampled_from([*range(12), None]),
        "created_at": TIMESTAMP_STRATEGY,
        "inactive_at": st.none() | TIMESTAMP_STRATEGY,
        "paused_at": st.none() | TIMESTAMP_STRATEGY,
    }
)


@pytest.mark.parametrize(
    "periods",
    [
        Days(day("2024-01-01"), day("2024-03-10")),
        Months(day("2018-12-01"), day("2024-04-30")),
    ],
    ids=str,
)
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(versions=st.lists(VERSION_STRATEGY, min_size=20, max_size=40))
def test_usage_matches_reference_implementation_for_each_period(
    spark, source, periods, versions
):
    tables = HISTORY_TABLES | {"segment_versions": versions}
    assert collect_metered_usage(
        spark, source(**tables), periods
    ) == reference_usage_by_period(tables, periods)


def test_monthly_movement_tracks_products_across_block_boundary(spark, source):
    versions = [
        make_version(1, 10, 1, "2024-01-10"),
        make_version(2, 10, 2, "2023-12-10", inactive="2024-01-10"),
        make_version(3, 10, 2, "2024-03-10"),
        make_version(4, 10, 3, "2024-02-10", inactive="2024-03-10"),
    ]
    source_dir = source(**HISTORY_TABLES | {"segment_versions": versions})
    movement_df = usage_monthly_movement(
        spark, source_dir, Months(day("2018-12-01"), day("2024-03-31"))
    )
    assert collect_sorted_rows(movement_df.where("month = '2024-03-01'")) == [
        (day("2024-03-01"), 1, 2, 0, 1, 1, 1, 2)
    ]


def test_attribution_reports_cause_of_each_usage_change(spark, source):
    versions = [
        make_version(1, 10, 1, "2024-01-02 09:00", inactive="2024-03-04"),
        make_version(2, 20, 1, "2023-12-01"),
        make_version(
            3, 30, 3, "2023-12-01", inactive="2024-01-20 09:00", paused="2024-01-10"
        ),
        make_version(4, 30, 3, "2024-01-20 09:00"),
        make_version(5, 40, 4, "2023-10-01", inactive="2024-02-01 09:00"),
        make_version(6, 40, 5, "2023-11-01"),
    ]
    source_dir = source(**HISTORY_TABLES | {"segment_versions": versions})
    assert collect_sorted_rows(
        usage_change_attribution(
            spark, source_dir, Days(day("2024-01-01"), day("2024-03-31"))
        )
    ) == [
        (at("2024-01-03"), 1, "added", "own", 1),
        (at("2024-01-11"), 3, "paused", "own", -1),
        (at("2024-01-21"), 3, "resumed", "own", 1),
        (at("2024-02-02"), 4, "entered_baseline", "own", -1),
        (at("2024-03-04"), 1, "removed", "own", -1),
        (at("2024-03-04"), 2, "deactivated", "other_tenant", -1),
        (at("2024-03-05"), 2, "deactivation_passed", "other_tenant", 1),
    ]


def test_attributed_changes_sum_to_daily_usage_delta(spark, awkward):
    days = Days(day("2023-01-01"), day("2023-08-31"))
    tables = generate_edge_case_tables()
    usage_by_day = {
        label: Counter(reference_usage(tables, *[datetime.combine(label, time())] * 2))
        for label in days.labels()
    }
    residuals = Counter()
    for label in days.labels()[1:]:
        residuals.update(
            {(label, org_id): count for org_id, count in usage_by_day[label].items()}
        )
        residuals.subtract(
            {
                (label, org_id): count
                for org_id, count in usage_by_day[label - timedelta(days=1)].items()
            }
        )
    assert any(residuals.values())
    for row in usage_change_attribution(spark, awkward, days).collect():
        residuals[row.day.date(), row.organization_id] -= row.usage_change
    assert not any(residuals.values())
