"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from meterhouse.billing.marketplaces import QUANTILES, campaign_cost_quantiles
from meterhouse.definitions import build_sql
from tests.support import run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample, awkward):
    return sample("sf0.1") if request.param == "sample" else awkward


def test_quantiles_are_observed_costs_within_rank_tolerance(spark, folder):
    _, groups = run_sql(
        folder,
        f"""SELECT month, country_code, list(cost__sum ORDER BY cost__sum) FROM ({build_sql("marketplace_days")})
        WHERE cost__sum > 0 AND country_code IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        (row.month, row.country_code): row
        for row in campaign_cost_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for month, country, costs in groups:
        row, tolerance = estimates[month, country], 0.005 * len(costs) + 1
        assert row.campaign_days == len(costs)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(costs, row[name]) + 1
            max_rank = bisect_right(costs, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(costs)
                <= max_rank + tolerance
            )
