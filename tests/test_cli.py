import re
from fractions import Fraction
from pathlib import Path

import pytest

from meterhouse import Days, Months
from meterhouse.cli import parse_job_argument, discover_jobs, main
from tests.support import make_advertiser_tables, day, fact, collect_sorted_rows

DAYS = Days(day("2024-01-01"), day("2024-01-03"))


@pytest.fixture
def folder(source):
    return source(
        **make_advertiser_tables(1, DAYS),
        campaign_facts=[fact(1, label, 10, 1) for label in DAYS.labels()],
    )


def test_run_writes_job_result(spark, folder, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "campaign_day_totals",
            "--source",
            folder,
            "--set",
            "days=2024-01-02..2024-01-02",
            "--result",
            result_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(result_path)) == [
        (1, day("2024-01-02"), 10, 1)
    ]


def test_list_describes_every_job(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())


@pytest.mark.parametrize(
    ("job", "name", "text", "value"),
    [
        (
            "ad_spend_rollup",
            "months",
            "2024-01-01..2024-02-01",
            Months(day("2024-01-01"), day("2024-02-01")),
        ),
        ("refresh_billing_export", "loaded_since", "2024-03-01", day("2024-03-01")),
        ("top_campaigns_per_entity", "count", "3", 3),
        ("similar_product_catalogs", "threshold", "3/4", Fraction(3, 4)),
        ("stream_cap_watch", "store", "some/folder", "some/folder"),
    ],
)
def test_job_arguments_are_parsed_to_parameter_type(job, name, text, value):
    assert parse_job_argument(discover_jobs()[job], f"{name}={text}") == (name, value)


def test_unknown_job_argument_is_rejected():
    with pytest.raises(SystemExit, match="it takes months, count"):
        parse_job_argument(discover_jobs()["top_campaigns_per_entity"], "size=3")
