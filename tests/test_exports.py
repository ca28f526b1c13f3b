"""Test report exports: file contents, reruns, interruptions and late-arriving data."""

import csv
import io
from datetime import timedelta
from pathlib import Path

import pytest

from meterhouse import Days
from meterhouse.plans import billing
from meterhouse.sources.schemas import SCHEMAS
from tests.support import add_file, make_advertiser_tables, at, day, fact, organization

EXPORT_DAYS = Days(day("2024-01-01"), day("2024-01-04"))
BILLING_HEADER = "billing_entity_id,billing_entity_name,billing_entity_locked,report_date_day,attributed_sales_14_day__sum,cost__sum"
USAGE_HEADER = "org_id,name,salesforce_id,agency_id,asin_cap,has_access_to_segment,segment_count,asin_count,date"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "exports")


@pytest.fixture
def spending(source):
    """Return a factory for sources where one billing entity has ad spend on the given days of January."""
    return lambda *days_of_month: source(
        **make_advertiser_tables(1, EXPORT_DAYS),
        campaign_facts=[
            fact(1, f"2024-01-0{day_of_month}", 10, 1) for day_of_month in days_of_month
        ],
    )


def test_range_partitioned_day_export_matches_single_task_output(
    spark, output, setting, capsys
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    column_exprs = [
        "id * 7919 % 20000",
        "'A, \\n'",
        "0",
        f"DATE '{EXPORT_DAYS.first}'",
        "id",
        "NULL",
    ]
    report_df = billing.REPORT.layout.arrange(
        spark.range(20_000).selectExpr(*column_exprs).toDF(*BILLING_HEADER.split(","))
    )
    export_folder = billing.REPORT.folder(spark, output)
    one_day = Days(EXPORT_DAYS.first, EXPORT_DAYS.first)
    export_folder.write(
        report_df,
        Days(
            EXPORT_DAYS.first - timedelta(days=spark.sparkContext.defaultParallelism),
            EXPORT_DAYS.first,
        ),
    )
    single_task_bytes = Path(export_folder.path_of(EXPORT_DAYS.first)).read_bytes()
    export_folder.write(report_df, one_day)
    assert (
        Path(export_folder.path_of(EXPORT_DAYS.first)).read_bytes() == single_task_bytes
    )
    assert not list(Path(export_folder.folder).glob("_scratch*"))
    export_folder.lines(report_df, one_day).explain()
    assert "rangepartitioning" in capsys.readouterr().out
