"""Helpers for building small source tables and comparing query results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.sources.schemas import LOCAL_SALES, SCHEMAS

day = date.fromisoformat


def at(text):
    return text and datetime.fromisoformat(text)


def to_decimal(amount):
    return None if amount is None else Decimal(str(amount))


def organization(id, **columns):
    return {
        "id": id,
        "name": f"Tenant {id}",
        "enabled": True,
        "locked": 0,
        "created_date": at("2022-01-01"),
    } | columns


def segment(id, organization_id, **columns):
    return {
        "id": id,
        "organization_id": organization_id,
        "enabled": 1,
        "is_demo": 0,
    } | columns


def make_version(
    version_id, segment_id, product_id, created, inactive=None, paused=None
):
    timestamps = {
        "created_at": at(created),
        "inactive_at": at(inactive),
        "paused_at": at(paused),
    }
    return {
        "version_id": version_id,
        "segment_id": segment_id,
        "product_id": product_id,
    } | timestamps


def make_integration(id, organization_id, **columns):
    return {"id": id, "organization_id": organization_id, "active_int": 1} | columns


def link(integration_id, profile_id, **columns):
    statuses = {"status": "active", "selected_status": "active"}
    return (
        {"account_integration_id": integration_id, "profile_id": profile_id}
        | statuses
        | columns
    )


def fact(campaign_id, report_date, sales, cost, currency="USD", **columns):
    return {
        "campaign_id": campaign_id,
        "report_date": day(str(report_date)),
        "ad_group_id": 1,
        "currency_code_id": currency,
        LOCAL_SALES: to_decimal(sales),
        "cost": to_decimal(cost),
        "loaded_at": at(str(report_date)) + timedelta(hours=27),
    } | columns


def rate(rate_date, currency="USD", value=1):
    return {
        "rate_date": day(str(rate_date)),
        "from_currency_id": currency,
        "to_currency_id": "USD",
        "rate": to_decimal(value),
    }


def make_advertiser_tables(count, days):
    """Build source tables where organization n is billed for campaign n, with a USD rate for each day."""
    ids = range(1, count + 1)
    return {
        "organizations": [organization(n) for n in ids],
        "account_integrations": [make_integration(n, n) for n in ids],
        "integration_profiles": [link(n, n) for n in ids],
        "campaigns": [{"id": n, "profile_id": n} for n in ids],
        "currency_conversions": [rate(label) for label in days.labels()],
    }


@cache
def arrow_schema(name):
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def add_file(source_dir, name, rows):
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(source_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(name)),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_source(source_dir, tables):
    """Write all source tables. Omitted tables are empty and omitted columns are null."""
    for name in SCHEMAS:
        add_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def run_sql(source_dir, query):
    """Run a DuckDB query against the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    """Return rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(columns, rows, source_dir, query):
    """Assert that columns and rows match the DuckDB result, allowing a rounding tolerance only for doubles."""
    expected_columns, expected_rows = run_sql(source_dir, query)
    assert columns == expected_columns
    assert len(rows) == len(expected_rows)
    for actual, expected in zip(sort_rows(rows), sort_rows(expected_rows)):
        assert actual == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected
        )
