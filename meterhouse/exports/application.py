"""Export the reports directly from the application's relations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.defaults import LAST_CLOSED_DAY
from meterhouse.exports.inspection import column_totals
from meterhouse.exports.reports import REPORTS, write_reports
from meterhouse.operators.relational import union_by_name
from meterhouse.sources.database import Database
from meterhouse.sources.relations import Naming, read_relations
from meterhouse.sources.tables import Tables


def export_from_relations(
    spark: SparkSession,
    source: str | Database,
    naming: Naming = Naming(),
    last_day: date = LAST_CLOSED_DAY,
    output: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Export all four reports from the application's 22 relations and return totals per file and column.

    ``source`` is the application's database or a directory of its relations as Parquet. Monetary amounts keep their
    full precision. Nothing is written if a relation or column is missing.
    """
    tables = Tables(spark, read_relations(spark, source, naming))
    return union_by_name(
        map(
            column_totals,
            write_reports(tables, list(REPORTS.values()), first_day, last_day, output),
        )
    )
