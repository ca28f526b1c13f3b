"""A persistent ledger of every product ever billed to each organization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import BILLING_MONTHS
from meterhouse.operators import tenants
from meterhouse.operators.metering import PRODUCT_KEY
from meterhouse.operators.period_sets import explode_periods
from meterhouse.periods import Months
from meterhouse.plans import usage
from meterhouse.sinks.batch_tables import AppendTable
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize, generate_output_path

LEDGER_SCHEMA = """
    organization_id BIGINT, product_id BIGINT, first_month DATE, last_month DATE, months_billed INT, months ARRAY<DATE>
"""


class ProductLedger:
    """A ledger stored as a series of full snapshots, since each billing close updates most of its rows."""

    def __init__(self, spark: SparkSession, store: str):
        self._editions = AppendTable(spark, store, LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        return self._latest().drop("months")

    def post(self, billed: DataFrame) -> None:
        """Upsert the rows of a billing close, one per ``month``, organization and product.

        Each entry stores its set of billed months, so posting is idempotent and order-independent.
        """
        existing = self._latest().select(*PRODUCT_KEY, "months")
        combined = existing.union(billed.select(*PRODUCT_KEY, F.array("month")))
        months = F.sort_array(F.array_distinct(F.flatten(F.collect_list("months"))))
        merged = combined.groupBy(*PRODUCT_KEY).agg(months.alias("months"))
        summary_cols = {
            "first_month": F.array_min("months"),
            "last_month": F.array_max("months"),
        }
        entries = merged.withColumns(summary_cols | {"months_billed": F.size("months")})
        self._editions.append(len(self._editions.batches()), entries)

    def _latest(self) -> DataFrame:
        return self._editions.read(self._editions.batches()[-1:])


def billed_product_ledger(
    spark: SparkSession,
    source: Source,
    months: Months = BILLING_MONTHS,
    store: str | None = None,
) -> DataFrame:
    """Meter all months once, post them to the ledger quarter by quarter, and return the ledger.

    The last quarter is posted twice to simulate a job restart.
    """
    ledger = ProductLedger(
        spark, store or generate_output_path(spark, "product-ledger")
    )
    tables = Tables(spark, source)
    products = tenants.filter_known_organizations(
        usage.get_billable_products(tables, months), tables.organizations
    )
    billed = explode_periods(materialize(products), months, "billable").select(
        F.col("period").alias("month"), *PRODUCT_KEY
    )
    quarters = months.quarters()
    for quarter in quarters + quarters[-1:]:
        ledger.post(billed.where(quarter.days().contain("month")))
    return ledger.read()
