"""Usage metering and billing reports for multi-tenant advertising data, built on PySpark.

Every job is a function of ``(spark, source, ...)`` that returns a DataFrame. The jobs are composed from the
DataFrame operators in :mod:`meterhouse.operators`.
"""

from meterhouse.periods import Days, Months
from meterhouse.session import build_session
from meterhouse.sources.tables import Tables

__all__ = ["Days", "Months", "Tables", "build_session"]
