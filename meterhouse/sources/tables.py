"""Read the source tables with their declared schemas. Monetary columns keep their source precision and scale."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from meterhouse.operators.relational import cast_to_schema
from meterhouse.session import run_concurrently
from meterhouse.sources.schemas import SCHEMAS

Source = str | Mapping[str, DataFrame]
"""A directory with one ``<table>.parquet`` file or subdirectory per table, or a mapping of names to DataFrames."""


class MissingSourceError(LookupError):
    """Raised when a required table or column is missing from the source."""

    def __init__(self, missing: Iterable[str]):
        super().__init__("the source lacks " + ", ".join(missing))


def resolve_schema(name: str, raw_schema: StructType) -> str:
    """Return a table's declared schema, with decimal precision and scale taken from ``raw_schema``."""
    decimals = {
        field.name.lower(): field.dataType
        for field in raw_schema
        if isinstance(field.dataType, DecimalType)
    }
    types = {field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[name])}
    types |= {
        column: raw_type
        for column, raw_type in decimals.items()
        if isinstance(types.get(column), DecimalType)
    }
    return ", ".join(
        f"{column} {sql_type.simpleString()}" for column, sql_type in types.items()
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns in order and cast them to the types from :func:`resolve_schema`."""
    return cast_to_schema(df, resolve_schema(name, df.schema))


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame | None:
    """Read a table without applying its declared schema, or return ``None`` if it is missing."""
    if isinstance(source, Mapping):
        return source.get(name)
    try:
        return spark.read.parquet(get_table_path(source, name))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return Tables(spark, source)[name]


class Tables:
    """Attribute-style access to source tables, such as ``Tables(spark, source).organizations``.

    The first read of a table raises :class:`MissingSourceError` if any declared column is missing, since Spark would
    otherwise read that column as nulls.
    """

    def __init__(self, spark: SparkSession, source: Source, **overrides: DataFrame):
        self.spark = spark
        self.source = source
        self._substitutes = overrides
        self._schemas: dict[str, str] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._substitutes:
            return self._substitutes[name]
        schema = self.schema(name)
        if isinstance(self.source, Mapping):
            return cast_to_schema(self.source[name], schema)
        return self.spark.read.schema(schema).parquet(get_table_path(self.source, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no source table is called {name}")
        return self[name]

    def dsp_advertisers(self) -> DataFrame:
        """Return distinct (``profile_id``, ``advertiser_id``) pairs, from a dedicated table if the source has one."""
        if isinstance(self.source, Mapping) and "dsp_advertisers" in self.source:
            return self.source["dsp_advertisers"].distinct()
        explode_expr = "explode(array_distinct(dsp_advertiser_ids)) AS advertiser_id"
        return self.ad_profiles.selectExpr("id AS profile_id", explode_expr)

    def schema(self, name: str) -> str:
        self.require([name])
        return self._schemas[name]

    def count(self, name: str) -> int:
        """Return a table's row count, used to size shuffles. For Parquet, this reads only file metadata."""
        return self[name].count()

    def using(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with some tables overridden, for example by a filtered subset or a stream."""
        tables = Tables(self.spark, self.source, **(self._substitutes | overrides))
        tables._schemas = self._schemas
        return tables

    def require(self, names: Iterable[str]) -> None:
        """Validate tables up front, so a job fails before writing and reports every missing table and column."""
        unchecked = sorted(set(names) - set(self._schemas))
        missing = []
        raw_dfs = run_concurrently(
            self.spark,
            lambda name: read_raw_table(self.spark, self.source, name),
            unchecked,
        )
        for name, df in zip(unchecked, raw_dfs):
            if missing_for_table := find_missing_inputs(
                name, df, StructType.fromDDL(SCHEMAS[name]).names
            ):
                missing += missing_for_table
            else:
                self._schemas[name] = resolve_schema(name, df.schema)
        if missing:
            raise MissingSourceError(missing)


def find_missing_inputs(
    name: str, df: DataFrame | None, required_columns: Iterable[str]
) -> list[str]:
    if df is None:
        return [f"table {name}"]
    source_columns = {column.lower() for column in df.columns}
    return [
        f"column {name}.{column}"
        for column in required_columns
        if column.lower() not in source_columns
    ]
