"""Read source tables as Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from meterhouse.sources.tables import Tables, get_table_path
from meterhouse.storage import FileSystem

FILES_PER_BATCH = 1000


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a reader that processes a backlog in bounded micro-batches and picks up new files of any age."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a table's existing and newly added Parquet files."""
    schema = Tables(spark, folder).schema(name)
    path = get_table_path(folder, name)
    if not FileSystem(spark, path).is_folder(path):
        # A file source requires a directory or glob, so use a glob that matches only this single-file table.
        path = get_table_path(folder, f"{{{name}}}")
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(path)


def with_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> Tables:
    """Return the source tables with one read as a stream, so a batch plan over them becomes a streaming plan."""
    return Tables(
        spark, folder, **{name: stream_table(spark, folder, name, files_per_batch)}
    )
