"""File system utilities and materialization of intermediate tables on shared cluster storage."""

import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from meterhouse.session import with_settings


@dataclass(frozen=True)
class StoredFile:
    path: str
    size: int


class FileSystem:
    """Wrapper around the Hadoop file system at ``location``, for operations that DataFrame writers do not provide."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def glob(self, pattern: str) -> list[StoredFile]:
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [
            StoredFile(status.getPath().toString(), status.getLen())
            for status in statuses
        ]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, staged_path: str, final_path: str) -> None:
        """Rename a staged file to its final path, overwriting any existing file in the same operation."""
        source = self._path(staged_path)
        target = self._path(final_path)
        if self._fs.exists(target):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._settings
            ).rename(source, target, options)
        elif not self._fs.rename(source, target):
            raise OSError(f"could not publish {staged_path} as {final_path}")


class ScratchFolder(FileSystem):
    """A hidden temporary folder under ``parent``, deleted on close or application exit. ``parent`` is left intact."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/_scratch-{uuid.uuid4().hex}"
        self._own = self._path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def close(self) -> None:
        self._fs.delete(self._own, True)
        self._fs.cancelDeleteOnExit(self._own)


_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return context.getCheckpointDir()


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder for a job with no explicit output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. The files remain until :func:`release` or application exit.

    The table survives executor loss and truncates the lineage. It also enables column pruning and gives Spark size
    statistics for broadcast decisions. ``compression`` defaults to the session's codec.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark))
    df.write.parquet(f"{folder.path}/rows", compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _TABLE_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_partitioned(
    df: DataFrame, partition_column: str, compression: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but partition by a boolean column so that filters on it use partition pruning."""
    spark = df.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark))
    # Use concurrent writers to avoid a sort: a task only sorts by partition once it has this many files open.
    configured_df = with_settings(df, {"spark.sql.maxConcurrentOutputFileWriters": "3"})
    configured_df.write.parquet(
        f"{folder.path}/rows", partitionBy=partition_column, compression=compression
    )
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _TABLE_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return an integer metric observed during the write (0 for empty input)."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get.get("measure") or 0


def release(*tables: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _TABLE_FOLDERS.pop(table, None):
            folder.close()
