"""Read and write a report as a directory of CSV files, one ``<report>_<YYYY-MM-DD>.csv`` per period."""

import json
import re
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from meterhouse.functions.csv_text import LINE_END, READ_OPTIONS, csv_around, csv_header
from meterhouse.functions.dates import day_of
from meterhouse.operators.relational import (
    cast_to_schema,
    create_literal_table,
    union_by_name,
)
from meterhouse.periods import Periods
from meterhouse.session import with_settings
from meterhouse.storage import FileSystem, ScratchFolder, StoredFile

FILE_PATTERN = "*_????-??-??.csv"
FILE_DATE_REGEX = r"_(\d{4}-\d\d-\d\d)\.csv$"
STAGED_DATE_REGEX = r"/export_date=([^/]+)/[^/]+$"
WRITE_OPTIONS = {"lineSep": LINE_END, "compression": "none", "maxRecordsPerFile": "0"}
# A task must keep all its output files open. Otherwise Spark sorts its lines by file, which loses their order.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(2**31 - 1)}
# Maximum number of consecutive period files written by one task.
FILES_PER_TASK = 8
# Sorted lines are shuffled to the writer task in chunks of 2**CHUNK_BITS lines.
CHUNK_BITS = 10
# On an object store a rename is a copy, so it is I/O-bound.
CONCURRENT_RENAMES = 16


@dataclass(frozen=True)
class ReportLayout:
    """The schema and sort order of a report's files."""

    name: str
    schema: str
    period_column: str
    order: Sequence[str]
    descending: Collection[str] = ()

    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rename ``period`` to the report's period column and cast to the report schema."""
        return cast_to_schema(
            df.withColumnRenamed("period", self.period_column), self.schema
        )

    def arrange_spans(self, spans_df: DataFrame) -> DataFrame:
        """Like :meth:`arrange`, but keep ``through``, the last period (inclusive) in which a record is valid."""
        return cast_to_schema(
            spans_df.withColumnRenamed("period", self.period_column),
            f"{self.schema}, through DATE",
        )

    def sort_keys(self) -> list[Column]:
        return [
            F.desc_nulls_last(key) if key in self.descending else F.asc_nulls_last(key)
            for key in self.order
        ]


class ReportFolder:
    """Reader and writer for a report's files, scoped to one run.

    Files are staged under hidden names and then renamed, so a reader sees a period's old or new file, never a
    partial one. Each write ends by saving a manifest of the files and their sizes in ``_runs``.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: ReportLayout):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self._files = FileSystem(spark, folder)

    def path_of(self, label: date | str) -> str:
        return f"{self.folder}/{self.layout.name}_{label}.csv"

    def write(
        self, df: DataFrame, periods: Periods, only: Collection[date] | None = None
    ) -> None:
        """Write one file per period, or just for the period labels in ``only``, leaving other files unchanged.

        A row with a ``through`` date is written to every period from its own through that date. An empty period gets
        a header-only file.
        """
        with closing(ScratchFolder(self.spark, self.folder)) as staging:
            lines_df = with_settings(self.lines(df, periods, only), WRITE_SETTINGS)
            lines_df.write.partitionBy("export_date").options(**WRITE_OPTIONS).text(
                f"{staging.path}/files"
            )
            with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
                sizes = dict(
                    pool.map(
                        self._publish,
                        staging.glob(f"{staging.path}/files/export_date=*/part-*"),
                    )
                )
            if sizes:
                staging.write_text(
                    f"{staging.path}/note.json",
                    json.dumps({"run": self._run, "sizes": sizes}),
                )
                staging.make_folder(f"{self.folder}/_runs")
                staging.publish(
                    f"{staging.path}/note.json",
                    f"{self.folder}/_runs/{self._run:08d}_{min(sizes)}.json",
                )

    def lines(
        self, df: DataFrame, periods: Periods, only: Collection[date] | None = None
    ) -> DataFrame:
        """Return each file's CSV lines in order. The header is included as a row so that empty periods get a file.

        With at least as many files as cores, each task writes the files for a range of consecutive periods. A record
        is shuffled and sorted once per task, however many of that task's files contain it. Otherwise the lines are
        sorted in parallel across all cores, and each writer task only concatenates the sorted chunks.
        """
        num_files = periods.count if only is None else len(only)
        cores = self.spark.sparkContext.defaultParallelism
        spans_df = self._spans(df, periods)
        sort_keys = [F.desc_nulls_last("is_header"), *self.layout.sort_keys()]
        if num_files < cores:
            num_tasks = max(
                min(
                    periods.count,
                    int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                ),
                1,
            )
            return (
                _build_sorted_chunks(
                    self._dated(self._texts(spans_df), periods, only), sort_keys
                )
                .repartitionById(num_tasks, periods.last_begun(F.col("export_date")))
                .sortWithinPartitions("export_date", "chunk")
                .select("export_date", "line")
            )
        range_size = min(ceil(num_files / cores), FILES_PER_TASK)
        # A shuffled field takes at least eight bytes, even if empty. Only decimals are smaller than their CSV text.
        if any(isinstance(field.dataType, DecimalType) for field in spans_df.schema):
            csv_df = self._texts(
                _repartition_by_period_range(spans_df, periods, range_size)
            )
        else:
            csv_df = _repartition_by_period_range(
                self._texts(spans_df), periods, range_size
            )
        return self._dated(
            csv_df.sortWithinPartitions(*sort_keys), periods, only
        ).select("export_date", "line")

    def read(self, only: Collection[date] | None = None) -> DataFrame:
        """Read typed records from all files, or those in ``only``, adding each file's label as ``export_date``.

        The read fails on a mismatched header or a malformed record.
        """
        files = [
            file
            for label, file in self.files().items()
            if only is None or label in only
        ]
        if empty_paths := [file.path for file in files if not file.size]:
            raise ValueError(f"report files without a header: {', '.join(empty_paths)}")
        if not files:
            return create_literal_table(
                self.spark, [], f"{self.layout.schema}, export_date DATE"
            )
        pattern = (
            FILE_PATTERN if only is None else f"*_{{{','.join(map(str, only))}}}.csv"
        )
        reader = self.spark.read.schema(self.layout.schema).options(
            **READ_OPTIONS, pathGlobFilter=pattern
        )
        export_date = F.regexp_extract("_metadata.file_name", FILE_DATE_REGEX, 1).cast(
            "date"
        )
        return reader.csv(self.folder).withColumn("export_date", export_date)

    def summary(self, *aggregations: Column) -> DataFrame:
        """Return ``export_date``, ``row_count`` and the given aggregates for each file, including header-only files."""
        dates_df = create_literal_table(
            self.spark,
            [{"export_date": label} for label in self.files()],
            "export_date DATE",
        )
        metrics_df = (
            self.read()
            .groupBy("export_date")
            .agg(F.count("*").alias("row_count"), *aggregations)
        )
        return dates_df.join(metrics_df, "export_date", "left").fillna(0, ["row_count"])

    def files(self) -> dict[date, StoredFile]:
        report_files = self._files.glob(f"{self.folder}/{FILE_PATTERN}")
        return {
            date.fromisoformat(re.search(FILE_DATE_REGEX, file.path)[1]): file
            for file in report_files
        }

    def finished(self) -> dict[date, int]:
        """Map period labels to run numbers for the files whose size still matches their latest manifest entry."""
        entries = {}
        for path in self._note_paths():
            manifest = json.loads(self._files.read_text(path))
            entries |= {
                date.fromisoformat(label): (manifest["run"], size)
                for label, size in manifest["sizes"].items()
            }
        actual_sizes = {label: file.size for label, file in self.files().items()}
        return {
            label: run
            for label, (run, size) in entries.items()
            if actual_sizes.get(label) == size
        }

    def _spans(self, df: DataFrame, periods: Periods) -> DataFrame:
        """Return the records plus a header row, each with its ``first`` and ``last`` period index."""
        first_index = periods.last_begun(day_of(self.layout.period_column))
        last_index = (
            periods.last_begun(F.col("through"))
            if "through" in df.columns
            else first_index
        )
        value_columns = [
            name for name in self.layout.columns() if name != self.layout.period_column
        ]
        records_df = df.select(
            *value_columns, first_index.alias("first"), last_index.alias("last")
        )
        header_df = self.spark.range(0, 1, numPartitions=1).select(
            F.lit(0).alias("first"),
            F.lit(periods.count - 1).alias("last"),
            F.lit(True).alias("is_header"),
        )
        return union_by_name([records_df, header_df]).where(
            F.col("first") <= F.col("last")
        )

    def _texts(self, spans_df: DataFrame) -> DataFrame:
        """Serialize spans to the CSV text ``before`` and ``after`` the date, keeping the sort keys.

        The header has no date, so its full text goes in ``before``.
        """
        schema = StructType.fromDDL(self.layout.schema)
        prefix, suffix = csv_around(schema, self.layout.period_column)
        prefix = (
            F.when(F.col("is_header"), csv_header(schema))
            .otherwise(prefix)
            .alias("before")
        )
        return spans_df.select(
            "first",
            "last",
            "is_header",
            *self.layout.order,
            prefix,
            suffix.alias("after"),
        )

    def _dated(
        self, csv_df: DataFrame, periods: Periods, only: Collection[date] | None
    ) -> DataFrame:
        """Explode each serialized span into one ``line`` per ``export_date`` it covers, preserving row order."""
        start = periods.start(F.col("number"))
        date_str = start.cast(
            StructType.fromDDL(self.layout.schema)[self.layout.period_column].dataType
        ).cast("string")
        line = F.when(F.col("is_header"), F.col("before")).otherwise(
            F.concat("before", date_str, "after")
        )
        lines_df = csv_df.withColumn(
            "number", F.explode(F.sequence("first", "last"))
        ).select(
            periods.label(start).alias("export_date"),
            "is_header",
            *self.layout.order,
            line.alias("line"),
        )
        return (
            lines_df
            if only is None
            else lines_df.where(F.col("export_date").isin(list(only)))
        )

    @cached_property
    def _run(self) -> int:
        manifest_paths = self._note_paths()
        return (
            json.loads(self._files.read_text(manifest_paths[-1]))["run"] + 1
            if manifest_paths
            else 1
        )

    def _note_paths(self) -> list[str]:
        return sorted(
            manifest.path
            for manifest in self._files.glob(f"{self.folder}/_runs/*.json")
        )

    def _publish(self, staged_file: StoredFile) -> tuple[str, int]:
        label = re.search(STAGED_DATE_REGEX, staged_file.path)[1]
        self._files.publish(staged_file.path, self.path_of(label))
        return label, staged_file.size


def _repartition_by_period_range(
    df: DataFrame, periods: Periods, range_size: int
) -> DataFrame:
    """Repartition into ranges of ``range_size`` periods, splitting spans that cross a range boundary."""
    index = F.col("run")
    indices = F.sequence(
        *(F.floor(F.col(bound) / range_size).cast("int") for bound in ("first", "last"))
    )
    split_df = df.withColumn("run", F.explode(indices)).repartitionById(
        max(ceil(periods.count / range_size), 1), index
    )
    return split_df.withColumns(
        {
            "first": F.greatest("first", index * range_size),
            "last": F.least("last", (index + 1) * range_size - 1),
        }
    )


def _build_sorted_chunks(lines_df: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    """Sort the lines globally and concatenate consecutive ones into one ``line`` per increasing ``chunk`` id."""
    sorted_df = lines_df.orderBy("export_date", *sort_keys).withColumn(
        "number", F.monotonically_increasing_id()
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))["line"]
    chunks = sorted_df.groupBy(
        "export_date", F.shiftright("number", CHUNK_BITS).alias("chunk")
    )
    return chunks.agg(F.array_join(sorted_lines, LINE_END).alias("line"))
