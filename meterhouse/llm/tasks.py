"""Helpers for running vectorized NumPy and Arrow code in Spark tasks, on slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterhouse.storage import ScratchFolder, get_shared_folder

MEGABYTE = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * MEGABYTE


def _prepare_executors(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured.

    Each batch is copied several times outside the JVM heap, and full-text rows would fill Spark's default batch size.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship the library's modules to the executors once per application, so they don't need it installed."""
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive that was already submitted with the application.
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_folder = ScratchFolder(spark, get_shared_folder(spark))
    zip_path = f"{scratch_folder.path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    scratch_folder.write_bytes(zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def find_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into ``sorted_values`` for each value, and a mask of the values that were found."""
    if not len(sorted_values):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == values


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def slices(values: pa.Array, slice_size: int = MEGABYTE) -> Iterator[slice]:
    """Return slices of about ``slice_size`` bytes for strings, or elements for lists, without splitting any value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = offsets_from_sizes(length_func(values).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // slice_size).tolist())
    )


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | list],
    return_type: str,
    slice_size: int = MEGABYTE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each batch in :func:`slices` sized by its first argument."""
    _prepare_executors(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(columns[0], slice_size):
                yield pa.array(
                    func(*(column[row_slice] for column in columns)), arrow_type
                )
            # Workers are reused across tasks, and the memory pools would otherwise retain their peak allocations.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the executors."""
    _prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
