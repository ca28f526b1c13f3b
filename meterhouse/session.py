"""A Spark session tuned for these jobs. The settings affect only performance, not results."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single report generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming aggregation state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("meterhouse").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a cloned session with the given SQL settings, so concurrent queries are unaffected."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Spark rejects changes to application-level settings, which the cloned session already shares.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``func`` on a few independent items, one thread each, so a low-parallelism job doesn't block the others."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
