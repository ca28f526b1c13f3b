"""Gaps-and-islands operators that group overlapping intervals into spells and consecutive dates into runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.dates import day_of


def assign_spells(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add a ``spell_start`` shared by a key's intervals that overlap or touch, directly or transitively.

    Keys and end times must not be null. Intervals that start on the same day are merged first. Only a day's last
    spell can extend into later days, so the per-key window processes one row per day, regardless of how many
    intervals the key has.
    """
    day_key = [*keys, "start_day"]
    intraday = _add_interval_group_bounds(
        df.withColumn("start_day", day_of(start_col)), day_key, start_col, end_col
    ).drop("reach")
    last_per_day = intraday.groupBy(*day_key).agg(
        F.max("spell_start").alias(start_col), F.max(end_col).alias(end_col)
    )
    prev_start = F.lag("spell_start").over(Window.partitionBy(*keys).orderBy(start_col))
    carryover = (
        _add_interval_group_bounds(last_per_day, keys, start_col, end_col)
        .select(*day_key, "reach", prev_start.alias("carried_start"))
        .where(day_of("reach") >= F.col("start_day"))
    )
    spell_start = F.when(
        F.col("spell_start") <= F.col("reach"), F.col("carried_start")
    ).otherwise(F.col("spell_start"))
    return intraday.join(carryover, day_key, "left").select(
        *df.columns, spell_start.alias("spell_start")
    )


def _add_interval_group_bounds(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``reach``, the latest end among the key's preceding intervals, and each interval's ``spell_start``."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    with_max_end = df.withColumn(
        "reach", F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    is_new_spell = F.col("reach").isNull() | (F.col(start_col) > F.col("reach"))
    return with_max_end.withColumn(
        "spell_start", F.max(F.when(is_new_spell, F.col(start_col))).over(window)
    )


def find_consecutive_date_runs(
    df: DataFrame, key: str, date_col: str, *measures: Column
) -> DataFrame:
    """Return ``run_start``, ``run_end``, ``run_days`` and measures for each key's maximal runs of consecutive dates.

    The input must have one row per key and date, which bounds each window partition by the number of calendar days.
    """
    run_id = F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(key).orderBy(date_col))
    )
    run_aggs = (
        F.min(date_col).alias("run_start"),
        F.max(date_col).alias("run_end"),
        F.count("*").cast("int").alias("run_days"),
    )
    return (
        df.withColumn("run", run_id)
        .groupBy(key, "run")
        .agg(*run_aggs, *measures)
        .drop("run")
    )
