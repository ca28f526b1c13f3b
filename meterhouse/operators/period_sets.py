"""Operators on DataFrames that encode sets of periods as bitmasks (see :mod:`meterhouse.functions.masks`).

Each row has a ``block`` column and represents up to 63 periods. Joins and aggregations therefore shuffle one row per
block rather than one per period, and a set union is a ``bit_or`` that is partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions import masks
from meterhouse.functions.scalars import column, or_zero
from meterhouse.operators.relational import join_totals
from meterhouse.periods import Periods

PERIOD_INDEX_EXPR = f"block * {masks.MASK_BITS} + bit"


def explode_blocks(df: DataFrame, periods: Periods) -> DataFrame:
    """Explode each row into one row per block of periods."""
    return df.withColumn(
        "block", F.expr(f"explode(sequence(0, {_count_blocks(periods) - 1}))")
    )


def get_exploded_row_count(row_count: int, periods: Periods) -> int:
    """Return the number of rows :func:`explode_blocks` produces from ``row_count`` input rows."""
    return row_count * _count_blocks(periods)


def union_masks(df: DataFrame, keys: Sequence[str], *mask_cols: str) -> DataFrame:
    """Union each mask column per block and key."""
    return df.groupBy("block", *keys).agg(
        *(F.expr(f"bit_or({name}) AS {name}") for name in mask_cols)
    )


def build_mask_array_aggregates(
    periods: Periods, **masks_by_alias: str
) -> list[Column]:
    """Build aggregates that union each mask into an array indexed by block, so each key needs only one row."""
    blocks = range(_count_blocks(periods))
    return [
        F.array(
            *(F.expr(f"bit_or(if(block = {block}, {mask}, 0L))") for block in blocks)
        ).alias(name)
        for name, mask in masks_by_alias.items()
    ]


def union_nonempty_blocks(
    df: DataFrame, periods: Periods, keys: Sequence[str], mask_col: str
) -> DataFrame:
    """Union one mask column like :func:`union_masks`, returning only non-empty blocks.

    The aggregation holds one entry per key in memory and in the shuffle. ``seams`` has bit 0 set if a run of periods
    continues from the previous block, and the sign bit set if one continues into the next.
    """

    def build_carry_expr(block: str) -> str:
        return f"coalesce(shiftright(get(blocks, {block} - 1), {masks.MASK_BITS - 1}) & get(blocks, {block}), 0L)"

    mask_arrays = df.groupBy(*keys).agg(
        *build_mask_array_aggregates(periods, blocks=mask_col)
    )
    blocks = mask_arrays.select(
        "*", F.posexplode("blocks").alias("block", mask_col)
    ).where(F.col(mask_col) != 0)
    boundary_mask = f"{build_carry_expr('block')} | shiftleft({build_carry_expr('block + 1')}, {masks.MASK_BITS}) AS seams"
    return blocks.selectExpr("block", *keys, mask_col, boundary_mask)


def explode_periods(df: DataFrame, periods: Periods, mask: Column | str) -> DataFrame:
    """Explode ``mask`` into one row per period, adding its start date as ``period`` and its position as ``bit``."""
    return _explode_set_bits(df, column(mask)).withColumn(
        "period", periods.start(F.expr(PERIOD_INDEX_EXPR))
    )


def get_adjacent_block_mask(mask: str, keys: Sequence[str], offset: int) -> Column:
    """Return a key's mask for the previous (``offset=-1``) or next (``offset=1``) block.

    The input must have one row per key and block.
    """
    window = Window.partitionBy(*keys).orderBy("block")
    return F.when(
        F.lead("block", offset).over(window) == F.col("block") + offset,
        F.lead(mask, offset).over(window),
    )


def aggregate_per_bit(periods: Periods, sql_template: str) -> Column:
    """Build an array with one aggregate per period in a block, substituting each position for ``{bit}`` in the SQL."""
    return F.expr(
        f"array({', '.join(sql_template.format(bit=bit) for bit in range(_count_used_bits(periods)))})"
    )


def count_by_span(
    df: DataFrame,
    periods: Periods,
    keys: Sequence[str],
    boundary_mask: Column | int = 0,
    **masks_by_alias: Column,
) -> DataFrame:
    """Count, per key and period, the rows that contain the period in each named mask.

    The result has one row per span (``period`` to ``through``, inclusive) over which a key's counts are constant and
    not all zero. Each row emits a delta only at its masks' bit transitions, and the counts are running sums of those
    deltas, so the cost is independent of span length. ``boundary_mask`` marks the block boundaries across which all
    of a row's masks continue. Transitions there cancel out and are skipped.
    """
    transitions = " | ".join(
        f"({name} ^ shiftleft({name}, 1))" for name in masks_by_alias
    )
    non_null_masks = (
        or_zero(mask).alias(name) for name, mask in masks_by_alias.items()
    )
    masks_df = df.select(
        "block",
        *keys,
        *non_null_masks,
        F.lit(boundary_mask).cast("long").alias("seams"),
    )
    deltas = (
        _explode_set_bits(masks_df, F.expr(f"({transitions}) & ~seams"))
        .groupBy(*keys, F.expr(PERIOD_INDEX_EXPR).alias("number"))
        .agg(
            *(
                F.expr(
                    f"sum(bit_get({name}, bit) - bit_get(shiftleft({name}, 1), bit)) AS {name}"
                )
                for name in masks_by_alias
            )
        )
    )
    window = Window.partitionBy(*keys).orderBy("number")
    spans = deltas.select(
        periods.start(F.col("number")).alias("period"),
        periods.start(F.lead("number").over(window) - 1).alias("through"),
        *keys,
        *(F.sum(name).over(window).alias(name) for name in masks_by_alias),
    )
    return spans.where(" OR ".join(f"{name} > 0" for name in masks_by_alias))


def explode_spans(spans: DataFrame, periods: Periods) -> DataFrame:
    """Explode each span into one row per ``period`` it covers."""
    return spans.withColumn(
        "period", periods.each(F.col("period"), F.col("through"))
    ).drop("through")


def count_by_period(
    df: DataFrame, periods: Periods, keys: Sequence[str], **masks_by_alias: Column
) -> DataFrame:
    """Return the counts from :func:`count_by_span` with one row per key and ``period``."""
    return explode_spans(count_by_span(df, periods, keys, **masks_by_alias), periods)


def attach_membership(
    df: DataFrame, members: DataFrame, key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """For each set in ``members``, add a mask of the periods in which ``key IN set`` is true or null in SQL.

    ``members`` has one row per ``scope`` and ``key``. Every other column holds one set's mask array, as built by
    :func:`build_mask_array_aggregates`. ``NOT IN`` is true for the periods outside the added mask: a null key
    satisfies it only for an empty set, and no key satisfies it for a set that contains a null.
    """
    return resolve_membership(
        df.join(members, [*scope, key], "left"), members, key, scope
    )


def resolve_membership(
    joined: DataFrame,
    members: DataFrame,
    key: str,
    scope: Sequence[str] = (),
    is_null: str | None = None,
) -> DataFrame:
    """Compute the :func:`attach_membership` masks for rows joined to ``members`` before being exploded by block.

    ``is_null`` optionally names a column that flags null keys, which avoids reading the key column again.
    """
    group_keys, is_null = ["block", *scope], is_null or f"{key} IS NULL"
    mask_cols = [name for name in members.columns if name not in (*scope, key)]
    member_blocks = members.select(
        *scope, key, F.posexplode(F.arrays_zip(*mask_cols)).alias("block", "masks")
    )
    summary = member_blocks.groupBy(*group_keys).agg(
        *(F.expr(f"bit_or(masks.{name}) AS {name}_filled") for name in mask_cols),
        *(
            F.expr(f"bit_or(if({key} IS NULL, masks.{name}, 0)) AS {name}_with_null")
            for name in mask_cols
        ),
    )
    passthrough_cols = [name for name in joined.columns if name not in mask_cols]
    if scope:
        joined = join_totals(joined, summary, *group_keys, how="left")
    else:
        # Safe to broadcast: the summary has one row per block, regardless of input size.
        joined = joined.join(F.broadcast(summary), group_keys, "left")
    membership_exprs = [
        f"coalesce(if({is_null}, {name}_filled, {name}_with_null | coalesce({name}[block], 0)), 0) AS {name}"
        for name in mask_cols
    ]
    return joined.selectExpr(*passthrough_cols, *membership_exprs)


def _explode_set_bits(df: DataFrame, mask: Column) -> DataFrame:
    """Explode ``mask`` into one row per set bit, adding its position as ``bit``."""
    bit_count = F.bit_count(mask)
    exploded = df.withColumn(
        "bit", F.explode(F.when(bit_count > 0, F.sequence(F.lit(1), bit_count)))
    )
    # The position of the nth lowest set bit equals the number of binary digits to its right.
    trailing_digits = F.call_function(
        "substring_index", F.bin(mask), F.lit("1"), -F.col("bit")
    )
    return exploded.withColumn("bit", F.octet_length(trailing_digits))


def _count_blocks(periods: Periods) -> int:
    return max(periods.count - 1, 0) // masks.MASK_BITS + 1


def _count_used_bits(periods: Periods) -> int:
    return max(1, min(periods.count, masks.MASK_BITS))
