"""Column helpers that let operators handle inputs with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions import masks
from meterhouse.operators.relational import broadcast_if_small

# Maximum Bloom filter size in 64-bit words. One million document keys give a false positive rate of about 3%.
FILTER_WORDS = 1 << 17


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row.

    The struct passes through a generator to stop Spark from inlining its expression into downstream filters.
    """
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct_expr)))
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def document_key() -> Column:
    """Build a document join key that also works when ``doc_id`` is null or shared by different texts."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def split_by_candidate_keys(
    docs_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs_df`` into rows whose :func:`document_key` may be in ``keys_df.key`` and definite non-matches.

    Only the candidates need to be shuffled for an exact join. The broadcast Bloom filter is bounded in size, so
    additional keys produce more candidates without using more memory.
    """

    def get_word_index(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))

    def get_bitmask(key: Column) -> Column:
        positions = (F.pmod(F.hash(key, F.lit(seed)), F.lit(64)) for seed in range(3))
        return masks.union(
            *(
                F.call_function("shiftleft", F.lit(1).cast("long"), position)
                for position in positions
            )
        )

    word_col = unique_column_name(docs_df, "word")
    bits_col = unique_column_name(docs_df, "bits")
    key = F.col("key")
    bloom_filter_df = keys_df.groupBy(get_word_index(key).alias(word_col)).agg(
        F.bit_or(get_bitmask(key)).alias(bits_col)
    )
    joined_df = docs_df.join(
        F.broadcast(bloom_filter_df),
        get_word_index(document_key()) == F.col(word_col),
        "left",
    )
    is_candidate = F.col(bits_col).isNotNull() & (
        masks.difference(get_bitmask(document_key()), bits_col) == 0
    )
    return joined_df.where(is_candidate).drop(word_col, bits_col), joined_df.where(
        ~is_candidate
    ).drop(word_col, bits_col)


def with_document_value(
    docs_df: DataFrame, values_df: DataFrame, count: int, name: str
) -> DataFrame:
    """Left join per-document values onto ``docs_df`` as the new column ``name``, which is null for unmatched rows.

    ``values_df`` has ``count`` rows of (:func:`document_key`, value). The key is computed before the join, so the text
    is shuffled only if it is used downstream.
    """
    left_key = unique_column_name(docs_df, "own_key")
    right_key = unique_column_name(docs_df, "other_key")
    lookup_df = broadcast_if_small(values_df.toDF(right_key, name), count)
    return (
        docs_df.withColumn(left_key, document_key())
        .join(lookup_df, F.col(left_key) == F.col(right_key), "left")
        .drop(left_key, right_key)
    )
