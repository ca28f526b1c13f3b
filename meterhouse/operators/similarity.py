"""Similarity search for texts and sets, with no false negatives and no all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.scalars import quotient
from meterhouse.operators.relational import join_totals
from meterhouse.storage import materialize

CHUNK_LENGTH = 64
"""Characters per chunk when generating wildcard patterns. The text outside each chunk is hashed once per chunk."""


def find_lowest_id_within_one_edit(texts: DataFrame) -> DataFrame:
    """For each ``id`` and ``text``, find the ``lowest_id`` among texts within edit distance 1, including itself.

    Each text is keyed by every pattern formed by substituting or inserting one wildcard. Two texts share a pattern
    if and only if they are within one edit, so taking the minimum id per pattern avoids generating pairs.
    Texts are deduplicated first, which bounds the number of texts per pattern by the alphabet size.
    """
    distinct_texts = texts.groupBy("text").agg(F.min("id").alias("first_id"))
    min_id_per_pattern = F.min("first_id").over(
        Window.partitionBy("pattern", "pattern_check")
    )
    id_mapping = (
        _hash_wildcard_patterns(distinct_texts)
        .select("first_id", min_id_per_pattern.alias("lowest_id"))
        .where(F.col("lowest_id") < F.col("first_id"))
        .groupBy("first_id")
        .agg(F.min("lowest_id").alias("lowest_id"))
    )
    matched = join_totals(
        texts, distinct_texts.join(id_mapping, "first_id", "left"), "text"
    )
    return matched.select("id", F.coalesce("lowest_id", "first_id").alias("lowest_id"))


def _hash_wildcard_patterns(texts: DataFrame) -> DataFrame:
    """Compute two 64-bit hashes for each wildcard pattern, from the wildcard's position and the unmasked characters."""
    length = F.length("text")
    masked_len = F.col("covered")
    unmasked_len = F.col("kept")
    offset = F.col("offset")
    suffix_len = F.greatest(unmasked_len - offset - CHUNK_LENGTH, F.lit(0))
    chunks = (
        texts.withColumn("covered", F.explode(F.lit([0, 1])))
        .withColumn("kept", length - masked_len)
        .where(unmasked_len >= 0)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), unmasked_len, F.lit(CHUNK_LENGTH)))
        )
        .select(
            "first_id",
            "covered",
            "kept",
            "offset",
            F.md5(F.concat(F.left("text", offset), F.right("text", suffix_len))).alias(
                "outside"
            ),
            F.substr("text", offset + 1, length - offset - suffix_len).alias("inside"),
        )
    )
    position = F.explode(
        F.sequence(offset, F.least(offset + CHUNK_LENGTH - 1, unmasked_len))
    )
    hash_inputs = [
        "position",
        "outside",
        F.overlay("inside", F.lit(""), F.col("position") - offset + 1, masked_len),
    ]
    return chunks.withColumn("position", position).select(
        "first_id",
        F.xxhash64(*hash_inputs).alias("pattern"),
        F.xxhash64(*reversed(hash_inputs)).alias("pattern_check"),
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` items each and a Jaccard similarity of at least ``threshold``.

    ``members`` has ``owner`` and ``item``; the result has ``owner_a``, ``owner_b``, ``shared`` and ``similarity``.

    Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). A pair is a candidate only if both sets have enough items at least as frequent as their rarest shared item
    to reach the threshold. Frequent items fail this filter, so they count toward overlap but generate no candidates.
    """
    members = materialize(members.distinct())
    set_sizes = (
        members.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_size)
    )
    item_frequencies = (
        members.groupBy("item")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    shared_items = materialize(
        join_totals(join_totals(members, item_frequencies, "item"), set_sizes, "owner")
    )

    def get_min_overlap(total_size: Column) -> Column:
        """Return the minimum overlap needed for two sets of this combined size to reach the threshold."""
        ratio = threshold / (1 + threshold)
        return quotient(
            total_size * ratio.numerator + ratio.denominator - 1, ratio.denominator
        )

    # Rank items by frequency only. N rows have fewer than sqrt(2N) distinct frequencies,
    # which bounds the window size regardless of set size.
    suffix_size = F.sum("count").over(
        Window.partitionBy("owner").orderBy(F.desc("holders"))
    )
    overlap_bounds = (
        shared_items.groupBy("owner", "holders")
        .count()
        .select("owner", "holders", suffix_size.alias("room"))
    )
    max_overlap, size = F.col("room"), F.col("size")
    prefixes = shared_items.join(overlap_bounds, ["owner", "holders"]).where(
        max_overlap * threshold.denominator >= size * threshold.numerator
    )
    set_info = F.struct("size", "owner", "room")
    smaller = prefixes.where(max_overlap >= get_min_overlap(2 * size)).select(
        "item", set_info.alias("smaller")
    )
    larger = prefixes.select("item", set_info.alias("larger"))
    total_size = F.col("smaller.size") + F.col("larger.size")
    candidates = (
        smaller.join(larger, "item")
        .where(F.col("smaller") < F.col("larger"))
        .where(F.least("smaller.room", "larger.room") >= get_min_overlap(total_size))
        .select(
            F.col("smaller.owner").alias("owner"),
            F.col("larger.owner").alias("other"),
            total_size.alias("total"),
        )
        .distinct()
    )
    overlaps = (
        candidates.join(shared_items.select("owner", "item"), "owner")
        .join(
            shared_items.select(F.col("owner").alias("other"), "item"),
            ["other", "item"],
        )
        .groupBy("owner", "other", "total")
        .agg(F.count("*").alias("shared"))
    )
    return overlaps.where(F.col("shared") >= get_min_overlap(F.col("total"))).select(
        F.least("owner", "other").alias("owner_a"),
        F.greatest("owner", "other").alias("owner_b"),
        "shared",
        (F.col("shared") / (F.col("total") - F.col("shared"))).alias("similarity"),
    )
