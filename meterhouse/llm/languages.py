"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree, built from counts that Spark aggregates over all its training texts. A
text is scored by its exact code length in bits under the static tree, with method C escapes and full exclusion (Moffat,
"Implementing the PPM Data Compression Scheme", 1990). The language with the shortest code length is predicted.

An n-gram (``gram``) is a byte plus its preceding context, packed into one integer: a leading 1, then the bytes in
order. Its costs (``prices``) are the code lengths of that byte in each language.

The trees are stored in a DataFrame and never pruned. Costs of the most frequent n-grams are broadcast and summed
map-side. All other n-grams are shuffled to their tree branch, so the split affects performance but not results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.columns import document_key, unique_column_name, with_document_value
from meterhouse.llm.tasks import (
    MEGABYTE,
    make_arrow_udf,
    find_sorted,
    map_batches,
    offsets_from_sizes,
    segment_sums,
    struct_array,
    slices,
)
from meterhouse.llm.words import BASE
from meterhouse.operators.relational import join_totals
from meterhouse.storage import materialize_with_metric, release

UNDETERMINED = "und"
# Pads the context before a text's first byte. This byte never occurs in UTF-8.
PADDING = b"\xff"
MAX_ORDER = 6
# N-grams below this value have at most one byte of context. They form a tree's top levels (at most 65,792 n-grams).
SHORT_NGRAM_LIMIT = 1 << 24
# Approximate number of count rows and query n-grams per scoring group.
GRAMS_AT_ONCE = 250_000
# Number of costs fetched per batch, sized to fit in the CPU cache.
COST_BATCH_SIZE = 1 << 16
# Costs are fixed-point integers, so their sums do not depend on summation order.
UNITS_PER_BIT = 1 << 24


def _last_bytes(values: np.ndarray, count: int) -> np.ndarray:
    leading_bit = 1 << 8 * count
    return values & (leading_bit - 1) | leading_bit


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte, with ``order`` bytes of context, and each text's offsets into the n-grams."""
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = PADDING * 7 + (PADDING * order).join(encoded_texts)
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    in_text = np.frombuffer(padded, np.uint8)[7:] != PADDING[0]
    return _last_bytes(windows, order + 1)[in_text], offsets_from_sizes(
        list(map(len, encoded_texts))
    )


class ContextTree:
    """N-gram counts for one language. The counts must also include every lower-order suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        self.order = order
        self.grams = ngrams[sort_idx]
        self.counts = counts[sort_idx]
        self.contexts, starts, self.distinct = np.unique(
            self.grams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, starts)
        # Full exclusion: after an escape, the next shorter context can ignore bytes already seen in this one.
        suffix_counts = np.zeros_like(self.counts)
        for length in range(1, order + 1):
            mask = self.grams >> 8 * (length + 1) == 1
            suffix_counts[mask] = self.counts[
                find_sorted(self.grams, _last_bytes(self.grams[mask], length))[0]
            ]
        self.excluded = np.add.reduceat(suffix_counts, starts)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, escaping to shorter contexts until it is found."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        for length in range(self.order, -1, -1):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_idx, has_context = find_sorted(self.contexts, suffixes >> 8)
            ngram_idx, has_ngram = find_sorted(self.grams, suffixes)
            frequency = np.where(
                has_ngram, self.counts[ngram_idx], self.distinct[context_idx]
            )
            total = self.totals[context_idx] + self.distinct[context_idx] - excluded
            bits[pending[has_context]] += np.log2(
                total[has_context] / frequency[has_context]
            )
            pending = pending[~has_ngram]
            excluded = np.where(has_context, self.excluded[context_idx], 0)[~has_ngram]
        bits[pending] += np.log2(256 - self.distinct[0])
        return bits


class NgramCostTable:
    """Hash table of n-gram costs with contiguous buckets. Missing n-grams map to a final row of zeros."""

    def __init__(self, ngrams: np.ndarray, prices: np.ndarray):
        self._bits = len(ngrams).bit_length() + 1
        self.unlisted = len(ngrams)
        buckets = self._buckets(ngrams)
        sort_idx = np.argsort(buckets)
        self._grams = np.append(ngrams[sort_idx], 0)
        self.prices = np.pad(prices[sort_idx], [(0, 1), (0, 0)])
        self._offsets = offsets_from_sizes(
            np.bincount(buckets, minlength=1 << self._bits)
        ).astype(np.int32)

    def rows(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index in ``prices``."""
        buckets = self._buckets(ngrams)
        rows = self._offsets.take(buckets).astype(np.int64)
        pending = np.flatnonzero(self._grams.take(rows) != ngrams)
        while len(pending):
            next_rows = rows[pending] + 1
            in_bucket = next_rows < self._offsets[buckets[pending] + 1]
            rows[pending] = next_rows = np.where(in_bucket, next_rows, self.unlisted)
            pending = pending[in_bucket & (self._grams[next_rows] != ngrams[pending])]
        return rows

    def _buckets(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams.view(np.uint64) * np.uint64(BASE) >> 64 - self._bits).view(
            np.int64
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM model.

    ``counts`` has ``size`` rows of ``lang``, ``gram`` and ``n``. ``trunks`` is a driver-side copy of the rows for
    short n-grams (at most one byte of context).
    """

    order: int
    counts: DataFrame
    size: int
    trunks: pa.Table

    @property
    def languages(self) -> list[str]:
        return sorted(self.trunks["lang"].unique().to_pylist())

    def prices(self, ngrams: DataFrame, count: int) -> DataFrame:
        """Return each full-order ``gram`` with its costs in ``prices``. ``count`` is an upper bound on the input rows.

        All of an n-gram's contexts longer than one byte end in the same two bytes, so these form the partition key.
        """
        order = self.order
        languages = self.languages
        trunks = ngrams.sparkSession.sparkContext.broadcast(self.trunks)

        def compute_costs(queries: pa.Table, counts: pa.Table) -> pa.Table:
            query_ngrams = queries["wanted"].to_numpy()
            costs = np.zeros((len(queries), len(languages)), np.int64)
            all_counts = pa.concat_tables(
                [trunks.value, counts.drop_columns("branch")],
                promote_options="permissive",
            )
            for lang_idx, lang in enumerate(languages):
                lang_counts = all_counts.filter(pc.equal(all_counts["lang"], lang))
                tree = ContextTree(
                    lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
                )
                costs[:, lang_idx] = np.rint(tree.bits(query_ngrams) * UNITS_PER_BIT)
            return pa.table(
                {"gram": query_ngrams, "prices": _matrix_to_list_array(costs)}
            )

        num_groups = (self.size + count) // GRAMS_AT_ONCE + 1
        branch = F.pmod(
            F.xxhash64(F.shiftright("gram", 8).bitwiseAND(0xFFFF)), F.lit(num_groups)
        )
        grouped_queries = ngrams.select(
            branch.alias("branch"), F.col("gram").alias("wanted")
        ).groupBy("branch")
        branches = (
            self.counts.where(F.col("gram") >= SHORT_NGRAM_LIMIT)
            .withColumn("branch", branch)
            .groupBy("branch")
        )
        return grouped_queries.cogroup(branches).applyInArrow(
            compute_costs, "gram bigint, prices array<bigint>"
        )


def train_languages(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in every ``text`` with a ``lang`` label.

    Rows are not deduplicated. Languages with no text are omitted from the model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial = map_batches(
        labelled,
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram bigint, n bigint",
    )
    total = F.sum("n").alias("n")
    suffixes = F.array(
        *(F.col("gram") % 256**length + 256**length for length in range(1, order + 2))
    )
    ngrams = (
        partial.groupBy("lang", "gram")
        .agg(total)
        .withColumn("gram", F.explode(suffixes))
    )
    counts, num_rows = materialize_with_metric(
        ngrams.groupBy("lang", "gram").agg(total), F.count("*")
    )
    return LanguageModel(
        order,
        counts,
        num_rows,
        counts.where(F.col("gram") < SHORT_NGRAM_LIMIT).toArrow(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_broadcast_costs: int = 4_000_000
) -> DataFrame:
    """Add ``lang_pred``, its code length ``bits`` and its posterior ``score`` to rows of ``doc_id`` and ``text``.

    Also adds ``code_lengths``, the bits for each language in the model. Ties go to the first language in sort order.
    Texts that are null or contain no letters get ``und``, score 0 and null lengths, as do all texts if the model has no
    languages. All rows are returned regardless of their id. At most ``max_broadcast_costs`` costs are broadcast.
    """
    costs_col = unique_column_name(docs, "units")
    languages = F.lit(model.languages).cast("array<string>")
    costs = F.col(costs_col)
    min_cost = F.array_min(costs_col)
    normalizer = F.aggregate(
        costs,
        F.lit(0.0),
        lambda acc, cost: acc + F.pow(2.0, (min_cost - cost) / UNITS_PER_BIT),
    )
    best_lang = F.get(languages, F.array_position(costs, min_cost).cast("int") - 1)
    prediction = {
        "lang_pred": F.coalesce(best_lang, F.lit(UNDETERMINED)),
        "score": F.coalesce(F.try_divide(F.lit(1.0), normalizer), F.lit(0.0)),
        "bits": min_cost / UNITS_PER_BIT,
        "code_lengths": F.when(
            best_lang.isNotNull(), F.transform(costs, lambda cost: cost / UNITS_PER_BIT)
        ),
    }
    doc_costs, num_docs = _code_lengths(
        docs.where(F.col("text").rlike(r"\p{L}")), model, max_broadcast_costs
    )
    # Row size grows with the number of languages, so count every eight languages as one narrow row.
    effective_rows = num_docs * (len(model.languages) // 8 + 1)
    return (
        with_document_value(docs, doc_costs, effective_rows, costs_col)
        .withColumns(prediction)
        .drop(costs_col)
    )


def _code_lengths(
    docs: DataFrame, model: LanguageModel, max_broadcast_costs: int
) -> tuple[DataFrame, int]:
    """Return the total n-gram costs per document ``key``, and the document count."""
    spark = docs.sparkSession
    order = model.order
    num_languages = len(model.languages)
    limit = min(max_broadcast_costs // max(num_languages, 1), model.size)
    frequent = (
        model.prices(_most_frequent_ngrams(model, limit), limit)
        .toArrow()
        .sort_by("gram")
    )
    costs = (
        pc.list_flatten(frequent["prices"])
        .to_numpy()
        .reshape(len(frequent), num_languages)
    )
    broadcast_costs = spark.sparkContext.broadcast(
        NgramCostTable(frequent["gram"].to_numpy(), costs)
    )
    return_type = (
        "struct<prices: array<bigint>, rare: array<struct<gram: bigint, n: bigint>>>"
    )
    sum_costs_udf = make_arrow_udf(
        spark,
        lambda texts: _sum_ngram_costs(texts, order, broadcast_costs.value),
        return_type,
    )
    sums = docs.select(
        document_key().alias("key"), sum_costs_udf("text").alias("sum")
    ).select("key", "sum.*")
    sums, num_rare = materialize_with_metric(sums.distinct(), F.sum(F.size("rare")))
    broadcast_costs.destroy()

    rare = sums.select("key", F.inline("rare"))
    rare_with_costs = join_totals(
        rare, model.prices(rare.select("gram").distinct(), num_rare), "gram"
    )
    rare_costs = rare_with_costs.select(
        "key", F.transform("prices", lambda cost: cost * F.col("n"))
    )
    totals = (
        sums.select("key", "prices")
        .union(rare_costs)
        .groupBy("key")
        .agg(_column_sums("prices", num_languages).alias("units"))
    )
    result = materialize_with_metric(totals, F.count("*"))
    release(sums)
    return result


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slices(texts, 4 * MEGABYTE):
                ngrams, counts = np.unique(
                    byte_ngrams(texts[chunk], order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )


def _most_frequent_ngrams(model: LanguageModel, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent full-order n-grams, using a frequency threshold to avoid a sort."""
    full_order = model.counts.where(F.col("gram") >= 256 ** (model.order + 1))
    bucketed = full_order.groupBy("gram").agg(
        F.floor(8 * F.log2(F.sum("n"))).alias("level")
    )
    histogram = sorted(bucketed.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    threshold = max(
        (
            level
            for (level, _), total in zip(histogram, cumulative_counts)
            if total > limit
        ),
        default=-1,
    )
    return bucketed.where(F.col("level") > threshold).select("gram")


def _sum_ngram_costs(
    texts: pa.Array, order: int, cost_table: NgramCostTable
) -> pa.Array:
    """For each text, sum the costs of n-grams in ``cost_table`` (``prices``) and count each missing one (``rare``)."""
    ngrams, offsets = byte_ngrams(texts, order)
    rows = cost_table.rows(ngrams)
    totals = np.zeros((len(texts), cost_table.prices.shape[1]), np.int64)
    step = COST_BATCH_SIZE // max(totals.shape[1], 1) + 1
    for start in range(0, len(rows), step):
        bounds = (offsets - start).clip(0, step)
        present = np.flatnonzero(np.diff(bounds))
        totals[present] += np.add.reduceat(
            cost_table.prices.take(rows[start : start + step], axis=0), bounds[present]
        )
    rare_idx = np.flatnonzero(rows == cost_table.unlisted)
    rare_ngrams, inverse = np.unique(ngrams[rare_idx], return_inverse=True)
    packed_keys, counts = np.unique(
        offsets[1:].searchsorted(rare_idx, side="right") << 32 | inverse,
        return_counts=True,
    )
    rare = struct_array(gram=rare_ngrams[packed_keys & 0xFFFFFFFF], n=counts)
    rare_offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return struct_array(
        prices=_matrix_to_list_array(totals),
        rare=pa.ListArray.from_arrays(rare_offsets, rare),
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _column_sums(array_col: str, width: int) -> Column:
    return F.array(*(F.sum(F.col(array_col)[i]) for i in range(width))).cast(
        "array<bigint>"
    )
