"""Benchmark decontamination: find passages within a small edit distance of a benchmark item.

Edit distance is measured in words. The random walk of Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for
Embedding and Computing Edit Distance in the Low Distance Regime" (2016), emits the current word and then either stays
or advances, based on a hash of the word and the step. Walks over similar passages resynchronize after an edit, so
their outputs differ in few positions. Sampling a few positions gives a locality-sensitive hash (LSH) key. Every
item-sized window of every document is looked up under many such keys, and candidate matches are verified exactly.

The benchmark is broadcast in blocks of bounded size, and the documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.columns import document_key, unique_column_name, with_document_value
from meterhouse.llm.tasks import (
    MEGABYTE,
    make_arrow_udf,
    find_sorted,
    offsets_from_sizes,
)
from meterhouse.llm.words import BASE, Words
from meterhouse.operators.relational import broadcast_if_small, union_by_name
from meterhouse.operators.running import add_running_totals
from meterhouse.storage import materialize_with_metric, release

# Each LSH key samples one position from each third of a walk.
SAMPLES = 3
# Emitted once a walk has moved past the end of its window.
END_SENTINEL = np.uint64(0)
# Longer items are indexed in chunks. In any match, at least one chunk has at most its proportional share of the edits.
MAX_WINDOW_LENGTH = 64
# Number of randomly edited copies used to measure recall for each window length.
CALIBRATION_TRIALS = 2000
MAX_REPETITIONS = 1024
WALK_STEPS_PER_BATCH = 1 << 22
FILTER_BITS = 22
# Bytes added to each item's text size, since even the shortest item stores one key per repetition.
ITEM_OVERHEAD = 64

# (item index, word hashes representing the item, window length)
Passage = tuple[int, np.ndarray, int]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. A passage matches an item if it is within ``edit_rate`` edits per word of the item.

    The number of walks is increased until the target ``recall`` is met for every item length, measured on passages
    with the maximum number of random edits. Passages with fewer edits have higher recall, and exact matches are always
    found. Each pass over the documents searches for ``block_bytes`` of items.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    block_bytes: int = 4 * MEGABYTE

    def allowed_edits(self, num_words: int) -> int:
        return min(int(num_words * self.edit_rate + 1e-9), num_words - 1)


def substring_distances(pattern: Sequence, text: Sequence) -> list[int]:
    """Return the minimum edit distance from ``pattern`` to a substring ending at each position of ``text``.

    Uses Myers' bit-vector algorithm (1999).
    """
    symbol_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distances = [len(pattern)]
    for symbol in text:
        equal = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = ((equal & v_pos) + v_pos ^ v_pos) | equal
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distances.append(
            distances[-1] + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        )
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return distances


class ItemIndex:
    """LSH index over benchmark items, or chunks of long items, with one hash table per window length."""

    def __init__(self, texts: list[str | None], config: LeakSearchConfig):
        words, self.search = Words(texts), config
        self.items = np.split(words.hashes, words.offsets[1:-1])
        self._parts = [
            (item_idx, chunk)
            for item_idx, item in enumerate(self.items)
            if len(item)
            for chunk in np.array_split(item, ceil(len(item) / MAX_WINDOW_LENGTH))
        ]
        self._known = np.zeros(1 << FILTER_BITS, bool)
        for cells in self._filter_cells(words.hashes):
            self._known[cells] = True
        # For each bigram, store a bitmask of the lengths of the chunks that contain it.
        sizes = np.array([len(chunk) for _, chunk in self._parts], int)
        self._pairs, inverse = np.unique(
            self._filter_cells(words.hashes)[1], return_inverse=True
        )
        self._pair_lengths = np.zeros(len(self._pairs), np.int64)
        np.bitwise_or.at(
            self._pair_lengths, inverse, np.repeat(1 << sizes - 1, sizes)[:-1]
        )
        # Long chunks tend to need the most repetitions, so check them first to fail fast.
        lengths = sorted(set(sizes.tolist()), reverse=True)
        repetitions = 4
        self._build(repetitions)
        while any(
            self._measured_recall(self._trials(length)) < config.recall
            for length in lengths
        ):
            if repetitions >= MAX_REPETITIONS:
                raise ValueError(
                    f"{repetitions} repetitions don't reach the recall at this edit rate"
                )
            repetitions = ceil(repetitions * 1.5)
            self._build(repetitions)

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, return (item index, distance, start, end) for the best match of each leaked item."""
        words = Words(texts)
        candidates = defaultdict(list)
        for item_idx, start in sorted(
            self._collisions(words.hashes, self._windows(words.hashes, words.text))
        ):
            candidates[words.text[start], item_idx].append(start)
        leaks = [[] for _ in texts]
        for (text_idx, item_idx), starts in candidates.items():
            if best_match := min(
                self._verify(words, text_idx, item_idx, starts), default=None
            ):
                leaks[text_idx].append((item_idx, *best_match))
        return leaks

    @staticmethod
    def _filter_cells(hashes: np.ndarray) -> list[np.ndarray]:
        bigrams = hashes[:-1] * np.uint64(BASE) + hashes[1:]
        return [
            (values >> 64 - FILTER_BITS).view(np.int64) for values in (hashes, bigrams)
        ]

    def _windows(
        self, hashes: np.ndarray, text_indices: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return the start positions of candidate windows, keyed by window length.

        An edit introduces at most one word absent from all items and two bigrams absent from all items of that length.
        A window with more of these than its edit budget allows cannot match, so pruning it causes no false negatives.
        """
        max_length, (words, bigrams) = max(self._tables, default=0), self._filter_cells(
            hashes
        )
        known_words = self._known[words]
        known_bigrams = self._known[bigrams]
        unknown_words, unknown_bigrams = (
            np.cumsum(
                np.concatenate([[False], ~known, np.ones(max_length + 1, bool)]),
                dtype=np.int32,
            )
            for known in (known_words, known_bigrams)
        )
        entries, is_bigram = find_sorted(self._pairs, bigrams[known_bigrams])
        positions = np.flatnonzero(known_bigrams)[is_bigram]
        length_masks = self._pair_lengths[entries[is_bigram]]
        count, windows = len(hashes), {}
        for length in self._tables:
            max_edits = self.search.allowed_edits(length)
            hit_positions = positions[length_masks >> length - 1 & 1 == 1]
            starts = np.flatnonzero(
                unknown_bigrams[length - 1 :][:count] - unknown_bigrams[:count]
                <= 2 * max_edits
            )
            hit_counts = hit_positions.searchsorted(
                starts + length - 1
            ) - hit_positions.searchsorted(starts)
            starts = starts[length - 1 - hit_counts <= 2 * max_edits]
            starts = starts[
                unknown_words[starts + length] - unknown_words[starts] <= max_edits
            ]
            windows[length] = starts[
                text_indices[starts] == text_indices[starts + length - max_edits - 1]
            ]
        return windows

    def _keys(
        self, hashes: np.ndarray, windows: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, starts, keys), with one LSH key per start and repetition.

        Windows with the same start share a walk.
        """
        steps = 2 * max(
            (length for length, starts in windows.items() if len(starts)), default=0
        )
        if not steps:
            return
        repetitions = len(self._salts)
        all_starts = np.unique(np.concatenate(list(windows.values())))
        symbols = np.append(hashes, np.full(steps, END_SENTINEL))
        low_bits = symbols.astype(np.uint32)
        num_batches = min(
            ceil(len(all_starts) * repetitions * steps / WALK_STEPS_PER_BATCH),
            len(all_starts),
        )
        for starts in np.array_split(all_starts, num_batches):
            walks = np.empty((steps, repetitions, len(starts)), np.int32)
            walks[0] = starts
            for step in range(1, steps):
                walks[step] = walks[step - 1] + (
                    low_bits.take(walks[step - 1]) * self._tosses[step] >> 31
                ).view(np.int32)
            for length, window_starts in windows.items():
                if len(
                    batch_starts := window_starts[
                        (window_starts >= starts[0]) & (window_starts <= starts[-1])
                    ]
                ):
                    sampled = walks[
                        (self._places * 2 * length).astype(int), np.arange(repetitions)
                    ]
                    positions = sampled.take(
                        np.searchsorted(starts, batch_starts), axis=2
                    )
                    keys = self._salts
                    for sample in np.where(
                        positions < batch_starts + length,
                        symbols.take(positions),
                        END_SENTINEL,
                    ):
                        keys = (keys + sample) * np.uint64(BASE)
                    yield length, batch_starts, keys.T

    def _build(self, repetitions: int) -> None:
        rng = np.random.default_rng(repetitions)
        self._tosses = (
            rng.integers(
                1 << 32, size=(2 * MAX_WINDOW_LENGTH, repetitions, 1), dtype=np.uint32
            )
            | 1
        )
        self._places = (
            np.arange(SAMPLES)[:, None] + rng.random((SAMPLES, repetitions))
        ) / SAMPLES
        self._salts = rng.integers(1 << 64, size=(repetitions, 1), dtype=np.uint64)
        hashes, item_indices, windows = _concat_passages(
            [(idx, chunk, len(chunk)) for idx, chunk in self._parts]
        )
        entries = defaultdict(list)
        for length, starts, keys in self._keys(hashes, windows):
            entries[length].append(
                (keys.ravel(), np.repeat(item_indices[starts], repetitions))
            )
        self._tables, self._used = {}, np.zeros(1 << FILTER_BITS, bool)
        for length, batches in entries.items():
            keys, items = map(np.concatenate, zip(*batches))
            self._tables[length] = np.sort(keys), items[np.argsort(keys)]
            self._used[keys >> 64 - FILTER_BITS] = True

    def _collisions(
        self, hashes: np.ndarray, windows: dict[int, np.ndarray]
    ) -> set[tuple[int, int]]:
        """Return the (item index, window start) pairs that share an LSH key."""
        collisions = set()
        for length, starts, keys in self._keys(hashes, windows):
            (table, items), in_filter = (
                self._tables[length],
                self._used[(keys >> 64 - FILTER_BITS).view(np.int64)],
            )
            starts = starts[np.nonzero(in_filter)[0]]
            keys = keys[in_filter]
            left = np.searchsorted(table, keys)
            right = np.searchsorted(table, keys, side="right")
            while (pending := left < right).any():
                starts = starts[pending]
                left = left[pending]
                right = right[pending]
                collisions.update(zip(items[left].tolist(), starts.tolist()))
                left += 1
        return collisions

    def _verify(
        self, words: Words, text_idx: int, item_idx: int, starts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (distance, start, end) of the best match in each cluster of candidates, if within the edit budget."""
        pattern = self.items[item_idx].tolist()
        max_edits = self.search.allowed_edits(len(pattern))
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(pattern)) + 1
        ):
            offset = max(cluster[0] - 2 * len(pattern), words.offsets[text_idx])
            region = words.hashes[
                offset : min(
                    cluster[-1] + 2 * len(pattern), words.offsets[text_idx + 1]
                )
            ].tolist()
            if len(region) < len(pattern) - max_edits:
                continue
            distances = substring_distances(pattern, region)
            if (distance := min(distances)) <= max_edits:
                end = distances.index(distance)
                size = substring_distances(
                    pattern[::-1], region[:end][::-1][: len(pattern) + max_edits]
                ).index(distance)
                yield distance, int(words.start[offset + end - size]), int(
                    words.end[offset + end - 1]
                )

    def _trials(self, length: int) -> list[Passage]:
        """Sample indexed chunks of the given length and apply the maximum allowed number of random edits to each."""
        rng = np.random.default_rng([0, length])
        shape = (CALIBRATION_TRIALS, length)
        item_indices, chunks = map(
            np.array,
            zip(*((idx, chunk) for idx, chunk in self._parts if len(chunk) == length)),
        )
        sampled = rng.integers(len(chunks), size=CALIBRATION_TRIALS)
        is_edited = rng.random(shape).argsort(axis=1) < self.search.allowed_edits(
            length
        )
        random_words = rng.integers(1, 1 << 63, shape, np.uint64)
        # Each edit deletes a word, substitutes a random word for it, or inserts a random word before it.
        choices = np.stack([random_words, chunks[sampled]], axis=2)
        masks = np.stack(
            [is_edited & (random_words % 3 > 0), ~is_edited | (random_words % 3 == 2)],
            axis=2,
        )
        return [
            (idx, words[mask], length)
            for idx, words, mask in zip(item_indices[sampled].tolist(), choices, masks)
        ]

    def _measured_recall(self, trials: list[Passage]) -> float:
        """Return the fraction of trials whose window collides with their source item.

        This is conservative, since a real search also checks adjacent windows.
        """
        hashes, item_indices, windows = _concat_passages(trials)
        num_found = sum(
            item_indices[start] == item_idx
            for item_idx, start in self._collisions(hashes, windows)
        )
        return num_found / len(trials)


def _concat_passages(
    passages: list[Passage],
) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Concatenate passages and return the word hashes, each word's item index, and the window starts by length."""
    sizes = np.array([len(words) for _, words, _ in passages], int)
    lengths = np.array([length for _, _, length in passages])
    starts = offsets_from_sizes(sizes)[:-1]
    return (
        np.concatenate([np.empty(0, np.uint64), *(words for _, words, _ in passages)]),
        np.repeat([item_idx for item_idx, _, _ in passages], sizes),
        {length: starts[lengths == length] for length in set(lengths.tolist())},
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``leaks`` array with one entry per benchmark item (``item_id``, ``text``) found anywhere in a row's ``text``.

    Each entry holds the ``item_id``, the edit ``distance`` of the closest passage, and its ``start`` and ``end`` in
    code points. Ties go to the earliest passage. Words are case-insensitive runs of letters and digits. Documents and
    items with null text or no words never match. Items are deduplicated; duplicate document rows are preserved.
    """
    matches, count = _find_matches(docs, items, config)
    doc_leaks = matches.groupBy("key").agg(F.sort_array(F.collect_set("leak")))
    temp_col = unique_column_name(docs, "found")
    return (
        with_document_value(docs, doc_leaks, count, temp_col)
        .withColumn("leaks", F.coalesce(temp_col, F.array()))
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leaks, with their columns unchanged."""
    (matches, count), key_col = _find_matches(docs, items, config), unique_column_name(
        docs, "key"
    )
    return docs.join(
        broadcast_if_small(matches.select("key").toDF(key_col), count),
        document_key() == F.col(key_col),
        "left_anti",
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> tuple[DataFrame, int]:
    """Return one row of document ``key`` and ``leak`` per match, and the match count."""
    results = [
        _search_block(docs, block, dict(items.dtypes)["item_id"], config)
        for block in _split_into_blocks(items, config)
    ]
    return union_by_name(matches for matches, _ in results), sum(
        count for _, count in results
    )


def _split_into_blocks(items: DataFrame, config: LeakSearchConfig) -> Iterator[list]:
    """Yield the items in lists of bounded size, or a single empty list if there are no items."""
    distinct = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    sized = add_running_totals(
        distinct,
        [],
        ["item_id", "text"],
        bytes_so_far=F.octet_length("text") + ITEM_OVERHEAD,
    )
    block = F.floor(F.col("bytes_so_far") / config.block_bytes)
    blocks_df, max_block_id = materialize_with_metric(
        sized.withColumn("block", block), F.max("block")
    )
    for block_id in range(max_block_id + 1):
        rows = sorted(
            blocks_df.where(F.col("block") == block_id).collect(),
            key=lambda row: row.bytes_so_far,
        )
        if rows or block_id == max_block_id:
            yield rows
    release(blocks_df)


def _search_block(
    docs: DataFrame, block: list, id_type: str, config: LeakSearchConfig
) -> tuple[DataFrame, int]:
    spark = docs.sparkSession
    item_ids = [row.item_id for row in block]
    broadcast_index = spark.sparkContext.broadcast(
        (ItemIndex([row.text for row in block], config), item_ids)
    )

    def search_batch(texts: pa.Array) -> list:
        index, ids = broadcast_index.value
        return [
            [(ids[item_idx], *passage) for item_idx, *passage in leaks]
            for leaks in index.find(texts.to_pylist())
        ]

    return_type = (
        f"array<struct<item_id: {id_type}, distance: int, start: int, end: int>>"
    )
    leaks = make_arrow_udf(spark, search_batch, return_type)("text")
    result = materialize_with_metric(
        docs.select(document_key().alias("key"), F.explode(leaks).alias("leak")),
        F.count("*"),
    )
    broadcast_index.destroy()
    return result
