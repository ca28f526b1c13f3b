"""Near-duplicate detection: a self-join on the Jaccard similarity of word n-grams, using a MinHash LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree is a sorted trie over one band of the signatures.

1. Compute MinHash signatures in a single scan, and deduplicate texts with identical word sequences.
2. In each tree, compare documents by longest shared prefix first, then shorten the prefixes until the target recall
   is reached. Pairs with enough matching signature bytes become candidates.
3. Verify each connected component of candidates by comparing the n-gram (shingle) sets exactly.

A *link* is a pair that meets the similarity threshold. Tasks return link counts and spanning edges. Individual links
are emitted as rows only for a ``doc_id`` with multiple texts, so that they can be deduplicated. Trie nodes and
candidate groups of any size are partitioned across tasks by :mod:`meterhouse.llm.tiles`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from math import comb, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.columns import (
    document_key,
    split_by_candidate_keys,
    unique_column_name,
)
from meterhouse.llm.tasks import make_arrow_udf, struct_array, run_offsets, slices
from meterhouse.llm.tiles import (
    Comparison,
    with_group_blocks,
    link_members,
    pair_members,
)
from meterhouse.llm.words import Words, mix_bits
from meterhouse.operators.graphs import lowest_connected
from meterhouse.operators.relational import join_totals, broadcast_if_small, join_lookup
from meterhouse.storage import materialize, materialize_with_metric, release

# Number of shared n-grams (incidence matrix columns) per matrix multiplication.
COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LSHForest:
    """Settings for linking texts whose ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. A block holds about ``block_documents`` documents, or fewer if their total shingle count exceeds
    ``block_shingles``.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    block_documents: int = 1024
    block_shingles: int = 500_000

    def prefix_lengths(self) -> list[int]:
        """Return each tree's prefix length, shortening one tree at a time until the target recall is reached."""
        lengths = [self.depth] * self.trees
        while prod(1 - self.threshold**length for length in lengths) > 0.99 * (
            1 - self.recall
        ):
            if max(lengths) == 1:
                raise ValueError(
                    f"{self.trees} trees can't reach a recall of {self.recall} at this threshold"
                )
            lengths[lengths.index(max(lengths))] -= 1
        return lengths

    def least_agreement(self) -> int:
        """Return how many signature bytes a candidate pair must share, using the last 1% of the false-negative budget."""
        size = self.trees * self.depth
        p_match = self.threshold
        cdf = accumulate(
            comb(size, n) * p_match**n * (1 - p_match) ** (size - n)
            for n in range(size)
        )
        return sum(probability <= 0.01 * (1 - self.recall) for probability in cdf)


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster (``class_id``) and number of linked documents (``n_links``).

    A cluster is a connected component, identified by its lowest ``doc_id``. Words are split on ASCII whitespace and
    are case-insensitive; n-grams are compared by 64-bit hash. A text shorter than one n-gram links only to texts with
    the same words, and a text that is null or has no words has no links. Rows with a null ``doc_id`` are dropped. Rows
    that share a ``doc_id`` are treated as one document with the links of all its texts; ``n_rows`` counts those rows.
    """
    versions, n_shared_ids = _link_versions(docs, forest)
    if n_shared_ids:
        return _merge_versions(docs, versions, forest)
    return versions.select("doc_id", "class_id", "n_links", "n_rows")


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster, plus all rows with a null ``doc_id``.

    Texts are linked as in :func:`cluster_near_duplicates`, but sharing a ``doc_id`` doesn't connect them: a row is
    dropped only if its own text is an exact or near duplicate. Ties on ``doc_id`` are broken by the lowest text hash.
    """
    is_first = F.col("key") == F.col("first")
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "row")
    versions, _ = _link_versions(docs, forest)
    duplicate_keys = versions.where(~is_first | (F.col("n_rows") > 1)).select(
        "key", is_first.alias("stays")
    )
    duplicate_keys = materialize(duplicate_keys)
    candidates, non_candidates = split_by_candidate_keys(docs, duplicate_keys)

    def join_candidates(keys: DataFrame, how: str) -> DataFrame:
        return candidates.join(
            keys.select("key").toDF(key_col).hint("merge"),
            document_key() == F.col(key_col),
            how,
        )

    unmatched = join_candidates(duplicate_keys, "left_anti")
    exact_duplicates = join_candidates(duplicate_keys.where("stays"), "left_semi")
    deduplicated = (
        exact_duplicates.groupBy(document_key().alias(key_col))
        .agg(F.first(F.struct("*")).alias(row_col))
        .select(f"{row_col}.*")
    )
    return (
        non_candidates.unionByName(unmatched)
        .unionByName(deduplicated)
        .to(docs.schema.toNullable())
    )


def _link_versions(docs: DataFrame, forest: LSHForest) -> tuple[DataFrame, int]:
    """Return one row per document version, and the number of ids ``shared`` by multiple versions.

    A *version* is a distinct ``key`` of ``doc_id`` and text. Connected versions have the same ``group``, ``first`` key
    and ``class_id``. ``n_links`` counts only links between ids that aren't shared.
    """
    sketches = _build_sketches(docs, forest)
    shared_ids = (
        sketches.groupBy("doc_id")
        .agg((F.count("*") > 1).alias("shared"))
        .where("shared")
    )
    shared_ids, n_shared_ids = materialize_with_metric(shared_ids, F.count("*"))
    sketches = sketches.join(
        broadcast_if_small(shared_ids, n_shared_ids), "doc_id", "left"
    ).fillna({"shared": False})
    by_words = sketches.where(F.col("shingles") > 0).groupBy("words")
    min_exprs = (F.min(name).alias(name) for name in ("key", "signature", "shingles"))
    texts = by_words.agg(*min_exprs, F.count_if(~F.col("shared")).alias("copies"))
    texts = materialize(texts.withColumn("text_id", F.monotonically_increasing_id()))
    verified = _verify(docs, texts, _candidate_groups(texts, forest), forest)

    groups = _connected_components(verified).toDF("text_id", "group")
    link_counts = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    grouped = join_lookup(texts, groups, ["text_id"], "left").withColumn(
        "group", F.coalesce("group", "text_id")
    )
    first_keys = grouped.groupBy("group").agg(F.min("key").alias("first"))
    per_text = join_totals(
        grouped.join(link_counts, "text_id", "left"), first_keys, "group"
    )
    per_text = per_text.select("words", "text_id", "group", "first", "links", "copies")
    first_key = F.coalesce("first", "key")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    versions = join_totals(sketches, per_text, "words", how="left").select(
        *("doc_id", "key", "shared", "shingles", "n_rows", "text_id", "group"),
        first_key.alias("first"),
        first_key.doc_id.alias("class_id"),
        F.when(F.col("shared"), 0).otherwise(n_links).alias("n_links"),
    )
    return versions, n_shared_ids


def _merge_versions(
    docs: DataFrame, versions: DataFrame, forest: LSHForest
) -> DataFrame:
    """Aggregate to one row per ``doc_id``, merging the clusters of versions that share an id."""
    versions = materialize(versions)
    cluster_edges = versions.where(
        F.col("shared") & (F.col("doc_id") != F.col("class_id"))
    )
    merged_clusters = lowest_connected(
        cluster_edges.selectExpr("doc_id AS high", "class_id AS low")
    ).toDF("class_id", "lowest")
    per_document = versions.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"),
        *(F.sum(name).alias(name) for name in ("n_links", "n_rows")),
    )
    with_links = per_document.join(
        _count_shared_id_links(docs, versions, forest), "doc_id", "left"
    )
    return join_lookup(with_links, merged_clusters, ["class_id"], "left").select(
        "doc_id",
        F.coalesce("lowest", "class_id").alias("class_id"),
        (F.col("n_links") + F.coalesce("links", F.lit(0))).alias("n_links"),
        "n_rows",
    )


def _count_shared_id_links(
    docs: DataFrame, versions: DataFrame, forest: LSHForest
) -> DataFrame:
    """Count the ``links`` per ``doc_id`` that involve a shared id. Each distinct pair of ids counts once."""
    versions = versions.where(F.col("shingles") > 0)
    shared_versions = versions.where("shared")
    texts = versions.groupBy("group", "text_id", "shingles").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        F.bool_or("shared").alias("wanted"),
    )
    members, contents = _with_contents(
        docs, texts.join(shared_versions.select("group").distinct(), "group"), forest
    )
    pairs = pair_members(contents, partial(_find_similar_pairs, forest=forest))
    release(members)
    text_edges = pairs.union(pairs.select("other", "text_id")).union(
        shared_versions.select("text_id", "text_id").distinct()
    )
    matched_texts = (
        shared_versions.join(text_edges, "text_id").select("doc_id", "other").distinct()
    )
    doc_pairs = matched_texts.join(
        versions.selectExpr("text_id AS other", "doc_id AS partner"), "other"
    ).where("doc_id != partner")
    doc_edges = doc_pairs.select(
        F.sort_array(F.array("doc_id", "partner")).alias("ends")
    ).distinct()
    return (
        doc_edges.select(F.explode("ends").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("links"))
    )


def _build_sketches(docs: DataFrame, forest: LSHForest) -> DataFrame:
    return_type = "struct<words: binary, shingles: bigint, signature: binary>"
    sketch_udf = make_arrow_udf(
        docs.sparkSession, partial(_sketch_texts, forest=forest), return_type
    )
    sketches = docs.where(F.col("doc_id").isNotNull()).select(
        document_key().alias("key"), sketch_udf("text").alias("sketch")
    )
    versions = sketches.groupBy("key").agg(
        F.first("sketch").alias("sketch"), F.count("*").alias("n_rows")
    )
    return materialize(versions.select("key.doc_id", "key", "sketch.*", "n_rows"))


def _sketch_texts(texts: pa.Array, forest: LSHForest) -> pa.Array:
    """Return each text's 128-bit word-sequence hash, shingle count and MinHash signature (one byte per hash)."""
    words = Words(texts.to_pylist(), punctuation=True)
    shingles, offsets = words.shingles(forest.width)
    values = shingles.astype(np.uint32)
    counts = np.diff(offsets)
    starts = offsets[:-1][counts > 0]
    scratch = np.empty(len(values), np.uint32)
    multipliers = (
        mix_bits(np.arange(1, forest.trees * forest.depth + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=scratch), starts)
        for factor in multipliers
    ]
    signatures = np.zeros((len(texts), len(multipliers)), np.uint8)
    signatures[counts > 0] = mix_bits(np.array(min_hashes, np.uint64).T).astype(
        np.uint8
    )
    return struct_array(
        words=pa.array(
            [
                xxhash.xxh3_128_digest(words.hashes[a:b].tobytes())
                for a, b in pairwise(words.offsets)
            ]
        ),
        shingles=counts,
        signature=pa.array([signature.tobytes() for signature in signatures]),
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.greatest("text_id", "other").alias("high"),
        F.least("text_id", "other").alias("low"),
    ]
    return lowest_connected(
        edges.where(F.col("text_id") != F.col("other")).select(*endpoints)
    )


def _candidate_groups(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the candidate ``group`` of each ``text_id`` that has at least one LSH neighbour."""
    band_start = F.col("tree") * forest.depth + 1
    agreement = forest.least_agreement()
    node_hash = F.xxhash64(
        "tree", F.substring("signature", band_start, F.col("length"))
    )
    entries = texts.select(
        "text_id",
        "signature",
        F.posexplode(F.lit(forest.prefix_lengths())).alias("tree", "length"),
    )
    node_members = with_group_blocks(
        entries.select("text_id", "tree", node_hash.alias("group")),
        F.lit(1 / forest.block_documents),
    )
    edges = link_members(
        join_lookup(
            node_members,
            texts.selectExpr("text_id", "signature AS content", "copies"),
            ["text_id"],
        ),
        Comparison(
            order=F.substring("content", band_start, F.lit(forest.depth)),
            compare=partial(_link_trie_neighbours, agreement=agreement),
            centre=_most_frequent_bytes,
            are_close=lambda *sides: _count_matching_bytes(
                *(_signature_matrix(side.to_pylist()) for side in sides)
            )
            >= agreement,
        ),
    )
    components = _connected_components(edges).toDF("text_id", "group")
    release(edges)
    return components.union(
        components.select("group").distinct().select("group", "group")
    )


def _with_contents(
    docs: DataFrame, texts: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized group members, which the caller must release, and the same rows with their ``content``."""
    block_fraction = F.greatest(
        F.lit(1 / forest.block_documents),
        F.least(F.col("shingles") / forest.block_shingles, F.lit(1)),
    )
    members = materialize(with_group_blocks(texts, block_fraction))
    candidates, _ = split_by_candidate_keys(docs.select("doc_id", "text"), members)
    contents = candidates.groupBy(document_key().alias("key")).agg(
        F.first("text").alias("content")
    )
    return members, contents.join(members.hint("merge"), "key").drop("key")


def _verify(
    docs: DataFrame, texts: DataFrame, candidate_groups: DataFrame, forest: LSHForest
) -> DataFrame:
    """Compute the exact links within each candidate group, in the output format of :func:`link_members`."""
    candidates = candidate_groups.join(
        texts.select("text_id", "key", "shingles", "copies"), "text_id"
    )
    members, contents = _with_contents(docs, candidates, forest)
    verified = link_members(
        contents,
        Comparison(
            order=F.col("text_id"),
            compare=partial(_link_similar_pairs, forest=forest),
            centre=partial(_majority_shingles, width=forest.width),
            are_close=partial(_within_half_max_distance, forest=forest),
        ),
    )
    release(members)
    return verified


def _unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to the union-find array ``roots``, and return the lowest index in each element's component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _run_ends(continues_run: np.ndarray) -> np.ndarray:
    """Return the exclusive end of each row's run. ``continues_run[i]`` is true if row ``i + 1`` is in row ``i``'s run."""
    ends = np.append(np.flatnonzero(~continues_run) + 1, len(continues_run) + 1)
    return np.repeat(ends, np.diff(ends, prepend=0))


def _signature_matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)


def _count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.count_nonzero(left == right, axis=1)


def _most_frequent_bytes(signatures: list[bytes]) -> bytes:
    return bytes(
        int(np.bincount(column).argmax()) for column in _signature_matrix(signatures).T
    )


def _link_trie_neighbours(
    tiles: pa.Table, agreement: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse sorted subtries bottom-up and connect the candidate pairs. The returned link counts are all zero.

    Adjacent rows share the longest prefixes and are compared first. A row that is already connected to a chain of
    adjacent matches skips the whole chain, which avoids comparing a group of near duplicates pairwise.
    """
    signatures, labels = (
        _signature_matrix(tiles[name].to_pylist()) for name in ("content", "order")
    )
    same_tile = np.diff(tiles["tile"].to_numpy()) == 0
    rows = np.arange(len(tiles))
    common_prefix_lengths = np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1)
    matches_next = same_tile & (
        _count_matching_bytes(signatures[1:], signatures[:-1]) >= agreement
    )
    roots = _unite(rows.copy(), rows[:-1][matches_next], rows[1:][matches_next])
    chain_ends = _run_ends(matches_next)
    cursors = chain_ends.copy()
    for length in range(labels.shape[1], 0, -1):
        node_ends = _run_ends(same_tile & (common_prefix_lengths >= length))
        active = rows
        while len(active := active[cursors[active] < node_ends[active]]):
            candidates = cursors[active]
            is_match = (
                _count_matching_bytes(signatures[active], signatures[candidates])
                >= agreement
            )
            roots = _unite(roots, active[is_match], candidates[is_match])
            cursors[active] = np.where(
                roots[active] == roots[candidates],
                chain_ends[candidates],
                candidates + 1,
            )
    return np.zeros_like(rows), roots


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for chunk in slices(texts):
        shingles, offsets = Words(texts[chunk].to_pylist(), punctuation=True).shingles(
            width
        )
        for start, end in pairwise(offsets):
            sorted_shingles = np.sort(shingles[start:end])
            yield sorted_shingles[run_offsets(sorted_shingles)[:-1]]


def _majority_shingles(texts: list[str], width: int) -> bytes:
    shingles, doc_freqs = np.unique(
        np.concatenate(list(_shingle_sets(pa.array(texts), width))), return_counts=True
    )
    return shingles[2 * doc_freqs > len(texts)].tobytes()


def _within_half_max_distance(
    texts: pa.Array, centres: pa.Array, forest: LSHForest
) -> Iterator[bool]:
    """Yield whether each text is within half the maximum Jaccard distance of its centre.

    By the triangle inequality, two texts that are this close to the same centre are guaranteed to be linked.
    """
    for shingles, packed_centre in zip(_shingle_sets(texts, forest.width), centres):
        centre = np.frombuffer(packed_centre.as_py(), np.uint64)
        overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
        yield overlap / (len(shingles) + len(centre) - overlap) > (
            1 + forest.threshold
        ) / 2


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying incidence matrices.

    Elements that occur in only one set are skipped, so the entry for a set paired with itself is not valid.
    """
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared]
    batch_ids, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[element_ids[is_shared]], COLUMN_BATCH_SIZE
    )
    overlaps = np.zeros((len(left), len(right)))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
        incidence[set_ids[in_batch], columns[in_batch]] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _find_similar_pairs(
    tiles: pa.Table, forest: LSHForest
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tile, yield the left and right row indices of the pairs that meet the similarity threshold."""
    all_sets = _shingle_sets(tiles["content"].combine_chunks(), forest.width)
    is_left, is_right = (tiles[name].to_numpy() for name in ("is_left", "is_right"))
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
        sets = [next(all_sets) for _ in range(start, end)]
        sizes = np.array(list(map(len, sets)))
        left = np.flatnonzero(is_left[start:end])
        right = np.flatnonzero(is_right[start:end])
        overlaps = _intersection_sizes(sets, left, right)
        is_similar = (
            overlaps / (sizes[left, None] + sizes[right] - overlaps) >= forest.threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if is_left[start] and is_right[start] else is_similar
        )
        yield start + left[rows], start + right[columns]


def _link_similar_pairs(
    tiles: pa.Table, forest: LSHForest
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's link count and connected-component root within its tile."""
    copies = tiles["copies"].to_numpy()
    bounds = pairwise(run_offsets(tiles["tile"].to_numpy()))
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for (start, end), (left, right) in zip(bounds, _find_similar_pairs(tiles, forest)):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots[start:end] = start + _unite(
            np.arange(end - start), left - start, right - start
        )
    return link_counts, roots
