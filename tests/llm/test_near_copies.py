import random
import re
from math import prod

import pytest

from meterhouse.llm import columns
from meterhouse.llm.near_copies import (
    LSHForest,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from meterhouse.llm.queries import similar_documents
from meterhouse.llm.statements import JACCARD_LINKS_SQL
from meterhouse.operators import relational
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    generate_words,
    text,
)
from tests.support import collect_sorted_rows


def reference_similarity_join(texts):
    def get_shingles(doc_text):
        words = (doc_text or "").lower().encode().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    adjacency = [
        [
            n
            for n, right in enumerate(shingle_sets)
            if right is not left
            and left
            and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingle_sets
    ]
    cluster_ids, previous_ids = list(range(len(shingle_sets))), None
    while cluster_ids != previous_ids:
        previous_ids, cluster_ids = cluster_ids, [
            min(cluster_ids[n] for n in (doc_id, *neighbors))
            for doc_id, neighbors in enumerate(adjacency)
        ]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbors))
        for doc_id, neighbors in enumerate(adjacency)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)

    def replace_random_words(words, num_edits):
        positions = set(rng.sample(range(len(words)), num_edits))
        return " ".join(
            str(rng.random()) if i in positions else word
            for i, word in enumerate(words)
        )

    loose_cluster = [
        replace_random_words(generate_words(1, 150), rng.randint(0, 4))
        for _ in range(90)
    ]
    chain = [
        " ".join(generate_words(2, 400)[start : start + 100])
        for start in range(0, 200, 8)
    ]
    threshold_cases = [text(3, 104), text(3, 84), text(4, 105), text(4, 84)]
    short_texts = [
        "a b",
        "A\n b",
        "b a",
        "a b c d e",
        "a b c d e f",
        "a a a a a",
        "a a a a a a a",
    ]
    long_texts = [
        text(5, 20_000),
        text(5, 19_000),
        text(5, 10_000) + " " + text(6, 10_000),
    ]
    corpus = [
        *loose_cluster,
        *chain,
        *threshold_cases,
        *short_texts,
        *long_texts,
        *[text(7)] * 100,
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(corpus, len(corpus))


def test_links_and_clusters_match_all_pairs_reference(spark, texts):
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts)),
        "doc_id",
        "class_id",
        "n_links",
    ) == reference_similarity_join(texts)


def test_small_blocks_and_shuffle_joins_match_reference(
    spark, texts, monkeypatch, setting
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), LSHForest(block_documents=12, block_shingles=15_000)
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == reference_similarity_join(texts)


def test_counts_links_in_skewed_cluster_without_cross_joining_blocks(spark):
    """Cross joining this cluster's 2,500 blocks would produce hundreds of millions of rows."""
    size, template = 10_000, text(1, 100)
    texts = [
        *(f"{template} {doc_id}" for doc_id in range(size)),
        text(1, 84),
        text(1, 75),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), LSHForest(block_documents=4)
    )
    expected = [(doc_id, 0, size) for doc_id in range(size)] + [
        (size, 0, size + 1),
        (size + 1, 0, 1),
    ]
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id", "n_links") == expected


def test_prefixes_are_shortened_only_enough_to_meet_target_recall():
    def compute_recall(lengths):
        return 1 - prod(1 - 0.8**length for length in lengths)

    relaxed_lengths, strict_lengths = (
        LSHForest(recall=target).prefix_lengths() for target in (0.999, 0.99999)
    )
    assert (
        0.999 <= compute_recall(relaxed_lengths) < 0.9991
        and 0.99999 <= compute_recall(strict_lengths) < 0.999992
    )
    with pytest.raises(ValueError, match="can't reach"):
        LSHForest(trees=2).prefix_lengths()


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (3, text(1, 99)),
        (2, text(1, 100)),
        (2, text(1, 100)),
        (4, text(2)),
        (5, None),
        (6, ""),
        (None, text(2)),
    ]
    docs = support.with_conflicting_columns(
        make_df(spark, rows, "doc_id INT, text STRING"), "class_id"
    )
    deduplicated_rows = collect_sorted_by_id(drop_near_duplicates(docs))
    assert [row.doc_id for row in deduplicated_rows] == [None, 2, 4, 5, 6]
    assert set(deduplicated_rows) <= set(docs.collect())


def test_links_all_texts_of_duplicate_id_and_counts_distinct_neighbors(spark):
    texts_by_id = {
        1: [text(1, 100)],
        2: [text(2, 100)],
        3: [text(1, 99), text(1, 98), text(2, 99), None],
        4: [text(1, 99), text(2, 100), text(2, 100)],
        5: [text(2, 98)],
        6: [text(3, 100), text(3, 99), text(3, 99).upper()],
        7: [text(1, 80)],
    }
    docs = make_df(
        spark,
        [
            (doc_id, doc_text)
            for doc_id in texts_by_id
            for doc_text in texts_by_id[doc_id]
        ],
        "doc_id INT, text STRING",
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(docs), "doc_id", "class_id", "n_links", "n_rows"
    ) == [
        (1, 1, 2, 1),
        (2, 1, 3, 1),
        (3, 1, 5, 4),
        (4, 1, 5, 3),
        (5, 1, 3, 1),
        (6, 6, 0, 3),
        (7, 1, 2, 1),
    ]


def test_drops_row_with_duplicate_id_only_if_text_is_near_duplicate(spark):
    unique_rows = [
        ("a", text(1, 100)),
        ("a", text(2, 100)),
        ("b", text(3)),
        ("b", text(4)),
    ]
    duplicate_rows = [("a", text(2, 100)), ("b", text(1, 99)), ("c", text(2, 99))]
    docs = make_df(spark, unique_rows + duplicate_rows, "doc_id STRING, text STRING")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == sorted(
        unique_rows
    )


def test_sample_link_counts_match_reference_sql(spark, sample):
    result_df = similar_documents(spark, sample("sf0.01"))
    assert collect_sorted_rows(result_df, "doc_id", "n_links") == support.query_duckdb(
        sample("sf0.01"), JACCARD_LINKS_SQL
    )


def test_drops_near_duplicates_without_broadcasting_keys(spark, monkeypatch, capsys):
    """The filter is deliberately undersized to force false positives."""
    monkeypatch.setattr(columns, "FILTER_WORDS", 1, raising=False)
    originals = [text(seed, 100) for seed in range(60)]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [*originals, *(f"{doc_text} more" for doc_text in originals[:30])]
        )
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(originals)
    )
    deduplicated_df.explain()
    assert not re.search(r"BroadcastExchange.*struct<doc_id", capsys.readouterr().out)
