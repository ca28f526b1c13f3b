import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.leaks import (
    ItemIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    substring_distances,
)
from meterhouse.llm.queries import benchmark_leaks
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


def reference_edit_distances(pattern, words):
    row = [0] * (len(words) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != symbol), prev_row[i + 1] + 1, row[i] + 1)
            )
    return row


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, support.SCHEMAS["benchmark"])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=70), st.text("abcd", max_size=90))
def test_bit_parallel_edit_distances_match_reference(pattern, words):
    assert substring_distances(pattern, words) == reference_edit_distances(
        pattern, words
    )


def test_search_meets_target_recall_and_reports_exact_distances():
    rng = random.Random(1)
    vocabulary = generate_words(0, 300)
    items = [
        rng.choices(vocabulary, k=length) for length in (1, 3, 5, 9, 14, 20, 31, 45, 60)
    ]

    def apply_random_edits(words):
        words = list(words)
        for _ in range(rng.randint(0, len(words) // 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        return words

    def make_padding():
        return rng.choices(vocabulary, k=rng.choice([0, 1, 25]))

    docs = [
        make_padding() + apply_random_edits(rng.choice(items)) + make_padding()
        for _ in range(300)
    ]
    min_distances = {
        (d, i): min(reference_edit_distances(item, doc))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    expected = {
        (d, i, distance)
        for (d, i), distance in min_distances.items()
        if distance <= len(items[i]) // 5
    }
    leaks = ItemIndex(list(map(" ".join, items)), LeakSearchConfig()).find(
        list(map(" ".join, docs))
    )
    actual = {
        (d, i, distance)
        for d, doc_leaks in enumerate(leaks)
        for i, distance, _, _ in doc_leaks
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 250
    assert all(distance for _, _, distance in expected - actual)


def test_finds_items_of_every_length_with_worst_case_bigram_edits():
    items = [generate_words(length, length) for length in range(1, 67)]
    edited_items = [
        [
            "x" if i % 5 == 2 and i + 2 < len(item) else word
            for i, word in enumerate(item)
        ]
        for item in items
    ]
    index = ItemIndex(list(map(" ".join, items)), LeakSearchConfig(recall=0.999))
    leaks = index.find(
        [
            " ".join([*generate_words(0, 9), *words, *generate_words(0, 9)])
            for words in edited_items
        ]
    )
    assert [[leak[:2] for leak in doc_leaks] for doc_leaks in leaks] == [
        [(n, len(item) // 5)] for n, item in enumerate(items)
    ]


def test_meets_target_recall_for_long_item_among_short_items():
    rng = random.Random(2)
    long_item = generate_words(0, 60)

    def make_corrupted_text():
        """Return the long item with random edits, padded with synthetic words."""
        words = list(long_item)
        for pos in sorted(rng.sample(range(60), 12), reverse=True):
            noise_word = str(rng.getrandbits(40))
            words[pos : pos + 1] = rng.choice(
                [[], [noise_word], [noise_word, words[pos]]]
            )
        return " ".join([*generate_words(1, 15), *words, *generate_words(2, 15)])

    index = ItemIndex(
        [" ".join(long_item), *(text(seed, 4) for seed in range(10, 1010))],
        LeakSearchConfig(),
    )
    leaks = index.find([make_corrupted_text() for _ in range(500)])
    assert sum(
        [leak[0] for leak in doc_leaks] == [0] for doc_leaks in leaks
    ) >= 0.99 * len(leaks)


def test_verifies_long_and_repetitive_items_in_full():
    long_item = generate_words(1, 10_000)
    edited_text = " ".join(word for i, word in enumerate(long_item) if i % 10 != 5)
    index = ItemIndex([" ".join(long_item), "a b " * 20], LeakSearchConfig())
    leaks = index.find(
        [
            edited_text,
            " ".join(long_item[:7000] + generate_words(2, 3000)),
            "a b " * 5000,
        ]
    )
    assert leaks == [[(0, 1000, 0, len(edited_text))], [], [(1, 0, 0, 79)]]


def test_leak_offsets_refer_to_full_text_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    words = generate_words(1, 20)
    unnormalized_text = "!! ".join(words).upper()
    texts = [
        f"😀 {unnormalized_text}.",
        f"{text(8, 50_000)} {text(2, 30)}",
        " ".join(words[:5] + words[7:] + generate_words(2, 30)),
        " ".join(words[:15]),
        " ".join(words[15:]),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, text(1, 20)),
            (1, text(1, 20)),
            (None, text(2, 30)),
            (3, None),
            (4, ""),
            (5, "?!"),
        ],
    )
    docs = support.with_conflicting_columns(documents(spark, texts), "leaks")
    rows = collect_sorted_by_id(
        find_leaks(docs.union(docs), benchmark_df, LeakSearchConfig(block_bytes=300))
    )
    assert [
        [(*leak[:2], row.text[leak.start : leak.end]) for leak in row.leaks]
        for row in rows[::2]
    ] == [
        [(1, 0, unnormalized_text)],
        [(None, 0, text(2, 30))],
        [(None, 0, text(2, 30)), (1, 2, " ".join(words[:5] + words[7:]))],
        *[[]] * (len(texts) - 3),
    ]
    assert rows[::2] == rows[1::2] and support.preserves_conflicting_columns(rows)


def test_drops_only_contaminated_rows_when_ids_are_null_or_duplicated(spark):
    rows = [(None, text(1)), (None, text(2)), (1, text(1)), (1, None)]
    docs = support.with_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING")
    )
    clean_rows = collect_sorted_by_id(
        drop_contaminated(docs, make_benchmark_df(spark, [(1, text(1, 20))]))
    )
    assert [row[:2] for row in clean_rows] == [
        (None, text(2)),
        (1, None),
    ] and support.preserves_conflicting_columns(clean_rows)
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == len(rows)


def test_text_is_not_shuffled_when_leaks_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    data_dir = support.write_corpus(
        tmp_path, documents=[(1, text(1))], benchmark=[(1, text(1, 20))]
    )
    assert not any(
        "text#" in shuffled
        for shuffled in support.get_shuffled_columns(benchmark_leaks(spark, data_dir))
    )


def test_sample_leak_counts_match_substring_search(spark, sample):
    def normalize(doc_text):
        return " ".join(["", *re.findall(r"[^\W_]+", doc_text.lower()), ""])

    data_dir = sample("sf0.01")
    items = [normalize(item["text"]) for item in support.stored(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in support.stored(data_dir, "documents")
    }
    expected_counts = {
        doc_id: sum(item in doc_text for item in items)
        for doc_id, doc_text in texts.items()
    }
    assert {
        row.doc_id: row.n_items for row in benchmark_leaks(spark, data_dir).collect()
    } == expected_counts
    assert any(expected_counts.values())
