import random
import zlib
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from meterhouse.llm import languages
from meterhouse.llm.languages import UNITS_PER_BIT, identify_languages, train_languages
from meterhouse.llm.queries import document_languages
from meterhouse.operators import relational
from meterhouse.storage import materialize
from tests.llm import support
from tests.llm.support import collect_sorted_by_id, documents, make_df

CONTEXT_LENGTH = 3
ALPHABETS = {"one": "aab c", "twin": "aab c", "two": "cdé€ "}
TRAINING_TEXTS = {
    lang: ["".join(random.Random(n).choices(letters, k=40)) for n in range(6)]
    for lang, letters in ALPHABETS.items()
}


def iter_char_contexts(text):
    padded = b"\xff" * CONTEXT_LENGTH + text.encode()
    for i in range(CONTEXT_LENGTH, len(padded)):
        yield padded[i], [
            padded[i - length : i] for length in range(CONTEXT_LENGTH, -1, -1)
        ]


def reference_code_length(training_texts, text):
    context_counts = defaultdict(Counter)
    for byte, contexts in (
        step for example in training_texts for step in iter_char_contexts(example)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_char_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return make_df(
        spark,
        [*rows, (None, "abc"), ("none", None), ("empty", "")],
        "lang STRING, text STRING",
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_languages(
        support.with_conflicting_columns(examples, "gram"), CONTEXT_LENGTH
    )


def test_code_lengths_match_reference_regardless_of_broadcast_limit(
    spark, model, monkeypatch
):
    monkeypatch.setattr(languages, "GRAMS_AT_ONCE", 50)
    texts = [
        "a",
        "aab cab",
        "dé€ dé€c",
        "unseen ÿ 😀 bytes " * 3,
        *TRAINING_TEXTS["two"],
    ]
    expected = [
        [reference_code_length(corpus, text) for corpus in TRAINING_TEXTS.values()]
        for text in texts
    ]
    no_broadcast, partial_broadcast, full_broadcast = (
        [
            row.code_lengths
            for row in collect_sorted_by_id(
                identify_languages(documents(spark, texts), model, limit)
            )
        ]
        for limit in (0, 150, 10_000)
    )
    assert model.languages == list(TRAINING_TEXTS)
    assert no_broadcast == partial_broadcast == full_broadcast and np.array(
        no_broadcast
    ) == pytest.approx(np.array(expected))


def test_byte_probabilities_sum_to_one_for_each_context(spark, model):
    contexts = (b"aab", b"\xff\xffc", b"xyz")
    ngrams = [
        (int.from_bytes(b"\x01" + context + bytes([byte])),)
        for context in contexts
        for byte in range(256)
    ]
    code_lengths = np.array(
        [
            row.prices
            for row in collect_sorted_by_id(
                model.prices(make_df(spark, ngrams, "gram BIGINT"), len(ngrams))
            )
        ]
    )
    assert np.exp2(-code_lengths / UNITS_PER_BIT).reshape(3, 256, 3).sum(
        axis=1
    ) == pytest.approx(np.ones((3, 3)))


def test_handles_null_and_duplicate_ids_without_shuffling_unselected_text(
    spark, model, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    rows = [
        (None, "aab", "one"),
        (None, "dé€", "two"),
        (1, "aab", "one"),
        (1, "dé€", "two"),
        (1, None, "und"),
    ]
    docs = materialize(make_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING"))
    predictions_df = identify_languages(docs, model).select("lang", "lang_pred")
    assert sorted(predictions_df.collect()) == sorted((lang, lang) for *_, lang in rows)
    assert not any(
        "text#" in shuffled for shuffled in support.get_shuffled_columns(predictions_df)
    )


def test_handles_ties_edge_cases_and_long_texts_without_truncation(spark, model):
    texts = [
        None,
        "",
        "12 € !",
        "aab aab caab aab",
        "aab " * 20_000 + "dé€ " * 200_000,
        "日本語",
    ]
    docs = support.with_conflicting_columns(documents(spark, texts), "score")
    rows = collect_sorted_by_id(identify_languages(docs.union(docs), model))
    predictions = [(row.lang_pred, round(row.score, 3)) for row in rows[::2]]
    assert (
        predictions[:-1] == [("und", 0)] * 3 + [("one", 0.5), ("two", 1)]
        and predictions[-1][0] in TRAINING_TEXTS
    )
    assert rows[::2] == rows[1::2] and support.preserves_conflicting_columns(rows)


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    rows = support.stored(sample("sf0.01"), "documents")
    holdout_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    masked_rows = [
        (
            row["doc_id"],
            row["text"],
            "hidden" if row["doc_id"] in holdout_labels else row["lang"],
        )
        for row in rows
    ]
    predictions = document_languages(
        spark, support.write_corpus(tmp_path, documents=masked_rows)
    ).collect()
    assert {row.doc_id for row in predictions if row.held_out} == set(holdout_labels)
    assert sum(
        row.lang_pred == holdout_labels.get(row.doc_id) for row in predictions
    ) >= 0.98 * len(holdout_labels)
