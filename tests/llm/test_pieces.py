import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterhouse.llm.pieces import (
    CachedWordEncoder,
    Segmenter,
    decode_pieces,
    encode_pieces,
)
from meterhouse.llm.queries import document_pieces
from meterhouse.llm.vocabularies import SPACE_MARKER, PieceModel, default_model_path
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, make_df


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


def iter_segmentations(word, pieces):
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if word[:end] in pieces or end == 1:
            yield from (
                (word[:end], *rest) for rest in iter_segmentations(word[end:], pieces)
            )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("abc", max_size=8), max_size=12),
)
def test_viterbi_finds_optimal_segmentation(scores, words):
    def score_segmentation(segments):
        return sum(
            scores.get(piece, min(scores.values()) - 10) for piece in segments
        ), list(map(len, segments[::-1]))

    actual = Segmenter(scores, merges=False, spell=lambda piece: (piece,)).segment(
        sorted(words)
    )
    assert list(actual) == [
        max(iter_segmentations(word, scores), key=score_segmentation)
        for word in sorted(words)
    ]


@pytest.mark.parametrize("capacity", [0, 200, 10**6])
def test_word_cache_is_bounded_and_preserves_token_ids(library, capacity):
    rng = random.Random(2)
    encoder = CachedWordEncoder(PieceModel.from_file(default_model_path()), capacity)
    vocabulary = sorted({*support.generate_words(3, 80), "日本語", "z" * 500})
    for count in (30, 0, 50, 50, len(vocabulary), 20):
        words = rng.sample(vocabulary, count)
        ids = encoder.encode(
            pa.array([SPACE_MARKER + word for word in words], pa.large_string())
        )
        assert ids.to_pylist() == [library.encode(word) for word in words]
        cached_words = encoder.words.to_pylist()
        assert len("".join(cached_words).encode()) <= capacity and len(
            set(cached_words)
        ) == len(cached_words)


def test_token_ids_match_sentencepiece_and_round_trip(spark, library, capsys):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(token_id).replace(SPACE_MARKER, " ")
        for token_id in range(259, library.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(f"a{' ' * n}b{'=' * n}" for n in range(40)),
        "<s> <0x41> </s>",
        support.text(1, 30_000),
    ]
    docs = support.with_conflicting_columns(documents(spark, texts), "ids")
    encoded_df = encode_pieces(docs.union(docs))
    rows = collect_sorted_by_id(decode_pieces(encoded_df.drop("text")))
    assert [row.ids for row in rows[::2]] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.text for row in rows[::2]] == [text or "" for text in texts]
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert rows[::2] == rows[1::2] and support.preserves_conflicting_columns(rows)
    assert "Exchange" not in support.get_query_plan(encoded_df, capsys)


def test_text_with_space_marker_fails_round_trip_check(spark, library):
    [row] = encode_pieces(documents(spark, [f"a{SPACE_MARKER}b"])).collect()
    assert (row.ids, row.round_trip) == (library.encode("a b"), False)


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    invalid_byte_id = library.piece_to_id("<0xFF>")
    word_id = library.piece_to_id(f"{SPACE_MARKER}the")
    cases = [
        (None, None),
        ([], ""),
        ([1, word_id, 2], "the"),
        ([word_id, invalid_byte_id], "the\ufffd"),
    ]
    cases += [([word_id, unknown_id], "the ⁇ ") for unknown_id in (0, None, -1, 10**6)]
    ids_df = make_df(spark, enumerate(ids for ids, _ in cases), "n INT, ids ARRAY<INT>")
    assert [row.text for row in collect_sorted_by_id(decode_pieces(ids_df))] == [
        text for _, text in cases
    ]


def test_sample_token_ids_match_sentencepiece(spark, sample, library):
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in support.stored(sample("sf0.001"), "documents")
    }
    assert {
        row.doc_id: row.ids
        for row in document_pieces(spark, sample("sf0.001")).collect()
    } == expected
