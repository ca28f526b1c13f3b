from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from meterhouse.llm.queries import document_token_counts
from meterhouse.llm.token_counts import LongestMatch, count_tokens
from meterhouse.llm.vocabularies import SPACE_MARKER, PieceModel, default_model_path
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


def count_greedy_tokens(word, pieces):
    count = 0
    while word:
        end = next((end for end in range(len(word), 0, -1) if word[:end] in pieces), 0)
        if not end:
            return 0
        word, count = word[end:], count + 1
    return count


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.sets(st.text("ab", max_size=4).map(" ".__add__)),
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_count_matches_greedy_reference(
    initial_pieces, continuation_pieces, word
):
    pieces = initial_pieces | continuation_pieces
    assert LongestMatch(pieces).count(word) == count_greedy_tokens(f" {word}", pieces)


def test_wordpiece_counts_match_tokenizers_library(spark, tmp_path):
    pieces = [
        "[UNK]",
        "a",
        "abcdx",
        "two",
        "x",
        "z",
        "##b",
        "##c",
        "##cdy",
        "##dz",
        "##z",
        "##zzz",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    tokenizer = Tokenizer(
        models.WordPiece(
            dict(zip(pieces, range(len(pieces)))), max_input_chars_per_word=10**6
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = ["abcdz abcd abcdx\nb", "z" * 200, *EDGE_CASE_TEXTS[:-1]]
    docs = support.with_conflicting_columns(
        documents(spark, [*texts, "z" * 300_001]), "n_tokens"
    )
    *rows, long_word_row, _ = collect_sorted_by_id(
        count_tokens(docs.union(docs), str(tmp_path / "vocab.txt"))
    )
    encodings = [tokenizer.encode(text or "") for text in texts]
    assert [(row.n_words, row.n_tokens, row.n_unknown) for row in rows[::2]] == [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]
    assert long_word_row.n_tokens == 100_001
    assert rows[::2] == rows[1::2] and support.preserves_conflicting_columns(rows)


def test_sample_token_counts_match_greedy_reference(spark, sample):
    pieces = PieceModel.from_file(default_model_path()).scores
    data_dir = sample("sf0.001")
    assert {
        row.doc_id: row.n_tokens
        for row in document_token_counts(spark, data_dir).collect()
    } == {
        row["doc_id"]: sum(
            count_greedy_tokens(SPACE_MARKER + word, pieces) or 1
            for word in row["text"].split()
        )
        for row in support.stored(data_dir, "documents")
    }
