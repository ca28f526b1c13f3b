"""WordPiece token counting with a linear-time longest-match automaton.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), storing only the number of failure pops
for each node. No character is read twice, and the tokens themselves are never constructed.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.llm.columns import with_struct_fields
from meterhouse.llm.tasks import MEGABYTE, make_arrow_udf, segment_sums, struct_array
from meterhouse.llm.vocabularies import SPACE_MARKER, PieceModel, default_model_path

ROOT, NO_MATCH = 0, -1
# Prefix for words and word-initial pieces. It never occurs inside a word.
WORD_START = " "
CONTINUATION = "##"


class LongestMatch:
    """A trie of vocabulary pieces with failure links. Word-initial pieces start with a space.

    When a node has no edge for the next character, greedy matching emits ``pops[node]`` pieces and continues from
    ``failure[node]`` with the remaining characters.
    """

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.failure, self.pops = [NO_MATCH] * len(self.edges), [0] * len(self.edges)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                self.failure[node], self.pops[node] = (
                    (ROOT, 1) if node in terminal_nodes else self._fail(parent, char)
                )
                queue.append(node)

    @classmethod
    def from_file(cls, path: str) -> "LongestMatch":
        """Load a SentencePiece ``.model`` or a WordPiece vocabulary (one piece per line, ``##`` for continuations)."""
        if path.endswith(".model"):
            return cls(
                piece.replace(SPACE_MARKER, WORD_START)
                for piece in PieceModel.from_file(path).scores
            )
        lines = Path(path).read_text(encoding="utf-8").split()
        return cls(
            (WORD_START + line).removeprefix(WORD_START + CONTINUATION)
            for line in lines
        )

    def _insert(self, piece: str) -> int:
        node = ROOT
        for char in piece:
            node = self.edges[node].setdefault(char, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _fail(self, parent: int, char: str) -> tuple[int, int]:
        node = self.failure[parent]
        pop_count = self.pops[parent]
        while node != NO_MATCH and char not in self.edges[node]:
            node, pop_count = self.failure[node], pop_count + self.pops[node]
        return (
            (NO_MATCH, 0) if node == NO_MATCH else (self.edges[node][char], pop_count)
        )

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word`` under greedy matching, or 0 if it can't be tokenized."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, token_count = ROOT, 0
        for char in WORD_START + word:
            while char not in edges[node]:
                node, token_count = failure[node], token_count + pops[node]
                if node == NO_MATCH:
                    return 0
            node = edges[node][char]
        while node > ROOT:
            node, token_count = failure[node], token_count + pops[node]
        return token_count if node == ROOT else 0


def count_tokens(docs: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's ``text``, in one scan without a shuffle.

    Words are split on Unicode whitespace and have no length limit. A word that can't be tokenized counts as one
    unknown token. Null and empty texts have zero counts, and duplicate rows are counted separately. ``vocab_path`` is
    loaded with :meth:`LongestMatch.from_file` and defaults to the SentencePiece model in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    automaton = spark.sparkContext.broadcast(
        LongestMatch.from_file(vocab_path or default_model_path())
    )
    schema = "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>"
    count_udf = make_arrow_udf(
        spark,
        lambda texts: _count_batch_tokens(texts, automaton.value),
        schema,
        4 * MEGABYTE,
    )
    return with_struct_fields(docs, count_udf("text"))


def _count_batch_tokens(texts: pa.Array, automaton: LongestMatch) -> pa.Array:
    word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0).astype(np.int64)
    token_counts = np.fromiter(
        map(automaton.count, words.dictionary.to_pylist()), np.int64
    )
    word_stats = {
        "n_words": is_word,
        "n_tokens": is_word * np.maximum(token_counts, 1),
        "n_unknown": is_word * (token_counts == 0),
    }
    word_indices = words.indices.to_numpy()
    return struct_array(
        **{
            name: segment_sums(values[word_indices], offsets)
            for name, values in word_stats.items()
        }
    )
