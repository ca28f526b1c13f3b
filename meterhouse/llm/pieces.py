"""SentencePiece encoding (using shared-prefix Viterbi) and decoding.

Each task splits a slice of texts at space markers and sorts the distinct words, which amounts to a depth-first
traversal of their trie. Each word reuses the forward scores of its common prefix with the previous word, so every trie
node is scored once. Words still in the worker's cache from earlier slices are excluded from the trie.

For a unigram model, the best path is the most likely segmentation. A BPE model's scores are merge ranks instead, so
one piece may follow another only if applying the merges would produce those same two pieces. This leaves exactly one
path, whose ids match those used in training (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.llm.columns import with_struct_fields
from meterhouse.llm.tasks import (
    MEGABYTE,
    make_arrow_udf,
    offsets_from_sizes,
    struct_array,
    slices,
)
from meterhouse.llm.vocabularies import SPACE_MARKER, PieceModel, default_model_path

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# A worker clears its cache of piece-to-piece transitions once it exceeds this many pairs.
PAIR_CACHE_SIZE = 1_000_000
# Maximum total size in bytes of the words whose ids a worker caches.
WORD_CACHE_BYTES = 4 * MEGABYTE


class _Memo(dict):
    """A dictionary that computes and caches the values of missing keys."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        return self.setdefault(key, self._compute(key))


class Segmenter:
    """Finds the highest-scoring segmentation of each word, and maps its pieces to output tokens with ``spell``.

    If ``merges`` is true, the scores are BPE merge priorities.
    """

    def __init__(
        self, scores: Mapping[str, float], merges: bool, spell: Callable[[str], tuple]
    ):
        self._scores = scores
        self._merges = merges
        self._spell = spell
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._steps, self._edges = _Memo(self._step), _Memo(self._edge)

    def segment(self, words: Iterable[str]) -> Iterator[tuple]:
        """Yield the tokens of each word. Sorted input maximises prefix reuse. Ties go to the longer final piece."""
        if (
            sum(len(can_follow) for *_, can_follow in self._edges.values())
            > PAIR_CACHE_SIZE
        ):
            self._steps.clear()
            self._edges.clear()
        # Per prefix of the current word: the best path's score, last piece and tokens, and the partially matched suffix.
        forward = [(0.0, "", (), "")]
        steps = self._steps
        prev_word = ""
        for word in words:
            prefix_length = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_length += 1
            del forward[prefix_length + 1 :]
            best, prev_word = forward[-1], word
            for character in word[prefix_length:]:
                (suffix, edges), best_score = steps[best[3] + character], -inf
                for piece, back_offset, score, tokens, can_follow in edges:
                    path_score, prev_piece, path, _ = forward[back_offset]
                    if can_follow[prev_piece] and path_score + score > best_score:
                        best_score = path_score + score
                        best = (best_score, piece, path + tokens, suffix)
                forward.append(best)
            yield best[2]

    def _step(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix of ``text`` that is a prefix of a piece, and the edges of pieces that end ``text``."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        edges = [
            self._edges[suffix]
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return next(suffix for suffix in suffixes if suffix in self._beginnings), edges

    def _edge(self, piece: str) -> tuple:
        can_follow = _Memo(
            lambda prev_piece: not self._merges or self._stay_apart(prev_piece, piece)
        )
        return (
            piece,
            -len(piece),
            self._scores.get(piece, self._unknown),
            self._spell(piece),
            can_follow,
        )

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        symbols = list(prev_piece + piece)
        while merges := [
            (-self._scores[left + right], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if left + right in self._scores
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])


class CachedWordEncoder:
    """Encodes words, keeping their ids in an LRU cache of up to ``capacity`` bytes of words."""

    def __init__(self, model: PieceModel, capacity: int = WORD_CACHE_BYTES):
        self._segmenter = Segmenter(model.scores, model.has_merges, model.ids_of)
        self._capacity = capacity
        self.words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, distinct_words: pa.LargeStringArray) -> pa.ListArray:
        """Return the ids of each word in ``distinct_words``. The cache affects only performance, never the result."""
        positions = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), positions[positions >= 0])
        misses = misses[pc.sort_indices(distinct_words.take(misses)).to_numpy()]
        new_words = distinct_words.take(misses)
        new_ids = pa.array(
            self._segmenter.segment(new_words.to_pylist()),
            self._ids.type,
            size=len(new_words),
        )
        words = pa.concat_arrays([self.words, new_words])
        ids = pa.concat_arrays([self._ids, new_ids])
        positions = np.concatenate([positions, misses])
        requested = np.flatnonzero(positions >= 0)
        by_recency = np.concatenate([requested, np.flatnonzero(positions < 0)])
        retained = by_recency[
            pc.binary_length(words).to_numpy()[by_recency].cumsum() <= self._capacity
        ]
        self.words, self._ids = words.take(retained), ids.take(retained)
        return ids.take(requested[np.argsort(positions[requested])])


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Tokenise each row's ``text`` without a shuffle, adding the ``ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if the ids decode to exactly the original text. It is false when the model's normaliser
    changes the text; for example, the space marker U+2581 decodes to a space. Null text is encoded as an empty string,
    with no ids. Duplicate rows are each encoded. ``model`` is a model file path, by default the one in ``TOKENIZER_DIR``.
    """
    return_type = "struct<ids: array<int>, n_tokens: bigint, round_trip: boolean>"
    return with_struct_fields(
        docs, _make_model_udf(docs, model, _encode, return_type)("text")
    )


def decode_pieces(df: DataFrame, model: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, which is null if ``ids`` is null.

    Control ids decode to an empty string, null and out-of-range ids to the model's unknown piece, and invalid UTF-8
    bytes to U+FFFD.
    """
    return df.withColumn("text", _make_model_udf(df, model, _decode, "string")("ids"))


def _make_model_udf(
    df: DataFrame, path: str | None, function: Callable, return_type: str
) -> Callable:
    model = PieceModel.from_file(path or default_model_path())
    if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in model.scores):
        raise ValueError("the model has pieces that span several words")
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return make_arrow_udf(
        df.sparkSession,
        lambda values: function(values, broadcast_model.value),
        return_type,
        2 * MEGABYTE,
    )


@lru_cache(maxsize=1)
def _get_word_encoder(model: PieceModel) -> CachedWordEncoder:
    return CachedWordEncoder(model)


def _split_marked_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split normalised texts before each run of space markers, and return the words and each text's word offset."""
    content = b"".join(texts)
    text_starts = offsets_from_sizes(list(map(len, texts)))
    marker = SPACE_MARKER.encode()
    data = np.frombuffer(content + bytes(len(marker)), np.uint8)
    is_boundary = (
        (data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2])
    )
    is_boundary[len(marker) :] &= ~is_boundary[: -len(marker)]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return words.dictionary_encode(), np.searchsorted(boundaries, text_starts)


def _piece_ids(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    words, word_offsets = _split_marked_words(
        [model.normalise(text.as_py()).encode() for text in texts]
    )
    ids_per_word = _get_word_encoder(model).encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(word_offsets), ids_per_word.values
    )


def _encode(texts: pa.Array, model: PieceModel) -> pa.Array:
    texts = texts.fill_null("")
    ids = _piece_ids(texts, model)
    round_trip = pa.concat_arrays(
        [pc.equal(_decode(ids[chunk], model), texts[chunk]) for chunk in slices(texts)]
    )
    return struct_array(
        ids=ids, n_tokens=pc.list_value_length(ids), round_trip=round_trip
    )


def _decode(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    offsets = offsets_from_sizes(pc.list_value_length(ids).fill_null(0).to_numpy())
    surfaces = pa.LargeListArray.from_arrays(
        offsets, pa.array(model.surfaces).take(flat_ids), mask=ids.is_null()
    )
    dummy_prefix = " " if model.marks_first_word else ""
    joined = pc.binary_join(surfaces, b"").to_pylist()
    return pa.array(
        [
            text and text.decode(errors="replace").removeprefix(dummy_prefix)
            for text in joined
        ],
        pa.string(),
    )
