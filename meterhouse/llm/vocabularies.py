"""Load SentencePiece model files."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


def default_model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class PieceModel:
    """A model's vocabulary and normaliser. The SentencePiece library is only used for parsing and normalisation.

    ``ids`` and ``scores`` cover the regular pieces, ``byte_ids`` maps the 256 byte values to token ids if the model
    uses byte fallback, and ``surfaces`` holds the decoded bytes for each token id.
    """

    def __init__(self, content: bytes):
        self._file = processor = SentencePieceProcessor(model_proto=content)
        self.unknown_id = processor.unk_id()
        self.ids = {}
        self.byte_ids = {}
        self.surfaces = []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                self.byte_ids[int(piece[1:-1], 16)] = token_id
                self.surfaces.append(bytes.fromhex(piece[3:-1]))
            elif (
                processor.is_control(token_id)
                or processor.is_unknown(token_id)
                or processor.is_unused(token_id)
            ):
                self.surfaces.append(processor.decode([token_id]).encode())
            else:
                self.ids[piece] = token_id
                self.surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
        self.scores = {
            piece: processor.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self.marks_first_word = self.normalise("a").startswith(SPACE_MARKER)
        # BPE scores are negated merge ranks, whereas unigram scores are log probabilities.
        self.has_merges = all(score.is_integer() for score in self.scores.values())

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation rules, replacing spaces with the space marker."""
        return self._file.normalize(text)

    def ids_of(self, piece: str) -> tuple[int, ...]:
        """Return a piece's token ids. An out-of-vocabulary character falls back to byte ids, or else the unknown id."""
        if piece in self.ids:
            return (self.ids[piece],)
        return (
            tuple(map(self.byte_ids.get, piece.encode()))
            if self.byte_ids
            else (self.unknown_id,)
        )
