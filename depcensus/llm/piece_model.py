"""Load a SentencePiece model and build the lookup tables for encoding and decoding."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from depcensus.llm.blocks import split_bytes, flatten_bytes, prefix_sums

# Maximum word length in characters for lattice encoding, since paths grow with word length.
MAX_WORD_LENGTH = 256
# A merge step encodes the merge's rank, its position, and a tie-breaker within that position.
MERGE_STEPS_PER_POSITION = 256

SPACE_MARK = "▁"

_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model with byte fallback. `SPACE_MARK` is represented as a plain space."""

    definition: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load and validate a model file. The file is only required on the driver."""
        model = cls(Path(path).read_bytes())
        trainer = model._proto.trainer_spec
        piece_types = {piece.type for piece in model._proto.pieces}
        if not trainer.byte_fallback or piece_types & {
            _PieceType.USER_DEFINED,
            _PieceType.UNUSED,
        }:
            raise ValueError(
                "expected byte fallback, and no user-defined or unused pieces"
            )
        if trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError("expected a BPE or unigram model")
        return model

    def __reduce__(self) -> tuple:
        return PieceModel, (self.definition,)

    @property
    def is_bpe(self) -> bool:
        """Whether the model selects pieces by BPE merge order rather than unigram probability."""
        return self._proto.trainer_spec.model_type == TrainerSpec.BPE

    @property
    def first_byte_id(self) -> int:
        """The id of the fallback piece for byte 0. The remaining bytes have consecutive ids."""
        return self._processor.piece_to_id("<0x00>")

    def piece_table(self) -> pa.Table:
        """Return the vocabulary as (piece, id, cost).

        `cost` is the negative log probability for unigram models, or a list of merge steps for BPE.
        """
        scores = {
            text: self._proto.pieces[piece_id].score
            for text, piece_id in self._ids.items()
        }
        if self.is_bpe:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(sorted({*scores.values()})[::-1])
            }
            ranks = {text: rank_by_score[score] for text, score in scores.items()}
            costs = [_compute_merge_order(text, ranks) for text in scores]
        else:
            costs = [-score for score in scores.values()]
        ids = pa.array(self._ids.values(), pa.int32())
        return pa.table({"piece": list(scores), "id": ids, "cost": costs}).drop_null()

    def split_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them at boundaries that no piece can span.

        Returns the flattened words and the word count of each text.
        """
        normalised = pa.array(
            map(self._processor.normalize, texts.to_pylist()), pa.string()
        )
        data, offsets = flatten_bytes(pc.replace_substring(normalised, SPACE_MARK, " "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_bytes(data, boundaries).view(pa.string()), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def encode_word(self, word: str) -> list[int]:
        """Encode one normalised word to piece ids using the SentencePiece library."""
        return self._word_processor.encode(word)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, skipping null and out-of-range ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        data, offsets = flatten_bytes(
            self._surfaces.take(np.minimum(flat_ids, len(self._surfaces) - 1))
        )
        texts = split_bytes(
            data, offsets[prefix_sums(ids.value_lengths().fill_null(0).to_numpy())]
        )
        if not self._proto.normalizer_spec.add_dummy_prefix:
            return texts
        has_prefix = pc.starts_with(texts, " ")
        return pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts)

    @cached_property
    def _proto(self) -> ModelProto:
        return ModelProto.FromString(self.definition)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def _word_processor(self) -> SentencePieceProcessor:
        proto = ModelProto.FromString(self.definition)
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        return SentencePieceProcessor(model_proto=proto.SerializeToString())

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            piece.piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(self._proto.pieces)
            if piece.type == _PieceType.NORMAL
        }

    @cached_property
    def _splits(self) -> np.ndarray:
        """A mask of the byte pairs that cross a character boundary and occur in no piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for text in self._ids for pair in pairwise(text.encode())}:
            can_split[pair] = False
        return can_split.ravel()

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [b""] * (len(self._proto.pieces) + 1)
        surfaces[self._processor.unk_id()] = (
            self._proto.trainer_spec.unk_surface.encode()
        )
        surfaces[self.first_byte_id : self.first_byte_id + 256] = [
            bytes([n]) for n in range(256)
        ]
        for text, piece_id in self._ids.items():
            surfaces[piece_id] = text.encode()
        return pa.array(surfaces, pa.binary())


def _compute_merge_order(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the step of each BPE merge within a piece, or None if the piece is unreachable.

    A merge that depends on a lower-priority merge runs immediately after it and shares its step.
    """
    boundaries = list(range(len(piece) + 1))
    merge_steps = []
    current_step = -1
    while len(boundaries) > 2:
        candidates = [
            (ranks[piece[start:end]] * MAX_WORD_LENGTH + start, middle)
            for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        sort_key, middle = min(candidates)
        if sort_key >= current_step // MERGE_STEPS_PER_POSITION:
            current_step = max(sort_key * MERGE_STEPS_PER_POSITION, current_step + 1)
        merge_steps.append(current_step)
        boundaries.remove(middle)
    return merge_steps
