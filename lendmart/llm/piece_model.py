"""Read the pieces, scores and text normalization rules from a SentencePiece model file."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2
_NORMALIZER_SPEC, _ADDS_PREFIX, _SQUEEZES_SPACES = 3, 3, 4
# A normalizer spec with no character map that neither adds nor removes spaces. Appending it overrides the model's spec.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]


class PieceModel:
    """A BPE or unigram model. The keys of ``pieces`` use a plain space instead of the space marker."""

    def __init__(self, content: bytes):
        self.content = content
        self.library = SentencePieceProcessor(model_proto=content)
        specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        for field_number, value in _iter_protobuf_fields(content):
            if field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        model_type = specs[_TRAINER_SPEC].get(_MODEL_TYPE, _UNIGRAM)
        self.is_bpe = model_type == _BPE
        self.drops_first_space = any(
            specs[_NORMALIZER_SPEC].get(flag, 1)
            for flag in (_ADDS_PREFIX, _SQUEEZES_SPACES)
        )

        processor = self.library
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        self.pieces = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only BPE and unigram models are supported")
        self.has_byte_pieces = processor.is_byte(processor.piece_to_id("<0x00>"))

    def possible_cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that no token can span, where text can be split safely."""
        can_split = np.zeros((256, 256), dtype=bool)
        if self.has_byte_pieces:
            can_split[:, :0x80] = can_split[:, 0xC0:] = True
        else:
            # Consecutive unknown characters form one token, so only split before a known character.
            can_split[:, [byte for byte in range(0x80) if chr(byte) in self.pieces]] = (
                True
            )
        for first, second in {
            pair
            for data in map(str.encode, self.pieces)
            for pair in zip(data, data[1:])
        }:
            can_split[first, second] = False
        return can_split

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, replacing space markers with plain spaces. Nulls become empty strings."""
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        return pc.replace_substring(
            pa.array(self.library.normalize(strings), pa.string()), SPACE_MARK, " "
        )

    def library_for_normalized_text(self) -> SentencePieceProcessor:
        """Return a processor with normalization disabled, for encoding substrings of ``normalize`` output."""
        return SentencePieceProcessor(model_proto=self.content + _NO_NORMALISATION)
