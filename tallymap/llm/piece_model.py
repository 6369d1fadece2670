"""Load SentencePiece model files and parse the few settings that the library does not expose."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"
UNIGRAM, BPE = 1, 2

# Field numbers and piece types from the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_USER_DEFINED, _UNUSED = 4, 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model whose bytes are serialized with each task, so executors do not need the model file."""

    data: bytes
    kind: int
    adds_space: bool

    @classmethod
    def read(cls, filename: str, model_dir: str | None = None) -> "PieceModel":
        """Load ``filename`` from ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls.parse(
            Path(model_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()
        )

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(data):
            if field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
            elif field_number == _PIECES and dict(_iter_protobuf_fields(value)).get(
                _PIECE_TYPE
            ) in (_USER_DEFINED, _UNUSED):
                raise ValueError(
                    "models with user-defined or unused pieces are not supported"
                )
        model_type = specs[_TRAINER].get(_MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE) or specs[_TRAINER].get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that put spaces before words are supported"
            )
        return cls(data, model_type, bool(specs[_NORMALIZER].get(_DUMMY_PREFIX, 1)))

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.data)

    def counter(self) -> Callable[[str], int]:
        processor = self.processor()
        return lambda text: len(processor.encode(text))

    def normalizer(self) -> Callable[[str], str]:
        return self.processor().normalize

    def splice_points(self) -> Callable[[str], list[tuple[int, int]]]:
        """Return a function that maps normalized text to token spans.

        Every token has its own span, except that only the last of a character's byte tokens gets one.
        A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
        of its own text. Splicing at a shared token is safe because every pair comes from one chunk's encoding.
        """
        if self.kind != BPE:
            raise ValueError("splicing is only proven for BPE models")
        processor = self._verbatim_processor()
        return lambda text: processor.encode_as_offset_mapping(text)["offsets"]

    def _verbatim_processor(self) -> SentencePieceProcessor:
        """Return a processor for chunks of already normalized text. Appended protobuf fields override earlier ones."""
        disabled_fields = [
            _CHARACTER_MAP << 3 | 2,
            0,
            _DUMMY_PREFIX << 3,
            0,
            _SQUEEZE_SPACES << 3,
            0,
        ]
        override = bytes([_NORMALIZER << 3 | 2, len(disabled_fields), *disabled_fields])
        return SentencePieceProcessor(model_proto=self.data + override)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
