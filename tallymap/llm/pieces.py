"""SentencePiece encoding and decoding. Encoding uses an Aho-Corasick automaton and a single Viterbi pass.

At each position the automaton's output links list every piece that ends there, and each match
relaxes the best path to that position.

- For a unigram model, a path's score is the sum of its pieces' log probabilities.
- For a BPE model, scores are merge priorities, so summing them would not reproduce the ids that merging
  produces. However, a sequence is the BPE encoding of its text if and only if each adjacent pair is the
  encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A transition
  therefore scores 0 for a valid pair and negative infinity otherwise, which leaves exactly one path.

Both operators are projections and require no shuffle.
"""

import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallymap.llm.arrays import offsets, pack, unpack, slice_by_weight
from tallymap.llm.frames import with_struct_fields
from tallymap.llm.piece_model import BPE, SPACE_MARKER, PieceModel
from tallymap.llm.text import text_or_empty

_MAX_CACHE_ENTRIES = 800_000
_MAX_CACHE_KEY_LENGTH = 64
_ENCODE_BATCH_BYTES = 1 << 19
_DECODE_BATCH_IDS = 1 << 19
# Subtracted from the lowest piece score to score an unknown character in a unigram model.
_UNKNOWN_PENALTY = 10.0


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text`` and add the ``ids``, ``n_tokens`` and ``round_trips`` columns.

    No BOS or EOS token is added, and null or empty text produces no ids. ``round_trips`` is true if decoding
    reproduces the text. It is false when the model's normalization or vocabulary is lossy; for example,
    a literal U+2581 decodes to a space.

    Unigram ties go to the path with the longer last piece, and BPE ties to the leftmost merge. Encoding is
    deterministic and never truncates. Empty input returns no rows, and other columns pass through.
    """

    @F.arrow_udf("ids array<int>, n_tokens bigint, round_trips boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for batch in batches:
            for chunk in slice_by_weight(
                pc.binary_length(batch).to_numpy(), _ENCODE_BATCH_BYTES
            ):
                ids = encoder.encode(batch[chunk].to_pylist())
                columns = [
                    ids,
                    ids.value_lengths().cast(pa.int64()),
                    pc.equal(decoder.decode(ids), batch[chunk]),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["ids", "n_tokens", "round_trips"]
                )

    return with_struct_fields(docs, encode_udf(text_or_empty()))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Null arrays, null ids and control tokens produce no text. Out-of-vocabulary ids decode as the
    unknown token, and each invalid UTF-8 byte as U+FFFD. Other columns pass through.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            for chunk in slice_by_weight(
                batch.value_lengths().to_numpy(), _DECODE_BATCH_IDS
            ):
                yield decoder.decode(batch[chunk])

    return df.withColumn(
        "text", decode_udf(F.coalesce(F.col("ids").cast("array<bigint>"), F.array()))
    )


class _MemoCache(dict):
    """Memoizes a function, caching results only for short keys."""

    __slots__ = ("function",)

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class _Encoder:
    """Batch encoder that splits texts into segments at boundaries no piece can span.

    Every path passes through these boundaries, so each distinct segment only needs to be encoded once.
    """

    def __init__(self, model: PieceModel):
        self.processor = model.processor()
        viterbi = _ViterbiEncoder(self.processor, model.kind)
        self.segment_ids = _MemoCache(viterbi.packed_ids)
        self.memos = [self.segment_ids, *viterbi.memos]

        # A byte pair can be split unless the second is a UTF-8 continuation byte or a piece contains the pair.
        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in viterbi.scores for pair in pairwise(piece.encode())
        }:
            self.separable[pair] = False

    def encode(self, texts: list[str]) -> pa.ListArray:
        if sum(map(len, self.memos)) > _MAX_CACHE_ENTRIES:
            for cache in self.memos:
                cache.clear()
        data, text_bounds = unpack(
            pa.array(map(self.processor.normalize, texts), pa.large_string()), np.uint8
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)

        segments = pack(data, segment_bounds).view(pa.string()).dictionary_encode()
        packed = pa.array(
            [self.segment_ids[segment] for segment in np.asarray(segments.dictionary)],
            pa.large_binary(),
        )
        ids, bounds = unpack(packed.take(segments.indices), np.int32)
        bounds = bounds[np.searchsorted(segment_bounds, text_bounds)]
        if not _has_byte_fallback(self.processor):
            ids, bounds = _merge_unknown_runs(ids, bounds, self.processor.unk_id())
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)


class _ViterbiEncoder:
    """Encodes a single segment.

    Values stored in the automaton must not reference this encoder, as Python cannot garbage-collect that cycle.
    """

    def __init__(self, library: SentencePieceProcessor, kind: int):
        special_checks = (library.is_control, library.is_unknown, library.is_byte)
        regular_ids = [
            i
            for i in range(library.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        self.kind = kind
        self.scores = {
            library.id_to_piece(i): library.get_score(i) for i in regular_ids
        }
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.piece_ids = _MemoCache(partial(_encode_piece, library))
        self.memos = [self.piece_ids]

        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            self.memos.append(
                can_follow := _MemoCache(
                    partial(_is_valid_bpe_pair, self.scores, piece)
                )
            )
            self.automaton.add_word(piece, (piece, len(piece), can_follow))
        self.automaton.make_automaton()

    def packed_ids(self, segment: str) -> bytes:
        last_pieces = (
            self._merge_consistent_path(segment)
            if self.kind == BPE
            else self._likeliest_path(segment)
        )
        path = []
        end = len(segment) - 1
        piece_ids = self.piece_ids
        while end >= 0:
            piece = last_pieces[end] or segment[end]
            path.append(piece_ids[piece])
            end -= len(piece)
        return b"".join(path[::-1])

    def _likeliest_path(self, segment: str) -> list[str]:
        """Return the last piece of the best unigram path ending at each character (empty for unknown characters)."""
        best_scores = [0.0]
        last_pieces = [""] * len(segment)
        for end, (piece, length, _) in self.automaton.iter(segment):
            while len(best_scores) <= end + 1:
                is_known = segment[len(best_scores) - 1] in self.scores
                best_scores.append(
                    -math.inf if is_known else best_scores[-1] + self.unknown_score
                )
            score = best_scores[end + 1 - length] + self.scores[piece]
            if score > best_scores[end + 1]:
                best_scores[end + 1], last_pieces[end] = score, piece
        return last_pieces

    def _merge_consistent_path(self, segment: str) -> list[str]:
        """Return the last piece of the BPE path ending at each character, taking the first valid transition."""
        # The extra element is a sentinel, read at index -1 as the predecessor of the first piece.
        last_pieces = [""] * (len(segment) + 1)
        for end, (piece, length, can_follow) in self.automaton.iter(segment):
            if not last_pieces[end] and can_follow[last_pieces[end - length]]:
                last_pieces[end] = piece
        return last_pieces


def _is_valid_bpe_pair(scores: dict[str, float], right: str, left: str) -> bool:
    """Check whether applying BPE merges to ``left + right`` in priority order yields exactly those two pieces."""
    symbols = list(left + right)
    boundary = len(left)
    get_score = scores.get
    merge_scores = [
        get_score(first + second, -math.inf)
        for first, second in zip(symbols, symbols[1:])
    ]
    while merge_scores and (best_score := max(merge_scores)) > -math.inf:
        index = merge_scores.index(best_score)
        if index + 1 == boundary:
            return False
        boundary -= index < boundary
        symbols[index] += symbols.pop(index + 1)
        del merge_scores[index]
        if index > 0:
            merge_scores[index - 1] = get_score(
                symbols[index - 1] + symbols[index], -math.inf
            )
        if index < len(merge_scores):
            merge_scores[index] = get_score(
                symbols[index] + symbols[index + 1], -math.inf
            )
    return symbols[-1] == right


def _encode_piece(library: SentencePieceProcessor, piece: str) -> bytes:
    """Return the packed ids for a piece. Unknown characters use byte fallback if the model supports it."""
    use_byte_fallback = (
        _has_byte_fallback(library) and library.piece_to_id(piece) == library.unk_id()
    )
    pieces = (
        [f"<0x{byte:02X}>" for byte in piece.encode()] if use_byte_fallback else [piece]
    )
    return array("i", map(library.piece_to_id, pieces)).tobytes()


def _has_byte_fallback(library: SentencePieceProcessor) -> bool:
    return library.is_byte(library.piece_to_id("<0x00>"))


class _Decoder:
    def __init__(self, model: PieceModel):
        processor = model.processor()

        def get_surface_form(index: int) -> bytes:
            piece = processor.id_to_piece(index)
            if processor.is_byte(index):
                return bytes([int(piece[1:-1], 16)])
            is_special = processor.is_control(index) or processor.is_unknown(index)
            return (
                processor.decode([index])
                if is_special
                else piece.replace(SPACE_MARKER, " ")
            ).encode()

        self.size = processor.vocab_size()
        self.unknown = processor.unk_id()
        surfaces = [get_surface_form(i) for i in range(self.size)]
        has_prefix = [
            model.adds_space and processor.id_to_piece(i).startswith(SPACE_MARKER)
            for i in range(self.size)
        ]
        # The second half holds each piece's start-of-text form, with the dummy prefix space removed.
        self.surfaces = pa.array(
            [*surfaces, *(data[skip:] for data, skip in zip(surfaces, has_prefix))],
            pa.binary(),
        )
        self.is_visible = np.array([bool(data) for data in surfaces])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        bounds = offsets(id_lists.value_lengths().to_numpy())
        ids = flat_ids.fill_null(0).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        visible_mask = self.is_visible[ids] & np.asarray(flat_ids.is_valid())
        ids = ids[visible_mask]
        bounds = offsets(visible_mask)[bounds]
        ids[bounds[:-1][np.diff(bounds) > 0]] += self.size
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds.astype(np.int32), self.surfaces.take(ids)),
            b"",
        )
        return pa.array(map(_decode_utf8, joined.to_pylist()), pa.string())


def _merge_unknown_runs(
    ids: np.ndarray, bounds: np.ndarray, unk_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown tokens within each text into one, for models without byte fallback."""
    keep_mask = np.append((ids != unk_id) | (np.roll(ids, 1) != unk_id), True)
    keep_mask[bounds] = True
    return ids[keep_mask[:-1]], offsets(keep_mask)[bounds]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
