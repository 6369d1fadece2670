"""The word n-grams of some texts as NumPy arrays, for the code that runs inside tasks."""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymap.llm.arrays import offsets, pack, slice_by_weight

_SPACE, _BREAK = b" \n"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokenizer:
    """Lower-cases A-Z, and parts words at spaces and tabs. No n-gram crosses a line feed or one of the ``breaks``."""

    breaks: str
    max_words: int
    window_bytes: int

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator["Words"]:
        """The words of each batch's binary ``text``, in windows of bounded size however long a text is."""
        table = bytes.maketrans(
            f"{string.ascii_uppercase}\t{self.breaks}".encode(),
            f"{string.ascii_lowercase} ".encode() + b"\n" * len(self.breaks),
        )
        rest_of_word = re.compile(rb"[^ \n]*")
        next_words = re.compile(rb"(?: +[^ \n]+){0,%d}" % (self.max_words - 1))
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + 1
            for rows in slice_by_weight(sizes, self.window_bytes):
                text = b"\n".join(batch["text"][rows].to_pylist()).translate(table)
                text_ends, start = np.cumsum(sizes[rows]), 0
                while start < len(text):
                    end = rest_of_word.match(
                        text, start + self.window_bytes * 3 // 2
                    ).end()
                    window = text[start : next_words.match(text, end).end()]
                    yield Words(
                        window,
                        end - start,
                        batch["group"][rows],
                        text_ends - start,
                        self.max_words,
                    )
                    start = end


class Words:
    """A window's n-grams are those that start in its ``own_bytes``. The words after these only complete them."""

    def __init__(
        self,
        window: bytes,
        own_bytes: int,
        groups: pa.Array,
        text_ends: np.ndarray,
        max_words: int,
    ):
        codes = np.frombuffer(window, np.uint8)
        in_word = (codes != _SPACE) & (codes != _BREAK)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        words = pack(codes[in_word], offsets(ends - starts)).dictionary_encode()
        groups = groups.dictionary_encode()
        self._vocabulary = words.dictionary
        self._groups = groups.dictionary
        self._max_words = max_words
        self._word = words.indices.to_numpy()
        self._group = np.repeat(
            groups.indices.to_numpy(),
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )
        self._own = np.arange(np.searchsorted(starts, own_bytes))
        # Whether each word, and the end, follows a word with no break between them.
        self._joins = np.ones(len(starts) + 1, bool)
        self._joins[np.searchsorted(starts, np.flatnonzero(codes == _BREAK))] = (
            self._joins[-1]
        ) = False

    def hashes(self) -> np.ndarray:
        """One for each occurrence of an n-gram, from its group and its words."""
        return np.concatenate(
            [hashes for _, _, hashes in self._levels(lambda hashes: slice(None))]
        )

    def count(
        self, is_wanted: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """The exact ``count`` of each ``phrase`` whose hash is wanted, as are those of its beginnings.

        The empty phrase counts all words of its group. Phrases are told apart by their words, not by their hashes.
        """
        totals = np.bincount(self._group[self._own], minlength=len(self._groups))
        yield pa.record_batch(
            {"group": self._groups, "phrase": [b""] * len(totals), "count": totals}
        )
        # The phrase that starts at each word so far, as a number.
        phrase = self._group.astype(np.int64)
        for length, starts, _ in self._levels(is_wanted):
            pairs = pa.array(
                phrase[starts] << 32 | self._word[starts + length - 1]
            ).dictionary_encode()
            phrase[starts] = numbers = pairs.indices.to_numpy()
            examples = np.empty(len(pairs.dictionary), np.int64)
            examples[numbers] = starts
            words = (
                self._vocabulary.take(self._word[examples + step])
                for step in range(length)
            )
            yield pa.record_batch(
                {
                    "group": self._groups.take(self._group[examples]),
                    "phrase": pc.binary_join_element_wise(*words, b" "),
                    "count": np.bincount(numbers),
                }
            )

    def _levels(self, select: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the starts and the hashes of the selected n-grams. Only those are extended."""
        word_hashes = _hash_texts(self._vocabulary)[self._word]
        starts = self._own
        hashes = _hash_texts(self._groups)[self._group[self._own]]
        for length in range(1, self._max_words + 1):
            hashes = _mix_hashes(hashes) + word_hashes[starts + length - 1]
            selected = select(hashes)
            starts = starts[selected]
            hashes = hashes[selected]
            yield length, starts, hashes
            goes_on = self._joins[starts + length]
            starts, hashes = starts[goes_on], hashes[goes_on]


def _hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(texts),
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER
