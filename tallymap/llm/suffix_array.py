"""Blockwise suffix sorting with a difference-cover sample, for the text within a single task.

Based on Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Only suffixes whose
position modulo ``PERIOD`` is in ``COVER`` are ranked globally. For any two suffixes, a common shift of
less than one period moves both to sampled positions. The remaining suffixes can therefore be sorted one
bucket at a time by a short prefix, with ties of any length broken by comparing two ranks.
"""

from collections.abc import Iterator

import numpy as np

from tallymap.llm.arrays import byte_words, run_starts

# A perfect difference cover: every residue is the difference of two members.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
_PREFIX_BYTES = 32
_SPLITTER_SAMPLE = 64


class SuffixSorter:
    """Sorts the suffixes of the byte array ``text``."""

    def __init__(self, text: np.ndarray):
        self.length = len(text)
        self.words = byte_words(text, padding=_PREFIX_BYTES)
        in_cover = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
        cover_windows = np.lib.stride_tricks.sliding_window_view(in_cover, PERIOD)[
            :PERIOD
        ]
        self.shifts = (cover_windows[:, None] & cover_windows[None]).argmax(axis=2)
        self.slots = np.cumsum(in_cover[:PERIOD]) - 1
        self._rank_sample()

    def buckets(self, starts: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffixes at ``starts`` in lexicographic order, in buckets of roughly ``bucket_size``.

        Suffixes with the same first eight bytes share a bucket.
        """
        prefix_keys = self._keys(starts)
        sample = np.sort(prefix_keys[:: max(bucket_size // _SPLITTER_SAMPLE, 1)])
        splitters = np.unique(sample[_SPLITTER_SAMPLE::_SPLITTER_SAMPLE])
        bucket_ids = np.searchsorted(splitters, prefix_keys).astype(
            np.min_scalar_type(len(splitters))
        )
        del prefix_keys
        for bucket_id in range(len(splitters) + 1):
            yield self._break_ties(
                *self._sort_by_prefix(starts[bucket_ids == bucket_id])
            )

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each pair of suffixes shares a prefix of ``length`` bytes.

        The prefix must be at least eight bytes long and lie within the text.
        """
        match_idx = np.arange(len(left))
        for offset in (length - 8, *range(0, length - 8, 8)):
            match_idx = match_idx[
                self.words[left[match_idx] + offset]
                == self.words[right[match_idx] + offset]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[match_idx] = True
        return is_match

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions].byteswap()

    def _sort_by_prefix(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first ``_PREFIX_BYTES`` bytes, eight at a time, and mark the start of each tied group."""
        keys = self._keys(positions)
        order = np.argsort(keys)
        positions = positions[order].astype(np.int64)
        is_group_start = run_starts(keys[order])
        for offset in range(8, _PREFIX_BYTES, 8):
            tied_idx = _find_tied_indices(is_group_start)
            _refine_tied_groups(
                positions,
                is_group_start,
                tied_idx,
                self._keys(positions[tied_idx] + offset),
            )
        return positions, is_group_start

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position plus any multiple of ``PERIOD`` is also sampled.
        """
        sample = (np.arange(0, self.length, PERIOD)[:, None] + COVER).ravel()
        positions, is_group_start = self._sort_by_prefix(sample[sample < self.length])
        self.ranks = np.zeros(len(sample), np.int32)
        active_idx = np.arange(len(positions))
        step = PERIOD
        while len(active_idx):
            self.ranks[self._slot(positions[active_idx])] = np.maximum.accumulate(
                active_idx * is_group_start[active_idx]
            )
            active_idx = active_idx[_find_tied_indices(is_group_start[active_idx])]
            _refine_tied_groups(
                positions,
                is_group_start,
                active_idx,
                self._rank(positions[active_idx] + step),
            )
            step *= 2

    def _slot(self, positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return periods * len(COVER) + self.slots[positions - periods * PERIOD]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of the sampled suffixes at ``positions``.

        Ranks past the end of the text are negative and decreasing, so a suffix sorts before any longer
        suffix that starts with it.
        """
        ranks = self.ranks.take(self._slot(positions), mode="clip")
        return np.where(positions < self.length, ranks, self.length - 1 - positions)

    def _break_ties(
        self, positions: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized quicksort over all tied groups, comparing each suffix to its pivot by sample rank."""
        tied_idx = _find_tied_indices(is_group_start)
        while len(tied_idx):
            group_starts = np.flatnonzero(is_group_start[tied_idx])
            group_sizes = np.diff(group_starts, append=len(tied_idx))
            suffix = positions[tied_idx]
            pivot = np.repeat(suffix[group_starts + group_sizes // 2], group_sizes)
            shift = self.shifts[suffix % PERIOD, pivot % PERIOD]
            comparison = np.sign(self._rank(suffix + shift) - self._rank(pivot + shift))
            sort_keys = np.repeat(3 * group_starts, group_sizes) + comparison
            order = np.argsort(sort_keys, kind="stable")
            positions[tied_idx], is_group_start[tied_idx] = suffix[order], run_starts(
                sort_keys[order]
            )
            tied_idx = tied_idx[_find_tied_indices(is_group_start[tied_idx])]
        return positions


def _find_tied_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices of elements in groups of two or more."""
    return np.flatnonzero(
        ~(is_group_start & np.append(is_group_start[1:], True)[: len(is_group_start)])
    )


def _refine_tied_groups(
    positions: np.ndarray,
    is_group_start: np.ndarray,
    tied_idx: np.ndarray,
    keys: np.ndarray,
) -> None:
    """Sort each tied group by ``keys`` in place, and split it where the keys differ."""
    key_order = np.argsort(keys)
    packed = np.cumsum(is_group_start[tied_idx], dtype=np.int64)[
        key_order
    ] << 32 | np.arange(len(tied_idx))
    order = key_order[np.sort(packed) & 0xFFFFFFFF]
    positions[tied_idx] = positions[tied_idx[order]]
    is_group_start[tied_idx] |= run_starts(keys[order])
