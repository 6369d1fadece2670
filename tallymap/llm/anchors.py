"""Content-defined anchors, used to partition a text's sliding windows for sorting.

Each fixed-length window has an anchor: a substring selected using only the window's bytes. Identical
windows therefore have the same anchor at any position, and adjacent windows usually share one. Anchors are
selected with the mod-minimizer of Groot Koerkamp and Pibiri (2024): for 50-byte windows, one 29-byte anchor
per 15 bytes.
"""

from typing import NamedTuple

import numpy as np

from tallymap.llm.arrays import concat_ranges, run_starts

_SCAN_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of consecutive windows, each with a start offset, a window count and a partitioning hash."""

    start: np.ndarray
    windows: np.ndarray
    route: np.ndarray

    def take(self, selection: np.ndarray) -> "Runs":
        return Runs(*(column[selection] for column in self))


def build_anchored_runs(words: np.ndarray, bounds: np.ndarray, length: int) -> Runs:
    """Group windows into runs keyed by anchor hash, excluding windows that cross a text boundary in ``bounds``."""
    n_candidates = (length - 6) // 2
    anchor_bytes = length - n_candidates + 1
    seed_bytes = length - 2 * n_candidates + 1
    total_bytes = int(bounds[-1])
    is_text_start = np.zeros(total_bytes + 1, bool)
    is_text_start[bounds] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for offset in range(0, total_bytes - length + 1, _SCAN_BYTES):
        count = min(_SCAN_BYTES, total_bytes - length + 1 - offset)
        seeds = (
            words[offset : offset + count + 2 * n_candidates - 1]
            << np.uint64(64 - 8 * seed_bytes)
        ) * _HASH_MULTIPLIER
        window_pos = np.arange(count, dtype=np.uint32)
        minimizer_pos = _leftmost_minima(seeds, 2 * n_candidates)
        anchor = minimizer_pos - (
            minimizer_pos - window_pos >= n_candidates
        ) * np.uint32(n_candidates)
        run_pos = np.flatnonzero(
            run_starts(anchor) | is_text_start[offset : offset + count]
        )
        starts.append(offset + run_pos)
        anchors.append(offset + anchor[run_pos].astype(np.int64))
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    text_end = np.repeat(bounds[1:], np.diff(np.searchsorted(start, bounds)))
    n_windows = np.minimum(
        np.diff(start, append=total_bytes), text_end - length + 1 - start
    )
    in_bounds = n_windows > 0
    return Runs(
        start[in_bounds],
        n_windows[in_bounds],
        hash_spans(words, anchor[in_bounds], anchor_bytes),
    )


def split_runs_into_windows(words: np.ndarray, runs: Runs, length: int) -> Runs:
    """Split ``runs`` into single windows, each keyed by a hash of its full contents."""
    start = concat_ranges(runs.start, runs.windows)
    return Runs(start, np.ones_like(start), hash_spans(words, start, length))


def hash_spans(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash of each span. Spans must be at least eight bytes long."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, np.max(lengths, initial=0), 8):
        hashes = (
            hashes ^ words[starts + np.minimum(offset, lengths - 8)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def find_first_equal_spans(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the index of each span's first identical occurrence, or its own index on a hash collision."""
    hashes = hash_spans(words, starts, lengths) + lengths.astype(np.uint64)
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(run_starts(hashes[order]))
    first = np.empty_like(order)
    first[order] = np.repeat(
        np.minimum.reduceat(order, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    dups = np.flatnonzero(first != np.arange(len(first)))
    dup_starts = starts[dups]
    first_starts = starts[first[dups]]
    sizes = np.minimum(lengths[dups], lengths[first[dups]])
    is_collision = lengths[dups] != lengths[first[dups]]
    for offset in range(0, sizes.max(initial=0), 8):
        word_offset = np.minimum(offset, sizes - 8)
        is_collision |= (
            words[dup_starts + word_offset] != words[first_starts + word_offset]
        )
    first[dups[is_collision]] = dups[is_collision]
    return first


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper 32 bits."""
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return keys.astype(np.uint32)
