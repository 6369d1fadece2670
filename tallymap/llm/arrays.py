"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs that weigh about ``limit``, or more by at most their last item."""
    before = np.cumsum(weights, dtype=np.int64) - weights
    cuts = [*np.flatnonzero(run_starts(before // limit)).tolist(), len(weights)]
    return map(slice, cuts, cuts[1:])


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole, non-null texts that are small enough to be expanded to a row per word."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and where any column differs from the row before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` between neighbouring ``bounds``.

    Shuffling numbers this way costs their bytes and nothing per number.
    """
    ends = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ``values`` and ``bounds`` that ``pack`` made ``column`` from. Strings unpack to their bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]].view(dtype)
    return values, (ends - ends[0]) // values.itemsize


def label_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of ``count`` nodes, the lowest node that the given edges connect it with."""
    root = np.arange(count)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def byte_words(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """For each position and ``padding`` more, the eight bytes from there as a little-endian number."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def gather_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Short spans of ``data``, end to end."""
    width = lengths.max(initial=1)
    rows = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([data, np.zeros(width, data.dtype)]), width
    )
    return rows[starts][(np.arange(width) < np.arange(width + 1)[:, None])[lengths]]


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Finite, non-zero vectors of one length as the rows of a matrix, scaled to length 1 in double precision."""
    matrix = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
