"""Find a superset of the heavy hitters in a large stream of hashes, using one Misra-Gries summary per hash partition.

A summary of k counters over a total count (mass) m undercounts an item by at most m / (k + 1), regardless of merge
order (Agarwal et al., "Mergeable Summaries", 2012). With k > m / threshold, every frequent item is retained.

Tasks emit exact counts for each window of items, packed into one row per destination. When the partition count
exceeds the fan-out limit, intermediate relay stages merge and repartition the rows, so the number of shuffled rows
scales with the input size rather than with tasks times partitions.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import pack, run_starts, unpack, slice_by_weight
from tallymap.storage.scratch import stage_table

# A row with null keys is a header holding the total count (mass) that one task sent to a destination.
_MESSAGE_SCHEMA = "destination bigint, mass bigint, partitions binary, lengths binary, keys binary, counts binary"
_FILTER_BITS_PER_ITEM = 16
_FILTER_PROBES = 3


class FrequencySummary:
    """Misra-Gries summary with sorted ``items``. Each count (zero if absent) is too low by at most ``error``."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.items, self.counts = np.zeros((2, 0), np.int64)

    def merge(self, items: np.ndarray, counts: np.ndarray, error: int = 0) -> None:
        """Add another summary's counters, then decrement all counters until at most ``capacity`` remain."""
        items, counts = _sum_counts_by_item(
            np.append(self.items, items), np.append(self.counts, counts)
        )
        n_excess = len(items) - self.capacity
        decrement = (
            int(np.partition(counts, n_excess - 1)[n_excess - 1]) if n_excess > 0 else 0
        )
        self.items, self.counts = (
            items[counts > decrement],
            counts[counts > decrement] - decrement,
        )
        self.error += error + decrement

    def may_reach(self, threshold: int) -> np.ndarray:
        return self.items[self.counts + self.error >= threshold]


@dataclass(frozen=True)
class HeavyHitterSearch:
    """Distributed search for hashes that occur at least ``threshold`` times.

    An item combines a hash's partition ID with its low 32 bits. Collisions only add false positives.
    ``fan_out`` limits the destinations per task, and ``buffer_items`` limits how many items a task merges at once.
    """

    threshold: int
    n_partitions: int
    fan_out: int = 1024
    buffer_items: int = 1 << 20

    def candidates(
        self, df: DataFrame, hash_windows: Callable[..., Iterable[np.ndarray]]
    ) -> DataFrame:
        """Return candidates in an ``item`` column. ``hash_windows`` maps a task's batches to 64-bit hash arrays."""
        first_span, *relay_spans = self.spans()

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            window_counts = (
                np.unique(self.items(hashes), return_counts=True)
                for hashes in hash_windows(batches)
            )
            return self._send(window_counts, first_span)

        messages_df = df.mapInArrow(count_windows, _MESSAGE_SCHEMA)
        for span in relay_spans:
            messages_df = self._delivered(messages_df.where(F.isnotnull("keys")))
            messages_df = messages_df.mapInArrow(
                partial(self._relay, span=span), _MESSAGE_SCHEMA
            )
        headers_first_df = self._delivered(messages_df).sortWithinPartitions(
            F.isnotnull("keys")
        )
        return headers_first_df.mapInArrow(self._summarize, "item bigint")

    def screen(
        self, candidates_df: DataFrame, max_bytes: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast a Bloom filter of the candidates and return a predicate that tasks can apply to hashes.

        The filter is capped at ``max_bytes``. The cap can add false positives, which cost time, but no false negatives.
        """
        candidates_df = stage_table(candidates_df, "frequent-candidates")
        n_words = (
            min(candidates_df.count() * _FILTER_BITS_PER_ITEM // 64, max_bytes // 8 - 1)
            | 1
        )
        probe_bits = (
            F.expr(f"shiftleft(1L, int(shiftright(item, {6 * probe}) & 63))")
            for probe in range(_FILTER_PROBES)
        )
        nonzero_words = (
            candidates_df.groupBy(F.col("item") % n_words)
            .agg(F.bit_or(reduce(Column.bitwiseOR, probe_bits)))
            .toArrow()
        )
        bloom_filter = np.zeros(n_words, np.int64)
        bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        broadcast_filter = candidates_df.sparkSession.sparkContext.broadcast(
            bloom_filter
        )

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            items = self.items(hashes)
            masks = reduce(
                np.bitwise_or,
                (1 << (items >> 6 * probe & 63) for probe in range(_FILTER_PROBES)),
            )
            return broadcast_filter.value[items % n_words] & masks == masks

        return might_contain

    def items(self, hashes: np.ndarray) -> np.ndarray:
        partition = (hashes >> np.uint64(32)) * np.uint64(
            self.n_partitions
        ) >> np.uint64(32)
        return partition.view(np.int64) << 32 | hashes.astype(np.uint32)

    def spans(self) -> list[int]:
        """Return how many adjacent partitions share destinations in each shuffle stage. The last span is always 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_partitions:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _delivered(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.repartitionById(
            self.n_partitions, F.col("destination").cast("int")
        )

    def _send(
        self, windows: Iterable[tuple[np.ndarray, np.ndarray]], span: int
    ) -> Iterator[pa.RecordBatch]:
        """Group each window's counts by partition span and route each group by content to a task in that span."""
        masses = Counter()
        for items, counts in windows:
            # Cap counts at the threshold: the excess is irrelevant, and hot items would otherwise inflate the mass.
            counts = np.minimum(counts, self.threshold)
            partitions = items >> 32
            run_offsets = np.append(np.flatnonzero(run_starts(partitions)), len(items))
            run_bounds = np.append(
                np.flatnonzero(run_starts(partitions[run_offsets[:-1]] // span)),
                len(run_offsets) - 1,
            )
            bounds = run_offsets[run_bounds]
            span_starts = partitions[bounds[:-1]] // span * span
            destinations = span_starts + np.add.reduceat(
                items, bounds[:-1]
            ) % np.minimum(span, self.n_partitions - span_starts)
            masses.update(
                dict(
                    zip(
                        destinations.tolist(),
                        np.add.reduceat(counts, bounds[:-1]).tolist(),
                    )
                )
            )
            fields = (
                (partitions[run_offsets[:-1]], run_bounds),
                (np.diff(run_offsets), run_bounds),
                (items, bounds),
                (counts, bounds),
            )
            packed = (
                pack(values.astype(dtype), ends)
                for (values, ends), dtype in zip(fields, self._packing().values())
            )
            yield self._messages(destinations, np.zeros_like(destinations), packed)
        yield self._messages(
            masses,
            masses.values(),
            (pa.nulls(len(masses), pa.binary()) for _ in self._packing()),
        )

    def _packing(self) -> dict[str, type]:
        """Return each packed field's dtype. ``partitions`` and ``lengths`` run-length encode each key's partition."""
        count_dtype = np.min_scalar_type(self.threshold)
        return {
            "partitions": np.int32,
            "lengths": np.int32,
            "keys": np.uint32,
            "counts": count_dtype,
        }

    def _messages(
        self, destinations: Iterable, masses: Iterable, packed: Iterable[pa.Array]
    ) -> pa.RecordBatch:
        columns = [
            pa.array(destinations, pa.int64()),
            pa.array(masses, pa.int64()),
            *packed,
        ]
        return pa.record_batch(columns, ["destination", "mass", *self._packing()])

    def _relay(
        self, batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        return self._send(
            (_sum_counts_by_item(*chunk) for chunk in self._receive(batches)), span
        )

    def _summarize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one partition's candidates. Header rows must come first so the total mass is known before merging."""
        mass = 0

        def consume_headers() -> Iterator[pa.RecordBatch]:
            nonlocal mass
            for batch in batches:
                mass += int(batch["mass"].to_numpy().sum())
                yield batch.slice(batch["keys"].null_count)

        summary = None
        for chunk in self._receive(consume_headers()):
            summary = summary or FrequencySummary(mass // self.threshold + 1)
            summary.merge(*chunk)
        if summary:
            yield pa.record_batch({"item": summary.may_reach(self.threshold)})

    def _receive(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Unpack messages into (items, counts) chunks of about ``buffer_items`` items."""
        buffer, n_buffered = [], 0
        for batch in batches:
            for row_slice in slice_by_weight(
                np.diff(unpack(batch["keys"], np.uint32)[1]), self.buffer_items
            ):
                fields = (
                    unpack(batch[name][row_slice], dtype)[0].astype(np.int64)
                    for name, dtype in self._packing().items()
                )
                partitions, lengths, keys, counts = fields
                buffer.append((np.repeat(partitions, lengths) << 32 | keys, counts))
                n_buffered += len(keys)
                if n_buffered >= self.buffer_items:
                    yield tuple(map(np.concatenate, zip(*buffer)))
                    buffer, n_buffered = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))


def _sum_counts_by_item(
    items: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # The input consists of a few sorted runs, so a stable sort only has to merge them.
    order = np.argsort(items, kind="stable")
    group_starts = np.flatnonzero(run_starts(items := items[order]))
    return items[group_starts], np.add.reduceat(counts[order], group_starts)
