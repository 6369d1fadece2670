"""Exact substring deduplication across documents, using sharded suffix arrays.

This removes long substrings that occur in an earlier document, with the same goal as Lee et al.,
"Deduplicating Training Data Makes Language Models Better" (2022). A single suffix array is eight times
the size of the corpus, so suffixes are instead sharded to co-locate those that share a prefix of the
required length:

1. Documents are partitioned into blocks of a few megabytes. This is the only shuffle of full texts.
2. A global aggregation of ``anchors`` finds those shared by multiple documents. Suffixes with any other
   anchor cannot start a duplicate and are not shuffled.
3. Blocks deduplicate the passages around shared anchors and send them to the anchors' shards. For a hot
   (``crowded``) anchor, each suffix is routed by its full window instead.
4. Each shard sorts its suffixes blockwise (``suffix_array``). In each run of adjacent suffixes with a
   long common prefix, it flags all except those from the earliest document.
5. The flags are returned to the blocks, one bit per suffix, and the duplicate bytes are removed.

Each task has bounded fan-in and fan-out. When the shard count exceeds that bound, messages pass through relays,
which deduplicate anchors and passages in requests and expand the replies on the way back. Message volume therefore
scales with the corpus, and a passage that occurs in every block does not skew any shard.

Hashes are used only for routing. Every removal is verified by byte comparison.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.llm.anchors import (
    Runs,
    build_anchored_runs,
    find_first_equal_spans,
    split_runs_into_windows,
)
from tallymap.llm.arrays import (
    byte_words,
    gather_spans,
    offsets,
    pack,
    concat_ranges,
    run_starts,
    unpack,
)
from tallymap.llm.suffix_array import SuffixSorter
from tallymap.llm.text import text_or_empty
from tallymap.session import shuffle_partitions

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    bucket_suffixes: int = 1 << 16,
    crowded_anchor: int = 20_000,
    fan_out: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept`` bytes of each row.

    A byte is removed if it is part of a substring of ``min_bytes`` (at least 8) UTF-8 bytes that also occurs
    in a document with a smaller integer ``doc_id``. Matches are found in the original input and never span
    documents. A removal may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated
    against each other. Rows with a null id are excluded from matching and keep their text. Empty input returns no
    rows, and other columns are ignored. The remaining parameters limit per-task work and do not affect the result.
    """
    if min_bytes < 8 or fan_out < 2:
        raise ValueError("min_bytes must be 8 or more, and fan_out 2 or more")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    # Add a per-row overhead, since even an empty row uses memory.
    total_bytes = texts.agg(F.sum(F.length("text") + 32)).first()[0] or 1
    steps = _DedupSteps(
        min_bytes,
        *_plan_routing(math.ceil(total_bytes / block_bytes), fan_out),
        bucket_suffixes,
        crowded_anchor,
    )
    n_partitions = shuffle_partitions(docs.sparkSession)

    def apply_by_key(
        key: str, step: Callable, *inputs: DataFrame, schema: str
    ) -> DataFrame:
        grouped, *others = (
            df.repartition(n_partitions, key).groupBy(key) for df in inputs
        )
        if others:
            return grouped.cogroup(*others).applyInArrow(
                lambda left, right: step(left, right), schema
            )
        return grouped.applyInArrow(lambda table: step(table), schema)

    def exchange_messages(
        messages: DataFrame,
        relay_fn: Callable,
        reply_fn: Callable,
        expand_fn: Callable,
        reply_schema: str,
    ) -> DataFrame:
        hop_messages = [messages]
        for hop in range(1, len(steps.spans)):
            hop_messages.append(
                apply_by_key(
                    "shard",
                    partial(relay_fn, hop=hop),
                    hop_messages[-1],
                    schema=messages.schema,
                )
            )
        replies = apply_by_key(
            "shard", reply_fn, hop_messages.pop(), schema=reply_schema
        )
        while hop_messages:
            # Here ``block`` holds the id of the relay that sent the request, so it becomes the grouping key.
            rekeyed_replies = replies.withColumnsRenamed(
                {"shard": "answerer"}
            ).withColumnsRenamed({"block": "shard"})
            replies = apply_by_key(
                "shard",
                partial(expand_fn, hop=len(hop_messages)),
                hop_messages.pop(),
                rekeyed_replies,
                schema=reply_schema,
            )
        return replies

    # Spark reuses the exchange for the blocks and for each hop's messages, so each shuffle runs only once.
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), steps.n_shards)
    )
    anchors = apply_by_key(
        "block", steps.list_anchors, blocks, schema=_message_schema("hashes", "weights")
    )
    shared_anchor_schema = _message_schema("hashes", "crowded")
    shared_anchors = exchange_messages(
        anchors,
        steps.relay_anchors,
        steps.take_census,
        steps.unfold_census,
        shared_anchor_schema,
    )
    passages = apply_by_key(
        "block",
        steps.send_passages,
        blocks,
        shared_anchors,
        schema=_message_schema("text", "windows", "ids", "shards"),
    )
    flags = exchange_messages(
        passages,
        steps.relay_passages,
        steps.flag_repeats,
        steps.unfold_flags,
        _message_schema("flags"),
    )
    return apply_by_key(
        "block",
        steps.cut_repeats,
        blocks,
        shared_anchors.unionByName(flags, allowMissingColumns=True),
        schema=_RESULT_SCHEMA,
    )


def _plan_routing(n_blocks: int, fan_out: int) -> tuple[int, list[int]]:
    """Return the shard count and, for each hop, the number of adjacent shards that share relays."""
    n_hops = next(n_hops for n_hops in count(1) if fan_out**n_hops >= n_blocks)
    radix = next(radix for radix in count(1) if radix**n_hops >= n_blocks)
    return radix**n_hops, [
        radix**remaining_hops for remaining_hops in reversed(range(n_hops))
    ]


class _Passages(NamedTuple):
    """Passages within ``text``. ``stand_in`` maps each to its canonical passage, the first identical one."""

    text: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    ids: np.ndarray
    shards: np.ndarray
    stand_in: np.ndarray

    def sent(self) -> np.ndarray:
        """Return the indices of the canonical passages in send order (sorted by shard)."""
        canonical_idx = np.flatnonzero(self.stand_in == np.arange(len(self.ids)))
        return canonical_idx[np.argsort(self.shards[canonical_idx], kind="stable")]

    def earliest(self) -> np.ndarray:
        """Return, at each canonical passage's index, the minimum document id among its copies."""
        min_ids = self.ids.copy()
        np.minimum.at(min_ids, self.stand_in, self.ids)
        return min_ids

    def repeated(self, reply_flags: pa.ChunkedArray) -> np.ndarray:
        """Expand the flags returned for the canonical passages into a duplicate flag for every window."""
        flag_offsets = np.zeros(len(self.ids), np.int64)
        sent_idx = self.sent()
        flag_offsets[sent_idx] = offsets(self.windows[sent_idx])[:-1]
        is_flagged = unpack(reply_flags, bool)[0][
            concat_ranges(flag_offsets[self.stand_in], self.windows)
        ]
        return is_flagged | np.repeat(
            self.ids > self.earliest()[self.stand_in], self.windows
        )


class _TextBlock:
    """A block's texts, concatenated in a deterministic order regardless of input row order."""

    def __init__(self, docs: pa.Table, min_bytes: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.docs["doc_id"].drop_null().to_numpy()
        self.text, self.bounds = unpack(self.docs["text"], np.uint8)
        self.words = byte_words(self.text)
        self.runs = build_anchored_runs(
            self.words, self.bounds[: len(self.ids) + 1], min_bytes
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self.docs)), np.diff(np.searchsorted(positions, self.bounds))
        )


@dataclass(frozen=True)
class _DedupSteps:
    """Per-group pipeline steps. A message is one row sent from a ``block`` to a ``shard``; either may be a relay."""

    min_bytes: int
    n_shards: int
    spans: list[int]
    bucket_suffixes: int
    crowded_anchor: int

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        block = _TextBlock(docs, self.min_bytes)
        keys = self._anchor_names(block.runs)
        order = np.argsort(keys)
        keys = keys[order]
        ids = block.ids[block.row_at(block.runs.start)][order]
        group_starts = np.flatnonzero(run_starts(keys))
        is_shared = np.minimum.reduceat(ids, group_starts) != np.maximum.reduceat(
            ids, group_starts
        )
        return self._anchor_letters(
            docs["block"],
            keys[group_starts],
            np.diff(group_starts, append=len(keys)),
            is_shared,
            hop=0,
        )

    def relay_anchors(self, messages: pa.Table, hop: int) -> pa.Table:
        keys, anchor_idx = np.unique(
            self._names(messages, hop - 1)[0], return_inverse=True
        )
        return self._anchor_letters(
            messages["shard"], keys, *_aggregate_anchor_stats(messages, anchor_idx), hop
        )

    def take_census(self, messages: pa.Table) -> pa.Table:
        hashes, bounds = unpack(messages["hashes"], np.uint32)
        anchor_idx = np.unique(hashes, return_inverse=True)[1]
        run_counts, is_shared = _aggregate_anchor_stats(messages, anchor_idx)
        return _build_anchor_replies(
            messages,
            hashes,
            bounds,
            is_shared[anchor_idx],
            (run_counts > self.crowded_anchor)[anchor_idx],
        )

    def unfold_census(
        self, messages: pa.Table, replies: pa.Table, hop: int
    ) -> pa.Table:
        keys, bounds = self._names(messages, hop - 1)
        return _build_anchor_replies(
            messages, keys, bounds, *self._verdicts(keys, replies, hop, "answerer")
        )

    def send_passages(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return self._passage_letters(
            docs["block"],
            self._passages(_TextBlock(docs, self.min_bytes), shared_anchors),
            hop=0,
        )

    def relay_passages(self, messages: pa.Table, hop: int) -> pa.Table:
        return self._passage_letters(
            messages["shard"], self._received(messages.sort_by("block")), hop
        )

    def flag_repeats(self, messages: pa.Table) -> pa.Table:
        text = unpack(messages["text"], np.uint8)[0]
        ids = unpack(messages["ids"], np.int64)[0]
        window_counts, bounds = unpack(
            messages["windows"], np.min_scalar_type(self.min_bytes)
        )
        window_counts = window_counts.astype(np.int64)
        flags = self._earliest_holders(text, window_counts, ids) < np.repeat(
            ids, window_counts
        )
        return _build_replies(
            messages, flags=pack(flags, offsets(window_counts)[bounds])
        )

    def unfold_flags(self, messages: pa.Table, replies: pa.Table, hop: int) -> pa.Table:
        messages = messages.sort_by("block")
        passages, (_, bounds) = self._received(messages), unpack(
            messages["ids"], np.int64
        )
        flags = passages.repeated(replies.sort_by("answerer")["flags"])
        return _build_replies(
            messages, flags=pack(flags, offsets(passages.windows)[bounds])
        )

    def cut_repeats(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        block = _TextBlock(docs, self.min_bytes)
        passages = self._passages(block, replies.filter(replies["flags"].is_null()))
        is_duplicate = passages.repeated(replies.sort_by("shard")["flags"].drop_null())
        return _remove_windows(
            block,
            concat_ranges(passages.starts, passages.windows)[is_duplicate],
            self.min_bytes,
        )

    def _address(
        self, sender: pa.ChunkedArray, shards: np.ndarray, hop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return this sender's next-hop receivers and their item offsets. ``shards`` must be sorted ascending."""
        shard_groups, bounds = _group_by_shard(shards // self.spans[hop])
        return (
            shard_groups * self.spans[hop] + sender[0].as_py() % self.spans[hop],
            bounds,
        )

    def _anchor_letters(
        self,
        sender: pa.ChunkedArray,
        keys: np.ndarray,
        run_counts: np.ndarray,
        is_shared: np.ndarray,
        hop: int,
    ) -> pa.Table:
        receivers, bounds = self._address(sender, keys >> 32, hop)
        # The upper bits hold the capped run count; the low bit is set if the runs span multiple documents.
        weights = (
            2 * np.minimum(run_counts, self.crowded_anchor + 1) + is_shared
        ).astype(np.uint32)
        hashes = keys.astype(np.uint32) if self.spans[hop] == 1 else keys
        return _build_messages(
            sender,
            receivers,
            hashes=pack(hashes, bounds),
            weights=pack(weights, bounds),
        )

    def _names(
        self, messages: pa.Table, hop: int, shard_col: str = "shard"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode anchor keys and per-message offsets. On the last hop, the high 32 bits come from ``shard_col``."""
        if self.spans[hop] > 1:
            return unpack(messages["hashes"], np.int64)
        hashes, bounds = unpack(messages["hashes"], np.uint32)
        return (
            np.repeat(messages[shard_col].to_numpy(), np.diff(bounds)) << 32 | hashes,
            bounds,
        )

    def _verdicts(
        self, keys: np.ndarray, shared_anchors: pa.Table, hop: int, shard_col: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up anchor keys and return masks of the shared anchors and the hot anchors."""
        match_idx = (
            pc.index_in(keys, pa.array(self._names(shared_anchors, hop, shard_col)[0]))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            match_idx >= 0,
            np.append(unpack(shared_anchors["crowded"], bool)[0], False)[match_idx],
        )

    def _passage_letters(
        self, sender: pa.ChunkedArray, passages: _Passages, hop: int
    ) -> pa.Table:
        sent_idx = passages.sent()
        window_counts = passages.windows[sent_idx]
        shards = passages.shards[sent_idx]
        lengths, (receivers, bounds) = (
            window_counts + self.min_bytes - 1,
            self._address(sender, shards, hop),
        )
        return _build_messages(
            sender,
            receivers,
            text=pack(
                gather_spans(passages.text, passages.starts[sent_idx], lengths),
                offsets(lengths)[bounds],
            ),
            windows=pack(
                window_counts.astype(np.min_scalar_type(self.min_bytes)), bounds
            ),
            ids=pack(passages.earliest()[sent_idx], bounds),
            shards=(
                pack(shards.astype(np.uint32), bounds)
                if self.spans[hop] > 1
                else pack(shards[:0], 0 * bounds)
            ),
        )

    def _received(self, messages: pa.Table) -> _Passages:
        dtypes = {
            "windows": np.min_scalar_type(self.min_bytes),
            "ids": np.int64,
            "shards": np.uint32,
        }
        window_counts, ids, shards = (
            unpack(messages[name], dtype)[0].astype(np.int64)
            for name, dtype in dtypes.items()
        )
        text = unpack(messages["text"], np.uint8)[0]
        lengths = window_counts + self.min_bytes - 1
        starts = offsets(lengths)[:-1]
        return _Passages(
            text,
            starts,
            window_counts,
            ids,
            shards,
            find_first_equal_spans(byte_words(text), starts, lengths),
        )

    def _shard(self, runs: Runs) -> np.ndarray:
        return (
            (runs.route >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)
        ).astype(np.int64)

    def _anchor_names(self, runs: Runs) -> np.ndarray:
        """Build anchor keys from the shard id and 32 hash bits. Collisions only cause extra sorting."""
        return self._shard(runs) << 32 | runs.route.astype(np.uint32)

    def _passages(self, block: _TextBlock, shared_anchors: pa.Table) -> _Passages:
        """Return passages for the block's runs that have a shared anchor, in text order."""
        is_shared, is_hot = self._verdicts(
            self._anchor_names(block.runs), shared_anchors, 0, "shard"
        )
        runs = block.runs.take(is_shared)
        is_hot = is_hot[is_shared]
        hot_windows = split_runs_into_windows(
            block.words, runs.take(is_hot), self.min_bytes
        )
        runs = Runs(*map(np.concatenate, zip(runs.take(~is_hot), hot_windows)))
        runs = runs.take(np.argsort(runs.start, kind="stable"))
        canonical_idx = find_first_equal_spans(
            block.words, runs.start, runs.windows + self.min_bytes - 1
        )
        ids = block.ids[block.row_at(runs.start)]
        return _Passages(
            block.text, runs.start, runs.windows, ids, self._shard(runs), canonical_idx
        )

    def _earliest_holders(
        self, text: np.ndarray, window_counts: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """For each window in a shard's passages, return the minimum id of the documents that contain it."""
        lengths = window_counts + self.min_bytes - 1
        starts = offsets(lengths)[:-1]
        unique_idx, inverse_idx = np.unique(
            find_first_equal_spans(byte_words(text), starts, lengths),
            return_inverse=True,
        )
        min_ids = ids[unique_idx]
        np.minimum.at(min_ids, inverse_idx, ids)
        doc_ids, passage_doc_ranks = np.unique(min_ids, return_inverse=True)

        sorter = SuffixSorter(
            gather_spans(text, starts[unique_idx], lengths[unique_idx])
        )
        starts = offsets(lengths[unique_idx])[:-1]
        doc_ranks = np.repeat(passage_doc_ranks.astype(np.int32), lengths[unique_idx])
        for suffixes in sorter.buckets(
            concat_ranges(starts, window_counts[unique_idx]), self.bucket_suffixes
        ):
            matches_prev = sorter.share_prefix(
                suffixes[1:], suffixes[:-1], self.min_bytes
            )
            group_starts = np.flatnonzero(
                np.append(True, ~matches_prev)[: len(suffixes)]
            )
            min_ranks = np.minimum.reduceat(doc_ranks[suffixes], group_starts)
            doc_ranks[suffixes] = np.repeat(
                min_ranks, np.diff(group_starts, append=len(suffixes))
            )
        return doc_ids[doc_ranks[concat_ranges(starts[inverse_idx], window_counts)]]


def _message_schema(*payload_cols: str) -> str:
    return ", ".join(
        ["block bigint", "shard bigint", *(f"{name} binary" for name in payload_cols)]
    )


def _group_by_shard(sorted_shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group_starts = np.flatnonzero(run_starts(sorted_shards))
    return sorted_shards[group_starts], np.append(group_starts, len(sorted_shards))


def _build_messages(
    sender: pa.ChunkedArray, receivers: np.ndarray, **payload: pa.Array
) -> pa.Table:
    return pa.table(
        {"block": pa.repeat(sender[0], len(receivers)), "shard": receivers, **payload}
    )


def _build_replies(messages: pa.Table, **payload: pa.Array) -> pa.Table:
    return pa.table({"block": messages["block"], "shard": messages["shard"], **payload})


def _aggregate_anchor_stats(
    messages: pa.Table, anchor_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct anchor's run count and whether it occurs in multiple documents."""
    weights, _ = unpack(messages["weights"], np.uint32)
    return (
        np.bincount(anchor_idx, weights >> 1),
        np.bincount(anchor_idx, 1 + (weights & 1)) > 1,
    )


def _build_anchor_replies(
    messages: pa.Table,
    hashes: np.ndarray,
    bounds: np.ndarray,
    is_shared: np.ndarray,
    is_hot: np.ndarray,
) -> pa.Table:
    bounds = offsets(is_shared)[bounds]
    payload = {
        "hashes": pack(hashes[is_shared], bounds),
        "crowded": pack(is_hot[is_shared], bounds),
    }
    return _build_replies(messages, **payload).filter(np.diff(bounds) > 0)


def _remove_windows(block: _TextBlock, starts: np.ndarray, length: int) -> pa.Table:
    """Remove the windows at ``starts`` (sorted ascending) and return the block's result rows."""
    row_idx = block.row_at(starts)
    is_span_start = run_starts(row_idx)
    is_span_start[1:] |= np.diff(starts) > length
    start = starts[is_span_start]
    stop = starts[np.roll(is_span_start, -1)] + length
    row_idx = row_idx[is_span_start]
    spans = pa.StructArray.from_arrays(
        [start - block.bounds[row_idx], stop - block.bounds[row_idx]], ["start", "stop"]
    )
    span_bounds = np.searchsorted(row_idx, np.arange(len(block.docs) + 1))

    boundaries = np.concatenate(
        [[0], np.column_stack([start, stop]).ravel(), [len(block.text)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "n_bytes": np.diff(block.bounds),
            "removed": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            "kept": pack(
                block.text[keep_mask], block.bounds - offsets(stop - start)[span_bounds]
            ),
        }
    )
