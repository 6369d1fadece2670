"""Cross-document line deduplication, prefiltered with a pair of Bloom filters.

1. Tasks insert their lines into a once-seen and a twice-seen filter. Partial filters are merged slice
   by slice, so no machine has to hold a full filter in memory.
2. Lines whose bits are all set in the twice-seen filter are duplicate candidates. There are no false negatives.
3. Only the candidates are shuffled, to count documents by exact line text and choose the document that
   keeps each line.
4. The lines to drop are joined back to their documents. If they fit in a broadcast, no document text is shuffled.
   Otherwise the shuffle is limited to the affected documents.

The filters are register-blocked: all bits for a line fall in a single 64-bit word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import offsets, pack, run_starts, text_slices, unpack
from tallymap.llm.frames import (
    unused_column_name,
    selective_lookup_join,
    salted_lookup_join,
    with_struct_fields,
)
from tallymap.llm.text import ascii_lower, let, text_or_empty
from tallymap.storage.scratch import stage_table

_BITS_PER_KEY = 6
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_CANDIDATE_SCHEMA = "doc_id bigint, key string, positions array<int>"


def deduplicate_lines(
    docs_df: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keep: Literal["first", "last"] = "first",
    bits_per_line: float = 16,
    slice_words: int = 1 << 15,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    ``docs_df`` needs an integer ``doc_id`` and a ``text`` column. A line's key is the line trimmed of ASCII
    whitespace, with A-Z lowercased. Lines whose key has at least ``min_chars`` code points and appears in at least
    ``min_docs`` documents are dropped, except in the document with the lowest (``first``) or highest (``last``) ID.

    Null or empty text counts as one empty line, and long texts are never truncated. Rows with the same ID
    count as one document, and each row drops only its own duplicate lines. Rows with a null ID are ignored
    and keep their text. Empty input gives empty output, and all other columns are preserved.

    The last three parameters only affect performance. No broadcast exceeds ``max_broadcast_bytes``: if the
    twice-seen filter is larger, the line hashes are shuffled to its slices instead.
    """
    if min_docs < 2 or keep not in ("first", "last"):
        raise ValueError(
            "min_docs must be 2 or more, and keep must be 'first' or 'last'"
        )
    doc_id = F.col("doc_id").cast("long")
    corpus_df = docs_df.select(doc_id, text_or_empty().alias("text")).where(
        doc_id.isNotNull()
    )
    n_lines = corpus_df.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 1
    prefilter = _DuplicatePrefilter(
        min_chars,
        math.ceil(n_lines * bits_per_line / 64 / slice_words),
        slice_words,
        max_broadcast_bytes,
    )
    twice_seen_df = prefilter.twice_seen(corpus_df)
    probe = (
        prefilter.probe_by_broadcast
        if prefilter.n_bytes <= max_broadcast_bytes
        else prefilter.probe_by_slice
    )
    candidates_df = stage_table(probe(corpus_df, twice_seen_df), "suspect-lines")
    lines_to_drop_df = _find_lines_to_drop(
        candidates_df, min_docs, F.min if keep == "first" else F.max
    )
    return _remove_lines(docs_df, lines_to_drop_df, max_broadcast_bytes)


def apply_line_dedup(docs_df: DataFrame, **options) -> DataFrame:
    """Deduplicate lines without adding columns, updating ``text`` and ``n_chars`` (if present) in changed rows."""
    packed_df = docs_df.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = deduplicate_lines(packed_df, **options)
    changed = F.col("n_dropped") > 0
    row = F.col("row").withField(
        "text", F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    )
    if "n_chars" in docs_df.columns:
        length = F.length("kept_text").cast(docs_df.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _DuplicatePrefilter:
    """Defines the layout of the once-seen and twice-seen Bloom filters, and builds and probes them."""

    min_chars: int
    n_slices: int
    slice_words: int
    max_broadcast_bytes: int

    @property
    def n_bytes(self) -> int:
        return 8 * self.n_slices * self.slice_words

    def twice_seen(self, corpus_df: DataFrame) -> DataFrame:
        def merge_slice(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            once, twice = np.zeros((2, self.slice_words), np.uint64)
            for batch in batches:
                bits = (unpack(batch[name], np.uint64)[0] for name in ("once", "twice"))
                word_idx, new_once, new_twice = _merge_filter_words(
                    unpack(batch["words"], np.uint32)[0], *bits
                )
                twice[word_idx] |= new_twice | (once[word_idx] & new_once)
                once[word_idx] |= new_once
            yield pa.record_batch({"slice": [key[0]], "twice": [twice.tobytes()]})

        partial_filters_df = corpus_df.mapInArrow(
            self._fill, "slice bigint, words binary, once binary, twice binary"
        )
        return partial_filters_df.groupBy("slice").applyInArrow(
            merge_slice, "slice bigint, twice binary"
        )

    def probe_by_broadcast(
        self, corpus_df: DataFrame, twice_seen_df: DataFrame
    ) -> DataFrame:
        bloom_filter = np.zeros((self.n_slices, self.slice_words), np.uint64)
        for slice_id, twice in twice_seen_df.collect():
            bloom_filter[slice_id] = np.frombuffer(twice, np.uint64)
        broadcast_filter = corpus_df.sparkSession.sparkContext.broadcast(
            bloom_filter.ravel()
        )

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys in self._keys(batches):
                word_idx, masks = self._locate(keys["hash"])
                yield from keys.filter(
                    broadcast_filter.value[word_idx] & masks == masks
                ).drop_columns("hash").to_batches()

        return corpus_df.mapInArrow(find_candidates, _CANDIDATE_SCHEMA)

    def probe_by_slice(
        self, corpus_df: DataFrame, twice_seen_df: DataFrame
    ) -> DataFrame:
        def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys in self._keys(batches):
                slice_ids = pa.array(self._locate(keys["hash"])[0] // self.slice_words)
                yield from keys.drop_columns("key").append_column(
                    "slice", slice_ids
                ).to_batches()

        def probe_slice(hashes: pa.Table, filter_slice: pa.Table) -> pa.Table:
            twice, _ = unpack(filter_slice["twice"], np.uint64)
            word_idx, masks = self._locate(hashes["key"])
            return hashes.filter(
                twice[word_idx % self.slice_words] & masks == masks
            ).drop_columns("slice")

        lines_df = corpus_df.mapInArrow(
            hash_lines, "doc_id bigint, positions array<int>, hash bigint, slice bigint"
        )
        lines_df = stage_table(lines_df, "line-hashes")
        hash_counts_df = lines_df.groupBy("slice", F.col("hash").alias("key")).agg(
            F.count("*").alias("n_rows")
        )
        candidate_hashes = hash_counts_df.groupBy("slice").cogroup(
            twice_seen_df.groupBy("slice")
        )
        candidate_hashes = stage_table(
            candidate_hashes.applyInArrow(probe_slice, "key bigint, n_rows bigint"),
            "suspect-hashes",
        )
        candidate_positions_df = (
            salted_lookup_join(
                lines_df, F.col("hash"), candidate_hashes, "passed", F.col("doc_id")
            )
            .where(F.col("passed").isNotNull())
            .groupBy(F.col("doc_id").alias("key"))
            .agg(F.collect_set("positions").alias("positions"))
        )

        def extract_keys(all_lines):
            def attach_key(positions):
                return F.struct(
                    _line_key_at(all_lines, positions[0]).alias("key"),
                    positions.alias("positions"),
                )

            return F.transform("wanted.positions", attach_key)

        joined_df = selective_lookup_join(
            corpus_df,
            F.col("doc_id"),
            candidate_positions_df,
            "wanted",
            self.max_broadcast_bytes,
        )
        keys_df = joined_df.where(F.isnotnull("wanted")).select(
            "doc_id", F.inline(let(F.split("text", "\n"), extract_keys))
        )
        return keys_df.where(F.length("key") >= self.min_chars)

    def _keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield each document's distinct line keys that meet ``min_chars``, with their ``positions`` and ``hash``."""
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                doc_lines = pc.split_pattern(batch["text"][row_slice], "\n")
                line_counts = doc_lines.value_lengths().to_numpy()
                row_idx = np.repeat(np.arange(len(line_counts)), line_counts)
                key = pc.ascii_lower(pc.ascii_trim(doc_lines.flatten(), _WHITE_SPACE))
                position = (
                    np.arange(len(row_idx)) - offsets(line_counts)[row_idx]
                ).astype(np.int32)
                lines = pa.table({"row": row_idx, "key": key, "position": position})
                lines = lines.filter(
                    pc.greater_equal(pc.utf8_length(key), self.min_chars)
                )
                keys = lines.group_by(["row", "key"], use_threads=False).aggregate(
                    [("position", "list")]
                )
                hashes = map(
                    xxhash.xxh3_64_intdigest, keys["key"].cast(pa.binary()).to_pylist()
                )
                yield pa.table(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(
                            keys["row"].combine_chunks()
                        ),
                        "key": keys["key"],
                        "positions": keys["position_list"],
                        "hash": np.fromiter(hashes, np.uint64, len(keys)).view(
                            np.int64
                        ),
                    }
                )

    def _locate(self, hashes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's word index in the full filter and its bit mask within that word."""
        hashes = hashes.to_numpy().view(np.uint64)
        mixed_hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        masks = np.zeros_like(hashes)
        for probe in range(1, _BITS_PER_KEY + 1):
            masks |= np.uint64(1) << (
                mixed_hashes >> np.uint64(64 - 6 * probe) & np.uint64(63)
            )
        return (hashes % np.uint64(self.n_slices * self.slice_words)).astype(
            np.int64
        ), masks

    def _fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build both partial filters for each chunk of documents and yield their non-zero words, grouped by slice."""
        for keys in self._keys(batches):
            word_idx, masks = self._locate(keys["hash"])
            word_idx, once, twice = _merge_filter_words(
                word_idx, masks, np.zeros_like(masks)
            )
            slice_ids, word_offsets = np.divmod(word_idx, self.slice_words)
            bounds = np.append(np.flatnonzero(run_starts(slice_ids)), len(word_idx))
            columns = {
                "words": word_offsets.astype(np.uint32),
                "once": once,
                "twice": twice,
            }
            yield pa.record_batch(
                {
                    "slice": slice_ids[bounds[:-1]],
                    **{name: pack(values, bounds) for name, values in columns.items()},
                }
            )


def _merge_filter_words(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries with the same word index pairwise. A bit set in both ``once`` masks is also set in ``twice``."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    once = once[order]
    twice = twice[order]
    while not (starts := run_starts(word_idx)).all():
        index = np.arange(len(word_idx))
        is_second = (index - np.maximum.accumulate(index * starts)) % 2 == 1
        second = index[is_second]
        twice[second - 1] |= twice[second] | (once[second - 1] & once[second])
        once[second - 1] |= once[second]
        word_idx = word_idx[~is_second]
        once = once[~is_second]
        twice = twice[~is_second]
    return word_idx, once, twice


def _find_lines_to_drop(candidates_df: DataFrame, min_docs: int, keep_agg) -> DataFrame:
    """Return the ``lines`` to drop as (position, key hash) structs, with the document ID as ``key``."""
    duplicates_df = (
        candidates_df.groupBy("key")
        .agg(
            F.count_distinct("doc_id").alias("n_rows"),
            keep_agg("doc_id").alias("keeper"),
        )
        .where(F.col("n_rows") >= min_docs)
    )
    return (
        salted_lookup_join(
            candidates_df,
            F.col("key"),
            stage_table(duplicates_df, "repeated-lines"),
            "repeat",
            F.col("doc_id"),
        )
        .where(F.col("doc_id") != F.col("repeat.keeper"))
        .select(
            F.col("doc_id").alias("key"),
            F.xxhash64("key").alias("digest"),
            F.explode("positions").alias("at"),
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("at", "digest")).alias("lines"))
    )


def _line_key_at(lines: Column, position: Column) -> Column:
    return ascii_lower(F.btrim(F.get(lines, position), F.lit(_WHITE_SPACE)))


def _remove_lines(
    docs_df: DataFrame, lines_to_drop_df: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    lookup_col = unused_column_name(docs_df)

    def rebuild_text(lines):
        matching_lines = F.filter(
            F.col(lookup_col)["lines"],
            lambda line: F.xxhash64(_line_key_at(lines, line["at"])) == line["digest"],
        )
        dropped_positions = F.coalesce(
            matching_lines["at"], F.array().cast("array<int>")
        )
        return let(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions),
            lambda kept_positions: F.struct(
                F.concat_ws(
                    "\n", F.transform(kept_positions, lambda position: lines[position])
                ).alias("kept_text"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(kept_positions))
                .cast("long")
                .alias("n_dropped"),
            ),
        )

    joined_df = selective_lookup_join(
        docs_df,
        F.col("doc_id").cast("long"),
        lines_to_drop_df,
        lookup_col,
        max_broadcast_bytes,
    )
    return with_struct_fields(
        joined_df, let(F.split(text_or_empty(), "\n"), rebuild_text)
    ).drop(lookup_col)
