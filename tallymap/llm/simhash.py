"""Near-duplicate detection using SimHash, with Golay-code fuzzy hashing for candidate generation.

Each fingerprint is split into three segments. For any pair within the maximum Hamming distance, at
least one rotation of the layout in ``_LAYOUTS`` matches: its exact segments are equal, and its fuzzy
segments differ by at most one bit and therefore share a Golay key. Fingerprints that match on all keys
of a layout land in the same bucket, where their distance is verified. There are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are split by reapplying the
pigeonhole principle, and each task emits a spanning forest instead of its full edge list.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import label_connected_components
from tallymap.llm.components import assign_component_ids
from tallymap.llm.frames import salted_lookup_join
from tallymap.llm.golay import nearby_codewords
from tallymap.llm.text import text_or_empty
from tallymap.operators.joins import broadcast_if_small
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import stage_table

HASH_SEED = 42
# (bit offset, width) of each segment.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
# Maps max distance to the bit errors allowed per segment (None: unlimited). All rotations of a layout are used.
_LAYOUTS = {0: (0, 0, 0), 1: (1, 0, 0), 2: (1, 0, None), 3: (1, 1, None)}
_MAX_BROADCAST_BYTES = 32 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed long.

    Shingles are sequences of ``shingle_words`` ASCII-lowercased words and are not deduplicated. A shorter
    text forms a single shingle, and a text with no words has fingerprint 0. A bit is set if it is set in
    the XXH64 hash of more than half the shingles.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            hash_text(data.as_py()) for data in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` (0 to 3) are connected, and each connected
    component is identified by its minimum ``doc_id``. Null and empty texts have fingerprint 0 and are
    matched normally. Duplicate rows are preserved. Rows with a null id are matched but never supply a
    component id. Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    ``bucket_rows`` caps the number of fingerprints compared pairwise and does not affect the result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        stage_table(fingerprints, "fingerprints"), max_distance, bucket_rows
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, bucket_rows: int = 256
) -> DataFrame:
    """Group rows like ``group_near_duplicates``, using a precomputed ``fingerprint`` column."""
    if max_distance not in _LAYOUTS or bucket_rows < 2 << max_distance:
        raise ValueError(
            "max_distance must be 0 to 3, and bucket_rows at least 2 ** (max_distance + 1)"
        )
    distinct_df = fingerprints.groupBy(F.col("fingerprint").alias("key")).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    distinct_df = stage_table(distinct_df, "distinct-fingerprints")
    edges = (
        _split_crowded(
            _assign_buckets(distinct_df, max_distance), max_distance, bucket_rows
        )
        .repartition(shuffle_partitions(fingerprints.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _build_verified_forest(batches, max_distance),
            "node bigint, parent bigint",
        )
    )
    components = stage_table(
        assign_component_ids(distinct_df, "key", stage_table(edges, "links")),
        "fingerprint-groups",
    )
    joined_df = salted_lookup_join(
        fingerprints, F.col("fingerprint"), components, "group", F.col("doc_id")
    )
    return joined_df.select("doc_id", "fingerprint", "group.component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the minimum id per component.

    Rows with a null id cannot be distinguished, so all of them are retained.
    """
    components = group_near_duplicates(docs, shingle_words, max_distance)
    dedup_status = components.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"),
        F.count("*").alias("n_rows"),
    )
    duplicates = stage_table(
        dedup_status.where(~F.col("kept") | (F.col("n_rows") > 1)), "near-duplicates"
    )
    repeated_ids = duplicates.where("kept").select("doc_id")
    deduped_df = docs.join(
        broadcast_if_small(duplicates.select("doc_id"), _MAX_BROADCAST_BYTES),
        "doc_id",
        "left_anti",
    )
    if not repeated_ids.isEmpty():
        deduped_df = deduped_df.unionByName(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return deduped_df.to(docs.schema)


def _bucket_layouts(max_distance: int) -> list[tuple]:
    errors = _LAYOUTS[max_distance]
    return list(
        dict.fromkeys(errors[shift:] + errors[:shift] for shift in range(len(errors)))
    )


def _free_bit_positions(layout: tuple) -> list[int]:
    """Return the bit positions at which fingerprints in the same bucket may differ."""
    return [
        bit
        for (low, width), errors in zip(_SEGMENTS, layout)
        if errors != 0
        for bit in range(low, low + width)
    ]


def _assign_buckets(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per bucket. ``shape`` is the index of the bucket's layout."""
    segments = [
        F.shiftrightunsigned("key", low).bitwiseAND((1 << width) - 1)
        for low, width in _SEGMENTS
    ]
    keys = [
        {
            0: F.array(bits),
            1: nearby_codewords(bits),
            None: F.array(F.lit(0).cast("long")),
        }
        for bits in segments
    ]
    layouts = [
        F.array(*(key_map[errors] for key_map, errors in zip(keys, layout)))
        for layout in _bucket_layouts(max_distance)
    ]
    entries = distinct_df.select(
        F.col("key").alias("fingerprint"),
        F.posexplode(F.array(*layouts)).alias("shape", "keys"),
    )
    key_cols = [f"part_{i}" for i in range(len(_SEGMENTS))]
    for i, key_col in enumerate(key_cols):
        entries = entries.withColumn(key_col, F.explode(F.col("keys")[i]))
    return entries.select(
        F.xxhash64("shape", *key_cols).alias("bucket"), "shape", "fingerprint"
    )


def _split_crowded(
    entries: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Split buckets until none exceeds ``bucket_rows`` entries, without losing any matching pair.

    An oversized bucket's free bits are partitioned into ``max_distance + 1`` groups, so a matching pair
    is equal on at least one group. The loop terminates because each split fixes more bits, which limits
    how many distinct fingerprints a bucket can hold.
    """
    n_splits = max_distance + 1
    free_bits = [
        _free_bit_positions(layout) for layout in _bucket_layouts(max_distance)
    ]
    result_df = entries.select("bucket", "fingerprint").limit(0)
    while True:
        bucket_sizes = entries.groupBy(F.col("bucket").alias("key")).agg(
            F.count("*").alias("n_rows")
        )
        oversized_buckets = stage_table(
            bucket_sizes.where(F.col("n_rows") > bucket_rows), "crowded-buckets"
        )
        if oversized_buckets.isEmpty():
            return result_df.union(entries.select("bucket", "fingerprint"))
        flagged_df = salted_lookup_join(
            entries, F.col("bucket"), oversized_buckets, "crowd", F.col("fingerprint")
        )
        flagged_df = stage_table(
            flagged_df.withColumn("crowd", F.col("crowd").isNotNull()), "bucket-entries"
        )
        result_df = result_df.union(
            flagged_df.where(~F.col("crowd")).select("bucket", "fingerprint")
        )

        bit_groups = [
            (bits, bits[i::n_splits]) for bits in free_bits for i in range(n_splits)
        ]
        free_bits = [
            [bit for bit in bits if bit not in group] for bits, group in bit_groups
        ]
        masks = np.array(
            [sum(1 << bit for bit in group) for _, group in bit_groups], np.uint64
        ).view(np.int64)
        mask = F.from_json(F.lit(str(masks.tolist())), "array<bigint>")[F.col("shape")]
        entries = (
            flagged_df.where("crowd")
            .withColumn(
                "shape",
                F.explode(
                    F.sequence(
                        F.col("shape") * n_splits,
                        F.col("shape") * n_splits + n_splits - 1,
                    )
                ),
            )
            .withColumn(
                "bucket",
                F.xxhash64("bucket", "shape", F.col("fingerprint").bitwiseAND(mask)),
            )
            .drop("crowd")
        )


def _build_verified_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join entries sorted by bucket and yield a spanning forest of the pairs within ``max_distance``."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        carryover_mask = buckets == batch["bucket"][0].as_py()
        buckets = np.concatenate([buckets[carryover_mask], batch["bucket"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[carryover_mask], batch["fingerprint"].to_numpy()]
        )
        pairs = [np.empty((2, 0), np.int64)]
        left = np.arange(len(buckets))
        offset = 1
        while len(left := left[left + offset < len(buckets)]):
            left = left[buckets[left] == buckets[left + offset]]
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            pairs.append([fingerprints[matches], fingerprints[matches + offset]])
            offset += 1
        nodes, endpoints = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
        parents = nodes[
            label_connected_components(len(nodes), *endpoints.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )
