import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallymap.llm import queries, simhash
from tallymap.llm.golay import nearby_codewords
from tallymap.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    connected_components,
    prose,
    sample_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows, collect_rows, sample_data_dir

FINGERPRINT_COLUMNS = {"doc_id": pa.int64(), "fingerprint": pa.int64()}


def reference_simhash(text: str | None) -> int:
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(list(fingerprints), edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_random_bits(rng: random.Random, value: int, count: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_words_have_one_or_six_keys_and_share_one_with_each_neighbour(spark):
    word = F.pmod(F.xxhash64("id"), 1 << 23)
    neighbour = word.bitwiseXOR(F.expr("shiftleft(1L, int(id % 23))"))
    keys_df = spark.range(50_000).select(
        nearby_codewords(word).alias("own"), nearby_codewords(neighbour).alias("other")
    )
    assert collect_rows(
        keys_df.select(F.size("own"), F.arrays_overlap("own", "other")).distinct()
    ) == [(1, True), (6, True)]
    assert keys_df.select(F.explode("own")).distinct().count() == 4096


def test_groups_fingerprints_differing_in_any_two_bits(spark):
    rng, rows = random.Random(15), []
    for low_bit, high_bit in combinations(range(64), 2):
        value = rng.getrandbits(64)
        rows += [
            (len(rows), to_signed_int64(value)),
            (len(rows) + 1, to_signed_int64(value ^ 1 << low_bit ^ 1 << high_bit)),
        ]
    result_df = group_fingerprints(frame(spark, rows, FINGERPRINT_COLUMNS))
    assert_rows(
        collect_rows(result_df, "doc_id", "component_id"),
        [(doc_id, doc_id // 2 * 2) for doc_id, _ in rows],
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 256), (1, 256), (2, 16), (3, 64)]
)
def test_components_match_brute_force_and_bucket_size_is_bounded(
    spark, monkeypatch, distance, bucket_rows
):
    split_results = []
    original_split = simhash._split_crowded
    monkeypatch.setattr(
        simhash,
        "_split_crowded",
        lambda *args: split_results.append(original_split(*args)) or split_results[0],
    )
    rng = random.Random(16)
    centre, chain = rng.getrandbits(64), [2**64 - 1]
    for _ in range(300):
        chain.append(flip_random_bits(rng, chain[-1], rng.randint(0, 4)))
    values = [
        0,
        *chain,
        *(flip_random_bits(rng, centre, rng.randint(2, 4)) for _ in range(500)),
    ]
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    fingerprints_df = frame(
        spark,
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
        FINGERPRINT_COLUMNS,
    )
    result_df = group_fingerprints(fingerprints_df, distance, bucket_rows)
    assert_rows(
        collect_rows(result_df, "doc_id", "component_id"),
        components(fingerprints, distance).items(),
    )
    assert (
        split_results[0].groupBy("bucket").count().agg(F.max("count")).first()[0]
        <= bucket_rows
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "a b c d", "A b\nc", prose(random.Random(17), 70_000)]
        )
    )
    result_df = group_near_duplicates(
        with_colliding_columns(documents(spark, rows), "fingerprint")
    )
    assert_rows(
        collect_rows(result_df, "doc_id", "fingerprint"),
        [(doc_id, to_signed_int64(reference_simhash(text))) for doc_id, text in rows],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (4, "same old text"),
        (2, "Same  old text"),
        (2, "Same  old text"),
        (5, None),
        (6, ""),
        (None, "x y"),
    ]
    docs_df = with_colliding_columns(
        documents(spark, rows).select("text", "doc_id"), "kept", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        collect_rows(deduplicated_df, "doc_id", "text"), [rows[1], rows[3], rows[5]]
    )


def test_query_matches_brute_force(spark):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in sample_rows("sf0.01", "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components(fingerprints, 2).items()
    ]
    assert_rows(
        collect_rows(queries.simhash_groups(spark, sample_data_dir("sf0.01"))), expected
    )
