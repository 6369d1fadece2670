import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallymap.llm import queries, substring_dedup
from tallymap.llm.anchors import build_anchored_runs
from tallymap.llm.arrays import byte_words, offsets, concat_ranges, unpack
from tallymap.llm.substring_dedup import remove_repeated_substrings
from tallymap.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    sample_rows,
    with_colliding_columns,
)
from tests.support import assert_rows, collect_rows, sample_data_dir


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_doc_ids.setdefault(data[start : start + length], doc_id)
    expected = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                deduplicated,
            )
        )
    return expected


def corpus() -> list[tuple]:
    rng = random.Random(18)
    source = prose(rng, 400)
    substrings = [
        source[(start := rng.randrange(2000)) : start + rng.randrange(40, 90)]
        for _ in range(450)
    ]
    texts = [prose(rng, 3).join(substrings[i::150]) for i in range(150)]
    texts += [
        f"{prose(rng, 9)} a footer that a third of all the documents in here carry {n}"
        for n in range(90)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab" * 500,
        "\x00" * 70,
        "\x00" * 60,
        source[:30],
        source[30:60],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000) + source,
        (repeated_text := prose(rng, 30)) + repeated_text,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    unrelated_row = (2**62, prose(rng, 40))
    return [*rows, rows[0], unrelated_row, unrelated_row, (None, source)]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"x",
        b"\x00" * 200,
        b"abc" * 300,
        bytes(random.Random(19).choices(b"\x00a\xff", k=300)) * 4 + b"\x00\x00",
        prose(random.Random(20), 400).encode(),
    ],
    ids=["empty", "one byte", "zeros", "periodic", "long repeats", "prose"],
)
def test_concatenated_buckets_form_suffix_array(text):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(np.arange(len(text)), 128)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= 400


@pytest.mark.parametrize("length", [8, 9, 50, 51, 300])
def test_each_window_has_one_route_determined_by_content(length):
    texts = [(text or "").encode() for _, text in corpus()]
    data = b"".join(texts)
    bounds = offsets([len(text) for text in texts])
    runs = build_anchored_runs(
        byte_words(np.frombuffer(data, np.uint8)), bounds, length
    )
    starts = concat_ranges(runs.start, runs.windows).tolist()
    routes = np.repeat(runs.route, runs.windows).tolist()
    assert starts == [
        start
        for low, high in zip(bounds, bounds[1:])
        for start in range(low, high - length + 1)
    ]
    route_by_window = {}
    assert all(
        route_by_window.setdefault(data[start : start + length], route) == route
        for start, route in zip(starts, routes)
    )


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (50, {}),
        (50, {"block_bytes": 9000, "bucket_suffixes": 64, "crowded_anchor": 6}),
        (9, {"block_bytes": 50_000}),
        (50, {"block_bytes": 14_000, "crowded_anchor": 6, "fan_out": 3}),
    ],
    ids=[
        "one block",
        "many blocks and crowded anchors",
        "short windows",
        "two levels of relays",
    ],
)
def test_results_match_brute_force(spark, length, options):
    result_df = remove_repeated_substrings(
        with_colliding_columns(documents(spark, corpus()), "kept"), length, **options
    )
    assert_rows(collect_rows(result_df), brute_force_dedup(corpus(), length))


@pytest.mark.parametrize("n_blocks", [1, 200, 2049, 50_000, 100_000, 25_000_000])
def test_routing_respects_fan_out_limit_for_any_block_count(n_blocks):
    n_shards, spans = substring_dedup._plan_routing(n_blocks, 2048)
    assert n_blocks <= n_shards <= 1.05 * n_blocks and len(spans) <= 3
    assert all(
        parent_span // child_span <= 2048
        for parent_span, child_span in zip([n_shards, *spans], spans)
    )


def test_relays_deduplicate_passage_shared_by_all_blocks():
    steps = substring_dedup._DedupSteps(
        50, *substring_dedup._plan_routing(64, 4), bucket_suffixes=64, crowded_anchor=6
    )
    text = np.frombuffer(
        b"a footer that every one of the blocks holds, twice", np.uint8
    )
    zero = np.zeros(1, np.int64)
    footers = (
        substring_dedup._Passages(text, zero, zero + 1, zero + 100 - n, zero + 27, zero)
        for n in range(64)
    )
    messages = pa.concat_tables(
        steps._passage_letters(pa.array([n]), footer, 0)
        for n, footer in enumerate(footers)
    )
    for hop in (1, 2):
        groups = [
            messages.filter(pc.field("shard") == relay)
            for relay in messages["shard"].unique()
        ]
        assert set(map(len, groups)) == {4}
        messages = pa.concat_tables(
            steps.relay_passages(group, hop) for group in groups
        )
    assert (
        messages["shard"].to_pylist() == [27] * 4
        and unpack(messages["ids"], np.int64)[0].min() == 37
    )


def test_query_matches_brute_force_and_scans_input_once(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            sample_rows("sf0.001", "documents", "doc_id", "text"), 50
        )
    ]
    result_df = queries.deduplicated_substrings(spark, sample_data_dir("sf0.001"))
    assert_rows([tuple(row) for row in result_df.collect()], expected)
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
