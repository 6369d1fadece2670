import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymap.llm import queries, queries_sql
from tallymap.llm.collocations import (
    select_top_collocations,
    find_frequent_phrases,
    score_collocations,
)
from tallymap.llm.heavy_hitters import HeavyHitterSearch, FrequencySummary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    frame,
    prose,
    with_colliding_columns,
)
from tests.support import assert_rows, collect_rows, sample_data_dir

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_all(rows: list[tuple]) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWERCASE_TABLE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(5)
            )
            counts.update(
                (lang or "und", " ".join(words[start:end]))
                for start, end in spans
                if end <= len(words)
            )
    return counts


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Generate synthetic texts: a third share one phrase, and one is far longer than a window."""
    rng = random.Random(4)
    separators = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b", "\u00a0"]
    rows = [
        (rng.choice(["en", "de", None, "und"]), text) for text in EDGE_CASE_TEXTS * 9
    ]
    for i in range(240):
        text = "".join(
            rng.choice(["a", "A", "b", "É", "é", "c-d", "🙂"]) + rng.choice(separators)
            for _ in range(30)
        )
        rows.append(
            (
                rng.choice(["en", "de", None]),
                text + prose(rng, 20) + " New York City" * (i % 3 == 0),
            )
        )
    return [
        *rows,
        rows[-1],
        ("en", prose(rng, 4000) + " la" * 500 + " " * 900 + "x" * 900),
    ]


@pytest.mark.parametrize(
    "costs",
    [
        {},
        {
            "window_bytes": 300,
            "task_counters": 1000,
            "fan_out": 3,
            "max_filter_bytes": 64,
        },
    ],
    ids=["plain", "small windows, relays and a full filter"],
)
def test_counts_match_brute_force_regardless_of_tuning(spark, corpus, costs):
    docs_df = with_colliding_columns(
        frame(spark, corpus, {"lang": pa.string(), "text": pa.string()}).repartition(3),
        "phrase",
    )
    expected = [(*key, count) for key, count in count_all(corpus).items() if count >= 4]
    assert_rows(
        collect_rows(find_frequent_phrases(docs_df, min_count=4, **costs)), expected
    )


def test_scores_subsumption_and_ranks_match_brute_force_without_int64_overflow(
    spark, corpus
):
    counts = {
        key: count * 10**14 + count % 3
        for key, count in count_all(corpus).items()
        if count >= 4
    }
    candidates = [key for key in counts if " " in key[1]]
    scored = []
    for lang, phrase in candidates:
        words, freq = phrase.split(" "), counts[lang, phrase]
        split_counts = [
            (counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])
            for k in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * freq // sum(pair))
        containing_phrases = (
            other
            for other_lang, other in candidates
            if other_lang == lang and other != phrase and f" {phrase} " in f" {other} "
        )
        if all(100 * counts[lang, other] < 80 * freq for other in containing_phrases):
            scored.append(
                (
                    lang,
                    -(2_000_000 * freq // (left + right)),
                    -freq,
                    phrase.encode(),
                    left,
                    right,
                )
            )
    expected = [
        (
            lang,
            rank,
            phrase.decode(),
            -neg_freq,
            left,
            right,
            counts[lang, ""],
            -neg_score,
        )
        for group in ("de", "en", "und")
        for rank, (lang, neg_score, neg_freq, phrase, left, right) in enumerate(
            sorted(row for row in scored if row[0] == group), 1
        )
        if rank <= 60
    ]
    phrases_df = spark.createDataFrame(
        [(*key, n) for key, n in counts.items()],
        "group string, phrase string, count long",
    )
    top_df = select_top_collocations(score_collocations(phrases_df), 60)
    columns = [
        "group",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "total_words",
        "score",
    ]
    assert_rows(collect_rows(top_df, *columns), expected)
    assert {row[2] for row in expected} & {"new york city", "new york"} == {
        "new york city"
    }


def test_summaries_retain_heavy_hitters_regardless_of_merge_order():
    rng = np.random.default_rng(3)
    stream, threshold = rng.zipf(1.2, 30_000), 40
    summaries = []
    for partition in np.array_split(stream, 25):
        summaries.append(FrequencySummary(len(stream) // threshold + 1))
        summaries[-1].merge(partition, np.ones_like(partition))
    while len(summaries) > 1:
        other = summaries.pop(rng.integers(len(summaries)))
        summaries[rng.integers(len(summaries))].merge(
            other.items, other.counts, other.error
        )
    (merged,), exact_counts = summaries, Counter(stream.tolist())
    estimated_counts = dict(zip(merged.items.tolist(), merged.counts.tolist()))
    assert (
        len(estimated_counts) <= merged.capacity < len(exact_counts) / 5
        and 0 < merged.error < threshold
    )
    assert all(
        0 <= count - estimated_counts.get(item, 0) <= merged.error
        for item, count in exact_counts.items()
    )
    assert {item for item, count in exact_counts.items() if count >= threshold} <= set(
        merged.may_reach(threshold).tolist()
    )


def test_multilevel_merge_keeps_items_seen_once_per_task_and_prunes_rare_items(spark):
    search = HeavyHitterSearch(
        threshold=6, n_partitions=10, fan_out=3, buffer_items=500
    )
    hashes_df = spark.range(60_000, numPartitions=6).selectExpr(
        "xxhash64(if(id % 10000 < 50, id % 10000, id)) AS hash"
    )
    candidates = search.candidates(
        hashes_df,
        lambda batches: (batch["hash"].to_numpy().view(np.uint64) for batch in batches),
    )
    items = search.items(hashes_df.toArrow()["hash"].to_numpy().view(np.uint64))
    candidates = {item for (item,) in candidates.collect()}
    assert set(items[:50].tolist()) <= candidates and len(candidates) < 100
    assert search.spans() == [9, 3, 1] and HeavyHitterSearch(30, 10**6).spans() == [
        1024,
        1,
    ]


def test_query_matches_reference_sql(spark, corpus_dir, tmp_path):
    edge_case_docs = pq.read_table(f"{corpus_dir}/documents.parquet")[
        -len(EDGE_CASE_TEXTS) :
    ]
    sample_docs = pq.read_table(f"{sample_data_dir('sf0.01')}/documents.parquet")
    pq.write_table(
        pa.concat_tables([sample_docs, *[edge_case_docs] * 30]),
        tmp_path / "documents.parquet",
    )
    result_df = queries.phrase_collocations(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.PHRASE_COLLOCATIONS, str(tmp_path))
    assert {dtype for _, dtype in result_df.dtypes} == {
        "string",
        "bigint",
    } and result_df.where("lang = 'und'").count() > 2
