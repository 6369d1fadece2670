import random
import time
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymap.llm import queries
from tallymap.llm.flow import route
from tallymap.llm.mixing import allocate_capped_shares, plan_mix
from tests.llm.support import (
    assert_colliding_columns_preserved,
    frame,
    sample_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_rows, sample_data_dir

COLUMNS = {"doc_id": pa.int64(), "members": pa.list_(pa.string()), "tokens": pa.int64()}


def test_route_computes_min_cost_max_flow():
    rng = random.Random(4)
    for _ in range(60):
        adjacency = {supply: rng.sample("xyz", rng.randint(1, 2)) for supply in "abc"}
        quotas = {sink: rng.randint(0, 4) for sink in "xyz"}
        costs = {supply: sorted(rng.choices(range(9), k=3)) for supply in adjacency}
        arcs = [(supply, sink) for supply in adjacency for sink in adjacency[supply]]

        def score_flow(flow: dict) -> tuple:
            outflow, inflow = Counter(), Counter()
            for (supply, sink), amount in flow.items():
                outflow[supply] += amount
                inflow[sink] += amount
            feasible = max(outflow.values(), default=0) <= 3 and all(
                inflow[node] <= quotas[node] for node in quotas
            )
            return (
                feasible,
                outflow.total(),
                -sum(sum(costs[supply][: outflow[supply]]) for supply in outflow),
            )

        best_score = max(
            score_flow(dict(zip(arcs, amounts)))
            for amounts in product(range(4), repeat=len(arcs))
        )
        assert (
            score_flow(
                route(
                    [(cost, node, 1) for node in costs for cost in costs[node]],
                    adjacency,
                    quotas,
                )
            )
            == best_score
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    shares = allocate_capped_shares(
        100, {"a": 5, "b": 2, None: 1}, {"a": 10, "b": 50, None: 500, "unweighted": 9}
    )
    assert shares == {"a": 10, "b": 50, None: 40, "unweighted": 0}


def test_assigns_shared_documents_to_avoid_oversampling(spark):
    patterns = [["web"]] * 600 + [["news", "web", "web"]] * 200 + [["news"]] * 200
    docs_df = frame(
        spark,
        [(doc_id, pattern, 10) for doc_id, pattern in enumerate(patterns)],
        COLUMNS,
    )
    plan = plan_mix(docs_df, F.col("members"), F.col("tokens"), {"web": 6, "news": 4})
    assignments = Counter(
        collect_rows(plan.select(docs_df, F.col("members")), "members", "credited")
    )
    assert plan.sizes == {"web": 8000, "news": 4000}
    assert assignments == {
        (("web",), ("web",)): 600,
        (("news", "web", "web"), ("news",)): 200,
        (("news",), ("news",)): 200,
    }


def test_reports_shortfall_when_overlapping_sources_have_too_few_tokens(spark):
    docs_df = frame(spark, [(doc_id, ["a", "b"], 10) for doc_id in range(100)], COLUMNS)
    plan = plan_mix(
        docs_df,
        F.col("members"),
        F.col("tokens"),
        {"a": 1, "b": 1},
        budget=2,
        max_epochs=1.5,
    )
    assert (sum(plan.targets.values()), sum(plan.routed.values())) == (2000, 1500)
    assert Counter(collect_rows(plan.select(docs_df, F.col("members")), "copies")) == {
        (1,): 50,
        (2,): 50,
    }


def test_routes_all_overlaps_of_fourteen_sources_at_min_cost_within_time_limit():
    adjacency = {
        pattern: [bit for bit in range(14) if pattern >> bit & 1]
        for pattern in range(1, 2**14)
    }
    cost_tiers = [(cost, pattern, 14) for pattern in adjacency for cost in range(16)]
    quotas = {
        source: len(adjacency) * (21 if source % 2 else 3) for source in range(14)
    }
    start_time = time.process_time()
    flows = route(cost_tiers, adjacency, quotas)
    assert time.process_time() - start_time < 20
    outflow, inflow = Counter(), Counter()
    for (pattern, source), amount in flows.items():
        outflow[pattern] += amount
        inflow[source] += amount
    # Using the twelve cheapest tiers of every pattern gives the minimum cost for a flow of this size.
    assert inflow == quotas and set(outflow.values()) == {12 * 14}


def test_scales_to_high_cardinality_sources(spark):
    docs_df = spark.range(400_000).selectExpr(
        "id AS doc_id", "array(string(id % 200000)) AS members", "5L AS tokens"
    )
    plan = plan_mix(
        docs_df,
        F.col("members"),
        F.col("tokens"),
        lambda sources: dict.fromkeys(sources, 1),
        budget=1.5,
    )
    copies_df = (
        plan.select(docs_df, F.col("members"))
        .groupBy("members")
        .agg(F.sum("copies").alias("copies"))
    )
    assert collect_rows(copies_df.groupBy("copies").count()) == [(3, 200_000)]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, [None], 5),
        (None, ["a"], 5),
        (2, ["a"], None),
        (3, None, 5),
        (4, [], 5),
        (5, ["a"], 5),
        (5, ["a"], 5),
    ]
    docs_df = with_colliding_columns(
        frame(spark, [*rows, (6, ["silent"], 0)], COLUMNS), "copies"
    )
    plan = plan_mix(
        docs_df,
        F.col("members"),
        F.col("tokens"),
        {None: 1, "a": 1, "silent": 1},
        budget=9,
    )
    mixed_df = plan.mix(docs_df, F.col("members"))
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 2,
        None: 2,
        2: 2,
        5: 4,
    }
    assert_colliding_columns_preserved(plan.select(docs_df, F.col("members")))


def test_zero_token_documents_are_not_sampled_beyond_last_epoch(spark):
    docs_df = frame(
        spark, [(doc_id, ["a"], int(doc_id == 7)) for doc_id in range(200)], COLUMNS
    )
    for seed in range(2):
        plan = plan_mix(
            docs_df, F.col("members"), F.col("tokens"), {"a": 1}, budget=2, seed=seed
        )
        assert (
            collect_rows(plan.select(docs_df, F.col("members")), "copies")
            == [(2,)] * 200
        )


def test_query_meets_targets_regardless_of_partitioning(spark, configure):
    sample = sample_rows("sf0.01", "documents", "doc_id", "source", "text")
    doc_sources = {row[0]: row[1] for row in sample}
    doc_sizes = {row[0]: len(split_words(row[2])) for row in sample}
    source_sizes = Counter()
    for doc_id in doc_sizes:
        source_sizes[doc_sources[doc_id]] += doc_sizes[doc_id]
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(source_sizes))}
    targets = {
        name: 1.5 * source_sizes.total() * weights[name] / sum(weights.values())
        for name in source_sizes
    }
    while excess := sum(
        max(targets[name] - 2 * source_sizes[name], 0) for name in source_sizes
    ):
        uncapped_weight = sum(
            weights[name]
            for name in source_sizes
            if targets[name] < 2 * source_sizes[name]
        )
        for name in source_sizes:
            is_capped = targets[name] >= 2 * source_sizes[name]
            targets[name] = (
                2 * source_sizes[name]
                if is_capped
                else targets[name] + excess * weights[name] / uncapped_weight
            )

    rows = queries.source_mix(spark, sample_data_dir("sf0.01")).collect()
    assert len(rows) == len(sample)
    for name in source_sizes:
        source_rows = [row for row in rows if doc_sources[row.doc_id] == name]
        assert all(
            (row.size, row.source_size) == (doc_sizes[row.doc_id], source_sizes[name])
            for row in source_rows
        )
        assert all(
            row.target == pytest.approx(targets[name]) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    configure({"spark.sql.shuffle.partitions": "37"})
    assert sorted(
        queries.source_mix(spark, sample_data_dir("sf0.01")).collect()
    ) == sorted(rows)
