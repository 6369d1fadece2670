import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymap.llm import embedding_dedup, queries, vector_shards
from tallymap.llm.embedding_dedup import GraphSettings, group_similar_vectors
from tallymap.llm.vamana import (
    BATCH_SIZE,
    RangeSearch,
    build_graph,
    greedy_search,
    find_medoid,
    robust_prune,
)
from tallymap.llm.vector_shards import assign_overlapping_shards
from tests.llm.support import (
    frame,
    connected_components,
    sample_rows,
    with_colliding_columns,
)
from tests.support import assert_rows, collect_rows, sample_data_dir

COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_dedup(rows: list[tuple]) -> dict[int, tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        vec_id: (degree, component_ids[vec_id])
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    }


def clustered_rows() -> list[tuple]:
    """Generate isolated vectors, pairs above and below the threshold, and a near-duplicate cluster (a third of the rows)."""
    rng = np.random.default_rng(11)
    base_vectors = rng.normal(size=(700, 32))
    noisy_copies = base_vectors[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.05, 0.25, (300, 1)
    )
    cluster = rng.normal(size=32) + rng.normal(size=(500, 32)) * 0.08
    return [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(
            np.vstack([base_vectors, noisy_copies, cluster])
        )
    ]


def test_robust_prune_drops_candidate_occluded_by_closer_neighbor():
    angles = np.radians([0, 10, 20, -15])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        vectors, np.array([0]), np.array([[2, 0, 1, -1, 3, 1]]), 3, 1.2
    ).tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoid_finds_target_without_full_scan():
    vectors = normalize_rows(np.random.default_rng(12).normal(size=(2000, 32))).astype(
        np.float32
    )
    graph = build_graph(vectors, degree=24, beam=24, alpha=1.2)
    visited = greedy_search(
        vectors, graph, vectors[:200], np.full((200, 1), find_medoid(vectors)), 24
    )
    assert graph.shape == (2000, 24) and visited.shape[1] < 60
    assert (visited == np.arange(200)[:, None]).any(axis=1).mean() >= 0.97


def test_range_search_traverses_cluster_once_per_batch_and_skips_isolated_vectors():
    vectors = normalize_rows(
        np.array([vector for _, vector, _ in clustered_rows()])
    ).astype(np.float32)
    graph = build_graph(vectors, degree=24, beam=24, alpha=1.2)
    search = RangeSearch(vectors, np.nonzero(graph >= 0)[0], graph[graph >= 0])
    batches = list(
        search.within(vectors, np.arange(len(vectors)), floor=0.955, beam=24)
    )
    query_ids, candidate_ids = map(np.concatenate, zip(*batches))
    assert len(query_ids) == len(set(query_ids)) and not set(range(300, 700)) & {
        *query_ids,
        *candidate_ids,
    }
    cluster_candidates = [
        nodes.tolist()
        for batch_query_ids, nodes in batches
        if batch_query_ids[0] >= 1000
    ]
    assert cluster_candidates == [list(range(1000, 1500))] * math.ceil(500 / BATCH_SIZE)
    assert not list(search.within(-vectors[:3], np.full(3, -1), floor=0.955, beam=24))


def test_long_chain_in_one_batch_splits_into_components_at_gaps(spark):
    angle_steps = np.where(np.arange(30) % 10 == 0, 0.22, 0.18)
    ids = np.random.default_rng(13).permutation(30).tolist()
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)], 0)
        for vec_id, angle in zip(ids, np.cumsum(angle_steps))
    ]
    groups_df, _ = group_similar_vectors(frame(spark, rows, COLUMNS))
    actual = {
        row.vec_id: (row.n_links, row.component_id) for row in groups_df.collect()
    }
    assert (
        actual == brute_force_dedup(rows)
        and len({component for _, component in actual.values()}) == 3
    )


def test_shards_are_bounded_and_overlap(spark):
    nodes_df = frame(spark, clustered_rows(), COLUMNS).select(
        F.lit("all").alias("cell"),
        F.col("vec_id").alias("id"),
        F.col("embedding").alias("vector"),
    )
    shards_df = assign_overlapping_shards(
        nodes_df, shard_rows=150, radius=0.2, overlap=2
    )
    assert (
        shards_df.groupBy("cell", "part").count().agg(F.max("count")).first()[0] <= 180
    )
    assert collect_rows(shards_df.where("home"), "id") == collect_rows(nodes_df, "id")
    assert shards_df.count() > 1500 and shards_df.agg(F.max("parts")).first()[0] > 1


def test_replication_across_cell_boundaries_is_limited_by_remaining_margin(spark):
    replicas_df = frame(spark, clustered_rows()[:700], COLUMNS).selectExpr(
        "'all' AS cell",
        "vec_id AS id",
        "embedding AS vector",
        "false AS home",
        "700L AS parent_rows",
    )
    margin = 2 * 0.2 / math.sqrt(32)
    full_margin_count, half_margin_count, no_margin_count = (
        vector_shards._split_cells(
            replicas_df.withColumn("spent", F.lit(used_fraction * margin)), 150, 0.2, 2
        ).count()
        for used_fraction in (0, 0.5, 1)
    )
    assert full_margin_count > half_margin_count > no_margin_count == 700


def test_sharded_search_has_high_recall_and_no_false_positives(spark):
    rows = clustered_rows()
    groups_df, recall = group_similar_vectors(
        frame(spark, rows, COLUMNS), settings=GraphSettings(shard_rows=200)
    )
    actual = groups_df.collect()
    expected = brute_force_dedup(rows)
    assert len(actual) == len(rows) and recall >= 0.95
    assert all(row.n_links <= expected[row.vec_id][0] for row in actual)
    assert all(
        expected[row.component_id][1] == expected[row.vec_id][1] for row in actual
    )
    assert sum(
        (row.n_links, row.component_id) == expected[row.vec_id] for row in actual
    ) >= 0.99 * len(rows)


def test_failed_recall_check_retries_with_wider_beam_then_raises(spark, monkeypatch):
    beam_widths = []

    def return_no_matches(nodes_df, threshold, settings):
        beam_widths.append(settings.beam)
        return spark.createDataFrame(
            [], "id bigint, links bigint, nodes bigint, parent bigint"
        )

    monkeypatch.setattr(embedding_dedup, "_search", return_no_matches)
    with pytest.raises(RuntimeError, match="recall is 0.000"):
        group_similar_vectors(
            frame(spark, [(10, [1, 0], 0), (2, [1, 0.01], 0), (50, [0, 1], 0)], COLUMNS)
        )
    assert beam_widths == [24, 48, 96, 192]
    _, recall = group_similar_vectors(
        frame(spark, [(1, [1, 0], 0), (2, [1, 0.01], 0), (50, [0, 1], 0)], COLUMNS)
    )
    assert recall is None


def test_exact_mode_and_ground_truth_match_brute_force_with_small_tiles(
    spark, monkeypatch
):
    rows, captured_dfs = clustered_rows(), []
    expected = brute_force_dedup(rows)
    original_in_tiles = embedding_dedup._in_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_in_tiles",
        lambda *args: captured_dfs.append(args[0]) or original_in_tiles(*args),
    )
    groups_df, _ = group_similar_vectors(
        frame(spark, rows, COLUMNS), settings=GraphSettings(shard_rows=200), exact=True
    )
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in groups_df.collect()
    } == expected
    ground_truth_df = embedding_dedup._compute_ground_truth_links(
        partial(original_in_tiles, captured_dfs[0], 20), 0.98, 1
    ).join(captured_dfs[0], "id")
    expected_sample = [
        (vec_id, degree)
        for vec_id, (degree, _) in expected.items()
        if vec_id % 50 == 0 and degree
    ]
    assert_rows(
        collect_rows(ground_truth_df, "first_id", "true_nodes"), expected_sample
    )


def test_handles_invalid_vectors_nulls_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    isolated_rows = [
        (100 + 10 * copy + i, vector, 1)
        for copy in (0, 1)
        for i, vector in enumerate(invalid_vectors)
    ]
    isolated_rows += [
        (20, [1, 0], None),
        (21, [1, 0], None),
        (22, [1, 0], 2),
        (23, [1, 0, 0], 1),
        (None, [1, 0], 1),
    ]
    connected_rows = [
        (3, [1, 0], 1),
        (4, [1e200, 0], 1),
        (2, [1, 0.17], 1),
        (1, [1, 0.35], 1),
        (1, [1, 0.35], 1),
    ]
    groups_df, _ = group_similar_vectors(
        with_colliding_columns(
            frame(spark, isolated_rows + connected_rows, COLUMNS), "kept", "vector"
        )
    )
    expected_connected = [
        (3, 2, 1, False),
        (4, 2, 1, False),
        (2, 4, 1, False),
        (1, 2, 1, True),
        (1, 2, 1, True),
    ]
    assert_rows(
        collect_rows(groups_df),
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
        + expected_connected,
    )


def test_query_matches_brute_force(spark):
    expected = brute_force_dedup(sample_rows("sf0.1", "embeddings", *COLUMNS))
    actual = queries.embedding_groups(spark, sample_data_dir("sf0.1")).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected
