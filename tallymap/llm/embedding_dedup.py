"""Near-duplicate detection for embeddings, using range search on a robust-pruned graph.

1. Identical vectors are deduplicated into one weighted node, and nodes are assigned to overlapping shards.
2. Each shard builds a graph (``vamana``), and each node's adjacency lists are merged across shards.
3. Each node queries its home cell using the merged lists, including the close neighbours they reference
   in other cells. Candidate matches are verified in double precision.
4. A fixed sample of nodes is compared against all rows by brute force, in tiles. If recall on that sample is
   too low, the search is retried with more overlap and a wider beam.

Tasks return link counts and a spanning forest rather than individual pairs. A cell with several parts is searched
one pair of parts at a time, so a huge group of near duplicates produces many small tasks instead of a skewed one.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import label_connected_components, offsets, to_unit_vectors
from tallymap.llm.components import assign_component_ids
from tallymap.llm.frames import salted_lookup_join
from tallymap.llm.vamana import BATCH_SIZE, RangeSearch, build_graph
from tallymap.llm.vector_shards import assign_overlapping_shards
from tallymap.operators.ranking import with_row_number
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import stage_table

_ATTEMPTS = 4
_LINKS = "id bigint, links bigint, nodes bigint, parent bigint"


@dataclass(frozen=True)
class GraphSettings:
    """Graph build and search settings. ``reach`` is the range search radius as a multiple of the link distance."""

    shard_rows: int = 4096
    overlap: float = 2.0
    degree: int = 24
    beam: int = 24
    alpha: float = 1.2
    reach: float = 1.5


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
    audit_every: Sequence[int] = (50, 10),
    min_recall: float = 0.95,
    exact: bool = False,
) -> tuple[DataFrame, float | None]:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row, along with the measured recall.

    Two rows are linked if they have the same non-null ``label`` and their ``embedding`` cosine similarity is at
    least ``threshold``. There are no false positives, but links may be missed unless ``exact`` is set to compare
    all pairs.

    Recall is measured by brute force on rows whose id is divisible by the first value in ``audit_every``, falling
    back to the next value if that sample has no links to other vectors. If no sample has any, recall is None.
    Raises ``RuntimeError`` if the measured recall is still below ``min_recall`` after widening the search.

    A component's id is its lowest ``vec_id``, and that row is kept. A row is never linked if its id
    is null, or its vector is null, zero, or has a null or non-finite element. Vectors of different dimensions
    are never linked. Duplicate rows count as separate vectors linked to each other. Empty input returns no
    rows, and other columns are ignored.
    """
    rows = stage_table(_with_vector_key(embeddings), "vectors")
    distinct = rows.where(F.col("key").isNotNull()).groupBy("key")
    audit_flags = F.array(
        *(F.bool_or(F.col("vec_id") % modulus == 0) for modulus in audit_every)
    ).alias("audited")
    first_id = F.min("vec_id").alias("first_id")
    n_rows = F.count("*").alias("n_rows")
    distinct = distinct.agg(first_id, n_rows, F.first("at").alias("at"), audit_flags)
    # Assign surrogate ids, since ``first_id`` is not unique if an input id has two different vectors.
    distinct = stage_table(
        with_row_number(distinct, [], ["first_id", "key"], "id"), "distinct-vectors"
    )
    nodes = distinct.select(
        "at.cell", "id", "at.vector", F.col("n_rows").alias("weight")
    )
    compare = partial(_in_tiles, distinct, settings.shard_rows)
    if exact:
        tile_links, links = _sum_link_counts(
            compare(F.lit(True), partial(_compare_tile, threshold=threshold), _LINKS)
        )
        return _build_row_results(rows, distinct, links, tile_links), 1.0

    ground_truth = _compute_ground_truth_links(compare, threshold, len(audit_every))
    for _ in range(_ATTEMPTS):
        tile_links, links = _sum_link_counts(_search(nodes, threshold, settings))
        recall = None if ground_truth is None else _compute_recall(links, ground_truth)
        if recall is None or recall >= min_recall:
            return _build_row_results(rows, distinct, links, tile_links), recall
        settings = replace(
            settings, overlap=2 * settings.overlap + 1, beam=2 * settings.beam
        )
    raise RuntimeError(
        f"the audited recall is {recall:.3f} after {_ATTEMPTS} attempts; raise the graph's degree"
    )


def _with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, a struct ``at`` of the blocking key (``cell``) and vector, and its hash as ``key``.

    ``at`` and ``key`` are null if the row cannot be linked.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    cell = F.to_json(F.struct("label", F.size(vector).alias("length")))
    cell_vector = F.when(is_valid, F.struct(cell.alias("cell"), vector.alias("vector")))
    return embeddings.select("vec_id", cell_vector.alias("at")).withColumn(
        "key", F.unhex(F.sha2(F.to_json("at"), 256))
    )


def _search(nodes: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Run the approximate range search, returning one row per tile and linked node.

    Each row has the number of linked input rows (``links``) and ``nodes``, and the spanning forest ``parent``.
    """
    radius = math.sqrt(2 - 2 * threshold)
    # Widen the range slightly to allow for single-precision rounding in the search.
    min_cosine = 1 - (settings.reach * radius) ** 2 / 2 - 1e-5
    shards = assign_overlapping_shards(
        nodes, settings.shard_rows, radius, settings.overlap
    )
    n_partitions = shuffle_partitions(nodes.sparkSession)

    def build_adjacency_lists(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        ids = shard["id"].to_numpy()
        vectors = to_unit_vectors(shard["vector"]).astype(np.float32)
        graph = build_graph(vectors, settings.degree, settings.beam, settings.alpha)
        is_close = np.column_stack(
            [
                np.einsum("ij,ij->i", vectors, vectors[dst]) >= min_cosine
                for dst in graph.T
            ]
        )
        adj_lists = {
            name: pa.ListArray.from_arrays(
                offsets(mask.sum(axis=1)).astype(np.int32), ids[graph[mask]]
            )
            for name, mask in (
                ("neighbours", graph >= 0),
                ("close", (graph >= 0) & is_close),
            )
        }
        return pa.table({"id": ids, **adj_lists})

    adjacency = stage_table(
        shards.select("cell", "part", "id", "vector", F.xxhash64("id").alias("draw"))
        .repartition(n_partitions, "cell", "part")
        .groupBy("cell", "part")
        .applyInArrow(
            build_adjacency_lists,
            "id bigint, neighbours array<bigint>, close array<bigint>",
        )
        .groupBy("id")
        .agg(
            *(
                F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
                for name in ("neighbours", "close")
            )
        ),
        "adjacency",
    )
    cross_cell_neighbours = (
        shards.where("home")
        .join(adjacency.select("id", F.explode("close").alias("other")), "id")
        .groupBy("cell", "parts", F.col("other").alias("id"))
        .agg(F.min("part").alias("part"))
        .join(shards, ["cell", "id"], "left_anti")
        .join(nodes.drop("cell"), "id")
    )
    each_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tile_keys = ["cell", "part", "asking_part"]
    graphs = (
        shards.drop("home")
        .unionByName(cross_cell_neighbours)
        .join(adjacency.drop("close"), "id")
    )
    graphs = graphs.withColumn("asking_part", each_part).repartition(
        n_partitions, *tile_keys
    )
    queries = (
        shards.where("home")
        .withColumnRenamed("part", "asking_part")
        .withColumn("part", each_part)
    )
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    queries = queries.toDF(*queries.columns).repartition(n_partitions, *tile_keys)

    def search_tile(asking: pa.Table, graph: pa.Table) -> pa.Table:
        graph = graph.sort_by("id")
        return _count_links(
            asking,
            graph,
            _iter_verified_blocks(asking, graph, threshold, min_cosine, settings.beam),
        )

    tiles = queries.groupBy(*tile_keys).cogroup(graphs.groupBy(*tile_keys))
    return tiles.applyInArrow(search_tile, _LINKS)


def _sum_link_counts(tile_links: DataFrame) -> tuple[DataFrame, DataFrame]:
    tile_links = stage_table(tile_links, "vector-links")
    return tile_links, tile_links.groupBy("id").agg(
        F.sum("links").alias("links"), F.sum("nodes").alias("nodes")
    )


def _count_links(
    asking: pa.Table, graph: pa.Table, blocks: Iterator[tuple]
) -> pa.Table:
    """Count each node's links in a tile. Only the query with the lower id reports a pair, so one tile counts it."""
    query_ids = asking["id"].to_numpy()
    node_ids = graph["id"].to_numpy()
    ids, inverse = np.unique(np.concatenate([query_ids, node_ids]), return_inverse=True)
    weights, link_counts, degrees = np.zeros((3, len(ids)), np.int64)
    weights[inverse] = np.concatenate(
        [asking["weight"].to_numpy(), graph["weight"].to_numpy()]
    )
    root = np.arange(len(ids))
    if len(asking) and len(graph):
        for query_idx, node_idx, is_linked in blocks:
            rows = inverse[query_idx]
            columns = inverse[len(query_ids) + node_idx]
            for src, dst, block in (
                (rows, columns, is_linked),
                (columns, rows, is_linked.T),
            ):
                link_counts[src] += block @ weights[dst]
                degrees[src] += block.sum(axis=1)
            root = _merge_components(root, rows, columns, is_linked)
    return pa.table(
        {"id": ids, "links": link_counts, "nodes": degrees, "parent": ids[root]}
    ).filter(degrees > 0)


def _iter_verified_blocks(
    asking: pa.Table, graph: pa.Table, threshold: float, floor: float, beam: int
) -> Iterator[tuple]:
    """Yield query indices in ``asking``, candidate indices in ``graph``, and a mask of verified links to higher ids."""
    query_ids = asking["id"].to_numpy()
    node_ids = graph["id"].combine_chunks()
    queries = to_unit_vectors(asking["vector"])
    vectors = to_unit_vectors(graph["vector"])
    adj_lists = graph["neighbours"].combine_chunks()
    self_idx, dst = (
        np.asarray(pc.index_in(ids, node_ids).fill_null(-1), int)
        for ids in (query_ids, adj_lists.flatten())
    )
    src = pc.list_parent_indices(adj_lists).to_numpy()
    index = RangeSearch(vectors.astype(np.float32), src[dst >= 0], dst[dst >= 0])
    for query_idx, node_idx in index.within(
        queries.astype(np.float32), self_idx, floor, beam
    ):
        has_higher_id = query_ids[query_idx, None] < node_ids.to_numpy()[node_idx]
        yield query_idx, node_idx, has_higher_id & (
            queries[query_idx] @ vectors[node_idx].T >= threshold
        )


def _merge_components(
    root: np.ndarray, rows: np.ndarray, columns: np.ndarray, is_linked: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's component after merging a block of links, without materializing all pairs.

    Each pass takes one cross-component link per row and column, which at least halves the components left to merge.
    """
    while (unmerged := is_linked & (root[rows, None] != root[columns])).any():
        row_idx = np.flatnonzero(unmerged.any(axis=1))
        col_idx = np.flatnonzero(unmerged.any(axis=0))
        src = rows[np.concatenate([row_idx, unmerged.argmax(axis=0)[col_idx]])]
        dst = columns[np.concatenate([unmerged.argmax(axis=1)[row_idx], col_idx])]
        root = label_connected_components(len(root), root[src], root[dst])[root]
    return root


def _in_tiles(
    distinct: DataFrame, block_rows: int, asks: Column, compare: Callable, schema: str
) -> DataFrame:
    """Apply ``compare`` to each block of query nodes (selected by ``asks``) paired with each block in the same cell."""
    nodes = distinct.select(
        "at.cell",
        "id",
        "at.vector",
        F.col("n_rows").alias("weight"),
        asks.alias("asks"),
    )
    sizes = nodes.groupBy(F.col("cell").alias("key"))
    sizes = sizes.agg(F.count("*").alias("n_rows"), F.count_if("asks").alias("asking"))
    with_sizes = salted_lookup_join(
        nodes, F.col("cell"), stage_table(sizes, "cell-sizes"), "size", F.col("id")
    )
    row_counts = {"block": F.col("size.n_rows"), "asking_block": F.col("size.asking")}
    block_counts = {
        name: F.ceil(count / block_rows) for name, count in row_counts.items()
    }

    def group_by_tile(rows: DataFrame, bucket_col: str, replica_col: str):
        tiled = rows.withColumn(
            bucket_col, F.pmod(F.xxhash64("id"), block_counts[bucket_col])
        )
        tiled = tiled.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), block_counts[replica_col] - 1))
        ).drop("size")
        tiled = tiled.toDF(*tiled.columns).repartition(
            shuffle_partitions(rows.sparkSession), "cell", *block_counts
        )
        return tiled.groupBy("cell", *block_counts)

    queries = with_sizes.where("asks")
    candidates = with_sizes.where(F.col("size.asking") > 0)
    tiles = group_by_tile(queries, "asking_block", "block").cogroup(
        group_by_tile(candidates, "block", "asking_block")
    )
    return tiles.applyInArrow(lambda left, right: compare(left, right), schema)


def _iter_exact_blocks(
    asking: pa.Table, rows: pa.Table, threshold: float, counts: Callable
) -> Iterator[tuple]:
    """Yield blocks like ``_iter_verified_blocks``, comparing all pairs whose ids satisfy the ``counts`` predicate."""
    if len(asking) and len(rows):
        queries = to_unit_vectors(asking["vector"])
        vectors = to_unit_vectors(rows["vector"])
        for query_idx in np.array_split(
            np.arange(len(asking)), math.ceil(len(asking) / BATCH_SIZE)
        ):
            pair_mask = counts(
                asking["id"].to_numpy()[query_idx, None], rows["id"].to_numpy()
            )
            yield query_idx, np.arange(len(rows)), pair_mask & (
                queries[query_idx] @ vectors.T >= threshold
            )


def _compare_tile(asking: pa.Table, rows: pa.Table, threshold: float) -> pa.Table:
    return _count_links(
        asking, rows, _iter_exact_blocks(asking, rows, threshold, np.less)
    )


def _compute_ground_truth_links(
    compare: Callable, threshold: float, n_samples: int
) -> DataFrame | None:
    """Return exact neighbour counts (``true_nodes``) for the first audit sample with any links, or None."""

    def count_neighbours(asking: pa.Table, rows: pa.Table) -> pa.Table:
        degrees = np.zeros(len(asking), np.int64)
        for query_idx, _, is_linked in _iter_exact_blocks(
            asking, rows, threshold, np.not_equal
        ):
            degrees[query_idx] = is_linked.sum(axis=1)
        return pa.table({"id": asking["id"], "nodes": degrees}).filter(degrees > 0)

    for sample_idx in range(n_samples):
        counts = compare(
            F.col("audited")[sample_idx], count_neighbours, "id bigint, nodes bigint"
        ).groupBy("id")
        ground_truth = stage_table(
            counts.agg(F.sum("nodes").alias("true_nodes")), "audit"
        )
        if not ground_truth.isEmpty():
            return ground_truth
    return None


def _compute_recall(links: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lower of micro- and macro-averaged recall, so large groups cannot mask misses in small ones."""
    n_found = F.coalesce("nodes", F.lit(0))
    recall = F.least(
        F.sum(n_found) / F.sum("true_nodes"),
        F.avg(n_found / F.col("true_nodes")),
        F.lit(1.0),
    )
    return ground_truth.join(links, "id", "left").agg(recall).first()[0]


def _build_row_results(
    rows: DataFrame, distinct: DataFrame, links: DataFrame, tile_links: DataFrame
) -> DataFrame:
    edges = tile_links.where(F.col("id") != F.col("parent")).select(
        F.col("id").alias("node"), "parent"
    )
    components = assign_component_ids(distinct.select("id", "first_id"), "id", edges)
    n_links = F.coalesce("links", F.lit(0)) + F.col("n_rows") - 1
    summary = distinct.join(components, "id").join(links, "id", "left")
    summary = stage_table(
        summary.select("key", "n_rows", "component_id", n_links.alias("n_links")),
        "vector-groups",
    )
    valid_rows = salted_lookup_join(
        rows.where(F.col("key").isNotNull()),
        F.col("key"),
        summary,
        "group",
        F.col("vec_id"),
    )
    invalid_rows = rows.where(F.col("key").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = valid_rows.select("vec_id", "group.n_links", "group.component_id").union(
        invalid_rows
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
