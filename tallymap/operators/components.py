"""Connected components of a graph with numeric node ids.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in the longest path
length. Each step is an aggregation and a join, so a node's neighbours are never collected in one
task. Between iterations, each task contracts its local edges, which resolves most components at once.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import join_by_key
from tallymap.storage.scratch import materialize

_EDGE_SCHEMA = "node bigint, parent bigint"
_BATCHES_PER_CONTRACTION = 100


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, locality_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``component``, the minimum node id in the connected component of ``node_col``.

    ``edges`` has the columns ``node`` and ``parent``; either may hold the larger id. Edges with equal
    ``locality_cols`` values are likely to be connected, so they are co-located for the first contraction.
    """
    partitioned = edges.repartitionByRange(*locality_cols, "node").sortWithinPartitions(
        *locality_cols, "node"
    )
    contracted = _contract_graph(partitioned)
    while not _is_star_forest(contracted):
        contracted = _contract_graph(_small_star(_large_star(contracted)))
    roots = contracted.select(
        F.col("node").alias(node_col), F.col("parent").alias("component")
    )
    return nodes.join(roots, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Return a graph with the same connectivity in which every edge points to a lower node id."""
    return materialize(
        edges.select("node", "parent")
        .mapInArrow(_contract_batches, _EDGE_SCHEMA)
        .distinct()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_by_key(edges, min_parents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_by_key(edges, _get_min_parents(edges), ["node"])
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    return (
        edges.unpivot([], ["node", "parent"], "role", "id")
        .groupBy("id")
        .agg(
            F.bool_or(F.col("role") == "node").alias("has_parent"),
            F.count("*").alias("links"),
        )
        .where(F.col("has_parent") & (F.col("links") > 1))
        .isEmpty()
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks, linking each node to the minimum id reachable within its chunk."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        has_parent = ids[root] != ids
        yield pa.record_batch(
            {"node": ids[has_parent], "parent": ids[root][has_parent]}
        )
