"""Partition vectors into overlapping shards of bounded size by recursively splitting oversized clusters.

Each vector has one primary cell and is replicated to every cell whose cumulative boundary distance is
within a margin. The margin is shared across all levels; otherwise replication would compound with depth.
A cell that clustering cannot shrink, such as a large group of near-duplicates, is hash-partitioned.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import to_unit_vectors
from tallymap.llm.frames import salted_lookup_join
from tallymap.storage.scratch import stage_table

_MAX_FAN_OUT = 64
_SAMPLE_PER_CENTRE = 64
_LLOYD_STEPS = 8
# A cell that retains more than this fraction of its parent's rows is not split again.
_MAX_SPLIT_SIZE_RATIO = 0.8


def assign_overlapping_shards(
    nodes: DataFrame, shard_rows: int, radius: float, overlap: float
) -> DataFrame:
    """Assign rows of ``cell``, ``id``, ``vector`` and ``weight`` to overlapping subcells of their ``cell``.

    The result has one row per node and assigned cell. ``home`` flags the node's primary cell, ``parts`` is the
    cell's number of hash partitions (each at most about ``shard_rows`` rows), and ``part`` is the node's partition.

    A step of length ``radius`` in a random direction moves about ``radius / sqrt(dimensions)`` towards a
    boundary. The replication margin is ``overlap`` times that. A vector is never replicated across a boundary
    farther away than ``radius``, since no vector on the other side can be in range.
    """
    cell_size = F.col("size.n_rows")
    members = nodes.withColumns(
        {
            "home": F.lit(True),
            "spent": F.lit(0.0),
            "parent_rows": F.lit(None).cast("long"),
        }
    )
    shards = None
    while True:
        cell_sizes = members.groupBy(F.col("cell").alias("key")).agg(
            F.count("*").alias("n_rows"), F.first("parent_rows").alias("parent_rows")
        )
        has_shrunk = F.coalesce(
            F.col("n_rows") <= _MAX_SPLIT_SIZE_RATIO * F.col("parent_rows"), F.lit(True)
        )
        cell_sizes = stage_table(
            cell_sizes.withColumn(
                "splits", (F.col("n_rows") > shard_rows) & has_shrunk
            ),
            "cell-sizes",
        )
        with_sizes = salted_lookup_join(
            members, F.col("cell"), cell_sizes, "size", F.col("id")
        )

        n_parts = F.ceil(cell_size / shard_rows)
        part = F.pmod(F.xxhash64("cell", "id"), n_parts)
        leaf_members = with_sizes.where(~F.col("size.splits"))
        leaf_members = leaf_members.select(
            *nodes.columns, "home", n_parts.alias("parts"), part.alias("part")
        )
        shards = leaf_members if shards is None else shards.union(leaf_members)
        if cell_sizes.where("splits").isEmpty():
            return stage_table(shards, "vector-shards")
        oversized = with_sizes.where("size.splits").select(
            *nodes.columns, "home", "spent", cell_size.alias("parent_rows")
        )
        members = stage_table(
            _split_cells(
                stage_table(oversized, "large-cells"), shard_rows, radius, overlap
            ),
            "cells",
        )


def _split_cells(
    members: DataFrame, shard_rows: int, radius: float, overlap: float
) -> DataFrame:
    """Fit each cell's centroids on a bounded sample, and assign its members to subcells in slices of bounded size."""
    n_slices = F.ceil(F.col("parent_rows") / shard_rows)
    fan_out = F.least(3 * n_slices, F.lit(_MAX_FAN_OUT))

    def fit_cell_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        centroids = _fit_centroids(
            to_unit_vectors(sample["vector"]), sample["fan_out"][0].as_py(), radius
        )
        return sample.select(["cell", "parent_rows"])[:1].append_column(
            "centres", pa.array([centroids.tobytes()])
        )

    def assign_subcells(rows: pa.Table, centroid_table: pa.Table) -> pa.Table:
        rows = rows.drop_columns("slice")
        if not len(rows):
            return rows
        vectors = to_unit_vectors(rows["vector"])
        centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        similarity = vectors @ centroids.T
        nearest = similarity.argmax(axis=1)
        centroid_dist = np.linalg.norm(
            centroids[:, None] - centroids[None], axis=2
        ) + np.eye(len(centroids))
        boundary_dist = (
            similarity.max(axis=1, keepdims=True) - similarity
        ) / centroid_dist[nearest]
        cumulative_dist = rows["spent"].to_numpy()[:, None] + boundary_dist
        row, child = np.nonzero(
            (boundary_dist <= radius)
            & (cumulative_dist <= overlap * radius / np.sqrt(vectors.shape[1]))
        )
        rows = rows.take(row)
        updated_cols = {
            "cell": pc.binary_join_element_wise(
                rows["cell"], pa.array(child).cast(pa.string()), "/"
            ),
            "home": pc.and_(rows["home"], pa.array(child == nearest[row])),
            "spent": cumulative_dist[row, child],
        }
        return pa.table(
            {name: updated_cols.get(name, rows[name]) for name in rows.column_names}
        )

    centroids = (
        members.withColumns({"draw": F.xxhash64("id", "cell"), "fan_out": fan_out})
        .where(F.pmod("draw", "parent_rows") < fan_out * _SAMPLE_PER_CENTRE)
        .groupBy("cell")
        .applyInArrow(
            fit_cell_centroids, "cell string, parent_rows bigint, centres binary"
        )
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    )
    member_slices = members.withColumn(
        "slice", F.pmod(F.xxhash64("id"), n_slices)
    ).groupBy("cell", "slice")
    return member_slices.cogroup(centroids.groupBy("cell", "slice")).applyInArrow(
        assign_subcells, members.schema
    )


def _fit_centroids(sample: np.ndarray, n_clusters: int, radius: float) -> np.ndarray:
    """Run spherical k-means, then deduplicate centroids within ``radius`` to keep near-duplicate vectors together."""
    centroids = sample[:n_clusters]
    for _ in range(_LLOYD_STEPS):
        # Start from a tiny multiple of the previous centroid so that an empty cluster keeps its position.
        sums = 1e-6 * centroids
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    too_close = np.tril(
        np.linalg.norm(centroids[:, None] - centroids[None], axis=2) < radius, -1
    )
    return centroids[~too_close.any(axis=1)]
