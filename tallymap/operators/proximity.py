"""Exact proximity searches, implemented as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions import geo
from tallymap.operators.joins import crowded_buckets, join_buckets, join_by_key
from tallymap.session import shuffle_partitions

SPATIAL_AXES = ("x", "y", "z")
POINTS_PER_SHARD = 1024


def squared_distance(other: Column, axes: Sequence[str] = SPATIAL_AXES) -> Column:
    """Return the squared Euclidean distance from the row's point to the struct ``other``."""
    deltas = [other[axis] - F.col(axis) for axis in axes]
    return sum(delta * delta for delta in deltas)


def with_curve_neighbours(
    points: DataFrame, group_cols: Sequence[str], axes: Sequence[str], half_window: int
) -> DataFrame:
    """Add ``nearby``: the row's point and up to ``half_window`` points on each side of it in Z-order.

    These are approximate nearest neighbours, which give a cheap initial bound for an exact
    search. The curve is range-partitioned, so a hot group spans many tasks.
    """
    num_partitions = shuffle_partitions(points.sparkSession)
    curve_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy("_z")
        .rowsBetween(-half_window, half_window)
    )
    return (
        points.withColumn("_z", geo.z_order())
        .repartitionByRange(num_partitions, *group_cols, "_z")
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(num_partitions, "_range")
        .withColumn("nearby", F.collect_list(F.struct(*axes)).over(curve_window))
        .drop("_z", "_range")
    )


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    group_cols: Sequence[str],
    radius: float | str,
    axes: Sequence[str] = SPATIAL_AXES,
    shard_points: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Join each probe to the targets in its group within ``radius``, returned as the struct ``other``.

    ``radius`` is a positive number or a column of ``probes``. Each probe uses the grid whose cell size
    is the smallest power of two covering its search diameter, so it visits at most two cells per axis.
    Targets are indexed in every grid used by a probe in their group. Dense cells are split into
    shards processed by separate tasks. Both inputs are read more than once.
    """
    radius_col = F.col(radius) if isinstance(radius, str) else F.lit(radius)
    level = F.ceil(F.log2(2 * radius_col))
    cell_size = F.pow(2.0, "_level")
    probes = probes.withColumn("_level", level)
    entries = targets.select(
        *group_cols, F.struct(*targets.drop(*group_cols).columns).alias("other")
    )
    if isinstance(radius, str):
        grid_levels = probes.select(*group_cols, "_level").distinct()
        entries = join_by_key(entries, grid_levels, group_cols)
    else:
        entries = entries.withColumn("_level", level)

    cell_key = [*group_cols, "_level", *(f"_cell_{axis}" for axis in axes)]
    for axis in axes:
        first_cell, last_cell = (
            F.floor((F.col(axis) + sign * radius_col) / cell_size) for sign in (-1, 1)
        )
        probes = probes.withColumn(
            f"_cell_{axis}", F.explode(F.sequence(first_cell, last_cell))
        )
        entries = entries.withColumn(
            f"_cell_{axis}", F.floor(F.col("other")[axis] / cell_size)
        )

    return (
        join_buckets(
            probes, entries, cell_key, crowded_buckets(entries, cell_key, shard_points)
        )
        .where(squared_distance(F.col("other"), axes) <= radius_col * radius_col)
        .drop(*cell_key[len(group_cols) :])
    )


def distance_to_other() -> Column:
    return geo.great_circle_m(*map(F.col, ("lat", "lon", "other.lat", "other.lon")))
