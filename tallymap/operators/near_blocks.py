"""Compute sums and graph edges over all pairs of nearby sites, without materializing a row per pair.

Sites are assigned to grid cells several radii wide and replicated to the neighbouring cells within their
radius. Each cell forms one block; dense cells are split into compact blocks of bounded size. A task holds
one block's home (non-replicated) sites and streams the other blocks, computing one distance matrix at a
time. Bounding boxes resolve most block pairs up front: a block outside the radius is pruned, and one
entirely inside it is sent as a summary.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymap.functions import geo
from tallymap.operators.joins import crowded_buckets, join_buckets, join_by_key
from tallymap.operators.ranking import with_row_number
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import materialize, stage_table

SITES_PER_BLOCK = 1024

_CELL_SIZE_IN_RADII = 6
_OUTPUT_BATCH_ROWS = 10_000
# Tolerance for bounding box comparisons, well above any floating-point rounding error.
_BOX_MARGIN_M = 1e-6


def compute_neighbourhood_sums(
    sites: DataFrame,
    group_cols: Sequence[str],
    metres: float,
    tapered: bool,
    block_sites: int = SITES_PER_BLOCK,
) -> DataFrame:
    """Compute the ``total`` per ``site`` and ``option`` over sites in the same group closer than ``metres``.

    ``sites`` needs a numeric ``site`` id, ``lat``, ``lon`` and ``values``, an array of structs with a unique
    string ``option`` and a double ``value``. A site counts as its own neighbour, and zero totals are omitted.
    If ``tapered``, weights decay linearly with distance from 1 to 0.
    """
    blocks = _build_task_blocks(
        sites,
        group_cols,
        metres,
        block_sites,
        ["site", "values"],
        None if tapered else _merge_site_values,
    )
    tile_fn = partial(_compute_tile_sums, metres=metres, tapered=tapered)
    return _map_tiles(
        blocks,
        tile_fn,
        {"site": pa.int64(), "option": pa.string(), "total": pa.float64()},
    )


def build_spanning_edges(
    sites: DataFrame,
    group_cols: Sequence[str],
    metres: float,
    block_sites: int = SITES_PER_BLOCK,
) -> DataFrame:
    """Build ``node`` to ``parent`` edges that connect nodes with any sites closer than ``metres``.

    Each site belongs to a ``node``. A task emits at most one edge per node, and skips distance
    calculations between nodes it has already connected.
    """
    blocks = _build_task_blocks(
        sites, group_cols, metres, block_sites, ["node"], _deduplicate_by_node
    )
    return _map_tiles(
        blocks,
        partial(_compute_tile_edges, metres=metres),
        {"node": pa.int64(), "parent": pa.int64()},
    )


def _merge_site_values(sites: Column) -> Column:
    """Collapse ``sites`` into a single site holding the total for each option."""
    values = F.flatten(sites["values"])

    def sum_option(option: Column) -> Column:
        option_values = F.filter(
            values, lambda entry: entry["option"].eqNullSafe(option)
        )["value"]
        return F.struct(
            option.alias("option"),
            F.aggregate(option_values, F.lit(0.0), lambda acc, x: acc + x).alias(
                "value"
            ),
        )

    return F.array(
        sites[0].withField(
            "values", F.transform(F.array_distinct(values["option"]), sum_option)
        )
    )


def _deduplicate_by_node(sites: Column) -> Column:
    nodes = sites["node"]
    return F.transform(
        F.array_distinct(nodes), lambda node: sites[F.array_position(nodes, node) - 1]
    )


def _build_task_blocks(
    sites: DataFrame,
    group_cols: Sequence[str],
    metres: float,
    block_sites: int,
    fields: Sequence[str],
    summarize: Callable[[Column], Column] | None,
) -> DataFrame:
    """Return blocks of ``sites`` clustered by ``tile``, each tile's own block first and flagged by ``opens``."""
    cell_size = _CELL_SIZE_IN_RADII * metres
    axes = geo.cartesian()
    entries = sites.withColumns(axes)
    is_home_cell = F.lit(True)
    for axis in axes:
        first_cell, last_cell = (
            F.floor((F.col(axis) + sign * metres) / cell_size) for sign in (-1, 1)
        )
        entries = entries.withColumn(
            f"cell_{axis}", F.explode(F.sequence(first_cell, last_cell))
        )
        is_home_cell &= F.col(f"cell_{axis}") == F.floor(F.col(axis) / cell_size)
    cell_key = [*group_cols, *(f"cell_{axis}" for axis in axes)]
    entries = entries.select(
        *cell_key,
        "lat",
        "lon",
        F.struct(*axes, is_home_cell.alias("home"), *fields).alias("entry"),
    )
    dense_cells = materialize(crowded_buckets(entries, cell_key, block_sites))
    tiles = (
        join_by_key(entries, dense_cells, cell_key, "anti")
        .groupBy(*cell_key)
        .agg(F.collect_list("entry").alias("sites"))
        .withColumns({"task": F.lit(0), "opens": F.lit(True)})
    )
    if not dense_cells.isEmpty():
        blocks = _split_cells_into_blocks(
            join_by_key(entries, dense_cells, cell_key, "semi"), cell_key, block_sites
        )
        tiles = tiles.unionByName(
            _join_nearby_blocks(blocks, cell_key, metres, summarize)
        )
    return (
        tiles.repartition(shuffle_partitions(sites.sparkSession), *cell_key, "task")
        .select(F.to_json(F.struct(*cell_key, "task")).alias("tile"), "opens", "sites")
        .sortWithinPartitions("tile", F.desc("opens"))
    )


def _split_cells_into_blocks(
    entries: DataFrame, cell_key: Sequence[str], block_sites: int
) -> DataFrame:
    """Split each cell along a Z-order curve into numbered blocks, each with its bounding ``box``."""
    ordered = with_row_number(
        entries.withColumn("curve", geo.z_order()), cell_key, ["curve", "lat", "lon"]
    )
    bounds = (
        F.struct(
            F.min(f"entry.{axis}").alias("low"), F.max(f"entry.{axis}").alias("high")
        )
        for axis in "xyz"
    )
    blocks = ordered.groupBy(
        *cell_key, F.ceil(F.col("position") / block_sites).alias("block")
    ).agg(
        F.collect_list("entry").alias("sites"),
        F.array(*bounds).alias("box"),
        F.bool_or("entry.home").alias("asks"),
    )
    return stage_table(blocks, "site-blocks")


def _join_nearby_blocks(
    blocks: DataFrame,
    cell_key: Sequence[str],
    metres: float,
    summarize: Callable[[Column], Column] | None,
) -> DataFrame:
    """Pair each block that has home sites (the ``task``) with the blocks whose bounding box is within ``metres``."""
    chord = (
        2 * geo.EARTH_RADIUS_M * math.sin(min(metres / geo.EARTH_RADIUS_M, math.pi) / 2)
    )
    bounds = [(F.col("own_box")[axis], F.col("box")[axis]) for axis in range(3)]
    min_distance = reduce(
        F.hypot,
        (
            F.greatest(a["low"] - b["high"], b["low"] - a["high"], F.lit(0.0))
            for a, b in bounds
        ),
    )
    max_distance = reduce(
        F.hypot,
        (F.greatest(a["high"] - b["low"], b["high"] - a["low"]) for a, b in bounds),
    )

    boxes = blocks.select(*cell_key, "block", "box")
    tasks = blocks.where("asks").select(
        *cell_key, F.col("block").alias("task"), F.col("box").alias("own_box")
    )
    variants = F.array("sites")
    is_summary = F.lit(False)
    if summarize:
        variants = F.array("sites", summarize(F.col("sites")))
        is_summary = ~F.col("opens") & (max_distance < chord - _BOX_MARGIN_M)
    block_pairs = (
        join_buckets(
            tasks, boxes, cell_key, crowded_buckets(boxes, cell_key, SITES_PER_BLOCK)
        )
        .where(min_distance < chord + _BOX_MARGIN_M)
        .withColumn("opens", F.col("block") == F.col("task"))
        .withColumn("form", is_summary.cast("int"))
    )
    block_variants = blocks.select(
        *cell_key, "block", F.posexplode(variants).alias("form", "sites")
    )
    return join_by_key(
        block_pairs, block_variants, [*cell_key, "block", "form"]
    ).select(*cell_key, "sites", "task", "opens")


def _map_tiles(
    blocks: DataFrame, tile_fn: Callable, output_types: dict[str, pa.DataType]
) -> DataFrame:
    """Apply ``tile_fn`` to each tile's home sites and blocks. It must yield tuples of one sequence per column."""
    schema = pa.schema(output_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["tile"].to_pylist(), batch["opens"].to_pylist(), batch["sites"]
            )
        )
        buffer, num_rows = [], 0
        for _, tile in groupby(rows, lambda row: row[0]):
            _, starts_tile, first_block = next(tile)
            home_sites = first_block.values.filter(first_block.values.field("home"))
            if starts_tile and len(home_sites):
                for chunk in tile_fn(
                    home_sites,
                    chain([first_block.values], (sites.values for _, _, sites in tile)),
                ):
                    buffer.append(chunk)
                    num_rows += len(chunk[0])
            if num_rows >= _OUTPUT_BATCH_ROWS:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*buffer))), schema=schema
                )
                buffer, num_rows = [], 0
        if num_rows:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*buffer))), schema=schema
            )

    return blocks.mapInArrow(process_partition, from_arrow_schema(schema))


def _extract_coordinates(sites: pa.StructArray) -> np.ndarray:
    return np.array([sites.field(axis).to_numpy() for axis in "xyz"])


def _great_circle_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise great-circle distances in metres, computed from chord lengths."""
    chords = np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(points, other_points)))
    return (
        2
        * geo.EARTH_RADIUS_M
        * np.arcsin(np.minimum(chords / (2 * geo.EARTH_RADIUS_M), 1))
    )


def _compute_tile_sums(
    own: pa.StructArray, blocks: Iterator[pa.StructArray], metres: float, tapered: bool
) -> Iterator[tuple]:
    points = _extract_coordinates(own)
    totals = defaultdict(float)
    for block in blocks:
        distances = _great_circle_distances(points, _extract_coordinates(block))
        weights = np.where(distances < metres, 1 - tapered * distances / metres, 0)
        values = block.field("values")
        options = (
            values.flatten().field("option").dictionary_encode(null_encoding="encode")
        )
        matrix = np.zeros((len(block), len(options.dictionary)))
        matrix[values.value_parent_indices(), options.indices] = values.flatten().field(
            "value"
        )
        for option, sums in zip(options.dictionary.to_pylist(), (weights @ matrix).T):
            totals[option] += sums
    for option, sums in totals.items():
        nonzero = np.flatnonzero(sums)
        yield own.field("site").to_numpy()[nonzero], np.full(
            len(nonzero), option, object
        ), sums[nonzero]


def _compute_tile_edges(
    own: pa.StructArray, blocks: Iterator[pa.StructArray], metres: float
) -> Iterator[tuple]:
    home_nodes = own.field("node").to_numpy()
    home_points = _extract_coordinates(own)
    parents = {}
    points_by_node = {
        node: home_points[:, home_nodes == node]
        for node in np.unique(home_nodes).tolist()
    }

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for block in blocks:
        nodes, inverse = np.unique(block.field("node").to_numpy(), return_inverse=True)
        block_points = _extract_coordinates(block)
        roots = np.array([find_root(node) for node in nodes.tolist()])[inverse]
        for node, points in points_by_node.items():
            nearest_in_box = block_points.clip(
                points.min(axis=1, keepdims=True), points.max(axis=1, keepdims=True)
            )
            needs_check = (roots != find_root(node)) & (
                np.linalg.norm(block_points - nearest_in_box, axis=0) < metres
            )
            if needs_check.any():
                in_radius = (
                    _great_circle_distances(points, block_points[:, needs_check])
                    < metres
                ).any(axis=0)
                min_root, *merged_roots = sorted(
                    {find_root(node), *roots[needs_check][in_radius].tolist()}
                )
                parents.update(dict.fromkeys(merged_roots, min_root))
                roots[np.isin(roots, merged_roots)] = min_root
    if parents:
        yield list(parents), list(map(find_root, parents))
