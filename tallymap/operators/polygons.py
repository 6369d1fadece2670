"""Point-in-polygon join, implemented as two equi-joins.

The first matches each point to the polygons whose bounding box contains it. Each polygon is indexed in a grid with
cells about its own size, so it overlaps at most four cells, and small and large polygons can be mixed freely.

The second runs a ray-casting test against the polygon's edges. Edges are indexed by horizontal band, so a point
joins only the few edges at its own height, even if the polygon has a million. Coordinates are planar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import join_by_key
from tallymap.storage.scratch import stage_table

_FINEST_LEVEL = -30
_BBOX_COLUMNS = ["_west", "_east", "_south", "_north"]
_CELL_KEY = ["_level", "_column", "_row"]


def find_containing_polygons(
    points: DataFrame, polygons: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per distinct point (``x``, ``y``) and polygon in the same group that contains it.

    A polygon's ``rings`` are lists of vertices, open or closed and in either winding order; a nested ring is
    a hole. Points on a boundary count as inside. The polygon's other columns are returned with the point.
    """
    attribute_cols = polygons.drop(*group_cols, "rings").columns
    shapes = stage_table(_prepare_polygons(polygons), "polygons", large_rows=True)
    candidates = _join_on_bounding_box(
        points.select(*group_cols, "x", "y").distinct(),
        shapes.drop("_edges"),
        group_cols,
    )
    edges = shapes.select("_shape", "_south", "_north", "_bands", F.inline("_edges"))
    bands = F.explode(F.sequence(_band(F.col("low.y")), _band(F.col("high.y"))))
    edges = edges.select("_shape", "low", "high", bands.alias("_band"))

    x, y, low, high = (F.col(name) for name in ("x", "y", "low", "high"))
    # Edges are oriented upward, so polygons sharing an edge agree on which side a point is on and leave no gap.
    cross_product = (high["x"] - low["x"]) * (y - low["y"]) - (high["y"] - low["y"]) * (
        x - low["x"]
    )
    crosses_edge = (low["y"] <= y) & (y < high["y"]) & (cross_product > 0)
    in_x_range = x.between(
        F.least(low["x"], high["x"]), F.greatest(low["x"], high["x"])
    )
    on_edge = (cross_product == 0) & y.between(low["y"], high["y"]) & in_x_range
    return (
        join_by_key(
            candidates.withColumn("_band", _band(y)), edges, ["_shape", "_band"]
        )
        .groupBy(*group_cols, "x", "y", "_shape", *attribute_cols)
        .agg(
            ((F.count_if(crosses_edge) % 2 == 1) | F.bool_or(on_edge)).alias("_inside")
        )
        .where("_inside")
        .drop("_shape", "_inside")
    )


def _prepare_polygons(polygons: DataFrame) -> DataFrame:
    """Replace the rings with their edges, and add an id, bounding box, grid level and band count."""
    edges = F.col("_edges")
    xs = F.concat(edges["low"]["x"], edges["high"]["x"])
    bbox = [
        F.array_min(xs),
        F.array_max(xs),
        F.array_min(edges["low"]["y"]),
        F.array_max(edges["high"]["y"]),
    ]
    width = F.col("_east") - F.col("_west")
    height = F.col("_north") - F.col("_south")
    total_edge_height = F.aggregate(
        edges, F.lit(0.0), lambda acc, edge: acc + edge["high"]["y"] - edge["low"]["y"]
    )
    # With this many bands, an edge spans about two of them, however jagged the polygon is.
    num_bands = F.floor(
        F.try_divide(F.size(edges) * height, F.greatest(total_edge_height, height))
    )
    return (
        polygons.withColumn("_edges", F.flatten(F.transform("rings", _edges)))
        .drop("rings")
        .withColumns(dict(zip(_BBOX_COLUMNS, bbox)))
        .withColumns(
            {
                "_shape": F.monotonically_increasing_id(),
                "_level": F.greatest(
                    F.ceil(F.log2(F.greatest(width, height))), F.lit(_FINEST_LEVEL)
                ),
                "_bands": F.greatest(num_bands, F.lit(1)),
            }
        )
    )


def _edges(ring: Column) -> Column:
    def build_edge(start: Column, end: Column) -> Column:
        endpoints = [
            F.struct(F.get(vertex, 1).alias("y"), F.get(vertex, 0).alias("x"))
            for vertex in (start, end)
        ]
        return F.struct(
            F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
        )

    return F.zip_with(
        ring, F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1)), build_edge
    )


def _join_on_bounding_box(
    points: DataFrame, shapes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    def cell_index(coordinate: str) -> Column:
        return F.floor(F.col(coordinate) / F.pow(F.lit(2.0), F.col("_level")))

    shape_cells = shapes.withColumn(
        "_column", F.explode(F.sequence(cell_index("_west"), cell_index("_east")))
    )
    shape_cells = shape_cells.withColumn(
        "_row", F.explode(F.sequence(cell_index("_south"), cell_index("_north")))
    )
    probes = join_by_key(
        points, shapes.select(*group_cols, "_level").distinct(), group_cols
    )
    probes = probes.withColumns({"_column": cell_index("x"), "_row": cell_index("y")})
    in_bbox = F.col("x").between(F.col("_west"), F.col("_east")) & F.col("y").between(
        F.col("_south"), F.col("_north")
    )
    return join_by_key(probes, shape_cells, [*group_cols, *_CELL_KEY]).where(in_bbox)


def _band(y: Column) -> Column:
    relative_y = F.coalesce(
        F.try_divide(y - F.col("_south"), F.col("_north") - F.col("_south")), F.lit(0.0)
    )
    return F.floor(relative_y * F.col("_bands"))
