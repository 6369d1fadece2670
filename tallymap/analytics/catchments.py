"""Nearest-place polygons (Voronoi cells) that cover each municipality's bounding box.

Each cell is computed on its own row, so no task has to load a whole municipality. A cell is initialized
to the bounding box and clipped against a few nearby places. A place can only clip it further if it is
less than twice as far away as the cell's farthest vertex. That radius is searched, in expanding steps
if it is large, until no place within it clips the cell.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions import geo
from tallymap.operators import proximity
from tallymap.operators.located import filter_within_bounds
from tallymap.operators.ranking import top_n_per_group
from tallymap.storage.scratch import materialize

CATCHMENT_PROPERTIES = ["location_id", "area_m2", "perimeter_m"]

_MUNICIPALITY_KEYS = ["cd_municipio"]
_PLANE_AXES = ("x", "y")
_SEED_NEIGHBOURS_PER_SIDE = 12
_CLIPS_PER_PASS = 256
_INITIAL_RADIUS_FACTOR = 2
_RADIUS_GROWTH_FACTOR = 16
_TOLERANCE_M = 1e-7


def compute_catchment_areas(
    places: DataFrame, municipalities: DataFrame, cuts_per_pass: int = _CLIPS_PER_PASS
) -> DataFrame:
    """Return the area, perimeter and GeoJSON polygon ``coordinates`` of each distinct point's Voronoi cell.

    Distances use an equirectangular projection that is true to scale at the bounding box's middle latitude.
    """
    cells = materialize(_seed_cells(_build_voronoi_sites(places, municipalities)))
    sites = cells.select(*_MUNICIPALITY_KEYS, *_PLANE_AXES)
    converged_cells = []
    while True:
        cells = materialize(_clip_cells(cells, sites, cuts_per_pass))
        converged_cells.append(cells.where("final"))
        cells = cells.where(~F.col("final"))
        if cells.isEmpty():
            return _measure_cells(reduce(DataFrame.unionByName, converged_cells))


def _build_voronoi_sites(places: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return one row per distinct point, with ``ring`` set to the bounding box in metres relative to the point."""
    west, east, south, north = map(F.col, ("west", "east", "south", "north"))
    places_in_bounds = filter_within_bounds(
        places, municipalities.where((west < east) & (south < north))
    )
    point_keys = geo.point_keys()
    x_scale = F.col("x_scale")
    y_scale = geo.METRES_PER_DEGREE
    corners = ((west, south), (east, south), (east, north), (west, north))
    return (
        top_n_per_group(
            places_in_bounds.withColumns(point_keys),
            [*_MUNICIPALITY_KEYS, *point_keys],
            ["location_id"],
            1,
        )
        .withColumn("x_scale", F.cos(F.radians((south + north) / 2)) * y_scale)
        .select(
            "location_id",
            *_MUNICIPALITY_KEYS,
            "lat",
            "lon",
            "x_scale",
            F.hypot((east - west) * x_scale + 1, (north - south) * y_scale + 1).alias(
                "diagonal"
            ),
            ((F.col("lon") - west) * x_scale).alias("x"),
            ((F.col("lat") - south) * y_scale).alias("y"),
            F.array(
                *(
                    _point(
                        (lon - F.col("lon")) * x_scale, (lat - F.col("lat")) * y_scale
                    )
                    for lon, lat in corners
                )
            ).alias("ring"),
        )
    )


def _seed_cells(sites: DataFrame) -> DataFrame:
    """Clip each cell against its space-filling curve neighbours and initialize ``reach`` from their spacing."""
    seed_neighbours = F.sort_array(F.transform("nearby", _as_neighbour))
    spacing = F.get("rivals", _SEED_NEIGHBOURS_PER_SIDE)["distance"]
    return (
        proximity.with_curve_neighbours(
            sites, _MUNICIPALITY_KEYS, _PLANE_AXES, _SEED_NEIGHBOURS_PER_SIDE
        )
        .withColumn("rivals", seed_neighbours)
        .withColumn("ring", _clip_ring())
        .withColumn(
            "reach", F.coalesce(spacing * _INITIAL_RADIUS_FACTOR, F.lit(float("inf")))
        )
        .drop("nearby", "rivals")
    )


def _clip_cells(cells: DataFrame, sites: DataFrame, cuts_per_pass: int) -> DataFrame:
    """Clip each cell against the nearest sites in its search radius whose bisectors intersect it.

    Sites beyond the ``cuts_per_pass`` limit are deferred to the next pass.
    """
    cells = cells.withColumn("radius", F.least("reach", _influence_radius()))
    clipping_pairs = (
        proximity.join_within_radius(
            cells.select(
                "location_id", *_MUNICIPALITY_KEYS, *_PLANE_AXES, "radius", "ring"
            ),
            sites,
            _MUNICIPALITY_KEYS,
            "radius",
            _PLANE_AXES,
        )
        .withColumn("rival", _as_neighbour(F.col("other")))
        .where(_bisector_clips_ring(F.col("ring"), F.col("rival")))
        .select("location_id", "rival")
    )
    neighbours = (
        top_n_per_group(clipping_pairs, ["location_id"], ["rival"], cuts_per_pass)
        .groupBy("location_id")
        .agg(F.sort_array(F.collect_list("rival")).alias("rivals"))
    )
    all_clips_applied = F.size("rivals") < cuts_per_pass
    return (
        cells.join(neighbours, "location_id", "left")
        .withColumn("rivals", F.coalesce("rivals", F.array()))
        .withColumn("ring", _clip_ring())
        .withColumn(
            "final", all_clips_applied & (_influence_radius() <= F.col("reach"))
        )
        .withColumn(
            "reach",
            F.col("reach")
            * F.when(all_clips_applied, _RADIUS_GROWTH_FACTOR).otherwise(1),
        )
        .drop("rivals", "radius")
    )


def _measure_cells(cells: DataFrame) -> DataFrame:
    ring = F.col("ring")

    def sum_over_edges(edge_fn) -> Column:
        terms = F.zip_with(ring, _next_vertices(ring), edge_fn)
        return F.aggregate(terms, F.lit(0.0), lambda total, value: total + value)

    def to_lon_lat(vertex: Column) -> Column:
        lon = F.col("lon") + vertex["x"] / F.col("x_scale")
        return F.array(lon, F.col("lat") + vertex["y"] / geo.METRES_PER_DEGREE)

    return cells.select(
        "location_id",
        *_MUNICIPALITY_KEYS,
        (sum_over_edges(lambda a, b: a["x"] * b["y"] - b["x"] * a["y"]) / 2).alias(
            "area_m2"
        ),
        sum_over_edges(lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"])).alias(
            "perimeter_m"
        ),
        F.array(F.transform(F.concat(ring, F.slice(ring, 1, 1)), to_lon_lat)).alias(
            "coordinates"
        ),
    )


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _as_neighbour(other: Column) -> Column:
    """Return another site's distance and offset from the current site, as a struct that sorts by distance."""
    x = other["x"] - F.col("x")
    y = other["y"] - F.col("y")
    return F.struct(F.sqrt(x * x + y * y).alias("distance"), x.alias("x"), y.alias("y"))


def _influence_radius() -> Column:
    """Return the maximum distance at which a site in the bounding box can still clip ``ring``."""
    max_vertex_distance = F.array_max(
        F.transform("ring", lambda vertex: F.hypot(vertex["x"], vertex["y"]))
    )
    return F.least(2 * max_vertex_distance, "diagonal")


def _next_vertices(ring: Column) -> Column:
    return F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))


def _bisector_offset(vertex: Column, neighbour: Column) -> Column:
    """Return the vertex's signed distance from the bisector, multiplied by the neighbour's distance.

    The result is positive on the neighbour's side.
    """
    return (vertex["x"] - neighbour["x"] / 2) * neighbour["x"] + (
        vertex["y"] - neighbour["y"] / 2
    ) * neighbour["y"]


def _bisector_clips_ring(ring: Column, neighbour: Column) -> Column:
    return F.exists(
        ring,
        lambda vertex: _bisector_offset(vertex, neighbour)
        > _TOLERANCE_M * neighbour["distance"],
    )


def _clip_ring() -> Column:
    """Clip ``ring`` against the bisector of each neighbour in ``rivals`` using Sutherland-Hodgman."""

    def clip(ring: Column, neighbour: Column) -> Column:
        def clip_edge(a: Column, b: Column) -> Column:
            offset_a = _bisector_offset(a, neighbour)
            offset_b = _bisector_offset(b, neighbour)
            edge_fraction = offset_a / (offset_a - offset_b)
            intersection = _point(
                *(a[axis] + edge_fraction * (b[axis] - a[axis]) for axis in _PLANE_AXES)
            )
            return F.array(
                F.when(offset_a <= 0, a), F.when(offset_a * offset_b < 0, intersection)
            )

        clipped_vertices = F.flatten(F.zip_with(ring, _next_vertices(ring), clip_edge))
        return F.when(
            _bisector_clips_ring(ring, neighbour), F.array_compact(clipped_vertices)
        ).otherwise(ring)

    return F.aggregate("rivals", "ring", clip)
