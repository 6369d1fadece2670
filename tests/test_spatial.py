import json
import math
import random
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import pytest

from tallymap.analytics.catchments import compute_catchment_areas
from tallymap.operators import near_blocks
from tallymap.operators.components import with_connected_component
from tallymap.operators.near_blocks import (
    compute_neighbourhood_sums,
    build_spanning_edges,
)
from tallymap.operators.proximity import join_within_radius
from tallymap.queries import spatial, spatial_sql
from tallymap.sources.tables import read_tables
from tallymap.storage.versions import VersionStore
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    line,
    municipality,
    place,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward_map(tmp_path_factory) -> str:
    """Write spatial edge cases: dense clusters, coincident points, a grid, collinear points and distant outliers."""
    rng = random.Random(7)
    points = [
        *((rng.gauss(-22.5, 0.01), rng.gauss(-43.5, 0.01)) for _ in range(300)),
        *(
            (-22.5 + rng.randrange(9) * 1e-6, -43.5 + rng.randrange(9) * 1e-6)
            for _ in range(60)
        ),
        *[(-22.4, -43.4)] * 40,
        *(
            (-22.9 + row / 256, -43.9 + column / 256)
            for row in range(6)
            for column in range(6)
        ),
        *((-22.1, -43.9 + step * 0.009) for step in range(40)),
        *[
            (-23.0, -44.0),
            (-22.0, -43.0),
            (22.5, 136.5),
            (84.0, 179.999),
            (84.0, -179.999),
        ],
    ]
    rng.shuffle(points)
    return write_tables(
        tmp_path_factory.mktemp("map"),
        places=[place(*point, name=str(n)) for n, point in enumerate(points)],
        votes=[
            line(number, rng.randrange(9), str(n))
            for n in range(len(points))
            for number in ("10", "22")
        ],
        municipalities=[municipality()],
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_places",
        "smoothed_mayoral_shares",
        "share_autocorrelation",
        "stronghold_regions",
    ],
)
def test_grid_searches_match_brute_force(spark, awkward_map, configure, name):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = getattr(spatial, name)(spark, awkward_map)
    assert_matches_sql(result, getattr(spatial_sql, name.upper()), awkward_map)


def test_sharding_dense_cell_does_not_drop_or_duplicate_pairs(spark):
    rng = random.Random(1)
    rows = [
        (n % 2, n, rng.gauss(0, 5), rng.gauss(0, 5), 10 ** rng.uniform(-2, 2))
        for n in range(200)
    ]
    points = spark.createDataFrame(
        rows, "side int, id int, x double, y double, radius double"
    )
    pairs = join_within_radius(
        points, points, ["side"], "radius", ("x", "y"), shard_points=7
    )
    assert_rows(
        collect_rows(pairs.selectExpr("id", "other.id AS found")),
        [
            (a[1], b[1])
            for a in rows
            for b in rows
            if a[0] == b[0] and math.dist(a[2:4], b[2:4]) <= a[4]
        ],
    )


def random_sites(spark, num_sites: int, extent_deg: float) -> tuple:
    rng = random.Random(num_sites)
    points = [
        (-22.5 + rng.random() * extent_deg, -43.5 + rng.random() * extent_deg)
        for _ in range(num_sites)
    ]
    rows = [
        ("001", n, n, *point, [(str(n % 2), n + 1.0)]) for n, point in enumerate(points)
    ]
    columns = "town string, site bigint, node bigint, lat double, lon double"
    return points, spark.createDataFrame(
        rows, f"{columns}, values array<struct<option string, value double>>"
    )


def haversine_m(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def test_blocked_sums_and_components_match_brute_force(spark):
    points, sites = random_sites(spark, 400, 0.04)
    totals, component_ids = defaultdict(float), list(range(len(points)))
    for a, b in product(range(len(points)), repeat=2):
        if (distance := haversine_m(points[a], points[b])) < 220:
            totals[a, str(b % 2)] += (1 - distance / 220) * (b + 1)
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if root == high else root for root in component_ids]
    sums = compute_neighbourhood_sums(sites, ["town"], 220, tapered=True, block_sites=8)
    assert_rows(
        collect_rows(sums), [(*key, total) for key, total in totals.items()], 1e-7
    )
    regions = with_connected_component(
        sites, "node", build_spanning_edges(sites, ["town"], 220, block_sites=8)
    )
    assert_rows(collect_rows(regions, "node", "component"), enumerate(component_ids))


def test_preaggregating_blocks_fully_within_radius_matches_brute_force(spark):
    points, sites = random_sites(spark, 600, 0.018)
    totals = defaultdict(float)
    for a, b in product(range(len(points)), repeat=2):
        if haversine_m(points[a], points[b]) < 1000:
            totals[a, str(b % 2)] += b + 1
    sums = compute_neighbourhood_sums(
        sites, ["town"], 1000, tapered=False, block_sites=8
    )
    assert_rows(collect_rows(sums), [(*key, total) for key, total in totals.items()])
    regions = with_connected_component(
        sites, "node", build_spanning_edges(sites, ["town"], 1000, block_sites=8)
    )
    assert_rows(
        collect_rows(regions, "node", "component"),
        [(node, 0) for node in range(len(points))],
    )


def test_bounding_boxes_reduce_sites_shuffled_for_dense_cell(spark):
    def count_shuffled_sites(extent_deg: float, summarize) -> int:
        _, sites = random_sites(spark, 4000, extent_deg)
        blocks = near_blocks._build_task_blocks(
            sites, ["town"], 1000, 40, ["site", "values"], summarize
        )
        return blocks.selectExpr("sum(size(sites))").first()[0]

    cross_join_size = 4000 * 100
    assert (
        count_shuffled_sites(0.001, near_blocks._merge_site_values)
        < cross_join_size / 10
    )
    assert count_shuffled_sites(0.04, None) < cross_join_size * 0.6


def test_dense_area_row_count_scales_with_sites_not_pairs(spark):
    for num_sites in (2000, 4000):
        _, sites = random_sites(spark, num_sites, 0.018)
        assert (
            compute_neighbourhood_sums(sites, ["town"], 1000, tapered=False).count()
            == 2 * num_sites
        )
        assert (
            build_spanning_edges(
                sites.withColumn("node", sites.node % 20), ["town"], 1000
            ).count()
            < 400
        )


def brute_force_voronoi_cells(data_dir: str) -> list[tuple]:
    municipalities = connect_duckdb(data_dir).sql(spatial_sql.CATCHMENT_SITES)
    cells = []
    for west, east, south, north, sites in municipalities.fetchall():
        lon_scale = math.cos(math.radians((south + north) / 2))
        for location_id, lon, lat in sites:
            points = [
                (west, south),
                (east, south),
                (east, north),
                (west, north),
                *(site[1:] for site in sites),
            ]
            points = [
                complex((x - lon) * lon_scale, y - lat) * 111_000 for x, y in points
            ]
            ring = points[:4]
            for other_site in filter(None, points[4:]):
                offsets = [(vertex / other_site).real - 0.5 for vertex in ring]
                edges, ring = (
                    zip(ring, ring[1:] + ring[:1], offsets, offsets[1:] + offsets[:1]),
                    [],
                )
                for a, b, offset_a, offset_b in edges:
                    ring += [a] * (offset_a <= 0)
                    ring += (
                        [a + (b - a) * offset_a / (offset_a - offset_b)]
                        if offset_a * offset_b < 0
                        else []
                    )
            sides = list(pairwise(ring + ring[:1]))
            area = sum((a.conjugate() * b).imag for a, b in sides) / 2
            cells.append((location_id, area, sum(abs(b - a) for a, b in sides)))
    return cells


def test_catchments_match_brute_force_voronoi_cells(spark, data_dir, tmp_path):
    cells = spatial.place_catchment_areas(spark, data_dir, str(tmp_path))
    expected = brute_force_voronoi_cells(data_dir)
    assert_rows(
        collect_rows(cells, "location_id", "area_m2", "perimeter_m"), expected, 1e-7
    )

    layers = Path(VersionStore(spark, str(tmp_path)).current()).glob("*.geojson")
    features = [
        feature
        for layer in layers
        for feature in json.loads(layer.read_text())["features"]
    ]
    assert len(features) == len(expected)
    for feature in features:
        (ring,) = feature["geometry"]["coordinates"]
        assert feature["geometry"]["type"] == "Polygon"
        assert len(ring) >= 4 and ring[0] == ring[-1]


def test_catchments_are_exact_with_low_cuts_per_pass(spark, awkward_map):
    cells = compute_catchment_areas(
        *read_tables(spark, awkward_map, "places", "municipalities"), cuts_per_pass=6
    )
    actual = collect_rows(cells, "location_id", "area_m2", "perimeter_m")
    assert_rows(actual, brute_force_voronoi_cells(awkward_map), 1e-6)
    bbox_area = 111_000**2 * math.cos(math.radians(22.5))
    assert sum(area for _, area, _ in actual) == pytest.approx(bbox_area, rel=1e-9)


def test_markers_are_valid_geojson_with_explicit_nulls(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data", places=[place(-22.5, -43.25, 'É "X"'), place(0.0, 1.0)]
    )
    spatial.export_place_geojson(spark, input_dir, str(tmp_path / "out"))
    layer = Path(
        VersionStore(spark, str(tmp_path / "out")).current(), "places_001.geojson"
    )
    assert json.loads(layer.read_text("utf-8")) == {
        "type": "FeatureCollection",
        "features": [
            {
                "type": "Feature",
                "geometry": {"type": "Point", "coordinates": [-43.25, -22.5]},
                "properties": {
                    "location_id": 1,
                    "name": 'É "X"',
                    "valid_votes": 0,
                    "leader": None,
                },
            }
        ],
    }
