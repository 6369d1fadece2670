import json
import math
import random
from fractions import Fraction
from itertools import product

import pytest

from tallymap import cli
from tallymap.operators.polygons import find_containing_polygons
from tallymap.plans.districts import compute_district_results
from tallymap.sources.boundaries import (
    BoundaryLayer,
    UnreadableLayerError,
    read_boundaries,
)
from tallymap.storage.versions import read_published
from tests.support import assert_rows, line, place, collect_rows, table, write_tables


def square(west: float, south: float, side: float) -> list[list[float]]:
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return [[west + side * x, south + side * y] for x, y in corners]


def feature(geometry_type: str, coordinates: list, **properties) -> dict:
    return {
        "type": "Feature",
        "properties": properties,
        "geometry": {"type": geometry_type, "coordinates": coordinates},
    }


def contains(rings: list, x: int, y: int) -> bool:
    """Exact point-in-polygon test using northward ray casting. Boundary points count as inside."""
    crossings = 0
    for ring in rings:
        for (ax, ay), (bx, by) in map(sorted, zip(ring, ring[1:] + ring[:1])):
            if ax == bx == x and ay <= y <= by:
                return True
            if ax < bx and ax <= x <= bx:
                edge_y = Fraction(ay) + Fraction(by - ay) * Fraction(x - ax) / Fraction(
                    bx - ax
                )
                if edge_y == y:
                    return True
                crossings += x < bx and edge_y > y
    return crossings % 2 == 1


def test_point_in_polygon_matches_exact_reference_for_concave_polygons_with_holes(
    spark,
):
    rng = random.Random(8)

    def make_star_ring(x: int, y: int, radius: int) -> list[list[float]]:
        polar_coords = [
            (rng.uniform(0.3, 1) * radius, i * math.tau / 25) for i in range(25)
        ]
        return [
            [
                float(round(x + r * math.cos(angle))),
                float(round(y + r * math.sin(angle))),
            ]
            for r, angle in polar_coords
        ]

    centres = [
        (rng.randint(-15, 15), rng.randint(-15, 15), radius)
        for radius in (1, 2, 4, 9, 20, 40) * 2
    ]
    shapes = [
        [make_star_ring(x, y, radius), make_star_ring(x, y, radius // 4)]
        for x, y, radius in centres
    ]
    shapes += [
        [square(0.0, 0.0, 8.0)],
        [square(3.0, 3.0, 0.0)],
        [[[1.0, 1.0], [5.0, 1.0]]],
        [[]],
        [],
    ]
    polygons = [
        (polygon_id % 2, polygon_id, rings) for polygon_id, rings in enumerate(shapes)
    ]
    grid = list(product((0, 1, 2), range(-16, 17), range(-16, 17)))
    points = [(town, float(x), float(y)) for town, x, y in grid] * 2 + [
        (0, math.nan, 1.0),
        (0, 1e300, None),
    ]
    matches_df = find_containing_polygons(
        spark.createDataFrame(points, "town int, x double, y double"),
        spark.createDataFrame(
            polygons, "town int, number int, rings array<array<array<double>>>"
        ),
        ["town"],
    )
    expected = [
        (*pt, n)
        for pt in grid
        for town, n, rings in polygons
        if town == pt[0] and contains(rings, *pt[1:])
    ]
    assert sorted(collect_rows(matches_df)) == sorted(expected) and len(expected) > 1000


def test_counts_each_vote_once_in_lowest_numbered_containing_district(
    spark, tmp_path, capsys
):
    collection = {
        "type": "GeometryCollection",
        "geometries": [feature("Polygon", [square(50, 50, 1)])["geometry"]],
    }
    features = [
        feature("Polygon", [square(0, 0, 4), square(1, 1, 2)], code=2, name="Ring"),
        feature(
            "MultiPolygon",
            [[square(1, 1, 2)], [[[*corner, 99] for corner in square(10, 10, 1)]]],
            code="3",
        ),
        feature("Polygon", [square(0, 0, 99)], code=1, cd_municipio="002"),
        {"type": "Feature", "properties": {"code": 4}, "geometry": collection},
        feature("Point", [1, 1], code=5),
        feature("Polygon", [square(0, 0, 9)], code="centre"),
    ]
    (tmp_path / "layer.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    points = [
        ("border", 1.0, 2.0),
        ("hole", 2.0, 2.0),
        ("island", 10.5, 11.0),
        ("sea", 7.0, 7.0),
        ("hole", 0.5, 0.5),
    ]
    places = [
        *(place(lat, lon, name) for name, lon, lat in points),
        place(None, 1.0, "lost"),
        place(2.0, 2.0, None),
    ]
    place_names = ["border", "hole", "island", "sea", "lost", "unregistered", None]
    vote_rows = [line("10", 2**power, name) for power, name in enumerate(place_names)]
    vote_rows += [line("20", 9, "hole")] * 2 + [
        line("95", 5, "hole"),
        line("30", 0, "hole"),
        line("10", 1, ds_cargo=None),
    ]
    input_dir = write_tables(tmp_path / "data", votes=vote_rows, places=places)
    cli.main(
        [
            *(
                "districts",
                "--boundaries",
                f"{tmp_path}/layer.geojson",
                "--district-property",
                "code",
            ),
            *(
                "--votes",
                f"{input_dir}/votes.parquet",
                "--places",
                f"{input_dir}/places.parquet",
            ),
            *("--municipality", "001", "--output", f"{tmp_path}/out"),
        ]
    )
    assert capsys.readouterr().out == "25 votes lie in a district and 120 in none\n"

    table_names = ("results", "places", "skipped")
    results_df, assigned_df, skipped_df = (
        read_published(spark, f"{tmp_path}/out", name) for name in table_names
    )
    assert_rows(
        collect_rows(results_df, "district", "nr_votavel", "votes", "share"),
        [
            (2, "10", 1, 100.0),
            (3, "10", 6, 25.0),
            (3, "20", 18, 75.0),
            (None, "10", 120, 100.0),
        ],
    )
    assert [
        district for _, district in collect_rows(assigned_df, "location_id", "district")
    ] == [2, 3, 3, None, 2, None, 3]
    assert collect_rows(skipped_df, "reason") == [("no_number",), ("no_polygon",)]
    (path,) = tmp_path.glob("out/*/layers/districts_001.geojson")
    ring, islands, empty = json.loads(path.read_text())["features"]
    assert ring["geometry"]["coordinates"] == [features[0]["geometry"]["coordinates"]]
    assert (
        ring["properties"]["source"] == features[0]["properties"]
        and empty["properties"]["results"] == []
    )
    assert [result["share"] for result in islands["properties"]["results"]] == [25, 75]


def test_null_join_keys_do_not_match_and_duplicate_places_do_not_double_count(spark):
    place_rows = [(1, "001", "A", "RUA 1", 7)] * 2 + [
        (2, "001", "A", "RUA 1", 8),
        (3, "002", "B", "RUA 1", 9),
    ]
    place_rows += [
        (4, "001", None, "RUA 1", 5),
        (5, "001", "A", None, 5),
        (6, None, "A", "RUA 1", 5),
    ]
    schema = "location_id bigint, cd_municipio string, name string, address string, district int"
    assigned_df = spark.createDataFrame(place_rows, schema)
    matched = [line("10", 1, "A"), line("10", 1, "A"), line("20", 6, "A")]
    unmatched = [
        line("10", 10, None),
        line("10", 20, "A", ds_local_votacao_endereco=None),
        line("10", 40, "B"),
    ]
    invalid = [
        line("30", None, "A"),
        line("30", -1, "A"),
        line(None, 3, "A"),
        line("30", 3, "A", cd_municipio=None),
    ]
    votes_df = table(spark, "votes", matched + unmatched + invalid)

    def collect_results(votes_df, assigned_df) -> list[tuple]:
        return collect_rows(
            compute_district_results(votes_df, assigned_df),
            "district",
            "nr_votavel",
            "votes",
            "share",
        )

    assert_rows(
        collect_results(votes_df, assigned_df),
        [(7, "10", 2, 25.0), (7, "20", 6, 75.0), (None, "10", 70, 100.0)],
    )
    assert_rows(
        collect_results(votes_df, assigned_df.limit(0)),
        [(None, "10", 72, 7200 / 78), (None, "20", 6, 600 / 78)],
    )
    assert collect_results(votes_df.limit(0), assigned_df) == []


def test_read_boundaries_numbers_large_layer_in_file_order_and_rejects_malformed_json(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    features = [
        feature("Polygon", [square(number, 0, 1)], cd_municipio=60011)
        for number in range(1, 81)
    ]
    (tmp_path / "a.json").write_text(
        json.dumps({"features": features[:-1], "type": "FeatureCollection"})
    )
    (tmp_path / "b.json").write_text(json.dumps(features[-1]))
    layer = BoundaryLayer(str(tmp_path), district_property=None)
    boundaries_df = read_boundaries(spark, layer).selectExpr(
        "cd_municipio", "district", "polygons[0][0][0][0]"
    )
    assert_rows(
        collect_rows(boundaries_df),
        [("60011", number, float(number)) for number in range(1, 81)],
    )
    # Deliberately truncate the file to produce malformed JSON.
    (tmp_path / "b.json").write_text(json.dumps(features[-1])[:-1])
    with pytest.raises(UnreadableLayerError, match="b.json"):
        read_boundaries(spark, layer)
