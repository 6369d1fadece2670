import json
import math
import random
from dataclasses import replace
from pathlib import Path

import pytest

from tallymap import cli
from tallymap.operators import fuzzy_addresses, geocoding
from tallymap.operators.fuzzy_addresses import find_fuzzy_matches
from tallymap.plans import geocode_register
from tallymap.plans.geocode_lists import GeocodeSettings
from tallymap.queries import geocoding as queries
from tallymap.queries import geocoding_sql
from tallymap.sources.tables import read_tables
from tests.support import (
    assert_rows,
    connect_duckdb,
    geocoder_hit,
    municipality,
    place,
    collect_rows,
    table,
    write_tables,
)


def metres_between(start: tuple, end: tuple) -> float:
    scaled_lon_delta = (end[1] - start[1]) * math.cos(math.radians(start[0]))
    return 111_000 * math.hypot(end[0] - start[0], scaled_lon_delta)


def edit_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance, capped at ``limit + 1``."""
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    prefix_len = next(
        (n for n, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not limit:
        return min(max(len(a), len(b)), limit + 1)
    return 1 + min(
        edit_distance(*suffixes, limit - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def test_geocoding_uses_top_hit_falls_back_to_retry_and_nulls_unmatched_coordinates(
    spark,
):
    gazetteer = [
        geocoder_hit("A,,  Vila - QA", "1", "1", hit_rank=2),
        geocoder_hit("A, Vila - QA", "2", "2"),
        geocoder_hit("A, Vila - QA", "3", "3", tier=2),
        geocoder_hit("B, Vila - QA", "4", "n/a"),
        geocoder_hit("B, Vila - QA", "5", "5", hit_rank=2),
        geocoder_hit("B, Vila - QA", "6", "6", tier=2),
        geocoder_hit("C, Vila - QA", "7", "7", tier=3),
    ]
    places = [
        *(place(0.0, -43.3, address=address) for address in "ABC"),
        place(9.0, 9.0, address="A"),
    ]
    geocoded_df = geocoding.geocode_pending(
        table(spark, "places", places),
        table(spark, "gazetteer", gazetteer),
        table(spark, "municipalities", [municipality()]),
    )
    assert collect_rows(geocoded_df, "location_id", "status", "lat", "lon") == [
        (1, "first", 2.0, 2.0),
        (2, "retry", 6.0, 6.0),
        (3, "missed", None, None),
        (4, "kept", 9.0, 9.0),
    ]
    assert collect_rows(geocoding.coverage(geocoded_df)) == [(4, 3, 2, 2)]


def test_clamping_is_per_axis_and_idempotent(spark):
    bbox = geocoding.Box(-44, -43, -23, -22)
    points = [(-10.5, -30.5), (None, -43.2), (math.nan, 0.0), (-23.0, -44.0)]
    clamped_df = geocoding.clamp_to_bounds(
        table(spark, "places", [place(*point) for point in points]), bbox
    )
    assert collect_rows(clamped_df, "location_id", "lat", "lon", "clamped") == [
        (1, -22.0, -43.0, True),
        (2, None, -43.2, False),
        (3, None, -43.0, True),
        (4, -23.0, -44.0, False),
    ]
    assert geocoding.clamp_to_bounds(clamped_df, bbox).where("clamped").isEmpty()


def assert_distinct_and_close(spark, data_dir):
    stored_points = connect_duckdb(data_dir).sql(geocoding_sql.STORED_POINTS_IN_BOX)
    stored_points = {row[0]: row[1:] for row in stored_points.fetchall()}
    result = collect_rows(queries.separate_until_distinct(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(stored_points)
    assert len(
        {(town, round(lat * 1e6), round(lon * 1e6)) for _, town, _, lat, lon in result}
    ) == len(result)
    for location_id, _, moved, lat, lon in result:
        *origin, west, east, south, north, collides = stored_points[location_id]
        assert moved == collides
        assert metres_between(origin, (lat, lon)) <= (30 if moved else 0)
        assert south <= lat <= north and west <= lon <= east


def test_iterative_separation_resolves_all_collisions(spark, data_dir):
    assert_distinct_and_close(spark, data_dir)


def test_iterative_separation_handles_bounding_box_at_full_capacity(spark, tmp_path):
    town = municipality(west=0.0, east=5e-6, south=0.0, north=5e-6)
    assert_distinct_and_close(
        spark,
        write_tables(tmp_path, places=[place(0.0, 0.0)] * 36, municipalities=[town]),
    )


def assert_fuzzy_matches_are_exhaustive(spark, data_dir) -> list[tuple]:
    pairs = connect_duckdb(data_dir).sql(geocoding_sql.MISSED_PLACES_AND_HITS)
    candidates_by_location = {}
    for location_id, text, tier, hit_id, hit_text, *point in pairs.fetchall():
        if (edits := edit_distance(text, hit_text, 3)) <= 3:
            candidates_by_location.setdefault(location_id, []).append(
                (edits, tier, (location_id, hit_id, hit_text, edits, *point))
            )
    matches = collect_rows(queries.fuzzy_geocode_matches(spark, data_dir))
    assert_rows(
        matches, [min(candidates)[2] for candidates in candidates_by_location.values()]
    )
    return matches


def test_fuzzy_matching_agrees_with_brute_force(spark, data_dir):
    assert_fuzzy_matches_are_exhaustive(spark, data_dir)


def test_fuzzy_matching_finds_all_matches_under_random_edits(spark, tmp_path):
    rng = random.Random(3)
    alphabet = "ABCDEFÉ, \N{BALLOT BOX WITH BALLOT}"
    towns = [
        municipality(str(n), address_suffix=suffix)
        for n, suffix in enumerate(["", ", QA", ", V, QA"])
    ]
    places, gazetteer = [], []
    for _ in range(400):
        town = rng.choice(towns)
        street = misspelled = "".join(rng.choices(alphabet, k=rng.randrange(30)))
        for _ in range(rng.randint(1, 4)):
            pos = rng.randint(0, len(misspelled))
            misspelled = (
                misspelled[:pos]
                + rng.choice(["", "X", "X"])
                + misspelled[pos + rng.choice([0, 1, 1]) :]
            )
        gazetteer.append(
            geocoder_hit(street + town["address_suffix"], tier=rng.choice([1, 2]))
        )
        places.append(
            place(None, None, address=misspelled, cd_municipio=town["cd_municipio"])
        )
    input_dir = write_tables(
        tmp_path, places=places, gazetteer=gazetteer, municipalities=towns
    )
    matches = assert_fuzzy_matches_are_exhaustive(spark, input_dir)
    assert len(matches) > 250
    low_threshold_df = find_fuzzy_matches(
        *read_tables(spark, input_dir, "places", "gazetteer", "municipalities"), crowd=2
    )
    assert collect_rows(low_threshold_df) == matches


def test_comparison_count_stays_bounded_as_addresses_per_street_grow(
    spark, tmp_path, monkeypatch
):
    pair_dfs = []
    original_best = fuzzy_addresses._best
    monkeypatch.setattr(
        fuzzy_addresses,
        "_best",
        lambda pairs, edits: pair_dfs.append(pairs) or original_best(pairs, edits),
    )
    rng, comparison_counts = random.Random(4), []
    misspelled = [
        f"{name}, {rng.randrange(9999)}"
        for name in ("AV BRAZYL", "AV BRASL", "AVBRAZIU", "AV BRASIL 1") * 3
    ]
    places = [place(None, None, address=address) for address in misspelled]
    for num_addresses in (1500, 6000):
        gazetteer = [
            geocoder_hit(f"AV BRASIL, {n}", tier=rng.choice([1, 2]))
            for n in rng.sample(range(1000, 9999), num_addresses)
        ]
        towns = [municipality(address_suffix="")]
        input_dir = write_tables(
            tmp_path / str(num_addresses),
            places=places,
            gazetteer=gazetteer,
            municipalities=towns,
        )
        pair_dfs.clear()
        assert len(assert_fuzzy_matches_are_exhaustive(spark, input_dir)) >= 6
        comparison_counts.append(sum(pairs.count() for pairs in pair_dfs))
    assert comparison_counts[1] < 1.5 * comparison_counts[0] < 100 * len(places)


def test_oversized_block_with_distinct_street_names_avoids_all_pairs_comparison(
    spark, tmp_path, monkeypatch
):
    pair_dfs = []
    original_best = fuzzy_addresses._best
    monkeypatch.setattr(
        fuzzy_addresses,
        "_best",
        lambda pairs, edits: pair_dfs.append(pairs) or original_best(pairs, edits),
    )
    rng = random.Random(5)
    names = ["".join(rng.choices("ABCDEFGHIJLMNOPRSTUÉ", k=10)) for _ in range(1500)]
    gazetteer = [
        geocoder_hit(f"ESTRADA MUNICIPAL {name}, ZONA RURAL") for name in names
    ]
    misspelled = [
        f"{name[: i % 10]}XY{name[i % 10 + 1 :]}" for i, name in enumerate(names[:20])
    ]
    places = [
        place(None, None, address=f"ESTRADA MUNICIPL {name}, ZONA RURAL")
        for name in misspelled
    ]
    input_dir = write_tables(
        tmp_path,
        places=places,
        gazetteer=gazetteer,
        municipalities=[municipality(address_suffix="")],
    )
    assert len(assert_fuzzy_matches_are_exhaustive(spark, input_dir)) == len(places)
    assert sum(pairs.count() for pairs in pair_dfs) < 20 * len(places)


def test_fuzzy_matching_respects_max_edits(spark):
    places_df = table(
        spark,
        "places",
        [place(None, None, address=address) for address in ("RUA LARGO", "RUA LONGO")],
    )
    gazetteer_df = table(spark, "gazetteer", [geocoder_hit("RUA LARGA, Vila - QA")])
    matches_df = find_fuzzy_matches(
        places_df,
        gazetteer_df,
        table(spark, "municipalities", [municipality()]),
        max_edits=1,
    )
    assert collect_rows(matches_df, "location_id", "edits") == [(1, 1)]


@pytest.mark.parametrize(
    ("options", "targets"),
    [
        ({}, 5),
        ({"sample_size": 9}, 9),
        ({"sample_size": 9, "limit": 2}, 2),
        ({"limit": 2, "all_places": True}, None),
        ({"limit": 0}, None),
        ({"limit": -1}, None),
    ],
)
def test_all_places_overrides_limit_and_limit_overrides_sample_size(options, targets):
    assert GeocodeSettings("", "", "", **options).targets_per_list == targets


def test_limited_run_geocodes_only_targets_and_preserves_order_and_unknown_fields(
    spark, tmp_path, capsys
):
    entries = {
        "30": {"address": "RUA 1", "name": "É", "lat": -10.0, "lon": -43.5},
        "9": {"note": {"ramp": True}, "address": "RUA  1,"},
        '"2"': {"address": None, "name": "B", "lat": 0, "lon": -43.3},
        "1": {"address": "RUA 1", "name": "C", "lat": "", "lon": 0},
    }
    (tmp_path / "list.json").write_text(json.dumps(entries))
    input_dir = write_tables(
        tmp_path / "data", gazetteer=[geocoder_hit("RUA 1", "-21", "-43.5", tier=2)]
    )
    cli.main(
        [
            *(
                "geocode",
                "--lists",
                str(tmp_path / "list.json"),
                "--output",
                str(tmp_path / "out"),
            ),
            *("--gazetteer", f"{input_dir}/gazetteer.parquet", "--limit", "2"),
            *("--box", "-44", "-43", "-23", "-22", "--offset-m", "5"),
        ]
    )
    report, output_dir = capsys.readouterr().out.splitlines()
    assert report == "found 1 of 2 places; 2 needed the retry"
    output_files = ("raw/list_geocoded.json", "cleaned/list_geocoded_cleaned.json")
    raw, cleaned = (
        json.loads(Path(output_dir, name).read_text("utf-8")) for name in output_files
    )
    assert list(raw) == list(cleaned) == list(entries)
    assert raw == entries | {
        "9": entries["9"] | {"lat": -21.0, "lon": -43.5},
        '"2"': entries['"2"'] | {"lat": None, "lon": None},
    }
    assert cleaned["30"] == entries["30"] | {"lat": -22.0}
    assert cleaned["1"] == entries["1"] | {"lat": None, "lon": -43.0}
    assert cleaned["9"]["note"] == {"ramp": True}
    assert (
        0
        < metres_between((-22.0, -43.5), (cleaned["9"]["lat"], cleaned["9"]["lon"]))
        <= 5
    )


def test_resumed_run_skips_processed_places_including_unmatched(spark, tmp_path):
    places_df = table(spark, "places", [place(-22.0, -43.0), *[place(None, None)] * 30])
    municipalities_df = table(spark, "municipalities", [municipality()])

    def run_geocoding(hits: list[dict], **options) -> dict:
        gazetteer_df = table(spark, "gazetteer", hits)
        register_df = geocode_register.run(
            places_df, gazetteer_df, municipalities_df, str(tmp_path), 3, **options
        )
        return dict(collect_rows(register_df, "location_id", "status"))

    partial_statuses = run_geocoding([], stop_after=1)
    assert set(partial_statuses.values()) == {"kept", "missed", None}
    final_statuses = run_geocoding([geocoder_hit("RUA 1, Vila - QA")])
    assert final_statuses == {
        location_id: status or "first"
        for location_id, status in partial_statuses.items()
    }
    assert run_geocoding([]) == final_statuses
