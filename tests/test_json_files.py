"""Tests for JSON file edge cases. Any malformed files are synthetic test data."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from tallymap.plans import geocode_lists
from tests.support import geocoder_hit, write_tables


def edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices('\\\\"",:{}[]é \n', k=rng.randrange(6)))


def edge_case_value(rng: random.Random, depth: int = 3):
    child_indices = range(rng.randrange(4) if depth else 0)
    choice = rng.randrange(4)
    if choice == 0:
        return [edge_case_value(rng, depth - 1) for _ in child_indices]
    if choice == 1:
        return {
            edge_case_text(rng): edge_case_value(rng, depth - 1) for _ in child_indices
        }
    return edge_case_text(rng) if choice == 2 else rng.choice([None, True, -1.5, 0])


def try_parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_deeply_nested_unknown_field_passes_through_unchanged(spark, tmp_path):
    nested_json = '[{"lat":' * 5000 + "1" + "}]" * 5000
    (tmp_path / "list.json").write_text(
        f'{{"1": {{"note":{nested_json},"address":"RUA 1","l\\u0061t":0}}, "2": {{}}}}'
    )
    input_dir = write_tables(tmp_path / "data", gazetteer=[geocoder_hit("RUA 1")])
    settings = geocode_lists.GeocodeSettings(
        f"{tmp_path}/list.json", f"{input_dir}/gazetteer.parquet", f"{tmp_path}/out"
    )
    output_json = Path(
        geocode_lists.run(spark, settings), "raw/list_geocoded.json"
    ).read_text()
    expected_entry = (
        f'{{"note":{nested_json},"address":"RUA 1","lat":-22.5,"lon":-43.5}}'
    )
    assert (
        output_json == f'{{\n"1":{expected_entry},\n"2":{{"lat":null,"lon":null}}\n}}\n'
    )
