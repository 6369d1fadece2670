"""A small synthetic election dataset covering every data quality issue the tables may contain.

All names, addresses and corrupted files are synthetic. The data includes nulls in all nullable columns,
duplicate rows, ties, negative counts, ambiguous place keys and ids that are unsafe as file names. One
municipality is on the antimeridian, one has a zero-area bounding box and one is missing from the
municipalities table.
"""

import csv
import io
import json
import math
import random
from datetime import timedelta

from tallymap.schemas import PLACE_TEXT_COLUMNS, TABLE_SCHEMAS
from tallymap.sources.csv_files import REGISTRY_LAYOUT, TALLY_LAYOUT
from tests.support import at, municipality

MUNICIPALITIES = [
    municipality(
        "60011", west=-43.53, east=-43.5, south=-22.53, north=-22.5, council_seats=7
    ),
    municipality(
        "007",
        address_suffix=", São Zé - QB",
        west=179.98,
        east=180.0,
        south=60.0,
        north=60.01,
    ),
    municipality(
        "7",
        address_suffix="",
        west=10.0,
        east=10.0,
        south=1.0,
        north=1.01,
        council_seats=None,
    ),
]
UNLISTED_MUNICIPALITY = municipality("../x y")
PARTIES = ["10", "22", "35", "40"]
SPELLINGS = [
    ("A, B", "C"),
    ("A", "B, C"),
    ("ÉCOLE", "RUA  A,  , 10,,  FUNDOS"),
    ("école", ' PRAÇA "C"; LOTE\t4 '),
    ("Z", "AVENIDA\N{NO-BREAK SPACE}DAS\N{EM SPACE} FLORES,,,12,"),
    ("a", "AVENIDA DAS FLORES 12"),
    ("", ""),
    ("---", "RUA \N{BALLOT BOX WITH BALLOT} " + "LONGA " * 200),
    *((f"ESCOLA {n}", f"TRAVESSA DO PORTO, {n}") for n in range(8)),
]


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    towns = [*MUNICIPALITIES, UNLISTED_MUNICIPALITY]
    votes = [
        row
        for town in towns
        for row in _lines(rng, town, _make_ballot_options(town), day=5)
    ]
    runoff_votes = [
        row
        for town in towns[:2]
        for row in _lines(rng, town, _make_ballot_options(town)[:4], day=26)
    ]
    candidates = [row for town in towns for row in _make_registry(rng, town)]
    places = [row for town in towns for row in _places(rng, town)]
    section_rolls = [
        {
            "cd_municipio": town["cd_municipio"],
            "nr_zona": zone,
            "nr_secao": str(section),
        }
        | {"qt_eleitores": rng.choice([0, 90, 300, 400, 400])}
        for town in towns
        for zone, n_sections in (("01", 20), ("1", 6), ("9", 2))
        for section in range(n_sections)
    ]
    return {
        "votes": _inject_nulls(rng, votes),
        "runoff_votes": _inject_nulls(rng, runoff_votes),
        "vote_corrections": _make_corrections(rng, votes),
        "candidates": _inject_nulls(rng, candidates, 0.04),
        "municipalities": MUNICIPALITIES,
        "section_rolls": _inject_nulls(rng, section_rolls, 0.04),
        "places": _inject_nulls(rng, places, 0.03),
        "gazetteer": [row for town in towns for row in _make_geocoder_hits(rng, town)],
        "vote_files": _make_delivery_files(
            rng, _inject_nulls(rng, votes[::4], 0.02), list(TALLY_LAYOUT.columns)
        ),
        "registry_files": _make_delivery_files(
            rng, _inject_nulls(rng, candidates[5:], 0.04), list(REGISTRY_LAYOUT.columns)
        ),
        "place_files": _make_place_lists(rng, towns),
    }


def _inject_nulls(
    rng: random.Random, rows: list[dict], null_rate: float = 0.01
) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 15)
    rng.shuffle(rows)
    return [
        {
            name: None if rng.random() < null_rate else value
            for name, value in row.items()
        }
        for row in rows
    ]


def _make_ballot_options(town: dict) -> list[tuple[str, str, str]]:
    """Return the office, ballot number and candidate id of each ballot option."""
    edge_case_ids = ["007", "", "a/b", "..", "~null", "x" * 70, "É 1", "*"]
    ballot_numbers = [f"{party}00{n}" for party in PARTIES for n in range(2)]
    return [
        *(("Prefeito", ballot_number, "-1") for ballot_number in ("95", "96")),
        *(
            ("Prefeito", party, f"{town['cd_municipio']}-{party}")
            for party in PARTIES[:3]
        ),
        *(("Vereador", ballot_number, "-1") for ballot_number in ("95", "96")),
        *(("Vereador", party, "-3") for party in [*PARTIES[:2], "7"]),
        *(("Vereador", *pair) for pair in zip(ballot_numbers, edge_case_ids)),
    ]


def _lines(
    rng: random.Random, town: dict, ballot_options: list, day: int
) -> list[dict]:
    rows = []
    for zone in ("01", "1"):
        for section in range(18):
            place_text = rng.choice(SPELLINGS)
            counted_at = at(20, day=day) + timedelta(
                minutes=rng.choice([0, 9.99, 10, 45, 90, 400])
            )
            for office, ballot_number, candidate_id in rng.sample(
                ballot_options, len(ballot_options) * 4 // 5 + 1
            ):
                vote_count = (
                    0
                    if place_text[0] == "ESCOLA 7"
                    else rng.choice([-1, 0, 5, 5, *range(20, 34)])
                )
                rows.append(
                    {
                        "sg_uf": "QA" if town["west"] < 0 else "QB",
                        "cd_municipio": town["cd_municipio"],
                        "nr_zona": zone,
                        "nr_secao": str(section),
                        "ds_cargo": office,
                        "sq_candidato": candidate_id,
                        "nr_votavel": ballot_number,
                        "nm_votavel": (
                            ""
                            if ballot_number == "7"
                            else f' "OPÇÃO", {ballot_number} '
                        ),
                        "qt_votos": vote_count,
                        **dict(zip(PLACE_TEXT_COLUMNS, place_text)),
                        "counted_at": counted_at,
                    }
                )
    return rows


def _make_corrections(rng: random.Random, votes: list[dict]) -> list[dict]:
    target_rows = rng.choices(rng.sample(votes, 60), k=120)
    columns = TABLE_SCHEMAS["vote_corrections"]
    payloads = [
        {name: value for name, value in row.items() if name in columns}
        | {"qt_votos": rng.randrange(40)}
        | rng.choice([{}, {}, {}, {"nr_secao": "99"}, {"nm_local_votacao": "ANEXO"}])
        for row in target_rows
    ]
    changes = [
        row
        | {"change_id": change_id, "op": rng.choice(["set", "set", "delete"])}
        | {"issued_at": at(20) + timedelta(hours=rng.choice([0, 30, 30, 72, 73, 200]))}
        for change_id, row in enumerate(_inject_nulls(rng, payloads, 0.03))
    ]
    return changes + changes[::7]


def _make_registry(rng: random.Random, town: dict) -> list[dict]:
    rows = [
        {
            "sg_ue": town["cd_municipio"],
            "sq_candidato": candidate_id,
            "nm_urna_candidato": f'ZÉ "{ballot_number}"; O BOM',
            "nr_candidato": ballot_number,
            "sg_partido": f"P{ballot_number[:2]}",
            "nr_partido": ballot_number[:2],
            "nm_partido": f"PARTIDO {ballot_number[:2]}",
            "ds_cargo": office,
        }
        for office, ballot_number, candidate_id in _make_ballot_options(town)
        if candidate_id not in ("-1", "-3") and not ballot_number.startswith("40")
    ]
    variants = [
        {"nm_urna_candidato": "OUTRO"},
        {"sg_partido": "PX"},
        {"sq_candidato": "silent"},
    ]
    return rows + [rng.choice(rows) | variant for variant in variants]


def _random_point(rng: random.Random, town: dict) -> tuple[float, float]:
    centre = (town["south"] + town["north"]) / 2, (town["west"] + town["east"]) / 2
    uniform_point = rng.uniform(town["south"], town["north"]), rng.uniform(
        town["west"], town["east"]
    )
    corner = town["north"], town["east"]
    return rng.choice(
        [*[uniform_point] * 6, centre, centre, (centre[0] + 2e-7, centre[1]), corner]
    )


def _places(rng: random.Random, town: dict) -> list[dict]:
    lat, lon = _random_point(rng, town)
    invalid_points = [(None, None)] * 8 + [
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.0, lon),
        (math.nan, lon),
        (lat, None),
    ]
    out_of_bounds_points = [
        (lon, lat),
        (lat, -lon),
        (lat * 1000, lon),
        (lat + 1, lon),
        (math.inf, lon),
    ]
    points = (
        [_random_point(rng, town) for _ in range(len(SPELLINGS) + 6)]
        + invalid_points
        + out_of_bounds_points
    )
    return [
        {
            "cd_municipio": town["cd_municipio"],
            "name": name,
            "address": address,
            "lat": lat,
            "lon": lon,
        }
        for (name, address), (lat, lon) in zip(SPELLINGS * 3, points)
    ]


def _make_geocoder_hits(rng: random.Random, town: dict) -> list[dict]:
    rows = []
    for _, address in rng.choices(SPELLINGS, k=30):
        lat, lon = _random_point(rng, town)
        kind = rng.choice(["building", "building", "street", "town", None])
        rows.append(
            {
                "address": rng.choice([address] * 3 + [address[1:], f"X{address}Y"])
                + town["address_suffix"],
                "tier": rng.choice([1, 1, 2, 3]),
                "hit_rank": rng.choice([1, 1, 2]),
                "lat": rng.choice(
                    [f"{lat}"] * 8
                    + [f" {lat:+e} ", f"{lat + 3}", "1e999", "1,5", "1d", None]
                ),
                "lon": rng.choice([f"{lon}"] * 12 + ["NaN", "", "n/a"]),
                "kind": kind,
                "importance": rng.choice([rng.random()] * 5 + [None, math.nan]),
                "confirmed": rng.choice([kind == "building"] * 3 + [None]),
            }
        )
    return rows


def _make_delivery_files(
    rng: random.Random, rows: list[dict], columns: list[str]
) -> list[dict]:
    files = []
    for file_index in range(12):
        missing_column = {1: columns[0], 2: "nr_zona"}.get(file_index)
        header = [
            name
            for name in rng.sample([*columns, "extra"], len(columns) + 1)
            if name != missing_column
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter=";",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writerow(name.upper() for name in header)
        for row in rows[file_index::12] if file_index else []:
            if rng.random() < 0.2:
                row = row | {
                    "qt_votos": rng.choice(
                        ["+7", "007", " 7", "7.0", "٧", "oops", "9" * 19]
                    )
                }
            fields = [
                rng.choice(["", "null", "NULL"]) if row.get(name) is None else row[name]
                for name in header
            ]
            writer.writerow(rng.choice([fields] * 20 + [fields[1:], [*fields, ""], []]))
        encoding = ["latin1", "utf-8", None][file_index % 3]
        content = buffer.getvalue().encode(encoding or "utf-8", "replace")
        files.append({"encoding": encoding, "content": content})
    files += [
        files[4],
        files[4] | {"encoding": None},
        files[3] | {"encoding": "utf-8"},
        {"content": b""},
    ]
    return [
        file
        | {
            "file_name": f"file_{file_index}.csv",
            "sent_at": at(rng.randrange(3), day=6),
        }
        for file_index, file in enumerate(files)
    ]


def _make_place_lists(rng: random.Random, towns: list[dict]) -> list[dict]:
    place_files = []
    for town in [*towns, towns[0] | {"cd_municipio": None}]:
        entries = {}
        for entry_id, (name, address) in zip(rng.sample(range(99), 99), SPELLINGS):
            lat, lon = _random_point(rng, town)
            points = [
                {"lat": lat, "lon": lon},
                {"lat": lat + 5, "lon": lon},
                {"lat": None, "lon": None},
            ]
            invalid_points = [
                {},
                {"lat": "", "lon": lon},
                {"lat": 0, "lon": 0},
                {"lat": f"{lat}", "lon": True},
            ]
            text_fields = {"address": address + town["address_suffix"], "name": name}
            entries[str(entry_id)] = rng.choice(
                [text_fields] * 5 + [{"note": [1]}]
            ) | rng.choice(points + invalid_points)
        body = json.dumps(
            entries, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2])
        )
        place_files.append({"cd_municipio": town["cd_municipio"], "body": body})
    valid_json = place_files[0]["body"]
    return place_files + [
        place_files[0] | {"body": body}
        for body in (None, "", "{}", "[]", valid_json[:-1], valid_json + "x")
    ]
