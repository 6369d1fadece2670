"""Tests for importing a site. The corrupt site used here is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tallymap import cli
from tallymap.sinks import paths
from tallymap.storage.versions import read_published
from tests.support import assert_rows, municipality, collect_rows


def records(*rows: tuple) -> str:
    fields = ("location_id", "votes", "proportion", "total_votes_location")
    return json.dumps([dict(zip(fields, row)) for row in rows], indent=2)


@pytest.mark.parametrize("template", ["{a}/x_{b}.json", "{a}/{b}", "{b}/{a}/{b}.csv"])
def test_key_to_path_round_trips(spark, template):
    ids = [None, "", "None", ".", "..", "007", "-1", "a/b", "a%2Fb", "a b+c", "É", "%"]
    keys = spark.createDataFrame(
        [(a, b) for a in ids for b in ids], "a string, b string"
    )
    encoded = keys.select(
        paths.key_to_path(template, paths.NUMBER_CHARACTERS).alias("path")
    )
    decoded = encoded.where(
        paths.matches_template(template, F.col("path"))
    ).withColumns(paths.path_to_key(template, F.col("path")))
    assert collect_rows(decoded, "a", "b") == collect_rows(keys)


def test_import_site_reports_first_validation_finding_per_candidate(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    repeated_rows = [(1, 1, 0.01, 8000)] * 80
    site_files = {
        "all.csv": "party,sq_candidato,candidate,total_votes,locations\r\n"
        + 'P,007,"A, ""B""\nC",5,1\nP,-1,Blank,3,1\nP,,Nobody,80,1\nP,2,,1,1\nP,3,,1,1\nP,4,,1,1\n'
        + "P,6,,9,9\nP,7,,0,1\nP,8,,2,1\nP,9,,0,0\n",
        "map/places.json": json.dumps(
            {"1": {"name": "É", "address": "R", "note": [[[{}]]]}}, indent=1
        ),
        "map/v007.json": records((1, 2, 0.02, 8000), (None, 3, None, None)),
        "map/v-1.json": records((1, 3, 0, 8000)),
        "map/vNone.json": records(*repeated_rows),
        "map/v3.json": records(*repeated_rows)[:-1],
        "map/v4.json": "",
        "map/v5.json": records((2, 1, 50.0, 1)),
        "map/v6.json": records((2, 1, 50.0, 1)),
        "map/v7.json": "[]",
        "map/v8.json": records((1, 2, 0.03, 8000)),
        "map/v9.json": " [\n] ",
        "map/index.html": "<p>",
    }
    (tmp_path / "site/map").mkdir(parents=True)
    for name, content in site_files.items():
        (tmp_path / "site" / name).write_bytes(content.encode())
    layout_args = [
        "--summary",
        "all.csv",
        "--records",
        "map/v{sq_candidato}.json",
        "--places",
        "map/places.json",
    ]
    cli.main(
        [
            "import-site",
            f"{tmp_path}/site",
            *layout_args,
            "--municipality",
            "001",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert capsys.readouterr().out == "imported 86 records; 7 files are faulty\n"

    candidates_df, records_df = (
        read_published(spark, f"{tmp_path}/out", name)
        for name in ("candidates", "records")
    )
    assert_rows(
        collect_rows(candidates_df, "sq_candidato", "records", "votes", "finding"),
        [
            ("007", 2, 5, "ok"),
            ("-1", 1, 3, "ok"),
            (None, 80, 80, "ok"),
            ("2", None, None, "missing"),
            ("3", None, None, "unreadable"),
            ("4", None, None, "unreadable"),
            ("5", 1, 1, "unlisted"),
            ("6", 1, 1, "unknown_place"),
            ("7", 0, 0, "totals_differ"),
            ("8", 1, 2, "bad_share"),
            ("9", 0, 0, "ok"),
        ],
    )
    first_record = records_df.where("sq_candidato = '007' AND location_id = 1")
    assert collect_rows(first_record) == [
        ("001", "007", 'A, "B"\nC', "P", 1, 2, 0.02, 8000, "É", "R")
    ]
    assert all(
        (tmp_path / "site" / name).read_bytes() == content.encode()
        for name, content in site_files.items()
    )
