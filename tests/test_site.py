import json
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallymap import cli
from tallymap.sinks import documents, products
from tallymap.storage.scratch import scratch_folder
from tests.support import geocoder_hit, line, municipality, write_tables


def prepare(spark, rows: list[tuple], **templates: str) -> dict[str, str]:
    df = spark.createDataFrame(rows, "town string, id string, value string")
    staging_dirs = {}
    for product, template in (templates or {"records": "{town}/{id}.json"}).items():
        staging_dirs[product] = scratch_folder(spark, product)
        layout = {
            "key": ["town", "id"],
            "order": [],
            "entry": F.col("value"),
            "frame": products.JSON_ARRAY,
        }
        documents.write_documents(df, staging_dirs[product], template, **layout)
    return staging_dirs


@pytest.fixture(scope="module")
def releases(spark) -> list[dict[str, str]]:
    """Stage two releases of two products. Each product has one unchanged, updated, deleted and added file."""
    data = [
        [("1", "k", "1"), ("1", "r", "2"), ("2", "w", "3")],
        [("1", "k", "1"), ("1", "r", "4"), ("3", "a", "5")],
    ]
    return [
        prepare(spark, rows, first="x/{town}/{id}.json", second="y/{town}/{id}.json")
        for rows in data
    ]


def file_identities(root) -> dict[str, tuple[int, int]]:
    return {
        str(path.relative_to(root)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in root.rglob("*.json")
    }


def read_json_files(root) -> dict[str, object]:
    return {
        str(path.relative_to(root)): json.loads(path.read_text())
        for path in root.rglob("*.json")
    }


def test_site_command_publishes_each_product_to_its_path(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        votes=[
            line("10", 3, sq_candidato=None),
            line("22", 7, None, cd_municipio="é/2", sq_candidato="None"),
        ],
        municipalities=[municipality()],
        gazetteer=[geocoder_hit("RUA 1, Vila - QA", lat="-10")],
    )
    cli.main(
        [
            *(
                "site",
                "--votes",
                f"{input_dir}/votes.parquet",
                "--registry",
                f"{input_dir}/candidates.parquet",
            ),
            *(
                "--municipalities",
                f"{input_dir}/municipalities.parquet",
                "--gazetteer",
                f"{input_dir}/gazetteer.parquet",
            ),
            *(
                "--output",
                str(tmp_path / "site"),
                "--cleaned-places",
                "maps/{cd_municipio}.json",
            ),
        ]
    )
    published = read_json_files(tmp_path / "site")
    assert (
        len(published) == 8
        and len(list(tmp_path.glob("site/data_*/candidates.csv"))) == 2
    )
    assert published["data_001/processed/votes_None.json"][0]["votes"] == 3
    assert (
        published["data_%C3%A9%2F2/processed/votes_%4E%6F%6E%65.json"][0]["location_id"]
        is None
    )
    assert (
        published["data_001/processed/voting_locations_geocoded.json"]["1"]["lat"]
        == -10
    )
    assert (
        published["maps/001.json"]["1"]["lat"] == -22
        and published["maps/%C3%A9%2F2.json"] == {}
    )
