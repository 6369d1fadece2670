import csv
import json

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallymap.schemas import to_ddl
from tallymap.sinks import documents, paths, products
from tests.support import assert_rows, collect_rows, table

RESULTS_SCHEMA = (
    f"cd_municipio string, sq_candidato string, {to_ddl(products.RECORD_FIELDS)}"
)


def read_json(path):
    return json.loads(path.read_text("utf-8"))


def test_records_have_exact_names_sorted_entries_and_explicit_nulls(spark, tmp_path):
    rows = [
        ("001", "007", 10, 1, 0.5, 200),
        ("001", "007", 2, 3, 1.5, 200),
        ("001", "007", None, 4, None, None),
    ]
    products.write_candidate_records(
        spark.createDataFrame(rows, RESULTS_SCHEMA), str(tmp_path / "a b%é")
    )
    assert read_json(tmp_path / "a b%é/001/votes_007.json") == [
        dict(zip(products.RECORD_FIELDS, row[2:])) for row in reversed(rows)
    ]


def test_ids_are_escaped_to_unique_paths_inside_output_dir(spark, tmp_path):
    ids = [
        None,
        "",
        "None",
        "..",
        "../up",
        "a/b",
        "a%2Fb",
        "a b",
        "a+b",
        "*",
        "É",
        "9" * 200,
        "1.2",
        "_index",
        "%",
    ]
    rows = [(code, code, 1, votes, 1.0, 1) for votes, code in enumerate(ids)]
    output_dir = tmp_path / "out"
    products.write_candidate_records(
        spark.createDataFrame(rows, RESULTS_SCHEMA), str(output_dir)
    )
    assert (
        len(list(tmp_path.rglob("*.json")))
        == len(list(output_dir.glob("*/*.json")))
        == len(ids)
    )
    assert all(
        (output_dir / name / f"votes_{name}.json").exists()
        for name in ("None", "9" * 200, "1%2E2", "%C3%89")
    )
    assert_rows(
        collect_rows(
            products.read_candidate_records(spark, str(output_dir)).drop("path")
        ),
        rows,
    )


def test_id_exceeding_file_name_limit_raises(spark, tmp_path):
    df = spark.createDataFrame([("001", "9" * 400, 1, 1, 1.0, 1)], RESULTS_SCHEMA)
    with pytest.raises(Exception, match="cannot create .*votes_9999"):
        products.write_candidate_records(df, str(tmp_path))


def test_candidate_records_form_one_array_across_location_id_ranges(spark, tmp_path):
    rows = [
        ("001", code, place, 1, 1.0, 1)
        for code, place in (("7", 1), ("7", 250_001), ("8", 250_002))
    ]
    products.write_candidate_records(
        spark.createDataFrame(rows, RESULTS_SCHEMA), str(tmp_path)
    )
    written = {
        path.name: [record["location_id"] for record in read_json(path)]
        for path in tmp_path.glob("001/*")
    }
    assert written == {"votes_7.json": [1, 250_001], "votes_8.json": [250_002]}
    filtered_index = documents.read_index(spark, str(tmp_path)).where(
        F.col("sq_candidato") == "7"
    )
    arrays = products.read_candidate_arrays(spark, str(tmp_path), filtered_index)
    assert collect_rows(arrays, "records.location_id") == [((1, 250_001),)]


def test_large_place_list_is_written_as_one_file_and_read_in_parts(spark, tmp_path):
    places = spark.range(1, 300_001).selectExpr(
        "'001' AS cd_municipio", "id AS location_id", "'A' name", "'R' address"
    )
    products.write_place_lists(places, str(tmp_path), products.place_record())
    assert list(read_json(tmp_path / "voting_locations_001.json")) == list(
        map(str, range(1, 300_001))
    )
    parts = documents.read_documents(spark, str(tmp_path), frame=products.JSON_OBJECT)
    assert (
        max(collect_rows(parts.select(F.length("body"))))[0]
        < 1.1 * documents.PART_BYTES
    )
    assert (
        products.read_place_lists(spark, str(tmp_path))
        .where("position = location_id")
        .count()
        == 300_000
    )


def test_task_retry_after_mid_file_failure_writes_complete_documents(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    @F.pandas_udf("string")
    def fail_on_first_attempt(ids: pd.Series) -> pd.Series:
        if TaskContext.get().attemptNumber() == 0 and (ids == 55_000).any():
            (tmp_path / "died").touch()
            raise OSError("lost executor")
        return ids.astype(str)

    documents.write_documents(
        spark.range(60_000).withColumn("part", F.floor(F.col("id") / 20_000)),
        str(tmp_path / "out"),
        "{part}.json",
        key=["part"],
        order=["id"],
        entry=fail_on_first_attempt("id"),
        frame=products.JSON_ARRAY,
    )
    assert (tmp_path / "died").exists()
    bodies = collect_rows(
        documents.read_documents(spark, str(tmp_path / "out")), "part", "body"
    )
    assert [row_id for _, body in bodies for row_id in json.loads(body)] == list(
        range(60_000)
    )


def test_hadoop_only_file_system_output_matches_local_output(spark, tmp_path, storage):
    rows = [
        ("001", code, place, 1, 1.0, 1)
        for code in ("007", None, "a/b")
        for place in range(1, 26)
    ]
    results = spark.createDataFrame(rows[::-1], RESULTS_SCHEMA)
    places = results.where(F.col("sq_candidato") == "007")
    municipalities = spark.createDataFrame([("001",), ("002",)], "cd_municipio string")
    for output_dir in (f"{storage}/mounted", str(tmp_path / "local")):
        products.write_candidate_records(results, f"{output_dir}/records")
        products.write_place_lists(
            places, f"{output_dir}/lists", F.lit("{}"), expected=municipalities
        )
        assert_rows(
            collect_rows(
                products.read_candidate_records(spark, f"{output_dir}/records").drop(
                    "path"
                )
            ),
            rows,
        )
        products.write_candidate_records(results.limit(0), f"{output_dir}/none")
        assert products.read_candidate_records(spark, f"{output_dir}/none").isEmpty()
    mounted, local = (
        {
            str(path.relative_to(tmp_path / name)): path.read_text()
            for path in (tmp_path / name).rglob("*.json")
        }
        for name in ("mounted", "local")
    )
    assert (
        mounted == local
        and len(local) == 5
        and local["lists/voting_locations_002.json"] == "{}\n"
    )


@pytest.mark.parametrize(
    "template",
    ["{a}.json", "{a}_{b}_{c}.json", "../{a}/{b}", "/{a}/{b}", "{a}{b}", "{a}-{b}"],
)
def test_rejects_templates_allowing_collisions_or_path_traversal(template):
    with pytest.raises(ValueError):
        paths.check_template(template, ["a", "b"])


def test_summaries_round_trip_through_csv(spark, tmp_path):
    labels = [
        None,
        "",
        " ",
        ' "É", x ',
        "null",
        "a\\b",
        "two\nlines",
        "a\r\nb",
        "#1",
        '""',
    ]
    ids = [None, "", "#", "-1", "007", "10", "9", "A", "a", "É"]
    rows = [
        ("001", code, label, label, 1, 1, 0, 1, 0.0001, None)
        for code, label in zip(ids, labels)
    ]
    schema = f"cd_municipio string, {to_ddl(products.SUMMARY_FIELDS)}"
    products.write_summaries(spark.createDataFrame(rows[::-1], schema), str(tmp_path))
    assert_rows(
        collect_rows(products.read_summaries(spark, str(tmp_path)).drop("path")), rows
    )
    with open(tmp_path / "candidates_001.csv", encoding="utf-8", newline="") as file:
        written = [(row["sq_candidato"], row["party"]) for row in csv.DictReader(file)]
    assert written == [(code or "", label or "") for code, label in zip(ids, labels)]


def test_replacing_coordinates_preserves_other_fields_and_field_order(spark):
    record = {
        "note": {"b": [1, 2.5, None], "a": "é"},
        "lon": "",
        "name": "5",
        "seen": False,
        "id": 10**25,
    }
    df = spark.createDataFrame(
        [(json.dumps(record), -22.5, None)], "record string, y double, x double"
    )
    written = json.loads(
        df.select(products.replace_record_coordinates("record", "y", "x")).first()[0]
    )
    assert list(written.items()) == list((record | {"lat": -22.5, "lon": None}).items())
