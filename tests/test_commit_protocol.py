"""Tests for failed, late and retried task attempts, and for files modified after commit. All faults are simulated."""

import csv
import json
import time
from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallymap.sinks import documents, drafts, products
from tallymap.sinks.drafts import Drafts, FileFraming
from tallymap.storage import files
from tallymap.storage.folders import Folder
from tallymap.storage.scratch import stage_table
from tallymap.storage.task_files import s3_options
from tests.support import assert_rows, collect_rows


def write_numbers(
    spark, folder, num_rows: int, rows_per_file: int, entry=None, **options
) -> None:
    df = spark.range(num_rows).withColumn("part", F.floor(F.col("id") / rows_per_file))
    entry = F.col("id").cast("string") if entry is None else entry
    layout = {
        "key": ["part"],
        "order": ["id"],
        "entry": entry,
        "frame": products.JSON_ARRAY,
    }
    documents.write_documents(df, str(folder), "{part}.json", **layout, **options)


def entries(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "path string, serial bigint, entry binary")


def test_no_files_are_committed_when_all_task_attempts_fail(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    @F.pandas_udf("string")
    def failing_udf(ids: pd.Series) -> pd.Series:
        if (ids == 59_900).any():
            raise OSError("lost executor")
        return ids.astype(str)

    with pytest.raises(Exception, match="lost executor"):
        write_numbers(spark, tmp_path, 60_000, 20_000, failing_udf("id"))
    time.sleep(2)
    assert not list(tmp_path.rglob("*.json")) and not (tmp_path / "_index").exists()


def test_zombie_task_attempt_cannot_overwrite_committed_file(spark, tmp_path):
    with Drafts(Folder(spark, str(tmp_path))) as staging:
        entries_df = entries(spark, [("a.json", i, b"1") for i in range(3)])
        drafts.promote(
            staging.folder, staging.write(entries_df, products.JSON_ARRAY)
        ).collect()
        schema = pa.schema(
            {"path": pa.string(), "serial": pa.int64(), "draft": pa.string()}
        )
        zombie_writer = drafts._Writer(
            staging.folder.direct, staging._place.name, products.JSON_ARRAY, 100, schema
        )
        # A Python worker cannot distinguish a killed task from the end of its input.
        (metadata_batch,) = zombie_writer.write_stretches(
            iter(entries_df.limit(2).toArrow().to_batches())
        )
        assert json.loads(
            (tmp_path / metadata_batch["draft"][0].as_py()).read_text()
        ) == [1, 1]
    assert [path.name for path in tmp_path.iterdir()] == ["a.json"]
    assert json.loads((tmp_path / "a.json").read_text()) == [1, 1, 1]


def test_promote_is_idempotent_but_fails_if_draft_and_target_are_missing(
    spark, tmp_path, storage
):
    with Drafts(Folder(spark, storage)) as staging:
        drafts_df = stage_table(
            staging.write(
                entries(spark, [("in/a.txt", 5, b"b\n"), ("in/a.txt", 1, b"a")])
            )
        )
        assert not (tmp_path / "in").exists()
        for _ in range(2):
            assert collect_rows(
                drafts.promote(staging.folder, drafts_df), "path", "entries", "size"
            ) == [("in/a.txt", 2, 3)]
        assert (tmp_path / "in/a.txt").read_text() == "ab\n"
        (tmp_path / "in/a.txt").unlink()
        with pytest.raises(Exception, match="lost the draft of in/a.txt"):
            drafts.promote(staging.folder, drafts_df).collect()


def test_stale_file_of_same_size_does_not_mask_missing_draft(spark, tmp_path, storage):
    (tmp_path / "votes.json").write_text("[17]\n")
    with Drafts(Folder(spark, storage)) as staging:
        drafts_df = stage_table(
            staging.write(entries(spark, [("votes.json", 0, b"[18]\n")]))
        )
    with pytest.raises(Exception, match="lost the draft of votes.json"):
        drafts.promote(staging.folder, drafts_df).collect()
    assert documents.filter_intact_drafts(staging.folder, drafts_df).isEmpty()


def test_writes_empty_files_and_arbitrary_trailing_bytes(spark, tmp_path, storage):
    contents = {
        "lines": [b"a\n", b"b\n"],
        "open": [b"7;1\n" * 30, b"x" * 99, b"27", b""],
        "in/accent": ["\ufeffé\né".encode()],
        "empty": [b""],
    }
    rows = [
        (path, serial, entry)
        for path, content in contents.items()
        for serial, entry in enumerate(content)
    ]
    documents.write_entries(entries(spark, rows), storage, part_bytes=50)
    written = [(path, (tmp_path / path).read_bytes()) for path in contents]
    assert written == [(path, b"".join(content)) for path, content in contents.items()]
    digests = [(path, sha256(data).hexdigest()) for path, data in written]
    assert_rows(
        collect_rows(documents.read_index(spark, storage), "path", "sha256"), digests
    )


@pytest.mark.parametrize("stretch", [None, 250], ids=["sampled", "by position"])
def test_skewed_place_list_is_serialized_in_parallel_to_one_file(
    spark, tmp_path, storage, stretch
):
    @F.pandas_udf("string")
    def get_partition_id(location_ids: pd.Series) -> pd.Series:
        return pd.Series([str(TaskContext.get().partitionId())] * len(location_ids))

    places_df = spark.range(20_000).selectExpr(
        "'001' AS cd_municipio", "id * 7919 % 20000 AS location_id"
    )
    size_options = {"part_bytes": 10_000, "stretch_positions": stretch}
    products.write_place_lists(
        places_df, storage, get_partition_id("location_id"), **size_options
    )
    data = (tmp_path / "voting_locations_001.json").read_bytes()
    partition_by_place = json.loads(data)
    assert (
        list(partition_by_place) == list(map(str, range(20_000)))
        and len(set(partition_by_place.values())) == 8
    )
    (row,) = documents.read_index(spark, storage).collect()
    assert (row.entries, row.size, row.sha256) == (
        20_000,
        len(data),
        sha256(data).hexdigest(),
    )
    assert len(row.parts) > 10 and not list(tmp_path.glob("_drafts*"))


def test_rejects_truncated_modified_and_missing_files(spark, tmp_path):
    write_numbers(spark, tmp_path, 4000, 1000, part_bytes=1000)
    original_text = (tmp_path / "1.json").read_text()
    (tmp_path / "0.json").write_text("[\n0\n]\n")
    (tmp_path / "1.json").write_text(original_text.replace("1500", "1050"))
    (tmp_path / "2.json").unlink()
    index_df = documents.read_index(spark, str(tmp_path))
    corrupt_files = [
        ("0.json", "wrong_size"),
        ("1.json", "wrong_digest"),
        ("2.json", "missing"),
    ]
    assert (
        collect_rows(
            documents.find_corrupt_documents(Folder(spark, str(tmp_path)), index_df)
        )
        == corrupt_files
    )
    for (path, reason), framing in zip(
        corrupt_files, (products.JSON_ARRAY, None, products.JSON_ARRAY)
    ):
        with pytest.raises(Exception, match=f"damaged document .*/{path}: {reason}"):
            documents.read_documents(
                spark, str(tmp_path), index_df.where(index_df.path == path), framing
            ).count()


def test_large_summary_is_read_back_in_parallel_parts(spark, tmp_path, storage):
    label = F.concat(F.lit('two\n"lines",\n'), "id")
    summary_columns = (
        F.col("id").cast(dtype).alias(name)
        for name, dtype in products.SUMMARY_FIELDS.items()
    )
    summary_df = spark.range(2000).select(
        F.lit("001").alias("cd_municipio"), *summary_columns, label.alias("label")
    )
    summary_df = summary_df.withColumn("candidate", F.col("label")).drop("label")
    products.write_summaries(summary_df, storage, part_bytes=4000)
    with open(tmp_path / "candidates_001.csv", encoding="utf-8", newline="") as file:
        assert [row["sq_candidato"] for row in csv.DictReader(file)] == sorted(
            map(str, range(2000))
        )
    parts_df = documents.read_documents(
        spark, storage, frame=products.summary_framing()
    )
    assert max(collect_rows(parts_df.select(F.length("body"))))[0] < 4500
    assert_rows(
        collect_rows(products.read_summaries(spark, storage).drop("path")),
        collect_rows(summary_df),
    )


def test_mounted_folder_files_are_promoted_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(files, "HadoopFolder")
    write_numbers(spark, files.mount(spark, str(tmp_path)), 7000, 7)
    written = [json.loads((tmp_path / f"{i}.json").read_text()) for i in range(1000)]
    assert written == [list(range(start, start + 7)) for start in range(0, 7000, 7)]


def test_per_bucket_s3_settings_override_global_settings():
    # The access keys are dummy values.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.maps.access.key": "own",
        "fs.s3a.bucket.other.endpoint.region": "elsewhere",
        "fs.s3a.endpoint": "store.invalid",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    expected = {
        "access_key": "own",
        "endpoint_override": "store.invalid",
        "scheme": "http",
    }
    assert s3_options("maps", settings.get) == expected


def test_range_reads_return_exact_bytes(spark, tmp_path, storage, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = b"".join(b"\xff\r" * (i % 300) + b"\n" for i in range(0, 900, 70))
    contents = {
        "plain": lines,
        "open": lines + b"x",
        "marked": b"\xef\xbb\xbf" + lines,
        "a b/both": b"\xef\xbb\xbfx",
    }
    (tmp_path / "a b").mkdir()
    for name, data in contents.items():
        (tmp_path / name).write_bytes(data)
    byte_ranges = [
        (0, 0),
        (0, 2),
        (1, 700),
        (499, 2),
        (len(lines) - 1, 10),
        (0, 9999),
        (9999, 1),
    ]
    requests = [
        (name, *byte_range)
        for name in [*contents, "absent"]
        for byte_range in byte_ranges
    ]
    df = (
        Folder(spark, storage)
        .reader()
        .read(spark.createDataFrame(requests, "path string, start long, size long"))
    )
    assert_rows(
        collect_rows(df, "path", "start", "size", "file_size", "data"),
        [
            (
                name,
                start,
                size,
                len(contents.get(name, b"")) or None,
                contents.get(name, b"")[start : start + size],
            )
            for name, start, size in requests
        ],
    )


def test_file_without_entries_has_no_blank_line():
    framings = [
        products.JSON_ARRAY,
        FileFraming("a,b\r\n", "\r\n", "\r\n"),
        FileFraming(),
    ]
    assert [framing.empty for framing in framings] == ["[]\n", "a,b\r\n", ""]
