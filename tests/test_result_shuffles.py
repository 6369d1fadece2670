"""Tests for the shuffle and storage cost of results and their output files. All names are synthetic."""

import pyarrow.parquet as pq

from tallymap.operators import labels
from tallymap.queries import result_steps, results
from tests.support import line, municipality, collect_rows, table, write_tables
from tests.test_data_movement import executed_nodes


def test_national_job_compresses_tables_and_indexes_with_zstd(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        votes=[line("10", 3), line("22", 4)],
        municipalities=[municipality()],
    )
    assert collect_rows(
        results.national_results_job(spark, input_dir, str(tmp_path / "out"))
    ) == [("001", 1, 2, 2, 7)]
    file_metadata = [
        (path.parent.name, pq.read_metadata(path))
        for path in (tmp_path / "out").rglob("*.parquet")
    ]
    codecs = {
        (name, meta.row_group(0).column(0).compression)
        for name, meta in file_metadata
        if meta.num_rows
    }
    assert codecs == {("directory", "ZSTD"), ("rows", "ZSTD"), ("documents", "ZSTD")}


def test_ballot_option_columns_are_adjacent_in_shuffles(spark, tmp_path):
    records_df = result_steps.record_rows(
        spark, write_tables(tmp_path, votes=[line("10", 3), line("22", 4)])
    )
    schemas = [
        list(node.schema().fieldNames())
        for node in executed_nodes(records_df)
        if node.nodeName() == "Exchange"
    ]
    option_columns = [
        columns[columns.index("sq_candidato") :][:3]
        for columns in schemas
        if "votes" in columns
    ]
    assert option_columns == [["sq_candidato", "nr_votavel", "nm_votavel"]] * 2


def test_blank_and_spoiled_vote_labels_do_not_depend_on_names(spark):
    numbers = ["95", "96", "95001", None]
    lines = table(spark, "votes", [line(number, 1) for number in numbers])
    registry = table(spark, "candidates")
    cleared = labels.without_unshown_names(lines, registry)
    assert collect_rows(cleared.where("nm_votavel IS NULL"), "nr_votavel") == [
        ("95",),
        ("96",),
    ]
    actual, expected = (
        collect_rows(labels.with_labels(df, registry).drop("nm_votavel"))
        for df in (cleared, lines)
    )
    assert actual == expected
