"""Tests for CLI commands not already covered by the job tests."""

from pathlib import Path

import pytest

from tallymap import cli
from tallymap.plans.deliveries import TallyStore
from tallymap.storage.editions import current_edition
from tests.support import geocoder_hit, line, municipality, collect_rows, write_tables


@pytest.mark.parametrize(
    ("command", "last_stage"),
    [("national", "summaries"), ("map", "cleaned_place_lists")],
)
def test_nationwide_commands_publish_an_edition(
    spark, tmp_path, capsys, command, last_stage
):
    data_dir = write_tables(
        tmp_path / "data",
        votes=[line("10", 1), line("22", 2), line("10123", 9)],
        municipalities=[municipality()],
        gazetteer=[geocoder_hit("RUA 1, Vila - QA")],
    )
    cli.main(
        [
            *(
                command,
                "--votes",
                f"{data_dir}/votes.parquet",
                "--registry",
                f"{data_dir}/candidates.parquet",
            ),
            *(
                "--municipalities",
                f"{data_dir}/municipalities.parquet",
                "--output",
                str(tmp_path / "out"),
            ),
            *("--offices", "Prefeito", "--precision", "1"),
            *(
                ("--gazetteer", f"{data_dir}/gazetteer.parquet")
                if command == "map"
                else ()
            ),
        ]
    )
    edition = current_edition(spark, str(tmp_path / "out"))
    assert capsys.readouterr().out.strip() == edition.folder
    assert collect_rows(edition.table("results", "rows"), "proportion") == [
        (33.3,),
        (66.7,),
    ]
    assert list(Path(edition.stage_folder(last_stage)).glob("*_001.*"))


def test_load_initializes_table_and_is_idempotent(spark, odd_data, tmp_path, capsys):
    for _ in range(2):
        cli.main(
            [
                "load",
                "--deliveries",
                f"{odd_data}/vote_files.parquet",
                "--output",
                str(tmp_path),
            ]
        )
    assert capsys.readouterr().out.splitlines() == [
        "loaded 16 new files",
        "loaded 0 new files",
    ]
    source_file_ids = collect_rows(
        TallyStore(spark, str(tmp_path)).lines(), "source_file_id"
    )
    assert source_file_ids and (None,) not in source_file_ids


def test_query_writes_output_and_refuses_to_overwrite(spark, odd_data, tmp_path):
    args = [
        "query",
        "mayoral_outcomes",
        "--data",
        odd_data,
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(args)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
    with pytest.raises(Exception, match="already exists"):
        cli.main(args)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ and query.__doc__ in help_text
        for query in cli.available_queries().values()
    )
