import csv
import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymap import cli
from tallymap.plans import election_results, national_results
from tallymap.schemas import SchemaError
from tallymap.sinks import products
from tallymap.sources.csv_files import (
    REGISTRY_LAYOUT,
    TALLY_LAYOUT,
    RejectedInputError,
    scan_deliveries,
)
from tallymap.sources.tables import read_table, table_path
from tallymap.storage.editions import current_edition
from tests.support import geocoder_hit, line, municipality, collect_rows, write_tables

# Both CSV files are synthetic, as is the corruption that some tests inject.
VOTES_CSV = """\
UF;CD_MUNICIPIO;DS_CARGO;SQ_CANDIDATO;NR_VOTAVEL;NM_VOTAVEL;QT_VOTOS;NM_LOCAL_VOTACAO;DS_LOCAL_VOTACAO_ENDERECO
QA;001;Vereador;007;10123;ANA SILVA;2;ESCOLA;"RUA  SÃO JOÃO; 1"
QA;001;Vereador;-3;10;PARTIDO A;7998;ESCOLA;"RUA  SÃO JOÃO; 1"
QA;001;Vereador;-1;96;NULO;5;ESCOLA;"RUA  SÃO JOÃO; 1"
QA;001;Vereador;-1;95;BRANCO;1;ESCOLA;"RUA  SÃO JOÃO; 1"
QA;001;Vereador;007;10123;ANA SILVA;3;CLUBE;PRAÇA 2
QA;001;Prefeito;008;22;BIA;9;CLUBE;PRAÇA 2
QA;002;Vereador;009;10123;OUTRA;50;CLUBE;PRAÇA 2
"""
REGISTRY_CSV = """\
SG_UE;SQ_CANDIDATO;NM_URNA_CANDIDATO;NR_CANDIDATO;SG_PARTIDO;NR_PARTIDO;NM_PARTIDO
001;007;ANA;10123;PA;10;PARTIDO A
002;009;OUTRA;10123;PZ;10;PARTIDO Z
"""


def read_json(path):
    return json.loads(Path(path).read_text("utf-8"))


@pytest.fixture
def election(tmp_path) -> election_results.ElectionSettings:
    (tmp_path / "votes.csv").write_text(VOTES_CSV, "latin1")
    (tmp_path / "registry.csv").write_text(REGISTRY_CSV, "latin1")
    paths = (str(tmp_path / name) for name in ("votes.csv", "registry.csv", "out"))
    return election_results.ElectionSettings(
        *paths, "001", ", Vila - QA", encoding="latin1"
    )


@pytest.fixture
def national(tmp_path) -> national_results.NationalSettings:
    input_dir = write_tables(
        tmp_path / "data",
        votes=[
            line("10", 3, "A"),
            line("10", 1, "B"),
            line("95", 2, "B"),
            line("95", 4, "C", ds_local_votacao_endereco="RUA 2"),
            line("22", 7, None, cd_municipio="002"),
        ],
        municipalities=[municipality()],
        gazetteer=[geocoder_hit("RUA 1, Vila - QA", lat="-10")],
    )
    input_paths = (
        table_path(input_dir, name)
        for name in ("votes", "candidates", "municipalities")
    )
    return national_results.NationalSettings(*input_paths, str(tmp_path / "out"))


def test_non_utf8_files_support_cr_line_endings(spark, election):
    votes = VOTES_CSV.replace("\n", "\r").replace("; 1", ";\r\n1")
    Path(election.votes_path).write_bytes(votes.encode("latin1"))
    places = read_json(
        f"{election_results.run(spark, replace(election, strict=True))}/places/voting_locations.json"
    )
    assert [place["address"] for place in places.values()] == [
        "PRAÇA 2, Vila - QA",
        "RUA SÃO JOÃO;\n1, Vila - QA",
    ]


def test_results_command_writes_places_records_and_summary(
    spark, election, tmp_path, capsys
):
    options_file = tmp_path / "options.txt"
    options_file.write_text(
        "--encoding latin1  # as delivered\n--address-suffix ', Vila - QA'\n"
    )
    cli.main(
        [
            *(
                "results",
                "--votes",
                election.votes_path,
                "--registry",
                election.registry_path,
            ),
            *("--output", election.output, "--municipality", "001", f"@{options_file}"),
            *("--records-template", "by_id/{sq_candidato}.json"),
        ]
    )
    output_dir = Path(capsys.readouterr().out.strip())
    assert list(read_json(output_dir / "places/voting_locations.json").items()) == [
        (
            "1",
            {
                "address": "PRAÇA 2, Vila - QA",
                "name": "CLUBE",
                "lat": None,
                "lon": None,
            },
        ),
        (
            "2",
            {
                "address": "RUA SÃO JOÃO; 1, Vila - QA",
                "name": "ESCOLA",
                "lat": None,
                "lon": None,
            },
        ),
    ]
    assert read_json(output_dir / "records/by_id/007.json") == [
        {"location_id": 1, "votes": 3, "proportion": 25.0, "total_votes_location": 12},
        {
            "location_id": 2,
            "votes": 2,
            "proportion": 0.02,
            "total_votes_location": 8000,
        },
    ]
    assert list(
        csv.reader(
            (output_dir / "summary/candidates.csv").read_text("utf-8").splitlines()
        )
    ) == [
        list(products.SUMMARY_FIELDS),
        ["-1", "NULO", "BRANCO/NULO", "6", "1", "6", "6", "0.0", "0.0"],
        [
            "-3",
            "Legenda: 10 - PA",
            "10 - PA",
            "7998",
            "1",
            "7998",
            "7998",
            "99.98",
            "99.98",
        ],
        ["007", "ANA - 10123 (PA)", "10 - PA", "5", "2", "2", "3", "0.02", "25.0"],
        ["008", "", "BIA", "9", "1", "9", "9", "75.0", "75.0"],
    ]


def test_rerun_replaces_previous_outputs(spark, election, tmp_path):
    election = replace(election, site=str(tmp_path / "site"))
    election_results.run(spark, election)
    output_dir = Path(
        election_results.run(spark, replace(election, offices=["Prefeito"]))
    )
    assert [path.name for path in output_dir.glob("records/*.json")] == [
        "votes_008.json"
    ]
    summary = election_results.read_summary(spark, election)
    assert collect_rows(summary, "sq_candidato", "max_prop_votes") == [("008", 100.0)]
    assert read_json(tmp_path / "site/votes_008.json")[0]["proportion"] == 100
    assert (tmp_path / "site/candidates.csv").read_text() == (
        output_dir / "summary/candidates.csv"
    ).read_text()


def test_municipality_without_tally_lines_produces_empty_outputs(spark, election):
    output_dir = Path(
        election_results.run(spark, replace(election, municipality="999"))
    )
    assert read_json(output_dir / "places/voting_locations.json") == {}
    assert election_results.read_summary(spark, election).isEmpty()


def test_invalid_count_fails_strict_run_and_is_quarantined_otherwise(spark, election):
    Path(election.votes_path).write_text(VOTES_CSV.replace(";9;", ";oops;"), "latin1")
    with pytest.raises(RejectedInputError, match="bad_count in line 7"):
        election_results.run(spark, replace(election, strict=True))
    with pytest.raises(FileNotFoundError):
        election_results.read_summary(spark, election)

    quarantine = spark.read.parquet(
        f"{election_results.run(spark, election)}/quarantine/votes"
    )
    assert collect_rows(quarantine, "line_no", "reason") == [(7, "bad_count")]


def test_truncated_line_fails_strict_run_and_is_quarantined_otherwise(spark, election):
    Path(election.votes_path).write_text(VOTES_CSV + "QA;0\n", "latin1")
    with pytest.raises(RejectedInputError, match="bad_shape in line 9"):
        election_results.run(spark, replace(election, strict=True))
    quarantine = spark.read.parquet(
        f"{election_results.run(spark, election)}/quarantine/votes"
    )
    assert collect_rows(quarantine, "line_no", "text") == [(9, "QA;0")]


def test_quarantine_contains_all_rejected_records(spark, data_dir, tmp_path):
    inputs = {
        "votes": ("vote_files", TALLY_LAYOUT),
        "registry": ("registry_files", REGISTRY_LAYOUT),
    }
    paths = (table_path(data_dir, name) for name, _ in inputs.values())
    output_dir = election_results.run(
        spark, election_results.ElectionSettings(*paths, str(tmp_path), "60011")
    )
    for kind, (name, layout) in inputs.items():
        rejected = scan_deliveries(read_table(spark, data_dir, name), layout).rejected()
        assert collect_rows(
            spark.read.parquet(f"{output_dir}/quarantine/{kind}")
        ) == collect_rows(rejected)


def test_wrong_encoding_fails_strict_run(spark, election):
    with pytest.raises(RejectedInputError, match="undecodable"):
        election_results.run(spark, replace(election, encoding="utf-8", strict=True))


def test_national_job_validates_input_schema_before_writing(spark, national):
    votes = pq.read_table(national.votes_path)
    invalid_votes = votes.drop_columns(["qt_votos", "line_no"]).append_column(
        "qt_votos", votes["nr_zona"]
    )
    pq.write_table(invalid_votes, national.votes_path)
    with pytest.raises(
        SchemaError, match="line_no .* missing; qt_votos should be bigint but is string"
    ):
        national_results.run(spark, national)
    assert not Path(national.output).exists()


def test_national_job_resumes_after_crash_and_skips_completed_stages(
    spark, national, monkeypatch
):
    def fail_after_partial_write(_, output_dir):
        Path(output_dir).mkdir(parents=True)
        Path(output_dir, "candidates_stray.csv").write_text("header\nstray")
        raise OSError("disk lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(products, "write_summaries", fail_after_partial_write)
        national_results.run(spark, national)
    with pytest.raises(FileNotFoundError):
        current_edition(spark, national.output)

    monkeypatch.delattr(national_results, "compute_results")
    monkeypatch.delattr(products, "write_place_lists")
    national_results.run(spark, national)
    counts = national_results.count_published_records(
        current_edition(spark, national.output)
    )
    assert collect_rows(counts) == [("001", 3, 2, 4, 10), ("002", 0, 1, 1, 7)]
