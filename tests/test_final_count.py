import pytest

from tallymap import cli
from tallymap.plans import final_count
from tallymap.storage.versions import read_published
from tests.support import assert_rows, at, line, collect_rows, write_tables

# Synthetic delivery file with one duplicate-key row and one malformed row.
DELIVERY_CSV = """\
CD_MUNICIPIO;NR_ZONA;NR_SECAO;DS_CARGO;SQ_CANDIDATO;NR_VOTAVEL;NM_VOTAVEL;QT_VOTOS;\
NM_LOCAL_VOTACAO;DS_LOCAL_VOTACAO_ENDERECO
001;1;2;Prefeito;c10;10;A;300;E;R
001;1;2;Prefeito;c10;10;A;4000;E;R
001;1;2;Prefeito;c10;10;A;oops;E;R
"""


def change(ballot_number: str, votes: int, **overrides) -> dict:
    fields = {
        name: value
        for name, value in line(ballot_number, votes, **overrides).items()
        if name != "counted_at"
    }
    return {**fields, "op": "set", "issued_at": at(9, day=6)}


def test_final_totals_reconcile_with_deliveries_and_corrections(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        votes=[
            line("10", 1),
            line("10", 2),
            line("10", 20, nr_secao="2"),
            line("22", 5),
        ]
        + [line("22", 7, nr_zona=None)] * 2,
        vote_files=[{"content": DELIVERY_CSV.encode(), "sent_at": at(22)}],
        vote_corrections=[change("22", 6), change("22", 9, nr_zona=None)],
    )
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            *(
                "final",
                "--votes",
                f"{input_dir}/votes.parquet",
                "--deliveries",
                f"{input_dir}/vote_files.parquet",
            ),
            *(
                "--corrections",
                f"{input_dir}/vote_corrections.parquet",
                "--output",
                output_dir,
            ),
        ]
    )
    lines_df, totals_df, quarantine_df = (
        read_published(spark, output_dir, name)
        for name in ("lines", "totals", "quarantine")
    )
    assert collect_rows(totals_df.drop("cd_municipio", "ds_cargo")) == [
        ("10", 23, 4280, -4002, 0, 2, 301),
        ("22", 19, 0, 0, 1, 3, 20),
    ]
    assert collect_rows(lines_df, "line_no", "source", "qt_votos") == [
        (1, "stored", 1),
        (5, "stored", 7),
        (6, "stored", 7),
        (7, "delivery", 300),
        (8, "correction", 6),
    ]
    assert_rows(
        collect_rows(quarantine_df, "reason", "file_id", "line_no"),
        [
            ("bad_count", 1, 4),
            ("repeated_line", 1, 3),
            ("repeated_line", None, 2),
            ("incomplete_key", None, None),
        ],
    )
    with pytest.raises(final_count.TotalsMismatchError):
        final_count.check_totals(lines_df.where("line_no > 1"), totals_df)
