import pytest
from pyspark.sql import functions as F

from tallymap.operators import labels, results
from tallymap.operators.lines import filter_by_offices
from tallymap.sources.tables import read_tables
from tests.support import assert_rows, line, municipality, collect_rows, table

ANA = {
    "sg_ue": "001",
    "sq_candidato": "c10123",
    "nm_urna_candidato": "ANA",
    "nr_candidato": "10123",
    "sg_partido": "PA",
    "nr_partido": "10",
    "nm_partido": "PARTIDO A",
}


def compute(spark, lines, registry=(ANA,), **options) -> results.Results:
    return results.compute_results(
        table(spark, "votes", lines),
        table(spark, "candidates", registry),
        table(spark, "municipalities", [municipality()]),
        **options,
    )


def test_labels_fall_back_from_candidate_to_party_to_tally_line_name(spark):
    numbers = ["10123", "95", "96", "10", "10999", "77", None]
    lines = [
        *(line(number, 1) for number in numbers),
        line("10123", 1, cd_municipio="002"),
    ]
    labelled = labels.with_labels(
        table(spark, "votes", lines), table(spark, "candidates", [ANA, ANA])
    )
    assert_rows(
        collect_rows(labelled, "line_no", "candidate", "party"),
        [
            (1, "ANA - 10123 (PA)", "10 - PA"),
            (2, "BRANCO", "BRANCO/NULO"),
            (3, "NULO", "BRANCO/NULO"),
            (4, "Legenda: 10 - PA", "10 - PA"),
            (5, "Legenda: 10 - PA", "10 - PA"),
            (6, None, "NOME 77"),
            (7, None, "NOME None"),
            (8, None, "NOME 10123"),
        ],
    )


@pytest.mark.parametrize(
    ("offices", "expected"),
    [
        (None, [("10", 100, 60.0), ("10123", 100, 40.0)]),
        ([], [("10", 100, 60.0), ("10123", 100, 40.0)]),
        (["Vereador"], [("10123", 40, 100.0)]),
        (["vereador"], []),
    ],
)
def test_location_total_sums_across_selected_offices(spark, offices, expected):
    shares = results.compute_office_results(
        table(spark, "votes", [line("10", 60), line("10123", 40)]), offices
    )
    assert_rows(
        collect_rows(shares, "nr_votavel", "total_votes_location", "proportion"),
        expected,
    )


def test_filter_by_offices_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        filter_by_offices(table(spark, "votes"), "Vereador")


def test_shared_id_uses_first_line_label_and_location_total_counts_only_valid_votes(
    spark,
):
    lines = [
        line("95", 3, line_no=9),
        line("10", 4, sq_candidato="-1", line_no=7),
        line("96", 2, line_no=5),
        line("22", None, line_no=1),
    ]
    assert_rows(
        collect_rows(
            compute(spark, lines).rows,
            "sq_candidato",
            "candidate",
            "votes",
            "total_votes_location",
        ),
        [("-1", "NULO", 9, 4), ("c22", None, 0, 4)],
    )


def test_votes_without_place_are_kept_with_null_id_and_share(spark):
    lines = [line("10", 5, place=None), line("10", 2, ds_local_votacao_endereco=None)]
    directory, rows = compute(spark, lines)
    assert directory.isEmpty()
    assert collect_rows(
        rows, "location_id", "votes", "total_votes_location", "proportion"
    ) == [(None, 7, None, None)]


def test_place_ids_follow_byte_order_and_keys_are_whitespace_sensitive(spark):
    lines = [
        *(line("10", 1, name) for name in "ÉaZ"),
        line("10", 1, "a", ds_local_votacao_endereco="RUA  1"),
    ]
    assert collect_rows(
        compute(spark, lines).directory, "location_id", "place_key", "address"
    ) == [
        (1, "Z, RUA 1", "RUA 1, Vila - QA"),
        (2, "a, RUA  1", "RUA 1, Vila - QA"),
        (3, "a, RUA 1", "RUA 1, Vila - QA"),
        (4, "É, RUA 1", "RUA 1, Vila - QA"),
    ]


def test_place_key_collision_assigns_two_ids_and_duplicates_rows(spark):
    lines = [
        line("10", 1, "A, B", ds_local_votacao_endereco="C"),
        line("22", 3, "A", ds_local_votacao_endereco="B, C"),
    ]
    assert_rows(
        collect_rows(
            compute(spark, lines).rows, "nr_votavel", "location_id", "proportion"
        ),
        [("10", 1, 25.0), ("10", 2, 25.0), ("22", 1, 75.0), ("22", 2, 75.0)],
    )


def test_summary_double_counts_candidate_with_two_registered_names(spark):
    rows = compute(
        spark, [line("10123", 5)], [ANA, ANA | {"nm_urna_candidato": "ANINHA"}]
    ).rows
    summary = results.summarize_candidates(rows)
    assert collect_rows(summary, "candidate", "total_votes", "locations") == [
        ("ANA - 10123 (PA)", 10, 1)
    ]


def test_summary_counts_distinct_places_for_any_id_or_label(spark):
    location_ids = [1, 31, 32, 63, 64, 65, 127, 128, 2**40, 2**40 + 63]
    rows = [
        ("1", "7", name, "P", location_id, 2, 1.5)
        for location_id in [*location_ids, None]
        for name in ("B", "A")
    ]
    columns = "cd_municipio string, sq_candidato string, candidate string, party string, location_id bigint"
    rows.append(("1", "8", None, None, None, 3, None))
    summary = results.summarize_candidates(
        spark.createDataFrame(rows, f"{columns}, votes bigint, proportion double")
    )
    assert_rows(
        collect_rows(summary),
        [
            ("1", "7", "A", "P", 44, 10, 2, 2, 1.5, 1.5),
            ("1", "8", None, None, 3, 0, 3, 3, None, None),
        ],
    )


def test_aggregation_preserves_vote_totals_regardless_of_partitioning(spark, odd_data):
    (lines,) = read_tables(spark, odd_data, "votes")
    baseline, repartitioned = (
        results.compute_office_results(df) for df in (lines, lines.repartition(7))
    )
    assert collect_rows(baseline) == collect_rows(repartitioned)
    expected_total = lines.where(F.isnotnull("cd_municipio")).agg(F.sum("qt_votos"))
    assert collect_rows(baseline.agg(F.sum("votes"))) == collect_rows(expected_total)
