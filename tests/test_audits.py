from tallymap.audits import coordinates, map_gaps, registry, tallies
from tests.support import (
    assert_rows,
    geocoder_hit,
    line,
    municipality,
    place,
    collect_rows,
    table,
)


def test_coordinate_repairs_classify_out_of_bounds_points(spark):
    in_bounds = (-22.5, -43.5)
    pending = (0.0, 0.0)
    unexplained = (-10.0, -43.5)
    points = [
        in_bounds,
        pending,
        (-43.5, -22.5),
        (22.5, -43.5),
        (-22.5, -43500.0),
        unexplained,
    ]
    repairs_df = coordinates.suggest_coordinate_repairs(
        table(spark, "places", [place(*point) for point in points]),
        table(spark, "municipalities", [municipality()]),
    )
    assert collect_rows(
        repairs_df, "location_id", "mistake", "repaired_lat", "repaired_lon"
    ) == [
        (3, "swapped_axes", *in_bounds),
        (4, "wrong_sign", *in_bounds),
        (5, "decimal_point", *in_bounds),
        (6, None, None, None),
    ]


def test_unmapped_summary_is_weighted_by_votes_not_places(spark):
    lines = [
        line("10", 10),
        line("95", 999),
        line("10", 20, place=None),
        line("10", 30, ds_local_votacao_endereco="UNKNOWN"),
        line("10", 40, ds_local_votacao_endereco="FAR"),
    ]
    summary_df = map_gaps.summarize_unmapped_votes(
        table(spark, "votes", lines),
        table(
            spark,
            "gazetteer",
            [geocoder_hit("RUA 1, Vila - QA"), geocoder_hit("FAR, Vila - QA", lat="5")],
        ),
        table(spark, "municipalities", [municipality()]),
    )
    assert collect_rows(summary_df) == [("001", 100, 20, 30, 40, 10.0)]


def test_duplicate_line_conflicts_use_null_safe_comparison(spark):
    vote_counts = {
        "10": (5, 5, 5),
        "22": (None, 5),
        "35": (None, None),
        "40": (7, 3),
        "50": (1,),
    }
    lines = [
        line(number, votes) for number in vote_counts for votes in vote_counts[number]
    ]
    duplicates_df = tallies.repeated_lines(table(spark, "votes", lines))
    assert collect_rows(
        duplicates_df, "nr_votavel", "surplus_votes", "conflicting"
    ) == [
        ("10", 10, False),
        ("22", 5, True),
        ("35", 0, False),
        ("40", 3, True),
    ]


def test_section_audit_reports_most_severe_finding(spark):
    votes = {
        "no_roll": (9, 1),
        "over_electorate": (1, 6),
        "offices_differ": (5, 4),
        "ok": (5, 5),
    }
    lines = [
        line(*vote, nr_secao=section)
        for section in votes
        for vote in zip(("10", "10123"), votes[section])
    ]
    rolls = [
        {
            "cd_municipio": "001",
            "nr_zona": "1",
            "nr_secao": section,
            "qt_eleitores": electorate,
        }
        for section in ("not_reported", "over_electorate", "offices_differ", "ok")
        for electorate in (None, 2, 5)
    ]
    audit_df = tallies.audit_section_totals(
        table(spark, "votes", lines), table(spark, "section_rolls", rolls)
    )
    assert_rows(
        collect_rows(audit_df, "nr_secao", "finding"),
        [(name, name) for name in (*votes, "not_reported")],
    )


def test_registry_conflicts_ignore_exact_duplicates_but_flag_null_acronym(spark):
    entry = {"sg_ue": "001", "nr_partido": "10", "sg_partido": "PA"}
    assert registry.find_conflicts(table(spark, "candidates", [entry] * 2)).isEmpty()
    conflicts_df = registry.find_conflicts(
        table(spark, "candidates", [entry, entry, entry | {"sg_partido": None}])
    )
    assert collect_rows(conflicts_df) == [("party", "001", "10", 2, 3)]
