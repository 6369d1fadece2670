import numpy as np
import pytest

from tallymap.analytics import legends, races, rivals
from tallymap.queries import reports, reports_sql
from tallymap.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    line,
    municipality,
    collect_rows,
    table,
    write_tables,
)


def test_rivals_match_sql_when_municipality_is_split_into_many_tiles(spark, data_dir):
    tiled = rivals.find_closest_rivals(
        read_table(spark, data_dir, "votes"), tile_cells=40
    )
    assert_matches_sql(tiled, reports_sql.CANDIDATE_RIVALS, data_dir)


def test_tiling_by_candidate_emits_only_the_closest_pairs(spark, monkeypatch):
    emitted, original_fn = [], rivals._partial_cosines
    monkeypatch.setattr(
        rivals,
        "_partial_cosines",
        lambda *args: emitted.append(original_fn(*args)) or emitted[0],
    )
    lines = [
        line(f"{n:05d}", 1 + n * place % 7, f"P{place}")
        for n in range(200)
        for place in range(20)
    ]
    assert (
        rivals.find_closest_rivals(
            table(spark, "votes", lines), tile_cells=1000
        ).count()
        == 5 * 200
    )
    assert emitted[0].count() == 5 * 200


def test_rivals_match_sql_when_tiled_by_place(spark, tmp_path):
    lines = [
        line(f"{n:05d}", n * place % 11, f"P{place}")
        for n in range(1, 8)
        for place in range(300)
    ]
    input_dir = write_tables(tmp_path, votes=lines)
    tiled = rivals.find_closest_rivals(
        read_table(spark, input_dir, "votes"), tile_cells=20
    )
    assert_matches_sql(tiled, reports_sql.CANDIDATE_RIVALS, input_dir)


def test_rivals_with_many_candidates(spark, tmp_path):
    lines = [
        line(f"{n:05d}", 1 + n % 3, f"P{(n + offset) // 2}")
        for n in range(600)
        for offset in (0, 2)
    ]
    result = rivals.find_closest_rivals(table(spark, "votes", lines), rivals=1)
    assert collect_rows(result, "sq_candidato", "rival", "shared_places") == [
        (f"c{n:05d}", f"c{n ^ 1:05d}", 2) for n in range(600)
    ]


@pytest.mark.parametrize(
    ("votes", "seats"),
    [
        ((100, 50, 30), (2, 1, 0)),
        ((30, 90, 0), (0, 3)),
        ((40, 40, 0), (2, 1)),
        ((2**60 + 1, 3 * 2**60 + 2, 0), (1, 2)),
    ],
)
def test_seat_allocation_uses_exact_averages_and_breaks_ties_by_votes_then_party(
    spark, votes, seats
):
    lines = table(spark, "votes", map(line, ("10001", "22001", "35001"), votes))
    allocated = races.council_seats(
        lines, table(spark, "municipalities", [municipality()])
    )
    assert collect_rows(allocated, "party", "seats", "elected") == [
        (party, n_seats, (f"c{party}001",)[:n_seats])
        for party, n_seats in zip(("10", "22", "35"), seats)
    ]


def test_exactly_half_does_not_win_and_a_tied_runoff_stays_open(spark):
    first_round = {"a": (51, 49), "b": (50, 50), "c": (50, 50), "d": (50, 50)}
    runoff = {"a": (0, 9), "b": (1, 2), "c": (4, 4)}
    tables = (
        table(
            spark,
            "votes",
            [
                line(*vote, cd_municipio=code)
                for code in round_votes
                for vote in zip(("10", "22"), round_votes[code])
            ],
        )
        for round_votes in (first_round, runoff)
    )
    assert collect_rows(
        races.mayoral_outcomes(*tables), "cd_municipio", "leader", "outcome", "winner"
    ) == [
        ("a", "10", "first_round", "10"),
        ("b", "10", "runoff", "22"),
        ("c", "10", "open", None),
        ("d", "10", "open", None),
    ]


def squares(values) -> float:
    return len(values) * np.var(values)


def assert_near_optimal_bands(places, value_col: str) -> None:
    for _, group in places.sort_values(value_col).groupby("cd_municipio"):
        values, n_bands = group[value_col].to_numpy(), min(
            5, group[value_col].nunique()
        )
        assert list(group["band"].unique()) == list(range(1, n_bands + 1))
        assert group["band"].is_monotonic_increasing
        assert (group.groupby(value_col)["band"].nunique() == 1).all()
        boundaries = range(len(values) + 1)
        cost = np.array(
            [
                [squares(values[i:j]) if i < j else np.inf for j in boundaries]
                for i in boundaries
            ]
        )
        min_cost = cost[0]
        for _ in range(n_bands - 1):
            min_cost = (min_cost[:, None] + cost).min(axis=0)
        actual_cost = group.groupby("band")[value_col].agg(squares).sum()
        assert actual_cost <= min_cost[-1] + 0.01 * squares(values) + 1e-12


def test_natural_breaks_are_near_optimal(spark, data_dir):
    bands = reports.natural_breaks_legend(spark, data_dir)
    places = bands.toArrow()
    assert_rows(
        collect_rows(places.drop_columns("band")),
        connect_duckdb(data_dir).sql(reports_sql.LOST_SHARES).fetchall(),
    )
    assert_near_optimal_bands(places.to_pandas(), "lost_share")


def test_natural_breaks_with_outliers_duplicates_and_too_few_values(spark):
    rng = np.random.default_rng(4)
    values_by_municipality = {
        "outlier": [100.0, *(5 + n * 1e-7 for n in range(9))],
        "constant": [3.3] * 7,
        "three": [0.0, 0.0, 1.0, 1.0 + 1e-12],
        "lone": [8.0],
        "long_tail": rng.lognormal(size=250).round(2).tolist(),
    }
    rows = [
        (code, value)
        for code, values in values_by_municipality.items()
        for value in values
    ]
    banded = legends.with_natural_breaks_band(
        spark.createDataFrame(rows, "cd_municipio string, x double"), "x"
    )
    assert_near_optimal_bands(banded.toArrow().to_pandas(), "x")
