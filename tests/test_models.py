"""Validate estimates and models against exact results, brute-force baselines or held-out data."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallymap.analytics import estimates
from tallymap.models import (
    anomalies,
    hit_scores,
    party_mix,
    projection,
    runoff,
    section_mix,
)
from tallymap.models.similar_places import find_similar_places
from tallymap.queries import models, models_sql
from tallymap.queries.shared_sql import scoring
from tallymap.schemas import PLACE_KEY, SECTION_KEY, TALLY_KEY
from tallymap.sources.tables import read_table, read_tables
from tallymap.storage.versions import VersionStore, read_published
from tests.support import (
    assert_rows,
    at,
    connect_duckdb,
    line,
    collect_rows,
    sample_data_dir,
    table,
)

HOLDOUT_CONDITION = "right(nr_secao, 1) IN ('0', '5')"


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def scoring_lines(data_dir: str, office: str | None = None) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {scoring('lines', office=office)} FROM lines")
        .df()
    )


def vote_shares(
    lines: pd.DataFrame, index_cols: list[str], pivot_col: str
) -> pd.DataFrame:
    votes = lines.pivot_table(
        "qt_votos", index_cols, pivot_col, "sum", fill_value=0
    ).astype(float)
    return votes.div(votes.sum(axis=1), axis=0)


def party_shares(data_dir: str) -> pd.DataFrame:
    return vote_shares(scoring_lines(data_dir, "Vereador"), PLACE_KEY, "party")


def council(spark, *place_votes: tuple[int, ...]):
    """Build party mixes from each place's votes for parties 10, 11, etc., with one municipality per place."""
    lines = [
        line(f"{10 + party}001", votes, cd_municipio=f"{place_idx:03d}")
        for place_idx, counts in enumerate(place_votes)
        for party, votes in enumerate(counts)
    ]
    return party_mix.compute_party_mixes(table(spark, "votes", lines))


def test_party_reach_is_within_five_percent(spark, data_dir):
    lines = scoring_lines(data_dir).dropna(subset=["sg_uf", "place_key"])
    groups = dict(iter(lines.groupby(["party", "sg_uf"])))
    groups |= {(party, None): rows for party, rows in lines.groupby("party")}
    result = collect_rows(models.approx_party_reach(spark, data_dir))
    assert len(result) == len(groups)
    for party, state, places, votes in result:
        rows = groups[party, state]
        assert places == pytest.approx(
            len(rows[PLACE_KEY].drop_duplicates()), rel=0.05, abs=2
        )
        assert votes == rows["qt_votos"].sum()


def test_share_quantile_rank_error_is_within_one_percent(spark, data_dir):
    shares = (
        100
        * vote_shares(
            scoring_lines(data_dir), ["ds_cargo", *PLACE_KEY], "party"
        ).stack()
    )
    groups = dict(iter(shares[shares > 0].groupby(["ds_cargo", "party"])))
    result = collect_rows(models.approx_share_quantiles(spark, data_dir))
    assert len(result) == 6 * len(groups)
    for office, party, percentile, places, share in result:
        values = groups[office, party]
        min_rank = (values < share - 1e-9).sum() + 1
        max_rank = (values < share + 1e-9).sum()
        tolerance = 0.01 * places + 1
        assert places == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * places / 100 <= max_rank + tolerance


def test_quick_count_uses_only_a_ten_percent_sample_of_sections(
    spark, data_dir, tmp_path
):
    lines = scoring_lines(data_dir, "Vereador").dropna(subset=SECTION_KEY)
    result = frame(
        models.quick_count_estimate(spark, data_dir, str(tmp_path))
    ).set_index("party")
    sample = frame(read_published(spark, str(tmp_path), "sections"))
    sample_size = math.ceil(len(lines[SECTION_KEY].drop_duplicates()) / 10)
    assert (
        len(sample.drop_duplicates()) == sample_size
        and (result["sampled_sections"] == sample_size).all()
    )
    assert sorted(result.index) == sorted(lines["party"].unique())

    sampled_votes = (
        lines.merge(sample)
        .groupby("party")["qt_votos"]
        .sum()
        .reindex(result.index, fill_value=0)
    )
    assert result["share"].tolist() == pytest.approx(
        (100 * sampled_votes / sampled_votes.sum()).tolist()
    )
    assert result["margin"].between(0, 100 / math.sqrt(sample_size)).all()


def test_quick_count_margins_cover_true_shares_and_sampling_is_deterministic(spark):
    input_dir = sample_data_dir("sf0.01")
    votes = (
        scoring_lines(input_dir, "Vereador")
        .dropna(subset=SECTION_KEY)
        .groupby("party")["qt_votos"]
        .sum()
    )
    lines = read_table(spark, input_dir, "votes")
    result = collect_rows(estimates.quick_count(lines).estimates)
    covered = [
        abs(share - 100 * votes[party] / votes.sum()) <= margin
        for party, _, share, margin in result
    ]
    assert np.mean(covered) >= 0.75
    assert collect_rows(estimates.quick_count(lines.repartition(3)).estimates) == result


def assert_neighbour_recall(result: pd.DataFrame, shares: pd.DataFrame) -> None:
    unit_vectors = shares.to_numpy() / np.linalg.norm(shares, axis=1, keepdims=True)
    municipalities = shares.index.codes[0]
    cosines = np.where(
        municipalities[:, None] != municipalities, unit_vectors @ unit_vectors.T, -1
    )
    place_idx = shares.index.get_indexer(pd.MultiIndex.from_frame(result[PLACE_KEY]))
    neighbour_idx = shares.index.get_indexer(
        pd.MultiIndex.from_frame(result[["other_municipio", "other_place_key"]])
    )
    assert len(set(zip(place_idx, neighbour_idx))) == len(result) == 5 * len(shares)
    assert np.allclose(
        result["similarity"], cosines[place_idx, neighbour_idx], rtol=0, atol=1e-12
    )
    assert (
        result.sort_values("position").groupby(PLACE_KEY)["similarity"].diff().dropna()
        <= 0
    ).all()
    assert (
        result["similarity"] >= np.sort(cosines)[place_idx, -5] - 1e-6
    ).mean() >= 0.95


def test_similar_places_have_high_recall(spark, data_dir):
    assert_neighbour_recall(
        frame(models.approx_similar_places(spark, data_dir)), party_shares(data_dir)
    )


def test_similar_places_with_cells_split_into_shards(spark):
    input_dir = sample_data_dir("sf0.01")
    result = find_similar_places(
        party_mix.compute_party_mixes(read_table(spark, input_dir, "votes")),
        shard_places=40,
    )
    assert_neighbour_recall(frame(result), party_shares(input_dir))


def test_identical_places_get_up_to_five_neighbours_from_other_municipalities(spark):
    lines = [
        line("10001", 1, str(n), cd_municipio="big" if n > 1 else "small")
        for n in range(40)
    ]
    result = find_similar_places(
        party_mix.compute_party_mixes(table(spark, "votes", lines))
    )
    counts = result.groupBy("cd_municipio", "other_municipio", "similarity").count()
    assert collect_rows(counts) == [
        ("big", "small", 1.0, 38 * 2),
        ("small", "big", 1.0, 2 * 5),
    ]


def best_kmeans_cost(points: np.ndarray, n_restarts: int = 200) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_restarts):
        centroids = points[rng.choice(len(points), 8, replace=False)]
        for _ in range(20):
            sq_distances = (
                (points**2).sum(1)[:, None]
                - 2 * points @ centroids.T
                + (centroids**2).sum(1)
            )
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_profile_clustering_cost_is_close_to_best_kmeans_cost(
    spark, data_dir, tmp_path
):
    shares = party_shares(data_dir)
    result = frame(models.cluster_places_by_party_mix(spark, data_dir, str(tmp_path)))
    result = result.set_index(PLACE_KEY).sort_index()
    assert result.index.equals(shares.index)
    centroids = shares.groupby(result["cluster"]).mean()
    assert list(centroids.index) == list(range(8))
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        result["distance"], distances[np.arange(len(shares)), result["cluster"]]
    )
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.97
    assert (result["distance"] ** 2).sum() <= 1.15 * best_kmeans_cost(shares.to_numpy())
    written = frame(read_published(spark, str(tmp_path), "profiles"))
    assert np.allclose(
        written.pivot(index="cluster", columns="party", values="fraction"), centroids
    )


@pytest.mark.parametrize("distinct", [1, 3, 9])
def test_equal_mixes_share_a_cluster_and_no_cluster_is_empty(spark, distinct):
    same_mix = [(n, n) for n in range(1, 40)]
    result = frame(
        party_mix.profiles(
            council(spark, *same_mix, *((1, n + 1) for n in range(1, distinct)))
        ).places
    )
    assert sorted(result["cluster"].unique()) == list(range(min(distinct, 8)))
    assert result.sort_values("cd_municipio")["cluster"][: len(same_mix)].nunique() == 1


def test_principal_components_match_svd(spark, data_dir, tmp_path):
    shares = party_shares(data_dir)
    left_vectors, singular_values, _ = np.linalg.svd(
        shares - shares.mean(), full_matrices=False
    )
    result = frame(
        models.party_mix_components(spark, data_dir, str(tmp_path))
    ).set_index(PLACE_KEY)
    scores = result.sort_index()[["score_1", "score_2"]].to_numpy()
    expected = left_vectors[:, :2] * singular_values[:2]
    assert np.allclose(
        scores, expected * np.sign((scores * expected).sum(axis=0)), atol=1e-8
    )
    written = frame(read_published(spark, str(tmp_path), "components")).groupby(
        "component"
    )
    assert np.allclose(
        written["explained_variance"].first(), scores.var(axis=0, ddof=1)
    )
    assert np.allclose(written["weight"].agg(np.linalg.norm), 1)


@pytest.mark.parametrize(
    ("places", "first_scores"),
    [
        ([(1, 2)], [0]),
        ([(1,), (5,)], [0, 0]),
        ([(1, 2)] * 3, [0] * 3),
        ([(1, 3), (3, 1)], [0.125**0.5] * 2),
    ],
)
def test_zero_variance_components_score_zero(spark, places, first_scores):
    result = frame(party_mix.fit_pca(council(spark, *places)).places)
    assert result["score_1"].abs().tolist() == pytest.approx(first_scores)
    assert (result["score_2"] == 0).all()


def mayoral_vote_shares(
    data_dir: str, table_name: str, condition: str = "true"
) -> pd.DataFrame:
    query = f"FROM {table_name} WHERE ds_cargo = 'Prefeito' AND qt_votos > 0 AND {condition}"
    return vote_shares(
        connect_duckdb(data_dir).sql(query).df(), SECTION_KEY, "nr_votavel"
    )


def test_imputes_only_implausibly_missing_options(spark):
    votes = {
        "sound": (60, 40),
        "also_sound": (60, 40),
        "lost_a_line": (60, 0),
        "tiny": (3, 0),
    }
    lines = [
        line(*vote, nr_secao=section)
        for section in votes
        for vote in zip(("10", "22"), votes[section])
    ]
    sections = section_mix.compute_section_mixes(table(spark, "votes", lines))
    imputed = section_mix.with_imputed_mix(
        sections, section_mix.compute_mean_mixes(sections)
    )
    assert_rows(
        collect_rows(imputed, "nr_secao", "intact", "mended.10", "mended.22"),
        [
            ("sound", True, 0.6, 0.4),
            ("also_sound", True, 0.6, 0.4),
            ("lost_a_line", False, 0.8, 0.2),
            ("tiny", True, 1.0, None),
        ],
    )


def test_transfer_rates_are_near_least_squares_optimum(spark, data_dir):
    first_round, second_round = mayoral_vote_shares(data_dir, "votes").align(
        mayoral_vote_shares(data_dir, "runoff_votes"), "inner", axis=0
    )
    n_sections = first_round.groupby("cd_municipio").size()
    result = frame(models.runoff_vote_transfers(spark, data_dir))
    assert (
        result.groupby("cd_municipio")["sections"].first().to_dict()
        == n_sections[n_sections >= 30].to_dict()
        != {}
    )
    for code, rows in result.groupby("cd_municipio"):
        x, y = (
            shares.loc[code].loc[:, shares.loc[code].any()]
            for shares in (first_round, second_round)
        )
        rates = rows.pivot(index="from_option", columns="to_option", values="rate")
        assert list(rates.index) == list(x.columns) and list(rates.columns) == list(
            y.columns
        )
        assert (rates >= 0).all(axis=None) and np.allclose(rates.sum(axis=1), 1)
        residuals = (x @ rates - y).to_numpy()
        gradient = 2 * x.to_numpy().T @ residuals
        loss = (residuals**2).sum()
        # The loss is convex, so the minimum of its tangent plane is a lower bound for all feasible rates.
        lower_bound = (
            loss - (gradient * rates.to_numpy()).sum() + gradient.min(axis=1).sum()
        )
        assert loss <= 1.001 * lower_bound + 1e-7


def test_recovers_known_transfer_rates(spark):
    first_round = np.random.default_rng(1).integers(1, 30, (30, 3)) * 4
    rates = np.array([[1, 0], [0, 1], [0.25, 0.75]])
    tables = (
        table(
            spark,
            "votes",
            [
                line(f"1{option}", int(n), nr_secao=str(section))
                for (section, option), n in np.ndenumerate(votes)
            ],
        )
        for votes in (first_round, first_round @ rates)
    )
    result = collect_rows(
        runoff.estimate_transfer_rates(*tables), "from_option", "to_option", "rate"
    )
    assert_rows(
        result,
        [
            (f"1{src}", f"1{dst}", float(rate))
            for (src, dst), rate in np.ndenumerate(rates)
        ],
        1e-4,
    )


def test_runoff_predictions_cover_the_held_out_sections(spark, data_dir):
    actual = mayoral_vote_shares(
        data_dir, "runoff_votes", "nr_votavel NOT IN ('95', '96')"
    )
    actual = actual[actual.index.isin(mayoral_vote_shares(data_dir, "votes").index)]
    expected = []
    for _, shares in actual.groupby("cd_municipio"):
        held_out = shares.index.get_level_values("nr_secao").str[-1].isin(["0", "5"])
        if (~held_out).sum() >= 10:
            held_out_shares = shares.loc[held_out, shares[~held_out].any()].stack()
            expected += [(*key, float(value)) for key, value in held_out_shares.items()]
    result = models.predict_runoff_shares(spark, data_dir).toArrow()
    assert_rows(collect_rows(result.drop_columns("predicted")), expected)
    assert np.allclose(result.to_pandas().groupby(SECTION_KEY)["predicted"].sum(), 1)
    assert result.to_pandas()["predicted"].between(0, 1).all()


def test_runoff_predictions_beat_mean_baseline_without_holdout_leakage(spark):
    first_round, second_round = read_tables(
        spark, sample_data_dir("sf0.01"), "votes", "runoff_votes"
    )
    forecast = runoff.predict_held_out(
        first_round, second_round, F.expr(HOLDOUT_CONDITION)
    )
    errors = forecast.errors.first()
    assert errors.rows >= 300 and errors.model_error <= 0.9 * errors.baseline_error

    perturbed_votes = second_round.withColumn(
        "qt_votos", F.expr(f"qt_votos * if({HOLDOUT_CONDITION}, line_no, 1)")
    )
    perturbed = runoff.predict_held_out(
        first_round, perturbed_votes, F.expr(HOLDOUT_CONDITION)
    )
    assert_rows(
        collect_rows(perturbed.predictions.drop("actual")),
        collect_rows(forecast.predictions.drop("actual")),
    )


def test_runoff_predictions_beat_mean_baseline_with_missing_lines(spark):
    tables = read_tables(spark, sample_data_dir("sf0.1"), "votes", "runoff_votes")
    incomplete_tables = (
        lines.where(F.xxhash64("line_no") % 12 != 0) for lines in tables
    )
    errors = runoff.predict_held_out(
        *incomplete_tables, F.expr(HOLDOUT_CONDITION)
    ).errors.first()
    assert errors.model_error <= 0.9 * errors.baseline_error


def test_projections_are_valid_distributions_and_observed_shares_are_exact(
    spark, data_dir
):
    lines = scoring_lines(data_dir, "Prefeito").dropna(subset=SECTION_KEY)
    start_time = (
        connect_duckdb(data_dir).sql("SELECT min(counted_at) FROM votes").df().iat[0, 0]
    )
    early_shares, final_shares = (
        100 * vote_shares(rows, ["cd_municipio"], "nr_votavel").stack()
        for rows in (
            lines[lines["counted_at"] < start_time + pd.Timedelta(minutes=90)],
            lines,
        )
    )
    result = models.project_final_shares(spark, data_dir).toArrow()
    assert_rows(
        collect_rows(result.drop_columns("projected_share")),
        [
            (*key, float(share), float(final_shares[key]))
            for key, share in early_shares[early_shares > 0].items()
        ],
    )
    projected = result.to_pandas().groupby("cd_municipio")["projected_share"]
    assert np.allclose(projected.sum(), 100) and (projected.min() >= 0).all()


def test_projection_beats_early_share_without_late_data_leakage(spark):
    lines, rolls = read_tables(
        spark, sample_data_dir("sf0.1"), "votes", "section_rolls"
    )
    result = frame(projection.backtest(lines, rolls)).sort_values(
        ["cd_municipio", "nr_votavel"]
    )
    errors = (
        result[["early_share", "projected_share"]]
        .sub(result["final_share"], axis=0)
        .abs()
        .mean()
    )
    assert (
        len(result) >= 1000
        and errors["projected_share"] <= 0.95 * errors["early_share"]
    )

    perturbed_votes = lines.withColumn(
        "qt_votos",
        F.when(F.col("counted_at") < at(22), F.col("qt_votos")).otherwise(
            F.col("line_no")
        ),
    )
    perturbed = frame(projection.backtest(perturbed_votes, rolls)).sort_values(
        ["cd_municipio", "nr_votavel"]
    )
    assert np.allclose(perturbed["projected_share"], result["projected_share"])


def test_projection_upweights_slow_reporting_zone(spark):
    fast_zone_lines = [
        line("10", 100, nr_zona="fast", nr_secao=str(n)) for n in range(4)
    ]
    rolls = [
        {
            "cd_municipio": "001",
            "nr_zona": zone,
            "nr_secao": str(n),
            "qt_eleitores": 200,
        }
        for zone, n in product(("fast", "slow"), range(4))
    ]
    lines = table(
        spark,
        "votes",
        [*fast_zone_lines, line("22", 100, nr_zona="slow", nr_secao="0")],
    )
    _, (_, _, early, projected) = collect_rows(
        projection.project_shares(lines, table(spark, "section_rolls", rolls))
    )
    assert early == 20 and 40 < projected < 50


def test_every_hit_gets_a_score_and_a_role(spark, data_dir):
    result = models.score_geocode_hits(spark, data_dir).toArrow()
    assert_rows(
        collect_rows(result.drop_columns("score")),
        connect_duckdb(data_dir).sql(models_sql.HIT_ROLES).fetchall(),
    )
    assert result.to_pandas()["score"].between(0, 1).all()


def test_hit_scores_rank_test_set_and_saved_model_reproduces_them(spark, tmp_path):
    input_dir = sample_data_dir("sf0.01")
    hits = hit_scores.with_train_test_split(read_table(spark, input_dir, "gazetteer"))
    scores = models.score_geocode_hits(spark, input_dir, str(tmp_path))
    test_set = frame(scores.where("role = 'test'").join(hits.drop("role"), "hit_id"))
    positives, negatives = (
        test_set["score"][test_set["confirmed"] == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    metrics = read_published(spark, str(tmp_path), "quality").first()
    assert len(test_set) >= 80 and auc >= 0.82
    assert metrics.area_under_roc == pytest.approx(auc)
    assert metrics.squared_error < metrics.baseline_squared_error

    saved_model = PipelineModel.load(
        f"{VersionStore(spark, str(tmp_path)).current()}/model"
    )
    perturbed_model = hit_scores.fit(
        hits.withColumn("confirmed", F.col("confirmed") == (F.col("role") == "train"))
    )
    for model in (saved_model, perturbed_model):
        assert_rows(
            collect_rows(hit_scores.with_score(hits, model), *scores.columns),
            collect_rows(scores),
        )


def test_injected_anomalies_rank_above_a_consistently_atypical_place(spark):
    rng = np.random.default_rng(8)
    lines = []
    rolls = []
    for section in range(90):
        vote_probability = 0.85 if section // 3 == 5 or section == 40 else 0.5
        ballots = 399 if section == 70 else rng.binomial(400, 0.7)
        first_option_votes = int(rng.binomial(ballots, vote_probability))
        for option, votes in (
            ("10", first_option_votes),
            ("22", int(ballots) - first_option_votes),
        ):
            lines.append(line(option, votes, f"P{section // 3}", nr_secao=str(section)))
        rolls.append(
            {
                "cd_municipio": "001",
                "nr_zona": "1",
                "nr_secao": str(section),
                "qt_eleitores": 400,
            }
        )
    duplicates = lines[:2]
    null_key_lines = [line("10", 9, None, nr_zona="9"), line("10", 9, nr_secao=None)]
    ranked = anomalies.rank_sections_by_anomaly(
        table(spark, "votes", lines + duplicates + null_key_lines),
        table(spark, "section_rolls", rolls),
    )
    result = frame(ranked).sort_values("position")
    assert result["position"].tolist() == list(range(1, 92))
    top = result[:2].set_index("nr_secao")
    assert set(top.index) == {"40", "70"}
    assert top.at["40", "suspect_option"] == "10" and top.at["70", "turnout_z"] > 5
    assert result.iloc[-1][["nr_zona", "score"]].tolist() == ["9", 0]


def test_council_vote_spike_ranks_first_and_council_only_sections_are_ranked(spark):
    rng, lines = np.random.default_rng(9), []
    for section in range(60):
        votes = dict(
            zip(
                (f"100{n:02d}" for n in range(20)),
                rng.multinomial(280, [0.05] * 20).tolist(),
            )
        )
        if section == 31:
            votes = {option: 6 for option in votes} | {"10007": 166}
        if section != 59:
            votes |= dict(zip(("10", "22"), rng.multinomial(280, [0.5, 0.5]).tolist()))
        lines += [
            line(option, count, f"P{section // 4}", nr_secao=str(section))
            for option, count in votes.items()
        ]
    ranked = anomalies.rank_sections_by_anomaly(
        table(spark, "votes", lines), table(spark, "section_rolls")
    )
    result = frame(ranked).sort_values("position")
    assert result.iloc[0][
        ["nr_secao", "suspect_office", "suspect_option"]
    ].tolist() == ["31", "Vereador", "10007"]
    assert sorted(result["nr_secao"].map(int)) == list(range(60))


def test_transfer_solver_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(runoff, "_MAX_SOLVER_STEPS", 1)
    with pytest.raises(ArithmeticError):
        runoff._least_squares_on_simplices(
            np.eye(2), np.eye(2), 2.0, np.full((2, 2), 0.5)
        )


def test_every_section_with_ballots_is_ranked_once(spark, data_dir):
    result = frame(models.flag_anomalous_sections(spark, data_dir)).sort_values(
        "position"
    )
    lines = (
        frame(read_table(spark, data_dir, "votes"))
        .dropna(subset=TALLY_KEY)
        .query("qt_votos > 0")
    )
    assert sorted(result.set_index(SECTION_KEY).index) == sorted(
        set(lines.set_index(SECTION_KEY).index)
    )
    assert (
        result["score"].is_monotonic_decreasing and np.isfinite(result["score"]).all()
    )
