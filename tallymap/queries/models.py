"""Estimates and statistical models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.analytics import estimates
from tallymap.models import anomalies, hit_scores, party_mix, projection, runoff
from tallymap.models.similar_places import find_similar_places
from tallymap.session import run_concurrently
from tallymap.sources.tables import read_table, read_tables
from tallymap.storage.scratch import materialize, scratch_folder
from tallymap.storage.versions import VersionStore, publish


def approx_party_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct places where each party got votes, per state and nationwide."""
    return estimates.estimate_party_reach(read_table(spark, data_dir, "votes"))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nationwide percentiles of each party's vote share per place for a shared colour scale."""
    return estimates.estimate_share_quantiles(read_table(spark, data_dir, "votes"))


def quick_count_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each party's council share from a 10% random sample of sections and publish the sample."""
    result = estimates.quick_count(read_table(spark, data_dir, "votes"))
    publish(output or scratch_folder(spark, "quick-count"), sections=result.sections)
    return result.estimates


def approx_similar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's five approximate nearest neighbours by party mix in other municipalities."""
    return find_similar_places(_load_party_mixes(spark, data_dir))


def cluster_places_by_party_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign places to eight clusters by party mix and publish the cluster centroids."""
    fitted = party_mix.profiles(_load_party_mixes(spark, data_dir))
    publish(output or scratch_folder(spark, "profiles"), profiles=fitted.model)
    return fitted.places


def party_mix_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project places onto the first two principal components of party mix and publish the loadings."""
    fitted = party_mix.fit_pca(_load_party_mixes(spark, data_dir))
    publish(output or scratch_folder(spark, "components"), components=fitted.model)
    return fitted.places


def runoff_vote_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote transfer rates from first-round options to runoff options per municipality."""
    return runoff.estimate_transfer_rates(
        *read_tables(spark, data_dir, "votes", "runoff_votes")
    )


def predict_runoff_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict runoff shares for held-out sections (numbers ending in 0 or 5) and publish the errors."""
    is_held_out = F.right("nr_secao", F.lit(1)).isin("0", "5")
    forecast = runoff.predict_held_out(
        *read_tables(spark, data_dir, "votes", "runoff_votes"), is_held_out
    )
    publish(output or scratch_folder(spark, "forecast"), errors=forecast.errors)
    return forecast.predictions


def project_final_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest mayoral projections made 90 minutes into the count against the final results."""
    return projection.backtest(*read_tables(spark, data_dir, "votes", "section_rolls"))


def score_geocode_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each gazetteer hit is correct; publish the model and test metrics."""
    hits = hit_scores.with_train_test_split(read_table(spark, data_dir, "gazetteer"))
    model = hit_scores.fit(hits)
    scored = materialize(
        hit_scores.with_score(hits, model).select(
            "hit_id", "role", "score", "confirmed"
        )
    )
    with VersionStore(
        spark, output or scratch_folder(spark, "hit-scores")
    ).new() as version_dir:
        write_tasks = [
            lambda: hit_scores.quality(scored).write.parquet(f"{version_dir}/quality")
        ]
        if model:
            write_tasks.append(lambda: model.save(f"{version_dir}/model"))
        run_concurrently(spark, write_tasks)
    return scored.drop("confirmed")


def flag_anomalous_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sections by deviation from their place's and zone's voting patterns to prioritize recounts."""
    return anomalies.rank_sections_by_anomaly(
        *read_tables(spark, data_dir, "votes", "section_rolls")
    )


def _load_party_mixes(spark: SparkSession, data_dir: str) -> party_mix.PartyMixes:
    return party_mix.compute_party_mixes(read_table(spark, data_dir, "votes"))
