"""Clustering and PCA of polling places by party mix: the vector of party shares of the council vote."""

import math
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import COUNCIL, party_number, vote_sum
from tallymap.operators.lines import filter_known_places, filter_lines_with_votes
from tallymap.operators.ranking import with_row_number
from tallymap.schemas import PLACE_KEY
from tallymap.session import run_concurrently
from tallymap.storage.scratch import materialize

# Two-digit party numbers allow 100 parties. The rest is headroom for mistyped ballot numbers.
MAX_PARTIES = 2048

_MAX_KMEANS_BATCHES = 8
_MIN_VARIANCE = 1e-24


class PartyMixes(NamedTuple):
    """Party vote shares. ``places`` holds the place key, ``votes`` and a ``mix`` array aligned with ``parties``."""

    parties: list[str]
    places: DataFrame


class FitResult(NamedTuple):
    """Results with one row per polling place, and a small model summary table."""

    places: DataFrame
    model: DataFrame


def compute_party_mixes(lines_df: DataFrame) -> PartyMixes:
    counts_df = materialize(
        filter_known_places(filter_lines_with_votes(lines_df, COUNCIL))
        .groupBy(*PLACE_KEY, party_number())
        .agg(vote_sum().alias("votes"))
        .groupBy(*PLACE_KEY)
        .agg(
            F.sum("votes").alias("votes"),
            F.map_from_entries(F.collect_list(F.struct("party", "votes"))).alias(
                "by_party"
            ),
        )
    )
    party_rows = (
        counts_df.select(F.explode(F.map_keys("by_party")))
        .distinct()
        .take(MAX_PARTIES + 1)
    )
    if len(party_rows) > MAX_PARTIES:
        raise ValueError(
            f"over {MAX_PARTIES} party numbers; are these really ballot numbers?"
        )
    parties = sorted(row[0] for row in party_rows)
    mix = F.transform(
        _string_array(parties),
        lambda party: F.coalesce(F.try_element_at("by_party", party), F.lit(0))
        / F.col("votes"),
    )
    return PartyMixes(parties, counts_df.select(*PLACE_KEY, "votes", mix.alias("mix")))


def profiles(
    mixes: PartyMixes, num_clusters: int = 8, num_inits: int = 4, seed: int = 42
) -> FitResult:
    """Cluster polling places with k-means, keeping the best of ``num_inits`` initialisations.

    Each place gets a ``cluster`` and its ``distance`` from the centroid. The model table holds
    the centroids. With too few distinct mixes, each mix forms its own cluster.
    """
    distinct_df = materialize(
        mixes.places.groupBy("mix").agg(F.count("*").alias("weight"))
    )
    if distinct_df.count() <= num_clusters:
        cluster_ids_df = with_row_number(distinct_df, [], ["mix"]).select(
            "mix", (F.col("position") - 1).cast("int").alias("cluster")
        )
        clustered_df = _with_features(mixes.places).join(
            F.broadcast(cluster_ids_df), "mix"
        )
    else:
        model = _fit_best_kmeans(
            _with_features(distinct_df), num_clusters, num_inits, seed
        )
        clustered_df = model.transform(_with_features(mixes.places))

    centroids_df = materialize(
        clustered_df.groupBy("cluster").agg(
            F.count("*").alias("places"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
        )
    )
    distance = F.sqrt(_total(F.zip_with("mix", "mean", lambda a, b: (a - b) * (a - b))))
    shares = F.map_from_arrays(_string_array(mixes.parties), "mean")
    return FitResult(
        # The broadcast side has one row per cluster.
        clustered_df.join(F.broadcast(centroids_df), "cluster").select(
            *PLACE_KEY, "votes", "cluster", distance.alias("distance")
        ),
        centroids_df.select(
            "cluster", "places", F.explode(shares).alias("party", "fraction")
        ),
    )


def fit_pca(mixes: PartyMixes, num_components: int = 2) -> FitResult:
    """Project the centred mixes onto their principal components, as ``score_1`` and so on.

    The model table holds each component's party weights and explained variance. Missing and
    zero-variance components have zero weights.
    """
    places_df = _with_features(mixes.places)
    zeros = [0.0] * len(mixes.parties)
    mean, total_variance, components = zeros, 0.0, []
    if mixes.parties:
        moments_df = places_df.agg(
            Summarizer.metrics("mean", "variance").summary(F.col("features"))
        )
        mean, variances = (
            vector.toArray().tolist() for vector in moments_df.first()[0]
        )
        total_variance = sum(variances)
    if total_variance > _MIN_VARIANCE:
        pca_model = PCA(
            k=min(num_components, len(mixes.parties)), inputCol="features"
        ).fit(places_df)
        components = [
            # The sign is arbitrary; making the largest-magnitude weight positive keeps colours stable.
            (
                (weights * math.copysign(1, max(weights, key=abs))).tolist(),
                float(variance_ratio),
            )
            for weights, variance_ratio in zip(
                pca_model.pc.toArray().T, pca_model.explainedVariance
            )
            if variance_ratio > 1e-12
        ]
    components += [(zeros, 0.0)] * (num_components - len(components))

    centred = F.zip_with(
        "mix", _double_array(mean), lambda value, centre: value - centre
    )
    scores = [
        _total(F.zip_with(centred, _double_array(weights), lambda a, b: a * b)).alias(
            f"score_{component_id}"
        )
        for component_id, (weights, _) in enumerate(components, start=1)
    ]
    component_structs = (
        F.struct(
            F.lit(component_id).alias("component"),
            F.lit(variance_ratio * total_variance).alias("explained_variance"),
            F.lit(variance_ratio).alias("explained_share"),
            F.map_from_arrays(
                _string_array(mixes.parties), _double_array(weights)
            ).alias("weights"),
        )
        for component_id, (weights, variance_ratio) in enumerate(components, start=1)
    )
    model_df = (
        places_df.sparkSession.tvf.inline(F.array(*component_structs))
        .select("*", F.explode("weights").alias("party", "weight"))
        .drop("weights")
    )
    return FitResult(mixes.places.select(*PLACE_KEY, "votes", *scores), model_df)


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, num_inits: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters, retrying with new seeds if there is none."""
    estimator = partial(
        KMeans,
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster",
        initSteps=4,
        maxIter=50,
    )
    for seeds in batched(
        range(seed, seed + num_inits * _MAX_KMEANS_BATCHES), num_inits
    ):
        models = run_concurrently(
            features_df.sparkSession,
            (partial(estimator(seed=n).fit, features_df) for n in seeds),
        )
        if valid_models := [
            model for model in models if all(model.summary.clusterSizes)
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(f"no start of k-means filled all {num_clusters} clusters")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("mix"))


def _string_array(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")


def _double_array(values: list[float]) -> Column:
    return F.lit(values).cast("array<double>")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
