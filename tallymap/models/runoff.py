"""Estimate vote transfers between rounds and predict runoff results for unreported sections.

A section's runoff shares are modelled as its first-round shares times a matrix of transfer rates,
with one matrix per municipality. Spark aggregates the sections into sums of products of their
shares, so the solver's input size depends only on the number of ballot options.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.models.section_mix import (
    compute_section_mixes,
    compute_mean_mixes,
    with_imputed_mix,
)
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import filter_valid_lines
from tallymap.schemas import SECTION_KEY
from tallymap.session import run_concurrently, shuffle_partitions
from tallymap.storage.scratch import materialize

# Ridge penalty for small training sets. The prior is that finalists keep their voters and the rest split evenly.
PREDICTION_RIDGE = 0.05
# Sample weight for a training section with a missing runoff line.
DAMAGED_WEIGHT = 0.01

_MAX_SOLVER_STEPS = 100_000
_RATES = "cd_municipio string, from_option string, to_option string, sections bigint, rate double"


class Forecast(NamedTuple):
    predictions: DataFrame
    errors: DataFrame


def estimate_transfer_rates(
    first_round_lines_df: DataFrame, runoff_lines_df: DataFrame, min_sections: int = 30
) -> DataFrame:
    """Fit least-squares transfer rates from first-round to runoff options, including blank and spoiled votes.

    Rates are non-negative and sum to 1 for each first-round option.
    """
    first_round_df, runoff_df = (
        compute_section_mixes(lines_df).select(*SECTION_KEY, F.col("mix").alias(name))
        for lines_df, name in (
            (first_round_lines_df, "first"),
            (runoff_lines_df, "runoff"),
        )
    )
    return _fit_transfer_rates(
        first_round_df.join(runoff_df, SECTION_KEY).withColumn("weight", F.lit(1.0)),
        min_sections=min_sections,
    )


def predict_held_out(
    first_round_lines_df: DataFrame,
    runoff_lines_df: DataFrame,
    is_held_out: Column,
    min_sections: int = 10,
) -> Forecast:
    """Predict the finalists' shares in sections matching ``is_held_out``, training on all other sections.

    ``errors`` holds the mean absolute error of the model and of a baseline that predicts the training mean.
    """
    first_round_df, runoff_df = run_concurrently(
        first_round_lines_df.sparkSession,
        (
            partial(materialize, compute_section_mixes(lines_df))
            for lines_df in (first_round_lines_df, filter_valid_lines(runoff_lines_df))
        ),
    )
    features_df = with_imputed_mix(
        first_round_df, compute_mean_mixes(first_round_df)
    ).select(*SECTION_KEY, F.col("mended").alias("first"))
    sections_df = materialize(runoff_df.join(features_df, SECTION_KEY))
    train_df = sections_df.where(~is_held_out)
    mean_mixes_df = materialize(
        compute_mean_mixes(train_df).where(F.col("sections") >= min_sections)
    )
    weighted_df = with_imputed_mix(train_df, mean_mixes_df).withColumns(
        {
            "runoff": F.col("mix"),
            "weight": F.when(F.col("intact"), 1.0).otherwise(DAMAGED_WEIGHT),
        }
    )
    models_df = (
        _fit_transfer_rates(weighted_df, ridge=PREDICTION_RIDGE)
        .groupBy("cd_municipio", F.col("to_option").alias("nr_votavel"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("from_option", "rate"))).alias(
                "rates"
            )
        )
        .join(mean_mixes_df, "cd_municipio")
        .select(
            "cd_municipio",
            "nr_votavel",
            "rates",
            F.try_element_at("usual", "nr_votavel").alias("baseline"),
        )
    )

    def add_transfer(acc: Column, option: Column) -> Column:
        return acc + option["value"] * F.coalesce(
            F.try_element_at("rates", option["key"]), "baseline"
        )

    predicted = F.least(
        F.aggregate(F.map_entries("first"), F.lit(0.0), add_transfer), F.lit(1.0)
    )
    scored_df = materialize(
        join_by_key(sections_df.where(is_held_out), models_df, ["cd_municipio"]).select(
            *SECTION_KEY,
            "nr_votavel",
            F.zeroifnull(F.try_element_at("mix", "nr_votavel")).alias("actual"),
            predicted.alias("predicted"),
            "baseline",
        )
    )
    errors_df = scored_df.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
    return Forecast(scored_df.drop("baseline"), errors_df)


def _fit_transfer_rates(
    sections: DataFrame, min_sections: int = 0, ridge: float = 0.0
) -> DataFrame:
    """Fit transfer rates per municipality from each section's ``weight`` and its ``first`` and ``runoff`` mixes."""

    def build_terms(side: str) -> Column:
        return F.transform(
            F.map_entries(side), lambda entry: entry.withField("side", F.lit(side))
        )

    # Summing the squared constant term gives the weighted section count.
    constant = F.struct(
        F.lit("").alias("key"), F.lit(1.0).alias("value"), F.lit("one").alias("side")
    )
    return (
        sections.withColumn(
            "terms",
            F.concat(F.array(constant), build_terms("first"), build_terms("runoff")),
        )
        .select(
            "cd_municipio",
            "weight",
            "terms",
            F.inline("terms").alias("row", "left", "row_side"),
        )
        .select("*", F.inline("terms").alias("column", "right", "column_side"))
        .where(F.col("row") <= F.col("column"))
        .groupBy("cd_municipio", "row_side", "row", "column_side", "column")
        .agg(F.sum(F.col("weight") * F.col("left") * F.col("right")).alias("moment"))
        .repartition(shuffle_partitions(sections.sparkSession), "cd_municipio")
        .groupBy("cd_municipio")
        .applyInPandas(
            lambda moments_pdf: _fit_municipality(moments_pdf, min_sections, ridge),
            _RATES,
        )
    )


def _fit_municipality(
    moments_pdf: pd.DataFrame, min_sections: int, ridge: float
) -> pd.DataFrame:
    rows, columns = (
        list(zip(moments_pdf[f"{axis}_side"], moments_pdf[axis]))
        for axis in ("row", "column")
    )
    moments_by_pair = dict(
        zip(map(frozenset, zip(rows, columns)), moments_pdf["moment"])
    )
    constant_terms, first_round_terms, runoff_terms = (
        sorted({term for term in rows + columns if term[0] == side})
        for side in ("one", "first", "runoff")
    )

    def build_matrix(row_terms: list, column_terms: list) -> np.ndarray:
        return np.array(
            [
                [
                    moments_by_pair.get(frozenset((row, column)), 0.0)
                    for column in column_terms
                ]
                for row in row_terms
            ]
        )

    num_sections = round(build_matrix(constant_terms, constant_terms).item())
    if num_sections < min_sections:
        return pd.DataFrame()

    sources, finalists = (
        np.array([name for _, name in terms], object)
        for terms in (first_round_terms, runoff_terms)
    )
    is_same_option = sources[:, None] == finalists
    prior = np.where(
        is_same_option.any(axis=1, keepdims=True), is_same_option, 1 / len(finalists)
    )
    rates = _least_squares_on_simplices(
        build_matrix(first_round_terms, first_round_terms)
        + ridge * np.eye(len(first_round_terms)),
        build_matrix(first_round_terms, runoff_terms) + ridge * prior,
        build_matrix(runoff_terms, runoff_terms).trace() + ridge * (prior**2).sum(),
        prior,
    )
    return pd.DataFrame(
        {
            "cd_municipio": moments_pdf["cd_municipio"].iat[0],
            "from_option": sources.repeat(len(finalists)),
            "to_option": np.tile(finalists, len(sources)),
            "sections": num_sections,
            "rate": rates.ravel(),
        }
    )


def _least_squares_on_simplices(
    xtx: np.ndarray, xty: np.ndarray, yty_trace: float, rates: np.ndarray
) -> np.ndarray:
    """Minimise ``|X rates - Y|^2`` with each row on the probability simplex, starting from ``rates``.

    Uses accelerated projected gradient descent with restarts. Stops once the duality gap shows that
    the loss is within 0.01% of the minimum.
    """
    step_size = 1 / xtx.sum(axis=1, keepdims=True)
    lookahead, momentum_steps = rates, 0
    for _ in range(_MAX_SOLVER_STEPS):
        gradient = xtx @ rates - xty
        loss = (rates * (gradient - xty)).sum() + yty_trace
        gap = 2 * ((rates * gradient).sum() - gradient.min(axis=1).sum())
        if gap <= 1e-4 * loss + 1e-8:
            return rates
        next_rates = _project_onto_simplex(
            lookahead - step_size * (xtx @ lookahead - xty)
        )
        momentum_steps = (
            0
            if ((lookahead - next_rates) * (next_rates - rates) / step_size).sum() > 0
            else momentum_steps + 1
        )
        lookahead = next_rates + momentum_steps / (momentum_steps + 3) * (
            next_rates - rates
        )
        rates = next_rates
    raise ArithmeticError(
        f"the transfer rates did not converge in {_MAX_SOLVER_STEPS} steps; the gap is {gap:.3g}"
    )


def _project_onto_simplex(values: np.ndarray) -> np.ndarray:
    """Return the nearest matrix whose rows are non-negative and sum to 1."""
    excess = (-np.sort(-values, axis=1)).cumsum(axis=1) - 1
    threshold = (excess / np.arange(1, values.shape[1] + 1)).max(axis=1, keepdims=True)
    return (values - threshold).clip(0, 1)
