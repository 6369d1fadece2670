"""Project mayoral results from the early count, correcting for bias in which areas report first.

Each unreported section's vote shares are estimated from sections with adjacent numbers, which are
usually in the same building. The estimate is smoothed towards the zone, which is in turn smoothed
towards the municipality. The section's weight is its electorate times the valid-vote rate so far.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import MAYOR, percent, vote_sum
from tallymap.models.section_mix import (
    compute_section_mixes,
    compute_mean_mixes,
    with_imputed_mix,
)
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import (
    all_not_null,
    filter_lines_with_votes,
    filter_valid_lines,
)
from tallymap.operators.sections import get_section_electorates
from tallymap.schemas import SECTION_KEY, ZONE
from tallymap.storage.scratch import materialize

# Smoothing weights for the parent area, as an equivalent number of reported sections.
ZONE_WEIGHT = 1.0
MUNICIPALITY_WEIGHT = 0.5

_MUNICIPALITY_KEY = ["cd_municipio"]
_CANDIDATE_KEY = [*_MUNICIPALITY_KEY, "nr_votavel"]


def backtest(
    lines_df: DataFrame, rolls_df: DataFrame, cutoff_minutes: int = 90
) -> DataFrame:
    """Return each candidate's observed and projected shares at ``cutoff_minutes``, and their final share."""
    elapsed_us = F.unix_micros("counted_at") - F.unix_micros(
        lines_df.agg(F.min("counted_at")).scalar()
    )
    mayoral_df = filter_lines_with_votes(lines_df, MAYOR).where(
        all_not_null(*SECTION_KEY)
    )
    final_votes_df = mayoral_df.groupBy(*_CANDIDATE_KEY).agg(vote_sum().alias("votes"))
    return (
        project_shares(
            mayoral_df.where(elapsed_us < cutoff_minutes * 60_000_000), rolls_df
        )
        .join(
            final_votes_df.select(
                *_CANDIDATE_KEY, _municipality_vote_share("votes").alias("final_share")
            ),
            _CANDIDATE_KEY,
        )
        .select(*_CANDIDATE_KEY, "early_share", "final_share", "projected_share")
    )


def project_shares(lines_df: DataFrame, rolls_df: DataFrame) -> DataFrame:
    """Return each mayoral candidate's ``early_share`` of the votes counted so far and ``projected_share``."""
    reported_df = materialize(compute_section_mixes(filter_valid_lines(lines_df)))
    counted_votes = F.zeroifnull(F.try_element_at("mix", "nr_votavel")) * F.col("votes")
    return (
        with_imputed_mix(reported_df, compute_mean_mixes(reported_df, ZONE))
        .join(_compute_section_weights(reported_df, rolls_df), SECTION_KEY)
        .select("*", F.explode("mended").alias("nr_votavel", "fraction"))
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            F.sum(F.rint(counted_votes)).alias("votes"),
            F.sum(counted_votes + F.col("fraction") * F.col("stands_for")).alias(
                "expected"
            ),
        )
        .select(
            *_CANDIDATE_KEY,
            _municipality_vote_share("votes").alias("early_share"),
            _municipality_vote_share("expected").alias("projected_share"),
        )
    )


def _compute_section_weights(mixes_df: DataFrame, rolls_df: DataFrame) -> DataFrame:
    """Compute ``stands_for``, the number of outstanding votes allocated to each reported section."""
    sections_df = materialize(_with_outstanding_votes(mixes_df, rolls_df))
    reported_df = sections_df.where(all_not_null("votes")).select(
        *SECTION_KEY, "number", "votes"
    )
    neighbours_df = reported_df.select(
        *ZONE,
        F.col("nr_secao").alias("neighbour"),
        F.explode(F.array(F.col("number") - 1, F.col("number") + 1)).alias("number"),
    )
    total_weight = (
        F.count("neighbour").over(Window.partitionBy(*SECTION_KEY)) + ZONE_WEIGHT
    )
    neighbour_weights_df = (
        sections_df.where(F.isnull("votes"))
        .join(neighbours_df, [*ZONE, "number"])
        .withColumn("part", F.col("awaited") / total_weight)
        .groupBy(*ZONE, F.col("neighbour").alias("nr_secao"))
        .agg(F.sum("part").alias("for_neighbours"))
    )
    sections_df = sections_df.join(neighbour_weights_df, SECTION_KEY, "left").fillna(
        {"for_neighbours": 0.0}
    )
    unallocated_votes = F.sum("awaited") - F.sum("for_neighbours")
    zones_df = sections_df.groupBy(*ZONE).agg(
        F.count("votes").alias("reported"),
        (unallocated_votes / (F.count("votes") + MUNICIPALITY_WEIGHT)).alias(
            "for_zone"
        ),
    )
    municipalities_df = zones_df.groupBy(*_MUNICIPALITY_KEY).agg(
        F.try_divide(F.sum("for_zone") * MUNICIPALITY_WEIGHT, F.sum("reported")).alias(
            "for_town"
        )
    )
    section_weight = F.col("for_neighbours") + F.col("for_zone") + F.col("for_town")
    return join_by_key(
        sections_df.where(all_not_null("votes")),
        join_by_key(zones_df, municipalities_df, _MUNICIPALITY_KEY),
        ZONE,
    ).select(*SECTION_KEY, section_weight.alias("stands_for"))


def _with_outstanding_votes(mixes_df: DataFrame, rolls_df: DataFrame) -> DataFrame:
    """Return all sections, with counted ``votes`` if reported and estimated ``awaited`` votes otherwise."""
    electorate = F.when(F.col("electorate") > 0, F.col("electorate"))
    sections_df = mixes_df.select(*SECTION_KEY, "votes").join(
        get_section_electorates(rolls_df), SECTION_KEY, "full"
    )
    municipalities_df = sections_df.groupBy(*_MUNICIPALITY_KEY).agg(
        F.avg(F.col("votes") / electorate).alias("vote_rate"),
        F.avg("votes").alias("usual_votes"),
    )
    expected_votes = F.coalesce(electorate * F.col("vote_rate"), "usual_votes")
    return join_by_key(sections_df, municipalities_df, _MUNICIPALITY_KEY).select(
        *SECTION_KEY,
        F.col("nr_secao").try_cast("int").cast("bigint").alias("number"),
        "votes",
        F.when(F.isnull("votes"), expected_votes).otherwise(0.0).alias("awaited"),
    )


def _municipality_vote_share(votes_col: str) -> Column:
    return percent(
        votes_col, F.sum(votes_col).over(Window.partitionBy(*_MUNICIPALITY_KEY))
    )
