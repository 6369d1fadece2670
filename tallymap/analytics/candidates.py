"""Distribution of each candidate's votes across polling places."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import COUNCIL, is_candidate, percent, vote_sum
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import (
    all_not_null,
    filter_known_places,
    filter_lines_with_votes,
)
from tallymap.operators.ranking import top_n_per_group
from tallymap.schemas import CANDIDATE_KEY
from tallymap.storage.scratch import stage_table

CONTEST_KEYS = ["cd_municipio", "ds_cargo"]
CANDIDATE_KEYS = [*CONTEST_KEYS, "sq_candidato"]


def _aggregate_place_votes(lines: DataFrame) -> DataFrame:
    valid_lines = filter_known_places(
        filter_lines_with_votes(lines).where(all_not_null("ds_cargo"))
    )
    return valid_lines.groupBy(*CANDIDATE_KEYS, "place_key").agg(
        vote_sum().alias("votes")
    )


def _with_share(place_votes: DataFrame) -> DataFrame:
    place_total = F.sum("votes").over(Window.partitionBy("place_key", *CONTEST_KEYS))
    return place_votes.withColumn("share", percent("votes", place_total)).where(
        is_candidate()
    )


def place_shares(lines: DataFrame) -> DataFrame:
    """Return each candidate's ``votes`` and ``share`` of the office's valid votes at places where they have votes."""
    return _with_share(_aggregate_place_votes(lines))


def find_strongholds(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each candidate's top places by vote share. ``lift`` is that share divided by their overall share."""
    place_votes = stage_table(_aggregate_place_votes(lines), "place-votes")
    totals = place_votes.groupBy(*CANDIDATE_KEYS).agg(F.sum("votes").alias("votes"))
    overall_shares = _with_group_total(totals, CONTEST_KEYS, "contest_votes").select(
        *CANDIDATE_KEYS, percent("votes", "contest_votes").alias("overall_share")
    )
    rank_order = [F.desc("share"), F.desc("votes"), "place_key"]
    return (
        top_n_per_group(_with_share(place_votes), CANDIDATE_KEYS, rank_order, top_n)
        .transform(join_by_key, overall_shares, CANDIDATE_KEYS)
        .withColumn("lift", F.col("share") / F.col("overall_share"))
        .select(*CANDIDATE_KEYS, "position", "place_key", "votes", "share", "lift")
    )


def compute_vote_concentration(lines: DataFrame) -> DataFrame:
    """Compute vote concentration metrics that distinguish neighbourhood candidates from city-wide ones.

    ``effective_places`` is the inverse Herfindahl index of the votes across places, ``dominance`` is the
    vote-weighted mean of the candidate's vote fraction per place, and ``places_for_half`` is the minimum
    number of places that account for half of the votes.
    """
    votes = F.col("votes")
    place_count = F.col("places")
    total_votes = F.col("total_votes")
    candidate_window = Window.partitionBy(*CANDIDATE_KEYS)
    group_votes = votes * place_count
    preceding_votes = (
        F.sum(group_votes).over(candidate_window.orderBy(F.desc("votes"))) - group_votes
    )
    places_needed = F.greatest(
        F.ceil((total_votes - 2 * F.col("held_by_better")) / (2 * votes)), F.lit(0)
    )
    return (
        place_shares(lines)
        # Group by vote count to bound the window size: n votes have at most sqrt(2n) distinct counts.
        .groupBy(*CANDIDATE_KEYS, "votes")
        .agg(F.count("*").alias("places"), F.sum("share").alias("shares"))
        .withColumns(
            {
                "total_votes": F.sum(group_votes).over(candidate_window),
                "held_by_better": preceding_votes,
            }
        )
        .groupBy(*CANDIDATE_KEYS, "total_votes")
        .agg(
            F.sum(place_count).alias("places"),
            (F.pow(total_votes, 2) / F.sum(F.pow(votes, 2) * place_count)).alias(
                "effective_places"
            ),
            (F.sum(votes * F.col("shares")) / total_votes / 100).alias("dominance"),
            F.sum(F.least(places_needed, place_count)).alias("places_for_half"),
        )
        .select(
            *CANDIDATE_KEYS,
            "places",
            "total_votes",
            "effective_places",
            "dominance",
            "places_for_half"
        )
    )


def find_high_share_candidates(lines: DataFrame, min_percent: float = 2.0) -> DataFrame:
    """Return council candidates with at least ``min_percent`` of their municipality's candidate votes.

    The sums are exact. A frequent-items sketch would save nothing, since map-side partial aggregation
    already reduces each task's lines to one counter per candidate before the shuffle.
    """
    totals = (
        filter_lines_with_votes(lines, COUNCIL)
        .where(is_candidate())
        .groupBy(*CANDIDATE_KEY)
        .agg(vote_sum().alias("votes"))
    )
    return _with_group_total(totals, ["cd_municipio"], "municipality_votes").where(
        percent("votes", "municipality_votes") >= min_percent
    )


def _with_group_total(
    totals: DataFrame, group_keys: list[str], output_col: str
) -> DataFrame:
    return join_by_key(
        totals,
        totals.groupBy(*group_keys).agg(F.sum("votes").alias(output_col)),
        group_keys,
        "left",
    )
