"""Thematic maps with one or a few rows per polling place.

Lines are pre-aggregated by place and ballot option, so the per-place window partitions and map columns
are bounded by the number of ballot options, regardless of how many lines the place has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import (
    COUNCIL,
    MAYOR,
    PARTY_LIST_ID,
    is_candidate,
    leader,
    party_number,
    percent,
    vote_sum,
)
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import (
    all_not_null,
    filter_known_places,
    filter_by_offices,
    filter_lines_with_votes,
    filter_valid_lines,
)
from tallymap.operators.sections import get_section_electorates, get_section_places
from tallymap.schemas import PLACE_KEY, SECTION_KEY

_PLACE_CONTEST_KEYS = [*PLACE_KEY, "ds_cargo"]


def _filter_valid_contest_lines(lines: DataFrame) -> DataFrame:
    return filter_known_places(
        filter_valid_lines(lines).where(all_not_null("ds_cargo"))
    )


def find_winners(lines: DataFrame) -> DataFrame:
    """Return the leading candidate, runner-up and margin in percentage points for each place and office."""
    eligible_candidate = F.when(
        is_candidate() & (F.col("votes") > 0), F.col("sq_candidato")
    )
    rank_window = Window.partitionBy(*_PLACE_CONTEST_KEYS).orderBy(
        eligible_candidate.isNull(), F.desc("votes"), "sq_candidato"
    )

    def build_rank_aggs(output_col: str, rank: int) -> list[Column]:
        is_at_rank = (F.col("position") == rank) & eligible_candidate.isNotNull()
        return [
            F.max(F.when(is_at_rank, eligible_candidate)).alias(output_col),
            vote_sum(is_at_rank, "votes").alias(f"{output_col}_votes"),
        ]

    return (
        _filter_valid_contest_lines(lines)
        .groupBy(*_PLACE_CONTEST_KEYS, "sq_candidato")
        .agg(vote_sum().alias("votes"))
        .withColumn("position", F.row_number().over(rank_window))
        .groupBy(*_PLACE_CONTEST_KEYS)
        .agg(
            F.sum("votes").alias("valid_votes"),
            *build_rank_aggs("winner", 1),
            *build_rank_aggs("runner_up", 2),
        )
        .withColumn(
            "margin",
            percent(F.col("winner_votes") - F.col("runner_up_votes"), "valid_votes"),
        )
    )


def compute_party_shares(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each party's candidate votes, list votes and vote share per place and office."""
    is_list_vote = F.col("sq_candidato").eqNullSafe(PARTY_LIST_ID)
    party_votes = F.col("candidate_votes") + F.col("list_votes")
    acronyms = registry.groupBy(
        F.col("sg_ue").alias("cd_municipio"), F.col("nr_partido").alias("party")
    ).agg(F.min("sg_partido").alias("acronym"))
    return (
        _filter_valid_contest_lines(lines)
        .groupBy(*_PLACE_CONTEST_KEYS, party_number())
        .agg(
            vote_sum(~is_list_vote).alias("candidate_votes"),
            vote_sum(is_list_vote).alias("list_votes"),
        )
        .withColumn(
            "share",
            percent(
                party_votes,
                F.sum(party_votes).over(Window.partitionBy(*_PLACE_CONTEST_KEYS)),
            ),
        )
        .transform(join_by_key, acronyms, ["cd_municipio", "party"], "left")
        .select(
            *_PLACE_CONTEST_KEYS,
            "party",
            "acronym",
            "candidate_votes",
            "list_votes",
            "share",
        )
    )


def turnout(lines: DataFrame, voter_rolls: DataFrame) -> DataFrame:
    """Compute mayoral ballots as a percentage of registered voters, using only sections with a known electorate."""
    return (
        get_section_places(filter_by_offices(lines, [MAYOR]))
        .join(
            get_section_electorates(voter_rolls).where(F.col("electorate") > 0),
            SECTION_KEY,
        )
        .groupBy(*PLACE_KEY)
        .agg(
            F.count("*").alias("sections"),
            F.sum("electorate").alias("electorate"),
            F.sum("ballots").alias("ballots"),
        )
        .withColumn("turnout", percent("ballots", "electorate"))
    )


def compute_runoff_swing(
    first_round_lines: DataFrame, runoff_lines: DataFrame
) -> DataFrame:
    """Compute each finalist's first-round share, runoff share and swing at places with votes in both rounds."""
    first_round, runoff = (
        filter_known_places(filter_lines_with_votes(df, MAYOR))
        for df in (first_round_lines, runoff_lines)
    )

    def aggregate_round_votes(lines: DataFrame, round_name: str) -> DataFrame:
        return (
            lines.groupBy(*PLACE_KEY, "nr_votavel")
            .agg(vote_sum().alias("votes"))
            .groupBy(*PLACE_KEY)
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("nr_votavel", "votes"))
                ).alias(round_name),
                F.sum("votes").alias(f"{round_name}_total"),
            )
        )

    def compute_round_share(round_name: str) -> Column:
        votes = F.zeroifnull(F.try_element_at(round_name, "nr_votavel"))
        return percent(votes, f"{round_name}_total").alias(f"{round_name}_share")

    return (
        aggregate_round_votes(first_round, "first")
        .join(aggregate_round_votes(runoff, "runoff"), PLACE_KEY)
        .join(runoff.select("cd_municipio", "nr_votavel").distinct(), "cd_municipio")
        .select(
            *PLACE_KEY,
            "nr_votavel",
            compute_round_share("first"),
            compute_round_share("runoff"),
        )
        .withColumn("swing", F.col("runoff_share") - F.col("first_share"))
    )


def estimate_split_tickets(lines: DataFrame) -> DataFrame:
    """Estimate a lower bound on the percentage of each place's voters who chose different parties for the two offices.

    ``top_party`` is the party whose mayoral share most exceeds its council share.
    """
    office = F.col("ds_cargo")
    place_window = Window.partitionBy(*PLACE_KEY)

    def multiply_as_decimal(left_col: str, right_col: str) -> Column:
        return F.col(left_col).cast("decimal(19,0)") * F.col(right_col).cast(
            "decimal(19,0)"
        )

    # Scale the share differences by their common denominator so they are integers and compare exactly.
    scaled_diff = multiply_as_decimal(
        "for_mayor", "council_votes"
    ) - multiply_as_decimal("for_council", "mayor_votes")
    total_abs_diff = F.sum(F.abs("gap")).cast("double")
    return (
        filter_known_places(filter_lines_with_votes(lines, MAYOR, COUNCIL))
        .groupBy(*PLACE_KEY, party_number())
        .agg(
            vote_sum(office == MAYOR).alias("for_mayor"),
            vote_sum(office == COUNCIL).alias("for_council"),
        )
        .withColumn("mayor_votes", F.sum("for_mayor").over(place_window))
        .withColumn("council_votes", F.sum("for_council").over(place_window))
        .where(F.least("mayor_votes", "council_votes") > 0)
        .withColumn("gap", scaled_diff)
        .groupBy(*PLACE_KEY, "mayor_votes", "council_votes")
        .agg(
            (
                50
                * total_abs_diff
                / multiply_as_decimal("mayor_votes", "council_votes").cast("double")
            ).alias("split_share"),
            leader("party", "gap").alias("top_party"),
        )
    )
