"""Contest-level vote totals and election outcomes.

Windows and collected arrays are bounded by one municipality's parties or seats, as tally lines are aggregated first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import (
    BLANK_NUMBER,
    COUNCIL,
    MAYOR,
    SPOILED_NUMBER,
    is_candidate,
    is_valid,
    party_number,
    percent,
    vote_sum,
)
from tallymap.operators.lines import filter_lines_with_votes
from tallymap.operators.ranking import top_n_per_group
from tallymap.storage.scratch import materialize

_AREA_COLUMNS = ["sg_uf", "cd_municipio", "nr_zona"]
_ROLLUP_LEVELS = ["nation", "state", "municipality", "zone"]
_PARTY_KEYS = ["cd_municipio", "party"]


def compute_ballot_totals(lines: DataFrame) -> DataFrame:
    """Roll up valid, blank, spoiled and unknown votes per office, from zone to national level.

    A null area code forms its own group; ``level`` distinguishes it from a subtotal.
    """
    ballot_number = F.col("nr_votavel")
    vote_conditions = {
        "valid_votes": is_valid(),
        "blank_votes": ballot_number == BLANK_NUMBER,
        "spoiled_votes": ballot_number == SPOILED_NUMBER,
        "unknown_votes": ballot_number.isNull(),
    }
    grouping_sets = [
        ["ds_cargo", *_AREA_COLUMNS[:depth]] for depth in range(len(_ROLLUP_LEVELS))
    ]
    level = F.get(
        F.lit(_ROLLUP_LEVELS), len(_AREA_COLUMNS) - F.bit_count(F.grouping_id())
    )
    invalid_votes = F.col("blank_votes") + F.col("spoiled_votes")
    return (
        # Pre-aggregate by zone so the grouping sets expand zone totals rather than raw lines.
        lines.groupBy("ds_cargo", *_AREA_COLUMNS)
        .agg(
            *(
                vote_sum(condition).alias(name)
                for name, condition in vote_conditions.items()
            )
        )
        .groupingSets(grouping_sets, "ds_cargo", *_AREA_COLUMNS)
        .agg(
            level.alias("level"), *(F.sum(name).alias(name) for name in vote_conditions)
        )
        .select("level", "ds_cargo", *_AREA_COLUMNS, *vote_conditions)
        .withColumn(
            "lost_share", percent(invalid_votes, F.col("valid_votes") + invalid_votes)
        )
    )


def mayoral_outcomes(
    first_round_lines: DataFrame, runoff_lines: DataFrame
) -> DataFrame:
    """Classify each mayoral race as won by a first-round majority, decided in the runoff, or still open."""
    candidate_keys = ["cd_municipio", "nr_votavel"]
    first_round_totals, runoff_totals = (
        filter_lines_with_votes(lines, MAYOR)
        .groupBy(*candidate_keys)
        .agg(vote_sum().alias(name))
        for lines, name in (
            (first_round_lines, "votes"),
            (runoff_lines, "runoff_votes"),
        )
    )
    ranking_entry = F.struct(
        (-F.col("votes")).alias("deficit"), "nr_votavel", "votes", "runoff_votes"
    )
    leader = F.get("ranking", 0)
    runner_up = F.get("ranking", 1)
    has_majority = 2 * leader["votes"] > F.col("total")
    runoff_lead = F.zeroifnull(leader["runoff_votes"]) - F.zeroifnull(
        runner_up["runoff_votes"]
    )
    outcome = (
        F.when(has_majority, "first_round")
        .when(runoff_lead != 0, "runoff")
        .otherwise("open")
    )
    winner = F.when(has_majority | (runoff_lead > 0), leader).when(
        runoff_lead < 0, runner_up
    )
    return (
        first_round_totals.join(runoff_totals, candidate_keys, "left")
        .groupBy("cd_municipio")
        .agg(
            F.sum("votes").alias("total"),
            F.sort_array(F.collect_list(ranking_entry)).alias("ranking"),
        )
        .select(
            "cd_municipio",
            leader["nr_votavel"].alias("leader"),
            runner_up["nr_votavel"].alias("runner_up"),
            percent(leader["votes"], "total").alias("leader_share"),
            outcome.alias("outcome"),
            winner["nr_votavel"].alias("winner"),
        )
    )


def council_seats(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Allocate seats to parties by highest averages (D'Hondt) and list the ``elected`` candidates in rank order."""
    councils = municipalities.where(F.col("council_seats") > 0).select(
        "cd_municipio", "council_seats"
    )
    max_seats = councils.agg(F.max("council_seats")).first()[0] or 0
    vote_totals = materialize(
        filter_lines_with_votes(lines, COUNCIL)
        .groupBy("cd_municipio", party_number(), "sq_candidato")
        .agg(vote_sum().alias("votes"))
    )
    slates = (
        top_n_per_group(
            vote_totals.where(is_candidate()),
            _PARTY_KEYS,
            [F.desc("votes"), "sq_candidato"],
            max_seats,
        )
        .groupBy(*_PARTY_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "sq_candidato")))[
                "sq_candidato"
            ].alias("slate")
        )
    )
    quotient_rank = F.row_number().over(
        Window.partitionBy("cd_municipio").orderBy(
            *_highest_average_order(), F.desc("votes"), "party"
        )
    )
    return (
        vote_totals.groupBy(*_PARTY_KEYS)
        .agg(F.sum("votes").alias("votes"))
        .join(councils, "cd_municipio")
        .withColumn("divisor", F.explode(F.sequence(F.lit(1), "council_seats")))
        .withColumn("seated", quotient_rank <= F.col("council_seats"))
        .groupBy(*_PARTY_KEYS, "votes")
        .agg(F.count_if("seated").cast("int").alias("seats"))
        .join(slates, _PARTY_KEYS, "left")
        .withColumn("elected", F.coalesce(F.slice("slate", 1, "seats"), F.array()))
        .drop("slate")
    )


def _highest_average_order() -> list[Column]:
    """Return descending sort keys for ``votes / divisor``: integer part, then fraction, to avoid precision loss."""
    return [
        F.expr("votes div divisor").desc(),
        F.expr("votes % divisor / divisor").desc(),
    ]
