"""Data quality checks for tally lines, run before results are published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import COUNCIL, MAYOR, vote_sum
from tallymap.operators.lines import (
    all_not_null,
    filter_known_places,
    filter_valid_lines,
)
from tallymap.operators.sections import get_section_electorates
from tallymap.schemas import PLACE_KEY, SECTION_KEY, TALLY_KEY


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate tally keys and sum the surplus votes from all but the first line of each."""
    has_partial_nulls = F.col("counted").between(1, F.col("lines") - 1)
    return (
        lines.where(all_not_null(*TALLY_KEY))
        .groupBy(*TALLY_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.count("qt_votos").alias("counted"),
            F.min("line_no").alias("first_line_no"),
            (vote_sum() - F.zeroifnull(F.min_by("qt_votos", "line_no"))).alias(
                "surplus_votes"
            ),
            F.min("qt_votos").eqNullSafe(F.max("qt_votos")).alias("counts_agree"),
        )
        .where(F.col("lines") > 1)
        .withColumn("conflicting", has_partial_nulls | ~F.col("counts_agree"))
        .drop("counted", "counts_agree")
    )


def audit_section_totals(lines: DataFrame, rolls: DataFrame) -> DataFrame:
    """Reconcile each section's votes per office with its electorate and report the most severe ``finding``."""
    office = F.col("ds_cargo")
    section_totals = (
        lines.where(all_not_null(*SECTION_KEY))
        .groupBy(*SECTION_KEY)
        .agg(
            vote_sum(office == MAYOR).alias("mayor_votes"),
            vote_sum(office == COUNCIL).alias("council_votes"),
        )
    )
    finding = (
        F.when(F.isnull("mayor_votes"), "not_reported")
        .when(F.isnull("electorate"), "no_roll")
        .when(
            F.greatest("mayor_votes", "council_votes") > F.col("electorate"),
            "over_electorate",
        )
        .when(F.col("mayor_votes") != F.col("council_votes"), "offices_differ")
        .otherwise("ok")
    )
    return (
        section_totals.join(get_section_electorates(rolls), SECTION_KEY, "full")
        .withColumn("finding", finding)
        .fillna(0, ["mayor_votes", "council_votes"])
    )


def find_ambiguous_place_keys(lines: DataFrame) -> DataFrame:
    """Find place keys shared by multiple names, such as "A, B" at address "C" and "A" at address "B, C".

    Each name is a prefix of the key ending at one of its commas, so the collected list stays small.
    """
    return (
        filter_known_places(lines)
        .groupBy(*PLACE_KEY, "nm_local_votacao")
        .agg(F.count("*").alias("lines"), vote_sum().alias("votes"))
        .groupBy(*PLACE_KEY)
        .agg(
            F.sort_array(F.collect_list("nm_local_votacao")).alias("names"),
            F.sum("lines").alias("lines"),
            F.sum("votes").alias("votes"),
        )
        .where(F.size("names") > 1)
    )


def audit_last_digits(
    lines: DataFrame, min_votes: int = 20, min_lines: int = 50
) -> DataFrame:
    """Compute Pearson's chi-square for the vote counts' last digits against a uniform distribution, per contest.

    Counts below ``min_votes`` are excluded because their last digits are naturally non-uniform.
    """
    digit_counts = F.array(
        *(F.count_if(F.col("digit") == digit) for digit in range(10))
    )
    expected = F.col("lines") / 10
    chi_square = F.aggregate(
        "digit_counts",
        F.lit(0.0),
        lambda acc, observed: acc + F.pow(observed - expected, 2) / expected,
    )
    return (
        filter_valid_lines(lines)
        .where(
            all_not_null("cd_municipio", "ds_cargo") & (F.col("qt_votos") >= min_votes)
        )
        .withColumn("digit", F.col("qt_votos") % 10)
        .groupBy("cd_municipio", "ds_cargo")
        .agg(F.count("*").alias("lines"), digit_counts.alias("digit_counts"))
        .where(F.col("lines") >= min_lines)
        .withColumn("chi_square", chi_square)
    )
