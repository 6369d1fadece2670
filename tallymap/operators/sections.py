"""Aggregations per electoral section (a single ballot box)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import vote_sum
from tallymap.operators.lines import all_not_null, filter_known_places
from tallymap.schemas import SECTION_KEY


def get_section_electorates(rolls: DataFrame) -> DataFrame:
    """Return each listed section's maximum voter count as ``electorate``, or null if it has none."""
    return (
        rolls.where(all_not_null(*SECTION_KEY))
        .groupBy(*SECTION_KEY)
        .agg(F.max("qt_eleitores").alias("electorate"))
    )


def get_section_places(lines: DataFrame) -> DataFrame:
    """Return each section's total ``ballots`` and first ``place_key``, using only lines with a known place."""
    return (
        filter_known_places(lines.where(all_not_null(*SECTION_KEY)))
        .groupBy(*SECTION_KEY, "place_key")
        .agg(vote_sum().alias("ballots"), F.min("line_no").alias("first_line"))
        .groupBy(*SECTION_KEY)
        .agg(
            F.min_by("place_key", "first_line").alias("place_key"),
            F.sum("ballots").alias("ballots"),
        )
    )
