"""Helpers for joining place register coordinates to tally lines, which identify a place only by its spelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import vote_sum
from tallymap.functions.geo import is_in_box
from tallymap.operators.geocoding import with_bounding_box
from tallymap.operators.lines import rename_place_columns
from tallymap.operators.ranking import top_n_per_group
from tallymap.schemas import SPELLING_KEY


def deduplicate_places(places: DataFrame) -> DataFrame:
    """Keep the lowest ``location_id`` per spelling, so duplicate places do not double-count votes."""
    return top_n_per_group(places, SPELLING_KEY, ["location_id"], 1).drop("position")


def filter_within_bounds(places: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Keep places inside their municipality's bounding box, and add its bounds as columns."""
    return with_bounding_box(places, municipalities).where(
        is_in_box(F.col("lat"), F.col("lon"))
    )


def sum_votes_by_spelling(lines: DataFrame, option: Column | str) -> DataFrame:
    """Sum ``votes`` per spelling and option, for joining to places on ``SPELLING_KEY``."""
    return (
        rename_place_columns(lines)
        .groupBy(*SPELLING_KEY, option)
        .agg(vote_sum().alias("votes"))
    )
