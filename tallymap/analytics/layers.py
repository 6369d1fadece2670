"""Geographic layers: place markers, web map tiles and each candidate's vote-weighted centroid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions import geo
from tallymap.functions.ballots import (
    COUNCIL,
    MAYOR,
    is_candidate,
    leader,
    party_number,
)
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null, filter_lines_with_votes
from tallymap.operators.located import (
    filter_within_bounds,
    deduplicate_places,
    sum_votes_by_spelling,
)
from tallymap.schemas import CANDIDATE_KEY, SPELLING_KEY

MARKER_PROPERTIES = {
    "location_id": "bigint",
    "name": "string",
    "valid_votes": "bigint",
    "leader": "string",
}


def build_place_markers(places: DataFrame, lines: DataFrame) -> DataFrame:
    """Build a point marker for each mappable place, with its valid mayoral votes and leading ballot number."""
    mayoral_results = (
        sum_votes_by_spelling(filter_lines_with_votes(lines, MAYOR), "nr_votavel")
        .groupBy(*SPELLING_KEY)
        .agg(F.sum("votes").alias("valid_votes"), leader("nr_votavel").alias("leader"))
    )
    mappable_places = places.where(all_not_null("cd_municipio") & geo.is_mappable())
    return (
        join_by_key(mappable_places, mayoral_results, SPELLING_KEY, "left")
        .fillna({"valid_votes": 0})
        .select(
            "cd_municipio",
            F.array("lon", "lat").alias("coordinates"),
            *MARKER_PROPERTIES,
        )
    )


def compute_tile_totals(
    places: DataFrame, lines: DataFrame, min_zoom: int = 4, max_zoom: int = 14
) -> DataFrame:
    """Return the place count, council votes and leading party of each non-empty tile at each zoom level."""
    tile_keys = ["tile_x", "tile_y"]
    tiled_places = deduplicate_places(places.where(geo.is_mappable())).withColumns(
        geo.web_tile(max_zoom)
    )
    party_votes = tiled_places.join(
        sum_votes_by_spelling(filter_lines_with_votes(lines, COUNCIL), party_number()),
        SPELLING_KEY,
    )
    # Union the vote rows with one null-party row per place, so each place is counted once.
    max_zoom_totals = (
        party_votes.unionByName(
            tiled_places.withColumn("places", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(*tile_keys, "party")
        .agg(*_sums("places", "votes"))
    )
    parent_tile_cols = {
        name: F.expr(f"shiftright({name}, {max_zoom} - zoom)") for name in tile_keys
    }
    return (
        max_zoom_totals.withColumn(
            "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
        )
        .withColumns(parent_tile_cols)
        .groupBy(*tile_keys, "zoom", "party")
        .agg(*_sums("places", "votes"))
        .groupBy(*tile_keys, "zoom")
        .agg(
            *_sums("places", "votes"),
            leader("party").alias("leading_party"),
            F.max("votes").alias("leading_votes"),
        )
        .select("zoom", *tile_keys, "places", "votes", "leading_party", "leading_votes")
    )


def compute_vote_centroids(
    places: DataFrame, lines: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute each candidate's vote-weighted centroid and the standard distance around it."""
    candidate_votes = sum_votes_by_spelling(
        filter_lines_with_votes(lines).where(is_candidate()), "sq_candidato"
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("votes")) / F.sum("votes")

    def weighted_variance(axis: str, min_col: str, max_col: str) -> Column:
        # Centre on the bounding box midpoint to keep both terms small and avoid catastrophic cancellation.
        offset = F.col(axis) - (F.col(min_col) + F.col(max_col)) / 2
        return F.greatest(
            weighted_mean(offset * offset) - F.pow(weighted_mean(offset), 2), F.lit(0.0)
        )

    total_variance = F.col("lat_var") + F.col("lon_var") * F.pow(
        F.cos(F.radians("lat")), 2
    )
    return (
        deduplicate_places(filter_within_bounds(places, municipalities))
        .join(candidate_votes, SPELLING_KEY)
        .groupBy(*CANDIDATE_KEY)
        .agg(
            F.sum("votes").alias("located_votes"),
            weighted_mean(F.col("lat")).alias("lat"),
            weighted_mean(F.col("lon")).alias("lon"),
            weighted_variance("lat", "south", "north").alias("lat_var"),
            weighted_variance("lon", "west", "east").alias("lon_var"),
        )
        .withColumn(
            "spread_m",
            F.round(F.sqrt(total_variance) * geo.METRES_PER_DEGREE).cast("bigint"),
        )
        .drop("lat_var", "lon_var")
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in col_names]
