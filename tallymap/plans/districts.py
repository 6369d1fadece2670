"""Build the neighbourhood map by aggregating results over the districts of a boundary layer.

Each run publishes a new version under the output folder::

    places/                            each registered place's district, null if no district contains it
    results/                           votes and shares per district, office and ballot number
    layers/districts_<code>.geojson    a municipality's districts with their results
    skipped/                           features that are not valid districts, with the reason
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import percent
from tallymap.operators.joins import find_hot_keys, join_by_key
from tallymap.operators.lines import all_not_null, filter_valid_lines
from tallymap.operators.located import deduplicate_places
from tallymap.operators.polygons import find_containing_polygons
from tallymap.schemas import (
    PLACE_TEXT_COLUMNS,
    SPELLING_KEY,
    TABLE_SCHEMAS,
    require_columns,
)
from tallymap.sinks.products import write_feature_layers
from tallymap.sources.boundaries import BoundaryLayer, read_boundaries
from tallymap.storage.scratch import stage_table
from tallymap.storage.versions import VersionStore, write_table

LAYER_TEMPLATE = "districts_{cd_municipio}.geojson"

_DISTRICT_KEY = ["cd_municipio", "district"]
_OPTION_KEY = ["ds_cargo", "nr_votavel"]


def run(
    lines: DataFrame, places: DataFrame, layer: BoundaryLayer, output: str
) -> DataFrame:
    """Publish the four outputs, and return the district results."""
    spark = lines.sparkSession
    lines = require_columns(
        lines, "votes", ["cd_municipio", *_OPTION_KEY, "qt_votos", *PLACE_TEXT_COLUMNS]
    )
    features = read_boundaries(spark, layer)
    districts = features.where(F.isnull("reason"))
    skipped = features.where(F.isnotnull("reason"))
    with VersionStore(spark, output).new() as folder:
        assigned_places = assign_places_to_districts(
            require_columns(places, "places", TABLE_SCHEMAS["places"]), districts
        )
        results = write_table(
            compute_district_results(
                lines, write_table(assigned_places, f"{folder}/places")
            ),
            f"{folder}/results",
        )
        skipped = skipped.select(
            *_DISTRICT_KEY, F.to_json("properties").alias("properties"), "reason"
        )
        skipped.write.parquet(f"{folder}/skipped")
        _write_layers(districts, results, f"{folder}/layers")
    return results


def assign_places_to_districts(places: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the minimum ``district`` in the place's municipality that contains its point, boundary included."""
    points = places.withColumns({"x": F.col("lon"), "y": F.col("lat")})
    polygons = districts.select(*_DISTRICT_KEY, F.explode("polygons").alias("rings"))
    matches = find_containing_polygons(
        points.where(all_not_null("x", "y")), polygons, ["cd_municipio"]
    )
    point_districts = matches.groupBy("cd_municipio", "x", "y").agg(
        F.min("district").alias("district")
    )
    return join_by_key(
        points, point_districts, ["cd_municipio", "x", "y"], "left"
    ).drop("x", "y")


def compute_district_results(lines: DataFrame, assigned_places: DataFrame) -> DataFrame:
    """Compute each ballot number's valid ``votes`` and percentage ``share`` per district and office.

    A line is matched to the lowest place id with the same spelling key. Unmatched lines and lines whose place
    has no district are grouped under a null district, so every vote is counted exactly once.
    """
    valid_lines = filter_valid_lines(lines).where(
        (F.col("qt_votos") > 0) & all_not_null("cd_municipio", "ds_cargo")
    )
    keyed_lines = valid_lines.withColumnsRenamed(
        dict(zip(PLACE_TEXT_COLUMNS, ("name", "address")))
    )
    # Shuffling by place alone co-locates each place's lines, so their repeated strings compress well.
    # Pre-aggregating every place by option would add another shuffle, and one that scatters those strings.
    counts = _preaggregate_hot_places(
        keyed_lines.select("nr_votavel", "ds_cargo", *SPELLING_KEY, "qt_votos")
    )
    district_lookup = deduplicate_places(
        assigned_places.where(all_not_null(*SPELLING_KEY))
    ).select(*SPELLING_KEY, "district")
    # Shuffle hash join: a task holds only its partition of the places, one row each, and streams the lines unsorted.
    votes = join_by_key(
        counts, district_lookup.hint("shuffle_hash"), SPELLING_KEY, "left"
    ).groupBy(*_DISTRICT_KEY, *_OPTION_KEY)
    votes = stage_table(votes.agg(F.sum("qt_votos").alias("votes")), "district-votes")
    totals = votes.groupBy(*_DISTRICT_KEY, "ds_cargo").agg(
        F.sum("votes").alias("total")
    )
    votes_with_totals = join_by_key(votes, totals, [*_DISTRICT_KEY, "ds_cargo"])
    return votes_with_totals.select(
        *votes.columns, percent("votes", "total").alias("share")
    )


def _preaggregate_hot_places(counts: DataFrame) -> DataFrame:
    """Pre-aggregate the lines of skewed places by ballot option, so that no single task has to join them all.

    These lines compress so well that adaptive query execution, which detects skew by byte size, would miss them.
    """
    place_hash = F.xxhash64(*SPELLING_KEY)
    hot_keys = find_hot_keys(
        counts.groupBy(place_hash.alias("place")).count(), ["place"], "count"
    )
    if not hot_keys:
        return counts
    is_hot = F.xxhash64(place_hash).isin(hot_keys)
    sums = (
        counts.where(is_hot)
        .groupBy(*SPELLING_KEY, *_OPTION_KEY)
        .agg(F.sum("qt_votos").alias("qt_votos"))
    )
    return counts.where(~is_hot).unionByName(sums)


def _write_layers(districts: DataFrame, results: DataFrame, folder: str) -> None:
    """Write district features with their results per ballot option and their original properties as ``source``."""
    options = F.sort_array(F.collect_list(F.struct(*_OPTION_KEY, "votes", "share")))
    results_by_district = (
        results.where(all_not_null("district"))
        .groupBy(*_DISTRICT_KEY)
        .agg(options.alias("results"))
    )
    features = districts.join(results_by_district, _DISTRICT_KEY, "left").select(
        *_DISTRICT_KEY,
        F.col("polygons").alias("coordinates"),
        F.col("properties").alias("source"),
        F.coalesce("results", F.array()).alias("results"),
    )
    properties = [*_DISTRICT_KEY, "source", "results"]
    write_feature_layers(
        features, folder, "MultiPolygon", properties, LAYER_TEMPLATE, order="district"
    )
