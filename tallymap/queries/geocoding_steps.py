"""Intermediate geocoding results for tracing a marker's position back to its address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.geo import needs_geocoding, parse_point
from tallymap.operators import geocoding, separation
from tallymap.operators.located import filter_within_bounds
from tallymap.plans.geocode_lists import DEFAULT_SAMPLE_SIZE
from tallymap.queries.geocoding import geocode_places_job
from tallymap.sinks import products
from tallymap.sources.tables import read_table, read_tables
from tallymap.storage.scratch import materialize, scratch_folder
from tallymap.storage.versions import VersionStore

_MUNICIPALITY_KEY = ["cd_municipio"]


def pending_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered places with a missing coordinate."""
    return read_table(spark, data_dir, "places").where(needs_geocoding())


def trial_targets(
    spark: SparkSession, data_dir: str, limit: int | None = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Flag the places that a sample run over each municipality would geocode."""
    flagged = geocoding.with_target_flag(
        read_table(spark, data_dir, "places"), _MUNICIPALITY_KEY, "location_id", limit
    )
    return flagged.select("location_id", *_MUNICIPALITY_KEY, "target")


def lookup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's stored address and normalized lookup text."""
    addresses = geocoding.with_lookup_text(
        *read_tables(spark, data_dir, "places", "municipalities")
    )
    return addresses.select("location_id", "address", "lookup_text")


def hit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each gazetteer hit's coordinates; both are null if either fails to parse."""
    hits = read_table(spark, data_dir, "gazetteer")
    return hits.withColumn("point", parse_point(F.col("lat"), F.col("lon"))).select(
        "hit_id", "point.*"
    )


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single gazetteer hit selected for each lookup text."""
    return geocoding.address_book(read_table(spark, data_dir, "gazetteer")).select(
        "lookup_text", "answer.*"
    )


def merged_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lookup results for pending places into the register, including failed lookups."""
    return geocoding.geocode_pending(
        *read_tables(spark, data_dir, "places", "gazetteer", "municipalities")
    )


def first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-pass geocoding result for each pending place."""
    gazetteer, municipalities = read_tables(
        spark, data_dir, "gazetteer", "municipalities"
    )
    address_lookup = geocoding.address_book(
        gazetteer.where(F.col("tier") == geocoding.FIRST_TIER)
    )
    targets = geocoding.with_lookup_text(
        pending_places(spark, data_dir), municipalities
    )
    return geocoding.look_up_coordinates(targets, address_lookup).select(
        "location_id", "lookup_text", "lat", "lon"
    )


def retried_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retry results for places that were unmatched in the first pass."""
    was_retried = F.col("status").isin(geocoding.RETRY, geocoding.MISSED)
    return (
        merged_register(spark, data_dir)
        .where(was_retried)
        .select("location_id", "status", "lat", "lon")
    )


def clamped_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged register with coordinates clamped to municipality bounding boxes."""
    return _build_clamped_register(spark, data_dir).select(
        "location_id", "status", "lat", "lon", "clamped"
    )


def crowded_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places at each place's stored point (null if unique) and flag those to jitter."""
    flagged = separation.with_moved(
        read_table(spark, data_dir, "places"), _MUNICIPALITY_KEY, "location_id"
    )
    return flagged.select("location_id", "sharing", "moved")


def scatter_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates each in-bounds place would have if it were jittered."""
    in_bounds = filter_within_bounds(
        *read_tables(spark, data_dir, "places", "municipalities")
    )
    jittered = separation.scatter(
        in_bounds.withColumn("moved", F.lit(True)), [*_MUNICIPALITY_KEY, "location_id"]
    )
    return jittered.select("location_id", "lat", "lon")


def separated_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged and clamped register with coordinates before and after jittering."""
    return _build_separated_register(spark, data_dir).select(
        "location_id", "base_lat", "base_lon", "moved", "lat", "lon"
    )


def geocoded_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register after all geocoding steps, with raw and cleaned coordinates."""
    return _build_separated_register(spark, data_dir).select(
        "location_id",
        *_MUNICIPALITY_KEY,
        "name",
        "address",
        "status",
        "raw_lat",
        "raw_lon",
        "lat",
        "lon",
    )


def written_geocoded_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the place lists and read back all published raw and cleaned entries."""
    root = scratch_folder(spark, "trace")
    geocode_places_job(spark, data_dir, root)
    version_dir = VersionStore(spark, root).current()
    raw, cleaned = (
        products.read_place_lists(spark, f"{version_dir}/{variant}").withColumn(
            "list", F.lit(variant)
        )
        for variant in ("raw", "cleaned")
    )
    entries = raw.unionByName(cleaned).drop("path", "position", "record")
    file_id = F.substring_index("list_name", "_", -1).cast("bigint")
    return entries.select(file_id.alias("file_id"), *entries.drop("list_name").columns)


def _build_clamped_register(spark: SparkSession, data_dir: str) -> DataFrame:
    geocoded = geocoding.with_raw_point(merged_register(spark, data_dir))
    return geocoding.clamp_to_bounds(
        geocoded, read_table(spark, data_dir, "municipalities")
    )


def _build_separated_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.separate(
        materialize(_build_clamped_register(spark, data_dir)),
        _MUNICIPALITY_KEY,
        "location_id",
    )
