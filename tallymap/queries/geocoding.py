"""Geocoding queries and jobs for polling places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.operators import geocoding, separation
from tallymap.operators.fuzzy_addresses import find_fuzzy_matches
from tallymap.plans import geocode_lists, geocode_register
from tallymap.sources.tables import read_table, read_tables, table_path
from tallymap.storage.scratch import scratch_folder

_ENTRY_KEY = ["file_id", "position", "location_id"]


def best_geocode_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked gazetteer hit per address and pass, with parsed coordinates."""
    return geocoding.best_hits(read_table(spark, data_dir, "gazetteer"))


def pending_lookup_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized addresses that still need geocoding."""
    return geocoding.get_pending_addresses(
        *read_tables(spark, data_dir, "places", "municipalities")
    )


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup, retry and success counts and geocoding coverage per municipality."""
    geocoded = geocoding.geocode_pending(
        *read_tables(spark, data_dir, "places", "gazetteer", "municipalities")
    )
    located_count = F.col("places") - F.col("targets") + F.col("successes")
    return geocoding.coverage(geocoded, ["cd_municipio"]).withColumn(
        "coverage", located_count / F.col("places")
    )


def fuzzy_geocode_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest coordinates for unmatched places from addresses within an edit distance of three."""
    return find_fuzzy_matches(
        *read_tables(spark, data_dir, "places", "gazetteer", "municipalities")
    )


def clamp_places_to_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each registered place's coordinates to its municipality's bounding box."""
    clamped = geocoding.clamp_to_bounds(
        *read_tables(spark, data_dir, "places", "municipalities")
    )
    return clamped.select("location_id", "cd_municipio", "lat", "lon", "clamped")


def separate_coincident_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the register's coordinates, then jitter coincident points."""
    clamped = geocoding.clamp_to_bounds(
        *read_tables(spark, data_dir, "places", "municipalities")
    )
    separated = separation.separate(clamped, ["cd_municipio"], "location_id")
    return separated.select(
        "location_id", "base_lat", "base_lon", "moved", "lat", "lon"
    )


def separate_until_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-bounds places, jittered until coordinates are unique within each municipality."""
    return separation.separate_until_distinct(
        *read_tables(spark, data_dir, "places", "municipalities")
    )


def geocode_places_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Geocode all place lists, publish raw and cleaned versions, and return both points per place."""
    bounds_path = table_path(data_dir, "municipalities")
    places = _geocode_lists(spark, data_dir, output, box=bounds_path, all_places=True)
    return places.select(
        *_ENTRY_KEY, "status", "raw_lat", "raw_lon", "moved", "lat", "lon"
    )


def geocode_sample_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Geocode the first few pending places in each list and return their lookup results."""
    targets = _geocode_lists(spark, data_dir, output, limit=limit).where("target")
    results = targets.select(*_ENTRY_KEY, "lookup_text", "status", "raw_lat", "raw_lon")
    return results.withColumnsRenamed({"raw_lat": "lat", "raw_lon": "lon"})


def geocode_resume_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Geocode a stored copy of the register, stopping halfway and resuming in a second run."""
    inputs = read_tables(spark, data_dir, "places", "gazetteer", "municipalities")
    root = output or scratch_folder(spark, "register")
    geocode_register.run(*inputs, root, steps=2, stop_after=1)
    return geocode_register.run(*inputs, root, steps=2)


def _geocode_lists(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> DataFrame:
    settings = geocode_lists.GeocodeSettings(
        table_path(data_dir, "place_files"),
        table_path(data_dir, "gazetteer"),
        output or scratch_folder(spark, "geocoded"),
        **options,
    )
    return spark.read.parquet(f"{geocode_lists.run(spark, settings)}/places")
