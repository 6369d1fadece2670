"""Geocode addresses by joining them to a gazetteer of stored search results.

Tier 1 of the gazetteer serves the first pass, and tier 2 serves the retry of unmatched addresses.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.addresses import lookup_text, append_suffix
from tallymap.functions.geo import clamp_to_box, needs_geocoding, parse_point
from tallymap.operators.joins import join_by_key
from tallymap.operators.ranking import top_n_per_group
from tallymap.schemas import BBOX_COLUMNS

HIT_COLUMNS = ["hit_id", "address", "tier", "hit_rank", "lat", "lon"]
FIRST_TIER, RETRY_TIER = 1, 2

# Geocoding statuses, recording how a place's coordinates were resolved.
FIRST = "first"
RETRY = "retry"
MISSED = "missed"
KEPT = "kept"


@dataclass(frozen=True)
class Box:
    """Map bounds, in degrees."""

    west: float
    east: float
    south: float
    north: float

    def __post_init__(self):
        if not (self.west <= self.east and self.south <= self.north):
            raise ValueError(f"the edges of {self} are not in order")


def best_hits(gazetteer: DataFrame) -> DataFrame:
    """Return the top hit per lookup text and tier, with no fallback if its coordinates cannot be parsed."""
    return (
        gazetteer.groupBy(lookup_text("address"), "tier")
        .agg(
            F.min(F.struct("hit_rank", "hit_id", "lat", "lon")).alias("top"),
            F.count("*").alias("hits"),
        )
        .withColumn("point", parse_point(F.col("top.lat"), F.col("top.lon")))
        .select("lookup_text", "tier", "top.hit_id", "hits", "point.lat", "point.lon")
    )


def get_usable_hits(gazetteer: DataFrame) -> DataFrame:
    """Return the best hits of the first and retry tiers, dropping those without coordinates."""
    eligible_hits = gazetteer.where(F.col("tier").isin(FIRST_TIER, RETRY_TIER))
    return best_hits(eligible_hits).where(F.isnotnull("lat"))


def address_book(gazetteer: DataFrame) -> DataFrame:
    """Build a lookup table with one ``answer`` per lookup text, from the lowest tier with coordinates.

    Resolving the retry fallback here lets a single join cover both passes.
    """
    return (
        get_usable_hits(gazetteer)
        .groupBy("lookup_text")
        .agg(F.min(F.struct("tier", "hit_id", "lat", "lon")).alias("answer"))
    )


def with_lookup_text(places: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``lookup_text``, built from the street address and its municipality's suffix."""
    suffixes = municipalities.select("cd_municipio", "address_suffix")
    return places.join(suffixes, "cd_municipio", "left").select(
        *places.columns,
        lookup_text(append_suffix("address", "address_suffix")),
        "address_suffix",
    )


def get_pending_addresses(places: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return one row per distinct lookup text that still needs geocoding."""
    return (
        with_lookup_text(places.where(needs_geocoding()), municipalities)
        .groupBy("lookup_text")
        .agg(
            F.count("*").alias("places"),
            F.min("location_id").alias("first_location_id"),
        )
    )


def with_target_flag(
    places: DataFrame, group_cols: Sequence[str], order: str, limit: int | None
) -> DataFrame:
    """Flag the first ``limit`` pending places in each group as ``target``.

    If ``limit`` is None or not positive, all pending places are flagged. ``order`` must be unique within a group.
    """
    if limit is None or limit <= 0:
        return places.withColumn("target", needs_geocoding())
    pending = places.where(needs_geocoding()).select(*group_cols, order)
    targets = top_n_per_group(pending, group_cols, [order], limit, "_turn")
    return (
        join_by_key(places, targets, [*group_cols, order], "left")
        .withColumn("target", F.isnotnull("_turn"))
        .drop("_turn")
    )


def look_up_coordinates(
    places: DataFrame, address_lookup: DataFrame, is_target: Column | None = None
) -> DataFrame:
    """Set ``status``, ``lat`` and ``lon`` from the ``address_book`` table. Unmatched places get null coordinates.

    If ``is_target`` is given, places that do not satisfy it keep their coordinates. Unlike ``geocode``,
    this scans ``places`` only once.
    """
    tier = F.col("answer.tier")
    status = (
        F.when(tier == FIRST_TIER, FIRST)
        .when(tier == RETRY_TIER, RETRY)
        .otherwise(MISSED)
    )
    updates = {"status": status, "lat": F.col("answer.lat"), "lon": F.col("answer.lon")}
    if is_target is not None:
        passthrough = {"status": F.lit(KEPT), "lat": F.col("lat"), "lon": F.col("lon")}
        updates = {
            name: F.when(is_target, value).otherwise(passthrough[name])
            for name, value in updates.items()
        }
    return (
        join_by_key(places, address_lookup, ["lookup_text"], "left")
        .withColumns(updates)
        .drop("answer")
    )


def geocode(
    places: DataFrame, address_lookup: DataFrame, is_target: Column
) -> DataFrame:
    """Geocode the places that satisfy ``is_target``. The others keep their coordinates and skip the join."""
    skipped = places.where(~is_target).withColumn("status", F.lit(KEPT))
    return look_up_coordinates(places.where(is_target), address_lookup).unionByName(
        skipped
    )


def geocode_pending(
    places: DataFrame, gazetteer: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Geocode all pending places by street address and add a ``status`` column."""
    geocoded = geocode(
        with_lookup_text(places, municipalities),
        address_book(gazetteer),
        needs_geocoding(),
    )
    return geocoded.drop("lookup_text", "address_suffix")


def coverage(geocoded: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the places that needed a lookup, needed a retry and were matched."""
    status = F.col("status")
    return geocoded.groupBy(*group_cols).agg(
        F.count("*").alias("places"),
        F.count_if(status != KEPT).alias("targets"),
        F.count_if(status.isin(RETRY, MISSED)).alias("retried"),
        F.count_if(status.isin(FIRST, RETRY)).alias("successes"),
    )


def with_raw_point(places: DataFrame) -> DataFrame:
    """Copy the coordinates to ``raw_lat`` and ``raw_lon`` to preserve them before cleaning."""
    return places.withColumns({"raw_lat": F.col("lat"), "raw_lon": F.col("lon")})


def with_bounding_box(places: DataFrame, boxes: DataFrame | Box | None) -> DataFrame:
    """Add the four bounding box columns from a municipality table or a single shared box, or as nulls."""
    if isinstance(boxes, DataFrame):
        return places.join(
            boxes.select("cd_municipio", *BBOX_COLUMNS), "cd_municipio", "left"
        )
    bounds = asdict(boxes) if boxes else dict.fromkeys(BBOX_COLUMNS)
    return places.withColumns(
        {name: F.lit(value).cast("double") for name, value in bounds.items()}
    )


def clamp_to_bounds(places: DataFrame, boxes: DataFrame | Box | None) -> DataFrame:
    """Add the bounding box columns, clamp ``lat`` and ``lon`` to them, and flag changed rows as ``clamped``."""
    lat, lon = clamp_to_box(F.col("lat"), F.col("lon"))
    changed = F.coalesce((lat != F.col("lat")) | (lon != F.col("lon")), F.lit(False))
    return with_bounding_box(places, boxes).withColumns(
        {"lat": lat, "lon": lon, "clamped": changed}
    )
