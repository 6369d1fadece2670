"""Column expressions for parsing, clamping, comparing and offsetting coordinates in degrees, and for distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per degree of latitude (for small offsets) and the Earth's radius (for great-circle distances).
METRES_PER_DEGREE = 111_000.0
EARTH_RADIUS_M = 6_371_000.0
# Points that match to six decimal places are treated as equal.
GRID_STEPS_PER_DEGREE = 1e6
WEB_MAP_MAX_LAT = 85.0

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_point(lat_text: Column, lon_text: Column) -> Column:
    """Parse two strings into a ``lat``/``lon`` struct, or null unless both are finite decimal numbers."""
    lat, lon = (
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
        for text in (lat_text, lon_text)
    )
    both_finite = (F.abs(lat) < math.inf) & (F.abs(lon) < math.inf)
    return F.when(both_finite, F.struct(lat.alias("lat"), lon.alias("lon")))


def needs_geocoding() -> Column:
    """Return true if the row needs geocoding because either coordinate is null, NaN or 0."""
    lat, lon = (
        F.coalesce(F.nanvl(axis, F.lit(0.0)), F.lit(0.0)) for axis in ("lat", "lon")
    )
    return (lat == 0) | (lon == 0)


def is_within(max_lat: float) -> Column:
    return F.col("lat").between(-max_lat, max_lat) & F.col("lon").between(-180.0, 180.0)


def is_mappable() -> Column:
    """Return true if both coordinates are non-zero and within web map bounds."""
    return is_within(WEB_MAP_MAX_LAT) & (F.col("lat") != 0) & (F.col("lon") != 0)


def is_in_box(lat: Column, lon: Column) -> Column:
    """Return true if the point is within the row's bounding box (inclusive)."""
    return lat.between(F.col("south"), F.col("north")) & lon.between(
        F.col("west"), F.col("east")
    )


def clamp_to_box(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Clamp each coordinate to the row's bounding box. Null and NaN return null; null bounds are ignored."""

    def clamp(value: Column, min_col: str, max_col: str) -> Column:
        # ``least`` and ``greatest`` skip nulls, which would clamp a missing coordinate to the boundary.
        return F.when(
            value.isNotNull() & ~F.isnan(value),
            F.least(F.greatest(value, min_col), max_col),
        )

    return clamp(lat, "south", "north"), clamp(lon, "west", "east")


def point_keys(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return coordinate keys in whole microdegrees. Points with equal keys overlap on the map."""
    return {
        "lat_key": F.rint(F.col(lat) * GRID_STEPS_PER_DEGREE),
        "lon_key": F.rint(F.col(lon) * GRID_STEPS_PER_DEGREE),
    }


def hashed_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) by hashing the seed, key columns and salt.

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *key_cols, F.lit(salt)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2.0**32


def offset_point(
    lat: Column, lon: Column, metres: Column, bearing_fraction: Column
) -> tuple[Column, Column]:
    """Offset a point by ``metres`` along a bearing given as a fraction of a full circle, clockwise from north."""
    bearing = bearing_fraction * math.tau
    degrees = metres / METRES_PER_DEGREE
    return lat + degrees * F.cos(bearing), lon + degrees * F.sin(bearing) / F.cos(
        F.radians(lat)
    )


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian() -> dict[str, Column]:
    """Convert the point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in metres.

    A grid over these coordinates has no discontinuity at the antimeridian. Euclidean distance never
    exceeds great-circle distance, so a proximity search on them has no false negatives.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    xy_radius = F.cos(lat) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(lon),
        "y": xy_radius * F.sin(lon),
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def z_order() -> Column:
    """Return the point's Z-order (Morton) code. Points with similar codes tend to be close together."""

    def spread_bits(axis: str) -> Column:
        quantized = F.floor(F.pmod(F.col(axis) + 180, F.lit(360.0)) * (2**30 / 360))
        # Parsing binary digits as base 4 inserts a zero between bits, leaving room to interleave the other axis.
        return F.conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits("lat") * 2 + spread_bits("lon")


def web_tile(zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing the point."""
    tiles_per_axis = float(2**zoom)
    return {
        "tile_x": F.floor((F.col("lon") + 180) / 360 * tiles_per_axis),
        "tile_y": F.floor(
            (1 - F.asinh(F.tan(F.radians("lat"))) / math.pi) / 2 * tiles_per_axis
        ),
    }
