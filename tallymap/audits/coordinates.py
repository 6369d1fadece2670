"""Data quality checks for coordinates in the polling place register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions import geo
from tallymap.operators.geocoding import with_bounding_box
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null
from tallymap.operators.ranking import exact_median
from tallymap.storage.scratch import materialize


def find_coordinate_collisions(places: DataFrame) -> DataFrame:
    """Find coordinates shared by multiple places in a municipality, often the geocoder's town centre.

    ``kept_id`` would keep its coordinates and ``other_ids`` would be offset. That array grows with the
    number of colliding places; ``separation.with_moved`` returns the same data with one row per place.
    """
    coordinate_keys = {
        name: key.cast("bigint") for name, key in geo.point_keys().items()
    }
    points = places.where(geo.is_within(90.0)).withColumns(coordinate_keys)
    group_keys = ["cd_municipio", *coordinate_keys]
    collisions = (
        points.groupBy(*group_keys)
        .agg(F.count("*").alias("places"), F.min("location_id").alias("kept_id"))
        .where(F.col("places") > 1)
    )
    return (
        join_by_key(points, collisions, group_keys)
        .where(F.col("location_id") != F.col("kept_id"))
        .groupBy(*collisions.columns)
        .agg(F.sort_array(F.collect_list("location_id")).alias("other_ids"))
    )


def misplaced(
    places: DataFrame,
    min_places: int = 5,
    factor: float = 5.0,
    min_threshold_m: float = 1000.0,
) -> DataFrame:
    """Find places that are outliers by distance from their municipality's median point.

    Clamping would only hide these outliers at the edge of the map. The threshold is ``factor`` times
    the median distance, with a minimum of ``min_threshold_m``.
    """
    group_keys = ["cd_municipio"]
    mappable_places = places.where(all_not_null(*group_keys) & geo.is_mappable())
    axis_values = mappable_places.unpivot(group_keys, ["lat", "lon"], "axis", "degrees")
    centres = (
        exact_median(axis_values, [*group_keys, "axis"], "degrees")
        .where(F.col("values") >= min_places)
        .groupBy(*group_keys)
        .agg(
            *(
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                    f"centre_{axis}"
                )
                for axis in ("lat", "lon")
            )
        )
    )
    distance = geo.great_circle_m(
        *map(F.col, ("lat", "lon", "centre_lat", "centre_lon"))
    )
    distances = materialize(
        join_by_key(mappable_places, centres, group_keys).select(
            "location_id", *group_keys, distance.alias("distance_m")
        )
    )
    thresholds = exact_median(distances, group_keys, "distance_m").select(
        *group_keys,
        F.greatest(F.col("median") * factor, F.lit(min_threshold_m)).alias("limit_m"),
    )
    return join_by_key(distances, thresholds, group_keys).where(
        F.col("distance_m") > F.col("limit_m")
    )


def suggest_coordinate_repairs(
    places: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Suggest repairs for points outside their bounding box, naming the likely data entry ``mistake``.

    Clamping would move such a place to the edge of the map; the repair restores its intended location.
    The mistake and repaired coordinates are null if no common error explains the point.
    """
    lat, lon = F.col("lat"), F.col("lon")

    def rescale_to_bounds(value: Column, lower_col: str, upper_col: str) -> Column:
        scaled_values = (value / 10.0**exponent for exponent in range(8))
        return F.coalesce(
            *(
                F.when(scaled.between(F.col(lower_col), F.col(upper_col)), scaled)
                for scaled in scaled_values
            )
        )

    repair_rules = [
        ("swapped_axes", lon, lat),
        ("wrong_sign", -lat, lon),
        ("wrong_sign", lat, -lon),
        ("wrong_sign", -lat, -lon),
        ("decimal_point", F.col("scaled_lat"), F.col("scaled_lon")),
    ]
    repair_exprs = (
        F.when(
            geo.is_in_box(new_lat, new_lon),
            F.struct(
                F.lit(error_type).alias("mistake"),
                new_lat.alias("repaired_lat"),
                new_lon.alias("repaired_lon"),
            ),
        )
        for error_type, new_lat, new_lon in repair_rules
    )
    return (
        with_bounding_box(places.where(~geo.needs_geocoding()), municipalities)
        .where(~geo.is_in_box(lat, lon))
        .withColumns(
            {
                "scaled_lat": rescale_to_bounds(lat, "south", "north"),
                "scaled_lon": rescale_to_bounds(lon, "west", "east"),
            }
        )
        .withColumn("repair", F.coalesce(*repair_exprs))
        .select("location_id", "cd_municipio", "lat", "lon", "repair.*")
    )
