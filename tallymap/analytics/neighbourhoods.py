"""Spatial analytics based on the proximity of polling places.

Places are grouped into sites, one per distinct point, before any search. This limits skew: a geocoder
that falls back to the town centre can put most of a municipality on one point, which becomes a single row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions import geo
from tallymap.functions.ballots import MAYOR, leader, percent
from tallymap.operators import proximity
from tallymap.operators.components import with_connected_component
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null, filter_lines_with_votes
from tallymap.operators.located import (
    filter_within_bounds,
    deduplicate_places,
    sum_votes_by_spelling,
)
from tallymap.operators.near_blocks import (
    compute_neighbourhood_sums,
    build_spanning_edges,
)
from tallymap.operators.ranking import top_n_per_group
from tallymap.schemas import SPELLING_KEY
from tallymap.storage.scratch import materialize

NEIGHBOURHOOD_RADIUS_M = 1000.0

_MUNICIPALITY_KEYS = ["cd_municipio"]
_SITE_KEYS = [*_MUNICIPALITY_KEYS, "lat", "lon"]
_TIE_MARGIN_M = 0.002


def nearest_places(places: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Return each place's nearest neighbours in its municipality, ordered by distance in millimetres, then ID.

    The search is exact. Neighbours along a space-filling curve give each site a radius that is
    guaranteed to contain enough places, and only that radius is searched.
    """
    num_with_self = num_neighbours + 1
    mappable_places = places.where(
        all_not_null(*_MUNICIPALITY_KEYS) & geo.is_mappable()
    ).select("location_id", *_SITE_KEYS)
    # Ties are broken by lowest ID, so only the lowest IDs at a shared point can be selected as neighbours.
    eligible_places = top_n_per_group(
        mappable_places, _SITE_KEYS, ["location_id"], num_with_self
    ).withColumns(geo.cartesian())
    squared_distances = F.transform(
        "nearby",
        lambda other: proximity.squared_distance(other, proximity.SPATIAL_AXES),
    )
    squared_radius = F.get(F.sort_array(squared_distances), num_neighbours)
    radius = (
        F.coalesce(F.sqrt(squared_radius), F.lit(2 * geo.EARTH_RADIUS_M))
        + _TIE_MARGIN_M
    )
    eligible_places = materialize(
        proximity.with_curve_neighbours(
            eligible_places,
            _MUNICIPALITY_KEYS,
            proximity.SPATIAL_AXES,
            2 * num_with_self,
        )
        .withColumn("radius", radius)
        .drop("nearby")
    )
    sites = eligible_places.where(F.col("position") == 1).drop(
        "position", "location_id"
    )
    neighbour_pairs = (
        proximity.join_within_radius(
            sites,
            eligible_places.drop("position", "radius"),
            _MUNICIPALITY_KEYS,
            "radius",
        )
        .withColumn("distance_m", proximity.distance_to_other())
        .withColumn("millimetres", F.floor(F.col("distance_m") * 1000 + 0.5))
        .select(
            *_SITE_KEYS,
            "millimetres",
            F.col("other.location_id").alias("neighbour_id"),
            "distance_m",
        )
    )
    nearest_by_site = (
        top_n_per_group(
            neighbour_pairs, _SITE_KEYS, ["millimetres", "neighbour_id"], num_with_self
        )
        .groupBy(*_SITE_KEYS)
        .agg(
            F.collect_list(F.struct("position", "neighbour_id", "distance_m")).alias(
                "closest"
            )
        )
    )
    neighbours = F.filter(
        F.sort_array("closest"),
        lambda neighbour: neighbour["neighbour_id"] != F.col("location_id"),
    )
    return (
        join_by_key(mappable_places, nearest_by_site, _SITE_KEYS)
        .select("location_id", F.posexplode(F.slice(neighbours, 1, num_neighbours)))
        .select(
            "location_id",
            (F.col("pos") + 1).alias("position"),
            "col.neighbour_id",
            "col.distance_m",
        )
    )


def compute_smoothed_shares(
    places: DataFrame,
    lines: DataFrame,
    municipalities: DataFrame,
    radius_m: float = NEIGHBOURHOOD_RADIUS_M,
) -> DataFrame:
    """Compute smoothed mayoral shares around each place, with weights decaying linearly to 0 at ``radius_m``."""
    valid_places = materialize(_filter_valid_places(places, municipalities))
    vote_entry = F.when(
        all_not_null("nr_votavel"),
        _option_value_struct(F.col("nr_votavel"), F.col("votes")),
    )
    sites = materialize(
        valid_places.join(_aggregate_mayoral_votes(lines), SPELLING_KEY, "left")
        .groupBy(*_SITE_KEYS, "nr_votavel")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*_SITE_KEYS)
        .agg(F.collect_list(vote_entry).alias("values"))
        .withColumn("site", F.monotonically_increasing_id())
    )
    smoothed_shares = (
        compute_neighbourhood_sums(sites, _MUNICIPALITY_KEYS, radius_m, tapered=True)
        .toDF("site", "nr_votavel", "weighted_votes")
        .withColumn(
            "share",
            percent(
                "weighted_votes",
                F.sum("weighted_votes").over(Window.partitionBy("site")),
            ),
        )
        .join(sites.drop("values"), "site")
    )
    return join_by_key(valid_places, smoothed_shares, _SITE_KEYS).select(
        "location_id", "nr_votavel", "weighted_votes", "share"
    )


def share_autocorrelation(
    places: DataFrame,
    lines: DataFrame,
    municipalities: DataFrame,
    radius_m: float = NEIGHBOURHOOD_RADIUS_M,
) -> DataFrame:
    """Compute Moran's I of each mayoral ballot number's vote fraction, over place pairs closer than ``radius_m``."""
    option_keys = [*_MUNICIPALITY_KEYS, "nr_votavel"]
    place_window = Window.partitionBy("location_id")
    fractions = materialize(
        _filter_valid_places(places, municipalities)
        .join(_aggregate_mayoral_votes(lines), SPELLING_KEY)
        .select(
            *_SITE_KEYS,
            "nr_votavel",
            (F.col("votes") / F.sum("votes").over(place_window)).alias("fraction"),
            (F.col("nr_votavel") == F.min("nr_votavel").over(place_window)).alias(
                "counts_the_place"
            ),
        )
    )
    fraction_stats = materialize(_compute_fraction_stats(fractions))
    sites = materialize(_compute_site_deviations(fractions, fraction_stats))
    # Each site is its own neighbour, so these sums include each place's self-pair, which is subtracted below.
    pair_sums = materialize(
        compute_neighbourhood_sums(sites, _MUNICIPALITY_KEYS, radius_m, tapered=False)
        .transform(
            join_by_key,
            sites.select(*_MUNICIPALITY_KEYS, "site", F.inline("values")),
            ["site", "option"],
        )
        .groupBy(*_MUNICIPALITY_KEYS, F.col("option").alias("nr_votavel"))
        .agg(
            F.sum(F.col("value") * F.col("total")).alias("products"),
            F.sum(F.col("value").cast("bigint") * F.col("total").cast("bigint")).alias(
                "pairs"
            ),
        )
    )
    morans_i = F.try_divide(
        F.col("places") * (F.zeroifnull("products") - F.col("squares")),
        F.col("pairs") * F.col("squares"),
    )
    return (
        fraction_stats.join(
            pair_sums.where(F.isnull("nr_votavel")).select(
                *_MUNICIPALITY_KEYS, "pairs"
            ),
            _MUNICIPALITY_KEYS,
        )
        .join(pair_sums.select(*option_keys, "products"), option_keys, "left")
        .withColumn("pairs", F.col("pairs") - F.col("places"))
        .select(
            *option_keys,
            "places",
            "pairs",
            F.when(F.col("varies"), morans_i).alias("morans_i"),
        )
    )


def stronghold_regions(
    places: DataFrame,
    lines: DataFrame,
    municipalities: DataFrame,
    radius_m: float = NEIGHBOURHOOD_RADIUS_M,
) -> DataFrame:
    """Find connected components of places with the same mayoral leader, linking those closer than ``radius_m``."""
    leader_keys = [*_MUNICIPALITY_KEYS, "leader"]
    # The cube diagonal is shorter than radius_m, so all places in a cube are connected. Each cube becomes
    # one graph node, which keeps the number of edges proportional to the number of cubes.
    cube_index = F.array(
        *(F.floor(axis / (radius_m / 1.75)) for axis in geo.cartesian().values())
    )
    place_leaders = materialize(
        _filter_valid_places(places, municipalities)
        .join(_aggregate_mayoral_votes(lines), SPELLING_KEY)
        .groupBy("location_id", *_SITE_KEYS)
        .agg(leader("nr_votavel").alias("leader"))
        .withColumn("cube", cube_index)
    )
    cube_nodes = place_leaders.groupBy(*leader_keys, "cube").agg(
        F.min("location_id").alias("node")
    )
    place_nodes = join_by_key(place_leaders, cube_nodes, [*leader_keys, "cube"])
    sites = materialize(
        place_nodes.select(*leader_keys, "lat", "lon", "node").distinct()
    )
    edges = materialize(
        build_spanning_edges(sites, leader_keys, radius_m)
        .join(cube_nodes, "node")
        .select(*leader_keys, "node", "parent")
    )
    regions = with_connected_component(place_nodes, "node", edges, leader_keys).select(
        "location_id", *leader_keys, F.col("component").alias("region_id")
    )
    region_sizes = regions.groupBy("region_id").agg(F.count("*").alias("region_places"))
    return join_by_key(regions, region_sizes, ["region_id"])


def _option_value_struct(option: Column, value: Column) -> Column:
    return F.struct(
        option.cast("string").alias("option"), value.cast("double").alias("value")
    )


def _filter_valid_places(places: DataFrame, municipalities: DataFrame) -> DataFrame:
    return deduplicate_places(filter_within_bounds(places, municipalities)).select(
        *places.columns
    )


def _aggregate_mayoral_votes(lines: DataFrame) -> DataFrame:
    return sum_votes_by_spelling(filter_lines_with_votes(lines, MAYOR), "nr_votavel")


def _compute_fraction_stats(fractions: DataFrame) -> DataFrame:
    """Compute each ballot number's ``mean`` vote fraction and sum of squared deviations (``squares``).

    Places with no row for a ballot number count as 0.
    """
    present_count = F.col("present")
    place_count = F.col("places")
    mean = F.col("mean")
    present_mean_square = F.col("variance") + F.pow(F.col("mean_present") - mean, 2)
    return (
        fractions.groupBy(*_MUNICIPALITY_KEYS, "nr_votavel")
        .agg(
            F.count("*").alias("present"),
            F.count_if("counts_the_place").alias("counted"),
            F.avg("fraction").alias("mean_present"),
            F.var_pop("fraction").alias("variance"),
            (F.min("fraction") < F.max("fraction")).alias("varies"),
        )
        .withColumn(
            "places", F.sum("counted").over(Window.partitionBy(*_MUNICIPALITY_KEYS))
        )
        .withColumn("mean", F.col("mean_present") * present_count / place_count)
        .select(
            *_MUNICIPALITY_KEYS,
            "nr_votavel",
            "places",
            "mean",
            (
                present_count * present_mean_square
                + (place_count - present_count) * mean * mean
            ).alias("squares"),
            (F.col("varies") | (present_count < place_count)).alias("varies"),
        )
    )


def _compute_site_deviations(
    fractions: DataFrame, fraction_stats: DataFrame
) -> DataFrame:
    """Build each site's ``values`` array of summed deviations from the mean, one entry per ballot number.

    An extra entry with a null option holds the site's place count.
    """
    option_means = fraction_stats.groupBy(*_MUNICIPALITY_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("nr_votavel", "mean"))).alias("ballot")
    )
    sites = (
        fractions.groupBy(*_SITE_KEYS, "nr_votavel")
        .agg(
            F.sum("fraction").alias("sum"), F.count_if("counts_the_place").alias("size")
        )
        .groupBy(*_SITE_KEYS)
        .agg(
            F.sum("size").alias("size"),
            F.map_from_entries(F.collect_list(F.struct("nr_votavel", "sum"))).alias(
                "sums"
            ),
        )
    )

    def compute_deviation(option: Column) -> Column:
        observed = F.coalesce(
            F.try_element_at("sums", option["nr_votavel"]), F.lit(0.0)
        )
        return _option_value_struct(
            option["nr_votavel"], observed - F.col("size") * option["mean"]
        )

    values = F.array_append(
        F.transform("ballot", compute_deviation),
        _option_value_struct(F.lit(None), F.col("size")),
    )
    return join_by_key(sites, option_means, _MUNICIPALITY_KEYS).select(
        *_SITE_KEYS,
        values.alias("values"),
        F.monotonically_increasing_id().alias("site"),
    )
