"""Map layers built from the coordinates in the place register."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.analytics import catchments, layers, neighbourhoods
from tallymap.schemas import to_ddl
from tallymap.sinks import products
from tallymap.sources.tables import read_table, read_tables
from tallymap.storage.scratch import materialize, scratch_folder
from tallymap.storage.versions import VersionStore, write_table

_LOCATED_VOTES = ("places", "votes", "municipalities")


def export_place_geojson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a GeoJSON point layer per municipality, and read its features back."""
    markers = layers.build_place_markers(
        *read_tables(spark, data_dir, "places", "votes")
    )
    with VersionStore(
        spark, output or scratch_folder(spark, "markers")
    ).new() as folder:
        products.write_feature_layers(
            markers, folder, "Point", list(layers.MARKER_PROPERTIES)
        )
    return products.read_point_layers(
        spark, folder, to_ddl(layers.MARKER_PROPERTIES)
    ).select(
        "location_id", "cd_municipio", "name", "coordinates", "valid_votes", "leader"
    )


def map_tile_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish council vote totals per web map tile, partitioned by zoom level."""
    tiles = layers.compute_tile_totals(*read_tables(spark, data_dir, "places", "votes"))
    with VersionStore(spark, output or scratch_folder(spark, "tiles")).new() as folder:
        return write_table(tiles, f"{folder}/tiles", "zoom")


def candidate_vote_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's vote-weighted centroid and spread, used to centre and zoom the map."""
    return layers.compute_vote_centroids(*read_tables(spark, data_dir, *_LOCATED_VOTES))


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's five nearest neighbours within its municipality."""
    return neighbourhoods.nearest_places(read_table(spark, data_dir, "places"))


def smoothed_mayoral_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance-weighted mayoral vote shares within 1 km of each place, for a heat map."""
    return neighbourhoods.compute_smoothed_shares(
        *read_tables(spark, data_dir, *_LOCATED_VOTES)
    )


def share_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of each mayoral candidate's vote share."""
    return neighbourhoods.share_autocorrelation(
        *read_tables(spark, data_dir, *_LOCATED_VOTES)
    )


def stronghold_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of places won by the same mayoral candidate."""
    return neighbourhoods.stronghold_regions(
        *read_tables(spark, data_dir, *_LOCATED_VOTES)
    )


def place_catchment_areas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the places' Voronoi cells as GeoJSON, and return their areas and perimeters."""
    cells = materialize(
        catchments.compute_catchment_areas(
            *read_tables(spark, data_dir, "places", "municipalities")
        )
    )
    with VersionStore(
        spark, output or scratch_folder(spark, "catchments")
    ).new() as folder:
        products.write_feature_layers(
            cells,
            folder,
            "Polygon",
            catchments.CATCHMENT_PROPERTIES,
            "areas_{cd_municipio}.geojson",
        )
    return cells.drop("coordinates")
