"""Reader for GeoJSON boundary layers: feature collections of any size, or single features."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.json_text import STRICT_JSON, members
from tallymap.operators.ranking import with_row_number
from tallymap.sources.json_files import FEATURES, read_in_parts
from tallymap.sources.listing import open_files
from tallymap.storage.scratch import stage_table

# Reasons why places cannot be assigned to a feature.
NO_POLYGON = "no_polygon"
NO_MUNICIPALITY = "no_municipality"
NO_NUMBER = "no_number"

_PART_COLUMNS = ["file_id", "file_name", "start", "valid"]
_GEOMETRY_SCHEMA = "type string, coordinates string"
_FEATURE_SCHEMA = f"type string, properties variant, geometry struct<{_GEOMETRY_SCHEMA}, geometries array<struct<{_GEOMETRY_SCHEMA}>>>"
_POLYGONS_TYPE = "array<array<array<array<double>>>>"


class UnreadableLayerError(ValueError):
    """Raised when a boundary layer file is not a single JSON object."""


@dataclass(frozen=True)
class BoundaryLayer:
    """A layer's input paths and the names of its district number and municipality code properties.

    Without a ``district_property``, each municipality's features are numbered from 1 in file order.
    ``municipality`` is the default code for features that do not specify one.
    """

    paths: str | Sequence[str]
    district_property: str | None = "district"
    municipality_property: str = "cd_municipio"
    municipality: str | None = None


def read_boundaries(spark: SparkSession, layer: BoundaryLayer) -> DataFrame:
    """Read each feature's ``cd_municipio``, ``district``, ``polygons``, ``properties`` and skip ``reason``, if any.

    A polygon is a list of rings, and a ring is a list of positions with longitude first.
    """
    parts = read_in_parts(open_files(spark, layer.paths), FEATURES)
    document = F.from_json(
        "body",
        f"features array<struct<{_FEATURE_SCHEMA}>>, {_FEATURE_SCHEMA}",
        STRICT_JSON,
    )
    parts = parts.withColumn("valid", members(F.col("body"), "{").isNotNull())
    parsed = parts.select(*_PART_COLUMNS, F.inline_outer(F.array(document)))
    feature_array = F.coalesce(
        "features", F.array(F.struct("type", "properties", "geometry"))
    )
    features = parsed.select(*_PART_COLUMNS, F.posexplode_outer(feature_array)).select(
        *_PART_COLUMNS,
        "pos",
        "col.type",
        "col.properties",
        _extract_polygons(F.col("col.geometry")),
    )
    features = stage_table(features, "features", large_rows=True)
    if invalid_file := features.where(~F.col("valid")).select("file_name").first():
        raise UnreadableLayerError(f"{invalid_file.file_name} is not a GeoJSON object")

    municipality_code = F.coalesce(
        _get_property(layer.municipality_property),
        F.lit(layer.municipality).cast("string"),
    )
    features = features.where(F.col("type") == "Feature").withColumn(
        "cd_municipio", municipality_code
    )
    if layer.district_property is None:
        features = with_row_number(
            features, ["cd_municipio"], ["file_id", "start", "pos"], "district"
        )
    else:
        features = features.withColumn(
            "district", _get_property(layer.district_property)
        )
    district = F.col("district").try_cast("int")
    reason = (
        F.when(F.size("polygons") == 0, NO_POLYGON)
        .when(F.isnull("cd_municipio"), NO_MUNICIPALITY)
        .when(district.isNull(), NO_NUMBER)
    )
    return features.select(
        "cd_municipio",
        district.alias("district"),
        "polygons",
        "properties",
        reason.alias("reason"),
    )


def _get_property(name: str) -> Column:
    return F.try_variant_get(
        "properties", f"$[{json.dumps(name, ensure_ascii=False)}]", "string"
    )


def _extract_polygons(geometry: Column) -> Column:
    """Extract the polygons from a geometry or geometry collection, ignoring points and lines."""

    def parse_polygons(geom: Column) -> Column:
        polygons_json = F.when(
            geom["type"] == "Polygon",
            F.concat(F.lit("["), geom["coordinates"], F.lit("]")),
        )
        polygons_json = polygons_json.when(
            geom["type"] == "MultiPolygon", geom["coordinates"]
        )
        return F.coalesce(F.from_json(polygons_json, _POLYGONS_TYPE), F.array())

    single_geometry = F.struct(
        geometry["type"].alias("type"), geometry["coordinates"].alias("coordinates")
    )
    return F.flatten(
        F.transform(
            F.coalesce(geometry["geometries"], F.array(single_geometry)), parse_polygons
        )
    ).alias("polygons")
