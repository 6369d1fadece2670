"""Writers for the files served to the map, and readers that load them back into DataFrames.

Writers forward extra ``options`` to ``write_documents``. Readers validate the content against the index,
and all except ``read_candidate_arrays`` split large files across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.json_text import member_key, member_texts
from tallymap.schemas import to_ddl, text_columns
from tallymap.sinks.documents import read_documents, write_documents
from tallymap.sinks.drafts import FileFraming
from tallymap.sources import place_lists

BY_MUNICIPALITY = ("cd_municipio",)
# Number of consecutive places that each task sorts and formats when writing a large file.
STRETCH_PLACES = 100_000

PLACE_LIST_TEMPLATE = "voting_locations_{cd_municipio}.json"
RECORDS_TEMPLATE = "{cd_municipio}/votes_{sq_candidato}.json"
SUMMARY_TEMPLATE = "candidates_{cd_municipio}.csv"
GEOJSON_TEMPLATE = "places_{cd_municipio}.geojson"

# Fields of a per-candidate record and of a summary line, in the order the map expects them.
RECORD_FIELDS = {
    "location_id": "bigint",
    "votes": "bigint",
    "proportion": "double",
    "total_votes_location": "bigint",
}
SUMMARY_FIELDS = {
    "sq_candidato": "string",
    "candidate": "string",
    "party": "string",
    "total_votes": "bigint",
    "locations": "bigint",
    "min_abs_votes": "bigint",
    "max_abs_votes": "bigint",
    "min_prop_votes": "double",
    "max_prop_votes": "double",
}

JSON_OBJECT = FileFraming("{\n", ",\n", "\n}\n")
JSON_ARRAY = FileFraming("[\n", ",\n", "\n]\n")
FEATURE_COLLECTION = FileFraming(
    '{"type":"FeatureCollection","features":[\n', ",\n", "\n]}\n"
)

_CSV_LINE = r'((?:[^"\n]++|"[^"]*+")*+)\n'
_NEVER_A_LABEL = chr(0xFFFF)
_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_json_with_nulls(value: Column) -> Column:
    """Serialize ``value`` to JSON, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def result_record() -> Column:
    return to_json_with_nulls(F.struct(*RECORD_FIELDS))


def place_record(lat: str | None = None, lon: str | None = None) -> Column:
    """Build a JSON place-list record with coordinates from the given columns, or nulls if they are omitted."""
    coordinates = (
        (F.col(source_col) if source_col else F.lit(None).cast("double")).alias(axis)
        for axis, source_col in (("lat", lat), ("lon", lon))
    )
    return to_json_with_nulls(F.struct("address", "name", *coordinates))


def replace_record_coordinates(record: str, lat: str, lon: str) -> Column:
    """Set the coordinates of a JSON ``record``, preserving the order and exact text of its other members."""
    coordinates = {
        axis: F.concat(
            F.lit(f'"{axis}":'),
            F.coalesce(
                to_json_with_nulls(F.col(source_col).cast("variant")), F.lit("null")
            ),
        )
        for axis, source_col in (("lat", lat), ("lon", lon))
    }
    raw_members = F.coalesce(
        member_texts(F.when(F.col(record).startswith("{"), F.col(record))), F.array()
    )
    named_members = F.transform(
        raw_members,
        lambda text: F.struct(member_key(text).alias("name"), text.alias("text")),
    )

    def update_member(member: Column) -> Column:
        return F.coalesce(
            *(
                F.when(member["name"] == axis, text)
                for axis, text in coordinates.items()
            ),
            member["text"],
        )

    def rebuild_record(members: Column) -> Column:
        missing = (
            F.when(~F.array_contains(members["name"], axis), text)
            for axis, text in coordinates.items()
        )
        return F.concat(
            F.lit("{"),
            F.concat_ws(",", F.transform(members, update_member), *missing),
            F.lit("}"),
        )

    return F.transform(F.array(named_members), rebuild_record)[0]


def get_municipalities(results: DataFrame) -> DataFrame:
    """Return the municipalities that need a place list, including those whose rows reference no place."""
    return results.select(*BY_MUNICIPALITY).distinct()


def write_place_lists(
    places: DataFrame,
    folder: str,
    record: Column,
    template: str = PLACE_LIST_TEMPLATE,
    scope: Sequence[str] = BY_MUNICIPALITY,
    position: str = "location_id",
    **options,
) -> None:
    """Write one JSON object per scope mapping ``location_id`` to ``record``, ordered by the numeric ``position``."""
    entry = F.concat(
        to_json_with_nulls(F.col("location_id").cast("string").cast("variant")),
        F.lit(":"),
        record,
    )
    options = {"stretch_positions": STRETCH_PLACES, **options}
    write_documents(
        places,
        folder,
        template,
        key=scope,
        order=[position],
        entry=entry,
        frame=JSON_OBJECT,
        **options,
    )


def read_place_lists(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read place lists into one row per place, with the source file's ``path``."""
    return place_lists.entries(read_documents(spark, folder, only, JSON_OBJECT))


def write_candidate_records(
    results: DataFrame,
    folder: str,
    template: str = RECORDS_TEMPLATE,
    scope: Sequence[str] = BY_MUNICIPALITY,
    **options,
) -> None:
    """Write one JSON array per scope and candidate ID, with a record for each result row."""
    key_cols = [*scope, "sq_candidato"]
    order = list(RECORD_FIELDS)
    options = {"stretch_positions": STRETCH_PLACES, **options}
    write_documents(
        results,
        folder,
        template,
        key=key_cols,
        order=order,
        entry=result_record(),
        frame=JSON_ARRAY,
        **options,
    )


def read_candidate_records(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read candidate files into one row per record, with the source file's ``path``."""
    parts = _parse_records(read_documents(spark, folder, only, JSON_ARRAY))
    return parts.select("*", F.inline("records")).drop("records")


def read_candidate_arrays(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read candidate files into one row per file, with the full array in ``records``."""
    return _parse_records(read_documents(spark, folder, only))


def _parse_records(documents: DataFrame) -> DataFrame:
    records = F.from_json("body", f"array<struct<{to_ddl(RECORD_FIELDS)}>>")
    return documents.withColumn("records", records).drop("entries_before", "body")


def summary_framing(scope: Sequence[str] = BY_MUNICIPALITY) -> FileFraming:
    return FileFraming(",".join([*scope, *SUMMARY_FIELDS]) + "\n", "\n", "\n")


def write_summaries(
    summary: DataFrame,
    folder: str,
    template: str = SUMMARY_TEMPLATE,
    scope: Sequence[str] = BY_MUNICIPALITY,
    **options,
) -> None:
    """Write one CSV per scope, with a header and one line per candidate, sorted lexicographically by ID."""
    line = F.to_csv(F.struct(*scope, *SUMMARY_FIELDS), _CSV_DIALECT)
    framing = summary_framing(scope)
    write_documents(
        summary,
        folder,
        template,
        key=scope,
        order=["sq_candidato"],
        entry=line,
        frame=framing,
        **options,
    )


def read_summaries(
    spark: SparkSession,
    folder: str,
    only: DataFrame | None = None,
    scope: Sequence[str] = BY_MUNICIPALITY,
) -> DataFrame:
    """Read summaries into one row per candidate, with the source file's ``path``. Labels may contain line breaks."""
    # With a non-default nullValue, only unquoted empty fields are read as null.
    options = {**_CSV_DIALECT, "nullValue": _NEVER_A_LABEL}
    fields = F.from_csv(
        "line", to_ddl({**text_columns(*scope), **SUMMARY_FIELDS}), options
    )
    return (
        read_documents(spark, folder, only, summary_framing(scope))
        .select(
            "path",
            F.posexplode(F.regexp_extract_all("body", F.lit(_CSV_LINE))).alias(
                "number", "line"
            ),
        )
        .where(F.col("number") > 0)
        .select("path", F.inline(F.array(fields)))
    )


def write_feature_layers(
    features: DataFrame,
    folder: str,
    geometry: str,
    properties: Sequence[str],
    template: str = GEOJSON_TEMPLATE,
    order: str = "location_id",
) -> None:
    """Write one GeoJSON feature collection per municipality from ``coordinates`` and ``properties``."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit(geometry).alias("type"), "coordinates").alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    write_documents(
        features,
        folder,
        template,
        key=BY_MUNICIPALITY,
        order=[order],
        entry=to_json_with_nulls(feature),
        frame=FEATURE_COLLECTION,
    )


def read_point_layers(spark: SparkSession, folder: str, properties: str) -> DataFrame:
    """Read GeoJSON layers into one row per point feature. ``properties`` is the DDL schema of the properties."""
    feature_schema = (
        f"geometry struct<coordinates array<double>>, properties struct<{properties}>"
    )
    layer = F.from_json("body", f"features array<struct<{feature_schema}>>")
    return (
        read_documents(spark, folder, frame=FEATURE_COLLECTION)
        .select("cd_municipio", F.inline(layer["features"]))
        .select("cd_municipio", "geometry.coordinates", "properties.*")
    )
