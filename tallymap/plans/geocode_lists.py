"""Geocode keyed JSON place lists.

Each run publishes a new version under the output folder::

    raw/<list>_geocoded.json                every place, with its unadjusted coordinates
    cleaned/<list>_geocoded_cleaned.json    the same, clamped to the bounding box, with overlapping points separated
    places/                                 raw and cleaned coordinates of every place, as a table
    report/                                 places, targets, retries and successes per list
    unreadable/                             lists that could not be read

If ``site`` is set, the raw and cleaned lists are also published to fixed paths directly under that folder.
By default only a small sample of each list is geocoded, for inspection before a full run.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.addresses import lookup_text
from tallymap.operators import geocoding
from tallymap.operators.geocoding import Box
from tallymap.operators.separation import DEFAULT_OFFSET_M, DEFAULT_SEED, separate
from tallymap.schemas import BBOX_COLUMNS, TABLE_SCHEMAS, require_columns
from tallymap.session import run_concurrently
from tallymap.sinks import products
from tallymap.sinks.paths import NAME_CHARACTERS, check_template
from tallymap.sinks.site import PathClashError, Site
from tallymap.sources import place_lists
from tallymap.sources.tables import is_table_path
from tallymap.storage.scratch import stage_table
from tallymap.storage.versions import VersionStore, write_table, write_tables

DEFAULT_SAMPLE_SIZE = 5


@dataclass(frozen=True)
class GeocodeSettings:
    """Job settings. ``lists_path`` points to JSON files, or to a ``.parquet`` table with one list per row.

    ``box`` is a single bounding box for all lists, the path of a table with one box per municipality, or
    None to disable clamping. ``municipality`` sets the municipality of lists read from plain files.

    In both templates, ``{list_name}`` is the file name without its extension, or ``places_<file_id>``
    for a table row. The placeholder is optional if there is only one list.
    """

    lists_path: str
    gazetteer_path: str
    output: str
    box: Box | str | None = None
    municipality: str | None = None
    limit: int | None = None
    all_places: bool = False
    sample_size: int = DEFAULT_SAMPLE_SIZE
    offset_m: float = DEFAULT_OFFSET_M
    seed: int = DEFAULT_SEED
    raw_template: str = "{list_name}_geocoded.json"
    cleaned_template: str = "{list_name}_geocoded_cleaned.json"
    site: str | None = None

    def __post_init__(self):
        for template in (self.raw_template, self.cleaned_template):
            check_template(template, self.naming)

    @property
    def naming(self) -> list[str]:
        """The columns that fill the template placeholders."""
        return ["list_name"] if "{list_name}" in self.raw_template else []

    @property
    def targets_per_list(self) -> int | None:
        """Maximum places to geocode per list, or None for all. Precedence: ``all_places``, ``limit``, ``sample_size``."""
        max_targets = self.sample_size if self.limit is None else self.limit
        return None if self.all_places or max_targets <= 0 else max_targets


def run(spark: SparkSession, settings: GeocodeSettings) -> str:
    """Publish the raw and cleaned lists and return the new version's folder."""
    read_parquet = spark.read.parquet
    if is_table_path(settings.lists_path):
        lists = require_columns(
            read_parquet(settings.lists_path),
            "place_files",
            TABLE_SCHEMAS["place_files"],
        )
        lists = files = lists.withColumn(
            "list_name", F.concat(F.lit("places_"), "file_id")
        )
    else:
        source = place_lists.open_list_files(
            spark, settings.lists_path, settings.municipality
        )
        lists = place_lists.read_lists(source)
        files = source.files
    gazetteer = require_columns(
        read_parquet(settings.gazetteer_path), "gazetteer", geocoding.HIT_COLUMNS
    )
    boxes = settings.box
    if isinstance(boxes, str):
        boxes = require_columns(
            read_parquet(boxes), "municipalities", ["cd_municipio", *BBOX_COLUMNS]
        )

    if (
        collision := files.groupBy(*settings.naming)
        .count()
        .where(F.col("count") > 1)
        .first()
    ):
        raise PathClashError(
            f"several lists would be written to {settings.raw_template.format(**collision.asDict())}"
        )

    clamped = _geocode_and_clamp(
        place_lists.parse(lists), gazetteer, boxes, settings.targets_per_list
    )
    is_place = F.isnotnull("position")
    empty_lists = clamped.where(~is_place & F.isnull("reason"))
    separated = separate(
        clamped.where(is_place),
        ["file_id"],
        "position",
        settings.offset_m,
        settings.seed,
    )
    with VersionStore(spark, settings.output).new() as folder:
        places = write_table(
            separated.drop("reason", *BBOX_COLUMNS), f"{folder}/places"
        )
        is_passthrough = ~F.col("target") & F.col("record").startswith("{")
        raw_record = F.when(is_passthrough, F.col("record")).otherwise(
            products.replace_record_coordinates("record", "raw_lat", "raw_lon")
        )
        cleaned_record = products.replace_record_coordinates("record", "lat", "lon")
        write_options = {
            "scope": settings.naming,
            "position": "position",
            "expected": empty_lists,
            "plain": NAME_CHARACTERS,
        }
        write_lists = partial(products.write_place_lists, places, **write_options)
        report = geocoding.coverage(places, ["file_id"])
        report = report.unionByName(
            empty_lists.select("file_id"), allowMissingColumns=True
        ).fillna(0)
        run_concurrently(
            spark,
            [
                partial(
                    write_lists, f"{folder}/raw", raw_record, settings.raw_template
                ),
                partial(
                    write_lists,
                    f"{folder}/cleaned",
                    cleaned_record,
                    settings.cleaned_template,
                ),
                partial(
                    write_tables,
                    folder,
                    report=report,
                    unreadable=place_lists.unreadable(clamped),
                ),
            ],
        )
    if settings.site:
        product_folders = {
            f"{kind}_places": f"{folder}/{kind}" for kind in ("raw", "cleaned")
        }
        Site(spark, settings.site).update(product_folders, F.col("path"))
    return folder


def _geocode_and_clamp(
    parsed: DataFrame,
    gazetteer: DataFrame,
    boxes: DataFrame | Box | None,
    limit: int | None,
) -> DataFrame:
    """Geocode each list's targets and clamp all its places. Rows that do not represent a place pass through."""
    read_entries = partial(
        stage_table, parsed.select("*", lookup_text("address")), "list-entries"
    )
    build_lookup = partial(
        stage_table, geocoding.address_book(gazetteer), "address-book"
    )
    entries, address_lookup = run_concurrently(
        parsed.sparkSession, [read_entries, build_lookup]
    )
    geocoded = geocoding.geocode(
        geocoding.with_target_flag(entries, ["file_id"], "position", limit),
        address_lookup,
        F.col("target"),
    )
    return stage_table(
        geocoding.clamp_to_bounds(geocoding.with_raw_point(geocoded), boxes),
        "clamped-places",
    )
