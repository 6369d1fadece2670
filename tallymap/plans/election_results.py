"""Build one municipality's map files directly from raw tally and registry CSV files.

Each run publishes a new version under the output folder::

    places/voting_locations.json     the numbered places, ready for geocoding
    records/votes_<id>.json          each candidate's votes and share at each place
    summary/candidates.csv           one line per candidate
    quarantine/{votes,registry}/     every rejected file and line

If ``site`` is set, the three products are also published to fixed paths directly under that folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.operators.results import (
    DEFAULT_PRECISION,
    compute_results,
    summarize_candidates,
)
from tallymap.schemas import TABLE_SCHEMAS, require_columns
from tallymap.session import run_concurrently
from tallymap.sinks import products
from tallymap.sinks.paths import check_template
from tallymap.sinks.site import Site
from tallymap.sources import csv_files
from tallymap.sources.csv_files import CsvLayout, CsvScan
from tallymap.sources.encodings import UTF8, codec_name
from tallymap.sources.tables import is_table_path
from tallymap.storage.scratch import stage_table
from tallymap.storage.versions import VersionStore


@dataclass(frozen=True)
class ElectionSettings:
    """Job settings. Each input path points to CSV files in ``encoding``, or to a ``.parquet`` table of deliveries.

    Non-UTF-8 files give the same results as their copies from ``transcode_files``: a lone CR is accepted as a
    line ending, and line breaks within fields are normalized to LF.
    """

    votes_path: str
    registry_path: str
    output: str
    municipality: str
    address_suffix: str = ""
    offices: Sequence[str] = ()
    precision: int = DEFAULT_PRECISION
    separator: str = csv_files.DEFAULT_SEPARATOR
    encoding: str = "utf-8"
    strict: bool = False
    places_name: str = "voting_locations.json"
    records_template: str = "votes_{sq_candidato}.json"
    summary_name: str = "candidates.csv"
    site: str | None = None

    def __post_init__(self):
        check_template(self.places_name, [])
        check_template(self.records_template, ["sq_candidato"])
        check_template(self.summary_name, [])


def run(spark: SparkSession, settings: ElectionSettings) -> str:
    """Publish the three products and return the new version's folder."""
    with VersionStore(spark, settings.output).new() as folder:

        def read_input(
            name: str, path: str, layout: CsvLayout, municipality_column: str
        ) -> DataFrame:
            scan = (
                _scan_input(spark, settings, path, layout)
                .keeping(F.col(municipality_column) == settings.municipality)
                .stored()
            )
            scan.quarantine(f"{folder}/quarantine/{name}", settings.strict)
            return scan.accepted()

        readers = [
            partial(
                read_input,
                "votes",
                settings.votes_path,
                csv_files.TALLY_LAYOUT,
                "cd_municipio",
            ),
            partial(
                read_input,
                "registry",
                settings.registry_path,
                csv_files.REGISTRY_LAYOUT,
                "sg_ue",
            ),
        ]
        _write_products(*run_concurrently(spark, readers), folder, settings)
    if settings.site:
        product_folders = {
            product: f"{folder}/{product}"
            for product in ("places", "records", "summary")
        }
        Site(spark, settings.site).update(product_folders, F.lit(settings.municipality))
    return folder


def read_summary(spark: SparkSession, settings: ElectionSettings) -> DataFrame:
    """Read the candidate summary from the current version."""
    folder = f"{VersionStore(spark, settings.output).current()}/summary"
    return products.read_summaries(spark, folder, scope=()).drop("path")


def _scan_input(
    spark: SparkSession, settings: ElectionSettings, path: str, layout: CsvLayout
) -> CsvScan:
    if not is_table_path(path):
        translate_newlines = codec_name(settings.encoding) != UTF8
        return csv_files.scan_paths(
            spark,
            path,
            layout,
            settings.separator,
            settings.encoding,
            translate_newlines,
        )
    deliveries = require_columns(
        spark.read.parquet(path), "vote_files", TABLE_SCHEMAS["vote_files"]
    )
    return csv_files.scan_deliveries(deliveries, layout, settings.separator)


def _write_products(
    lines: DataFrame, registry: DataFrame, folder: str, settings: ElectionSettings
) -> None:
    spark = lines.sparkSession
    municipality = spark.sql(
        "SELECT :code AS cd_municipio, :suffix AS address_suffix",
        {"code": settings.municipality, "suffix": settings.address_suffix},
    )
    # Use a numeric sort key rather than a struct, so that the first line can be found by hash aggregation.
    file_order = F.col("file_id").cast("decimal(19,0)") * 10**15 + F.col("line_no")
    directory, rows = compute_results(
        lines,
        registry,
        municipality,
        settings.offices,
        settings.precision,
        file_order,
        ballot_names=False,
    )

    def write_places() -> None:
        products.write_place_lists(
            directory,
            f"{folder}/places",
            products.place_record(),
            settings.places_name,
            (),
        )

    def write_results() -> None:
        staged = stage_table(rows, "results")
        write_records = partial(
            products.write_candidate_records,
            staged,
            f"{folder}/records",
            settings.records_template,
            (),
        )
        summary = summarize_candidates(staged)
        summary = partial(
            products.write_summaries,
            summary,
            f"{folder}/summary",
            settings.summary_name,
            (),
        )
        run_concurrently(spark, [summary, write_records])

    run_concurrently(spark, [write_results, write_places])
