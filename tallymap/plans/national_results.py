"""Build the map files for every municipality in one pass over the stored tally table.

The stages are ``results`` (the Parquet tables ``directory`` and ``rows``), ``place_lists``,
``records`` and ``summaries``. A restart skips completed stages; see ``storage.editions``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.operators.results import (
    DEFAULT_PRECISION,
    compute_results,
    summarize_candidates,
)
from tallymap.schemas import (
    CANDIDATE_KEY,
    PLACE_TEXT_COLUMNS,
    REGISTRY_FIELDS,
    REGISTRY_KEY,
    require_columns,
)
from tallymap.sinks import products
from tallymap.storage.editions import Edition, Stage, fingerprint, run_stages
from tallymap.storage.versions import write_tables

_LINE_COLUMNS = [
    "line_no",
    *CANDIDATE_KEY,
    "ds_cargo",
    "nr_votavel",
    "nm_votavel",
    "qt_votos",
    *PLACE_TEXT_COLUMNS,
]


@dataclass(frozen=True)
class NationalSettings:
    """Job settings. The three input paths point to Parquet tables."""

    votes_path: str
    registry_path: str
    municipalities_path: str
    output: str
    offices: Sequence[str] = ()
    precision: int = DEFAULT_PRECISION

    @property
    def input_paths(self) -> list[str]:
        return [self.votes_path, self.registry_path, self.municipalities_path]


def run(
    spark: SparkSession, settings: NationalSettings, stop_after: str | None = None
) -> Edition:
    """Publish a new edition, or resume one that a previous run left incomplete."""
    steps = build_result_stages(spark, settings)
    run_fingerprint = fingerprint(spark, settings.input_paths, settings)
    return run_stages(spark, settings.output, run_fingerprint, steps, stop_after)


def build_result_stages(
    spark: SparkSession, settings: NationalSettings
) -> list[dict[str, Stage]]:
    """Build the job's stages. Raises ``SchemaError`` for an invalid input schema, before anything is written."""
    read_parquet = spark.read.parquet
    lines = require_columns(read_parquet(settings.votes_path), "votes", _LINE_COLUMNS)
    registry = require_columns(
        read_parquet(settings.registry_path),
        "candidates",
        [*REGISTRY_KEY, *REGISTRY_FIELDS],
    )
    municipalities = require_columns(
        read_parquet(settings.municipalities_path),
        "municipalities",
        ["cd_municipio", "address_suffix"],
    )

    def write_results(_: Edition, folder: str) -> None:
        results = compute_results(
            lines,
            registry,
            municipalities,
            settings.offices,
            settings.precision,
            ballot_names=False,
        )
        write_tables(folder, "zstd", directory=results.directory, rows=results.rows)

    return [
        {"results": write_results},
        {"place_lists": _write_place_lists},
        {"records": _write_records, "summaries": _write_summaries},
    ]


def count_published_records(edition: Edition) -> DataFrame:
    """Count places, candidates, records and votes per municipality by reading back the published files."""
    spark = edition.spark
    places = products.read_place_lists(
        spark, edition.stage_folder("place_lists")
    ).select("cd_municipio", F.lit(1).alias("places"))
    candidates = products.read_summaries(
        spark, edition.stage_folder("summaries")
    ).select("cd_municipio", F.lit(1).alias("candidates"))
    records = products.read_candidate_records(
        spark, edition.stage_folder("records")
    ).select(
        "cd_municipio", F.col("votes").alias("total_votes"), F.lit(1).alias("records")
    )
    count_columns = ["places", "candidates", "records", "total_votes"]
    return (
        places.unionByName(candidates, allowMissingColumns=True)
        .unionByName(records, allowMissingColumns=True)
        .groupBy("cd_municipio")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
    )


def write_place_lists(
    edition: Edition, folder: str, places: DataFrame, *coordinate_columns: str
) -> None:
    """Write a place list for every municipality in the results, with coordinates from ``coordinate_columns``."""
    municipalities = products.get_municipalities(edition.table("results", "rows"))
    products.write_place_lists(
        places,
        folder,
        products.place_record(*coordinate_columns),
        expected=municipalities,
    )


def _write_place_lists(edition: Edition, folder: str) -> None:
    write_place_lists(edition, folder, edition.table("results", "directory"))


def _write_records(edition: Edition, folder: str) -> None:
    products.write_candidate_records(edition.table("results", "rows"), folder)


def _write_summaries(edition: Edition, folder: str) -> None:
    products.write_summaries(
        summarize_candidates(edition.table("results", "rows")), folder
    )
