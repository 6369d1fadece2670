"""Ingest raw files and apply incremental updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.audits.deliveries import build_file_report
from tallymap.functions.ballots import vote_sum
from tallymap.plans import corrections, final_count, registers
from tallymap.plans.deliveries import TallyStore
from tallymap.schemas import PLACE_TEXT_COLUMNS, SECTION_KEY, TALLY_KEY
from tallymap.sources import place_lists
from tallymap.sources.csv_files import (
    REGISTRY_LAYOUT,
    TALLY_LAYOUT,
    CsvLayout,
    scan_deliveries,
)
from tallymap.sources.tables import read_table, read_tables
from tallymap.storage.scratch import scratch_folder, stage_table
from tallymap.storage.versions import VersionStore, publish


def scan_vote_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw tally files as one typed table and quarantine rejected lines."""
    return _publish_scan(
        read_table(spark, data_dir, "vote_files"), TALLY_LAYOUT, output
    )


def scan_registry_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw registry files as one table and quarantine rejected lines."""
    return _publish_scan(
        read_table(spark, data_dir, "registry_files"), REGISTRY_LAYOUT, output
    )


def scan_place_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON place lists into one row per place and publish a report of unreadable lists."""
    parsed = stage_table(
        place_lists.parse(read_table(spark, data_dir, "place_files")).drop("record")
    )
    publish(
        output or scratch_folder(spark, "place-files"),
        unreadable=place_lists.unreadable(parsed),
    )
    return parsed.where(F.isnotnull("position")).select(*place_lists.PLACE_LIST_COLUMNS)


def validate_vote_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the tally files and publish a per-file report along with the rejected lines."""
    deliveries = read_table(spark, data_dir, "vote_files")
    scan = scan_deliveries(deliveries, TALLY_LAYOUT).stored()
    output = output or scratch_folder(spark, "validation")
    return publish(
        output, report=build_file_report(deliveries, scan), quarantine=scan.rejected()
    )["report"]


def load_vote_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load deliveries into a stored tally table in two incremental runs and return section totals."""
    lines, deliveries = read_tables(spark, data_dir, "votes", "vote_files")
    store = TallyStore(spark, output or scratch_folder(spark, "tallies"))
    store.initialize(lines)
    cutoff_file_id = deliveries.agg(F.avg("file_id").cast("bigint")).first()[0]
    store.load(deliveries.where(F.col("file_id") <= cutoff_file_id))
    store.load(deliveries)
    return (
        store.lines()
        .groupBy(*SECTION_KEY, "source_file_id")
        .agg(F.count("*").alias("lines"), vote_sum().alias("votes"))
    )


def apply_vote_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest recount correction per key into the tally table and publish the result."""
    lines, change_feed = read_tables(spark, data_dir, "votes", "vote_corrections")
    root = output or scratch_folder(spark, "corrected")
    return corrections.publish_corrected_lines(lines, change_feed, root).select(
        "line_no",
        "change_id",
        *TALLY_KEY,
        "sq_candidato",
        "qt_votos",
        *PLACE_TEXT_COLUMNS,
    )


def final_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the final count and reconcile vote deltas from deliveries, deduplication and recounts."""
    inputs = read_tables(spark, data_dir, "votes", "vote_files", "vote_corrections")
    return final_count.run(*inputs, output or scratch_folder(spark, "final-count"))


def refresh_corrected_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge corrections into the stored results and return the records to republish."""
    store = corrections.StoredResults(
        spark, output or scratch_folder(spark, "refreshed")
    )
    return store.refresh(*read_tables(spark, data_dir, "votes", "vote_corrections"))


def upsert_candidate_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newer registry records and publish the result with one row per candidate."""
    inputs = read_tables(spark, data_dir, "candidates", "registry_files")
    return registers.publish_registry(
        *inputs, output or scratch_folder(spark, "registry")
    )


def upsert_place_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add places that appear only in the tallies to the place register and publish it."""
    inputs = read_tables(spark, data_dir, "places", "votes")
    return registers.publish_place_register(
        *inputs, output or scratch_folder(spark, "register")
    )


def _publish_scan(
    deliveries: DataFrame, layout: CsvLayout, output: str | None
) -> DataFrame:
    """Publish parsed lines and return ``lines/verdict=accepted``; other partitions hold quarantined lines."""
    spark = deliveries.sparkSession
    with VersionStore(
        spark, output or scratch_folder(spark, "scan")
    ).new() as version_dir:
        return (
            scan_deliveries(deliveries, layout)
            .stored(f"{version_dir}/lines")
            .accepted()
        )
