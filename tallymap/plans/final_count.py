"""Build the final count: merge late deliveries into the stored lines, deduplicate, then apply recount corrections.

Each run publishes a new version under the output folder::

    lines/         the final tally table, ready for the results job, with each line's source
    totals/        vote totals and each step's delta, per municipality and ballot option
    quarantine/    rejected files and lines, dropped duplicates and invalid changes, with the reason
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import vote_sum
from tallymap.operators.corrections import apply_corrections, unaddressed
from tallymap.operators.joins import join_by_key
from tallymap.operators.key_filter import KeyFilter, join_few, key_hash
from tallymap.operators.lines import all_not_null
from tallymap.operators.ranking import with_row_number
from tallymap.plans.deliveries import (
    to_storage_schema,
    filter_latest_sections,
    get_incoming_lines,
    set_aside,
)
from tallymap.schemas import SECTION_KEY, TABLE_SCHEMAS, TALLY_KEY
from tallymap.sources.csv_files import TALLY_LAYOUT, scan_deliveries
from tallymap.storage.scratch import stage_table
from tallymap.storage.versions import VersionStore, write_tables

_OPTION_KEY = ["cd_municipio", "ds_cargo", "nr_votavel"]


class TotalsMismatchError(RuntimeError):
    """Raised when the written lines do not reconcile with the totals."""


def run(
    lines: DataFrame, deliveries: DataFrame, change_feed: DataFrame, root: str
) -> DataFrame:
    """Publish the final count and return its totals. Nothing is published unless they match the written lines."""
    scan = scan_deliveries(deliveries, TALLY_LAYOUT).stored()
    delivered = stage_table(
        filter_latest_sections(get_incoming_lines(scan)), "delivered-lines"
    )
    affected, unaffected = _split_affected_lines(
        to_storage_schema(lines), delivered, change_feed
    )
    retained = join_by_key(
        affected, delivered.select(*SECTION_KEY).distinct(), SECTION_KEY, "anti"
    )
    merged = stage_table(
        _with_duplicate_flag(retained.unionByName(delivered)), "merged-lines"
    )
    deduplicated = merged.where(~F.col("repeat"))
    corrected = apply_corrections(deduplicated, change_feed)

    duplicates = merged.where("repeat").select(
        F.col("source_file_id").alias("file_id"),
        "line_no",
        F.lit("repeated_line").alias("reason"),
        F.to_json(F.struct(*TABLE_SCHEMAS["votes"])).alias("text"),
    )
    invalid_changes = unaddressed(change_feed).select(
        "change_id", "reason", F.to_json(F.struct(*change_feed.columns)).alias("text")
    )
    with VersionStore(lines.sparkSession, root).new() as folder:
        written = write_tables(
            folder,
            lines=_renumber_lines(
                _union_tables(corrected, unaffected),
                lines.agg(F.max("line_no")).first()[0] or 0,
            ),
            totals=_compute_stage_totals(
                unaffected, affected, merged, deduplicated, corrected
            ),
            quarantine=_union_tables(set_aside(scan), duplicates, invalid_changes),
        )
        check_totals(written["lines"], written["totals"])
    return written["totals"]


def check_totals(lines: DataFrame, totals: DataFrame) -> None:
    """Raise ``TotalsMismatchError`` if any ballot option's line or vote count differs from ``totals``."""
    negated_totals = totals.select(
        *_OPTION_KEY,
        (-F.col("final_lines")).alias("lines"),
        (-F.col("final_votes")).alias("qt_votos"),
    )
    differences = (
        _union_tables(
            negated_totals,
            lines.select(*_OPTION_KEY, F.lit(1).alias("lines"), "qt_votos"),
        )
        .groupBy(*_OPTION_KEY)
        .agg(F.sum("lines").alias("lines"), vote_sum().alias("votes"))
    )
    if mismatch := differences.where(
        (F.col("lines") != 0) | (F.col("votes") != 0)
    ).first():
        raise TotalsMismatchError(
            f"the written table differs from the totals by {mismatch.asDict()}"
        )


def _split_affected_lines(
    lines: DataFrame, delivered: DataFrame, change_feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the stored lines into those that deliveries, deduplication or corrections may affect, and the rest."""
    key_counts = (
        lines.where(all_not_null(*TALLY_KEY)).groupBy(key_hash(TALLY_KEY)).count()
    )
    affected_hashes = (
        key_counts.where(F.col("count") > 1)
        .drop("count")
        .union(change_feed.select(key_hash(TALLY_KEY)))
    )
    section_matches, remaining = KeyFilter.of(
        delivered.select(*SECTION_KEY).distinct(), SECTION_KEY
    ).split(lines, SECTION_KEY)
    key_matches, unaffected = KeyFilter(
        stage_table(affected_hashes, "disputed-keys")
    ).split(remaining, TALLY_KEY)
    return (
        stage_table(section_matches.unionByName(key_matches), "touched-lines"),
        unaffected,
    )


def _with_duplicate_flag(lines: DataFrame) -> DataFrame:
    """Flag all but the first line of each complete tally key as duplicates."""
    duplicate_keys = (
        lines.where(all_not_null(*TALLY_KEY))
        .groupBy(*TALLY_KEY)
        .agg(F.min("line_no").alias("first"), F.count("*").alias("lines"))
        .where(F.col("lines") > 1)
    )
    is_duplicate = F.coalesce(F.col("line_no") > F.col("first"), F.lit(False))
    return join_few(lines, stage_table(duplicate_keys, "repeats"), TALLY_KEY).select(
        *lines.columns, is_duplicate.alias("repeat")
    )


def _renumber_lines(lines: DataFrame, max_stored_line_no: int) -> DataFrame:
    """Number delivered lines, then corrected lines, after the stored lines, which keep their numbers."""
    source = F.when(all_not_null("change_id"), "correction").when(
        all_not_null("source_file_id"), "delivery"
    )
    with_lineage = lines.select(
        *TABLE_SCHEMAS["votes"],
        source.otherwise("stored").alias("source"),
        "source_file_id",
        F.col("line_no").alias("source_line_no"),
        "change_id",
    )
    is_stored = F.isnull("change_id") & F.isnull("source_file_id")
    new_lines = with_row_number(
        with_lineage.where(~is_stored), [], ["change_id", "source_file_id", "line_no"]
    )
    new_lines = new_lines.withColumn(
        "line_no", F.col("position") + max_stored_line_no
    ).drop("position")
    return with_lineage.where(is_stored).unionByName(new_lines)


def _compute_stage_totals(unaffected: DataFrame, *stages: DataFrame) -> DataFrame:
    """Compute totals and deltas between ``stages`` per ballot option. ``unaffected`` lines count in every stage."""
    tagged_stages = (
        df.select(*_OPTION_KEY, "qt_votos", F.lit(index).alias("stage"))
        for index, df in enumerate(stages)
    )
    lines = _union_tables(unaffected.select(*_OPTION_KEY, "qt_votos"), *tagged_stages)
    stage_filters = [
        F.isnull("stage") | (F.col("stage") == index) for index in range(len(stages))
    ]
    stored, merged, deduplicated, final = map(vote_sum, stage_filters)
    return lines.groupBy(*_OPTION_KEY).agg(
        stored.alias("stored_votes"),
        (merged - stored).alias("delivery_delta"),
        (deduplicated - merged).alias("repeat_delta"),
        (final - deduplicated).alias("correction_delta"),
        F.count_if(stage_filters[-1]).alias("final_lines"),
        final.alias("final_votes"),
    )


def _union_tables(*tables: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
