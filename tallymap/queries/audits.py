"""Data quality checks to run before results are published."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.audits import coordinates, map_gaps, registry, tallies
from tallymap.operators.identities import resolve_sites
from tallymap.sources.tables import read_table, read_tables


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry entries that would cause join fan-out or make a ballot number ambiguous."""
    return registry.find_conflicts(read_table(spark, data_dir, "candidates"))


def unmatched_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate IDs that appear only in the tallies or only in the registry."""
    return registry.find_unmatched_candidates(
        *read_tables(spark, data_dir, "votes", "candidates")
    )


def repeated_tally_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tally lines and report how much they inflate the totals."""
    return tallies.repeated_lines(read_table(spark, data_dir, "votes"))


def section_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each section's mayoral and council totals against its electorate and each other."""
    return tallies.audit_section_totals(
        *read_tables(spark, data_dir, "votes", "section_rolls")
    )


def ambiguous_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find place keys shared by different names, which can duplicate published records."""
    return tallies.find_ambiguous_place_keys(read_table(spark, data_dir, "votes"))


def last_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for fabricated tallies by testing each contest's last digits for uniformity."""
    return tallies.audit_last_digits(read_table(spark, data_dir, "votes"))


def coordinate_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates shared by multiple registered places."""
    return coordinates.find_coordinate_collisions(read_table(spark, data_dir, "places"))


def misplaced_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places geocoded far from the other places in their municipality."""
    return coordinates.misplaced(read_table(spark, data_dir, "places"))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely data entry error and a fix for points outside their bounding box."""
    return coordinates.suggest_coordinate_repairs(
        *read_tables(spark, data_dir, "places", "municipalities")
    )


def unmapped_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid votes that cannot be mapped, by municipality and reason."""
    return map_gaps.summarize_unmapped_votes(
        *read_tables(spark, data_dir, "votes", "gazetteer", "municipalities")
    )


def resolve_place_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve polling place spelling variants to canonical sites so each site gets one marker."""
    return resolve_sites(read_table(spark, data_dir, "votes"))
