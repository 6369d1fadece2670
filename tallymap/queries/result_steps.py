"""Intermediate steps of the results job, for tracing a published value back to its source rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions import ballots
from tallymap.functions.addresses import format_published_address
from tallymap.operators import labels, lines, results
from tallymap.operators.layout import Layout
from tallymap.operators.ranking import with_row_number
from tallymap.queries import results as published
from tallymap.schemas import CANDIDATE_KEY, PLACE_KEY
from tallymap.sinks import documents, products
from tallymap.sources.csv_files import BAD_COUNT, TALLY_LAYOUT, CsvScan, scan_deliveries
from tallymap.sources.tables import read_table
from tallymap.storage.scratch import scratch_folder
from tallymap.storage.versions import VersionStore

_RESULT_KEY = [*CANDIDATE_KEY, "place_key"]


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls per column in the accepted lines of each raw tally file."""
    null_counts = (
        F.count_if(F.isnull(col_name)).alias(col_name)
        for col_name in TALLY_LAYOUT.columns
    )
    return _delivered(spark, data_dir).accepted().groupBy("file_id").agg(*null_counts)


def delivered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed vote count of each structurally valid raw line, flagging malformed counts."""
    is_malformed = F.col("reason").eqNullSafe(BAD_COUNT)
    parsed_df = _delivered(spark, data_dir).rows.where(
        F.isnull("reason") | is_malformed
    )
    return parsed_df.select(
        "file_id", "line_no", "qt_votos", is_malformed.alias("malformed")
    )


def municipality_lines(
    spark: SparkSession,
    data_dir: str,
    municipality: str = published.DEFAULT_MUNICIPALITY,
) -> DataFrame:
    """Return the tally lines for one municipality."""
    return lines.filter_by_municipality(_votes(spark, data_dir), municipality)


def municipality_registry(
    spark: SparkSession,
    data_dir: str,
    municipality: str = published.DEFAULT_MUNICIPALITY,
) -> DataFrame:
    """Return the candidate registry rows for one municipality."""
    return lines.filter_by_municipality(
        _read_registry(spark, data_dir), municipality, "sg_ue"
    )


def office_lines(
    spark: SparkSession, data_dir: str, offices: Sequence[str] = (ballots.MAYOR,)
) -> DataFrame:
    """Return the tally lines for the given offices."""
    return lines.filter_by_offices(_votes(spark, data_dir), offices)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tally lines, excluding blank votes, spoiled votes and null ballot numbers."""
    return lines.filter_valid_lines(_votes(spark, data_dir)).select(
        "line_no", "nr_votavel", "qt_votos"
    )


def line_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the place key for each tally line."""
    return _votes(spark, data_dir).select(
        "line_no", "cd_municipio", ballots.place_key()
    )


def line_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the party number for each tally line."""
    return _votes(spark, data_dir).select(
        "line_no", "nr_votavel", ballots.party_number()
    )


def published_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw street address with the formatted version used in place lists."""
    raw_addresses_df = (
        _votes(spark, data_dir)
        .select("cd_municipio", "ds_local_votacao_endereco")
        .distinct()
    )
    address = format_published_address(
        "ds_local_votacao_endereco", "address_suffix"
    ).alias("address")
    return raw_addresses_df.join(
        _read_municipalities(spark, data_dir), "cd_municipio", "left"
    ).select(*raw_addresses_df.columns, address)


def valid_votes_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the valid votes per polling place, the denominator for vote shares."""
    return results.sum_valid_votes(_votes(spark, data_dir))


def tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum votes by candidate ID and polling place, keeping the first line's descriptive columns."""
    carry_cols = ["nr_votavel", "nm_votavel", "ds_cargo", "name_length"]
    return results.with_place_texts(_compute_tallies(spark, data_dir, carry_cols)).drop(
        "total_votes_location"
    )


def tallies_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum votes by candidate ID and polling place, adding the place's valid vote total."""
    return _compute_tallies(spark, data_dir, ["nr_votavel"])


def vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published vote share for each candidate ID and polling place."""
    return results.with_proportion(tallies_with_totals(spark, data_dir))


def share_rounding(
    spark: SparkSession, data_dir: str, precision: int = results.DEFAULT_PRECISION
) -> DataFrame:
    """Return the unrounded and rounded percentage for each distinct (votes, total) pair."""
    ratio_cols = ["votes", "total_votes_location"]
    return (
        tallies_with_totals(spark, data_dir)
        .select(*ratio_cols)
        .distinct()
        .withColumn("share", ballots.percent(*ratio_cols))
        .withColumn("rounded_share", ballots.rounded_share(*ratio_cols, precision))
    )


def registered_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct candidates in each municipality."""
    return labels.get_registered_candidates(_read_registry(spark, data_dir)).drop(
        "candidate_label"
    )


def registered_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct party numbers and acronyms in each municipality."""
    return labels.get_registered_parties(_read_registry(spark, data_dir)).drop(
        "party_label"
    )


def candidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's label from the registry."""
    return labels.get_registered_candidates(_read_registry(spark, data_dir)).select(
        *CANDIDATE_KEY, "candidate_label"
    )


def party_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's label from the registry."""
    return labels.get_registered_parties(_read_registry(spark, data_dir)).drop(
        "sg_partido"
    )


def tallies_with_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tallies to the registry's candidate labels, without applying fallbacks."""
    joined_df = labels.with_candidate_label(
        tallies_with_totals(spark, data_dir), _read_registry(spark, data_dir)
    )
    return joined_df.select(*_RESULT_KEY, "votes", "candidate_label")


def tallies_with_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tallies to party labels on the ballot number's party prefix, without applying fallbacks."""
    joined_df = labels.with_party_label(
        tallies_with_totals(spark, data_dir), _read_registry(spark, data_dir)
    )
    return joined_df.select(*_RESULT_KEY, "nr_votavel", "votes", "party_label")


def shown_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate labels displayed on the map, including fallbacks."""
    labels_df = published.ballot_labels(spark, data_dir)
    return labels_df.select(*CANDIDATE_KEY, "nr_votavel", "candidate").distinct()


def shown_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party labels displayed on the map, including fallbacks."""
    return (
        published.ballot_labels(spark, data_dir)
        .select("cd_municipio", "nr_votavel", "party")
        .distinct()
    )


def distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct polling places in the tallies."""
    return results.get_distinct_places(
        _load_spellings(spark, data_dir), _read_municipalities(spark, data_dir)
    )


def sorted_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number to all polling places, in binary sort order."""
    return with_row_number(
        distinct_places(spark, data_dir), [], [*PLACE_KEY, "address", "name"]
    )


def location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each place key to its location IDs within the municipality."""
    directory_df = results.build_directory_from_lines(
        _votes(spark, data_dir), _read_municipalities(spark, data_dir)
    )
    return directory_df.select(*PLACE_KEY, "location_id")


def tallies_with_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tallies to their location IDs."""
    joined_df = results.with_location_id(
        tallies_with_totals(spark, data_dir), location_ids(spark, data_dir)
    )
    return joined_df.select(*_RESULT_KEY, "location_id", "votes")


def record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate key and published record fields from the results."""
    return published.compute_all(spark, data_dir, ballot_names=False).rows.select(
        *CANDIDATE_KEY, *products.RECORD_FIELDS
    )


def record_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each result row to its published JSON object."""
    return record_rows(spark, data_dir).select(
        *CANDIDATE_KEY, products.result_record().alias("record")
    )


def sorted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate summary with each row's position in its municipality's file."""
    summary_df = results.summarize_candidates(
        published.compute_all(spark, data_dir, ballot_names=False).rows
    )
    return with_row_number(summary_df, ["cd_municipio"], ["sq_candidato"])


def written_place_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the place lists and read back every entry."""
    version_dir = _get_published_path(published.place_directory, spark, data_dir)
    return products.read_place_lists(spark, version_dir).drop(
        "path", "position", "record"
    )


def written_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-candidate JSON arrays and read back every record."""
    version_dir = _get_published_path(
        published.export_candidate_records, spark, data_dir
    )
    return products.read_candidate_records(spark, version_dir).drop("path")


def written_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summaries and return each file's header and line count."""
    version_dir = _get_published_path(published.candidate_summary, spark, data_dir)
    parts_df = documents.read_documents(
        spark, version_dir, frame=products.summary_framing()
    )
    data_line_count = F.regexp_count("body", F.lit("\n")) - 1
    return parts_df.groupBy(
        "cd_municipio", F.substring_index("body", "\n", 1).alias("header")
    ).agg((F.sum(data_line_count) + 1).alias("lines"))


def _get_published_path(query: Callable, spark: SparkSession, data_dir: str) -> str:
    output_dir = scratch_folder(spark, "trace")
    query(spark, data_dir, output_dir)
    return VersionStore(spark, output_dir).current()


def _compute_tallies(
    spark: SparkSession, data_dir: str, carry_cols: list[str]
) -> DataFrame:
    votes_df = _votes(spark, data_dir)
    return results.tally(votes_df, carry_cols, layout=Layout.of(votes_df))


def _load_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.get_first_spellings(_votes(spark, data_dir))


def _delivered(spark: SparkSession, data_dir: str) -> CsvScan:
    return scan_deliveries(read_table(spark, data_dir, "vote_files"), TALLY_LAYOUT)


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "votes")


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def _read_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipalities")
