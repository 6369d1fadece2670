"""Aggregate tally lines into each candidate's votes and vote share per numbered polling place."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.addresses import format_published_address
from tallymap.functions.ballots import (
    KEY_SEPARATOR,
    is_valid,
    place_key,
    published_share,
    vote_sum,
)
from tallymap.operators.joins import HOT_KEY_ROWS, find_hot_keys, join_salted
from tallymap.operators.labels import OPTION, with_labels, without_unshown_names
from tallymap.operators.layout import TASK, Layout
from tallymap.operators.lines import (
    all_not_null,
    filter_known_places,
    filter_by_offices,
    filter_valid_lines,
)
from tallymap.operators.ranking import with_skew_aware_row_number
from tallymap.schemas import CANDIDATE_KEY, PLACE_KEY, PLACE_TEXT_COLUMNS
from tallymap.session import run_concurrently
from tallymap.storage.scratch import stage_table

DEFAULT_PRECISION = 2

RESULT_COLUMNS = [
    *CANDIDATE_KEY,
    "place_key",
    "location_id",
    "nr_votavel",
    "nm_votavel",
    "candidate",
    "party",
    "votes",
    "total_votes_location",
    "proportion",
]


class Results(NamedTuple):
    """The place directory, and one row per candidate and place with ``RESULT_COLUMNS``."""

    directory: DataFrame
    rows: DataFrame


def sum_valid_votes(lines: DataFrame) -> DataFrame:
    """Sum valid votes per place across all offices. Places with no valid lines are omitted."""
    return (
        filter_known_places(filter_valid_lines(lines))
        .groupBy(*PLACE_KEY)
        .agg(vote_sum().alias("total_votes_location"))
    )


def tally(
    lines: DataFrame,
    extra_cols: Sequence[str],
    order: Column | str = "line_no",
    layout: Layout | None = None,
) -> DataFrame:
    """Sum ``votes`` per municipality, place and candidate id, grouping nulls together.

    ``extra_cols`` take their values from the group's first line by ``order``. That matters because
    blank and spoiled votes share one id, as do all party lists. ``total_votes_location`` is the place's
    valid vote total over all input lines, or null if the place is null or has no valid lines. Including
    ``name_length`` lets ``with_place_texts`` recover the first line's name and address.

    With a ``layout``, the lines are shuffled once into partitions of bounded size. Without one, no row counts
    are needed up front, but each input task holds the groups for all its lines, and those are shuffled twice.
    """
    variant_cols = list(
        dict.fromkeys(
            [
                "sq_candidato",
                "nr_votavel",
                *(name for name in extra_cols if name not in PLACE_KEY),
            ]
        )
    )
    order_col = F.col(order) if isinstance(order, str) else order
    counts = (
        lines.where(all_not_null("cd_municipio"))
        .select("*", place_key(), _name_length())
        .select(
            *PLACE_KEY,
            *variant_cols,
            F.col("qt_votos").alias("votes"),
            order_col.alias("first_line"),
        )
    )
    # Grouping by the extra columns first needs only numeric buffers, so the bulk of the lines
    # is hash-aggregated; selecting the first line directly would sort them all.
    aggs = vote_sum(votes="votes").alias("votes"), F.min("first_line").alias(
        "first_line"
    )
    if layout:
        place_cols = [*PLACE_KEY, TASK]
        variants = layout.aggregate(counts, PLACE_KEY, variant_cols, *aggs)
    else:
        place_cols = PLACE_KEY
        variants = (
            counts.groupBy(*PLACE_KEY, *variant_cols).agg(*aggs).repartition(*PLACE_KEY)
        )
    # From here on a place has about one row per ballot option, however many lines it had.
    candidate_totals = variants.groupBy(*place_cols, "sq_candidato").agg(
        F.sum("votes").alias("votes"),
        F.sum(F.when(is_valid(), F.col("votes"))).alias("valid_votes"),
        F.min_by(F.struct(*extra_cols), "first_line").alias("first"),
    )
    place_total = F.sum("valid_votes").over(Window.partitionBy(*place_cols))
    return candidate_totals.select(
        *CANDIDATE_KEY,
        "place_key",
        "first.*",
        "votes",
        F.when(all_not_null("place_key"), place_total).alias("total_votes_location"),
    )


def with_proportion(
    tallies: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    return tallies.withColumn(
        "proportion", published_share("votes", "total_votes_location", precision)
    )


def compute_office_results(
    lines: DataFrame,
    offices: Sequence[str] | None = None,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Compute unlabelled votes and shares, counting only the given offices toward each place's total."""
    return with_proportion(
        tally(filter_by_offices(lines, offices), ["nr_votavel", "ds_cargo"]), precision
    )


def get_first_spellings(lines: DataFrame, order: Column | str = "line_no") -> DataFrame:
    """Return the same place spellings as ``tally``, at a fraction of the cost when votes are not needed."""
    return (
        filter_known_places(lines)
        .groupBy(*PLACE_KEY, "sq_candidato")
        .agg(F.min_by(_name_length(), order).alias("name_length"))
    )


def _name_length() -> Column:
    """Return the offset that splits the place key into name and address, to avoid shuffling both with the key."""
    return F.when(
        all_not_null(*PLACE_TEXT_COLUMNS), F.length("nm_local_votacao")
    ).alias("name_length")


def with_place_texts(tallies: DataFrame) -> DataFrame:
    """Replace ``name_length`` with the place's raw name and street address."""
    name = F.left("place_key", "name_length")
    address = F.substr("place_key", F.col("name_length") + len(KEY_SEPARATOR) + 1)
    return tallies.withColumns(dict(zip(PLACE_TEXT_COLUMNS, (name, address)))).drop(
        "name_length"
    )


def get_distinct_places(tallies: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the distinct places in ``tallies``, with their published addresses."""
    return (
        tallies.where(all_not_null("place_key"))
        .select(*PLACE_KEY, "name_length")
        .distinct()
        .transform(with_place_texts)
        .join(
            municipalities.select("cd_municipio", "address_suffix"),
            "cd_municipio",
            "left",
        )
        .select(
            *PLACE_KEY,
            format_published_address(
                "ds_local_votacao_endereco", "address_suffix"
            ).alias("address"),
            F.col("nm_local_votacao").alias("name"),
        )
    )


def find_hot_municipalities(rows: DataFrame, min_rows: int = HOT_KEY_ROWS) -> list[int]:
    """Return hashes of the hot municipalities in lines or tallies. Row count is an upper bound on place count."""
    return find_hot_keys(
        rows.groupBy("cd_municipio").count(), ["cd_municipio"], "count", min_rows
    )


def build_place_directory(
    tallies: DataFrame, municipalities: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Number each municipality's places 1..N by key, address and name. Hot municipalities span many tasks."""
    order = ["place_key", "address", "name"]
    places = get_distinct_places(tallies, municipalities)
    numbered = with_skew_aware_row_number(
        places, ["cd_municipio"], order, "location_id", hot_keys
    )
    return stage_table(
        numbered.select("cd_municipio", "location_id", *order), "directory"
    )


def build_directory_from_lines(
    lines: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Build the same place directory as ``compute_results``, without aggregating votes."""
    return build_place_directory(
        get_first_spellings(lines), municipalities, find_hot_municipalities(lines)
    )


def build_crosswalk(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Map each place's id between two directories, with null where the place is missing from one.

    Ids shift whenever the set of places changes, so links and coordinates stored by id
    can only be migrated from one publication to the next through this table.
    """
    return earlier.withColumnRenamed("location_id", "earlier_id").join(
        later.withColumnRenamed("location_id", "later_id"),
        [*PLACE_KEY, "address", "name"],
        "full",
    )


def with_location_id(
    rows: DataFrame, directory: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Add ``location_id``, null for rows without a place. A key with several ids yields one row per id."""
    ids = directory.select(*PLACE_KEY, "location_id")
    return (
        layout.join(rows, ids, PLACE_KEY, "left")
        if layout
        else rows.join(ids, PLACE_KEY, "left")
    )


def compute_results(
    lines: DataFrame,
    registry: DataFrame,
    municipalities: DataFrame,
    offices: Sequence[str] | None = None,
    precision: int = DEFAULT_PRECISION,
    order: Column | str = "line_no",
    hot_option_rows: int = HOT_KEY_ROWS,
    ballot_names: bool = True,
) -> Results:
    """Compute labelled results for every municipality. ``lines`` is counted for partitioning, then read once.

    Shares are relative to the combined valid votes of all selected offices. Place ids and ballot option
    labels are built in separate small tables. The tallies are shuffled once for each join, keeping a
    municipality's rows co-located unless it is hot. Hot options are salted by place.

    If ``ballot_names`` is false, the rows omit ``nm_votavel``, which no map file uses, and are far cheaper to shuffle.
    """
    extra_cols = ["nr_votavel", "nm_votavel", "name_length"]
    lines = filter_by_offices(lines, offices)
    build_layout = partial(Layout.of, lines, hot_option_rows)
    if ballot_names:
        layout = build_layout()
    else:
        layout, lines = run_concurrently(
            lines.sparkSession,
            [build_layout, partial(without_unshown_names, lines, registry)],
        )
    tallies = stage_table(tally(lines, extra_cols, order, layout), "tallies")

    def number_places() -> DataFrame:
        return build_place_directory(tallies, municipalities, layout.hot)

    def label_options() -> DataFrame:
        return stage_table(
            with_labels(tallies.groupBy(*OPTION).count(), registry), "options"
        )

    directory, options = run_concurrently(
        lines.sparkSession, [number_places, label_options]
    )
    # An option has no more rows than its municipality, so it can only be hot if the municipality is.
    hot_options = (
        find_hot_keys(options, OPTION, "count", hot_option_rows) if layout.hot else []
    )
    # Put the place key first so an option's string columns stay adjacent and compress as one run in the shuffle.
    reordered = tallies.select(*PLACE_KEY, *tallies.drop(*PLACE_KEY).columns)
    tallies_with_ids = with_location_id(reordered, directory, layout)
    labelled = join_salted(
        tallies_with_ids, options, OPTION, hot_options, "location_id", layout.join
    )
    rows = with_proportion(labelled, precision).select(*RESULT_COLUMNS)
    return Results(directory, rows if ballot_names else rows.drop("nm_votavel"))


def summarize_candidates(results: DataFrame) -> DataFrame:
    """Compute totals, minimums and maximums per candidate id, over the places where it has a row.

    An id with several labels gets the smallest (candidate, party) pair. Place ids are dense, so distinct
    places are counted with a bitmap of 64-bit words. Rows are then partially aggregated into numeric
    buffers before the shuffle, whereas a distinct count would sort and shuffle every row.
    """
    metrics = {
        "total_votes": (F.sum, "votes"),
        "min_abs_votes": (F.min, "votes"),
        "max_abs_votes": (F.max, "votes"),
        "min_prop_votes": (F.min, "proportion"),
        "max_prop_votes": (F.max, "proportion"),
    }
    partial_aggs = [
        agg_fn(source_col).alias(name) for name, (agg_fn, source_col) in metrics.items()
    ]
    merge_aggs = [
        F.min("labels").alias("labels"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in metrics.items()),
    ]
    place_bit = F.expr("shiftleft(1L, CAST(location_id & 63 AS INT))")
    total_col, *min_max_cols = metrics
    return (
        results.groupBy(
            *CANDIDATE_KEY,
            "candidate",
            "party",
            F.shiftright("location_id", 6).alias("word"),
        )
        .agg(*partial_aggs, F.bit_or(place_bit).alias("places"))
        .withColumn("labels", F.struct("candidate", "party"))
        .repartition(*CANDIDATE_KEY)
        .groupBy(*CANDIDATE_KEY, "word")
        .agg(*merge_aggs, F.bit_or("places").alias("places"))
        .groupBy(*CANDIDATE_KEY)
        .agg(
            *merge_aggs,
            F.coalesce(F.sum(F.bit_count("places")), F.lit(0)).alias("locations"),
        )
        .select(*CANDIDATE_KEY, "labels.*", total_col, "locations", *min_max_cols)
    )
