"""Live tables over a stream of tally lines. Results are independent of arrival order and batch size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import MAYOR, rounded_share, vote_sum
from tallymap.operators import geocoding
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import (
    all_not_null,
    filter_known_places,
    filter_lines_with_votes,
    filter_valid_lines,
    rename_place_columns,
)
from tallymap.operators.results import DEFAULT_PRECISION
from tallymap.operators.sections import get_section_electorates
from tallymap.schemas import PLACE_KEY, SECTION_KEY, SPELLING_KEY, TALLY_KEY, ZONE
from tallymap.storage.batch_table import BatchTable
from tallymap.storage.scratch import materialize
from tallymap.streaming.job import StreamJob, build_derived_job, deduplicate_stream

DEFAULT_WINDOW = "10 minutes"


def place_shares(
    lines: DataFrame, root: str, precision: int = DEFAULT_PRECISION
) -> StreamJob:
    """Aggregate valid votes and vote share per place and candidate id. A line updates all rows for its place.

    Running totals are stored in the output table, and each batch reads only the part that contains its places.
    """
    table = BatchTable(lines.sparkSession, root, PLACE_KEY, group=PLACE_KEY)
    key_cols = [*PLACE_KEY, "sq_candidato"]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        votes_df = batch_df.groupBy(*key_cols).agg(vote_sum().alias("votes"))
        if table.exists():
            votes_df = materialize(votes_df)
            union_df = (
                table.read_groups(votes_df)
                .select(*votes_df.columns)
                .unionByName(votes_df)
                .repartition(*PLACE_KEY)
            )
            votes_df = union_df.groupBy(*key_cols).agg(F.sum("votes").alias("votes"))
        totals_df = votes_df.withColumn(
            "total_votes_location", F.sum("votes").over(Window.partitionBy(*PLACE_KEY))
        )
        share = rounded_share("votes", "total_votes_location", precision)
        table.write(totals_df.withColumn("proportion", share), batch_id)

    return StreamJob(
        filter_known_places(filter_valid_lines(lines)).select(*key_cols, "qt_votos"),
        table,
        upsert_batch,
        "append",
    )


def count_progress(
    lines: DataFrame, root: str, window: str = DEFAULT_WINDOW
) -> StreamJob:
    """Compute exact section, line and vote counts per state and ``counted_at`` window."""
    group_cols = ["sg_uf", "window_start"]
    section_totals_df = (
        lines.groupBy("sg_uf", F.window("counted_at", window), *SECTION_KEY)
        .agg(F.count("*").alias("lines"), vote_sum().alias("votes"))
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )

    def aggregate_sections(sections_df: DataFrame) -> DataFrame:
        return sections_df.groupBy(*group_cols).agg(
            F.count_if(all_not_null(*SECTION_KEY)).alias("sections"),
            F.sum("lines").alias("lines"),
            F.sum("votes").alias("votes"),
        )

    return build_derived_job(
        section_totals_df,
        root,
        [*group_cols, *SECTION_KEY],
        group_cols,
        aggregate_sections,
    )


def lead_changes(
    lines: DataFrame, root: str, window: str = DEFAULT_WINDOW
) -> StreamJob:
    """Find the windows that end with a new leader in a mayoral race. The timeline is recomputed on late data."""
    by_window = (
        filter_lines_with_votes(lines, MAYOR)
        .groupBy("cd_municipio", F.window("counted_at", window), "nr_votavel")
        .agg(vote_sum().alias("votes"))
        .withColumn("window_end", F.col("window.end"))
        .drop("window")
    )
    key_cols = ["cd_municipio", "window_end", "nr_votavel"]
    return build_derived_job(
        by_window, root, key_cols, ["cd_municipio"], _build_timeline
    )


def _build_timeline(by_window: DataFrame) -> DataFrame:
    """Return each race's lead changes. The input has one row per window and ballot option, regardless of race size."""
    race_window = Window.partitionBy("cd_municipio").orderBy("window_end")
    candidate_window = Window.partitionBy("cd_municipio", "nr_votavel").orderBy(
        "window_end"
    )
    # Running totals never decrease, so the maximum up to a window is the current leader's total.
    leader = F.min(F.struct((-F.col("running")).alias("deficit"), "nr_votavel")).over(
        race_window
    )
    return (
        by_window.repartition("cd_municipio")
        .withColumn("running", F.sum("votes").over(candidate_window))
        .select(
            "cd_municipio",
            "window_end",
            leader.alias("best"),
            F.sum("votes").over(race_window).alias("counted_votes"),
        )
        .distinct()
        .select(
            "cd_municipio",
            "window_end",
            F.col("best.nr_votavel").alias("leader"),
            F.lag("best.nr_votavel").over(race_window).alias("previous_leader"),
            (-F.col("best.deficit")).alias("leader_votes"),
            "counted_votes",
        )
        .where(~F.col("leader").eqNullSafe(F.col("previous_leader")))
    )


def zone_completion(lines: DataFrame, rolls: DataFrame, root: str) -> StreamJob:
    """Track how many of each zone's expected sections have reported, and when the zone completed."""
    expected_df = materialize(get_section_electorates(rolls).select(*SECTION_KEY))
    first_reports_df = (
        lines.where(all_not_null("counted_at", *SECTION_KEY))
        .groupBy(*SECTION_KEY)
        .agg(F.min("counted_at").alias("reported_at"))
    )

    def compute_progress(sections_df: DataFrame) -> DataFrame:
        expected_count = F.count("*")
        reported_count = F.count("reported_at")
        return sections_df.groupBy(*ZONE).agg(
            expected_count.alias("expected"),
            reported_count.alias("reported"),
            F.when(reported_count == expected_count, F.max("reported_at")).alias(
                "completed_at"
            ),
        )

    def recompute_affected_zones(reports_df: DataFrame) -> DataFrame:
        sections_df = join_by_key(
            expected_df, reports_df.select(*ZONE).distinct(), ZONE, "semi"
        )
        return compute_progress(sections_df.join(reports_df, SECTION_KEY, "left"))

    initial_df = compute_progress(
        expected_df.withColumn("reported_at", F.lit(None).cast("timestamp"))
    )
    return build_derived_job(
        first_reports_df,
        root,
        SECTION_KEY,
        ZONE,
        recompute_affected_zones,
        initial=initial_df,
    )


def distinct_lines(lines: DataFrame, root: str) -> StreamJob:
    """Deduplicate lines by tally key and vote count, no matter how late duplicates arrive.

    Lines with an incomplete key go to the table's ``quarantine`` log with all their columns.
    """
    table = BatchTable(lines.sparkSession, root)
    invalid_record = F.when(~all_not_null(*TALLY_KEY), F.struct(*lines.columns)).alias(
        "set_aside"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df)
        quarantine_df = new_df.where(all_not_null("set_aside")).select(
            "set_aside.*", F.lit("incomplete_key").alias("reason")
        )
        table.write(
            new_df.where(F.isnull("set_aside")).drop("set_aside"),
            batch_id,
            quarantine=quarantine_df,
        )

    return StreamJob(
        deduplicate_stream(lines.select(*TALLY_KEY, "qt_votos", invalid_record)),
        table,
        append_batch,
    )


def geocoded_places(
    lines: DataFrame, gazetteer: DataFrame, municipalities: DataFrame, root: str
) -> StreamJob:
    """Geocode each spelling of a place when it first appears, clamping the point to the municipality's bounds."""
    table = BatchTable(lines.sparkSession, root)
    lookup_df = materialize(geocoding.address_book(gazetteer))

    def append_batch(places_df: DataFrame, batch_id: int) -> None:
        geocoded_df = geocoding.look_up_coordinates(
            geocoding.with_lookup_text(places_df, municipalities), lookup_df
        )
        clamped_df = geocoding.clamp_to_bounds(geocoded_df, municipalities)
        table.write(clamped_df.select(*SPELLING_KEY, "status", "lat", "lon"), batch_id)

    return StreamJob(
        deduplicate_stream(rename_place_columns(lines).select(*SPELLING_KEY)),
        table,
        append_batch,
    )
