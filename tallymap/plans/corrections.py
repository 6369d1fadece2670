"""Apply recount corrections to the stored tally table and the stored results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import is_valid, vote_sum
from tallymap.operators.corrections import apply_corrections, unaddressed
from tallymap.operators.key_filter import KeyFilter, split_by_keys
from tallymap.operators.layout import TASK, Layout, join_dealt
from tallymap.operators.lines import all_not_null, filter_known_places
from tallymap.schemas import CANDIDATE_KEY, PLACE_KEY, TALLY_KEY
from tallymap.storage.batch_table import BatchTable
from tallymap.storage.scratch import stage_table
from tallymap.storage.versions import publish

RESULT_KEY = [*CANDIDATE_KEY, "place_key"]


def publish_corrected_lines(
    lines: DataFrame, change_feed: DataFrame, root: str
) -> DataFrame:
    """Publish the corrected ``lines`` and a ``quarantine`` table, and return the corrected lines.

    The previous version stays current until the new one is complete, so it can be used as the input.
    """
    return publish(
        root,
        lines=apply_corrections(lines, change_feed),
        quarantine=unaddressed(change_feed),
    )["lines"]


def compute_place_results(lines: DataFrame) -> DataFrame:
    """Compute ``votes`` per candidate id and place, and the place's ``total`` valid votes across those ids."""
    return _compute_partitioned_results(
        filter_known_places(lines), Layout.of(lines)
    ).drop(TASK)


class StoredResults:
    """Persisted output of ``compute_place_results``. A refresh recomputes only the affected places."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = BatchTable(spark, root, RESULT_KEY)

    def read(self) -> DataFrame:
        # A deleted result is stored as a tombstone: a row with null votes that supersedes the previous row.
        return self._table.read().where(all_not_null("votes"))

    def refresh(self, lines: DataFrame, change_feed: DataFrame) -> DataFrame:
        """Apply ``change_feed`` to ``lines``, upsert the results that changed, and return those changes.

        ``lines`` is the uncorrected table and ``change_feed`` holds all changes to date. The first call
        initializes the table with the uncorrected results.
        """
        if not self._table.exists():
            self._table.write(compute_place_results(lines))
        layout = Layout.of(
            lines.select("cd_municipio").union(change_feed.select("cd_municipio"))
        )
        affected_places = stage_table(
            _find_affected_places(lines, change_feed), "reached-places"
        )
        place_filter = KeyFilter.of(affected_places, PLACE_KEY)
        places = layout.deal(affected_places, PLACE_KEY)
        stored, _ = place_filter.split(self.read(), PLACE_KEY)
        corrected, _ = place_filter.split(
            filter_known_places(apply_corrections(lines, change_feed)), PLACE_KEY
        )
        old = join_dealt(layout.deal(stored, PLACE_KEY), places, PLACE_KEY)
        new = join_dealt(
            _compute_partitioned_results(corrected, layout), places, PLACE_KEY
        )
        changes = stage_table(_diff_results(old, new), "changed-results")
        self._table.write(
            changes.select(
                *RESULT_KEY,
                F.col("new_votes").alias("votes"),
                F.col("new_total").alias("total"),
            )
        )
        return changes


def _compute_partitioned_results(lines: DataFrame, layout: Layout) -> DataFrame:
    """Compute place results, partitioned by place, from lines already filtered to known places."""
    vote_columns = {
        "votes": F.col("qt_votos"),
        "valid": F.when(is_valid(), F.col("qt_votos")),
    }
    candidate_lines = (
        lines.where(all_not_null("sq_candidato"))
        .withColumns(vote_columns)
        .select(*PLACE_KEY, "sq_candidato", *vote_columns)
    )
    sums = layout.aggregate(
        candidate_lines,
        PLACE_KEY,
        ["sq_candidato"],
        *(vote_sum(votes=name).alias(name) for name in vote_columns),
    )
    return sums.select(
        *RESULT_KEY,
        TASK,
        "votes",
        F.sum("valid").over(Window.partitionBy(*PLACE_KEY, TASK)).alias("total"),
    )


def _find_affected_places(lines: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return the places of replaced or deleted lines, plus those referenced by any change, even a superseded one."""
    keyed_changes = change_feed.where(all_not_null(*TALLY_KEY))
    replaced, _ = split_by_keys(lines, keyed_changes, TALLY_KEY)
    old_places, new_places = (
        filter_known_places(df).select(*PLACE_KEY) for df in (replaced, keyed_changes)
    )
    return old_places.unionByName(new_places).distinct()


def _diff_results(old: DataFrame, new: DataFrame) -> DataFrame:
    old, new = (
        df.withColumnsRenamed({"votes": f"{prefix}_votes", "total": f"{prefix}_total"})
        for prefix, df in (("old", old), ("new", new))
    )
    is_updated = (F.col("old_votes") != F.col("new_votes")) | (
        F.col("old_total") != F.col("new_total")
    )
    change_type = (
        F.when(F.isnull("old_votes"), "added")
        .when(F.isnull("new_votes"), "removed")
        .when(is_updated, "updated")
    )
    return (
        old.join(new, [*RESULT_KEY, TASK], "full")
        .withColumn("change", change_type)
        .where(all_not_null("change"))
        .select(
            *RESULT_KEY, "change", "old_votes", "old_total", "new_votes", "new_total"
        )
    )
