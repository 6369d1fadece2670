"""Merge incoming records into the candidate registry and the place register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null, spellings
from tallymap.operators.ranking import top_n_per_group, with_row_number
from tallymap.schemas import REGISTRY_FIELDS, REGISTRY_KEY, SPELLING_KEY
from tallymap.storage.scratch import materialize


def merge_registry(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into the registry, returning one row per candidate with its merge ``outcome``.

    The latest incoming record overwrites all fields, even with nulls; ``incoming`` needs ``sent_at``,
    ``file_id`` and ``line_no`` to order records. Stored rows are deduplicated by keeping the first in
    ascending field order, nulls last. Rows with a null in any key column are dropped.
    """

    def deduplicate(df: DataFrame, order: list, struct_name: str) -> DataFrame:
        deduplicated = top_n_per_group(
            df.where(all_not_null(*REGISTRY_KEY)), REGISTRY_KEY, order, 1
        )
        return deduplicated.select(
            *REGISTRY_KEY, F.struct(*REGISTRY_FIELDS).alias(struct_name)
        )

    old = deduplicate(
        stored, [F.asc_nulls_last(name) for name in REGISTRY_FIELDS], "old"
    )
    new = deduplicate(
        incoming, [F.desc(name) for name in ("sent_at", "file_id", "line_no")], "new"
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, REGISTRY_KEY, "full")
        .withColumns({"current": F.coalesce("new", "old"), "outcome": outcome})
        .select(*REGISTRY_KEY, "current.*", "outcome")
    )


def extend_place_register(places: DataFrame, lines: DataFrame) -> DataFrame:
    """Append places found only in the tally lines to the register, and add a ``status`` column.

    Existing places keep their ids and coordinates. New ids continue consecutively from the current maximum.
    """
    line_spellings = materialize(spellings(lines))
    existing = join_by_key(
        places,
        line_spellings.withColumn("status", F.lit("in_use")),
        SPELLING_KEY,
        "left",
    )
    unmatched = line_spellings.join(
        places.select(*SPELLING_KEY).distinct(), SPELLING_KEY, "anti"
    )
    max_id = F.coalesce(places.agg(F.max("location_id")).scalar(), F.lit(0))
    new_places = with_row_number(unmatched, [], SPELLING_KEY).select(
        (max_id + F.col("position")).alias("location_id"),
        *SPELLING_KEY,
        F.lit("new").alias("status")
    )
    return existing.fillna({"status": "unused"}).unionByName(
        new_places, allowMissingColumns=True
    )
