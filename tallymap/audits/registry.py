"""Consistency checks for the candidate registry, and reconciliation against the tallies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import is_candidate, vote_sum
from tallymap.operators.labels import PERSON_FIELDS
from tallymap.operators.lines import all_not_null
from tallymap.schemas import CANDIDATE_KEY

# Maps each conflict type to a key column and the columns it should uniquely determine within a municipality.
CONFLICT_CHECKS = {
    "candidate": ("sq_candidato", PERSON_FIELDS),
    "party": ("nr_partido", ["sg_partido"]),
    "ballot_number": ("nr_candidato", ["sq_candidato"]),
}


def find_conflicts(registry: DataFrame) -> DataFrame:
    """Find keys with conflicting values, which cause join fan-out or make a ballot number ambiguous.

    Null counts as a distinct value. Exact duplicates are not conflicts.
    """
    checks = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(key_col).alias("code"),
            F.array(*dependent_cols).alias("meaning"),
        )
        for kind, (key_col, dependent_cols) in CONFLICT_CHECKS.items()
    )
    return (
        registry.select("sg_ue", F.inline(F.array(*checks)))
        .where(all_not_null("sg_ue", "code"))
        .groupBy("kind", "sg_ue", "code")
        .agg(
            F.count_distinct("meaning").alias("variants"),
            F.count("*").alias("registry_rows"),
        )
        .where(F.col("variants") > 1)
    )


def find_unmatched_candidates(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Find candidate IDs with tally lines but no registration in their municipality, and vice versa."""
    has_candidate_key = all_not_null("cd_municipio") & is_candidate()
    vote_totals = (
        lines.where(has_candidate_key)
        .groupBy(*CANDIDATE_KEY)
        .agg(F.count("*").alias("lines"), vote_sum().alias("votes"))
    )
    registration_counts = (
        registry.withColumnRenamed("sg_ue", "cd_municipio")
        .where(has_candidate_key)
        .groupBy(*CANDIDATE_KEY)
        .agg(F.count("*").alias("registrations"))
    )
    mismatch_reason = F.when(F.isnull("lines"), "no_lines").when(
        F.isnull("registrations"), "unregistered"
    )
    return (
        vote_totals.join(registration_counts, CANDIDATE_KEY, "full")
        .select(*CANDIDATE_KEY, mismatch_reason.alias("problem"), "lines", "votes")
        .where(all_not_null("problem"))
        .fillna(0, ["lines", "votes"])
    )
