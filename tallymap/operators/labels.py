"""Candidate and party labels from the registry.

The registry is deduplicated by row, not by key: an id with two names, or a party number with two
acronyms, duplicates its votes in the join. ``audits.registry.find_conflicts`` finds such entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions import ballots
from tallymap.schemas import CANDIDATE_KEY
from tallymap.storage.scratch import stage_table

OPTION = [*CANDIDATE_KEY, "nr_votavel", "nm_votavel"]
PERSON_FIELDS = ["nm_urna_candidato", "nr_candidato", "sg_partido", "nm_partido"]

MAX_BROADCAST_MUNICIPALITIES = 500_000


def get_registered_candidates(registry: DataFrame) -> DataFrame:
    """Return each municipality's distinct candidates, with their ``candidate_label``."""
    return (
        registry.select(
            F.col("sg_ue").alias("cd_municipio"), "sq_candidato", *PERSON_FIELDS
        )
        .distinct()
        .withColumn("candidate_label", ballots.candidate_label())
    )


def get_registered_parties(registry: DataFrame) -> DataFrame:
    """Return each municipality's distinct party numbers and acronyms, with their ``party_label``."""
    return (
        registry.select(
            F.col("sg_ue").alias("cd_municipio"), "nr_partido", "sg_partido"
        )
        .distinct()
        .withColumn("party_label", ballots.party_label())
    )


def with_candidate_label(rows: DataFrame, registry: DataFrame) -> DataFrame:
    labels = get_registered_candidates(registry).select(
        *CANDIDATE_KEY, "candidate_label"
    )
    return rows.join(labels, CANDIDATE_KEY, "left")


def with_party_label(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``party_label`` based on the ballot number, regardless of the candidate's registered party."""
    join_key = ["cd_municipio", "nr_partido"]
    labels = get_registered_parties(registry).select(*join_key, "party_label")
    with_party_number = rows.withColumn("nr_partido", ballots.party_number())
    return with_party_number.join(labels, join_key, "left").drop("nr_partido")


def with_labels(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ``candidate`` and ``party`` display names shown on the map for each row's ballot option."""
    return with_party_label(with_candidate_label(rows, registry), registry).select(
        *rows.columns,
        ballots.candidate_display_name("candidate_label", "party_label").alias(
            "candidate"
        ),
        ballots.party_display_name("party_label").alias("party"),
    )


def without_unshown_names(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Null out ``nm_votavel`` where it is not needed as a fallback. The labels from ``with_labels`` are unaffected.

    The name varies from row to row, so it compresses poorly and dominates the shuffle size. Each
    municipality's labelled party numbers are broadcast as one short delimited string. If there are
    too many municipalities to broadcast, ``lines`` is returned unchanged.
    """
    party_numbers = F.concat(
        F.lit(","), F.concat_ws(",", F.collect_list("nr_partido")), F.lit(",")
    )
    labelled_parties = stage_table(
        get_registered_parties(registry)
        .groupBy("cd_municipio", "nr_partido")
        .agg(F.bool_and(F.isnotnull("party_label")).alias("is_labelled"))
        .where(F.col("is_labelled") & F.col("nr_partido").rlike(r"\A[0-9]{1,2}\z"))
        .groupBy("cd_municipio")
        .agg(party_numbers.alias("_labelled")),
        "parties",
    )
    if labelled_parties.count() > MAX_BROADCAST_MUNICIPALITIES:
        return lines
    has_party = F.col("_labelled").contains(
        F.concat(F.lit(","), ballots.party_number(), F.lit(","))
    )
    has_label = has_party | ballots.is_blank_or_spoiled()
    joined = lines.join(F.broadcast(labelled_parties), "cd_municipio", "left")
    return joined.withColumn(
        "nm_votavel", F.when(has_label, None).otherwise(F.col("nm_votavel"))
    ).select(lines.columns)


def get_ballot_options(lines: DataFrame) -> DataFrame:
    """Return each municipality's distinct ballot options."""
    valid_lines = lines.where(F.isnotnull("cd_municipio"))
    return valid_lines.select(*OPTION).distinct()
