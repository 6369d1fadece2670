"""Column expressions for a tally line's place key, party, validity, labels and vote share."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes used in the electoral authority's files.
BLANK_NUMBER = "95"
SPOILED_NUMBER = "96"
BLANK_OR_SPOILED_ID = "-1"
PARTY_LIST_ID = "-3"
MAYOR = "Prefeito"
COUNCIL = "Vereador"

# Fallback labels shown on the map when the registry has no matching candidate or party.
BLANK_LABEL = "BRANCO"
SPOILED_LABEL = "NULO"
BLANK_OR_SPOILED_LABEL = "BRANCO/NULO"
PARTY_LIST_PREFIX = "Legenda: "

# Separator between the name and the address in a place key.
KEY_SEPARATOR = ", "


def place_key() -> Column:
    """Build ``<name>, <address>`` from the raw values; null if either is null. Keys are scoped to a municipality."""
    return F.concat(
        "nm_local_votacao", F.lit(KEY_SEPARATOR), "ds_local_votacao_endereco"
    ).alias("place_key")


def party_number() -> Column:
    """Extract the party number from the first two characters of the ballot number."""
    return F.substring("nr_votavel", 1, 2).alias("party")


def is_blank_or_spoiled() -> Column:
    return F.col("nr_votavel").isin(BLANK_NUMBER, SPOILED_NUMBER)


def is_valid() -> Column:
    """Return true for candidate and party-list votes. A null ballot number yields null, so filters drop the row."""
    return ~is_blank_or_spoiled()


def is_candidate() -> Column:
    """Return true for real candidate IDs, excluding the sentinel IDs for blank, spoiled and party-list votes."""
    return ~F.col("sq_candidato").isin(BLANK_OR_SPOILED_ID, PARTY_LIST_ID)


def vote_sum(where: Column | None = None, votes: str = "qt_votos") -> Column:
    """Sum the vote counts, optionally filtered by ``where``; return 0 rather than null if there are none."""
    counts = F.col(votes) if where is None else F.when(where, F.col(votes))
    return F.coalesce(F.sum(counts), F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute ``100 * numerator / denominator``, or null if the denominator is 0.

    Multiplying first leaves a single floating-point rounding, so equal fractions compare equal.
    """
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def round_half_even(value: Column, precision: int) -> Column:
    """Round half to even at ``precision`` decimal places, using double arithmetic throughout.

    ``round`` rounds half up and ``bround`` operates on the decimal representation, so both would
    change the published figures for some counts, such as 2 of 8000 or 23 of 4000.
    """
    scale = 10.0**precision
    return F.rint(value * scale) / scale


def rounded_share(votes: str, total: str, precision: int) -> Column:
    """Return the vote percentage rounded for publishing, or null if the total is null or 0."""
    return round_half_even(F.try_divide(votes, total) * 100, precision)


def published_share(votes: str, total: str, precision: int) -> Column:
    """Return ``rounded_share``, or 0 for blank and spoiled votes, which are not part of the valid vote."""
    return F.when(is_blank_or_spoiled(), 0.0).otherwise(
        rounded_share(votes, total, precision)
    )


def leader(option_col: str, votes: str = "votes") -> Column:
    """Return an aggregate that selects the option with the most votes, breaking ties by lowest option value."""
    return F.min(
        F.when(F.col(option_col).isNotNull(), F.struct(-F.col(votes), option_col))
    )[option_col]


def candidate_label() -> Column:
    """Format a registry row as ``<ballot name> - <number> (<acronym>)``; null if any part is null."""
    return F.concat(
        "nm_urna_candidato",
        F.lit(" - "),
        "nr_candidato",
        F.lit(" ("),
        "sg_partido",
        F.lit(")"),
    )


def party_label() -> Column:
    """Format a registry row as ``<party number> - <acronym>``; null if either part is null."""
    return F.concat("nr_partido", F.lit(" - "), "sg_partido")


def candidate_display_name(candidate_label_col: str, party_label_col: str) -> Column:
    """Return the registered candidate label, falling back to the blank, spoiled or party-list label."""
    fallback = (
        F.when(F.col("nr_votavel") == BLANK_NUMBER, BLANK_LABEL)
        .when(F.col("nr_votavel") == SPOILED_NUMBER, SPOILED_LABEL)
        .otherwise(F.concat(F.lit(PARTY_LIST_PREFIX), party_label_col))
    )
    return F.coalesce(candidate_label_col, fallback)


def party_display_name(party_label_col: str) -> Column:
    """Return the registered party label, falling back to ``nm_votavel``. Blank and spoiled votes share one label."""
    return F.when(is_blank_or_spoiled(), BLANK_OR_SPOILED_LABEL).otherwise(
        F.coalesce(party_label_col, "nm_votavel")
    )
