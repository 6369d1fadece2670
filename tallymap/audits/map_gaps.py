"""Coverage metrics for votes that cannot be shown on the map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.addresses import lookup_text, format_published_address
from tallymap.functions.ballots import percent, vote_sum
from tallymap.operators import geocoding
from tallymap.operators.lines import all_not_null, filter_valid_lines
from tallymap.schemas import PLACE_TEXT_COLUMNS


def summarize_unmapped_votes(
    lines: DataFrame, gazetteer: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Summarize each municipality's valid votes by the geocoding outcome of their polling place.

    Coverage is weighted by votes because one large unmatched place can outweigh many small matched ones.
    Votes are ``placeless`` if the name or address is null, ``missed`` if there is no gazetteer match, and
    ``misplaced`` if the match is outside the bounding box. ``mapped_share`` is the remaining percentage.
    """
    street = F.when(
        all_not_null(*PLACE_TEXT_COLUMNS), F.col("ds_local_votacao_endereco")
    )
    votes_by_address = (
        filter_valid_lines(lines)
        .where(all_not_null("cd_municipio"))
        .groupBy("cd_municipio", street.alias("street"))
        .agg(vote_sum().alias("votes"))
        .join(
            municipalities.select("cd_municipio", "address_suffix"),
            "cd_municipio",
            "left",
        )
        .select("*", lookup_text(format_published_address("street", "address_suffix")))
    )
    unmapped_reason = (
        F.when(F.isnull("street"), "placeless")
        .when(F.col("status") == geocoding.MISSED, "missed")
        .when(F.col("clamped"), "misplaced")
    )
    unmapped_totals = (
        vote_sum(F.col("fate") == reason, "votes").alias(reason)
        for reason in ("placeless", "missed", "misplaced")
    )
    return (
        geocoding.clamp_to_bounds(
            geocoding.look_up_coordinates(
                votes_by_address, geocoding.address_book(gazetteer)
            ),
            municipalities,
        )
        .withColumn("fate", unmapped_reason)
        .groupBy("cd_municipio")
        .agg(
            F.sum("votes").alias("valid_votes"),
            *unmapped_totals,
            percent(vote_sum(F.isnull("fate"), "votes"), F.sum("votes")).alias(
                "mapped_share"
            ),
        )
    )
