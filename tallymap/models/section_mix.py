"""Aggregate mayoral votes into one row per section and impute shares for missing lines.

A line with a corrupt key looks like an option with no votes. Without imputation, a few such sections
outweigh all the valid ones in a least-squares fit or an extrapolation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.ballots import MAYOR, vote_sum
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null, filter_by_offices
from tallymap.schemas import SECTION_KEY

# With this many expected votes, an option has a 1 in 3,000 chance of getting none in a section.
ABSENCE_THRESHOLD = 8


def compute_section_mixes(lines_df: DataFrame) -> DataFrame:
    """Return each section's mayoral ``votes`` and ``mix``, a map from ballot number to vote share."""
    counts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("nr_votavel", "votes")))
    )
    return (
        filter_by_offices(lines_df, [MAYOR])
        .where((F.col("qt_votos") > 0) & all_not_null("nr_votavel", *SECTION_KEY))
        .groupBy(*SECTION_KEY, "nr_votavel")
        .agg(vote_sum().alias("votes"))
        .groupBy(*SECTION_KEY)
        .agg(F.sum("votes").alias("votes"), counts.alias("mix"))
        .withColumn(
            "mix", F.transform_values("mix", lambda _, count: count / F.col("votes"))
        )
    )


def compute_mean_mixes(
    sections_df: DataFrame, area_keys: Sequence[str] = ("cd_municipio",)
) -> DataFrame:
    """Return each area's section count as ``sections`` and its mean mix as ``usual``."""
    return (
        sections_df.select(*area_keys, F.posexplode("mix"))
        .groupBy(*area_keys, "key")
        .agg(
            F.sum("value").alias("sum"), F.count_if(F.col("pos") == 0).alias("sections")
        )
        .groupBy(*area_keys)
        .agg(
            F.sum("sections").alias("sections"),
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("key", "sum")))
            ).alias("usual"),
        )
        .withColumn(
            "usual",
            F.transform_values("usual", lambda _, total: total / F.col("sections")),
        )
    )


def with_imputed_mix(sections_df: DataFrame, mean_mixes_df: DataFrame) -> DataFrame:
    """Add ``mended``, the mix with the area's mean share imputed for options unlikely to be absent by chance.

    ``intact`` is true if nothing was imputed. Sections whose area is not in ``mean_mixes_df`` are dropped.
    """
    imputed_shares = F.map_filter(
        "usual",
        lambda option, mean: ~F.map_contains_key("mix", option)
        & (mean * F.col("votes") >= ABSENCE_THRESHOLD),
    )
    remaining_share = F.aggregate(
        F.map_values("lost"), F.lit(1.0), lambda acc, share: acc - share
    )
    rescaled_shares = F.transform_values(
        "mix", lambda _, share: share * remaining_share
    )
    return (
        join_by_key(
            sections_df, mean_mixes_df, mean_mixes_df.drop("sections", "usual").columns
        )
        .withColumn("lost", imputed_shares)
        .select(
            *sections_df.columns,
            F.map_concat(rescaled_shares, "lost").alias("mended"),
            (F.size("lost") == 0).alias("intact")
        )
    )
