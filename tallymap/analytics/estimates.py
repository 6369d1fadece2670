"""Nationwide estimates computed from mergeable sketches and from a sample of sections."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import COUNCIL, party_number, percent, vote_sum
from tallymap.operators.lines import (
    all_not_null,
    filter_known_places,
    filter_lines_with_votes,
)
from tallymap.operators.ranking import with_row_number
from tallymap.schemas import PLACE_KEY, SECTION_KEY
from tallymap.storage.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_LOG_REGISTERS = 14
_QUANTILE_ACCURACY = 1000
_Z_95 = 1.96


class QuickCount(NamedTuple):
    sections: DataFrame
    estimates: DataFrame


def estimate_party_reach(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct places where each party got votes, per state and nationwide (null state)."""
    state_sketches = (
        filter_known_places(filter_lines_with_votes(lines).where(all_not_null("sg_uf")))
        .groupBy(party_number(), "sg_uf")
        .agg(
            F.hll_sketch_agg(F.xxhash64(*PLACE_KEY), _HLL_LOG_REGISTERS).alias(
                "sketch"
            ),
            vote_sum().alias("votes"),
        )
    )
    return state_sketches.groupingSets(
        [["party", "sg_uf"], ["party"]], "party", "sg_uf"
    ).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("places"),
        F.sum("votes").alias("votes"),
    )


def estimate_share_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each party's vote share per place, with a rank error of at most 0.1%."""
    fractions = [percentile / 100 for percentile in percentiles]
    place_total = F.sum("votes").over(Window.partitionBy(*PLACE_KEY, "ds_cargo"))
    return (
        filter_known_places(
            filter_lines_with_votes(lines).where(all_not_null("ds_cargo"))
        )
        .groupBy(*PLACE_KEY, "ds_cargo", party_number())
        .agg(vote_sum().alias("votes"))
        .withColumn("share", percent("votes", place_total))
        .groupBy("ds_cargo", "party")
        .agg(
            F.count("*").alias("places"),
            F.percentile_approx("share", fractions, _QUANTILE_ACCURACY).alias("shares"),
        )
        .select("*", F.posexplode("shares").alias("index", "share"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "index"))
        .select("ds_cargo", "party", "percentile", "places", "share")
    )


def quick_count(
    lines: DataFrame, sample_divisor: int = 10, seed: int = 42
) -> QuickCount:
    """Estimate each party's council share from a simple random sample of whole sections.

    The share is a ratio estimator. ``margin`` is its linearised 95% margin of error with the
    finite-population correction, capped at ``100 / sqrt(n)`` percentage points for ``n`` sampled sections.
    """
    party_votes = materialize(
        filter_lines_with_votes(lines, COUNCIL)
        .where(all_not_null(*SECTION_KEY))
        .groupBy(*SECTION_KEY, party_number())
        .agg(vote_sum().alias("votes"))
    )
    hashed_sections = (
        party_votes.groupBy(*SECTION_KEY)
        .agg(F.sum("votes").cast("double").alias("size"))
        .withColumn("lot", F.xxhash64(F.lit(seed), *SECTION_KEY))
    )
    sample = materialize(
        with_row_number(
            hashed_sections, [], ["lot", *SECTION_KEY], group_size="sections"
        ).where(F.col("position") <= F.ceil(F.col("sections") / sample_divisor))
    )
    section_total = F.col("size")
    votes = F.col("votes").cast("double")
    sample_stats = sample.agg(
        F.struct(
            F.count("*").alias("n"),
            F.max("sections").alias("sections"),
            F.sum(section_total).alias("x"),
            F.sum(section_total * section_total).alias("xx"),
        )
    )
    sampled_votes = F.when(section_total.isNotNull(), votes)
    moments = (
        party_votes.join(sample, SECTION_KEY, "left")
        .groupBy("party")
        .agg(
            F.zeroifnull(F.sum(sampled_votes)).alias("y"),
            F.zeroifnull(F.sum(sampled_votes * votes)).alias("yy"),
            F.zeroifnull(F.sum(sampled_votes * section_total)).alias("xy"),
        )
        .withColumn("overall", sample_stats.scalar())
        .select("*", "overall.*")
    )
    n, x, y, xx, xy, yy = map(F.col, ("n", "x", "y", "xx", "xy", "yy"))
    ratio = y / x
    residual_sum_squares = F.greatest(
        yy - 2 * ratio * xy + ratio * ratio * xx, F.lit(0.0)
    )
    standard_error = (
        F.sqrt(
            (1 - n / F.col("sections")) * F.try_divide(n, n - 1) * residual_sum_squares
        )
        / x
    )
    estimates = moments.select(
        "party",
        n.alias("sampled_sections"),
        percent(y, x).alias("share"),
        F.least(100 * _Z_95 * standard_error, 100 / F.sqrt(n)).alias("margin"),
    )
    return QuickCount(sample.select(*SECTION_KEY), estimates)
