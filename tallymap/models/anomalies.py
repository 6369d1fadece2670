"""Rank sections that are outliers within their polling place and zone, as candidates for a recount.

Each section is compared with the other sections at its polling place, falling back on its zone when
there are few or none. Expected values are leave-one-out. A high rank warrants review but is not proof.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.operators.joins import join_by_key
from tallymap.operators.layout import TASK, Layout, join_dealt
from tallymap.operators.lines import all_not_null
from tallymap.operators.ranking import with_row_number
from tallymap.operators.sections import get_section_electorates, get_section_places
from tallymap.schemas import PLACE_KEY, SECTION_KEY, TALLY_KEY, ZONE
from tallymap.storage.scratch import stage_table

# Weight of the rest of the zone in an expected value, relative to one section at the same polling place.
ZONE_WEIGHT = 0.25

_TURNOUT, _SHARE = "turnout", "share"
_MEASURE_KEYS = ["measure", "ds_cargo", "nr_votavel"]
_MAD_SCALE_FACTOR = 1.4826


def rank_sections_by_anomaly(lines_df: DataFrame, rolls_df: DataFrame) -> DataFrame:
    """Return one row per section with ballots for any office; ``position`` 1 is the most anomalous.

    ``ballots`` is the section's maximum ballot count across offices. ``turnout_z`` and ``pattern_z`` are
    robust z-scores, relative to peer sections, of the turnout and of the share of the most over-represented
    ``suspect_option`` in any office. They are null when the electorate or peers are missing.
    ``score`` combines the two.
    """
    layout = Layout.of(lines_df)
    metrics_df = stage_table(
        _compute_section_metrics(lines_df, rolls_df, layout), "measures"
    )
    max_residuals_df = stage_table(
        _select_largest_residuals(_with_residuals(metrics_df, layout)), "compared"
    )
    # Residuals are overdispersed relative to sampling noise, especially without peers at the polling place.
    group_keys = ["measure", "ds_cargo", "has_place_peers"]
    scaled_mad = F.percentile_approx(F.abs("residual"), 0.5) * _MAD_SCALE_FACTOR
    residuals_df = max_residuals_df.select(
        *group_keys, F.explode_outer("residuals").alias("residual")
    )
    deviations_df = residuals_df.groupBy(*group_keys).agg(
        F.greatest(scaled_mad, F.lit(1.0)).alias("deviation")
    )
    anomaly = F.struct(
        (F.col("residual") / F.col("deviation")).alias("z"),
        "ds_cargo",
        "nr_votavel",
        "observed",
        "expected",
    )
    sections_df = (
        join_by_key(max_residuals_df, deviations_df, group_keys)
        .groupBy(*SECTION_KEY, "place_key", "ballots")
        .agg(
            *(
                F.max(F.when(F.col("measure") == metric, anomaly)).alias(metric)
                for metric in (_TURNOUT, _SHARE)
            )
        )
        .select(
            *SECTION_KEY,
            "place_key",
            "ballots",
            (100 * F.col("turnout.observed")).alias("turnout"),
            (100 * F.col("turnout.expected")).alias("expected_turnout"),
            F.col("turnout.z").alias("turnout_z"),
            F.when(all_not_null("share.z"), F.col("share.ds_cargo")).alias(
                "suspect_office"
            ),
            F.when(all_not_null("share.z"), F.col("share.nr_votavel")).alias(
                "suspect_option"
            ),
            F.when(all_not_null("share.z"), 100 * F.col("share.observed")).alias(
                "suspect_share"
            ),
            (100 * F.col("share.expected")).alias("expected_share"),
            F.col("share.z").alias("pattern_z"),
        )
        .withColumn(
            "score", F.hypot(F.zeroifnull("turnout_z"), F.zeroifnull("pattern_z"))
        )
    )
    return with_row_number(sections_df, [], [F.desc("score"), *SECTION_KEY])


def _compute_section_metrics(
    lines_df: DataFrame, rolls_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return each section's ``TASK``, turnout and option shares, as numerator ``part`` and denominator ``base``."""
    office_ballots = F.sum("part").over(
        Window.partitionBy(*SECTION_KEY, TASK, "ds_cargo")
    )
    filtered_df = lines_df.where((F.col("qt_votos") > 0) & all_not_null(*TALLY_KEY))
    votes_df = filtered_df.select(
        *TALLY_KEY, F.col("qt_votos").alias("part"), "line_no"
    )
    # Resent lines are a delivery issue, so deduplicate by keeping the latest copy.
    dedup_aggs = F.max_by("part", "line_no").alias("part"), F.max("line_no").alias(
        "line_no"
    )
    counts_df = (
        layout.aggregate(votes_df, SECTION_KEY, ["ds_cargo", "nr_votavel"], *dedup_aggs)
        .withColumns({"measure": F.lit(_SHARE), "base": office_ballots})
        .groupBy(*SECTION_KEY, TASK)
        .agg(
            F.max("base").alias("ballots"),
            F.collect_list(F.struct(*_MEASURE_KEYS, "part", "base")).alias("shares"),
        )
    )
    turnout = F.struct(
        F.lit(_TURNOUT).alias("measure"),
        *(F.lit(None).cast("string").alias(name) for name in _MEASURE_KEYS[1:]),
        F.col("ballots").alias("part"),
        F.col("electorate").alias("base"),
    )
    return (
        join_dealt(
            counts_df,
            layout.deal(get_section_places(lines_df).drop("ballots"), SECTION_KEY),
            SECTION_KEY,
            "left",
        )
        .transform(
            join_dealt,
            layout.deal(get_section_electorates(rolls_df), SECTION_KEY),
            SECTION_KEY,
            "left",
        )
        .select(
            TASK,
            *SECTION_KEY,
            "place_key",
            "ballots",
            F.inline(F.concat("shares", F.array(turnout))),
        )
        .where(F.col("base") > 0)
    )


def _observed_fraction() -> Column:
    return F.col("part") / F.col("base")


def _with_residuals(metrics_df: DataFrame, layout: Layout) -> DataFrame:
    """Add the ``observed`` and peer-based ``expected`` fractions, and the ``residual`` in binomial standard errors."""
    partitioned_df = layout.send(metrics_df)
    place_metrics_df = _aggregate_peer_metrics(
        partitioned_df.where(all_not_null("place_key")), PLACE_KEY, "place", layout
    )
    observed = F.col("observed")
    num_place_peers = F.zeroifnull(F.col("place_sections") - 1)
    zone_mean = F.try_divide(F.col("zone_sum") - observed, F.col("zone_sections") - 1)
    place_sum = F.zeroifnull(F.col("place_sum") - observed)
    expected = F.coalesce(
        (place_sum + ZONE_WEIGHT * zone_mean) / (num_place_peers + ZONE_WEIGHT),
        F.try_divide(place_sum, num_place_peers),
    )
    clipped_prob = F.least(F.greatest("expected", F.lit(0.02)), F.lit(0.98))
    return (
        join_dealt(
            partitioned_df.withColumn("observed", _observed_fraction()),
            place_metrics_df,
            [*PLACE_KEY, *_MEASURE_KEYS],
            "left",
        )
        .transform(
            join_dealt,
            _aggregate_peer_metrics(metrics_df, ZONE, "zone", layout),
            [*ZONE, *_MEASURE_KEYS],
        )
        .withColumns({"expected": expected, "has_place_peers": num_place_peers > 0})
        .withColumn(
            "residual",
            (observed - F.col("expected"))
            / F.sqrt(clipped_prob * (1 - clipped_prob) / F.col("base")),
        )
    )


def _select_largest_residuals(residuals_df: DataFrame) -> DataFrame:
    """Return the row with the largest residual, plus all ``residuals``, for each section's turnout and each office."""
    group_keys = [
        *SECTION_KEY,
        "place_key",
        "ballots",
        "measure",
        "ds_cargo",
        "has_place_peers",
    ]
    max_residual = F.max(F.struct("residual", "nr_votavel", "observed", "expected"))
    return (
        residuals_df.groupBy(*group_keys, TASK)
        .agg(
            max_residual.alias("strongest"),
            F.collect_list("residual").alias("residuals"),
        )
        .select(*group_keys, "strongest.*", "residuals")
    )


def _aggregate_peer_metrics(
    metrics_df: DataFrame, area_keys: Sequence[str], prefix: str, layout: Layout
) -> DataFrame:
    """Compute the sum of observed fractions and the section count per area and measure.

    Sections with no votes for an option are still counted: each section's shares for an office sum
    to 1, so summing over all of that office's options gives the section count.

    An area may span many partitions. Only partial sums are shuffled, and the totals are sent back to each source partition.
    """
    partial_sums_df = metrics_df.groupBy(*area_keys, *_MEASURE_KEYS, TASK).agg(
        F.sum(_observed_fraction()).alias("sum"), F.count("*").alias("rows")
    )
    office_window, option_window = (
        Window.partitionBy(*area_keys, TASK, *keys)
        for keys in (_MEASURE_KEYS[:-1], _MEASURE_KEYS)
    )
    num_sections = F.round(
        F.sum(
            F.when(F.col("measure") == _SHARE, F.col("sum")).otherwise(F.col("rows"))
        ).over(office_window)
    )
    total_cols = {
        f"{prefix}_sum": F.sum("sum").over(option_window),
        f"{prefix}_sections": num_sections,
    }
    totals_df = layout.deal(
        partial_sums_df.withColumnRenamed(TASK, "sender"), area_keys
    ).withColumns(total_cols)
    return layout.send(
        totals_df.select(
            F.col("sender").alias(TASK), *area_keys, *_MEASURE_KEYS, *total_cols
        )
    )
