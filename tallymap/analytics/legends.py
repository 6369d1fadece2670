"""Quantile and natural breaks classification for map legends."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.analytics.candidates import CANDIDATE_KEYS, place_shares
from tallymap.functions.ballots import is_blank_or_spoiled, percent, vote_sum
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null, filter_known_places
from tallymap.operators.ranking import top_n_per_group, with_row_number
from tallymap.schemas import PLACE_KEY
from tallymap.storage.scratch import materialize

DEFAULT_BANDS = 5

# Restricting breaks to bin boundaries at this resolution costs under 0.8% of a municipality's sum of squares.
_BINS_PER_STDDEV = 128
_ENDPOINTS_PER_BATCH = 128
_MUNICIPALITY_KEYS = ["cd_municipio"]


def compute_quantile_bands(
    lines: DataFrame, num_bands: int = DEFAULT_BANDS
) -> DataFrame:
    """Bucket each candidate's places by vote share into bands of roughly equal size.

    Tied shares are assigned to the same band, so a band can be empty. Empty bands are omitted.
    """
    shares = place_shares(lines).select(*CANDIDATE_KEYS, "share")
    return (
        with_row_number(shares, CANDIDATE_KEYS, ["share"], group_size="all_places")
        .groupBy(*CANDIDATE_KEYS, "all_places", "share")
        .agg((F.min("position") - 1).alias("smaller"), F.count("*").alias("places"))
        .withColumn(
            "band",
            F.floor(num_bands * F.col("smaller") / F.col("all_places")).cast("int") + 1,
        )
        .groupBy(*CANDIDATE_KEYS, "band")
        .agg(
            F.sum("places").alias("places"),
            F.min("share").alias("min_share"),
            F.max("share").alias("max_share"),
        )
    )


def compute_invalid_vote_bands(
    lines: DataFrame, num_bands: int = DEFAULT_BANDS
) -> DataFrame:
    """Compute each place's percentage of blank and spoiled votes and assign its natural breaks band."""
    invalid_shares = (
        filter_known_places(
            lines.where((F.col("qt_votos") > 0) & all_not_null("nr_votavel"))
        )
        .groupBy(*PLACE_KEY)
        .agg(percent(vote_sum(is_blank_or_spoiled()), vote_sum()).alias("lost_share"))
    )
    return with_natural_breaks_band(
        materialize(invalid_shares), "lost_share", num_bands
    )


def with_natural_breaks_band(
    places: DataFrame, value_col: str, num_bands: int = DEFAULT_BANDS
) -> DataFrame:
    """Add a ``band`` column that minimizes the within-band variance of ``value_col`` per municipality.

    The breaks are optimal over a fine-grained histogram whose size grows at most with the cube root of
    the number of places, so no task has to collect a municipality's individual places.
    """
    lowest_values = top_n_per_group(
        places.select(*_MUNICIPALITY_KEYS, value_col).distinct(),
        _MUNICIPALITY_KEYS,
        [value_col],
        num_bands,
    )
    bin_params = (
        places.groupBy(*_MUNICIPALITY_KEYS)
        .agg((F.stddev_pop(value_col) / _BINS_PER_STDDEV).alias("bin_width"))
        .join(
            lowest_values.groupBy(*_MUNICIPALITY_KEYS).agg(
                F.max(value_col).alias("last_own_bin")
            ),
            _MUNICIPALITY_KEYS,
        )
    )
    # Put the lowest distinct values in separate bins, so there are enough bins for every band
    # even when one outlier makes the bins wider than the range of all other values.
    bin_keys = [
        F.floor(F.try_divide(value_col, "bin_width")),
        F.least(value_col, "last_own_bin"),
    ]
    bin_stats = F.struct(
        F.min(value_col).alias("low"),
        F.count("*").alias("n"),
        F.sum(value_col).alias("sum"),
    )

    @F.pandas_udf("array<int>")
    def find_band_starts(counts: pd.Series, sums: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _find_optimal_breaks(*histogram, num_bands)
                for histogram in zip(counts, sums)
            ]
        )

    breaks = (
        join_by_key(places, bin_params, _MUNICIPALITY_KEYS)
        .groupBy(*_MUNICIPALITY_KEYS, *bin_keys)
        .agg(bin_stats.alias("bin"))
        .groupBy(*_MUNICIPALITY_KEYS)
        .agg(F.sort_array(F.collect_list("bin")).alias("bins"))
        .withColumn("starts", find_band_starts("bins.n", "bins.sum"))
        .select(
            *_MUNICIPALITY_KEYS,
            F.transform("starts", lambda i: F.col("bins")[i]["low"]).alias("lows")
        )
    )
    band = F.size(F.filter("lows", lambda lower_bound: lower_bound <= F.col(value_col)))
    return (
        join_by_key(places, breaks, _MUNICIPALITY_KEYS)
        .withColumn("band", band)
        .drop("lows")
    )


def _find_optimal_breaks(
    counts: np.ndarray, sums: np.ndarray, num_bands: int
) -> list[int]:
    """Return the index of each band's first bin, using Fisher's dynamic programming algorithm.

    Minimizing within-band variance is equivalent to maximizing the sum of ``band total ** 2 / band size``.
    """
    prefix_counts = np.cumulative_sum(counts, include_initial=True)
    prefix_sums = np.cumulative_sum(
        sums - counts * sums.sum() / counts.sum(), include_initial=True
    )
    best_scores = np.where(prefix_counts == 0, 0.0, -np.inf)
    backpointers = []
    for _ in range(min(num_bands, len(counts))):
        prev_scores = best_scores
        best_scores = np.empty(len(prefix_counts))
        best_starts = np.empty(len(prefix_counts), dtype=int)
        for batch_start in range(0, len(prefix_counts), _ENDPOINTS_PER_BATCH):
            ends = slice(batch_start, batch_start + _ENDPOINTS_PER_BATCH)
            band_sizes = prefix_counts[ends, None] - prefix_counts
            scores = prev_scores + (
                prefix_sums[ends, None] - prefix_sums
            ) ** 2 / np.maximum(band_sizes, 1)
            scores[band_sizes <= 0] = -np.inf
            best_scores[ends], best_starts[ends] = scores.max(axis=1), scores.argmax(
                axis=1
            )
        backpointers.append(best_starts)

    band_starts = [len(counts)]
    for best_starts in reversed(backpointers):
        band_starts.insert(0, int(best_starts[band_starts[0]]))
    return band_starts[:-1]
