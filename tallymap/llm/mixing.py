"""Sample possibly overlapping sources to match target mixture weights.

Token counts are aggregated by membership pattern, the set of sources a document belongs to. A minimum-cost
flow allocates each pattern's tokens to the source quotas, with each additional epoch over a pattern costing
more than the last. Each pattern's documents are given a seeded order that repeats every epoch, and each
allocation takes the next contiguous segment of that sequence. Only the segment boundaries are computed, so
applying a plan is a projection and no text is shuffled.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.llm.flow import route
from tallymap.llm.frames import (
    unused_column_name,
    create_local_dataframe,
    lookup_join,
    with_struct_fields,
)
from tallymap.llm.text import let
from tallymap.operators.joins import broadcast_if_small
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import stage_table

type Source = str | None
type Pattern = tuple[Source, ...]

_COST_STEPS_PER_PASS = 8
_DOCS_PER_BUCKET = 100_000
_DRAW_BITS = 62
_SEGMENTS_SCHEMA = (
    "key array<string>, stretches array<struct<source: string,"
    " start: struct<epoch: int, draw: bigint>, stop: struct<epoch: int, draw: bigint>>>"
)


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with each source's available (``sizes``), target (``targets``) and allocated (``routed``) tokens.

    Sources that compete for the same documents may be allocated fewer tokens than their targets.
    """

    sizes: Mapping[Source, int]
    targets: Mapping[Source, float]
    routed: Mapping[Source, int]
    stretches: Mapping[Pattern, list]
    seed: int

    def select(self, docs_df: DataFrame, sources: Column) -> DataFrame:
        """Add each document's sample count (``copies``) and the source each copy is attributed to (``credited``)."""
        plan_col = unused_column_name(docs_df)
        segments_df = broadcast_if_small(
            create_local_dataframe(
                docs_df.sparkSession, self.stretches.items(), _SEGMENTS_SCHEMA
            )
        )

        def attribute_copies(segment: Column) -> Column:
            def count_copies_before(boundary: Column) -> Column:
                return boundary["epoch"] + (
                    _seeded_draw(self.seed) < boundary["draw"]
                ).cast("int")

            return F.array_repeat(
                segment["source"],
                count_copies_before(segment["stop"])
                - count_copies_before(segment["start"]),
            )

        credited = F.coalesce(
            F.flatten(F.transform(F.col(plan_col)["stretches"], attribute_copies)),
            F.array(),
        )
        result = let(
            credited,
            lambda names: F.struct(
                F.size(names).alias("copies"), names.alias("credited")
            ),
        )
        return with_struct_fields(
            lookup_join(docs_df, _source_pattern(sources), segments_df, plan_col),
            result,
        ).drop(plan_col)

    def mix(self, docs_df: DataFrame, sources: Column) -> DataFrame:
        """Return the rows of ``docs_df``, each repeated as many times as the plan samples it."""
        packed_df = docs_df.select(
            "doc_id", sources.alias("sources"), F.struct("*").alias("row")
        )
        return self.select(packed_df, F.col("sources")).select(
            F.inline(F.array_repeat("row", "copies"))
        )


def plan_mix(
    docs_df: DataFrame,
    sources: Column,
    token_count: Column,
    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    ),
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus size, using each document at most ``max_epochs`` times.

    ``sources`` is each document's array of source names and ``token_count`` is its size. ``weights`` may be a
    function that receives the sources in code-point order, nulls last. Documents are never split, so a segment
    can deviate from its allocation by up to half a document at each end.

    Null is a valid source, a null token count is treated as 0, and sources without a weight get no tokens.
    Documents without sources are never sampled. Rows with the same pattern and ``doc_id`` (including
    null) are sampled together. Empty input gives an empty plan, and other columns are ignored.

    The flow is solved on the driver using one row per pattern, regardless of the number of documents.
    """
    doc_sizes_df = docs_df.select(
        _source_pattern(sources).alias("pattern"),
        F.coalesce(token_count.cast("long"), F.lit(0)).alias("size"),
        _seeded_draw(seed).alias("draw"),
    )
    doc_sizes_df = stage_table(doc_sizes_df, "document-sizes")
    totals = doc_sizes_df.groupBy("pattern").agg(F.sum("size"), F.count("*")).collect()
    totals.sort(key=lambda row: [_source_sort_key(source) for source in row.pattern])
    pattern_sizes = {tuple(pattern): tokens for pattern, tokens, _ in totals}

    source_sizes = Counter()
    for pattern, tokens in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=_source_sort_key))
    caps = {source: max_epochs * tokens for source, tokens in source_sizes.items()}
    targets = allocate_capped_shares(
        budget * sum(pattern_sizes.values()), weights, caps
    )

    cost_steps = [
        step
        for pattern, tokens in pattern_sizes.items()
        for step in _repetition_cost_steps(pattern, tokens, max_epochs)
    ]
    flows = route(
        cost_steps,
        {pattern: pattern for pattern in pattern_sizes},
        {s: round(t) for s, t in targets.items()},
    )
    allocated = dict.fromkeys(source_sizes, 0)
    token_ranges = []
    for pattern in pattern_sizes:
        start = 0
        for source in pattern:
            if amount := flows.get((pattern, source)):
                token_ranges.append((pattern, source, start, start + amount))
                allocated[source] += amount
                start += amount

    max_pattern_docs = max((count for _, _, count in totals), default=0)
    split_points = _find_split_points(
        doc_sizes_df,
        pattern_sizes,
        {(pattern, stop) for pattern, _, _, stop in token_ranges},
        max_pattern_docs,
    )
    segments = {}
    for pattern, source, start, stop in token_ranges:
        segments.setdefault(pattern, []).append(
            (
                source,
                split_points.get((pattern, start), (0, 0)),
                split_points[pattern, stop],
            )
        )
    return MixPlan(dict(source_sizes), targets, allocated, segments, seed)


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the other sources."""
    shares = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total -= shares[source]
        remaining_weight -= weights[source]
    return shares


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _source_pattern(sources: Column) -> Column:
    return F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )


def _seeded_draw(seed: int) -> Column:
    """Return a document's draw: a pseudorandom sort key derived from ``seed`` and ``doc_id``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _DRAW_BITS)


def _repetition_cost_steps(
    pattern: Pattern, tokens: int, max_epochs: float
) -> list[tuple[int, Pattern, int]]:
    """Return (cost, pattern, capacity) steps. The per-token cost rises with each fraction of an epoch used."""
    n_steps = math.ceil(max_epochs * _COST_STEPS_PER_PASS)
    cumulative_tokens = [
        math.floor(tokens * min(step / _COST_STEPS_PER_PASS, max_epochs))
        for step in range(n_steps + 1)
    ]
    return [
        (step, pattern, cumulative_tokens[step + 1] - cumulative_tokens[step])
        for step in range(n_steps)
    ]


def _find_split_points(
    doc_sizes_df: DataFrame,
    pattern_sizes: Mapping[Pattern, int],
    end_offsets: set[tuple[Pattern, int]],
    max_pattern_docs: int,
) -> dict[tuple[Pattern, int], tuple[int, int]]:
    """Map each (pattern, token offset) to the (epoch, draw) at which that offset is reached.

    A document precedes an offset if its midpoint does. Draws are bucketed by their leading bits and
    only the bucket containing an offset is sorted, which avoids a full sort of a skewed source.
    """
    spark = doc_sizes_df.sparkSession
    n_buckets = max(shuffle_partitions(spark), max_pattern_docs / _DOCS_PER_BUCKET)
    shift = _DRAW_BITS - math.ceil(math.log2(n_buckets))
    bucketed_df = doc_sizes_df.withColumn("bucket", F.shiftright("draw", shift))
    remainders = list(
        {
            (pattern, epoch_offset)
            for pattern, offset in end_offsets
            if (epoch_offset := offset % pattern_sizes[pattern])
        }
    )
    remainders_df = create_local_dataframe(
        spark, remainders, "pattern array<string>, remainder bigint"
    )

    running_total = F.sum("size").over(Window.partitionBy("pattern").orderBy("bucket"))
    split_buckets_df = (
        bucketed_df.groupBy("pattern", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", running_total - F.col("size"))
        .join(broadcast_if_small(remainders_df), "pattern")
        .where((F.col("remainder") - F.col("before")).between(0, F.col("size") - 1))
        .drop("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("pattern", "remainder").orderBy("draw")
    )
    precedes_offset = 2 * (F.col("before") + running_total) - F.col("size") < 2 * F.col(
        "remainder"
    )
    split_points_df = (
        bucketed_df.join(
            broadcast_if_small(stage_table(split_buckets_df, "cut-buckets")),
            ["pattern", "bucket"],
        )
        .groupBy("pattern", "remainder", "bucket", "before", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "cut",
            F.when(precedes_offset, F.col("draw") + 1).otherwise(
                F.shiftleft("bucket", shift)
            ),
        )
        .groupBy("pattern", "remainder")
        .agg(F.max("cut"))
    )
    draws = {
        (tuple(pattern), remainder): draw
        for pattern, remainder, draw in split_points_df.collect()
    }
    return {
        (pattern, offset): (
            offset // pattern_sizes[pattern],
            draws.get((pattern, offset % pattern_sizes[pattern]), 0),
        )
        for pattern, offset in end_offsets
    }
