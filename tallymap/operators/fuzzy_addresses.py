"""Fuzzy address matching for places that both exact lookups missed.

Signature blocking avoids an all-pairs comparison. The street part of each hit is split into
``max_edits + 2`` segments, so at least two remain intact after ``max_edits`` edits. Hits are indexed
by each pair of segments, and a query probes every pair it could contain, so there are no false
negatives. This extends the partition filter of Li et al., "Pass-Join" (2011), from one segment to
two, because a single segment is often just "AVENIDA".

Addresses on a very long street would share most segments, so such a street is indexed once and
searched by its digits (``house_numbers``). For other hot buckets, queries within one edit of a hit are
resolved first using deletion signatures, which are unaffected by the skew. For the remaining queries,
the bucket is re-segmented to spread the positions where its strings differ across all segments.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.geo import needs_geocoding
from tallymap.operators import house_numbers
from tallymap.operators.geocoding import address_book, with_lookup_text
from tallymap.operators.joins import crowded_buckets, join_buckets, join_by_key
from tallymap.operators.lines import all_not_null
from tallymap.operators.ranking import top_n_per_group
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import materialize, stage_table

DEFAULT_MAX_EDITS = 3
DEFAULT_CROWD = 256

_QUESTION = ["address_suffix", "lookup_text"]
_STREET = ["address_suffix", "template"]
_BUCKET = ["signature", "address_suffix"]


def find_fuzzy_matches(
    places: DataFrame,
    gazetteer: DataFrame,
    municipalities: DataFrame,
    max_edits: int = DEFAULT_MAX_EDITS,
    crowd: int = DEFAULT_CROWD,
) -> DataFrame:
    """Return the closest hit within ``max_edits`` that shares each unmatched place's address suffix.

    Ties are broken by lowest tier, then lowest hit id. ``crowd`` is the number of hits that may share
    a street or segment pair before skew handling applies; it does not affect the result.
    """
    address_lookup = materialize(address_book(gazetteer))
    pending = with_lookup_text(
        places.where(needs_geocoding() & all_not_null("address")), municipalities
    )
    unmatched = materialize(
        pending.where(all_not_null("address_suffix"))
        .join(address_lookup, "lookup_text", "anti")
        .select("location_id", *_QUESTION)
    )
    queries = unmatched.select(*_QUESTION).distinct()
    hits = materialize(
        _with_suffixes(
            address_lookup.withColumnRenamed("lookup_text", "matched_text"), unmatched
        )
    )
    templated = hits.withColumn("template", house_numbers.template("matched_text"))
    long_streets = materialize(
        crowded_buckets(templated, _STREET, crowd).select(*_STREET)
    )
    if long_streets.isEmpty():
        best_matches = _match_by_segments(queries, hits, max_edits, crowd)
    else:
        long_street_hits, other_hits = (
            join_by_key(templated, long_streets, _STREET, how)
            for how in ("semi", "anti")
        )
        by_number = _best(
            _find_house_number_candidates(
                queries, long_street_hits, long_streets, max_edits, crowd
            ),
            max_edits,
        )
        by_segments = _match_by_segments(
            queries, other_hits.drop("template"), max_edits, crowd
        )
        best_matches = _best(by_number.unionByName(by_segments), max_edits)
    return join_by_key(unmatched, best_matches, _QUESTION).select(
        "location_id",
        "answer.hit_id",
        "matched_text",
        "edits",
        "answer.lat",
        "answer.lon",
    )


def _match_by_segments(
    queries: DataFrame, hits: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    index, matches = _build_index_signatures(hits, max_edits), []
    hot_buckets = stage_table(crowded_buckets(index, _BUCKET, crowd), "crowds")
    if hot_buckets.isEmpty():
        return _best(
            join_buckets(
                _build_query_signatures(queries, max_edits), index, _BUCKET, hot_buckets
            ),
            max_edits,
        )
    if max_edits > 1:
        hot_suffixes = hot_buckets.select("address_suffix").distinct()
        probes, deletion_index = (
            _with_deletion_signatures(
                join_by_key(rows, hot_suffixes, ["address_suffix"], "semi"), text
            )
            for rows, text in ((queries, "lookup_text"), (hits, "matched_text"))
        )
        matches.append(
            materialize(_best(_join_on_bucket(probes, deletion_index, crowd), 1))
        )
        queries = queries.join(matches[0], _QUESTION, "anti")
    probes = _build_query_signatures(queries, max_edits)
    regular_pairs = join_buckets(
        join_by_key(probes, hot_buckets, _BUCKET, "anti"), index, _BUCKET, hot_buckets
    )
    probes, index = (
        join_by_key(rows, hot_buckets, _BUCKET, "semi") for rows in (probes, index)
    )
    # Force a sort-merge join: Spark estimates the signatures' size from their few source rows and might broadcast them.
    bounds = materialize(_compute_segment_boundaries(index, max_edits + 2)).hint(
        "merge"
    )
    hot_queries, hot_hits = (
        join_by_key(rows, bounds, _BUCKET).drop("signature").distinct()
        for rows in (probes, index)
    )
    hot_pairs = _join_on_bucket(
        _build_query_signatures(hot_queries, max_edits),
        _build_index_signatures(materialize(hot_hits), max_edits),
        crowd,
    )
    return reduce(
        DataFrame.unionByName,
        [*matches, _best(regular_pairs.unionByName(hot_pairs), max_edits)],
    )


def _compute_segment_boundaries(index: DataFrame, segment_count: int) -> DataFrame:
    """Compute per-bucket boundaries (``cuts``) that balance character entropy across segments.

    All street strings in a bucket have the same length.
    """
    street = F.left(
        "matched_text", F.length("matched_text") - F.length("address_suffix")
    )
    entropy = F.col("variety")
    window = Window.partitionBy(*_BUCKET)
    share_before = F.try_divide(
        F.sum(entropy).over(window.orderBy("pos")) - entropy / 2,
        F.sum(entropy).over(window),
    )
    starts = (
        F.count_if(F.col("share_before") < segment / segment_count)
        for segment in range(1, segment_count)
    )
    return (
        index.select(*_BUCKET, F.posexplode(F.split(street, "")))
        .groupBy(*_BUCKET, "pos", "col")
        .count()
        .groupBy(*_BUCKET, "pos")
        .agg(F.log(F.sum("count") / F.max("count")).alias("variety"))
        .withColumn("share_before", share_before)
        .groupBy(*_BUCKET)
        .agg(F.array(F.lit(0), *starts, F.count("*")).alias("cuts"))
    )


def _find_house_number_candidates(
    queries: DataFrame, hits: DataFrame, streets: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    """Pair each query with one hit per pattern of unedited digits on each street within ``max_edits``."""
    templated = queries.withColumn("shape", house_numbers.template("lookup_text"))
    query_templates = templated.select(
        "address_suffix", F.col("shape").alias("lookup_text")
    ).distinct()
    index = _build_index_signatures(
        streets.withColumnRenamed("template", "matched_text"), max_edits
    )
    digit_positions = house_numbers.digit_source_positions(
        F.col("shape"), F.col("template"), max_edits
    )
    alignments = materialize(
        _join_on_bucket(
            _build_query_signatures(query_templates, max_edits), index, crowd
        )
        .where(F.levenshtein("lookup_text", "matched_text", max_edits) >= 0)
        .select(
            "address_suffix",
            F.col("lookup_text").alias("shape"),
            F.col("matched_text").alias("template"),
        )
        .distinct()
        .withColumn("sources", digit_positions)
        .withColumn("sources", F.explode("sources"))
        .withColumn("kept", house_numbers.unedited_digit_mask(F.col("sources")))
    )
    pattern_key = [*_STREET, "kept", "digits"]
    probes = join_by_key(templated, alignments, ["address_suffix", "shape"])
    probes = probes.withColumn(
        "digits", house_numbers.extract_query_digits("lookup_text", F.col("sources"))
    )
    candidates = join_by_key(
        hits, alignments.select(*_STREET, "kept").distinct(), _STREET
    )
    candidates = candidates.withColumn(
        "digits", house_numbers.extract_candidate_digits("matched_text", F.col("kept"))
    )
    top_candidates = top_n_per_group(
        candidates, pattern_key, ["answer.tier", "answer.hit_id"], 1
    )
    return join_by_key(
        probes.select("lookup_text", *pattern_key).distinct(),
        top_candidates,
        pattern_key,
    )


def _join_on_bucket(probes: DataFrame, index: DataFrame, crowd: int) -> DataFrame:
    return join_buckets(probes, index, _BUCKET, crowded_buckets(index, _BUCKET, crowd))


def _best(pairs: DataFrame, max_edits: int) -> DataFrame:
    scored = pairs.withColumn(
        "edits", F.levenshtein("lookup_text", "matched_text", max_edits)
    )
    matches = scored.where(F.col("edits") >= 0).select(
        *_QUESTION, "matched_text", "answer", "edits"
    )
    return top_n_per_group(
        matches, _QUESTION, ["edits", "answer.tier", "answer.hit_id"], 1
    ).drop("position")


def _with_deletion_signatures(rows: DataFrame, text: str) -> DataFrame:
    """Hash the full text and each single-character deletion. Strings one edit apart share a signature."""
    offset = F.col("gap")
    return (
        rows.repartition(shuffle_partitions(rows.sparkSession), text)
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(text))))
        .select(
            *rows.columns,
            F.xxhash64(
                F.concat(F.left(text, offset), F.substr(text, offset + 2))
            ).alias("signature"),
        )
    )


def _with_suffixes(hits: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Pair hits with the suffixes in ``unmatched`` that they end with, trying each distinct suffix length."""
    suffixes = unmatched.select("address_suffix").distinct()
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest suffix.
    lengths = [
        length
        for (length,) in unmatched.select(F.length("address_suffix"))
        .distinct()
        .collect()
    ]
    return (
        hits.withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .where(F.col("length") <= F.length("matched_text"))
        .select(
            *hits.columns, F.right("matched_text", "length").alias("address_suffix")
        )
        .transform(join_by_key, suffixes, ["address_suffix"], "semi")
    )


def _build_index_signatures(hits: DataFrame, max_edits: int) -> DataFrame:
    unshifted = [
        (0, first, 0, second, 0)
        for first, second in combinations(range(max_edits + 2), 2)
    ]
    return _with_signatures(hits, "matched_text", unshifted, max_edits)


def _build_query_signatures(queries: DataFrame, max_edits: int) -> DataFrame:
    return _with_signatures(
        queries, "lookup_text", list(_enumerate_alignments(max_edits)), max_edits
    )


def _enumerate_alignments(max_edits: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Enumerate the possible alignments of a hit's first two intact segments within a query.

    Yields the query length minus the hit length, followed by each segment's index and shift.
    A span before, between or after the segments costs one edit per unit of change in the shift,
    and each segment skipped before the second one costs at least one edit.
    """
    shifts = range(-max_edits, max_edits + 1)
    for first, second in combinations(range(max_edits + 2), 2):
        for first_shift, second_shift, length_diff in product(shifts, repeat=3):
            edits_before = max(abs(first_shift), first)
            edits_between = max(abs(second_shift - first_shift), second - first - 1)
            if (
                edits_before + edits_between + abs(length_diff - second_shift)
                <= max_edits
            ):
                yield length_diff, first, first_shift, second, second_shift


def _with_signatures(
    rows: DataFrame, text: str, alignments: list[tuple[int, ...]], max_edits: int
) -> DataFrame:
    """Explode to one row per alignment, with a hash of the hit's street length and the two segments.

    Segments have equal length unless ``rows`` has a ``cuts`` column of boundaries, which must end
    at the hit's street length.
    """
    length_diff, first, first_shift, second, second_shift = (
        F.col("alignment")[n] for n in range(5)
    )

    def get_boundary(index: Column) -> Column:
        return (
            F.col("cuts")[index]
            if "cuts" in rows.columns
            else F.floor(F.col("street") * index / (max_edits + 2))
        )

    def get_segment(index: Column, shift: Column) -> Column:
        start = get_boundary(index)
        end = get_boundary(index + 1)
        return F.col(text).substr(
            (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    alignment_array = F.expr(
        f"array({', '.join(f'array{alignment}' for alignment in alignments)})"
    )
    signature = F.xxhash64(
        "street",
        first,
        get_segment(first, first_shift),
        second,
        get_segment(second, second_shift),
    )
    return (
        rows.repartition(shuffle_partitions(rows.sparkSession), text)
        .withColumn("own_street", F.length(text) - F.length("address_suffix"))
        .withColumn("alignment", F.explode(alignment_array))
        .withColumn("street", F.col("own_street") - length_diff)
        .where(F.col("street") == get_boundary(F.lit(max_edits + 2)))
        .select(*rows.drop("cuts").columns, signature.alias("signature"))
    )
