"""Collocation extraction: find strongly associated words using exact counts of all frequent n-grams.

Most n-grams are rare, and shuffling them as text would move many times the corpus size, so counting takes two
passes. The first shuffles five bytes per n-gram into Misra-Gries summaries (``heavy_hitters``), which have no false
negatives. The second shuffles only the candidates as text and counts them exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.heavy_hitters import HeavyHitterSearch
from tallymap.llm.ngrams import Tokenizer
from tallymap.llm.text import text_or_empty
from tallymap.operators.joins import join_by_key
from tallymap.operators.ranking import top_n_per_group
from tallymap.session import shuffle_partitions
from tallymap.storage.scratch import stage_table

# Punctuation and line breaks that a phrase cannot span.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN_GROUP = "und"
SCORE_SCALE = 1_000_000

_TYPICAL_WORD_BYTES = 6


def find_frequent_phrases(
    docs: DataFrame,
    by: str | None = "lang",
    min_count: int = 30,
    max_words: int = 4,
    breaks: str = PHRASE_DELIMITERS,
    window_bytes: int = 2 << 20,
    task_counters: int = 2 << 20,
    fan_out: int = 1024,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Find all phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``group``, ``phrase`` and an exact ``count``, including overlapping occurrences. The empty phrase holds
    the group's total word count, if that reaches ``min_count``.

    Texts are grouped by the column ``by``; the group is ``und`` if the value is null or ``by`` is None. A-Z are
    lowercased and words are split on spaces and tabs. Phrases never span a line feed or any of the ASCII
    delimiters in ``breaks``.

    Null and empty texts have no words, and empty input returns no rows. Texts are never truncated, duplicate rows
    are counted separately, and other columns are ignored. The last four parameters only affect performance.
    """
    if min_count < 1 or max_words < 1 or not breaks.isascii():
        raise ValueError(
            "min_count and max_words must be positive, and breaks must be ASCII"
        )
    group = F.coalesce(
        F.col(by).cast("string") if by else F.lit(None), F.lit(UNKNOWN_GROUP)
    )
    texts = docs.select(
        group.cast("binary").alias("group"),
        text_or_empty().cast("binary").alias("text"),
    )
    estimated_ngrams = (
        max_words
        * (texts.agg(F.sum(F.length("text"))).first()[0] or 0)
        / _TYPICAL_WORD_BYTES
    )
    n_partitions = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(estimated_ngrams / min_count / task_counters),
    )
    tokenizer = Tokenizer(breaks, max_words, window_bytes)
    search = HeavyHitterSearch(min_count, n_partitions, fan_out)

    candidates = search.candidates(
        texts,
        lambda batches: (window.hashes() for window in tokenizer.windows(batches)),
    )
    candidate_filter = search.screen(candidates, max_filter_bytes)
    partial_counts = texts.mapInArrow(
        lambda batches: (
            counts
            for window in tokenizer.windows(batches)
            for counts in window.count(candidate_filter)
        ),
        "group binary, phrase binary, count bigint",
    )
    grouped = partial_counts.groupBy(
        *(F.col(name).cast("string").alias(name) for name in ("group", "phrase"))
    )
    return stage_table(
        grouped.agg(F.sum("count").alias("count")).where(F.col("count") >= min_count),
        "phrases",
    )


def score_collocations(phrases: DataFrame, absorbing_percent: int = 80) -> DataFrame:
    """Score the multi-word phrases returned by ``find_frequent_phrases``.

    Each two-way split of a phrase has a ``left_count`` and a ``right_count``. ``score`` is the minimum Dice coefficient
    ``2 * count / (left_count + right_count)`` over all splits, in integer millionths; ties use the first split.
    A phrase is ``absorbed`` if a longer frequent phrase accounts for at least ``absorbing_percent`` of its occurrences.
    ``total_words`` is the group's word count. All arithmetic is exact.
    """
    words = F.split("phrase", " ")
    count = F.col("count")
    candidates = phrases.where(F.col("phrase").contains(" "))
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    for side, n_words in (
        ("left", F.col("cut")),
        ("right", F.col("cut") - F.size(words)),
    ):
        parts = phrases.select(
            "group", F.col("phrase").alias("part"), count.alias(f"{side}_count")
        )
        splits = join_by_key(
            splits.withColumn("part", _phrase_prefix_or_suffix(n_words)),
            parts,
            ["group", "part"],
        )
    score = F.call_function(
        "div",
        _to_decimal(count) * (2 * SCORE_SCALE),
        _to_decimal(F.col("left_count")) + F.col("right_count"),
    )
    min_score_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    )
    scored = splits.groupBy("group", "phrase", "count").agg(
        min_score_split.alias("weakest")
    )

    # Checking one-word extensions is enough, since longer extensions cannot be more frequent.
    subphrase = F.explode(
        F.array(
            _phrase_prefix_or_suffix(F.size(words) - 1),
            _phrase_prefix_or_suffix(1 - F.size(words)),
        )
    )
    extensions = candidates.select("group", subphrase.alias("phrase"), count).groupBy(
        "group", "phrase"
    )
    scored = scored.join(
        extensions.agg(F.max(count).alias("longer")), ["group", "phrase"], "left"
    )
    is_absorbed = F.coalesce(
        _to_decimal(F.col("longer")) * 100 >= _to_decimal(count) * absorbing_percent,
        F.lit(False),
    )
    group_totals = phrases.where(F.col("phrase") == "").select(
        "group", count.alias("total_words")
    )
    return join_by_key(scored, group_totals, ["group"]).select(
        "group",
        "phrase",
        "count",
        "weakest.*",
        "total_words",
        is_absorbed.alias("absorbed"),
    )


def select_top_collocations(scored: DataFrame, top_n: int) -> DataFrame:
    """Return each group's ``top_n`` non-absorbed phrases and their ``rank`` by score, then count, then byte order."""
    order_by = [F.desc("score"), F.desc("count"), "phrase"]
    unabsorbed = stage_table(
        scored.where(~F.col("absorbed")).drop("absorbed"), "collocations"
    )
    return top_n_per_group(unabsorbed, ["group"], order_by, top_n, "rank")


def _phrase_prefix_or_suffix(n_words: Column) -> Column:
    """Return the first ``n_words`` words of ``phrase``, or the last ones if ``n_words`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")
