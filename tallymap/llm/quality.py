"""Heuristic quality filter that compiles threshold rules into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. No shuffle is required.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.frames import with_struct_fields
from tallymap.llm.text import WORD_PATTERN, let, text_or_empty, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most frequent function words of English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset("""
    the of and to a in is that for it was on as with be by are this at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que pour est par dans qui pas sur au avec
    el y los del se las por su con no una para es al lo
    o e do da em um com não uma os
    """.split())

# Ratio metrics available to rules, mapped to their (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNT_COLUMNS = list(
    dict.fromkeys(count for pair in RATIOS.values() for count in reversed(pair))
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower and upper bounds for a count or ratio metric."""

    measure: str
    least: float = 0
    most: float = float("inf")

    def __post_init__(self):
        if self.measure not in (*COUNT_COLUMNS, *RATIOS):
            raise ValueError(f"unknown measure {self.measure!r}")


BASE_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("repeat_word_ratio", most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("stop_word_ratio", least=0.05),
    QualityRule("exclamations_per_word", most=0.3),
    QualityRule("duplicate_line_ratio", most=0.3),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate ``rules`` on ``text`` and add ``COUNT_COLUMNS``, ``failed_rules`` (metric names) and ``kept``.

    Null text is treated as empty, and a ratio is 0 if there are no words or lines. Rows are evaluated independently,
    so duplicates get the same result. Text is never truncated, and the cost is O(n log n) in its word count.
    Thresholds are inclusive. Empty input returns no rows, and all other columns pass through.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = [
            F.when(
                ~_compute_metric(counts, rule.measure).between(rule.least, rule.most),
                rule.measure,
            )
            for rule in rules
        ]
        return let(
            F.array_compact(F.array(*violations).cast("array<string>")),
            lambda failed_rules: F.struct(
                *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
                failed_rules.alias("failed_rules"),
                (F.size(failed_rules) == 0).alias("kept"),
            ),
        )

    return with_struct_fields(
        docs, let(_compute_text_counts(text_or_empty(), stop_words), evaluate_rules)
    )


def _compute_metric(counts: Column, name: str) -> Column:
    if name not in RATIOS:
        return counts[name]
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(parsed: Column) -> Column:
        tokens, lines = parsed["tokens"], parsed["lines"]
        return F.struct(
            F.size(tokens).alias("n_words"),
            F.length(F.concat_ws("", tokens)).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            F.size(
                F.filter(tokens, lambda token: token.isin(stop_word_variants))
            ).alias("n_stop_words"),
            _count_repeated_words(tokens).alias("n_repeat_words"),
            F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))).alias(
                "n_bullet_lines"
            ),
            F.size(F.filter(lines, _ends_in_ellipsis)).alias("n_ellipsis_lines"),
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.struct(words(text).alias("tokens"), non_blank_lines.alias("lines")),
        build_counts,
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by any n-gram of ``REPEAT_WINDOW`` words that occurs more than once."""
    all_ngrams = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (REPEAT_WINDOW - 1)),
        lambda start: F.concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW)),
    )

    def count_covered(ngrams: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, let(_repeated_positions(ngrams), _count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(tokens) > REPEAT_WINDOW, let(all_ngrams, count_covered)
    ).otherwise(0)


def _repeated_positions(ngrams: Column) -> Column:
    """Return the positions of all duplicated n-grams in ascending order. Sorting makes duplicates adjacent."""

    def find_duplicate_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                F.get(sorted_entries, i - 1)["text"],
                F.get(sorted_entries, i + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["position"])

    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("text"), i.alias("position"))
    )
    return let(F.sort_array(indexed_ngrams), find_duplicate_positions)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted positions ``starts``, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
