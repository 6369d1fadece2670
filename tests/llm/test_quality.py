import random
from collections import Counter

import pytest

from tallymap.llm import queries, queries_sql
from tallymap.llm.quality import QualityRule, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    get_physical_plan,
    prose,
    sample_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows, collect_rows, sample_data_dir


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t"], [9, 2, 2, 1], k=size))
        for size in range(60)
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, prose(rng, 40_000) * 2, "x " * 50_000]
        )
    )
    result_df = apply_quality_rules(documents(spark, rows))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_rows(
        collect_rows(result_df, *columns),
        [(doc_id, *counted(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_violating_text(spark):
    rng = random.Random(2)
    lines = [prose(rng, 6) for _ in range(10)]
    text_by_rule = {
        None: "\n".join(lines),
        "n_words": "the short remark",
        "repeat_word_ratio": " ".join(lines * 2),
        "mean_word_length": " ".join(lines) + " " + "z" * 900,
        "symbols_per_word": " ".join(lines).replace("ka", "k#"),
        "stop_word_ratio": " ".join(f"item{i}" for i in range(30)),
        "exclamations_per_word": "!!! ".join(lines),
        "duplicate_line_ratio": "\nmenu\n".join(lines),
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "… \n".join(lines),
    }
    result_df = apply_quality_rules(documents(spark, enumerate(text_by_rule.values())))
    expected = [
        (doc_id, rule is None, [rule] if rule else [])
        for doc_id, rule in enumerate(text_by_rule)
    ]
    assert_rows(collect_rows(result_df, "doc_id", "kept", "failed_rules"), expected)


def test_thresholds_are_inclusive_and_rules_are_configurable(spark):
    docs_df = documents(
        spark, [(1, "a b"), (2, "a b c"), (None, "a b c d"), (2, "a b c")]
    )
    result_df = apply_quality_rules(docs_df, [QualityRule("n_words", least=3, most=3)])
    assert_rows(
        collect_rows(result_df, "doc_id", "kept"),
        [(1, False), (2, True), (2, True), (None, False)],
    )
    assert all(
        row.kept for row in apply_quality_rules(docs_df, [], stop_words=()).collect()
    )
    with pytest.raises(ValueError):
        QualityRule("n_adjectives")


def test_other_columns_pass_through(spark):
    assert_colliding_columns_preserved(
        apply_quality_rules(
            with_colliding_columns(documents(spark, [(1, "a")]), "kept", "n_words")
        )
    )


def test_query_matches_sql_without_shuffle_or_python_udfs(spark, corpus_dir):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Exchange", "Python", "Generate")
    )
    assert_matches_sql(verdicts_df, queries_sql.QUALITY_VERDICTS, corpus_dir)


def test_verdicts_agree_with_quality_labels(spark):
    labels = dict(sample_rows("sf0.01", "labels", "doc_id", "quality"))
    rows = [
        row
        for row in queries.quality_verdicts(spark, sample_data_dir("sf0.01")).collect()
        if row.doc_id in labels
    ]
    high_quality_kept = [
        row.kept for row in rows if labels[row.doc_id] and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if not labels[row.doc_id]]
    assert sum(high_quality_kept) >= 0.97 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)
