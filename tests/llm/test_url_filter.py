import math
import random
from collections import Counter
from statistics import NormalDist, mean

import pyarrow as pa
import pytest

from tallymap.llm import queries, url_filter
from tallymap.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    filter_urls,
    fit_url_model,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    frame,
    get_physical_plan,
    with_colliding_columns,
)
from tests.support import assert_rows, collect_rows, sample_data_dir

PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string()}


def random_url(rng: random.Random, is_spam: bool, domain: str) -> str:
    words = (
        ["casino", "pills", "jackpot", "w1n"]
        if is_spam
        else ["library", "garden", "museum", "recipe"]
    )
    return f"https://{rng.choice(words)}.{domain}/{rng.choice(words)}/{rng.randrange(1000)}"


def log_likelihood(
    url: str, class_urls: list[str], all_urls: list[str], order: int, min_count: int
) -> float:
    """Compute the URL's log-likelihood using the recursive definition of Witten-Bell smoothing."""

    def count_ngrams(urls: list[str]) -> Counter:
        sequences = [f"\x02{raw_url}\x03" for raw_url in urls]
        ngram_counts = Counter(
            seq[i : i + n]
            for seq in sequences
            for n in range(1, order + 2)
            for i in range(len(seq) - n + 1)
        )
        return ngram_counts + Counter({"": sum(len(seq) - 1 for seq in sequences)})

    vocabulary = {
        ngram for ngram, count in count_ngrams(all_urls).items() if count >= min_count
    }
    counts = {
        ngram: count
        for ngram, count in count_ngrams(class_urls).items()
        if ngram in vocabulary
    }
    alphabet = [ngram for ngram in vocabulary if len(ngram) == 1 and ngram != "\x02"]

    def probability(context: str, symbol: str) -> float:
        backoff_prob = (
            probability(context[1:], symbol) if context else 1 / (len(alphabet) + 1)
        )
        successor_counts = [
            counts[context + char] for char in alphabet if context + char in counts
        ]
        if not successor_counts:
            return backoff_prob
        escape_count = len(successor_counts) + counts[context] - sum(successor_counts)
        return (counts.get(context + symbol, 0) + escape_count * backoff_prob) / (
            len(successor_counts) + counts[context]
        )

    text = f"\x02{url}\x03"
    assert sum(
        probability(text[:2], symbol) for symbol in [*alphabet, "¤"]
    ) == pytest.approx(1)
    return sum(
        math.log(probability(text[max(i - order, 0) : i], text[i]))
        for i in range(1, len(text))
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "://net/": ("net", "/", "net/", BLOCK),
        "http://example.net": ("example.net", "", None, None),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://planet/": ("planet", "/", None, None),
        "http://É.org:80/fr/": ("É.org:80", "/fr/", None, None),
        "a://b.org/fr/\nc://d.net/": ("b.org", "/fr/\nc://d.net/", "org/fr/", ALLOW),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_url_rules(
        frame(spark, enumerate(cases), PAGE_COLUMNS), queries.URL_RULES
    )
    assert_rows(
        collect_rows(result_df, "url", "host", "path", "rule", "verdict"),
        [(url, *expected) for url, expected in cases.items()],
    )


@pytest.mark.parametrize("max_broadcast", [5, 200_000])
def test_likelihood_ratios_match_reference_for_any_broadcast_limit(
    spark, max_broadcast
):
    rng = random.Random(13)
    blocked, allowed = (
        sorted({random_url(rng, is_spam, "test") for _ in range(40)})
        for is_spam in (True, False)
    )
    training_data = [(0, url, BLOCK) for url in blocked * 2] + [
        (0, url, ALLOW) for url in allowed
    ]
    training_data = frame(
        spark, training_data, {**PAGE_COLUMNS, "verdict": pa.string()}
    )
    model = fit_url_model(
        training_data, order=3, min_count=3, max_broadcast=max_broadcast
    )
    urls = [
        "",
        "🙂漢",
        "https://casino.test/garden/",
        "pills/" * 9,
        blocked[0],
        allowed[0],
    ]
    rows = model.score(frame(spark, enumerate(urls), PAGE_COLUMNS)).collect()
    assert len(rows) == len(urls)
    for row in rows:
        likelihoods = [
            log_likelihood(row.url, class_urls, blocked + allowed, 3, 3)
            for class_urls in (blocked, allowed)
        ]
        assert row.ratio == pytest.approx(
            (likelihoods[0] - likelihoods[1]) / (len(row.url) + 1)
        )


def test_model_generalizes_rules_to_unlisted_hosts(spark):
    rng = random.Random(14)
    urls = [
        random_url(rng, is_spam, "a.test" if is_spam else "b.test")
        for is_spam in (True, False) * 150
    ]
    unlisted = {
        random_url(rng, is_spam, "c.test"): BLOCK if is_spam else ALLOW
        for is_spam in (True, False) * 50
    }
    edge_cases = [
        None,
        "",
        "\x02\x03",
        "https://c.test/" + "casino/" * 20_000,
        *[urls[0]] * 300,
    ]
    pages_df = with_colliding_columns(
        frame(
            spark,
            [*enumerate([*urls, *unlisted, *edge_cases]), (None, None)],
            PAGE_COLUMNS,
        ),
        "host",
        "ratio",
    )
    result_df = filter_urls(
        pages_df, [UrlRule(BLOCK, "a.test"), UrlRule(ALLOW, "b.test")]
    )
    rows = result_df.collect()
    assert len(rows) == pages_df.count() and all(
        0 <= row.block_probability <= 1 for row in rows
    )
    assert {row.url: row.verdict for row in rows if row.url in unlisted} == unlisted
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
    assert_colliding_columns_preserved(result_df)


def test_allows_all_urls_without_training_examples(spark):
    result_df = filter_urls(
        frame(spark, [(1, "https://a.test/"), (2, None)], PAGE_COLUMNS), []
    )
    assert collect_rows(result_df, "verdict", "block_probability") == [(ALLOW, 0.5)] * 2


def test_calibration_matches_log_ratio_of_normal_densities(spark):
    rng = random.Random(15)
    scores = {
        True: [rng.gauss(1, 2) for _ in range(300)],
        False: [rng.gauss(-1, 2) for _ in range(500)],
    }
    calibration_df = spark.createDataFrame(
        [(label, score) for label in scores for score in scores[label]],
        "blocked boolean, ratio double",
    )
    slope, midpoint = url_filter._fit_calibration(calibration_df)
    class_means = {label: mean(class_scores) for label, class_scores in scores.items()}
    pooled_std = math.sqrt(
        mean(
            (score - class_means[label]) ** 2
            for label in scores
            for score in scores[label]
        )
    )
    for ratio in (-3, 0, 2.5):
        blocked_pdf, allowed_pdf = (
            NormalDist(mu, pooled_std).pdf(ratio) for mu in class_means.values()
        )
        assert slope * (ratio - midpoint) == pytest.approx(
            math.log(blocked_pdf / allowed_pdf)
        )
    assert url_filter._fit_calibration(
        calibration_df.selectExpr("hash(ratio) > 0 AS blocked", "ratio")
    ) == (0, 0)


def test_path_rule_does_not_block_entire_site(spark):
    rows = queries.url_verdicts(spark, sample_data_dir("sf0.1")).collect()
    verdict_counts = Counter(
        (row.path.startswith("/de/"), row.verdict)
        for row in rows
        if row.host.endswith(".example.com")
    )
    assert verdict_counts[True, BLOCK] > 50 and verdict_counts[True, ALLOW] == 0
    assert verdict_counts[False, BLOCK] <= 0.05 * verdict_counts[False, ALLOW]
