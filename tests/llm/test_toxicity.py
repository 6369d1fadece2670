import math
import random
import statistics
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tallymap.llm import queries, toxicity, toxicity_features
from tallymap.llm.toxicity import fit_toxicity
from tallymap.llm.toxicity_features import (
    FEATURES,
    LEETSPEAK_MAP,
    SECOND_PERSON_PRONOUNS,
    extract_dense_features,
    learn_lexicons,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    frame,
    prose,
    sample_rows,
    with_colliding_columns,
)
from tests.support import sample_data_dir

# The insults are made up for the test.
INSULTS = ["grobnik", "snorfle", "blatwurst", "zonko"]
LABEL_COLUMNS = {"doc_id": pa.int64(), "toxic": pa.int32()}


def random_comment(rng: random.Random, is_toxic: bool) -> str:
    words = prose(rng, rng.randrange(10, 120)).split() + rng.choices(
        INSULTS, k=rng.randint(2, 4) * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [(doc_id, random_comment(rng, doc_id % 5 == 0)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(401)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (999, 1),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [*rows, rows[0], (400, None), (None, "no id")])
    )
    return fit_toxicity(
        docs_df,
        frame(spark, [*labels[:400], (400, 0), *labels[401:]], LABEL_COLUMNS),
        n_trees=8,
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(6)
    docs_df = documents(
        spark, [(doc_id, random_comment(rng, doc_id % 2 == 1)) for doc_id in range(200)]
    )
    assert all(
        (row.score >= 0.7) == row.doc_id % 2 for row in model.score(docs_df).collect()
    )
    assert sorted(
        row.doc_id for row in model.drop_toxic(docs_df, 0.7).collect()
    ) == list(range(0, 200, 2))


def test_features_capture_second_person_capitals_and_obfuscation(spark, model):
    docs_df = documents(
        spark, [(1, "YOU gr0bn1k!! one two three four five six seven S.N.O.R.F.L.E?")]
    )
    actual = dict(
        zip(
            FEATURES,
            docs_df.select(
                extract_dense_features(
                    docs_df, F.col("text"), [model.lexicon], F.lit(0)
                )
            ).first()[0],
        )
    )
    expected = {
        "sure_word_hits": 2,
        "sure_word_density": 0.2,
        "second_person_density": 0.1,
        "second_person_proximity": 0.1,
        "capitals_rate": 0.2,
        "punctuation_rate": 0.3,
        "obfuscation_rate": 0.2,
        "obfuscated_hits": 2,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    rng = random.Random(7)
    long_toxic_text = prose(rng, 100_000) + " " + " ".join(rng.choices(INSULTS, k=5000))
    scored_df = model.score(
        with_colliding_columns(
            documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_toxic_text)]),
            "score",
        )
    )
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.7) == (row.doc_id is None)
        for row in scored_df.collect()
    )
    assert_colliding_columns_preserved(scored_df)
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "values", [[], [0, 0, 0], [1, 1, 1], [1, 0, 0], [1] * 40 + [0] * 2]
)
def test_insufficient_labels_warn_and_drop_no_documents(spark, values):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(42)])
    with pytest.warns(UserWarning, match="no toxicity model"):
        unfitted_model = fit_toxicity(
            docs_df, frame(spark, enumerate(values), LABEL_COLUMNS), n_trees=2
        )
    assert {
        (row.score, row.fitted) for row in unfitted_model.score(docs_df).collect()
    } == {(0.0, False)}
    assert unfitted_model.drop_toxic(docs_df, 0.7).count() == 42


def test_two_toxic_labels_are_enough_to_train(spark):
    rng = random.Random(8)
    docs_df = documents(
        spark,
        [
            (n, prose(rng, 20).upper() if n % 10 == 0 else prose(rng, 20))
            for n in range(40)
        ],
    )
    model = fit_toxicity(
        docs_df,
        frame(spark, [(n, int(n % 10 == 0)) for n in range(12)], LABEL_COLUMNS),
        n_trees=2,
    )
    assert all(
        row.fitted and (row.score >= 0.7) == (row.doc_id % 10 == 0)
        for row in model.score(docs_df).collect()
    )


def spellings(written: str) -> tuple[str, str, bool]:
    """Return a token's normalized form for lexicon lookup, its stem, and whether it is obfuscated."""
    word = written.lower().strip(toxicity_features._EDGE_PUNCTUATION)
    if is_obfuscated := bool(regex.search(r"\p{L}[0-9@$!*._-]+\p{L}", word)):
        word = regex.sub("[*._-]", "", word).translate(str.maketrans(LEETSPEAK_MAP))
    return word, f"{word[:5]} ", is_obfuscated


def random_varied_comment(rng: random.Random, is_toxic: bool) -> str:
    extra_tokens = [
        "You",
        "your,",
        "GR0BN1K!",
        "z.o.n.k.o",
        "snorfled?!",
        "b2b",
        "«mild»",
    ]
    words = random_comment(rng, is_toxic).split() + rng.choices(
        extra_tokens, [2, 2, *[0.1 + is_toxic] * 4, 0.3 + 9 * is_toxic], k=3
    )
    return " ".join(rng.sample(words, len(words)))


def test_lexicons_and_features_match_python_reference(spark):
    rng = random.Random(9)
    rows = [
        (random_varied_comment(rng, n % 5 == 0), int(n % 5 == 0), n % 2)
        for n in range(300)
    ]
    examples_df = spark.createDataFrame(rows, "text string, label int, fold int")
    for fold, lexicon in enumerate(learn_lexicons(examples_df, 2)):
        labels_by_term, expected_lexicon = defaultdict(list), {}
        for text, label, _ in (row for row in rows if row[2] != fold):
            for term in {term for word in text.split() for term in spellings(word)[:2]}:
                labels_by_term[term].append(label)
        for term, labels in labels_by_term.items():
            toxic_rate = sum(labels) / len(labels)
            evidence = sum(
                math.log(toxic_rate / 0.2 if label else (1 - toxic_rate) / 0.8)
                for label in labels
            )
            if sum(labels) > 1 and evidence >= 4 and toxic_rate >= 0.2 + 0.4 * 0.8:
                is_high_confidence = evidence >= 10 and toxic_rate >= 0.2 + 0.8 * 0.8
                expected_lexicon[term] = 2 * term.endswith(" ") + (
                    not is_high_confidence
                ), round(math.log1p(evidence), 9)
        assert (
            dict(
                zip(
                    lexicon.terms.to_pylist(),
                    zip(lexicon.tiers, lexicon.evidence.round(9)),
                )
            )
            == expected_lexicon
        )
    assert {tier for tier, _ in expected_lexicon.values()} == {0, 1, 2, 3}

    for text, actual in examples_df.select(
        "text", extract_dense_features(examples_df, F.col("text"), [lexicon], F.lit(0))
    ).collect():
        raw_tokens = text.split()
        words = list(map(spellings, raw_tokens))
        word_matches = [
            [expected_lexicon[term] for term in word[:2] if term in expected_lexicon]
            for word in words
        ]
        is_second_person = [word in SECOND_PERSON_PRONOUNS for word, _, _ in words]
        hits = [
            sum(
                any(tier == match_tier for match_tier, _ in matches)
                for matches in word_matches
            )
            for tier in range(4)
        ]
        totals = [
            sum(
                max(weight for _, weight in matches)
                for matches in word_matches
                if matches
            ),
            sum(is_second_person),
            sum(
                any(is_second_person[max(i - 4, 0) : i + 5])
                for i, matches in enumerate(word_matches)
                if matches
            ),
            sum(map(str.isupper, raw_tokens)),
            text.count("!") + text.count("?"),
            sum(is_obfuscated for _, _, is_obfuscated in words),
        ]
        expected = [
            value for count in hits for value in (count, count / len(words))
        ] + [total / len(words) for total in totals]
        assert actual == pytest.approx(
            [
                *expected,
                sum(word[2] for word, matches in zip(words, word_matches) if matches),
            ]
        )


def test_calibration_matches_isotonic_regression(spark):
    rng = random.Random(10)
    points = [
        (score / 20, int(rng.random() < score / 20))
        for score in range(20)
        for _ in range(rng.randint(1, 6))
    ]
    calibration = toxicity._calibrate(
        spark.createDataFrame(points, "raw double, label int").repartition(3)
    )
    raw_scores = sorted({score for score, _ in points})

    def mean_label(low: float, high: float) -> float:
        return statistics.mean(label for score, label in points if low <= score <= high)

    expected = [
        max(
            min(mean_label(low, high) for high in raw_scores[i:])
            for low in raw_scores[: i + 1]
        )
        for i in range(len(raw_scores))
    ]
    assert [calibration.predict(score) for score in raw_scores] == pytest.approx(
        expected
    )


def test_query_is_accurate_on_held_out_labels(spark, tmp_path):
    labels = dict(sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_data_dir('sf0.1')}/documents.parquet"
    )

    rows = [
        row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in labels
    ]
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    toxic_rows, clean_rows = (
        [row for row in rows if row.held_out and labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert sum(row.predicted for row in toxic_rows) >= 0.85 * len(toxic_rows)
    assert sum(row.predicted for row in clean_rows) <= 0.01 * len(clean_rows)
    assert sum(row.score for row in toxic_rows + clean_rows) == pytest.approx(
        len(toxic_rows), rel=0.15
    )
