import random
from collections import Counter

import pytest

import corpus_pipeline
from tallymap.llm import queries
from tallymap.storage.scratch import stage_table
from tests.llm.support import prose, sample_rows, with_colliding_columns, split_words
from tests.support import sample_data_dir

QUERIES = [
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.toxicity_scores,
    queries.encoded_documents,
    queries.embedding_groups,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.deduplicated_substrings,
    queries.token_counts,
    queries.whitened_embeddings,
    queries.phrase_collocations,
    queries.secret_spans,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_each_stage_processes_previous_stage_output(spark, bpe_model):
    data_dir = sample_data_dir("sf0.01")
    docs_df = queries.read_corpus(spark, data_dir)
    edge_case_rows = [
        (None, None, None, None, None),
        (5000, None, None, None, None),
        *[(5001, "twice", "en", None, 5)] * 2,
    ]
    docs_df = with_colliding_columns(
        docs_df.union(spark.createDataFrame(edge_case_rows, docs_df.schema)),
        "score",
        "copies",
        "n_lines",
        "ids",
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage_table(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    input_rows, non_toxic, line_deduped, doc_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    labels = dict(sample_rows("sf0.01", "labels", "doc_id", "toxic"))
    dropped_by_label = Counter(
        labels.get(row.doc_id) for row in set(input_rows) - set(non_toxic)
    )
    assert (
        set(non_toxic) < set(input_rows)
        and dropped_by_label[1] >= 0.7 * sum(labels.values())
        and dropped_by_label[0] <= 3
    )

    assert Counter(row.doc_id for row in line_deduped) == Counter(
        row.doc_id for row in non_toxic
    )
    line_counts = Counter(
        line
        for row in line_deduped
        for line in set((row.text or "").split("\n"))
        if len(line.strip()) >= 20
    )
    assert max(line_counts.values()) <= 2 and all(
        row.n_chars == len(row.text) for row in line_deduped if row.text
    )

    texts = [row.text or "" for row in doc_deduped if row.doc_id is not None]
    assert set(doc_deduped) < set(line_deduped) and len(texts) == len(set(texts))

    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (doc_deduped, mixed)
    ]
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) == 2
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)

    processor = bpe_model.processor()
    expected = Counter(
        (row.doc_id, tuple(processor.encode(row.text or ""))) for row in mixed
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded) == expected


def test_long_document_passes_all_stages_intact_without_labels(
    spark, empty_corpus_dir, bpe_model
):
    long_text = prose(random.Random(1), 150_000)
    rows = [
        (1, long_text, "en", "books", len(long_text)),
        (2, long_text, "en", "books", len(long_text)),
        (3, None, None, None, None),
    ]
    docs_df = spark.createDataFrame(
        rows, queries.read_corpus(spark, empty_corpus_dir).schema
    )
    with pytest.warns(UserWarning, match="no toxicity model"):
        for _, stage in corpus_pipeline.STAGES:
            docs_df = stage_table(stage(spark, docs_df, empty_corpus_dir))
    assert {(row.doc_id, tuple(row.ids)) for row in docs_df.collect()} == {
        (1, tuple(bpe_model.processor().encode(long_text)))
    }
