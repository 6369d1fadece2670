"""Pipeline that turns raw documents into a source-mixed, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All stages except the last preserve the input columns, regardless of their names. Every stage processes
text of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.llm import queries
from tallymap.llm.line_dedup import apply_line_dedup
from tallymap.llm.simhash import drop_near_duplicates
from tallymap.llm.text import word_count
from tallymap.storage.scratch import stage_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Nothing is dropped if the labels provide no training signal. Documents scoring exactly the threshold are dropped.
    Null text is scored as empty, long text is not truncated, and duplicate rows are kept or dropped together.
    Empty input produces empty output, and extra columns are preserved.
    """
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. Every row is kept, even if its text becomes empty.

    Null and empty text is unchanged, and long text is processed in full. Duplicate rows count as one
    document. Empty input produces empty output, and extra columns are preserved.
    """
    return apply_line_dedup(docs, **queries.LINE_DEDUP_OPTIONS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Null and empty texts form one group.

    Long text is fingerprinted without truncation. Duplicate rows are deduplicated, but all rows with a null ID
    are kept. Empty input produces empty output, and extra columns are preserved.
    """
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mix. Null is treated as a separate source.

    Null and empty text has zero weight, and long text is not truncated. Duplicate rows are sampled together.
    Empty input produces empty output, and extra columns are preserved.
    """
    return queries.plan_production_mix(docs, word_count(F.col("text"))).mix(
        docs, F.array("source")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``round_trips`` and ``ids``.

    Null or empty text produces no token IDs, long text is not truncated, and each duplicate row is encoded.
    Empty input produces empty output, and extra columns are dropped.
    """
    return queries.encode_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to shared storage as Parquet."""
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
