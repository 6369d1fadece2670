"""Corpus queries that run each operator with its production parameters, given a SparkSession and a data directory."""

import json
from collections.abc import Callable, Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.llm import pieces
from tallymap.llm.collocations import (
    select_top_collocations,
    find_frequent_phrases,
    score_collocations,
)
from tallymap.llm.embedding_dedup import group_similar_vectors
from tallymap.llm.frames import create_local_dataframe, lookup_join
from tallymap.llm.line_dedup import deduplicate_lines
from tallymap.llm.mixing import MixPlan, Source, plan_mix
from tallymap.llm.piece_model import PieceModel
from tallymap.llm.quality import BASE_RULES, apply_quality_rules
from tallymap.llm.secret_scan import DETECTORS, EXAMPLE, LIVE, REUSED, scan_secrets
from tallymap.llm.simhash import group_near_duplicates
from tallymap.llm.substring_dedup import remove_repeated_substrings
from tallymap.llm.text import word_count
from tallymap.llm.token_counts import count_tokens
from tallymap.llm.toxicity import ToxicityModel, fit_toxicity
from tallymap.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tallymap.llm.whitening import Whitening, fit_whitening
from tallymap.operators.joins import broadcast_if_small
from tallymap.sources.tables import table_path
from tallymap.storage.scratch import stage_table

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
LINE_DEDUP_OPTIONS = {"min_chars": 20, "min_docs": 3, "keep": "last"}
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "max_distance": 2}
# Scale (steps per unit) and offset used to quantize embedding values to integers.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(read_corpus(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of later documents, and hash the remaining text."""
    deduplicated = deduplicate_lines(read_corpus(spark, data_dir), **LINE_DEDUP_OPTIONS)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, with its source's size and target."""
    word_counts = read_corpus(spark, data_dir).select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    word_counts = stage_table(word_counts, "word-counts")
    plan = plan_production_mix(word_counts, F.col("size"))
    quotas = [
        (source, size, plan.targets[source]) for source, size in plan.sizes.items()
    ]
    quotas = broadcast_if_small(
        create_local_dataframe(
            spark, quotas, "key string, source_size bigint, target double"
        )
    )
    selected = lookup_join(
        plan.select(word_counts, F.array("source")), F.col("source"), quotas, "quota"
    )
    n_sampled = F.col("copies") * F.col("size")
    return selected.select(
        "doc_id",
        "size",
        "quota.source_size",
        "quota.target",
        n_sampled.alias("taken"),
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_corpus(spark, data_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = train_toxicity_model(docs, data_dir).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "fitted",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_corpus(read_corpus(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of near duplicates with the same label, its group, and the audited recall."""
    groups, recall = group_similar_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.98
    )
    return groups.withColumn("audited_recall", F.lit(recall).cast("double"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its longest matching rule, falling back to the character model."""
    classified = filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_corpus(spark, data_dir), **NEAR_DEDUP_OPTIONS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in substrings of 50+ bytes that repeat an earlier document, and hash the rest."""
    return remove_repeated_substrings(
        read_corpus(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir).select("doc_id", "text"),
        PieceModel.read(TOKENIZER_FILE),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 32 whitened components of each quantized embedding, one per row, with fit metrics.

    ``deviation`` is the vector's exact squared distance from the mean, times the square of the count ``n``, or null on
    64-bit overflow. Vectors are dropped if any value is null, non-finite or too large to quantize to 64 bits.
    """
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * GRID_STEPS) + GRID_OFFSET
    )
    in_range = F.forall("embedding", lambda x: F.abs(x) < 2.0**62 / GRID_STEPS)
    vectors = (
        read_corpus(spark, data_dir, "embeddings")
        .where(in_range)
        .select("vec_id", quantized.alias("embedding"))
    )
    vectors = stage_table(vectors, "grid-vectors")
    whitening = fit_whitening(vectors, max_components=32)
    valid_vectors = vectors.where(F.size("embedding") == whitening.dimension)
    whitened = whitening.transform(valid_vectors).select(
        "vec_id",
        "whitened",
        _scaled_squared_deviation(valid_vectors, whitening).alias("deviation"),
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitening.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(whitening.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(whitening.identity_error(valid_vectors)).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of two to four words that occur 30+ times."""
    phrases = find_frequent_phrases(
        read_corpus(spark, data_dir), min_count=30, max_words=4
    )
    renames = {"count": "a", "left_count": "l", "right_count": "r", "total_words": "n"}
    ranked = select_top_collocations(
        score_collocations(phrases, absorbing_percent=80), 2000
    ).withColumnsRenamed(renames)
    return ranked.select(
        F.col("group").alias("lang"),
        F.col("rank").cast("long"),
        "phrase",
        *renames.values(),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and widely copied examples."""

    def count_secrets(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("secrets", predicate)).cast("long")

    def count_by_kind(kind: str) -> Column:
        return count_secrets(lambda secret: secret["kind"] == kind).alias(f"n_{kind}")

    def build_span(secret: Column) -> Column:
        """Build a sortable span. Base spans cover the full match, so an assignment's span starts at its name."""
        start = F.when(secret["base"], secret["match_start"]).otherwise(secret["start"])
        rank = F.array_position(
            F.lit([detector.kind for detector in DETECTORS]), secret["kind"]
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            *(secret[key].alias(key) for key in ("kind", "end")),
        )

    def format_spans(secrets: Column | str) -> Column:
        spans = F.sort_array(F.transform(secrets, build_span))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_by_kind(detector.kind) for detector in DETECTORS if detector.base),
        F.sha2(
            format_spans(F.filter("secrets", lambda secret: secret["base"])), 256
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(lambda secret: secret["verdict"].isin(LIVE, REUSED)).alias(
            "n_live"
        ),
        count_secrets(lambda secret: secret["verdict"] == EXAMPLE).alias("n_examples"),
    )


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on two thirds of the labels in ``data_dir``, holding out the rest for evaluation."""
    return fit_toxicity(
        docs, read_corpus(docs.sparkSession, data_dir, "labels").where(~_is_held_out())
    )


def plan_production_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Plan a mix with a budget of 1.5 times the corpus size and at most two epochs per source."""
    return plan_mix(
        docs, F.array("source"), size, _alternating_weights, budget=1.5, max_epochs=2
    )


def encode_corpus(docs: DataFrame) -> DataFrame:
    return pieces.encode(docs, PieceModel.read(TOKENIZER_FILE)).select(
        "doc_id", "n_tokens", "round_trips", "ids"
    )


def _scaled_squared_deviation(vectors: DataFrame, whitening: Whitening) -> Column:
    """Sum (n * x - S)² over all dimensions, where S is the exact sum of x, avoiding needless intermediate overflow."""
    totals = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(19,0)")))
    )
    means = [
        divmod(int(total), whitening.count) for _, total in sorted(totals.collect())
    ]
    means = F.from_json(F.lit(json.dumps(means)), "array<array<bigint>>")

    def compute_deviation(value: Column, mean: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.try_subtract(value, mean[0]), F.lit(whitening.count)),
            mean[1],
        )

    deviations = F.zip_with("embedding", means, compute_deviation)
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def _alternating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    return dict(zip(sources, cycle((5, 2, 1))))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
