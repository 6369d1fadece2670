"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned from the same labels as the trees, so both are cross-fitted to avoid label leakage.
Training features use out-of-fold lexicons, and the calibration is fitted on out-of-fold predictions.
Scoring is a projection that averages the tree models' predictions and applies the calibration.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.llm.frames import unused_column_name
from tallymap.llm.text import text_or_empty
from tallymap.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    learn_lexicons,
)
from tallymap.session import run_concurrently
from tallymap.storage.scratch import stage_table

_LEXICON_FOLDS = 6
_TREE_FOLDS = 3
_MIN_LEAF_ROWS = 5
# Blend in a small fraction of the raw score to preserve ranking where the calibration curve is flat.
_RAW_SCORE_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. If ``boosters`` is empty, the model is unfitted and flags no documents."""

    lexicon: Lexicon | None = None
    boosters: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity probability ``score`` for each ``text``, and a ``fitted`` flag for the model.

        An unfitted model scores every row 0. Null text is treated as empty, and text is never truncated. Identical
        texts get identical scores, empty input gives empty output, and all other columns pass through.
        """
        docs = docs.withColumn("fitted", F.lit(bool(self.boosters)))
        if not self.boosters:
            return docs.withColumn("score", F.lit(0.0))
        features = extract_dense_features(
            docs, text_or_empty(), [self.lexicon], F.lit(0)
        )
        featurized = docs.select(
            F.struct("*").alias("row"), array_to_vector(features).alias("features")
        )
        scored = self.calibration.transform(_with_raw_score(featurized, self.boosters))
        score = (1 - _RAW_SCORE_WEIGHT) * F.col(
            "prediction"
        ) + _RAW_SCORE_WEIGHT * F.col("raw")
        temp_col = unused_column_name(docs)
        return (
            scored.select("row.*", score.alias(temp_col))
            .withColumn("score", F.col(temp_col))
            .drop(temp_col)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.where(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_trees: int = 20,
    depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined to ``labels`` on ``doc_id``, with ``toxic`` (1 or 0) as the target.

    At most ``max_examples`` labelled documents are sampled by a seeded hash. Labels with a null id or value are
    ignored. Texts are deduplicated, and conflicting labels resolve to toxic. Scores depend only on the text.

    Training requires at least two texts per class. With fewer, or if the model would classify every text as toxic,
    this warns and returns an unfitted model.
    """
    sampled_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_examples)
    )
    examples = stage_table(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "text")),
        "toxicity-examples",
    )
    minority_count = min(
        examples.agg(
            F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
        ).first()
    )
    if minority_count < 2:
        return _fallback_model("the labels need two toxic and two clean texts at least")
    examples = _with_stratified_folds(examples)
    n_folds = min(minority_count, _TREE_FOLDS)
    tree_fold = F.col("fold") % n_folds

    *fold_lexicons, lexicon = learn_lexicons(examples, _LEXICON_FOLDS)
    features = extract_dense_features(
        examples, F.col("text"), fold_lexicons, F.col("fold")
    )
    training = stage_table(
        examples.select("label", "fold", features.alias("features")),
        "toxicity-features",
    )
    # The bounded sample fits in one partition. Sorting it makes training independent of input partitioning.
    training = training.coalesce(1).sortWithinPartitions("features", "label", "fold")
    training = training.withColumn("features", array_to_vector("features"))

    def fit_booster(fold: int) -> GBTClassificationModel:
        min_leaf_rows = min(_MIN_LEAF_ROWS, minority_count // 2)
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            minInstancesPerNode=min_leaf_rows,
            maxBins=64,
            seed=seed,
        )
        return gbt.setCheckpointInterval(-1).fit(training.where(tree_fold != fold))

    boosters = run_concurrently(
        docs.sparkSession, [partial(fit_booster, fold) for fold in range(n_folds)]
    )
    oof_scores = [
        _with_raw_score(training.where(tree_fold == fold), [booster])
        for fold, booster in enumerate(boosters)
    ]
    calibration = _calibrate(reduce(DataFrame.union, oof_scores))
    if calibration.predictions[0] > 0.5:
        return _fallback_model("the labels do not show what a clean text looks like")
    return ToxicityModel(lexicon, boosters, calibration)


def _fallback_model(reason: str) -> ToxicityModel:
    warnings.warn(
        f"no toxicity model was fitted, so every document passes: {reason}",
        stacklevel=3,
    )
    return ToxicityModel()


def _with_stratified_folds(examples: DataFrame) -> DataFrame:
    """Assign folds round-robin within each class, so the minority class is spread evenly across folds."""
    index_in_class = (
        F.row_number().over(Window.partitionBy("label").orderBy("draw")) - 1
    )
    # Small enough to broadcast: one narrow row per example in the bounded sample.
    folds = (
        examples.select("label", "draw")
        .distinct()
        .withColumn("fold", index_in_class % _LEXICON_FOLDS)
    )
    return examples.join(F.broadcast(folds), ["label", "draw"])


def _calibrate(oof_scores: DataFrame) -> IsotonicRegressionModel:
    return IsotonicRegression(featuresCol="raw").fit(oof_scores)


def _with_raw_score(
    df: DataFrame, boosters: Sequence[GBTClassificationModel]
) -> DataFrame:
    scored = df.withColumn("raw", F.lit(0.0))
    for booster in boosters:
        contribution = vector_to_array("probability")[1] / len(boosters)
        scored = booster.transform(scored).select(
            *df.columns, (F.col("raw") + contribution).alias("raw")
        )
    return scored
