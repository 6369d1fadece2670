"""Estimate the probability that a search hit is correct, using manually labelled hits.

The model is a logistic regression on search result metadata. All features are row-level, so a saved
model can score new hits independently, in batch or streaming jobs.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.geo import parse_point

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_FEATURES = [
    "hit_kind",
    "answer_slot",
    "has_point",
    "has_importance",
    "relative_importance",
]


def with_train_test_split(hits_df: DataFrame, test_modulus: int = 5) -> DataFrame:
    """Split the labelled hits into training and test sets by ``hit_id``."""
    role = F.when(F.isnull("confirmed"), UNLABELLED).when(
        F.col("hit_id") % test_modulus == 0, TEST
    )
    return hits_df.withColumn("role", role.otherwise(TRAIN))


def fit(hits_df: DataFrame) -> PipelineModel | None:
    """Fit the model on hits whose ``role`` is ``TRAIN``. Return ``None`` if there are none."""
    train_df = _with_features(hits_df.where(F.col("role") == TRAIN))
    if train_df.isEmpty():
        return None
    stages = [
        FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("confirmed").cast("double"))
    )


def with_score(hits_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the probability that the hit is correct, defaulting to 0.5 without a model."""
    if model is None:
        return hits_df.withColumn("score", F.lit(0.5))
    scored_df = model.transform(_with_features(hits_df))
    return scored_df.select(
        *hits_df.columns, vector_to_array("probability")[1].alias("score")
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Return one row of test metrics: ROC AUC and the mean squared error of the model and a constant baseline."""
    labelled_df = scored_df.withColumn("label", F.col("confirmed").cast("double"))
    test_df = labelled_df.where(F.col("role") == TEST)
    auc = None
    if test_df.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
    base_rate = labelled_df.where(F.col("role") == TRAIN).agg(F.avg("label")).scalar()
    return test_df.withColumn("base_rate", base_rate).agg(
        F.count("*").alias("test_rows"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("squared_error"),
        F.avg(F.pow(F.col("base_rate") - F.col("label"), 2)).alias(
            "baseline_squared_error"
        ),
    )


def _with_features(hits_df: DataFrame) -> DataFrame:
    importance = F.when(F.col("importance").between(0, 1), F.col("importance"))
    return hits_df.withColumns(
        {
            "hit_kind": F.coalesce("kind", F.lit("unknown")),
            "answer_slot": F.concat_ws("/", "tier", F.least("hit_rank", F.lit(3))),
            "has_point": parse_point(F.col("lat"), F.col("lon")).isNotNull(),
            "has_importance": importance.isNotNull(),
            "relative_importance": F.coalesce(importance - 0.5, F.lit(0.0)),
        }
    )
