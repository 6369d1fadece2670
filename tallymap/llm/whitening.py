"""Embedding whitening: a linear transform that gives the vectors zero mean and identity covariance.

The covariance is computed in two passes, one for the mean and one for the products of the centred vectors, to avoid
losing precision when the offset is much larger than the spread. Each task accumulates a single square matrix,
regardless of how many vectors it reads. The partial matrices are summed row by row across the cluster, and only
the total is collected to the driver, where ``eigen`` decomposes it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.llm.arrays import offsets
from tallymap.llm.eigen import compute_eigendecomposition
from tallymap.llm.frames import create_local_dataframe

_MODEL_SCHEMA = (
    "count bigint, centre array<double>, drift array<double>, components array<array<double>>,"
    " variances array<double>, total_variance double"
)


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted on ``count`` vectors. ``components`` has unit columns, by descending ``variances``.

    The mean is ``centre + drift``, stored as two terms to avoid rounding error.
    """

    count: int
    centre: np.ndarray
    drift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def dimension(self) -> int:
        return len(self.centre)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table so the same transform can be applied later."""
        row = (
            self.count,
            self.centre,
            self.drift,
            list(self.components.T),
            self.variances,
            self.total_variance,
        )
        create_local_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        count, centre, drift, components, variances, total_variance = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        component_matrix = np.reshape(components, (len(variances), len(centre))).T
        return cls(
            count,
            np.array(centre),
            np.array(drift),
            component_matrix,
            np.array(variances),
            total_variance,
        )

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add the ``whitened`` array column without a shuffle. It is null for vectors that fitting would exclude."""
        return df.withColumn("whitened", self._whitened(df, column))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance of ``df`` and the identity."""
        num_components = len(self.variances)
        _, _, covariance = _compute_moments(
            df.select(self._whitened(df, column).alias("vector")),
            np.zeros(num_components),
        )
        return float(np.abs(covariance - np.eye(num_components)).max(initial=0))

    def _whitened(self, df: DataFrame, column: str) -> Column:
        # The broadcast size is at most quadratic in the dimension, regardless of the row count.
        broadcast_params = df.sparkSession.sparkContext.broadcast(
            (self.centre, self.drift, self.components / np.sqrt(self.variances))
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            centre, drift, projection = broadcast_params.value
            is_valid, matrix = _select_valid_vectors(vectors, len(centre))
            values = pa.array(((matrix - centre - drift) @ projection).ravel())
            list_offsets = offsets(is_valid * projection.shape[1]).astype(np.int32)
            return pa.ListArray.from_arrays(
                list_offsets, values, mask=pa.array(~is_valid)
            )

        return whiten(column)


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    max_components: int | None = None,
    min_variance_ratio: float = 1e-12,
) -> Whitening:
    """Fit a whitening model on all vectors in a numeric array ``column``, using the population covariance.

    Vectors that are null, empty or contain a null or non-finite entry are excluded. Only vectors of the most common
    length are used, with ties going to the longer length. Rows are not deduplicated. Other columns are ignored.

    Components with less than ``min_variance_ratio`` of the largest variance are dropped as rounding noise, so there
    are fewer components than distinct vectors, and none for an empty table. Components with equal variance form
    an arbitrary orthonormal basis of their eigenspace.
    """
    vectors_df = df.select(F.col(column).alias("vector"))
    totals_df = _merge_partial_sums(
        vectors_df.mapInArrow(_sum_by_length, "key int, sums array<double>")
    )
    most_common = totals_df.orderBy(F.col("sums")[0].desc(), F.desc("key")).first()
    centre = (
        np.array(most_common.sums[1:]) / most_common.sums[0]
        if most_common
        else np.zeros(0)
    )

    count, drift, covariance = _compute_moments(vectors_df, centre)
    if not np.isfinite(covariance).all():
        raise OverflowError("the vectors' covariance exceeds double precision")
    variances, components, _ = compute_eigendecomposition(covariance)
    selected_idx = np.flatnonzero(
        variances > min_variance_ratio * variances.max(initial=0)
    )[:max_components]
    return Whitening(
        count,
        centre,
        drift,
        components[:, selected_idx],
        variances[selected_idx],
        float(np.trace(covariance)),
    )


def _compute_moments(
    vectors_df: DataFrame, centre: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean minus ``centre``, and covariance of the vectors with the same length as ``centre``."""
    partial_sums_df = vectors_df.mapInArrow(
        partial(_sum_products, centre=centre), "key int, sums array<double>"
    )
    totals = _merge_partial_sums(partial_sums_df).toArrow()
    gram_matrix = np.zeros((len(centre) + 1, len(centre) + 1))
    gram_matrix[totals["key"].to_numpy()] = (
        pc.list_flatten(totals["sums"]).to_numpy().reshape(-1, len(gram_matrix))
    )
    means = gram_matrix / max(gram_matrix[0, 0], 1)
    return (
        int(gram_matrix[0, 0]),
        means[0, 1:],
        means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]),
    )


def _merge_partial_sums(partial_sums_df: DataFrame) -> DataFrame:
    """Sum the ``sums`` arrays element-wise for each ``key``."""

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield _sums_to_record_batch({key[0].as_py(): total})

    return partial_sums_df.groupBy("key").applyInArrow(
        sum_group, partial_sums_df.schema
    )


def _sum_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count of valid vectors followed by their element-wise sum, keyed by vector length."""
    sums = {}
    for batch in batches:
        for length in (
            pc.list_value_length(batch["vector"]).drop_null().unique().to_pylist()
        ):
            _, matrix = _select_valid_vectors(batch["vector"], length)
            if len(matrix):
                sums[length] = sums.get(length, 0) + np.append(
                    len(matrix), matrix.sum(axis=0)
                )
    yield _sums_to_record_batch(sums)


def _sum_products(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix rows of the centred vectors. Prepending a 1 puts their count and sum in the first row."""
    gram_matrix = np.zeros((len(centre) + 1, len(centre) + 1))
    for batch in batches:
        _, matrix = _select_valid_vectors(batch["vector"], len(centre))
        centred = np.column_stack([np.ones(len(matrix)), matrix - centre])
        gram_matrix += centred.T @ centred
    yield _sums_to_record_batch(
        dict(enumerate(gram_matrix)) if gram_matrix[0, 0] else {}
    )


def _sums_to_record_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pa.array(sums, pa.int32()),
            "sums": pa.array(sums.values(), pa.list_(pa.float64())),
        }
    )


def _select_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite, non-empty vectors of the given length, and a matrix with those vectors as rows."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == length) & (
        length > 0
    )
    entries = (
        vectors.filter(is_valid)
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    matrix = entries.reshape(np.count_nonzero(is_valid), length)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]
