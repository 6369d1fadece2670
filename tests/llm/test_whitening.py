import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymap.llm import eigen, queries
from tallymap.llm.eigen import compute_eigendecomposition
from tallymap.llm.whitening import Whitening, fit_whitening
from tests.llm.support import (
    assert_colliding_columns_preserved,
    frame,
    get_physical_plan,
    sample_rows,
    with_colliding_columns,
)

VECTOR_COLUMNS = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
SPECTRA = {
    "apart": np.linspace(1, 2, 12),
    "closer than single precision": np.r_[
        1 + 1e-10 * np.arange(6), 2 + 1e-7 * np.arange(6), 5.0
    ],
    "equal": np.r_[np.ones(5), np.zeros(3), 3.0],
    "graded": np.logspace(0, -11, 30),
    "beyond single range": 1e200 * np.arange(1, 9),
    "large and crowded": np.linspace(1, 1.01, 400),
}


def matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
def test_float32_eigenvectors_are_refined_to_float64(name):
    expected = np.sort(SPECTRA[name])[::-1]
    matrix = matrix_with_spectrum(expected)
    eigenvalues, eigenvectors, errors = compute_eigendecomposition(matrix)
    assert errors[0] > 1e-9 and len(errors) <= 4
    assert np.abs(eigenvalues - expected).max() < 1e-13 * expected[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * expected[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(expected))).max() < 1e-13


def test_initial_eigenvectors_are_computed_in_float32_not_downcast():
    matrix = matrix_with_spectrum(SPECTRA["large and crowded"])
    initial = eigen.compute_float32_eigenvectors(matrix)
    downcast = np.linalg.eigh(matrix)[1].astype(np.float32)
    orthogonality_errors = [
        np.abs(basis.astype(float).T @ basis - np.eye(len(basis))).max()
        for basis in (initial, downcast)
    ]
    assert (
        initial.dtype == np.float32
        and 10 * orthogonality_errors[1] < orthogonality_errors[0] < 1e-4
    )


def test_only_clustered_eigenvalues_require_cluster_solver(monkeypatch):
    monkeypatch.setattr(eigen, "_solve_cluster", lambda matrix, basis, centre: basis)
    assert (
        compute_eigendecomposition(matrix_with_spectrum(SPECTRA["apart"])).errors[-1]
        < 1e-14
    )
    with pytest.raises(ArithmeticError):
        compute_eigendecomposition(
            matrix_with_spectrum(SPECTRA["closer than single precision"])
        )


def test_preserves_precision_with_large_offset_and_skips_invalid_vectors(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = np.random.default_rng(2)
    samples = np.rint(rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) * 20)
    samples = np.vstack([samples, *[samples[:1]] * 200])
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        *([1.0] * 4 + [entry] for entry in (None, math.nan, math.inf)),
    ]
    rows = [
        *enumerate((samples + 1e12).tolist()),
        *((None, vector) for vector in invalid_vectors),
    ]
    vectors_df = with_colliding_columns(
        frame(spark, rows, VECTOR_COLUMNS).repartition(5), "whitened", "vector", "sums"
    )

    whitening = fit_whitening(vectors_df, max_components=3)
    variances, components = np.linalg.eigh(np.cov(samples.T, bias=True))
    expected = ((samples - samples.mean(axis=0)) @ components / np.sqrt(variances))[
        :, :1:-1
    ]
    result_df = whitening.transform(vectors_df)
    actual = sorted(
        result_df.select("vec_id", "whitened").collect(),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    assert [whitened for _, whitened in actual[600:]] == [None] * len(invalid_vectors)
    actual = np.array([whitened for _, whitened in actual[:600]])
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-11
    )
    np.testing.assert_allclose(
        whitening.explained, variances[:1:-1] / variances.sum(), rtol=1e-12
    )
    assert whitening.count == 600 and whitening.identity_error(vectors_df) < 1e-12
    assert whitening.identity_error(vectors_df.where("vec_id < 400")) > 0.01
    assert_colliding_columns_preserved(result_df)
    assert get_physical_plan(result_df).count("Exchange") == get_physical_plan(
        vectors_df
    ).count("Exchange")


@pytest.mark.parametrize(
    ("vectors", "width"),
    [
        ([], 0),
        ([None], 0),
        ([[1, 2]] * 3, 0),
        ([[1, 2, 0], [3, 6, 0]], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
    ids=["empty", "null", "copies", "line", "tied"],
)
def test_drops_zero_variance_components(spark, vectors, width):
    vectors_df = frame(spark, enumerate(vectors), VECTOR_COLUMNS)
    whitening = fit_whitening(vectors_df)
    assert (
        len(whitening.explained) == width
        and whitening.identity_error(vectors_df) < 1e-14
    )
    assert all(
        len(row.whitened) == width
        for row in whitening.transform(vectors_df).collect()
        if row.embedding
    )


@pytest.mark.parametrize("count", [0, 1, 40])
def test_save_load_round_trip_is_exact(spark, tmp_path, count):
    vectors_df = frame(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(count, 5)).tolist()),
        VECTOR_COLUMNS,
    )
    fitted = fit_whitening(vectors_df, max_components=3)
    fitted.save(spark, f"{tmp_path}/fit")
    loaded = Whitening.load(spark, f"{tmp_path}/fit")
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(fitted).items()
    )
    assert loaded.identity_error(vectors_df) < 1e-12


def test_query_matches_numpy_and_exact_integer_arithmetic(spark, tmp_path):
    valid_rows = sample_rows("sf0.001", "embeddings", "vec_id", "embedding")
    invalid_rows = [
        (-1, None),
        (-2, [math.nan] * 64),
        (-3, [0.0] * 63 + [None]),
        (-4, [-math.inf] * 64),
        (-5, [1e30] * 64),
    ]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    pq.write_table(
        pa.table(list(zip(*valid_rows, *invalid_rows)), schema=schema),
        tmp_path / "embeddings.parquet",
    )
    result_pdf = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    ids, vectors = zip(*sorted(valid_rows))
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    variances, components = np.linalg.eigh(np.cov(quantized.T, bias=True))
    expected = ((quantized - quantized.mean(axis=0)) @ components / np.sqrt(variances))[
        :, ::-1
    ][:, :32]
    actual = {
        name: result_pdf[name].to_numpy().reshape(len(ids), 32) for name in result_pdf
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(ids) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign((actual["whitened"] * expected).sum(axis=0)),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], variances[::-1][:32] / variances.sum(), rtol=1e-12
    )
    assert (actual["n"] == len(ids)).all() and result_pdf.identity_error.max() < 1e-12
