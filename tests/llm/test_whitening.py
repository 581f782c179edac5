import numpy as np
import pytest
from pyspark.sql.types import DoubleType, FloatType, LongType

from tests.llm.embeddings import (
    make_edge_case_rows,
    read_quantised_rows,
    vectors,
    write_embeddings,
)
from tests.support import assert_rows, data_dir, get_physical_plan
from tractwise.llm.eigenpairs import largest_eigenpairs, minres
from tractwise.llm.embedding_queries import whitened_embeddings
from tractwise.llm.model_files import load_model, save_model
from tractwise.llm.passes import TreeAggregator
from tractwise.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    choose_compact_encoding,
    whiten,
)

SPECTRA = {
    "flat": np.linspace(1.1, 1, 300),
    "falling": 1 / np.arange(1, 301),
    "steep": 10.0 ** -np.arange(300),
    "one giant": np.append(1e11, np.linspace(2, 1, 99)),
    "ties": np.repeat([5.0, 3, 2, 1], [3, 4, 20, 100]),
    "all equal": np.ones(40),
    "low rank": np.append([3.0, 2, 1], np.zeros(97)),
    "narrow": np.array([2.0, 1]),
    "zero": np.zeros(30),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    return eigenvectors * eigenvalues @ eigenvectors.T


def test_minres_minimises_residual_over_each_krylov_subspace():
    matrix = make_matrix_with_spectrum(np.linspace(-3, 5, 30))
    targets = np.random.default_rng(2).standard_normal((30, 3))
    targets[:, 2] = 0
    for target, solution in zip(
        targets.T, minres(matrix.__matmul__, targets, steps=5).T
    ):
        krylov = np.column_stack(
            [np.linalg.matrix_power(matrix, power) @ target for power in range(5)]
        )
        assert solution == pytest.approx(
            krylov @ np.linalg.lstsq(matrix @ krylov, target)[0]
        )


@pytest.mark.parametrize("count", [1, 8])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name, count):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(spectrum)
    eigenvalues, eigenvectors = largest_eigenpairs(
        matrix.__matmul__, len(matrix), count
    )
    assert eigenvalues == pytest.approx(
        spectrum[spectrum > 0][:count], rel=0, abs=2e-14 * spectrum[0]
    )
    assert (
        abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max(initial=0)
        <= 1e-14 * spectrum[0]
    )
    assert (
        abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max(initial=0)
        < 1e-13
    )


def test_tree_aggregator_sums_across_many_partitions(spark):
    aggregator = TreeAggregator(spark.range(0, 7, 1, 9), fan_in=2)
    assert aggregator.sum(
        lambda batch: np.bincount(batch["id"], minlength=8), 8, np.int64
    ).tolist() == [1] * 7 + [0]


def brute_force(rows: list[tuple], num_components: int) -> list[tuple]:
    exact_vectors = np.array([vector for _, vector in rows], object)
    scaled_deviations = len(rows) * exact_vectors - exact_vectors.sum(axis=0)
    centred = scaled_deviations.astype(float) / len(rows)
    covariance = centred.T @ centred / len(rows)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    expected = []
    for component, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1][:num_components], eigenvectors.T[::-1]), start=1
    ):
        coordinates = (
            centred
            @ eigenvector
            * np.sign(eigenvector[abs(eigenvector).argmax()])
            / np.sqrt(eigenvalue)
        )
        for (vec_id, _), deviation, coordinate in zip(
            rows, scaled_deviations, coordinates
        ):
            expected.append(
                (
                    vec_id,
                    component,
                    len(rows),
                    deviation @ deviation,
                    coordinate,
                    eigenvalue / covariance.trace(),
                    0.0,
                )
            )
    return expected


def test_job_matches_dense_decomposition(spark):
    result_df = whitened_embeddings(spark, data_dir("sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_rows(
        result_df,
        brute_force(read_quantised_rows(data_dir("sf0.01"), 1_024, 100_000), 8),
    )


@pytest.mark.parametrize(
    "rows, components",
    [(make_edge_case_rows(12), 8), (make_edge_case_rows(12)[:4], 3)],
    ids=["odd rows", "fewer rows than components"],
)
def test_edge_cases_match_dense_decomposition(spark, tmp_path, rows, components):
    input_dir = write_embeddings(spark, tmp_path, rows)
    assert_rows(
        whitened_embeddings(spark, input_dir),
        brute_force(read_quantised_rows(input_dir, 1_024, 100_000), components),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [])], [(n, [0.1, 0.7]) for n in range(7)]], ids=str
)
def test_vectors_without_variance_have_no_components(spark, tmp_path, rows):
    assert_rows(whitened_embeddings(spark, write_embeddings(spark, tmp_path, rows)), [])


def test_compact_encoding_uses_smallest_lossless_dtype():
    assert choose_compact_encoding(LongType(), 99_000, 101_000) == (99_000, np.uint16)
    assert choose_compact_encoding(LongType(), -128, 127) == (-128, np.uint8)
    assert (
        choose_compact_encoding(LongType(), 0, 2**32)
        == choose_compact_encoding(LongType(), 2**60, 2**60 + 1)
        == (0, np.float64)
    )
    assert choose_compact_encoding(FloatType(), -1.0, 1.0) == (0, np.float32)
    assert choose_compact_encoding(DoubleType(), -1.0, 1.0) == (0, np.float64)


@pytest.mark.parametrize(
    "entry_type, rows",
    [
        ("tinyint", [[-128, 127], [127, 3], [5, -128]]),
        ("int", [[70_000, 70_001], [70_009], [70_004, 70_002]]),
        ("float", [[0.5, -0.25], [2.0**20, 1.0], [3.0, 2.0**19]]),
    ],
)
def test_compact_encoding_preserves_mean_and_variance(spark, entry_type, rows):
    model = fit_whitening(vectors(spark, enumerate(rows), entry_type), 1)
    padded = np.array([[*row, 0][:2] for row in rows], float)
    assert model.mean == pytest.approx(padded.mean(axis=0), rel=1e-14)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(padded.T, bias=True))[-1:], rel=1e-14
    )


def test_saved_model_whitens_new_vectors_of_any_length(spark, tmp_path):
    training_df = vectors(
        spark, enumerate([[1e9 + 2], [1e9 - 2], [1e9, 1.0], [1e9, -1.0]]), "double"
    )
    save_model(spark, str(tmp_path / "model"), fit_whitening(training_df, 5))
    model = load_model(spark, str(tmp_path / "model"), Whitening)
    assert model.variances == pytest.approx([2, 0.5]) and model.residuals.max() < 1e-14

    whitened_df = whiten(
        vectors(
            spark, [(1, [1e9 + 4]), (2, [1e9, 3.0, 9.0]), (3, None)], "double", tasks=1
        ),
        model,
    )
    assert_rows(
        whitened_df.selectExpr("vec_id", "whitened[0]", "whitened[1]"),
        [(1, 8**0.5, 0.0), (2, 0.0, 18**0.5)],
    )
    assert identity_error(whitened_df) == pytest.approx(
        3.5
    ) and "hashpartitioning" not in get_physical_plan(whitened_df)
