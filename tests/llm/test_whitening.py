"""Tests that the SVD solver and whitening match NumPy, even where covariance eigendecomposition loses precision."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from stallbook.llm.bidiagonal_qd import bidiagonalize, dqds, leading_singular_pairs
from stallbook.llm.corpus import read_table
from stallbook.llm.queries import whitened_embeddings
from stallbook.llm.whitening import Whitening, fit_whitening, identity_error, whiten


def make_vectors_df(spark, vectors, partitions: int = 2):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    conflicting_columns = dict.fromkeys(
        ["vector", "node", "count", "length", "whitened"], lit("extra")
    )
    return df.repartition(partitions, "vec_id").withColumns(conflicting_columns)


def make_matrix_with_singular_values(values, seed: int = 0) -> np.ndarray:
    left, right = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((2, len(values), len(values)))
    )[0]
    return left * values @ right


MATRICES = {
    "one entry": np.array([[-3.0]]),
    "random": np.random.default_rng(0).standard_normal((90, 90)),
    "identity": np.eye(6),
    "all equal": make_matrix_with_singular_values(np.ones(40)),
    "equal in groups": make_matrix_with_singular_values(
        np.repeat([5.0, 2.0, 2.0 - 1e-13, 1.0], 9)
    ),
    "graded": make_matrix_with_singular_values(np.logspace(0, -9, 30)),
    "rank two": make_matrix_with_singular_values([4.0, 1.0, *[0.0] * 20]),
    "zeros on the diagonal": np.diag([1.0, 0, 2, 0, 3]) + np.diag([1.0, 1, 1, 1], 1),
    "nearly equal pairs": np.diag(np.abs(np.arange(-20.0, 21)) + 1)
    + np.diag(np.ones(40), 1),
    "glued copies": np.diag(np.tile([3.0, 2, 1], 8))
    + np.diag(np.tile([1, 1, 1e-14], 8)[:-1], 1),
    "huge": 1e200 * make_matrix_with_singular_values([3.0, 2.0, 1.0]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_pairs_match_numpy_svd(name):
    matrix = MATRICES[name]
    expected = np.linalg.svd(matrix, compute_uv=False)
    values, vectors = leading_singular_pairs(matrix, len(matrix), 1e-12)
    matrix, values, expected = (
        array / expected[0] for array in (matrix, values, expected)
    )
    assert values == pytest.approx(expected[expected > 1e-12], abs=1e-13)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-11)
    assert vectors @ matrix.T @ matrix == pytest.approx(
        values[:, None] ** 2 * vectors, abs=1e-12
    )


def test_bidiagonalize_preserves_gram_matrix():
    matrix = MATRICES["random"]
    diagonal, superdiagonal, rotation = bidiagonalize(matrix)
    reduced = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ rotation.T
    assert reduced.T @ reduced == pytest.approx(matrix.T @ matrix, abs=1e-11)


def test_dqds_finds_tiny_values_to_full_relative_accuracy():
    diagonal = np.random.default_rng(0).permutation(np.logspace(0, -40, 12))
    values = dqds(diagonal, diagonal[1:] * 0.7)
    # The determinant is equally sensitive to relative error in the smallest and largest values.
    assert values[-1] < 1e-70 and np.log(values).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-11
    )


def test_preserves_low_variance_components_with_large_offset_and_tree_aggregation(
    spark,
):
    stddevs = np.logspace(0, -9, 6)
    noise = np.random.default_rng(1).standard_normal((400, 6))
    matrix = 100 + noise @ make_matrix_with_singular_values(stddevs)
    vectors_df = make_vectors_df(spark, matrix.tolist(), partitions=40)
    model = fit_whitening(vectors_df)
    expected = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False) ** 2 / 400
    assert model.count == 400 and model.variances / expected == pytest.approx(
        1, abs=1e-4
    )
    assert identity_error(vectors_df, model) < 1e-4
    assert np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0] / expected[
        -1
    ] != pytest.approx(1, abs=0.1)


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid = [[1.0, 0.0, 7.0], [-1.0, 0.0, 7.0], [0.0, 2.0, 7.0], [0.0, -2.0, 7.0]] * 2
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        [nan, 0.0, 0.0],
        [0.0, inf, 0.0],
        [0.0, -inf, 0.0],
        [0.0, None, 0.0],
    ]
    vectors_df = make_vectors_df(spark, valid + invalid)
    model = fit_whitening(vectors_df)
    assert (model.count, model.explained.tolist()) == (8, pytest.approx([0.8, 0.2]))
    actual = [whitened for _, whitened in sorted(whiten(vectors_df, model).collect())]
    assert np.array(actual[:4]) == pytest.approx(
        np.sqrt(2) * np.array([[0, 1], [0, -1], [1, 0], [-1, 0]])
    )
    assert actual[8:] == [None] * len(invalid)
    assert whiten(
        vectors_df.withColumn("vec_id", lit(None).cast("long")), model
    ).count() == len(actual)
    assert identity_error(
        make_vectors_df(spark, (2 * np.array(valid)).tolist()), model
    ) == pytest.approx(3)


@pytest.mark.parametrize("rows", [[], [None], [[0.1, 0.7]] * 7])
def test_input_without_variance_yields_no_components(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    model = fit_whitening(vectors_df, components=4)
    assert len(model.variances) == 0 and identity_error(vectors_df, model) == 0
    assert [row.whitened for row in whiten(vectors_df, model).collect()] == [
        row and [] for row in rows
    ]


def test_whitened_embeddings_match_numpy_on_sample_with_duplicates(
    spark, sample, tmp_path
):
    sample_df = read_table(spark, sample, "embeddings").select("vec_id", "embedding")
    duplicates_df = sample_df.where("vec_id = 1").select(
        explode(sequence(lit(-300), lit(-1))), "embedding"
    )
    sample_df.union(duplicates_df).union(spark.sql("select -301L, null")).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    ids, embeddings = zip(*sorted(sample_df.union(duplicates_df).collect()))
    quantized = np.floor(256 * np.array(embeddings, float)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-5:-1]

    result_pdf = (
        whitened_embeddings(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    actual = {name: result_pdf[name].to_numpy().reshape(-1, 4) for name in result_pdf}
    assert (
        actual["vec_id"][:, 0].tolist() == list(ids)
        and (actual["component"] == [1, 2, 3, 4]).all()
    )
    assert (actual["n"] == len(distinct)).all() and (
        actual["identity_error"] < 1e-12
    ).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(actual["whitened"][0] * expected[0]), abs=1e-9
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )


@pytest.mark.parametrize("components", [0, 3])
def test_reloaded_model_whitens_new_vectors_identically(spark, output, components):
    rng = np.random.default_rng(0)
    model = Whitening(
        9, rng.random(5), rng.random((components, 5)), rng.random(components), 0.1
    )
    new_vectors = np.eye(5)
    model.write(spark, output)
    loaded_model = Whitening.read(spark, output)
    assert np.array_equal(loaded_model.apply(new_vectors), model.apply(new_vectors))
    assert (
        np.array_equal(loaded_model.explained, model.explained)
        and loaded_model.count == 9
    )
    with pytest.raises(FileExistsError):
        model.write(spark, output)
