"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Spark reduces the centred vectors, per batch and then by tree reduction, to a triangular factor R with the same singular
values and right singular vectors. The covariance matrix is never formed, as squaring would lose the low-variance
components that whitening amplifies most. Only R, whose size depends only on the dimension, is collected to the driver
(see ``bidiagonal_qd``).
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    expr,
    lit,
    size,
    spark_partition_id,
    when,
)

from stallbook.llm.bidiagonal_qd import leading_singular_pairs
from stallbook.llm.buffers import Batches, to_list_array, map_batches
from stallbook.sources.files import SharedPath
from stallbook.sources.scratch import materialize

_FAN_IN = 16
_FACTOR_SCHEMA = "node long, count long, mean array<double>, triangle array<double>"


@dataclass(frozen=True)
class Whitening:
    """A model fitted on ``count`` vectors, with unit ``directions`` as rows and ``variances`` in descending order."""

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        return (vectors - self.mean) @ self.directions.T / np.sqrt(self.variances)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to a new JSON file, so that later vectors can be whitened into the same space."""
        SharedPath(spark, path).create_text(
            json.dumps(vars(self), default=np.ndarray.tolist)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model saved by ``write``."""
        params = json.loads(SharedPath(spark, path).read_text())
        mean = np.array(params["mean"])
        variances = np.array(params["variances"])
        directions = np.reshape(params["directions"], (len(variances), len(mean)))
        return cls(
            params["count"], mean, directions, variances, params["total_variance"]
        )


def fit_whitening(
    vectors: DataFrame,
    *,
    vector_col: str = "embedding",
    components: int | None = None,
    dimension: int | None = None,
    cutoff: float = 1e-12,
) -> Whitening:
    """Fit the top ``components`` (default: all) on every valid vector, using population covariance (divisor n).

    Vectors that fail ``is_valid_vector`` are skipped; ``dimension`` defaults to ``infer_dimension``. Duplicate vectors
    all count. Directions with a standard deviation below ``cutoff`` times the largest are dropped as rounding noise,
    so empty or constant input yields no components. Components with equal variance form an arbitrary orthonormal basis
    of their subspace. The largest-magnitude entry of each direction is positive.
    """
    dimension = infer_dimension(vectors, vector_col) if dimension is None else dimension
    factor = _tree_reduce_vectors(vectors, vector_col, dimension)
    scaled = factor.square() / sqrt(max(factor.count, 1))
    stddevs, directions = leading_singular_pairs(
        scaled, dimension if components is None else components, cutoff
    )
    signs = np.sign([max(direction, key=abs) for direction in directions])
    return Whitening(
        factor.count,
        factor.mean,
        directions * signs[:, None],
        stddevs**2,
        float(np.sum(scaled**2)),
    )


def whiten(
    vectors: DataFrame,
    model: Whitening,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return vec_id and ``whitened`` (null for an invalid vector) for every input row, regardless of its id.

    Does not shuffle, and ignores all other columns regardless of their names. An empty input returns no rows.
    """
    dimension = len(model.mean)

    def whiten_batches(batches: Batches) -> Batches:
        for batch in batches:
            is_valid = batch["vector"].is_valid().to_numpy(zero_copy_only=False)
            whitened = model.apply(_to_matrix(batch["vector"].drop_null(), dimension))
            list_array = to_list_array(
                whitened.ravel(), np.full(len(whitened), len(model.variances))
            )
            aligned = list_array.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
            yield pa.record_batch(
                [batch["vec_id"], aligned], names=["vec_id", "whitened"]
            )

    vector = when(is_valid_vector(vector_col, dimension), col(vector_col))
    input_df = vectors.select(col(id_col).alias("vec_id"), vector.alias("vector"))
    return map_batches(
        input_df,
        whiten_batches,
        f"vec_id {dict(input_df.dtypes)['vec_id']}, whitened array<double>",
    )


def identity_error(
    vectors: DataFrame, model: Whitening, *, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if it is empty."""
    whitened = whiten(
        vectors.select(lit(0).alias("vec_id"), col(vector_col).alias("embedding")),
        model,
    )
    factor = _tree_reduce_vectors(whitened, "whitened", len(model.variances))
    if not factor.count:
        return 0.0
    return float(
        np.abs(
            factor.triangle.T @ factor.triangle / factor.count
            - np.eye(len(factor.mean))
        ).max()
    )


def is_valid_vector(vector_col: str, dimension: int | None = None) -> Column:
    """Check that a vector is non-empty, has no null, infinite or NaN entries, and matches ``dimension`` if given."""
    vector = col(vector_col).cast("array<double>")
    # The NaN check returns null for a vector containing a null, so that vector is rejected too.
    is_finite = (
        ~array_contains(vector, nan)
        & (array_min(vector) > -inf)
        & (array_max(vector) < inf)
    )
    return (
        is_finite if dimension is None else is_finite & (size(vector) == dimension)
    ).eqNullSafe(True)


def infer_dimension(vectors: DataFrame, vector_col: str = "embedding") -> int:
    """Return the most common length of the finite vectors (the larger on a tie), or 0 if there are none."""
    length_counts = (
        vectors.filter(is_valid_vector(vector_col))
        .groupBy(size(vector_col).alias("length"))
        .count()
    )
    return length_counts.selectExpr(
        "coalesce(max(struct(count, length)).length, 0)"
    ).first()[0]


@dataclass(frozen=True)
class _Factor:
    """A partial aggregate of vectors: their count, mean and the R factor of a QR decomposition of the centred rows."""

    count: int
    mean: np.ndarray
    triangle: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "_Factor":
        # Subtract the first row to keep a large common offset out of the sum and make constant columns exactly zero.
        shifted = rows - rows[0]
        shifted_mean = shifted.mean(axis=0)
        return cls(
            len(rows),
            rows[0] + shifted_mean,
            np.linalg.qr(shifted - shifted_mean, mode="r"),
        )

    def merge(self, other: "_Factor") -> "_Factor":
        # An extra correction row re-centres both blocks on the combined mean.
        count = self.count + other.count
        mean_diff = other.mean - self.mean
        stacked = np.vstack(
            [
                self.triangle,
                other.triangle,
                sqrt(self.count * other.count / count) * mean_diff,
            ]
        )
        return _Factor(
            count,
            self.mean + mean_diff * (other.count / count),
            np.linalg.qr(stacked, mode="r"),
        )

    def square(self) -> np.ndarray:
        return np.pad(self.triangle, ((0, len(self.mean) - len(self.triangle)), (0, 0)))


def _tree_reduce_vectors(
    vectors: DataFrame, vector_col: str, dimension: int
) -> _Factor:
    """Reduce each partition to one factor, merge factors ``_FAN_IN`` at a time, and finish on the driver."""

    def factor_batches(batches: Batches) -> Batches:
        non_empty = (batch for batch in batches if len(batch))
        return _merge_factors(
            (
                batch["node"][0].as_py(),
                _Factor.of(_to_matrix(batch["vector"], dimension)),
            )
            for batch in non_empty
        )

    valid_df = vectors.filter(is_valid_vector(vector_col, dimension))
    input_df = valid_df.select(
        spark_partition_id().alias("node"), col(vector_col).alias("vector")
    )
    factors = materialize(map_batches(input_df, factor_batches, _FACTOR_SCHEMA))
    while factors.count() > _FAN_IN:
        parents = factors.withColumns(
            {"child": col("node"), "node": expr(f"node div {_FAN_IN}")}
        )
        siblings = parents.repartition("node").sortWithinPartitions("node", "child")
        factors = materialize(
            map_batches(
                siblings,
                lambda batches: _merge_factors(_decode_factors(batches)),
                _FACTOR_SCHEMA,
            )
        )
    collected = [
        factor
        for _, factor in _decode_factors(factors.toArrow().sort_by("node").to_batches())
    ]
    return (
        reduce(_Factor.merge, collected)
        if collected
        else _Factor(0, np.zeros(dimension), np.zeros((0, dimension)))
    )


def _merge_factors(factors: Iterable[tuple[int, _Factor]]) -> Batches:
    for node, group in groupby(factors, key=lambda entry: entry[0]):
        merged = reduce(_Factor.merge, (factor for _, factor in group))
        mean, r_factor = (
            to_list_array(values.ravel(), [values.size])
            for values in (merged.mean, merged.triangle)
        )
        yield pa.record_batch(
            {
                "node": [node],
                "count": [merged.count],
                "mean": mean,
                "triangle": r_factor,
            }
        )


def _decode_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, _Factor]]:
    for batch in batches:
        for node, count, mean, r_factor in zip(
            batch["node"], batch["count"], batch["mean"], batch["triangle"]
        ):
            r_matrix = r_factor.values.to_numpy().reshape(-1, len(mean))
            yield node.as_py(), _Factor(count.as_py(), mean.values.to_numpy(), r_matrix)


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), dimension)
    )
