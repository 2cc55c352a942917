"""Distributed principal component analysis (PCA) of standardized feature vectors.

The covariance matrix of the face vectors has 67 million entries, which MLlib's PCA would build in
every task and decompose on the driver. Instead, each pass over the data multiplies the covariance
by a thin block of vectors, and the components are solved in the subspace spanned by all blocks so
far (block Krylov iteration; Musco and Musco, 2015).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from featurefuse.operators.matrices import as_matrix, map_matrices, sum_over_rows
from featurefuse.operators.rowwise import DOUBLES
from featurefuse.runtime import files

N_COMPONENTS = 16
# Features with a standard deviation below this are treated as constant.
MIN_DEVIATION = 1e-6
# Iteration stops once every component's residual is below this fraction of its variance.
TOLERANCE = 0.03

_BLOCK_PER_COMPONENT = 5
_NEGLIGIBLE_RATIO = 1e-9
_SEED = 42


@dataclass(frozen=True)
class Projection:
    """A fitted PCA: per-feature ``mean`` and ``scale``, and one ``directions`` column per component.

    ``scale`` is the inverse standard deviation. The directions are orthonormal and sorted by
    descending ``variances``. Those beyond the rank of the training data are zero.
    """

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, width: int, n_components: int = N_COMPONENTS
    ) -> Projection:
        """Fit on ``features`` vectors of length ``width``, making several passes over all rows."""
        empty = cls(
            *np.zeros((2, width)),
            np.zeros((width, n_components)),
            np.zeros(n_components),
        )
        if not len(first_row := df.select("features").limit(1).toArrow()):
            return empty
        # Shift by one of the rows so the sums of squares keep their precision when the mean is large.
        shift = as_matrix(first_row["features"])[0].astype(float)

        def compute_power_sums(vectors: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [((vectors - shift) ** power).sum(0) for power in range(3)]
            )

        sums = sum_over_rows(df, compute_power_sums)
        count, (_, mean, mean_square) = int(sums[0, 0]), sums.T / sums[0, 0]
        stddev = np.sqrt(np.maximum(mean_square - mean**2, 0))
        scale = (stddev >= MIN_DEVIATION) / np.maximum(stddev, MIN_DEVIATION)
        return replace(empty, mean=shift + mean, scale=scale)._with_directions(
            df, count
        )

    @property
    def rank(self) -> int:
        """The number of components with nonzero variance."""
        return int(np.count_nonzero(self.variances))

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Standardize each row of a matrix and project it onto the principal components."""
        return (vectors - self.mean) * self.scale @ self.directions

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with the projected ``scores``."""
        return map_matrices(
            df, lambda vectors: [self.scores(vectors)], {"scores": DOUBLES}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the standardization parameters and components as JSON."""
        files.write_json(
            spark, path, {name: value.tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        """Load a saved projection, raising a descriptive error if it is missing."""
        params = files.read_json(spark, path, "a fitted projection")
        return cls(**{name: np.array(values) for name, values in params.items()})

    def _with_directions(self, df: DataFrame, count: int) -> Projection:
        width, n_components = self.directions.shape
        initial = np.random.default_rng(_SEED).normal(
            size=(width, _BLOCK_PER_COMPONENT * n_components)
        )
        block = np.linalg.qr(initial).Q
        basis = np.empty((width, 0))
        cov_basis = np.empty((width, 0))
        while block.size:
            basis = np.hstack([basis, block])
            cov_basis = np.hstack([cov_basis, self._scatter_times(df, block) / count])
            eigvals, eigvecs = np.linalg.eigh(basis.T @ cov_basis)
            variances = eigvals[::-1][:n_components]
            top_eigvecs = eigvecs[:, ::-1][:, :n_components]
            residuals = np.linalg.norm(
                cov_basis @ top_eigvecs - basis @ top_eigvecs * variances, axis=0
            )
            cutoff = _NEGLIGIBLE_RATIO * variances[0]
            if (residuals <= TOLERANCE * variances + cutoff).all():
                break
            block = _orthonormalize_against(
                cov_basis[:, -block.shape[1] :], basis, cutoff
            )

        rank = np.count_nonzero(variances > cutoff)
        directions = basis @ top_eigvecs[:, :rank]
        # Align signs with a fixed vector, since rounding could otherwise flip them between runs.
        aligned = directions * np.sign(initial[:, 0] @ directions)
        return replace(
            self,
            directions=np.pad(aligned, [(0, 0), (0, n_components - rank)]),
            variances=np.pad(variances[:rank], (0, n_components - rank)),
        )

    def _scatter_times(self, df: DataFrame, block: np.ndarray) -> np.ndarray:
        def multiply_batch(vectors: np.ndarray) -> np.ndarray:
            standardized = (vectors - self.mean) * self.scale
            return standardized.T @ (standardized @ block)

        return sum_over_rows(df, multiply_batch)


def _orthonormalize_against(
    vectors: np.ndarray, basis: np.ndarray, cutoff: float
) -> np.ndarray:
    """Return an orthonormal basis for the part of ``vectors`` that is orthogonal to ``basis``."""
    directions, singular_values, _ = np.linalg.svd(
        vectors - basis @ (basis.T @ vectors), full_matrices=False
    )
    new_directions = directions[:, singular_values > cutoff]
    return np.linalg.qr(new_directions - basis @ (basis.T @ new_directions)).Q
