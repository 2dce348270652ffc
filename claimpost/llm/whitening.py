"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Vectors are deduplicated first so that frequent duplicates do not bias the components. The first
pass computes their exact sum. The second centers them before multiplying, which avoids catastrophic
cancellation in the covariance when the mean is large. Only that matrix is collected, and its size
depends only on the number of dimensions. Its leading eigenvectors are then broadcast, and each task
projects its own rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from claimpost.llm.arrays import binary_array, flatten_bytes, list_array, split_batches
from claimpost.llm.eigen import leading_eigenpairs
from claimpost.llm.vectors import (
    QuantizationGrid,
    GridModel,
    sum_partition_arrays,
    filter_valid_vectors,
)
from claimpost.schemas import LONG, schema_of
from claimpost.sources.workspace import materialized

NUM_COMPONENTS = 4
SCALE = 256

# Upper bound on quantized values, so that per-task sums fit in int64.
_INT32_MAX = 2**31 - 1
# Eigenvalues below this fraction of the total variance are indistinguishable from rounding error.
_MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Whitener(GridModel):
    """A PCA model fitted on ``count`` distinct quantized vectors with per-dimension ``sums``.

    ``components`` has one unit-length row per eigenvalue, with ``eigenvalues`` in descending order.
    ``identity_error`` is the measured maximum absolute difference between the whitened covariance
    and the identity matrix.
    """

    count: int
    sums: np.ndarray
    total_variance: float
    eigenvalues: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        num_components: int = NUM_COMPONENTS,
        scale: int = SCALE,
    ) -> Self:
        """Fit on the ``embedding`` column of all rows, multiplied by ``scale`` and rounded down.

        Vectors are deduplicated after quantization. Those that are null or contain a null, NaN or
        infinity are dropped, and short or empty ones are zero-padded. Zero-variance directions are
        discarded, so empty input or a single vector yields no components. Repeated eigenvalues get
        orthogonal components. Raises ``ValueError`` if a quantized value does not fit in int32.
        """
        vectors = filter_valid_vectors(embeddings)
        grid = QuantizationGrid.of(vectors, scale)
        if grid.limit > _INT32_MAX:
            raise ValueError(f"a component is beyond {_INT32_MAX / scale:g} in size")
        codec = _VectorCodec(grid)
        with materialized(embeddings.sparkSession, codec.distinct(vectors)) as (
            distinct_df,
            count,
        ):
            sums = codec.sums(distinct_df)
            covariance = codec.covariance(distinct_df, count, sums)
            eigenvalues, eigenvectors = leading_eigenpairs(covariance, num_components)
            total_variance = float(covariance.trace())
            has_variance = (eigenvalues > _MIN_VARIANCE_RATIO * total_variance) & (
                total_variance > 0
            )
            int32_grid = replace(grid, limit=_INT32_MAX)
            model = cls(
                int32_grid,
                count,
                sums,
                total_variance,
                eigenvalues[has_variance],
                eigenvectors[has_variance],
            )
            whitened_cov = codec.covariance(distinct_df, count, sums, model.projection)
        error = np.abs(whitened_cov - np.eye(len(whitened_cov))).max(initial=0)
        return replace(model, identity_error=float(error))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """The whitening matrix to apply to mean-centered rows."""
        return self.components.T / np.sqrt(self.eigenvalues)

    def transform(
        self, embeddings: DataFrame, keep_cols: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Return ``keep_cols``, ``whitened`` and ``deviation`` for each valid row.

        ``whitened`` has one value per component. ``deviation`` is the exact squared distance from
        the mean multiplied by ``count`` squared, or null on int64 overflow. Duplicate rows are
        preserved, and no other columns are read.
        """
        projection = embeddings.sparkSession.sparkContext.broadcast(self.projection)
        grid = self.grid
        count = self.count
        sums = self.sums

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, matrix in grid.matrices(batches):
                projected = _center_vectors(matrix, count, sums) @ projection.value
                whitened = list_array(
                    projected.ravel(),
                    projected.shape[1] * np.arange(len(projected) + 1),
                )
                columns = [
                    *rows.columns,
                    whitened,
                    _compute_deviations(matrix, count, sums),
                ]
                yield pa.record_batch(columns, schema.names)

        vectors = filter_valid_vectors(embeddings, keep_cols)
        output_fields = schema_of(whitened=ArrayType(DoubleType()), deviation=LONG)
        schema = StructType([*vectors.schema[:-1], *output_fields])
        return vectors.mapInArrow(project, schema)


@dataclass(frozen=True)
class _VectorCodec:
    """Packs integer vectors as binary in the narrowest dtype for cheap shuffles and comparisons."""

    grid: QuantizationGrid

    @property
    def _dtype(self) -> np.dtype:
        return np.min_scalar_type(-self.grid.limit - 1).newbyteorder("<")

    def distinct(self, vectors: DataFrame) -> DataFrame:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, matrix in self.grid.matrices(batches):
                content = matrix.astype(self._dtype).view(np.uint8)
                bounds = content.shape[1] * np.arange(len(content) + 1)
                yield pa.record_batch({"packed": binary_array(content.ravel(), bounds)})

        return vectors.mapInArrow(pack_batches, "packed binary").distinct()

    def sums(self, distinct_df: DataFrame) -> np.ndarray:
        def compute_batch_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            return (matrix.sum(axis=0) for matrix in self._matrices(batches))

        return sum_partition_arrays(
            distinct_df, compute_batch_sums, (self.grid.dimensions,), "long"
        )

    def covariance(
        self,
        distinct_df: DataFrame,
        count: int,
        sums: np.ndarray,
        projection: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the population covariance of the vectors, after ``projection`` if given."""

        def compute_scatter_matrices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for matrix in self._matrices(batches):
                centered = _center_vectors(matrix, count, sums)
                centered = centered if projection is None else centered @ projection
                yield centered.T @ centered

        size = len(sums) if projection is None else projection.shape[1]
        return sum_partition_arrays(
            distinct_df, compute_scatter_matrices, (size, size), "double"
        ) / max(count, 1)

    def _matrices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "packed"):
            values = flatten_bytes(batch["packed"])[0].view(self._dtype)
            yield values.reshape(-1, self.grid.dimensions).astype(np.int64)


def _center_vectors(matrix: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Subtract the mean, removing its integer part first so a large mean loses no precision."""
    mean_floor, remainder = np.divmod(sums, max(count, 1))
    return matrix - mean_floor - remainder / max(count, 1)


def _compute_deviations(matrix: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Compute exact deviations, returning null on int64 overflow, detected via a float estimate."""
    exact = np.square(count * matrix - sums).sum(axis=1)
    estimate = np.square(count * _center_vectors(matrix, count, sums)).sum(axis=1)
    return pa.array(exact, mask=(estimate > 1.5 * 2**63) | (exact < 0))
