"""Product quantization, which compresses embeddings to one byte per subvector.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in its codebook (Jégou, Douze and Schmid, "Product quantization for nearest
neighbor search", 2011). Codebooks are trained on all vectors with Lloyd's algorithm. In each
iteration, every task finds the nearest centroids with a GNAT and sums the subvectors assigned to
each one, so vectors are never shuffled.

All arithmetic is on integers, so the result does not depend on partitioning or task retries.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from claimpost.llm.arrays import binary_array, flatten_bytes
from claimpost.llm.gnat import Gnat
from claimpost.llm.vectors import (
    QuantizationGrid,
    GridModel,
    sum_partition_arrays,
    filter_valid_vectors,
)
from claimpost.schemas import LONG, schema_of

NUM_SUBVECTORS = 4
CODEBOOK_SIZE = 256
ITERATIONS = 4
SCALE = 1_024


@dataclass(frozen=True)
class ProductQuantizer(GridModel):
    """A quantization ``grid`` and ``codebooks`` indexed by subvector, centroid and dimension."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        num_subvectors: int = NUM_SUBVECTORS,
        entries: int = CODEBOOK_SIZE,
        iterations: int = ITERATIONS,
        scale: int = SCALE,
    ) -> Self:
        """Train on all rows of ``embeddings`` (``vec_id``, ``embedding``), ignoring other columns.

        Centroids are initialized from the first ``entries`` vectors (or all, if there are fewer),
        ordered by id with nulls last and then by vector. Each iteration updates a centroid to the
        mean of its assigned subvectors, rounded down. Centroids of empty clusters are unchanged.

        Vectors that are null or contain a null, NaN or infinity are dropped. Short or empty vectors
        are zero-padded to the maximum length, rounded up to a multiple of ``num_subvectors``. Rows
        are not deduplicated, and empty input produces empty codebooks. Raises ``ValueError`` if a
        component is large enough that a squared distance could overflow int64.
        """
        if num_subvectors < 1 or not 1 <= entries <= 256:
            raise ValueError(
                "a code needs a part, and a codebook from 1 to 256 entries"
            )
        vectors = filter_valid_vectors(embeddings, ["vec_id"])
        data_grid = QuantizationGrid.of(vectors, scale, num_subvectors)
        grid = replace(
            data_grid, limit=math.isqrt((2**63 - 1) // (4 * data_grid.dimensions))
        )
        if data_grid.limit > grid.limit:
            raise ValueError(f"a component is beyond {grid.limit / scale:g} in size")

        seed_rows = (
            vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .limit(entries)
            .toArrow()
        )
        seed_vectors = grid.integers(seed_rows["embedding"].combine_chunks())
        quantizer = cls(grid, np.stack(np.hsplit(seed_vectors, num_subvectors)))
        for _ in range(iterations if len(seed_vectors) else 0):
            quantizer = quantizer._improved(vectors.select("embedding"))
        return quantizer

    @property
    def sha256(self) -> str:
        """A digest of the codebook values, identifying which codebooks produced stored codes."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()

    def encode(
        self, embeddings: DataFrame, keep_cols: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Return ``keep_cols``, the binary ``code`` and the squared ``error`` for each valid row.

        Ties between equidistant centroids are broken by the lowest index.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, _, assignments, errors in self._assigned(batches):
                bounds = len(self.codebooks) * np.arange(len(errors) + 1)
                codes = binary_array(assignments.T.astype(np.uint8).ravel(), bounds)
                yield pa.record_batch([*rows.columns, codes, errors], schema.names)

        vectors = filter_valid_vectors(embeddings, keep_cols)
        schema = StructType(
            [*vectors.schema[:-1], *schema_of(code=BinaryType(), error=LONG)]
        )
        return vectors.mapInArrow(encode_batches, schema)

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from the grid cell midpoints of its centroids, preserving nulls."""
        subvector_ids = np.arange(len(self.codebooks))

        @F.arrow_udf("array<float>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            assignments = flatten_bytes(codes.fill_null(bytes(len(subvector_ids))))[
                0
            ].reshape(-1, len(subvector_ids))
            values = (
                self.codebooks[subvector_ids, assignments].ravel() + 0.5
            ) / self.grid.scale
            bounds = pa.array(
                self.grid.dimensions * np.arange(len(codes) + 1), pa.int32()
            )
            return pa.ListArray.from_arrays(
                bounds, values.astype(np.float32), mask=codes.is_null()
            )

        return decode_batch(code)

    def _improved(self, vectors: DataFrame) -> Self:
        num_subvectors, num_centroids, subvector_dim = self.codebooks.shape

        def compute_batch_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for _, subvectors, assignments, _ in self._assigned(batches):
                yield np.stack(
                    [
                        _compute_cluster_stats(*pair, num_centroids)
                        for pair in zip(subvectors, assignments)
                    ]
                )

        totals = sum_partition_arrays(
            vectors,
            compute_batch_stats,
            (num_subvectors, num_centroids, 1 + subvector_dim),
            "long",
        )
        counts, sums = totals[..., :1], totals[..., 1:]
        return replace(
            self, codebooks=np.where(counts, sums // counts.clip(1), self.codebooks)
        )

    def _assigned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray, np.ndarray]]:
        """Yield chunks of rows with their subvectors, centroid assignments and squared errors."""
        trees = list(map(Gnat, self.codebooks))
        for rows, matrix in self.grid.matrices(batches):
            if not self.codebooks.size:
                raise ValueError("the codebooks were fitted without any vector")
            subvectors = np.hsplit(matrix, len(trees))
            neighbors = [
                tree.nearest(subvector) for tree, subvector in zip(trees, subvectors)
            ]
            assignments = np.stack([neighbor.index for neighbor in neighbors])
            yield rows, subvectors, assignments, sum(
                neighbor.squared for neighbor in neighbors
            )


def _compute_cluster_stats(
    subvectors: np.ndarray, assignments: np.ndarray, num_centroids: int
) -> np.ndarray:
    """Return one row per centroid: the count of its assigned subvectors, followed by their sum."""
    sums = np.zeros((num_centroids, subvectors.shape[1]), np.int64)
    np.add.at(sums, assignments, subvectors)
    return np.column_stack([np.bincount(assignments, minlength=num_centroids), sums])
