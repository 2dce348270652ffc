"""Shared utilities for embedding operators: vector validation and integer quantization."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.schemas import column_named
from claimpost.sources.files import Folder, NewFolder

# Every task holds codebooks and covariance matrices in memory, so their size must be bounded.
MAX_DIMENSIONS = 4_096

_MODEL_FILE = "model.json"
_MATRIX_CELLS = 1 << 19
_SUM_COLUMNS = [f"sum_{i}" for i in range(16)]


def filter_valid_vectors(
    embeddings: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` and ``embedding`` for rows whose vector contains only finite values."""
    vector = F.col("embedding")
    # array_contains never returns false for an array with a null, so those rows are dropped too.
    has_no_missing = ~F.array_contains(vector, math.nan)
    is_finite = (F.size(vector) == 0) | (_max_abs_value() < math.inf)
    return embeddings.where(has_no_missing & is_finite).select(
        *map(column_named, keep_cols), vector
    )


@dataclass(frozen=True)
class QuantizationGrid:
    """Integer quantization: multiply by ``scale``, round down and zero-pad to ``dimensions``."""

    scale: int
    dimensions: int
    limit: int

    @classmethod
    def of(cls, vectors: DataFrame, scale: int, pad_to_multiple: int = 1) -> Self:
        """Fit the smallest grid covering all valid vectors; ``limit`` bounds the scaled values."""
        max_length, max_abs = vectors.agg(
            F.max(F.size("embedding")), F.max(_max_abs_value())
        ).first()
        dimensions = pad_to_multiple * math.ceil((max_length or 1) / pad_to_multiple)
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"a vector has {max_length} components, more than {MAX_DIMENSIONS}"
            )
        return cls(scale, dimensions, math.ceil(min(max_abs or 0, 2**63) * scale))

    def matrices(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield ``filter_valid_vectors`` output in chunks of (other columns, quantized matrix)."""
        chunk_size = _MATRIX_CELLS // self.dimensions
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch[start : start + chunk_size]
                yield chunk.drop_columns("embedding"), self.integers(chunk["embedding"])

    def integers(self, vectors: pa.Array) -> np.ndarray:
        values = np.floor(
            vectors.flatten().cast(pa.float64(), safe=False).to_numpy() * self.scale
        )
        if np.abs(values).max(initial=0) > self.limit:
            raise ValueError(
                f"a component is beyond {self.limit / self.scale:g} in size"
            )
        if (lengths := vectors.value_lengths().to_numpy()).max(
            initial=0
        ) > self.dimensions:
            raise ValueError(
                f"a vector has more than the {self.dimensions} components fitted"
            )
        matrix = np.zeros((len(vectors), self.dimensions), np.int64)
        matrix[np.arange(self.dimensions) < lengths[:, None]] = values
        return matrix


@dataclass(frozen=True)
class GridModel:
    """Base class for models fitted on a ``grid``, with save and load for scalars and arrays."""

    grid: QuantizationGrid

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a folder that must be new, since stored results depend on the saved model."""
        fields = {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }
        NewFolder(spark, path).write_json(
            _MODEL_FILE, fields | {"shapes": self._shapes()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        fields = Folder(spark, path).read_json(_MODEL_FILE)
        for name, shape in fields.pop("shapes").items():
            fields[name] = np.reshape(fields[name], shape)
        return cls(QuantizationGrid(**fields.pop("grid")), **fields)

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            name: value.shape for name, value in vars(self).items() if np.ndim(value)
        }


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    sql_type: str,
) -> np.ndarray:
    """Sum the ``long`` or ``double`` arrays that ``partition_fn`` yields across all partitions.

    Each task computes a partial sum and Spark aggregates them, so only one array is collected.
    """
    block_size = len(_SUM_COLUMNS)
    size = math.prod(shape)
    num_blocks = math.ceil(size / block_size)
    dtype = {"long": np.int64, "double": np.float64}[sql_type]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((num_blocks, block_size), dtype)
        for array in partition_fn(batches):
            partial_sums.ravel()[:size] += array.ravel()
        nonzero_blocks = np.flatnonzero(partial_sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_blocks, *partial_sums[nonzero_blocks].T], ["block", *_SUM_COLUMNS]
        )

    schema = ", ".join(["block long", *(f"{name} {sql_type}" for name in _SUM_COLUMNS)])
    sums = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("block")
        .sum(*_SUM_COLUMNS)
        .toArrow()
    )
    block_ids, *columns = (column.to_numpy() for column in sums.columns)
    total = np.zeros((num_blocks, block_size), dtype)
    total[block_ids] = np.column_stack(columns)
    return total.ravel()[:size].reshape(shape)


def _max_abs_value() -> Column:
    extremes = (fn("embedding").cast("double") for fn in (F.array_min, F.array_max))
    return F.greatest(*map(F.abs, extremes))
