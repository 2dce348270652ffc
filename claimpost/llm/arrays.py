"""NumPy helpers for processing Arrow batches on executors."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Intermediate arrays are several times larger than the text and are fastest when they fit in cache.
SLICE_BYTES = 1 << 20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, bounds, content = values.buffers()
    count = values.offset + len(values) + 1
    bounds = np.frombuffer(bounds, np.int64 if is_large else np.int32, count)
    bounds = bounds[values.offset :].astype(np.int64)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def pack_bitmap_words(keys: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
    """Pack bit positions into 64-bit words, returning each word's key, index and bits."""
    starts = run_bounds(keys, positions >> 6)[:-1]
    bits = np.bitwise_or.reduceat(
        np.left_shift(1, positions & 63, dtype=np.int64), starts
    )
    return [keys[starts], (positions[starts] >> 6).astype(np.int32), bits]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(content: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, f"{byte_order}u8", padded, strides=(1,))


def slice_by_size(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive runs totaling at most ``limit``, or of one oversized run."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    return (
        texts[row_slice] for row_slice in slice_by_size(flatten_bytes(texts)[1], limit)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``limit`` bytes in ``column``, or one oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(flatten_bytes(batch[column])[1], limit):
            yield batch[row_slice]
        _release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    buffered, buffered_rows = [], 0
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start and buffered_rows + last_group_start >= min_rows:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
            buffered_rows = 0
            batch = batch[last_group_start:]
        buffered.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffered)


def _release_memory() -> None:
    """Release unused memory, since a reused worker would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
