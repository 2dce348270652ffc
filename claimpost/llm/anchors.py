"""Select content-defined anchors, which are the same for every copy of a passage at any position.

A window is a fixed-length substring. Its anchor (or minimizer) is the substring of about half that
length with the smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Equal
windows have equal anchors at the same offset, and consecutive windows usually share an anchor.
"""

from dataclasses import dataclass

import numpy as np

from claimpost.llm.arrays import sliding_uint64, mix64, run_start_mask

# Windows are scanned in chunks of this size, so a position in a chunk fits in a hash's low bits.
_SCAN_WINDOWS = 1 << 14
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MIN_WINDOW, MAX_WINDOW = 8, 1 << 14


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor, covering every window of the input."""

    text: np.ndarray
    ordinal: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    content: np.ndarray, text_bounds: np.ndarray, window: int
) -> AnchorRuns:
    """Split concatenated texts into anchor runs. Windows never cross a text boundary.

    Each run records its text index (``text``), its index within that text (``ordinal``), the offset
    of its first window in ``content`` (``start``), its window count (``windows``), the offset from
    ``start`` to the anchor (``lead``) and the anchor's hash (``anchor``).
    """
    window_count = max(len(content) - window + 1, 0)
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for offset in range(0, window_count, _SCAN_WINDOWS):
        starts, positions, hashes = _scan(
            content[offset : offset + _SCAN_WINDOWS + window - 1], window
        )
        chunk_results.append((starts + offset, positions + offset, hashes))
    starts, positions, hashes = map(np.concatenate, zip(*chunk_results))
    is_run_start = run_start_mask(positions)
    starts = starts[is_run_start]
    positions = positions[is_run_start]
    hashes = hashes[is_run_start]

    text_indices = np.searchsorted(text_bounds, positions, "right") - 1
    ends = np.minimum(
        np.append(starts, window_count)[1:], text_bounds[text_indices + 1] - window + 1
    )
    starts = np.maximum(starts, text_bounds[text_indices])
    nonempty = np.flatnonzero(starts < ends)
    text_indices = text_indices[nonempty]
    starts = starts[nonempty]
    ordinals = (
        np.arange(len(nonempty))
        - np.searchsorted(text_indices, np.arange(len(text_bounds)))[text_indices]
    )
    return AnchorRuns(
        text_indices,
        ordinals,
        starts,
        ends[nonempty] - starts,
        positions[nonempty] - starts,
        mix64(hashes[nonempty]),
    )


def _scan(
    content: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's first window, anchor position and hash. Ties pick the leftmost anchor."""
    anchor_bytes = 8 * max(window // 16, 1)
    block_hashes = sliding_uint64(content) * _HASH_MULTIPLIER
    block_hashes ^= block_hashes >> 32
    candidate_count = len(content) - anchor_bytes + 1
    hashes = block_hashes[:candidate_count] * _HASH_MULTIPLIER
    for offset in range(8, anchor_bytes, 8):
        hashes += block_hashes[offset : offset + candidate_count]
        hashes *= _HASH_MULTIPLIER

    sliding_min = hashes & ~_POSITION_MASK
    sliding_min |= np.arange(candidate_count, dtype=np.uint64)
    span = 1
    candidates_per_window = window - anchor_bytes + 1
    while span < candidates_per_window:
        step = min(span, candidates_per_window - span)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        span += step
    starts = np.flatnonzero(run_start_mask(sliding_min))
    positions = (sliding_min[starts] & _POSITION_MASK).astype(np.int64)
    return starts, positions, hashes[positions]
