"""SimHash near-duplicate detection, using a range join on per-segment bit counts.

A fingerprint is split into 32 two-bit segments, whose bit counts map it to a point in
{0, 1, 2}^32. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints. Points are assigned to
the cells of several grids, each cell is range-joined on Manhattan distance, and the candidate
pairs are verified against the fingerprints.

Each grid partitions on half of the axes and ignores the others. Two points within distance d
differ on at most d axes, and the grids are chosen so that any d axes are ignored by one of them
(Pagh, "Locality-sensitive hashing without false negatives", SODA 2016). No match is missed.

Fingerprints are deduplicated before the join, and skewed cells are split across tasks. Large cells
use a breadth-first search that skips visited points, so the pairs within a large group of near
duplicates are never enumerated. Each task emits only a spanning forest.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpost.llm.arrays import SLICE_BYTES, run_bounds, rebatch_by_key
from claimpost.llm.corpus import doc_id, filter_kept_docs, text_hash, texts_of
from claimpost.operators.components import (
    connected_components,
    local_connected_components,
)
from claimpost.operators.joins import broadcast_if_small, lookup_join
from claimpost.sources.workspace import materialize, materialize_and_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# A cell with more points than this is split into cells of at most about twice as many.
CELL_POINTS = 4_096

_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
_JOIN_ROWS = 100_000
_MAX_PENDING_EDGES = 500_000
# Cells with up to this many points share one vectorized sweep; each larger cell gets its own BFS.
_MAX_SWEEP_POINTS = 128
# Number of distances computed per BFS step, sized to fit the CPU cache.
_BFS_BATCH_DISTANCES = 1 << 16
_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bigint: the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null text or text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        contents = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        fingerprints = (
            _compute_fingerprint(content, shingle_words) for content in contents
        )
        return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint``,
    ``component_id`` (the group's smallest ``doc_id``) and ``kept`` (true for exactly one row per
    group, which has that id). Empty and null texts form a group like any other. A null ``doc_id``
    sorts last, and duplicate rows belong to the same group. Texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        texts_of(docs).select(
            "doc_id",
            text_hash().alias("text_hash"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "serial"
    )
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_near_duplicate_edges(
        points.select("fingerprint"), max_distance, cell_points
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    labeled_points = lookup_join(points, components, ["fingerprint"])
    labeled_points = labeled_points.withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    leaders = labeled_points.groupBy("group").agg(F.min("first").alias("leader"))
    leader_by_fingerprint = lookup_join(
        labeled_points.drop("first"), leaders, ["group"], "inner"
    )
    return lookup_join(
        fingerprints, leader_by_fingerprint, ["fingerprint"], "inner"
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("serial") == F.col("leader.serial")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each SimHash group."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return filter_kept_docs(
        docs, groups, {"doc_id": doc_id(), "text_hash": text_hash()}
    )


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int = MAX_DISTANCE, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return edges (``left``, ``right``) that span the graph of pairs within ``max_distance``.

    ``points`` must be unique on ``fingerprint``, and is read twice. The number of grids doubles
    with each increment of ``max_distance``.
    """
    position = segment_counts(F.col("fingerprint"))
    cells = [
        F.xxhash64(F.lit(grid_index), position.bitwiseAND(F.lit(mask).cast("long")))
        for grid_index, mask in enumerate(build_grid_masks(max_distance))
    ]
    assignments = points.select("fingerprint", F.explode(F.array(*cells)).alias("cell"))
    return (
        _split_skewed_cells(assignments, cell_points)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_join_cells, max_distance=max_distance), "left long, right long"
        )
    )


def segment_counts(bits: Column) -> Column:
    """Map a fingerprint to its point, encoding segment bit counts 0, 1 and 2 as 00, 01 and 11.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def build_grid_masks(max_distance: int) -> list[int]:
    """Return each grid's axes as a signed 64-bit mask with two bits per axis.

    Axes and grids are indexed by (d + 1)-bit vectors, and a grid uses the axes whose dot product
    with it is odd. Any d vectors have a common orthogonal vector, whose grid ignores those axes.
    """
    n_vectors = 2 ** (max_distance + 1) - 1
    codes = [1 + axis * n_vectors // _SEGMENTS for axis in range(_SEGMENTS)]
    masks = {
        sum(
            0b11 << 2 * axis
            for axis, code in enumerate(codes)
            if (code & grid).bit_count() % 2
        )
        for grid in range(1, n_vectors + 1)
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _split_skewed_cells(assignments: DataFrame, cell_points: int) -> DataFrame:
    """Salt the points of each skewed cell, and create a subcell for every pair of salt values."""
    salt_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / cell_points).alias("parts")
    )
    skewed_cells, n_skewed = materialize_and_count(
        salt_counts.where(F.col("parts") > 1)
    )
    if not n_skewed:
        return assignments
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("parts")) + 1
    subcells = F.transform(
        F.array_remove(F.sequence(F.lit(1).cast("long"), "parts"), salt),
        lambda other: F.xxhash64("cell", F.least(salt, other), F.greatest(salt, other)),
    )
    return lookup_join(
        assignments, broadcast_if_small(skewed_cells, n_skewed), ["cell"]
    ).select(
        "fingerprint", F.explode(F.coalesce(subcells, F.array("cell"))).alias("cell")
    )


def _join_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell", _JOIN_ROWS):
        edges = [np.empty((2, 0), np.uint64)]
        n_pending = 0
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for pairs in _find_cell_edges(
            batch["cell"].to_numpy(), fingerprints, max_distance
        ):
            edges.append(pairs)
            n_pending += pairs.shape[1]
            if n_pending > _MAX_PENDING_EDGES:
                edges = [local_connected_components(np.concatenate(edges, axis=1))]
                n_pending = 0
        forest = local_connected_components(np.concatenate(edges, axis=1)).view(
            np.int64
        )
        yield pa.record_batch(
            list(forest[:, forest[0] != forest[1]]), names=["left", "right"]
        )


def _find_cell_edges(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    bounds = run_bounds(cells)
    is_large = np.diff(bounds) > _MAX_SWEEP_POINTS
    for start, end in zip(bounds[:-1][is_large], bounds[1:][is_large]):
        yield _find_bfs_edges(fingerprints[start:end], max_distance)
    in_small_cell = np.repeat(~is_large, np.diff(bounds))
    yield from _find_pairs_in_range(
        cells[in_small_cell], fingerprints[in_small_cell], max_distance
    )


def _find_bfs_edges(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Search a cell breadth first, and return a 2 x n array of edges from points to their roots.

    Points are reordered during the search: those before ``head`` have been expanded, those from
    ``head`` to ``tail`` are queued, and only the unvisited rest are candidate neighbors.
    """
    fingerprints, positions, roots = (
        fingerprints.copy(),
        _segment_counts_numpy(fingerprints),
        fingerprints.copy(),
    )
    head = tail = 0
    while tail < len(fingerprints):
        if head == tail:
            root = roots[tail] = fingerprints[tail]
            tail += 1
        batch_size = max(_BFS_BATCH_DISTANCES // (len(fingerprints) - tail + 1), 1)
        frontier = slice(head, head := min(head + batch_size, tail))
        in_range = (
            np.bitwise_count(positions[frontier, None] ^ positions[tail:])
            <= max_distance
        )
        if (neighbors := tail + np.flatnonzero(in_range.any(axis=0))).size:
            neighbors = neighbors[
                np.bitwise_count(
                    fingerprints[frontier, None] ^ fingerprints[neighbors]
                ).min(0)
                <= max_distance
            ]
            slots = np.arange(tail, tail := tail + len(neighbors))
            incoming = neighbors[neighbors >= tail]
            outgoing = slots[~np.isin(slots, neighbors)]
            for column in (fingerprints, positions):
                column[incoming], column[outgoing] = column[outgoing], column[incoming]
            roots[slots] = root
    return np.stack([fingerprints, roots])[:, fingerprints != roots]


def _find_pairs_in_range(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Find pairs by sweeping each cell in coordinate-sum order; nearby points have similar sums."""
    order = np.lexsort((np.bitwise_count(fingerprints), cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    sums = np.bitwise_count(fingerprints)
    positions = _segment_counts_numpy(fingerprints)
    left = np.arange(len(fingerprints))
    for step in count(1):
        left = left[left + step < len(fingerprints)]
        left = left[cells[left + step] == cells[left]]
        left = left[sums[left + step] - sums[left] <= max_distance]
        if not left.size:
            return
        candidates = left[
            np.bitwise_count(positions[left] ^ positions[left + step]) <= max_distance
        ]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + step]])
        yield pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]


def _segment_counts_numpy(fingerprints: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``segment_counts``, for use inside a task."""
    low = fingerprints & _LOW_BITS_MASK
    high = fingerprints >> 1 & _LOW_BITS_MASK
    return low | high | (low & high) << 1


def _compute_fingerprint(content: bytes, shingle_words: int) -> np.uint64:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(content, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return np.packbits(bit_counts * 2 > n_shingles, bitorder="little").view("<u8")[0]


def _shingle_hashes(content: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, processing the text in chunks."""

    def hash_shingles(words: list[bytes], width: int) -> np.ndarray:
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        return np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )

    words, start, is_short = [], 0, True
    while start < len(content):
        separator = _WHITE_SPACE.search(content, start + SLICE_BYTES)
        end = separator.end() if separator else len(content)
        words += content[start:end].lower().split()
        start = end
        if len(words) >= shingle_words:
            yield hash_shingles(words, shingle_words)
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short:
        yield hash_shingles(words, len(words))
