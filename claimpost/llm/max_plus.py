"""Viterbi search over piece lattices, with max-plus algebra to combine paths across chunks."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimpost.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
    slice_by_size,
    concat_ranges,
    iter_text_slices,
)
from claimpost.llm.piece_model import PieceModel

# Characters per vectorized batch. Long segments take many steps, so they use larger batches.
_WORD_LATTICE, _CHUNK_LATTICE = 1 << 17, 1 << 19


class Chunk(NamedTuple):
    """A chunk of normalized text, spanning ``start`` to ``end`` within ``text``.

    ``text`` overlaps each adjacent chunk by the maximum piece length.
    """

    text: str
    start: int
    end: int


class BoundaryState(NamedTuple):
    """A path's state at a boundary: the piece covering the last character before it."""

    piece: int
    start: int
    end: int


class TransferMatrix(NamedTuple):
    """A chunk's best path scores, where ``matrix[i, j]`` is from entry state i to exit state j.

    ``entries`` and ``exits`` hold the end offset of each state's piece in the chunk text.
    """

    matrix: np.ndarray
    entries: list[int]
    exits: list[int]


class Lattices:
    """Vectorized Viterbi forward pass over a batch of texts, each continuing from a given piece.

    ``best`` holds the best path score at each position and ``last`` that path's final piece.
    ``starts`` and ``ends`` give each text's range of positions.
    """

    def __init__(
        self, model: PieceModel, texts: Sequence[str], prev_pieces: Sequence[int] | int
    ):
        self._model = model
        self._chars = np.frombuffer(
            model.barrier.join(texts).encode("utf-32-le"), "<u4"
        )
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = lengths_to_bounds(lengths + 1)[:-1]
        self.ends = self.starts + lengths
        self.best = np.zeros(len(self._chars) + 1)
        self.last = np.zeros(len(self._chars) + 1, np.int32)
        self.last[self.starts] = prev_pieces
        self._last_length = np.zeros(len(self._chars) + 1, np.int32)

        pieces_by_end = model.pieces_ending(self._chars)
        order = np.argsort(lengths, kind="stable")
        for step in range(1, lengths.max(initial=0) + 1):
            positions = (
                self.starts[order[np.searchsorted(lengths, step, sorter=order) :]]
                + step
            )
            candidates = pieces_by_end[positions, :step]
            rows, lookbacks = np.nonzero(candidates >= 0)
            piece_starts = positions[rows] - lookbacks - 1
            is_reachable = self.best[piece_starts] > -np.inf
            rows = rows[is_reachable]
            lookbacks = lookbacks[is_reachable]
            piece_starts = piece_starts[is_reachable]
            scores = np.full(candidates.shape, -np.inf)
            weights = model.steps.weights(
                self.last[piece_starts], candidates[rows, lookbacks]
            )
            scores[rows, lookbacks] = self.best[piece_starts] + weights
            # Break ties by choosing the path that ends in the longest piece.
            best_index = np.arange(len(positions)), candidates.shape[1] - 1 - scores[
                :, ::-1
            ].argmax(axis=1)
            self.best[positions], self.last[positions] = (
                scores[best_index],
                candidates[best_index],
            )
            self._last_length[positions] = best_index[1] + 1

    def backtrace(self) -> pa.Array:
        """Return the token IDs on the best path through each text."""
        is_end = np.zeros(len(self.last), bool)
        positions, starts = self.ends, self.starts
        while positions.size:
            positions, starts = (
                positions[positions > starts],
                starts[positions > starts],
            )
            is_end[positions] = True
            positions = positions - self._last_length[positions]
        ends = np.flatnonzero(is_end)
        pieces = self.last[ends]

        is_fallback = pieces == self._model.fallback
        unknown_chars = self._chars[ends[is_fallback] - 1]
        counts = np.ones(len(pieces), np.int64)
        counts[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(pieces, counts)
        bounds = lengths_to_bounds(counts)
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(bounds[:-1][is_fallback], counts[is_fallback])] = (
            self._model.byte_ids[utf8_bytes]
        )
        text_offsets = np.append(np.searchsorted(ends, self.starts), len(ends))
        return list_array(ids, bounds[text_offsets])


def find_best_paths(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Return the token IDs for each normalized text.

    A position that no piece spans lies on every path, so texts are split at these positions and
    each distinct segment is solved once, independently of the others.
    """
    text_bytes, text_bounds = flatten_bytes(texts)
    is_cut = model.forced_cuts(text_bytes)
    is_cut[text_bounds] = True
    cuts = np.flatnonzero(is_cut)
    segments = binary_array(text_bytes, cuts).dictionary_encode()
    encoded_batches = [
        Lattices(
            model, batch.to_numpy(zero_copy_only=False), model.fallback
        ).backtrace()
        for batch in iter_text_slices(
            segments.dictionary.cast(pa.string()), _WORD_LATTICE
        )
    ]
    ids = (
        pa.chunked_array(encoded_batches, pa.list_(pa.int32()))
        .combine_chunks()
        .take(segments.indices)
    )
    return list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(cuts, text_bounds)]
    )


def split_into_chunks(model: PieceModel, text: str, size: int) -> Iterator[Chunk]:
    """Split normalized text every ``size`` characters. Empty text yields one chunk."""
    for start in range(0, len(text) or 1, size):
        context_start = max(start - model.longest, 0)
        end = min(start + size, len(text))
        yield Chunk(
            text[context_start : end + model.longest],
            start - context_start,
            end - context_start,
        )


def compute_transfer_matrices(
    model: PieceModel, chunks: Sequence[Chunk]
) -> Iterator[TransferMatrix]:
    """Yield each chunk's transfer matrix, up to an additive constant."""
    entry_states = [
        _states_at_boundary(model, chunk.text, chunk.start) for chunk in chunks
    ]
    texts = [_trim_chunk_middle(model, chunk) for chunk in chunks]
    sizes = [len(text) * len(states) for text, states in zip(texts, entry_states)]
    for batch in slice_by_size(lengths_to_bounds(sizes), _CHUNK_LATTICE):
        rows = [
            (text, state)
            for text, entries in zip(texts[batch], entry_states[batch])
            for state in entries
        ]
        lattices = Lattices(
            model,
            [text[state.end :] for text, state in rows],
            [state.piece for _, state in rows],
        )
        ends_by_chunk = np.split(
            lattices.ends, np.cumsum([len(entries) for entries in entry_states[batch]])
        )
        for chunk, entries, ends in zip(
            chunks[batch], entry_states[batch], ends_by_chunk
        ):
            exits = _states_at_boundary(model, chunk.text, chunk.end)
            positions = ends[:, None] - [
                len(chunk.text) - state.start for state in exits
            ]
            pieces = np.broadcast_to(
                [state.piece for state in exits], positions.shape
            ).ravel()
            weights = model.steps.weights(lattices.last[positions.ravel()], pieces)
            matrix = lattices.best[positions] + weights.reshape(positions.shape)
            yield TransferMatrix(
                matrix, [state.end for state in entries], [state.end for state in exits]
            )


def max_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the transfer matrices of consecutive chunks by max-plus multiplication."""
    return reduce(
        lambda left, right: (left[:, :, None] + right[None]).max(axis=1), matrices
    )


def backtrack_states(
    matrices: Sequence[np.ndarray], entry_state: int, exit_state: int
) -> list[int]:
    """Return the best path's state at each chunk boundary, given its entry and exit states."""
    best_scores = matrices[0][entry_state]
    backpointers = []
    for matrix in matrices[1:]:
        scores = best_scores[:, None] + matrix
        best_scores = scores.max(axis=0)
        backpointers.append(scores.argmax(axis=0))
    states = [exit_state]
    for prev_states in reversed(backpointers):
        states.append(int(prev_states[states[-1]]))
    return [entry_state, *reversed(states)]


def _states_at_boundary(
    model: PieceModel, text: str, boundary: int
) -> list[BoundaryState]:
    """Return a state for each piece covering the character before ``boundary``.

    The start and end of a text each have a single zero-length state.
    """
    if boundary in (0, len(text)):
        return [BoundaryState(model.fallback, boundary, boundary)]
    states = [
        BoundaryState(model.ids[text[start:end]], start, end)
        for start in range(max(boundary - model.longest, 0), boundary)
        for end in range(boundary, min(start + model.longest, len(text)) + 1)
        if text[start:end] in model.ids
    ]
    return states or [BoundaryState(model.fallback, boundary - 1, boundary)]


def _trim_chunk_middle(model: PieceModel, chunk: Chunk) -> str:
    """Drop the text between the first and last forced cuts, as it scores the same on all paths."""
    start = chunk.start + model.longest
    end = chunk.end - model.longest
    inner_bytes = chunk.text[start : max(start, end)].encode()
    cuts = np.flatnonzero(model.forced_cuts(np.frombuffer(inner_bytes, np.uint8)))[1:-1]
    if len(cuts) < 2:
        return chunk.text
    head = inner_bytes[: cuts[0]].decode()
    tail = inner_bytes[cuts[-1] :].decode()
    return chunk.text[:start] + head + model.barrier + tail + chunk.text[end:]
