"""A SentencePiece model represented as a lattice of candidate pieces and transition weights.

The encoding of a text is the maximum-weight path through its lattice. For a unigram model, a
transition's weight is the score of its target piece. A BPE model has no such scores, but a piece
sequence is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation,
yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
Transitions therefore have weight -1 for such compatible pairs and negative infinity otherwise, so
the only finite-weight path is the encoding.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from claimpost.llm.arrays import binary_array, flatten_bytes, mix64

# SentencePiece's whitespace marker, its surface form for an unknown piece, and the penalty it
# subtracts from the minimum score for an unknown character.
SPACE_SIGN = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_CODE_POINTS = 0x110000
_MAX_CACHED_PAIRS = 1 << 20


class PieceModel:
    """A unigram or BPE model with byte fallback and without user-defined symbols.

    Pieces and normalized texts use plain spaces. The piece ID ``fallback`` represents any
    out-of-vocabulary character, which is encoded as its bytes.
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self.fallback = vocab_size = processor.get_piece_size()
        pieces = processor.id_to_piece(list(range(vocab_size)))
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                "the model has no byte fallback, so its encoding would lose text"
            )
        self.ids = {
            piece.replace(SPACE_SIGN, " "): piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if not set("".join(self.ids)) <= set(self.ids):
            raise ValueError(
                "the model has pieces whose characters are not pieces themselves"
            )

        surfaces = [b""] * vocab_size
        for text, piece_id in self.ids.items():
            surfaces[piece_id] = text.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[processor.unk_id()] = UNKNOWN_TEXT.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        self._has_prefix = np.array([piece.startswith(SPACE_SIGN) for piece in pieces])
        self._has_prefix &= processor.normalize("a") != "a"

        scores = np.array(processor.get_score(list(range(vocab_size))))
        if _is_unigram(processor):
            self.steps = _UnigramTransitions(scores, list(self.ids.values()))
        else:
            self.steps = _BpeTransitions(self.ids, scores)
        self.longest = max(map(len, self.ids))
        self._joinable = _build_byte_adjacency(self.ids)
        self._trie_keys, self._trie_pieces = _build_trie(self.ids)
        self.barrier = next(
            c for c in map(chr, reversed(range(_CODE_POINTS))) if c not in self.ids
        )

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text).replace(SPACE_SIGN, " ") if text else ""

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets in UTF-8 ``data`` (end included) that no piece can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def pieces_ending(self, chars: np.ndarray) -> np.ndarray:
        """Return matching piece IDs indexed by [exclusive end, length - 1], or -1 for no match."""
        piece_ids = np.full((len(chars) + 1, self.longest), -1, np.int32)
        piece_ids[1:, 0] = self.fallback
        starts = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        for length in range(1, self.longest + 1):
            count = np.searchsorted(starts, len(chars) - length, "right")
            starts = starts[:count]
            keys = nodes[:count] * _CODE_POINTS + chars[starts + length - 1]
            nodes = self._trie_keys.get_indexer(keys) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids[starts + length, length - 1] = self._trie_pieces[nodes]
        return piece_ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode flattened token IDs, delimited by ``offsets``. Invalid UTF-8 becomes U+FFFD."""
        if ids.size and not 0 <= ids.min() <= ids.max() < self.fallback:
            raise ValueError("a token id is not in the model's vocabulary")
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = binary_array(data, byte_offsets[offsets])
        nonempty_idx = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        first_idx = nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])]
        has_prefix = np.append(self._has_prefix[ids], False)[first_idx] & (
            first_idx < offsets[1:]
        )
        texts = pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


class _UnigramTransitions:
    def __init__(self, scores: np.ndarray, ordinary: list[int]):
        self._scores = np.append(scores, scores[ordinary].min() - UNKNOWN_PENALTY)

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._scores[piece_ids]


class _BpeTransitions:
    """BPE transition weights. Pair compatibility is checked by replaying each piece's merges."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores) + 1
        piece_scores = {text: float(scores[piece_id]) for text, piece_id in ids.items()}
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: score
            for text, score in piece_scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merge_keys = pd.Index(np.array(list(merges), np.int64))
        self._merge_scores = np.array([*merges.values(), -np.inf], np.float32)

        # Per piece and merge step: the merge score, and the first and last symbols before merging.
        shape = (self._size, max(map(len, ids)))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first, self._last = (
            np.full(shape, len(scores), np.int32) for _ in range(2)
        )
        self._forms = np.ones(self._size, bool)
        for text, piece_id in ids.items():
            self._record(text, piece_id, ids, piece_scores)
        self._seen_keys = self._seen_weights = None

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if self._seen_keys is None:
            self._seen_keys = np.full(_MAX_CACHED_PAIRS, -1)
            self._seen_weights = np.zeros(_MAX_CACHED_PAIRS, np.float32)
        keys = prev_ids.astype(np.int64) * self._size + piece_ids
        slots = (mix64(keys.view(np.uint64)) % _MAX_CACHED_PAIRS).view(np.int64)
        weights = self._seen_weights[slots]
        if (misses := np.flatnonzero(self._seen_keys[slots] != keys)).size:
            new_keys, idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new_weights = np.where(
                self._stay_apart(*np.divmod(new_keys, self._size)), -1, -np.inf
            )
            self._seen_keys[slots[misses[idx]]] = new_keys
            self._seen_weights[slots[misses[idx]]] = new_weights
            weights[misses] = new_weights[inverse]
        return weights

    def _record(
        self,
        text: str,
        row: int,
        ids: Mapping[str, int],
        piece_scores: Mapping[str, float],
    ) -> None:
        symbols = list(text)
        for step in range(len(text)):
            self._first[row, step], self._last[row, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merge_scores = [
                piece_scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                break
            self._next_score[row, step] = best_score
            pos = merge_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self._forms[row] = len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that BPE reproduces without merging across their boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        is_compatible = self._forms[left] & self._forms[right]
        pair_idx = np.arange(len(left))
        left_step, right_step = np.zeros_like(left), np.zeros_like(right)
        while pair_idx.size:
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            keys = self._last[left, left_step] * np.int64(self._size)
            keys += self._first[right, right_step]
            cross_score = self._merge_scores[self._merge_keys.get_indexer(keys)]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[pair_idx[merges_across]] = False
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            pair_idx, left, right, left_step, right_step = (
                arr[is_active] for arr in (pair_idx, left, right, left_step, right_step)
            )
        return is_compatible


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _build_byte_adjacency(ids: Mapping[str, int]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be adjacent within a piece or character."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    pairs = {pair for piece in map(str.encode, ids) for pair in zip(piece, piece[1:])}
    for first, second in pairs:
        adjacency[first, second] = True
    return adjacency.ravel()


def _build_trie(ids: Mapping[str, int]) -> tuple[pd.Index, np.ndarray]:
    """Return each trie node's packed (parent, character) key and piece ID. The root has no key."""
    nodes = {"": 0}
    for text in ids:
        for length in range(1, len(text) + 1):
            nodes.setdefault(text[:length], len(nodes))
    keys = [
        nodes[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1])
        for prefix in nodes
        if prefix
    ]
    return pd.Index(np.array(keys, np.int64)), np.array(
        [ids.get(p, -1) for p in nodes], np.int32
    )
