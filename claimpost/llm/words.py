"""Vectorized tokenization of text batches into words and n-grams, as bytes or 64-bit hashes."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimpost.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    sliding_uint64,
    flatten_bytes,
    list_array,
    mix64,
    concat_ranges,
)

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)

_GAP, _LETTER, _SYMBOL = range(3)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Hashes:
    """Flattened hashes for a batch of texts, with per-text offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each hash."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def ngrams(self, n: int) -> "Hashes":
        """Hash every word n-gram, without crossing text boundaries."""
        counts = np.maximum(np.diff(self.bounds) - n + 1, 0)
        rolling = self.values
        for offset in range(1, n):
            rolling = rolling[:-1] * _HASH_MULTIPLIER + self.values[offset:]
        return Hashes(
            mix64(rolling[concat_ranges(self.bounds[:-1], counts)]),
            lengths_to_bounds(counts),
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch's ``content``, with per-text offsets in ``bounds``."""

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def window_starts(self, n: int) -> np.ndarray:
        """Return the index of each n-gram's first word, without crossing text boundaries."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - n + 1, 0)
        )

    def windows(self, starts: np.ndarray, n: int) -> pa.Array:
        """Return the n-gram at each start as bytes, with a space on both sides of every word."""
        words = (self._spellings.take(starts + offset) for offset in range(n))
        return pc.binary_join_element_wise(b"", *words, b"", b" ")

    def texts(self) -> pa.Array:
        """Return each text's words as space-separated bytes."""
        return pc.binary_join(list_array(self._spellings, self.bounds), b" ")

    def hashes(self) -> Hashes:
        chunks = sliding_uint64(self.content)
        prefixes = chunks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(self.lengths, 8)]
        values = mix64(prefixes + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        if (long_words := np.flatnonzero(self.lengths > 8)).size:
            counts = (self.lengths[long_words] - 1) // 8
            word_ids = np.repeat(long_words, counts)
            offsets = 8 * concat_ranges(np.ones_like(long_words), counts)
            chunk_sizes = np.minimum(self.lengths[word_ids] - offsets, 8)
            tail_chunks = (
                chunks[self.starts[word_ids] + offsets]
                & _PREFIX_BYTE_MASKS[chunk_sizes]
            )
            tail_chunks = mix64(tail_chunks ^ mix64(offsets.astype(np.uint64)))
            values[long_words] += np.add.reduceat(
                tail_chunks, lengths_to_bounds(counts)[:-1]
            )
        return Hashes(values, self.bounds)

    @cached_property
    def _spellings(self) -> pa.Array:
        offsets = np.column_stack([self.starts, self.starts + self.lengths])
        words_and_gaps = binary_array(
            self.content, np.append(offsets, len(self.content))
        )
        return words_and_gaps.take(np.arange(0, offsets.size, 2))


def tokenize_words(texts: pa.Array) -> WordSpans:
    """Tokenize into lowercase alphanumeric runs, discarding punctuation and whitespace.

    In scripts written without spaces, each character is a separate token.
    """
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    normalized = pc.replace_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return _runs(pc.utf8_lower(normalized), _build_byte_class_table(symbols=_GAP))


def tokenize_words_and_symbols(texts: pa.Array) -> WordSpans:
    """Tokenize into alphanumeric runs and ASCII punctuation runs, preserving case."""
    return _runs(texts, _build_byte_class_table(symbols=_SYMBOL))


def _build_byte_class_table(symbols: int) -> np.ndarray:
    class_table = np.full(256, _GAP, np.uint8)
    class_table[list(string.punctuation.encode())] = symbols
    class_table[list((string.ascii_letters + string.digits).encode())] = _LETTER
    class_table[0x80:] = _LETTER
    return class_table


def _runs(texts: pa.Array, class_table: np.ndarray) -> WordSpans:
    content, text_bounds = flatten_bytes(texts)
    byte_classes = class_table.take(content)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[run_bounds[:-1]] != _GAP)
    starts = run_bounds[token_runs]
    return WordSpans(
        content,
        starts,
        run_bounds[token_runs + 1] - starts,
        np.searchsorted(starts, text_bounds),
    )
