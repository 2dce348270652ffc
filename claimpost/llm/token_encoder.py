"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

import os
import string
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from claimpost.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    iter_text_slices,
)
from claimpost.llm.words import WordSpans

MAX_CACHE_BYTES = 48 << 20

_LIBRARY_BYTES = 4_096
_GAP, _ALPHANUMERIC, _TRAILING, _OTHER = range(4)
# A to Z, plus the lowercase letters of the Latin, Greek and Cyrillic blocks. None of them combines
# with an adjacent character, so a word made only of these can be normalized letter by letter.
_SMALL_LETTERS = "".join(
    c for c in map(chr, range(0x500)) if unicodedata.category(c) == "Ll"
)
_LETTERS = string.ascii_uppercase + _SMALL_LETTERS
_PROBE_TEXT = f"  It's an Élan,\tWe'LL see\n\n12 3.5%\r\x0b\x0c {_LETTERS}" + "".join(
    f" Word{mark} x9{mark}{mark}y" for mark in string.punctuation
)


class _WordCache:
    """Cache of token ids by word. Lookups search by hash, then compare words to detect collisions."""

    def __init__(self):
        # A sentinel row with the maximum hash keeps every search result in bounds.
        self._table = pa.table({"word": [""], "ids": [b""]})
        self._hashes = np.uint64([2**64 - 1])
        self._rows = np.int32([0])

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the cached token ids of each word, or null on a cache miss."""
        # Search in sorted order for better CPU cache locality.
        order, rows = np.argsort(hashes := self._hashed(words)), np.empty(
            len(words), np.int32
        )
        rows[order] = self._rows[self._hashes.searchsorted(hashes[order])]
        candidates = self._table.take(rows)
        return pc.if_else(
            pc.equal(candidates["word"], words), candidates["ids"], None
        ).combine_chunks()

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        if self._table.nbytes >= MAX_CACHE_BYTES:
            return
        order = np.argsort(hashes := self._hashed(words))
        positions = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, len(self._table) + order)
        new_entries = pa.table({"word": words, "ids": ids})
        self._table = pa.concat_tables([self._table, new_entries]).combine_chunks()

    @staticmethod
    def _hashed(words: pa.Array) -> np.ndarray:
        content, bounds = flatten_bytes(words)
        return (
            WordSpans(content, bounds[:-1], np.diff(bounds), np.arange(len(bounds)))
            .hashes()
            .values
        )


class TokenEncoder:
    """Encodes texts as little-endian token ids of type ``dtype``, without special tokens.

    Many tokenizers split text on whitespace and before punctuation, and pass each run of letters to
    their model intact. For these, each distinct word is encoded once, verbatim, and cached, which
    is several times faster and produces the same ids. A probe text checks whether the tokenizer
    behaves this way; if not, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._memory = _WordCache()
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._kinds = np.full(256, _OTHER, np.uint8)
        self._kinds[list(string.whitespace.encode())] = _GAP
        self._kinds[list((string.ascii_letters + string.digits).encode())] = (
            _ALPHANUMERIC
        )
        self._kinds[
            [ord(mark) for mark in set(string.punctuation).difference(*added_tokens)]
        ] = _TRAILING

        probe = pa.array([_PROBE_TEXT])
        probe_matches = self._encode_words(probe)[0].tolist() == next(
            self._from_tokenizer(probe)
        )
        self.by_words = probe_matches and set("".join(added_tokens)).isdisjoint(
            string.whitespace
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.by_words:
            return self._encode_words(texts)
        content, bounds = flatten_bytes(self._packed(self._from_tokenizer(texts)))
        return content.view(self.dtype), bounds // self.dtype.itemsize

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_bounds = self._cut(texts)
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.string()))
        content, bounds = flatten_bytes(ids.take(words.indices))
        return content.view(self.dtype), bounds[word_bounds] // self.dtype.itemsize

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses."""
        ids = self._memory.ids_of(words)
        misses = words.filter(is_miss := ids.is_null())
        is_alpha = pc.match_substring_regex(misses, f"^[{_LETTERS}]+$")
        new_ids = pa.nulls(len(misses), pa.binary())
        for mask, tokenize in (
            (is_alpha, self._from_model),
            (pc.invert(is_alpha), self._from_tokenizer),
        ):
            new_ids = pc.replace_with_mask(
                new_ids, mask, self._packed(tokenize(misses.filter(mask)))
            )
        self._memory.add(misses, new_ids)
        return pc.replace_with_mask(ids, is_miss, new_ids)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        content, text_bounds = flatten_bytes(texts)
        kinds = self._kinds[content]
        in_word = kinds != _GAP
        is_start = np.zeros(len(content) + 1, bool)
        is_start[1:-1] = ~in_word[:-1] | (kinds[:-1] == _ALPHANUMERIC) & (
            kinds[1:] == _TRAILING
        )
        is_start[text_bounds] = True
        is_start = is_start[:-1] & in_word
        word_bytes = content[in_word]
        words = binary_array(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        )
        word_counts = [
            np.count_nonzero(is_start[a:b])
            for a, b in zip(text_bounds, text_bounds[1:])
        ]
        return words, lengths_to_bounds(word_counts)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _from_model(self, words: pa.Array) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for word in words.to_numpy(zero_copy_only=False):
            yield [token.id for token in tokenize(word.translate(self._spelling))]

    def _from_tokenizer(self, texts: pa.Array) -> Iterator[list[int]]:
        for chunk in iter_text_slices(texts, _LIBRARY_BYTES):
            chunk = chunk.to_numpy(zero_copy_only=False).tolist()
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                yield encoding.ids

    def _packed(self, sequences: Iterable[list[int]]) -> pa.Array:
        ids = array(self.dtype.char)
        bounds = array("q", [0])
        for sequence in sequences:
            ids.fromlist(sequence)
            bounds.append(len(ids) * ids.itemsize)
        return binary_array(np.array(ids, self.dtype).view(np.uint8), np.array(bounds))
