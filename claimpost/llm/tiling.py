"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest common substring of two sequences is marked in both, then the longest among the
unmarked tokens, and so on down to a minimum length. Tiles never overlap and may appear in any
order, so a passage with reordered sentences is covered as well as an exact copy.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 20
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

# None stands for a token that is already marked or is known to have no match.
_Tokens = list[int | None]


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Return the tiles, longest first, breaking ties by earliest pattern then text position."""
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_length)
    while True:
        matches = []
        for match in _find_maximal_matches(pattern, text, search_length):
            if match.length > 2 * search_length:
                # Restart at this longer length, which finds far fewer matches to extend.
                search_length = match.length
                break
            matches.append(match)
            if match.length == len(pattern):
                return [match]
        else:
            tiles += _mark_tiles(pattern, text, matches, search_length)
            if search_length == min_length:
                return tiles
            search_length = max(search_length // 2, min_length)


def _rolling_hashes(tokens: _Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of every window of ``length`` unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    window_hash = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - length] * outgoing_weight if run_length > length else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= length:
            yield position - length + 1, window_hash


def _find_maximal_matches(
    pattern: _Tokens, text: _Tokens, min_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` unmarked tokens that cannot extend either way."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(start)
    for t, window_hash in _rolling_hashes(text, min_length) if starts_by_hash else ():
        for p in starts_by_hash.get(window_hash, ()):
            if p and t and pattern[p - 1] is not None and pattern[p - 1] == text[t - 1]:
                continue
            max_length = min(len(pattern) - p, len(text) - t)
            mismatches = (
                k
                for k in range(max_length)
                if text[t + k] is None or pattern[p + k] != text[t + k]
            )
            length = next(mismatches, max_length)
            if length >= min_length:
                yield Tile(p, t, length)


def _mark_tiles(
    pattern: _Tokens, text: _Tokens, matches: list[Tile], min_length: int
) -> list[Tile]:
    """Mark matches as tiles, longest first, requeueing the unmarked parts of occluded matches."""
    queue = [(-length, p, t) for p, t, length in matches]
    heapq.heapify(queue)
    tiles = []
    while queue:
        length, p, t = heapq.heappop(queue)
        length = -length
        marked_offsets = [
            k for k in range(length) if pattern[p + k] is None or text[t + k] is None
        ]
        if marked_offsets:
            for left, right in zip([-1, *marked_offsets], [*marked_offsets, length]):
                if right - left > min_length:
                    heapq.heappush(
                        queue, (left + 1 - right, p + left + 1, t + left + 1)
                    )
        else:
            pattern[p : p + length] = text[t : t + length] = [None] * length
            tiles.append(Tile(p, t, length))
    return tiles
