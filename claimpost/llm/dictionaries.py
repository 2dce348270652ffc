"""Train Zstandard dictionaries on both small and large sample sets."""

import math
import struct

import zstandard

_MIN_SAMPLES, _MIN_SEGMENTS = 8, 20
# The trainer ignores samples shorter than this.
_MIN_SAMPLE_BYTES = 8
# A trained dictionary's header ends with the three initial repeat offsets for a frame.
_HEADER_END = struct.pack("<3I", 1, 4, 8)


def train_dictionary(
    samples: list[bytes], size: int, segment_size: int, string: int = 8, level: int = 1
) -> bytes:
    """Train a dictionary of at most ``size`` bytes.

    The trainer selects the segments of ``segment_size`` bytes with the most frequent d-mers
    (substrings of ``string`` bytes). It rejects small sample sets, so these are replicated, which
    preserves relative d-mer frequencies. At least one sample must be non-empty.
    """
    repeats = max(
        _MIN_SAMPLES / len(samples),
        _MIN_SEGMENTS * segment_size / sum(map(len, samples)),
    )
    settings = {
        "k": segment_size,
        "d": string,
        "split_point": 1.0,
        "level": level,
        "dict_id": 1 << 16,
    }
    return zstandard.train_dictionary(
        size, samples * math.ceil(repeats), **settings
    ).as_bytes()


def train_raw_dictionary(samples: list[bytes], size: int, segment_size: int) -> bytes:
    """Train a raw content dictionary (no entropy tables). It is empty only if all samples are."""
    if not (
        padded := [sample.ljust(_MIN_SAMPLE_BYTES) for sample in samples if sample]
    ):
        return b""
    return train_dictionary(padded, size, min(segment_size, size)).rpartition(
        _HEADER_END
    )[2]
