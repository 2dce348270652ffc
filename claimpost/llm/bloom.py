"""A Bloom filter built with Spark and used on executors to prefilter hashes before a join."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter uses 64 bits per hash, capped at 32 MB. Past the cap, only false positives increase.
_ADDRESS_BITS = range(22, 29)
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, row_count: int) -> Self:
        """Build a filter from a column of 64-bit hashes."""
        num_bits = 1 << int(
            np.clip((64 * row_count).bit_length(), _ADDRESS_BITS[0], _ADDRESS_BITS[-1])
        )
        probes = [
            F.shiftrightunsigned(column, shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        nonzero_words = (
            df.select(F.explode(F.array(*probes)).alias("probe"))
            .groupBy(F.shiftright("probe", 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(probe & 63))")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        candidates = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            probes = (hashes[candidates] >> shift).view(np.int64) & len(
                self.bits
            ) * 8 - 1
            candidates = candidates[self.bits[probes >> 3] >> (probes & 7) & 1 == 1]
        return candidates
