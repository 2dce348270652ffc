"""Find anchors that occur more than once in a corpus, without shuffling any text.

Anchors are hash-partitioned so that each partition (the ``tally`` column) fits in a task's memory.
They are shuffled as rows of parallel arrays, which stay long only if the fan-out is small. A large
corpus is therefore partitioned in several passes, like a radix sort: each pass fixes one more digit
of an anchor's partition ID and takes the rest from its source partition, keeping groups balanced.

Each source partition pre-aggregates a repeated anchor into one entry with a count. Its positions
are then known to be shared and are forwarded as a bitmap that later passes need not decode. This
limits skew: a passage found in a third of all documents adds at most one entry per source partition
to any group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimpost.llm.anchors import find_anchor_runs
from claimpost.llm.arrays import (
    pack_bitmap_words,
    flatten_bytes,
    list_array,
    run_bounds,
    split_batches,
)

MAX_FAN_OUT = 4_096

_TEXT_BYTES_PER_PARTITION = 8 << 20
_COMBINED_BYTES = 2 << 20
_BITMAP_WORD_TYPE = pa.struct(
    {"handle": pa.int64(), "word": pa.int32(), "bits": pa.int64()}
)
_PARTITIONED_SCHEMA = (
    "tally int, anchors array<{}>, counts array<int>, handles array<long>, ordinals array<int>,"
    " known array<struct<handle: long, word: int, bits: long>>"
)
_SHARED_SCHEMA = "handle long, word int, bits long, anchor long, occurrences long"


class _AnchorEntries(NamedTuple):
    """Parallel arrays of anchors, their partial counts, and the text and run of one occurrence."""

    anchors: np.ndarray
    counts: np.ndarray
    handles: np.ndarray
    ordinals: np.ndarray

    @classmethod
    def of(cls, group: pa.Table) -> Self:
        return cls(*(_flatten_column(group, name).to_numpy() for name in cls._fields))


@dataclass(frozen=True)
class AnchorCounter:
    """Counts anchors in ``fan_out ** passes`` partitions. All tasks must use the same settings."""

    window: int
    fan_out: int
    passes: int

    @classmethod
    def for_corpus(cls, window: int, text_bytes: int, min_partitions: int) -> Self:
        num_partitions = max(
            math.ceil(text_bytes / _TEXT_BYTES_PER_PARTITION), min_partitions
        )
        passes = next(
            passes for passes in count(1) if MAX_FAN_OUT**passes >= num_partitions
        )
        return cls(window, math.ceil(num_partitions ** (1 / passes)), passes)

    def anchor_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Build anchor IDs with the partition ID in the high 32 bits and a fingerprint below it."""
        partition_ids = (hashes >> 32) % self.fan_out**self.passes
        return (partition_ids << 32 | hashes & 0xFFFFFFFF).astype(np.int64)

    def shared(self, texts_df: DataFrame, frequency_threshold: int) -> DataFrame:
        """Find repeated anchors in rows of ``handle`` and ``text``, returning two kinds of rows.

        Rows with ``handle``, ``word`` and ``bits`` form a bitmap of the runs whose anchor repeats.
        Rows with ``anchor`` and ``occurrences`` list anchors that exceed ``frequency_threshold``.
        """

        def make_repartitioner(passes_left: int):
            def repartition_group(group: pa.Table) -> pa.Table:
                return self.relayed(group, passes_left)

            return repartition_group

        def count_group(group: pa.Table) -> pa.Table:
            return _count_anchors(group, frequency_threshold)

        entries_df = texts_df.select("handle", "text").mapInArrow(
            self.listed, _schema(self.passes)
        )
        for remaining in range(self.passes - 1, 0, -1):
            entries_df = entries_df.groupBy("tally").applyInArrow(
                make_repartitioner(remaining), _schema(remaining)
            )
        return entries_df.groupBy("tally").applyInArrow(count_group, _SHARED_SCHEMA)

    def listed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the first pass, hashing each batch's anchors and handles to get its source ID."""
        for batch in split_batches(batches, limit=_COMBINED_BYTES):
            runs = find_anchor_runs(*flatten_bytes(batch["text"]), self.window)
            handles = batch["handle"].to_numpy()[runs.text]
            ones = np.ones(len(runs.text), np.int32)
            entries = _AnchorEntries(
                self.anchor_ids(runs.anchor), ones, handles, np.int32(runs.ordinal)
            )
            source_id = (
                int((runs.anchor + handles.view(np.uint64)).sum())
                % self.fan_out**self.passes
            )
            yield from self._dealt(
                entries, pa.array([], _BITMAP_WORD_TYPE), source_id, self.passes
            ).to_batches()

    def relayed(self, group: pa.Table, passes_left: int) -> pa.Table:
        """Repartition a group from the previous pass, using its partition ID as the source ID."""
        source_id = group["tally"][0].as_py()
        return self._dealt(
            _AnchorEntries.of(group),
            _flatten_column(group, "known"),
            source_id,
            passes_left,
        )

    def _dealt(
        self,
        entries: _AnchorEntries,
        shared_bitmap: pa.Array,
        source_id: int,
        passes_left: int,
    ) -> pa.Table:
        order = np.argsort(entries.anchors)
        bounds = run_bounds(entries.anchors[order])
        counts = np.zeros_like(entries.counts)
        totals = np.diff(
            np.append(0, np.cumsum(entries.counts[order], dtype=np.int64))[bounds]
        )
        counts[order[bounds[:-1]]] = totals.clip(max=np.iinfo(np.int32).max)
        shared_bitmap = pa.concat_arrays(
            [shared_bitmap, _build_shared_bitmap(entries, counts != entries.counts)]
        )

        stride, output_indices = self.fan_out ** (passes_left - 1), np.flatnonzero(
            counts
        )
        digits = (
            (entries.anchors[output_indices] >> 32) // stride % self.fan_out
        ).astype(np.uint16)
        output_indices = output_indices[np.argsort(digits, kind="stable")]
        partition_ids = (
            entries.anchors[output_indices] >> 32
        ) // stride * stride + source_id % stride
        bounds = run_bounds(partition_ids)
        anchors = entries.anchors.astype(np.int64 if passes_left > 1 else np.int32)
        columns = entries._replace(anchors=anchors, counts=counts)._asdict()
        list_columns = {
            name: list_array(values[output_indices], bounds)
            for name, values in columns.items()
        }
        tables = [
            pa.table({"tally": np.int32(partition_ids[bounds[:-1]])} | list_columns),
            pa.table(
                {
                    "tally": np.int32([source_id]),
                    "known": list_array(shared_bitmap, [0, len(shared_bitmap)]),
                }
            ),
        ]
        return pa.concat_tables(tables, promote_options="default")


def _schema(passes_left: int) -> str:
    """Return the shuffle schema. The last pass omits the high 32 ID bits, which equal ``tally``."""
    return _PARTITIONED_SCHEMA.format("long" if passes_left > 1 else "int")


def _flatten_column(group: pa.Table, name: str) -> pa.Array:
    return group[name].combine_chunks().flatten()


def _build_shared_bitmap(entries: _AnchorEntries, is_shared: np.ndarray) -> pa.Array:
    """Build a bitmap of newly shared positions. Entries with a count above 1 are already marked."""
    is_newly_shared = is_shared & (entries.counts == 1)
    words = pack_bitmap_words(
        entries.handles[is_newly_shared], entries.ordinals[is_newly_shared]
    )
    return pa.StructArray.from_arrays(words, fields=list(_BITMAP_WORD_TYPE))


def _count_anchors(group: pa.Table, frequency_threshold: int) -> pa.Table:
    entries = _AnchorEntries.of(group)
    fingerprints, inverse = np.unique(entries.anchors, return_inverse=True)
    totals = np.bincount(inverse, entries.counts).astype(np.int64)
    words = pa.concat_arrays(
        [
            _flatten_column(group, "known"),
            _build_shared_bitmap(entries, totals[inverse] > 1),
        ]
    )

    frequent_indices = np.flatnonzero(totals > frequency_threshold)
    ids = (
        group["tally"][0].as_py() << 32
        | fingerprints[frequent_indices].astype(np.int64) & 0xFFFFFFFF
    )
    frequent_anchors = pa.table(
        {"anchor": ids, "occurrences": totals[frequent_indices]}
    )
    return pa.concat_tables(
        [pa.Table.from_struct_array(words), frequent_anchors], promote_options="default"
    )
