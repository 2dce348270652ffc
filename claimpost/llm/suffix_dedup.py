"""Exact substring deduplication across documents, using a distributed suffix array.

A window is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix array,
so each run of them identifies the earliest document containing that window. Shuffling every suffix
would move many times the corpus size, so the array is built in buckets, and only where needed:

1. Suffixes are bucketed by their window's anchor. At first only the anchor hashes are shuffled, to
   find those that occur more than once; a suffix alone in its bucket cannot be a duplicate.
2. The remaining suffixes are shuffled to their buckets as text snippets, each covering the
   consecutive suffixes that share an anchor, and are ordered by deep-shallow sorting.
3. Windows that occur in an earlier document are marked in bitmaps, which are joined to the texts.

Hashes are used only for bucketing. Suffixes are compared on their bytes.

Skew can be severe: one passage may occur in a third of all documents. Each task therefore
deduplicates snippets before the shuffle, and a frequent anchor's bucket is split by window hash.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpost.llm.anchor_tallies import AnchorCounter
from claimpost.llm.anchors import MAX_WINDOW, MIN_WINDOW, find_anchor_runs
from claimpost.llm.arrays import (
    binary_array,
    pack_bitmap_words,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
    concat_ranges,
    run_bounds,
    run_start_mask,
    split_batches,
    rebatch_by_key,
)
from claimpost.llm.corpus import count_corpus_bytes, text_hash, texts_of
from claimpost.llm.suffix_sort import sort_suffixes
from claimpost.llm.words import WordSpans
from claimpost.operators.joins import lookup_join, force_shuffle_join
from claimpost.session import get_shuffle_partitions
from claimpost.sources.workspace import materialize, materialized

MIN_BYTES = 50

# An anchor with more occurrences than this has its bucket split.
FREQUENT_ANCHOR = 8_192
# Caps the list of frequent anchors sent to every task at 8 MB. Any anchor left out accounts for
# less than a millionth of all occurrences, and its bucket is sorted without splitting.
MAX_SPLIT_ANCHORS = 1_000_000

_REGION_RUNS = 4_096
_SORT_BATCH_SNIPPETS = 10_000
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_REGIONS_SCHEMA = "rank long, text_hash long, start int, text binary"
_SNIPPETS_SCHEMA = (
    "bucket long, rank long, text_hash long, starts array<int>, windows int, lead int,"
    " content binary"
)
_REPEATS_SCHEMA = "rank long, text_hash long, word int, bits long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, remainder binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, frequent_anchor: int = FREQUENT_ANCHOR
) -> DataFrame:
    """Remove every ``min_bytes`` window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, the text's UTF-8 size ``n_bytes``, the maximal
    ``removed`` byte ranges, each with ``start`` and exclusive ``end``, and the ``remainder``.
    The remainder is binary, since a range boundary may fall inside a multi-byte character.

    Passages are matched against the original input, not the remainder, and never span two
    documents. Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated
    against each other, nor is a text against itself. A null ``doc_id`` counts as the largest
    bigint. Texts are never truncated, other columns are ignored, and empty input gives empty
    output.

    ``docs`` should be a materialized table: it is read several times, and a retried task must
    receive its rows in the same order.
    """
    if not MIN_WINDOW <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from {MIN_WINDOW} to {MAX_WINDOW}")
    min_shards = 4 * get_shuffle_partitions(docs.sparkSession)
    anchor_counter = AnchorCounter.for_corpus(
        min_bytes, count_corpus_bytes(docs), min_shards
    )
    texts = texts_of(docs).withColumns(
        {
            "text_hash": text_hash(),
            "rank": F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)),
            # Texts that collide on this join key share a bitmap, costing only a few extra snippets.
            "handle": F.coalesce("doc_id", text_hash()),
        }
    )

    regions, split_anchors = _find_shared_regions(
        texts, anchor_counter, frequent_anchor
    )
    # Range partitioning co-locates equal regions for deduplication but still splits hot keys.
    # A snippet's bucket depends on its batch, so a retried task must see the same row order.
    partition_keys = [F.xxhash64("text"), "rank"]
    repeats = (
        regions.repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, "text_hash", "start")
        .mapInArrow(
            partial(
                _extract_snippets, tallies=anchor_counter, split_anchors=split_anchors
            ),
            _SNIPPETS_SCHEMA,
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_repeats, window=min_bytes), _REPEATS_SCHEMA)
    )
    repeats = materialize(_merge_bitmaps(repeats, ["rank", "text_hash"]))
    marked_texts = _join_bitmaps(
        texts.drop("handle"), repeats, ["rank", "text_hash"], "left"
    )
    return marked_texts.select("doc_id", "text", "marks").mapInArrow(
        partial(_remove_repeats, window=min_bytes), _RESULT_SCHEMA
    )


def _find_shared_regions(
    texts: DataFrame, tallies: AnchorCounter, frequent_anchor: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the text regions whose anchors occur more than once, and the anchors to split.

    The regions are materialized so that the full-text shuffle is released before the overlapping
    snippets are extracted from them.
    """
    with materialized(texts.sparkSession, tallies.shared(texts, frequent_anchor)) as (
        shared,
        _,
    ):
        top_anchors = shared.where(F.isnotnull("anchor")).select(
            "anchor", "occurrences"
        )
        top_anchors = top_anchors.orderBy(F.desc("occurrences"), "anchor").limit(
            MAX_SPLIT_ANCHORS
        )
        run_bitmaps = _merge_bitmaps(shared.where(F.isnull("anchor")), ["handle"])
        marked_texts = _join_bitmaps(
            texts.drop("doc_id"), run_bitmaps, ["handle"], "inner"
        )
        regions = marked_texts.mapInArrow(
            partial(_extract_regions, window=tallies.window), _REGIONS_SCHEMA
        )
        return materialize(regions), np.sort(top_anchors.toArrow()["anchor"].to_numpy())


def _merge_bitmaps(bitmap_words: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bitmap_words.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))


def _join_bitmaps(
    texts: DataFrame, bitmap_words: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Add each text's ``marks``: a sparse bitmap stored as a list of indexed 64-bit words."""
    bitmaps = bitmap_words.groupBy(*keys).agg(
        F.collect_list(F.struct("word", "bits")).alias("marks")
    )
    return lookup_join(texts, force_shuffle_join(bitmaps), keys, how)


def _unpack_bitmaps(bitmaps: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Expand the sparse bitmaps into one boolean mask, with ``bounds`` giving each text's range."""
    words = bitmaps.flatten()
    bits = np.unpackbits(
        words.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    set_bits = np.flatnonzero(bits)
    counts = bitmaps.value_lengths().fill_null(0).to_numpy()
    text_idx = np.repeat(np.arange(len(bitmaps)), counts)[set_bits >> 6]
    positions = (
        bounds[text_idx]
        + words.field("word").to_numpy()[set_bits >> 6] * 64
        + (set_bits & 63)
    )
    is_marked = np.zeros(bounds[-1], bool)
    is_marked[positions[positions < bounds[text_idx + 1]]] = True
    return is_marked


def _extract_regions(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text regions that cover exactly the windows of consecutive marked anchor runs."""
    for batch in split_batches(batches):
        content, text_bounds = flatten_bytes(batch["text"])
        runs = find_anchor_runs(content, text_bounds, window)
        first_runs = np.searchsorted(runs.text, np.arange(len(text_bounds)))
        marked_runs = np.flatnonzero(_unpack_bitmaps(batch["marks"], first_runs))
        n_skipped = marked_runs - np.arange(len(marked_runs))
        bounds = run_bounds(
            runs.text[marked_runs], n_skipped, runs.ordinal[marked_runs] // _REGION_RUNS
        )
        first = marked_runs[bounds[:-1]]
        last = marked_runs[bounds[1:] - 1]
        text_idx = runs.text[first]
        starts = runs.start[first]
        lengths = runs.start[last] + runs.windows[last] + window - 1 - starts
        yield pa.record_batch(
            {
                "rank": batch["rank"].take(text_idx),
                "text_hash": batch["text_hash"].take(text_idx),
                "start": (starts - text_bounds[text_idx]).astype(np.int32),
                "text": binary_array(
                    content[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
                ),
            }
        )


def _extract_snippets(
    batches: Iterator[pa.RecordBatch], tallies: AnchorCounter, split_anchors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Extract one snippet per anchor run in the regions, or one per window for split anchors."""
    for batch in split_batches(batches):
        content, bounds = flatten_bytes(batch["text"])
        runs = find_anchor_runs(content, bounds, tallies.window)
        buckets = tallies.anchor_ids(runs.anchor)
        lower, upper = (
            split_anchors.searchsorted(buckets, side) for side in ("left", "right")
        )

        snippet_counts = np.where(lower < upper, runs.windows, 1)
        run_idx = np.repeat(np.arange(len(snippet_counts)), snippet_counts)
        starts = concat_ranges(runs.start, snippet_counts)
        buckets, is_split, region_idx = (
            buckets[run_idx],
            (lower < upper)[run_idx],
            runs.text[run_idx],
        )
        split_starts = starts[is_split]
        window_spans = WordSpans(
            content, split_starts, np.full_like(split_starts, tallies.window), bounds
        )
        buckets[is_split] = window_spans.hashes().values.view(np.int64)
        doc_offsets = (
            starts - bounds[region_idx] + batch["start"].to_numpy()[region_idx]
        )
        snippets = pa.record_batch(
            {
                "bucket": buckets,
                "rank": batch["rank"].take(region_idx),
                "text_hash": batch["text_hash"].take(region_idx),
                "starts": doc_offsets.astype(np.int32),
                "windows": np.where(is_split, 1, runs.windows[run_idx]).astype(
                    np.int32
                ),
                "lead": np.where(is_split, 0, runs.lead[run_idx]).astype(np.int32),
            }
        )
        lengths = snippets["windows"].to_numpy() + tallies.window - 1
        yield from _deduplicate_snippets(
            snippets.append_column(
                "content", _extract_byte_ranges(content, starts, lengths)
            )
        )


def _extract_byte_ranges(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = int(lengths.max(initial=1))
    padded = np.concatenate([content, np.zeros(max_length, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, max_length)[starts]
    return binary_array(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_bounds(lengths)
    )


def _deduplicate_snippets(snippets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Emit each distinct snippet's text only for the earliest document, with all its ``starts``.

    Copies in later documents are duplicates regardless of what other tasks hold, so they are
    emitted with null ``content``.
    """
    content_ids = snippets["content"].dictionary_encode().indices.to_numpy()
    ranks, text_hashes, starts, window_counts = (
        snippets[name].to_numpy() for name in ("rank", "text_hash", "starts", "windows")
    )
    min_ranks = np.full(len(content_ids), _NULL_ID_SENTINEL)
    np.minimum.at(min_ranks, content_ids, ranks)

    earliest = np.flatnonzero(ranks == min_ranks[content_ids])
    earliest = earliest[
        np.lexsort((starts[earliest], text_hashes[earliest], content_ids[earliest]))
    ]
    earliest = earliest[
        run_start_mask(content_ids[earliest], text_hashes[earliest], starts[earliest])
    ]
    bounds = run_bounds(content_ids[earliest], text_hashes[earliest])
    deduplicated = snippets.take(earliest[bounds[:-1]])
    yield deduplicated.set_column(3, "starts", list_array(starts[earliest], bounds))

    duplicates = np.flatnonzero(ranks > min_ranks[content_ids])
    gaps = starts[duplicates] - lengths_to_bounds(window_counts[duplicates])[:-1]
    bounds = run_bounds(ranks[duplicates], text_hashes[duplicates], gaps)[:-1]
    run_starts = duplicates[bounds]
    yield pa.record_batch(
        {
            "bucket": (text_hashes[run_starts] ^ ranks[run_starts])
            + starts[run_starts],
            "rank": ranks[run_starts],
            "text_hash": text_hashes[run_starts],
            "starts": list_array(starts[run_starts], np.arange(len(run_starts) + 1)),
            "windows": np.add.reduceat(
                window_counts[duplicates], bounds, dtype=np.int32
            ),
            "lead": np.zeros(len(run_starts), np.int32),
            "content": pa.nulls(len(run_starts), pa.binary()),
        }
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket's suffixes, and mark those whose window occurs in an earlier document."""
    for batch in rebatch_by_key(batches, "bucket", _SORT_BATCH_SNIPPETS):
        known_repeats = batch.filter(batch["content"].is_null())
        counts = known_repeats["windows"].to_numpy()
        snippet_idx = np.repeat(np.arange(len(known_repeats)), counts)
        yield _build_window_bitmaps(
            known_repeats, snippet_idx, concat_ranges(np.zeros_like(counts), counts)
        )
        candidates = batch.filter(batch["content"].is_valid())
        yield _build_window_bitmaps(
            candidates, *_find_repeated_windows(candidates, window)
        )


def _find_repeated_windows(
    snippets: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the snippet index and offset of each window that also occurs at a smaller rank."""
    content, bounds = flatten_bytes(snippets["content"])
    buckets, ranks, counts, anchor_offsets = (
        snippets[name].to_numpy() for name in ("bucket", "rank", "windows", "lead")
    )
    byte_to_snippet = np.repeat(
        np.arange(len(snippets), dtype=np.int32), np.diff(bounds)
    )
    suffixes = concat_ranges(bounds[:-1], counts)
    # Equal windows have their anchor at the same offset, so buckets can be subdivided by offset.
    anchor_positions = (
        np.cumsum(run_start_mask(buckets)) * window + bounds[:-1] + anchor_offsets
    )
    sub_buckets = np.repeat(anchor_positions, counts) - suffixes
    order = np.argsort(sub_buckets, kind="stable")
    suffix_array, runs = sort_suffixes(
        content, suffixes[order], run_bounds(sub_buckets[order]), window
    )

    doc_ranks = ranks[byte_to_snippet[suffix_array]]
    min_ranks = np.repeat(np.minimum.reduceat(doc_ranks, runs[:-1]), np.diff(runs))
    is_repeat = np.zeros(len(content), bool)
    is_repeat[suffix_array[doc_ranks > min_ranks]] = True
    repeats = np.flatnonzero(is_repeat)
    return byte_to_snippet[repeats], repeats - bounds[byte_to_snippet[repeats]]


def _build_window_bitmaps(
    snippets: pa.RecordBatch, snippet_idx: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Build bitmaps marking each window at every occurrence of its snippet in the document."""
    snippet_starts = snippets["starts"].take(snippet_idx)
    counts = snippet_starts.value_lengths().to_numpy()
    positions = snippet_starts.flatten().to_numpy() + np.repeat(offsets, counts)
    row_idx, words, bits = pack_bitmap_words(np.repeat(snippet_idx, counts), positions)
    doc_keys = snippets.select(["rank", "text_hash"]).take(row_idx)
    return doc_keys.append_column("word", pa.array(words)).append_column(
        "bits", pa.array(bits)
    )


def _remove_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        content, bounds = flatten_bytes(batch["text"])
        repeats = np.flatnonzero(_unpack_bitmaps(batch["marks"], bounds))
        text_idx = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(repeats, bounds))
        )
        spans = run_bounds(text_idx, np.cumsum(np.diff(repeats, prepend=0) > window))
        text_idx, starts, ends = (
            text_idx[spans[:-1]],
            repeats[spans[:-1]],
            repeats[spans[1:] - 1] + window,
        )

        is_kept = np.ones(len(content), bool)
        is_kept[concat_ranges(starts, ends - starts)] = False
        span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
        remainder_bounds = bounds - lengths_to_bounds(ends - starts)[span_bounds]
        span_offsets = [
            (positions - bounds[text_idx]).astype(np.int32)
            for positions in (starts, ends)
        ]
        removed = pa.StructArray.from_arrays(span_offsets, names=["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": list_array(removed, span_bounds),
                "remainder": binary_array(content[is_kept], remainder_bounds),
            }
        )
