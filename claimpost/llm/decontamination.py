"""Detect benchmark contamination in documents, even when passages have been reordered.

A document is contaminated by a benchmark item if greedy string tiling covers enough of the item's
words. Every tile consists of seeds: word n-grams of the minimum tile length. Documents and items
are joined on their seeds, and only candidate pairs that share enough seeds are tiled.

Two filters keep the join small without introducing false negatives. A Bloom filter of the
benchmark's seeds drops non-matching document seeds before any shuffle. Prefix filtering stops seeds
common to many items from generating candidates, provided they cannot reach the threshold alone.

Words are lowercased alphanumeric runs, or single characters in scripts written without spaces.
They are compared by their 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimpost.llm.arrays import lengths_to_bounds, list_array, split_batches
from claimpost.llm.bloom import BloomFilter
from claimpost.llm.corpus import (
    doc_id,
    filter_kept_docs,
    text_hash,
    texts_of,
    text_or_empty,
)
from claimpost.llm.tiling import greedy_string_tiling
from claimpost.llm.words import Hashes, tokenize_words
from claimpost.operators.joins import lookup_join
from claimpost.sources.workspace import materialize, materialize_and_count

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

# A seed is considered common if it occurs in more than this many items.
COMMON_SEED_ITEMS = 8

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find pairs of documents and benchmark items with coverage of at least ``min_coverage``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Returns ``doc_id``, ``text_hash``,
    ``item_id``, ``coverage`` (the fraction of the item's words matched) and ``tiles``, each with
    ``item_start``, ``doc_start`` and ``length`` measured in words.

    Both inputs are deduplicated, and IDs may be null. An item shorter than ``min_tile_words`` must
    appear in full, and an empty or null text matches nothing. Texts are never truncated, and ties
    between equally long matches go to the earliest. Other columns are ignored. The result is empty
    if either input is empty.
    """
    if min_tile_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile needs a word, and the coverage must be above 0 and at most 1"
        )
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = materialize(
        items.select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            _extract_words_and_seeds(F.col("text"), min_tile_words).alias("hashes"),
        ).select("item", "item_id", "hashes.*")
    )
    item_seeds, seed_count = materialize_and_count(
        _build_item_seeds(items, min_coverage)
    )
    widths = items.where(F.size("seeds") > 0).agg(F.collect_set("width")).first()[0]
    find_doc_seeds = partial(
        _find_seeds, bloom=BloomFilter.of(item_seeds, "seed", seed_count), widths=widths
    )
    doc_seeds = materialize(
        texts_of(docs)
        .withColumn("text_hash", text_hash())
        .mapInArrow(find_doc_seeds, "doc_id long, text_hash long, seed long, start int")
        .groupBy(*_DOCUMENT_KEYS, "seed")
        .agg(F.collect_set("start").alias("doc_starts"))
    )
    candidate_pairs = (
        _join_shared_seeds(doc_seeds, item_seeds)
        .groupBy(*_DOCUMENT_KEYS, "item", "needed")
        .agg(
            F.sum("count").alias("shared"),
            F.collect_list(F.struct("item_start", "doc_starts")).alias("seeds"),
        )
        .where(F.col("shared") >= F.col("needed"))
    )
    tiled_pairs = lookup_join(
        candidate_pairs, items.drop("seeds"), ["item"], "inner"
    ).select(
        *_DOCUMENT_KEYS,
        "item_id",
        F.size("words").alias("size"),
        _compute_tiles(F.col("words"), F.col("seeds"), min_tile_words).alias("tiles"),
    )
    covered_words = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile["length"]
    )
    coverage = (covered_words / F.col("size")).alias("coverage")
    scored_pairs = materialize(tiled_pairs).select(
        *_DOCUMENT_KEYS, "item_id", coverage, "tiles"
    )
    return scored_pairs.where(F.col("coverage") >= min_coverage)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``, preserving all columns regardless of name."""
    contaminated = find_contamination(
        docs, benchmark, min_tile_words, min_coverage
    ).withColumn("kept", F.lit(False))
    return filter_kept_docs(
        docs, contaminated, {"doc_id": doc_id(), "text_hash": text_hash()}
    )


def _build_item_seeds(items: DataFrame, min_coverage: float) -> DataFrame:
    """Return each item's distinct seeds with their ``count`` and first position, ``item_start``.

    A tile of n words contains at least n / width seeds, so a contaminated document shares at least
    ``needed`` seeds with the item. Fewer than that are marked ``passive``, most common first, so
    the document must also share a non-passive seed.
    """
    min_shared_seeds = F.ceil(
        F.size("words") * min_coverage / F.col("width") - 1e-9
    ).alias("needed")
    seeds = (
        items.select(
            "item", min_shared_seeds, F.posexplode("seeds").alias("start", "seed")
        )
        .groupBy("item", "needed", "seed")
        .agg(F.count("*").alias("count"), F.min("start").alias("item_start"))
    )
    items_per_seed = seeds.groupBy("seed").agg(F.count("*").alias("items"))
    running_count = F.sum("count").over(
        Window.partitionBy("item").orderBy(F.desc("items"), "seed")
    )
    is_passive = (F.col("items") > COMMON_SEED_ITEMS) & (
        running_count < F.col("needed")
    )
    return (
        lookup_join(seeds, items_per_seed, ["seed"], "inner")
        .withColumn("passive", is_passive)
        .drop("items")
    )


def _join_shared_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return all shared seeds for document-item pairs that share at least one non-passive seed."""
    active_matches = lookup_join(
        doc_seeds, item_seeds.where(~F.col("passive")), ["seed"], "inner"
    )
    passive_seeds = item_seeds.where("passive")
    if passive_seeds.isEmpty():
        return active_matches
    candidates = lookup_join(
        active_matches.select(*_DOCUMENT_KEYS, "item").distinct(),
        passive_seeds,
        ["item"],
        "inner",
    )
    passive_matches = lookup_join(
        candidates, doc_seeds, [*_DOCUMENT_KEYS, "seed"], "inner", null_safe=True
    )
    return active_matches.unionByName(passive_matches)


def _find_seeds(
    batches: Iterator[pa.RecordBatch], bloom: BloomFilter, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_words(batch["text"]).hashes()
        for seeds in map(words.ngrams, widths):
            hit_indices = bloom.passing(seeds.values)
            row_indices = np.searchsorted(seeds.bounds, hit_indices, "right") - 1
            hits = batch.select(_DOCUMENT_KEYS).take(row_indices)
            hits = hits.append_column(
                "seed", pa.array(seeds.values[hit_indices].view(np.int64))
            )
            yield hits.append_column(
                "start", pa.array(hit_indices - seeds.bounds[row_indices], pa.int32())
            )


def _extract_words_and_seeds(text: Column, min_tile_words: int) -> Column:
    """Return an item's word hashes, seed hashes and seed ``width``. A short item is one seed."""

    @F.arrow_udf("words array<long>, seeds array<long>, width int")
    def hash_words_and_seeds(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts).hashes()
        widths = np.diff(words.bounds).clip(1, min_tile_words).astype(np.int32)
        bounds = lengths_to_bounds(np.diff(words.bounds) - widths + 1)
        seeds = Hashes(np.empty(bounds[-1], np.uint64), bounds)
        for width in np.unique(widths).tolist():
            ngrams = words.ngrams(width)
            has_width = widths == width
            seeds.values[has_width[seeds.owners()]] = ngrams.values[
                has_width[ngrams.owners()]
            ]
        hash_arrays = [
            list_array(hashes.values.view(np.int64), hashes.bounds)
            for hashes in (words, seeds)
        ]
        return pa.StructArray.from_arrays(
            [*hash_arrays, widths], names=["words", "seeds", "width"]
        )

    return hash_words_and_seeds(text)


def _compute_tiles(words: Column, seeds: Column, width: int) -> Column:
    tile_type = pa.struct(
        dict.fromkeys(["item_start", "doc_start", "length"], pa.int32())
    )

    @F.arrow_udf("array<struct<item_start: int, doc_start: int, length: int>>")
    def tile_pairs(item_words: pa.Array, shared_seeds: pa.Array) -> pa.Array:
        tiles = [
            _tile_pair(item.as_py(), pair_seeds.as_py(), width)
            for item, pair_seeds in zip(item_words, shared_seeds)
        ]
        return pa.array(tiles, pa.list_(tile_type))

    return tile_pairs(words, seeds)


def _tile_pair(
    item_words: list[int], seeds: list[dict], width: int
) -> list[tuple[int, int, int]]:
    """Tile an item against the document words within shared seeds, since no others can match."""
    width = min(width, len(item_words))
    doc_words = {
        start + offset: item_words[seed["item_start"] + offset]
        for seed in seeds
        for start in seed["doc_starts"]
        for offset in range(width)
    }
    positions = sorted({*doc_words, *(pos + 1 for pos in doc_words)})
    tiles = greedy_string_tiling(
        item_words, [doc_words.get(pos) for pos in positions], width
    )
    return [
        (item_start, positions[start], length) for item_start, start, length in tiles
    ]
