"""Derive window-level toxicity labels from document-level labels.

A toxic text consists mostly of non-toxic words, so a dictionary trained on the full text would
resemble the non-toxic one. A window (word n-gram) is labelled toxic if it recurs in other toxic
examples and is rare in non-toxic ones. A single word also qualifies if one of its fragments (byte
n-grams) does, so that inflected and compound forms share evidence.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpost.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    mix64,
    concat_ranges,
    split_batches,
)
from claimpost.llm.bloom import BloomFilter
from claimpost.llm.words import WordSpans, tokenize_words
from claimpost.operators.joins import broadcast_if_small, lookup_join
from claimpost.sources.workspace import materialize_and_count

# Supported window widths, in words.
WINDOW_WIDTHS = (1, 2, 3, 4)
NUM_FOLDS = 3

_FRAGMENT_BYTES = 7
# A toxic window must reach this toxic to non-toxic odds ratio and occur in multiple toxic examples.
_MIN_ODDS_RATIO, _MIN_EXAMPLES = 8, 1.5
_FALSE_DISCOVERY_RATE = 0.01
_KEY_COUNTS_SCHEMA = "key long, fold int, examples double, mentions double"
_WINDOW_TEXT_SCHEMA = "key long, fold int, window binary"


class _Mentions(NamedTuple):
    """Hashes of windows and fragments, each with its window's first word index and width."""

    keys: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray


def explode_held_out_folds() -> Column:
    """Generate one row per held-out fold. The last fold is empty, so it holds out no examples."""
    return F.explode(F.lit(list(range(NUM_FOLDS + 1))))


def find_toxic_windows(examples: DataFrame, toxic_prior: float) -> DataFrame:
    """Return each ``window`` labelled toxic by the examples outside the held-out fold ``left_out``.

    ``examples`` has the columns ``label``, ``text``, ``weight`` and ``fold``. ``toxic_prior`` is
    the toxic examples' fraction of the total weight. Every window of every example is counted.
    """
    toxic, non_toxic = (examples.where(F.col("label") == label) for label in (1, 0))
    frequent_keys, num_keys = materialize_and_count(
        toxic.mapInArrow(_count_mentions, _KEY_COUNTS_SCHEMA)
        .groupBy("key")
        .agg(
            _sum_by_fold("examples").alias("examples"),
            _sum_by_fold("mentions").alias("toxic"),
        )
        .where(_sum_training_folds("examples", F.lit(NUM_FOLDS)) >= _MIN_EXAMPLES)
    )
    bloom = BloomFilter.of(frequent_keys, "key", num_keys)
    non_toxic_counts = non_toxic.mapInArrow(
        partial(_count_mentions, wanted=bloom), _KEY_COUNTS_SCHEMA
    ).groupBy("key")
    non_toxic_counts = non_toxic_counts.agg(_sum_by_fold("mentions").alias("ordinary"))
    key_counts = frequent_keys.join(non_toxic_counts, "key", "left")
    candidates, num_candidates = materialize_and_count(
        key_counts.withColumn("left_out", explode_held_out_folds())
        .select(
            "key",
            "left_out",
            _log_likelihood_ratio(toxic_prior, num_keys).alias("evidence"),
        )
        .dropna()
    )
    threshold = F.lit(_compute_evidence_thresholds(candidates, num_keys))[
        F.col("left_out")
    ]
    significant_keys = candidates.where(F.col("evidence") >= threshold).drop("evidence")
    window_texts = toxic.mapInArrow(
        partial(_extract_window_texts, wanted=bloom), _WINDOW_TEXT_SCHEMA
    )
    matched = lookup_join(
        window_texts,
        broadcast_if_small(significant_keys, num_candidates),
        ["key"],
        "inner",
    )
    return (
        matched.where(F.col("fold") != F.col("left_out"))
        .select("left_out", "window")
        .distinct()
    )


def _log_likelihood_ratio(toxic_prior: float, num_tests: int) -> Column:
    """Return a key's log-likelihood ratio in tenths, or null if its support or odds ratio is too low.

    The best of n keys reaches about log(n) by chance alone. No threshold needs to be higher than
    that, so the ratio is capped at about log(``num_tests``).
    """
    support, toxic_count, non_toxic_count = (
        _sum_training_folds(column, F.col("left_out"))
        for column in ("examples", "toxic", "ordinary")
    )
    toxic_fraction = F.try_divide(toxic_count, toxic_count + non_toxic_count)
    llr = toxic_count * F.log(toxic_fraction / toxic_prior) + F.coalesce(
        non_toxic_count * F.log((1 - toxic_fraction) / (1 - toxic_prior)), F.lit(0)
    )
    meets_odds_ratio = (
        toxic_count * (1 - toxic_prior)
        >= _MIN_ODDS_RATIO * non_toxic_count * toxic_prior
    )
    llr_tenths = F.least(
        F.floor(10 * llr), F.lit(math.ceil(10 * math.log1p(num_tests)))
    )
    return F.when((support >= _MIN_EXAMPLES) & meets_odds_ratio, llr_tenths)


def _compute_evidence_thresholds(candidates: DataFrame, num_tests: int) -> list[float]:
    """Return the lowest evidence threshold per held-out fold that limits the false discovery rate.

    The more toxic words there are, the fewer examples each needs (Benjamini and Hochberg, 1995).
    """
    thresholds = [math.inf] * (NUM_FOLDS + 1)
    accepted_counts = [0] * (NUM_FOLDS + 1)
    histogram = candidates.groupBy("evidence", "left_out").count().collect()
    for llr_tenths, held_out_fold, count in sorted(histogram, reverse=True):
        accepted_counts[held_out_fold] += count
        if (
            num_tests * math.exp(-llr_tenths / 10)
            <= 1 + _FALSE_DISCOVERY_RATE * accepted_counts[held_out_fold]
        ):
            thresholds[held_out_fold] = float(llr_tenths)
    return thresholds


def _sum_by_fold(column: str) -> Column:
    return F.array(
        *(
            F.sum(F.when(F.col("fold") == fold, F.col(column)))
            for fold in range(NUM_FOLDS)
        )
    )


def _sum_training_folds(column: str, held_out_fold: Column) -> Column:
    fold_sums = (
        F.when(held_out_fold != fold, F.col(column)[fold]) for fold in range(NUM_FOLDS)
    )
    return sum(F.coalesce(fold_sum, F.lit(0.0)) for fold_sum in fold_sums)


def _extract_mentions(words: WordSpans, wanted: BloomFilter | None) -> _Mentions:
    """Extract each text's distinct windows and the fragments of its distinct words."""
    hashes, parts = words.hashes(), []
    for width in WINDOW_WIDTHS:
        ngrams = hashes.ngrams(width)
        unique_indices = np.unique(
            ngrams.values + ngrams.owners().view(np.uint64), return_index=True
        )[1]
        starts = words.window_starts(width)[unique_indices]
        parts.append(
            _Mentions(
                ngrams.values[unique_indices], starts, np.full_like(starts, width)
            )
        )

    content, bounds = flatten_bytes(words.windows(parts[0].firsts, 1))
    counts = np.maximum(np.diff(bounds) - _FRAGMENT_BYTES + 1, 0)
    fragments = sliding_uint64(content)[concat_ranges(bounds[:-1], counts)] << 8 * (
        8 - _FRAGMENT_BYTES
    )
    starts = np.repeat(parts[0].firsts, counts)
    parts.append(_Mentions(mix64(fragments), starts, np.ones_like(starts)))

    mentions = _Mentions(*map(np.concatenate, zip(*parts)))
    selection = wanted.passing(mentions.keys) if wanted else slice(None)
    return _Mentions(*(column[selection] for column in mentions))


def _count_mentions(
    batches: Iterator[pa.RecordBatch], wanted: BloomFilter | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield one row per example and key. Fragments shared by several words count sublinearly."""
    for batch in split_batches(batches):
        words = tokenize_words(batch["text"])
        keys, starts, _ = _extract_mentions(words, wanted)
        doc_indices = words.owners()[starts]
        pair_keys = keys + doc_indices.view(np.uint64)
        _, unique_indices, counts = np.unique(
            pair_keys, return_index=True, return_counts=True
        )
        folds, weights = (
            batch[name].to_numpy()[doc_indices[unique_indices]]
            for name in ("fold", "weight")
        )
        yield pa.record_batch(
            {
                "key": keys[unique_indices].view(np.int64),
                "fold": folds,
                "examples": weights,
                "mentions": weights * (1 + np.log(counts)),
            }
        )


def _extract_window_texts(
    batches: Iterator[pa.RecordBatch], wanted: BloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_words(batch["text"])
        keys, starts, widths = _extract_mentions(words, wanted)
        folds = batch["fold"].to_numpy()[words.owners()[starts]]
        for width in WINDOW_WIDTHS:
            mask = widths == width
            columns = [
                keys[mask].view(np.int64),
                folds[mask],
                words.windows(starts[mask], width),
            ]
            yield pa.record_batch(columns, ["key", "fold", "window"])
