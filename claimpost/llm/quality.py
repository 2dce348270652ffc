"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularized-leader (McMahan et al., "Ad click prediction: a view from the trenches",
KDD 2013) derives each feature's weight from two accumulators. Every feature has its own learning
rate, and L1 regularization keeps most weights at exactly zero, so the model stays sparse.

Updates are sequential, so training is parallelized by sharding the examples. In each epoch, every
shard starts from the global accumulators and Spark averages the deltas (McDonald, Hall and Mann,
"Distributed training strategies for the structured perceptron", NAACL 2010). Shard assignment and
ordering depend only on the IDs, so the model is independent of the input partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpost.llm.arrays import run_start_mask, iter_text_slices
from claimpost.llm.labels import sample_training_examples
from claimpost.llm.logistic import sigmoid
from claimpost.llm.words import Hashes, tokenize_words_and_symbols
from claimpost.sources.workspace import materialized

_REPEAT_SENTINEL = np.uint64(1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labeled documents are used.

    In each of the ``epochs``, a shard iterates over its examples ``passes`` times. ``alpha`` and
    ``beta`` control the learning rates, and ``l1`` and ``l2`` control regularization.
    """

    max_examples: int = 20_000
    shard_examples: int = 2_000
    epochs: int = 2
    passes: int = 3
    feature_bits: int = 20
    longest_ngram: int = 2
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, sum_sq: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the cumulative regularized loss."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(sum_sq)) / self.alpha + self.l2)

    def vectors(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse vectors for each batch of texts as (feature indices, values, row offsets).

        Each row holds the bias feature at index 0 and the n-gram counts, L2-normalized so that long
        and short texts carry equal weight. Punctuation and repetition signal low quality, so runs
        of punctuation count as words and consecutive repeats of a word are replaced by a sentinel.
        """
        dim = 1 << self.feature_bits
        for batch in iter_text_slices(texts):
            words = _mask_repeated_words(tokenize_words_and_symbols(batch).hashes())
            keys = [np.arange(len(batch)) * dim]
            for n in range(1, self.longest_ngram + 1):
                ngrams = words.ngrams(n)
                keys.append(
                    ngrams.owners() * dim
                    + 1
                    + (ngrams.values % (dim - 1)).view(np.int64)
                )
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            rows = keys >> self.feature_bits
            features = keys & dim - 1
            norms = np.sqrt(
                np.bincount(rows, np.square(counts, dtype=float) * (features > 0))
            )
            values = np.where(features > 0, counts / np.maximum(norms, 1)[rows], 1.0)
            yield features, values, np.append(
                np.flatnonzero(features == 0), len(features)
            )


@dataclass(frozen=True)
class QualityModel:
    """A sparse linear model, stored as its nonzero weights and their feature indices."""

    training: TrainingConfig
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        training: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on the documents outside the holdout set to predict ``label_col`` of ``labels``.

        Rows with a null ID or label are skipped, duplicate IDs count once, and other columns are
        ignored. Empty input produces a model with no weights.
        """
        train_df, count = sample_training_examples(
            docs, labels, label_col, training.max_examples
        )
        num_shards = max(math.ceil(count / training.shard_examples), 1)
        sharded_df = (
            train_df.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
            .repartitionById(num_shards, F.col("shard").cast("int"))
            .sortWithinPartitions("draw")
        )
        z, sum_sq = np.zeros((2, 1 << training.feature_bits))
        for _ in range(training.epochs if count else 0):
            train_fn = _make_train_fn(
                training, z.astype(np.float32), sum_sq.astype(np.float32)
            )
            deltas_df = sharded_df.mapInArrow(
                train_fn, "feature long, z float, squares float"
            )
            sums_df = deltas_df.groupBy("feature").agg(F.sum("z"), F.sum("squares"))
            with materialized(docs.sparkSession, sums_df.toDF(*deltas_df.columns)) as (
                sums_df,
                _,
            ):
                features, delta_z, delta_sum_sq = (
                    c.to_numpy() for c in sums_df.toArrow().columns
                )
            z[features] += delta_z / num_shards
            sum_sq[features] += delta_sum_sq / num_shards
        weights = training.weights(z, sum_sq)
        return cls(training, np.flatnonzero(weights), weights[weights != 0])

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text, without truncation.

        Null or empty text is scored by the bias term alone, and identical texts get identical
        scores. A model trained on no examples returns 0.5.
        """

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            weights = np.zeros(1 << self.training.feature_bits)
            weights[self.features] = self.weights
            margins = [
                np.add.reduceat(weights[features] * values, offsets[:-1])
                for features, values, offsets in self.training.vectors(texts)
            ]
            return pa.array(sigmoid(np.concatenate(margins)))

        return quality(F.coalesce(text, F.lit("")))


def _mask_repeated_words(words: Hashes) -> Hashes:
    is_run_start = run_start_mask(words.values, words.owners())
    return Hashes(np.where(is_run_start, words.values, _REPEAT_SENTINEL), words.bounds)


def _make_train_fn(
    training: TrainingConfig, global_z: np.ndarray, global_sum_sq: np.ndarray
):
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run FTRL updates on one shard and yield its deltas to the global accumulators."""
        z = global_z.astype(float)
        sum_sq = global_sum_sq.astype(float)
        examples = []
        for batch in batches:
            rows = [
                (
                    features[start:end].astype(np.int32),
                    values[start:end].astype(np.float32),
                )
                for features, values, offsets in training.vectors(batch["text"])
                for start, end in zip(offsets, offsets[1:])
            ]
            examples += zip(rows, batch["label"].to_pylist())
        for (features, values), label in examples * training.passes:
            prev_sum_sq = sum_sq[features]
            weights = training.weights(z[features], prev_sum_sq)
            gradient = (sigmoid(weights @ values) - label) * values
            sum_sq[features] = new_sum_sq = prev_sum_sq + gradient**2
            sigma = (np.sqrt(new_sum_sq) - np.sqrt(prev_sum_sq)) / training.alpha
            z[features] += gradient - sigma * weights
        changed = np.flatnonzero(sum_sq != global_sum_sq)
        delta = [
            changed,
            *np.float32([(z - global_z)[changed], (sum_sq - global_sum_sq)[changed]]),
        ]
        yield pa.record_batch(delta, names=["feature", "z", "squares"])

    return train_shard
