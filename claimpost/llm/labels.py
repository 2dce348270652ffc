"""Holdout split, training example sampling and sample weighting for the classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpost.llm.arrays import list_array, mix64, iter_text_slices
from claimpost.llm.corpus import bounded_sample, doc_id, texts_of
from claimpost.llm.words import tokenize_words
from claimpost.operators.joins import broadcast_if_small, lookup_join, semi_join
from claimpost.sources.workspace import materialize, materialize_and_count

FOLDS = 5

# A text is a near-duplicate if at least _SHARED_HASHES of its MinHash values occur in other texts.
_SHINGLE_WORDS = 5
_MIN_HASHES = 24
_SHARED_HASHES = 9


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set (by ID hash) excluded from training."""
    return F.coalesce(F.crc32(doc_id().cast("string")) % FOLDS == 0, F.lit(False))


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> tuple[DataFrame, int]:
    """Return up to ``max_examples`` rows of ``draw``, ``label`` and ``text``, plus the row count.

    Selects the documents with the lowest ``draw`` (a hash of the ID) among those labelled 0 or 1
    and not held out. Rows are deduplicated by ID, keeping the maximum label and text.
    """
    eligible = labels.select(
        doc_id().alias("doc_id"), F.col(label_col).try_cast("int").alias("label")
    )
    eligible = eligible.where(F.col("label").isin(0, 1) & ~held_out())
    eligible = eligible.groupBy("doc_id").agg(F.max("label").alias("label"))
    eligible, row_count = materialize_and_count(
        semi_join(eligible, texts_of(docs), ["doc_id"])
    )

    sample_key = F.xxhash64("doc_id")
    sampled, row_count = materialize_and_count(
        bounded_sample(eligible, sample_key, max_examples, row_count)
    )
    examples = lookup_join(
        texts_of(docs), broadcast_if_small(sampled, row_count), ["doc_id"], "inner"
    )
    examples = examples.groupBy(sample_key.alias("draw"), "label").agg(
        F.max("text").alias("text")
    )
    return materialize_and_count(examples)


def add_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column so that near-duplicates with the same label count as one example."""

    @F.arrow_udf("array<long>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        signatures = np.vstack(
            [_compute_minhashes(batch) for batch in iter_text_slices(texts)]
        ).view(np.int64)
        return list_array(signatures.ravel(), _MIN_HASHES * np.arange(len(texts) + 1))

    join_keys = ["label", "hash"]
    hashes = examples.select(
        "draw", "label", F.explode(minhash_udf("text")).alias("hash")
    )
    hashes = materialize(hashes)
    hash_counts = lookup_join(
        hashes, hashes.groupBy(*join_keys).count(), join_keys, "inner"
    )
    duplicate_count = F.sort_array(F.collect_list("count"), asc=False)[
        _SHARED_HASHES - 1
    ]
    return lookup_join(
        examples,
        hash_counts.groupBy("draw").agg((1 / duplicate_count).alias("weight")),
        ["draw"],
    )


def _compute_minhashes(texts: pa.Array) -> np.ndarray:
    """Return one MinHash signature per text. Texts shorter than a shingle use a word-hash sum."""
    word_hashes = tokenize_words(texts).hashes()
    shingles = word_hashes.ngrams(_SHINGLE_WORDS)
    has_shingles = np.diff(shingles.bounds) > 0
    hash_sums = np.zeros(len(texts), np.uint64)
    np.add.at(hash_sums, word_hashes.owners(), word_hashes.values)
    signatures = hash_sums[:, None] + np.arange(_MIN_HASHES, dtype=np.uint64)
    starts = shingles.bounds[:-1]
    for salt in range(_MIN_HASHES):
        signatures[has_shingles, salt] = np.minimum.reduceat(
            mix64(shingles.values + salt), starts[has_shingles]
        )
    return signatures
