"""Shared helpers for corpus operators: standard document columns and keep/drop filtering."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpost.operators.joins import broadcast_if_small, lookup_join
from claimpost.sources.workspace import materialize_and_count


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def texts_of(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))


def text_hash() -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty())


def count_corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def bounded_sample(
    df: DataFrame, hash_col: Column, size: int, row_count: int
) -> DataFrame:
    """Sample up to ``size`` of the ``row_count`` rows, taking the smallest ``hash_col`` values.

    Rows are prefiltered by a hash threshold, so few reach the task that computes the final top-k.
    """
    if (fraction := (2 * size + 100) / max(row_count, 1)) < 1:
        df = df.where(hash_col < int((fraction - 0.5) * 2**64))
    return df.orderBy(hash_col).limit(size)


def filter_kept_docs(
    docs: DataFrame, decisions: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows of ``docs`` not rejected by ``decisions``, preserving all columns.

    ``decisions`` has a boolean ``kept`` column and the join keys that ``keys`` computes from
    ``docs``. The join is null-safe, and rows without a decision are kept. Rows with the same key
    are indistinguishable, so if their decisions conflict, exactly one is kept. Only rejected keys
    are joined, which avoids shuffling the texts unless there are too many keys to broadcast.
    """
    key_names = list(keys)
    decisions_by_key = decisions.groupBy(*key_names).agg(
        F.max("kept").alias("some_kept"), F.min("kept").alias("all_kept")
    )
    rejected_keys, rejected_count = materialize_and_count(
        decisions_by_key.where(~F.col("all_kept"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )

    def join_on_keys(keys_df: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast_if_small(keys_df.select(*key_names), rejected_count)
        return lookup_join(keyed_docs, keys_df, key_names, how, null_safe=True)

    kept_docs = join_on_keys(rejected_keys, "left_anti")
    duplicate_keys = rejected_keys.where("some_kept")
    if not duplicate_keys.isEmpty():
        kept_docs = kept_docs.unionByName(
            join_on_keys(duplicate_keys, "left_semi").dropDuplicates(key_names)
        )
    return kept_docs.select("row.*")
