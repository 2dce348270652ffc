"""Skew-tolerant joins, built so that adaptive query execution (AQE) can split hot keys across tasks.

Spark splits a skewed join partition only if both sides come directly from a shuffle, no downstream
operator relies on the join's partitioning, and the skewed side is not the nullable side of an outer
join. A plain join to a table grouped by the same key fails the first condition, so a fleet policy
or a null VIN would end up in one task. Shuffling on a fingerprint (hash) of the key, which no other
operator uses, meets the first two conditions. It is also faster, since a bigint is far cheaper to
sort and hash than a string. The join keys are still compared, so hash collisions are harmless.

A broadcast is forced only when the row count is known. Spark still auto-broadcasts a side that
looks small, and it estimates stored data by its compressed size: millions of ids appear to be a few
megabytes, yet build a hash table of hundreds of megabytes that cannot spill. A shuffle join is
therefore forced for inputs known to be large, and for tables that grow without bound.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This many narrow rows (a few numbers or short keys) build a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# A hash slot is hot if it exceeds both this multiple of the mean slot size and the row threshold.
_SLOTS = 16_384
_HOT_SLOT_FACTOR = 4
_HOT_SLOT_ROWS = 2_000

_LEFT_FINGERPRINT = "_fingerprint_of_left"
_RIGHT_FINGERPRINT = "_fingerprint_of_right"


def fingerprint(keys: Sequence[str]) -> Column:
    """Hash the key columns to a bigint, returning null if any key is null."""
    return F.when(reduce(operator.and_, map(F.isnotnull, keys)), F.xxhash64(*keys))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    In an inner join either side may be the skewed one. Null keys match only if ``null_safe``.
    Otherwise, rows with a null key are spread across tasks by the ``spread_by`` column, if given.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched}"
        )

    key_hash = F.xxhash64(*keys) if null_safe else fingerprint(keys)
    salted_hash = F.coalesce(key_hash, F.xxhash64(spread_by)) if spread_by else key_hash
    left = df.withColumn(_LEFT_FINGERPRINT, salted_hash)
    right = lookup_df.withColumn(_RIGHT_FINGERPRINT, key_hash)
    return _join_by_fingerprints(left, right, keys, how)


def bucketed_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    bucket_key: str,
    hot_keys_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Left join to a bucketed lookup table with one row per key, without shuffling that table.

    The table is bucketed by ``bucket_key``, the ``fingerprint`` of its keys. Spark cannot split a
    bucket's task, so hot keys are resolved by broadcasting ``hot_keys_df``, which lists them with
    the table's other columns (or nulls). Rows with a hot or null key are spread across all buckets.
    """
    value_cols = [column for column in hot_keys_df.columns if column not in keys]
    value_struct = F.struct(*value_cols)
    with_hot_values = lookup_join(
        df, F.broadcast(hot_keys_df.select(*keys, value_struct.alias("_busy"))), keys
    )
    salted_hash = F.coalesce(
        F.when(F.isnull("_busy"), fingerprint(keys)), F.xxhash64(*df.columns)
    )
    bucketed = lookup_df.select(
        F.col(bucket_key).alias(_RIGHT_FINGERPRINT),
        *keys,
        value_struct.alias("_stored"),
    )
    joined = _join_by_fingerprints(
        with_hot_values.withColumn(_LEFT_FINGERPRINT, salted_hash),
        bucketed,
        keys,
        "left",
    )
    lookup_values = F.coalesce("_busy", "_stored")
    return joined.select(
        *df.columns, *(lookup_values[column].alias(column) for column in value_cols)
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], other_count: float = math.inf
) -> DataFrame:
    """Return the rows whose key exists in ``other``. Both sides may be skewed.

    If ``other_count`` is given and small, the keys of ``other`` are broadcast to avoid a shuffle.
    If it is given and large, a shuffle join is forced so each task reads only its share of the keys.
    """
    other_keys = other.select(*keys)
    other_keys = (
        F.broadcast(other_keys)
        if other_count <= MAX_BROADCAST_ROWS
        else other_keys.distinct()
    )
    if math.isfinite(other_count):
        other_keys = shuffle_if_large(other_keys, other_count)
    return lookup_join(df, other_keys, keys, "left_semi")


def bloom_prefilter(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    words: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply a Bloom filter ahead of an exact join, returning a superset of ``semi_join``.

    ``df`` is not shuffled, so a hot key stays spread across its input partitions. Each key of
    ``other`` sets one bit in a bitset of ``words`` 64-bit words, and only the bitset is broadcast.
    At the default size, the false positive rate is about one in thirty for a million keys.
    """
    key_hash = fingerprint(keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = [
        word_index == F.col("_word"),
        F.col("_bits").bitwiseAND(bit_mask) != 0,
    ]
    return df.join(F.broadcast(bloom_filter), is_bit_set, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or missing from ``other``. Either side may be skewed."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def with_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join parents to children, where one parent may have most of the children.

    Spark cannot split the nullable side of an outer join, so skew is detected first by counting
    children per hash slot. Keys in hot slots go through an inner join instead, and the childless
    parents of those slots are added back with an anti join.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))
    slot_counts = children.dropna(subset=keys).groupBy(slot.alias("slot")).count()
    large_slots = F.collect_list(
        F.when(F.col("count") > _HOT_SLOT_ROWS, F.struct("slot", "count"))
    )
    total_rows, large_slots = slot_counts.agg(F.sum("count"), large_slots).first()
    hot_slots = [
        slot_id
        for slot_id, count in large_slots
        if count > _HOT_SLOT_FACTOR * total_rows / _SLOTS
    ]
    if not hot_slots:
        return lookup_join(parents, children, keys)
    is_hot = slot.isin(hot_slots)
    hot_parents = parents.where(is_hot)
    hot_children = children.where(is_hot)
    return (
        lookup_join(parents.where(~is_hot), children.where(~is_hot), keys)
        .unionByName(lookup_join(hot_children, hot_parents, keys, "inner"))
        .unionByName(
            anti_join(hot_parents, hot_children, keys), allowMissingColumns=True
        )
    )


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame unless ``row_count`` exceeds ``max_rows``."""
    return F.broadcast(df) if row_count <= max_rows else df


def shuffle_if_large(df: DataFrame, row_count: int) -> DataFrame:
    """Force a shuffle join if ``row_count`` is too large to broadcast."""
    return force_shuffle_join(df) if row_count > MAX_BROADCAST_ROWS else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's size estimates ignore compression and ``explode``."""
    return df.hint("merge")


def aggregate_by_text(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by string keys for sort-based aggregations, such as the maximum of a string.

    The key hash is the leading sort column, which avoids most string comparisons.
    """
    key_hash = F.xxhash64(*keys).alias(_LEFT_FINGERPRINT)
    return df.groupBy(key_hash, *keys).agg(*aggregates).drop(_LEFT_FINGERPRINT)


def _join_by_fingerprints(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    # Spark would treat a plain equality as another equi-join key to shuffle and sort on.
    key_conditions = [
        F.coalesce(F.col(key) == F.col(right_key), F.isnull(key) & F.isnull(right_key))
        for key, right_key in right_aliases.items()
    ]
    condition = [F.col(_LEFT_FINGERPRINT) == F.col(_RIGHT_FINGERPRINT), *key_conditions]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    return joined.drop(_LEFT_FINGERPRINT, _RIGHT_FINGERPRINT, *right_aliases.values())
