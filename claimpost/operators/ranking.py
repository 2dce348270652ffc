"""Latest rows, ranks, running totals and medians for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimpost.operators.joins import lookup_join

# A 64-bit value is ranked 22 bits at a time, capping window partitions at about four million rows.
_DIGIT_BITS = 22


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with partial aggregation before the shuffle."""
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def with_count_rank(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``count_col`` and add ``group_total``. Ties share a rank.

    Only distinct counts are ranked. Counts that sum to n have at most sqrt(2n) distinct values, so
    the window partition stays small even for a large group. Null keys form a group.
    """
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tie_counts = df.groupBy(*keys, count_col).agg(F.count("*").alias("_ties"))
    ranks = tie_counts.select(
        *keys,
        count_col,
        (F.coalesce(F.sum("_ties").over(preceding_window), F.lit(0)) + 1)
        .cast("int")
        .alias(output_col),
        F.sum(F.col("_ties") * F.col(count_col))
        .over(group_window)
        .alias("group_total"),
    )
    return lookup_join(df, ranks, [*keys, count_col], "inner", null_safe=True)


def with_exclusive_running_total(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``weight_col`` over the group's rows that have a smaller ``value_col``.

    ``value_col`` must be a bigint that is unique within each group. The sum is accumulated one
    radix digit at a time: first over rows that share the value's high bits, then over coarser
    blocks. The input is scanned once per digit, so it should be materialized or cheap to recompute.
    """
    digit_cols = [f"_digit_{shift}" for shift in range(0, 64, _DIGIT_BITS)]
    with_digits = df.withColumns(
        {
            digit_col: F.shiftright(value_col, level * _DIGIT_BITS)
            for level, digit_col in enumerate(digit_cols)
        }
    )

    def with_prefix_sum(blocks: DataFrame, level: int, sum_col: str) -> DataFrame:
        window = Window.partitionBy(*keys, *digit_cols[level + 1 :]).orderBy(
            digit_cols[level]
        )
        prefix_sum = F.sum(weight_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return blocks.withColumn(sum_col, F.coalesce(prefix_sum, F.lit(0)))

    totals = with_prefix_sum(with_digits, 0, output_col)
    for level in range(1, len(digit_cols)):
        block_keys = [*keys, digit_cols[level]]
        block_sums = with_digits.groupBy(*keys, *digit_cols[level:]).agg(
            F.sum(weight_col).alias(weight_col)
        )
        block_offsets = with_prefix_sum(block_sums, level, "_share").select(
            *block_keys, "_share"
        )
        totals = lookup_join(totals, block_offsets, block_keys, "inner", null_safe=True)
        totals = totals.withColumn(
            output_col, F.col(output_col) + F.col("_share")
        ).drop("_share")
    return totals.drop(*digit_cols)


def compute_lower_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact lower median from a histogram with a ``count`` per bigint value."""
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("_size"))
    cumulative_counts = with_exclusive_running_total(
        histogram, keys, value_col, "count", "_below"
    )
    return (
        lookup_join(cumulative_counts, group_sizes, keys, "inner", null_safe=True)
        .where(F.col("_below") * 2 < F.col("_size"))
        .where((F.col("_below") + F.col("count")) * 2 >= F.col("_size"))
        .select(*keys, F.col(value_col).alias(output_col))
    )
