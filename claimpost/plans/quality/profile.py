"""Profile source table columns to size target columns and detect bad data loads."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.sources.tables import read_table

PROFILED_TABLES = ("claims", "vehicles", "coverages")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per column, plus string blank and length stats.

    The table is read once, unpivoted and aggregated to the distinct values of each column. Values
    are compared as strings, which preserves distinctness for all data types in the inputs.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a placeholder row per column so that an empty table still gets a profile.
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    grouped = value_counts.unionByName(column_names, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return grouped.agg(*_build_profile_aggregates(is_string))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the claims, vehicles and coverages tables."""
    profiles = (
        profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.union, profiles)


def _build_profile_aggregates(is_string: Column) -> list[Column]:
    """Build aggregate expressions over a column's distinct ``value`` rows and their ``count``."""

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def when_string(statistic: Column) -> Column:
        return F.when(is_string, statistic)

    text = F.col("value").cast("string")
    is_blank = F.trim(text) == ""
    return [
        count_rows_where(F.lit(True)).alias("row_count"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        F.count("value").alias("distinct_count"),
        when_string(count_rows_where(is_blank)).alias("blank_count"),
        when_string(count_rows_where(~is_blank & (F.trim(text) != text))).alias(
            "padded_count"
        ),
        when_string(F.max(F.length(text))).alias("max_length"),
    ]
