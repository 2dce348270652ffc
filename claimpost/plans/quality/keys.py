"""Checks for referential integrity, duplicate keys and key skew."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key_or_null
from claimpost.plans.letters.routing import deduplicate_requests
from claimpost.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class ForeignKey:
    """A child table column that references the column of the same name in a parent table."""

    relation: str
    table: str
    parent: str
    column: str


FOREIGN_KEYS = (
    ForeignKey("vehicle_claim", "vehicles", "claims", "claim_id"),
    ForeignKey("claim_policy", "claims", "coverages", "policy_number"),
    ForeignKey("request_claim", "letter_requests", "claims", "claim_number"),
    ForeignKey("email_request", "queued_emails", "letter_requests", "request_id"),
)

# Join keys monitored for skew, and the minimum share of rows that makes a value a hot key.
WATCHED_KEYS = {
    "coverages": "policy_number",
    "vehicles": "vin",
    "letter_requests": "claim_number",
}
FREQUENT_SHARE = 0.001


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return row counts for ``column`` values missing from the parent; blanks count as null."""
    is_string = dict(child_df.dtypes)[column] == "string"
    key = (normalize_key_or_null(column) if is_string else F.col(column)).alias(
        "missing_key"
    )
    key_counts = child_df.groupBy(key).agg(F.count("*").alias("row_count"))
    orphans = key_counts.join(
        parent_df.select(key).distinct(), "missing_key", "left_anti"
    )
    return orphans.select(F.col("missing_key").cast("string"), "row_count")


def find_reused_claim_numbers(claims: DataFrame, requests: DataFrame) -> DataFrame:
    """Return claim numbers shared by multiple claims, with their letter request counts."""
    claim_number = normalize_key_or_null("claim_number").alias("claim_number")
    duplicates = (
        claims.groupBy(claim_number)
        .agg(
            F.count("*").alias("claim_count"),
            F.min("claim_id").alias("first_claim_id"),
            F.max("claim_id").alias("last_claim_id"),
            F.count_distinct(normalize_key_or_null("policy_number")).alias(
                "policy_count"
            ),
        )
        .where(F.col("claim_number").isNotNull() & (F.col("claim_count") > 1))
    )
    request_counts = (
        deduplicate_requests(requests)
        .groupBy(claim_number)
        .agg(F.count("*").alias("request_count"))
    )
    return duplicates.join(request_counts, "claim_number", "left").fillna(
        {"request_count": 0}
    )


def find_frequent_values(
    df: DataFrame, key: Column, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return every value with at least ``min_share`` of non-null rows, and none below half that.

    Uses a single-pass, fixed-size frequent-items sketch, so distinct values are never shuffled.
    Its error is under a fifth of ``min_share``, which the ``0.75 * min_share`` cutoff allows for.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    sketch = (
        df.select(key.alias("value"))
        .dropna()
        .agg(
            F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias("top"),
            F.count("*").alias("total_rows"),
        )
    )
    top_values = sketch.select(
        F.inline("top").alias("key_value", "approx_count"), "total_rows"
    )
    return top_values.where(
        F.col("approx_count") >= 0.75 * min_share * F.col("total_rows")
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values in the input tables that have no parent row.

    Null and blank keys are counted together, under a null ``missing_key``.
    """
    table_names = {name for fk in FOREIGN_KEYS for name in (fk.table, fk.parent)}
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    violations = (
        find_orphan_keys(tables[fk.table], tables[fk.parent], fk.column).select(
            F.lit(fk.relation).alias("relation"), "*"
        )
        for fk in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, violations)


def shared_claim_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate claim numbers. Requests for these resolve to the latest claim only."""
    return find_reused_claim_numbers(
        *read_tables(spark, data_dir, "claims", "letter_requests")
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot join keys (about 0.1% of their table or more) with approximate counts."""
    hot_keys = (
        find_frequent_values(
            read_table(spark, data_dir, table), normalize_key_or_null(column)
        ).select(F.lit(f"{table}.{column}").alias("source"), "*")
        for table, column in WATCHED_KEYS.items()
    )
    return reduce(DataFrame.union, hot_keys)
