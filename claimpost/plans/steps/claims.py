"""Intermediate steps that transform source claims and vehicles into letter rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.templates import fill_template
from claimpost.functions.text import vehicle_label
from claimpost.functions.wording import DENIAL_REASON
from claimpost.operators.joins import with_children
from claimpost.plans.coverage.pivot import COVERAGE_FIELDS, VEHICLE_KEY
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.datasets import build_letter_data
from claimpost.schemas import CLAIM_DETAILS
from claimpost.sources.tables import read_table, read_tables

_CAPTION_TEMPLATE = (
    "Claim {claim_number}, policy {policy_number}, loss of {loss_date}: {insured_name}"
)


def claims_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims table with its declared schema."""
    return read_table(spark, data_dir, "claims")


def claim_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each claim's details as a one-line caption; nulls render as empty strings."""
    caption = fill_template(_CAPTION_TEMPLATE, CLAIM_DETAILS, F.col).alias("caption")
    return claims_as_read(spark, data_dir).select("claim_id", caption)


def denial_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason that each claim's denial letter would give."""
    reason = F.lit(DENIAL_REASON).alias("denial_reason")
    return claims_as_read(spark, data_dir).select("claim_id", "claim_number", reason)


def labeled_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicle columns plus the vehicle label used in letters."""
    return read_table(spark, data_dir, "vehicles").select(
        "*", vehicle_label().alias("vehicle")
    )


def vehicle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows per distinct label."""
    return (
        labeled_vehicles(spark, data_dir)
        .groupBy("vehicle")
        .agg(F.count("*").alias("row_count"))
    )


def claims_with_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join claims to vehicles, keeping one row for each claim without vehicles."""
    return with_children(
        *read_tables(spark, data_dir, "claims", "vehicles"), ["claim_id"]
    )


def coverage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each claimed vehicle matches a coverage row on both policy and VIN."""
    book = Book.read(spark, data_dir)
    vehicle_coverage = book.with_coverage(book.claimed_vehicles())
    return vehicle_coverage.select("claim_id", *VEHICLE_KEY, "is_covered")


def claims_with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage amounts and state joined to each claim and vehicle."""
    letter_rows = Book.read(spark, data_dir).letter_rows()
    return letter_rows.select("claim_id", *VEHICLE_KEY, *COVERAGE_FIELDS)


def claim_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage description per claim and vehicle, with the state that determines it."""
    letter_data = all_letter_data(spark, data_dir)
    return letter_data.select("claim_id", "vin", "state", "coverage_description")


def all_letter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pivot, join and wording steps, keeping all intermediate columns."""
    return build_letter_data(Book.read(spark, data_dir))
