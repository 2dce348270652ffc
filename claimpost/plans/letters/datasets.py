"""Datasets for acknowledgment and denial letters, for all claims or only requested ones."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.wording import DENIAL_REASON, coverage_description
from claimpost.operators.joins import lookup_join, semi_join, shuffle_if_large
from claimpost.plans.coverage.pivot import MEASURE_NAMES
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.routing import (
    ACKNOWLEDGMENT,
    DENIAL,
    get_accepted_requests,
    claim_number_key,
)
from claimpost.sources.tables import Location, read_table
from claimpost.sources.workspace import materialize_and_count

HEADING_COLUMNS = (
    "claim_number",
    "policy_number",
    "insured_name",
    "loss_date",
    "vehicle",
)
DENIAL_TEXT_COLUMNS = ("coverage_description", "denial_reason")
ACKNOWLEDGMENT_COLUMNS = (*HEADING_COLUMNS, *MEASURE_NAMES)
DENIAL_COLUMNS = (*HEADING_COLUMNS, *DENIAL_TEXT_COLUMNS)


def build_letter_data(book: Book) -> DataFrame:
    """Build the columns of both letter types per claim and vehicle, for callers to select from."""
    return book.letter_rows().withColumns(
        {
            "coverage_description": coverage_description(F.col("state")),
            "denial_reason": F.lit(DENIAL_REASON),
        }
    )


def look_up_claims(book: Book, requests: DataFrame) -> DataFrame:
    """Return acknowledgment data for every claim whose ``claim_number`` is in ``requests``."""
    book = book.around(requests)
    number_key = claim_number_key()
    requested = semi_join(
        book.claims.select("*", number_key), requests.select(number_key), ["number_key"]
    )
    filtered_book = book.only(*materialize_and_count(requested.select("claim_id")))
    # Acknowledgments do not use the state, so coverage needs only a single hash aggregation.
    rows = build_letter_data(replace(filtered_book, by_state_first=False))
    return rows.select("claim_id", *ACKNOWLEDGMENT_COLUMNS)


def build_request_letter_data(book: Book, accepted: DataFrame) -> DataFrame:
    """Build each accepted request's letter data; the columns of the other letter type are null."""
    requests, count = materialize_and_count(
        accepted.select("request_id", "letter_type", "claim_id")
    )
    columns_by_type = {ACKNOWLEDGMENT: MEASURE_NAMES, DENIAL: DENIAL_TEXT_COLUMNS}
    type_specific_columns = [
        F.when(F.col("letter_type") == letter_type, F.col(column)).alias(column)
        for letter_type, columns in columns_by_type.items()
        for column in columns
    ]
    letter_data = build_letter_data(book.only(requests, count))
    rows = lookup_join(
        shuffle_if_large(requests, count), letter_data, ["claim_id"], "inner"
    )
    return rows.select(*requests.columns, *HEADING_COLUMNS, *type_specific_columns)


def acknowledgment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim details that an acknowledgment letter confirms to the insured.

    Each claim has one row per vehicle row, or a single row if it has none. A row contains the
    unmodified claim fields, the vehicle label and the five amounts, which are null where no
    coverage matches.
    """
    return build_letter_data(Book.read(spark, data_dir)).select(*ACKNOWLEDGMENT_COLUMNS)


def denial_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim details and state-specific coverage wording required in a denial letter.

    The grain is the same as ``acknowledgment_dataset``. Every claim is included, whether or not it
    has been denied, so that a letter can be produced on request.
    """
    return build_letter_data(Book.read(spark, data_dir)).select(*DENIAL_COLUMNS)


def build_combined_letter_data(spark: SparkSession, source: Location) -> DataFrame:
    """Return ``claim_id`` with the columns of both datasets, to validate a newly mapped source."""
    rows = build_letter_data(Book.read(spark, source))
    return rows.select("claim_id", *ACKNOWLEDGMENT_COLUMNS, *DENIAL_TEXT_COLUMNS)


def claim_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acknowledgment data for only the claims referenced by a request.

    Claims that share a requested number all appear, each under its ``claim_id``. Unknown numbers
    produce no rows.
    """
    requests = read_table(spark, data_dir, "letter_requests")
    return look_up_claims(Book.read(spark, data_dir), requests)


def requested_letter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single mail merge table for both letter types.

    Each accepted request gets its claim's rows, with the amounts for an acknowledgment or the
    wording and reason for a denial.
    """
    book = Book.read(spark, data_dir)
    requests = read_table(spark, data_dir, "letter_requests")
    return build_request_letter_data(book, get_accepted_requests(requests, book.claims))
