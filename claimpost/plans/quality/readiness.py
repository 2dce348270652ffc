"""Completeness checks for the data required to render each claim's letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.text import is_blank
from claimpost.plans.coverage.pivot import LIMIT_NAMES
from claimpost.plans.letters.book import Book


def assess_claims(book: Book, vehicles: DataFrame | None = None) -> DataFrame:
    """Count completeness issues per claim. Deductibles are ignored, as that coverage is optional.

    Pass ``vehicles`` to reuse the book's claimed vehicles already joined to their coverage.
    """
    if vehicles is None:
        vehicles = book.with_coverage(book.claimed_vehicles())
    is_covered = F.col("is_covered")
    issue_conditions = {
        "uncovered_rows": ~is_covered,
        "missing_limit_rows": is_covered & F.greatest(*map(F.isnull, LIMIT_NAMES)),
        "stateless_rows": is_covered & F.isnull("state"),
    }
    issue_counts = vehicles.groupBy("claim_id").agg(
        F.count("*").alias("vehicle_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    has_missing_details = (
        F.isnull("loss_date")
        | is_blank("claim_number")
        | is_blank("policy_number")
        | is_blank("insured_name")
    )
    claims = book.claims.select(
        "claim_id", has_missing_details.alias("missing_details")
    )
    is_ready = (
        ~F.col("missing_details")
        & (F.col("vehicle_rows") > 0)
        & (F.greatest(*issue_conditions) == 0)
    )
    return (
        claims.join(issue_counts, "claim_id", "left")
        .fillna(0)
        .withColumn("ready", is_ready)
    )


def letter_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing data that would leave blank fields in each claim's letters.

    A claim is ``ready`` if its details are complete, it has a vehicle, and all its vehicles have
    coverage with every limit and a state.
    """
    return assess_claims(Book.read(spark, data_dir))
