"""Impact analysis of new coverage rows on denial letters, run before the rows are loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.wording import coverage_description
from claimpost.operators.joins import lookup_join
from claimpost.plans.changes.merge import claims_on_vehicles
from claimpost.plans.coverage.feed import read_accepted_coverages
from claimpost.plans.coverage.pivot import COVERAGE_FIELDS, VEHICLE_KEY, pivot_coverages
from claimpost.plans.letters.book import Book
from claimpost.sources.workspace import materialize, materialize_and_count


def find_changed_wordings(book: Book, new_coverages: DataFrame) -> DataFrame:
    """Return the claimed vehicles whose coverage wording would change, with the old and new text."""
    incoming = materialize(pivot_coverages(new_coverages))
    affected, affected_count = materialize_and_count(
        claims_on_vehicles(book, incoming).distinct()
    )
    updates = incoming.select(*VEHICLE_KEY, F.struct(*COVERAGE_FIELDS).alias("new"))
    joined = lookup_join(
        book.only(affected, affected_count).with_coverage(affected),
        updates,
        VEHICLE_KEY,
    )

    def merge_field(field: str) -> Column:
        return F.greatest(field, f"new.{field}")

    descriptions = joined.select(
        "claim_id",
        "vin",
        coverage_description(F.col("state")).alias("old_description"),
        coverage_description(merge_field("state"), merge_field).alias(
            "new_description"
        ),
    )
    return descriptions.where(F.col("old_description") != F.col("new_description"))


def wording_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the denial wordings that would change if the coverage feed were loaded."""
    return find_changed_wordings(
        Book.read(spark, data_dir), read_accepted_coverages(spark, data_dir)
    )
