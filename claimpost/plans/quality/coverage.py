"""Data quality checks for suspicious coverage amounts that would still render without error."""

import operator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.text import matching_condition_names
from claimpost.operators.joins import lookup_join
from claimpost.operators.ranking import compute_lower_medians
from claimpost.plans.coverage.pivot import (
    COVERAGE_FIELDS,
    MEASURE_NAMES,
    VEHICLE_KEY,
    pivot_coverages,
)
from claimpost.plans.letters.book import Book
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import materialize

# Amounts entered in cents or thousands are off by 100x or 1,000x; valid amounts vary far less.
OUTLIER_FACTOR = 50


def pivot_with_conflicts(coverages: DataFrame) -> DataFrame:
    """Pivot coverage rows with a non-null vehicle key and flag conflicting values per vehicle.

    ``mixed_bi`` is true if no single row contains both bodily injury limits printed in letters.
    """
    injury_limits = ("bi_per_person", "bi_per_accident")
    max_limit_pair = F.max(F.struct(*injury_limits))
    max_per_person, max_per_accident = map(F.max, injury_limits)
    conflict_conditions = {name: F.min(name) != F.max(name) for name in COVERAGE_FIELDS}
    has_mixed_limits = (
        max_per_person.isNotNull()
        & max_per_accident.isNotNull()
        & ~F.equal_null(max_limit_pair["bi_per_accident"], max_per_accident)
    )
    return pivot_coverages(
        coverages.dropna(subset=VEHICLE_KEY),
        matching_condition_names(conflict_conditions).alias("conflicting_fields"),
        F.sort_array(F.collect_set("state")).alias("states"),
        has_mixed_limits.alias("mixed_bi"),
    )


def find_conflicts(coverages: DataFrame, pivot: DataFrame | None = None) -> DataFrame:
    """Return vehicles whose coverage rows have conflicting amounts or states.

    Pass ``pivot`` to reuse a materialized ``pivot_with_conflicts`` result.
    """
    if pivot is None:
        pivot = pivot_with_conflicts(coverages)
    return pivot.where(F.size("conflicting_fields") > 0).drop(*COVERAGE_FIELDS)


def find_outliers(
    coverages: DataFrame, factor: int = OUTLIER_FACTOR, pivot: DataFrame | None = None
) -> DataFrame:
    """Return positive amounts more than ``factor`` times above or below their state's median.

    Pass ``pivot`` to reuse a materialized pivot of the rows with a non-null vehicle key.
    """
    if pivot is None:
        pivot = materialize(pivot_coverages(coverages.dropna(subset=VEHICLE_KEY)))
    amounts = (
        pivot.unpivot([*VEHICLE_KEY, "state"], MEASURE_NAMES, "measure_name", "amount")
        .withColumn("amount", F.col("amount").cast("long"))
        .where(F.col("amount") > 0)
    )
    group_keys = ["state", "measure_name"]
    histogram = materialize(amounts.groupBy(*group_keys, "amount").count())
    medians = materialize(
        compute_lower_medians(histogram, group_keys, "amount", "median_amount")
    )

    # try_multiply returns null on overflow, so that comparison correctly flags no outlier.
    amount = F.col("amount")
    median = F.col("median_amount")
    direction = F.when(amount > F.try_multiply(median, F.lit(factor)), "high").when(
        median > F.try_multiply(amount, F.lit(factor)), "low"
    )
    return (
        lookup_join(amounts, medians, group_keys, "inner", null_safe=True)
        .select(
            *VEHICLE_KEY,
            "measure_name",
            "state",
            amount,
            median,
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )


def compare_case_handling(book: Book) -> DataFrame:
    """Return case-sensitive amounts for claimed vehicles where case sensitivity changes them."""
    vehicles = (
        book.claimed_vehicles().select("claim_id", *VEHICLE_KEY).dropna().distinct()
    )
    case_insensitive = replace(book, case_sensitive=False).with_coverage(vehicles)
    case_insensitive = case_insensitive.select(
        *vehicles.columns, F.struct(*MEASURE_NAMES).alias("lenient")
    )
    joined = replace(book, case_sensitive=True).with_coverage(case_insensitive)
    diff_flags = (
        (~F.equal_null(name, f"lenient.{name}")).cast("int") for name in MEASURE_NAMES
    )
    diff_count = reduce(operator.add, diff_flags).alias("changed_amounts")
    return joined.select("claim_id", "vin", *MEASURE_NAMES, diff_count).where(
        "changed_amounts > 0"
    )


def coverage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles whose letters would be based on conflicting coverage rows."""
    return find_conflicts(read_table(spark, data_dir, "coverages"))


def unusual_coverage_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts likely entered in the wrong unit, based on their state's median."""
    return find_outliers(read_table(spark, data_dir, "coverages"))


def case_sensitive_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where letters depend on case-insensitive matching of keys and codes.

    Returns one row per claim and VIN whose amounts would differ in a case-sensitive database.
    """
    return compare_case_handling(Book.read(spark, data_dir))
