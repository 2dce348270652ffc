"""Pivot coverage rows into one row of limits, deductibles and state per insured vehicle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key
from claimpost.operators.joins import aggregate_by_text
from claimpost.sources.tables import read_table


@dataclass(frozen=True)
class Measure:
    """An amount printed in letters, with its source coverage type and column."""

    name: str
    coverage_type: str
    column: str


# Bodily injury and property damage limits, then the comprehensive and collision deductibles.
MEASURES = (
    Measure("bi_per_person", "BI", "limit1"),
    Measure("bi_per_accident", "BI", "limit2"),
    Measure("pd_limit", "PD", "limit3"),
    Measure("comp_ded", "COMP", "deductible"),
    Measure("coll_ded", "COLL", "deductible"),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
LIMIT_NAMES = tuple(
    measure.name for measure in MEASURES if measure.column != "deductible"
)
VEHICLE_KEY = ("policy_number", "vin")
COVERAGE_FIELDS = (*MEASURE_NAMES, "state")


def map_coverages_to_measures(
    coverages: DataFrame, *, case_sensitive: bool = False
) -> DataFrame:
    """Normalize each coverage row and map its amounts to the measure columns for its type."""
    code_columns = (*VEHICLE_KEY, "coverage_type", "state")
    normalized = coverages.withColumns(
        {
            name: normalize_key(name, case_sensitive=case_sensitive)
            for name in code_columns
        }
    )
    amounts = [
        F.when(F.col("coverage_type") == m.coverage_type, F.col(m.column)).alias(m.name)
        for m in MEASURES
    ]
    return normalized.select(*VEHICLE_KEY, *amounts, "state")


def pivot_coverages(
    coverages: DataFrame,
    *extra_aggs: Column,
    case_sensitive: bool = False,
    by_state_first: bool = False
) -> DataFrame:
    """Return the maximum of each amount and of the state, per normalized policy and VIN.

    The maxima are independent, so two limits may come from different rows. Null keys form a
    group. The input may be a streaming DataFrame.

    Computing the maximum state makes each task sort all of its input rows. For large tables
    (batch only), ``by_state_first`` avoids that at the cost of an extra shuffle: the amounts are
    pre-aggregated with a hash aggregate, and only one row per vehicle and state is sorted.

    ``extra_aggs`` are computed in the same pass. They need every row from
    ``map_coverages_to_measures``, so they cannot be combined with ``by_state_first``.
    """
    if extra_aggs and by_state_first:
        raise ValueError("further aggregates cannot be taken by state first")
    rows = map_coverages_to_measures(coverages, case_sensitive=case_sensitive)
    max_amounts = [F.max(name).alias(name) for name in MEASURE_NAMES]
    if by_state_first:
        rows = rows.groupBy(*VEHICLE_KEY, "state").agg(*max_amounts)
    return aggregate_by_text(
        rows, VEHICLE_KEY, *max_amounts, F.max("state").alias("state"), *extra_aggs
    )


def coverage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage amounts and state used in letters, per policy and vehicle."""
    return pivot_coverages(read_table(spark, data_dir, "coverages"))
