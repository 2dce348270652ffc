"""Intermediate steps that transform coverage rows into wording for each insured vehicle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import matches_code
from claimpost.functions.text import concat_text, optional_clause
from claimpost.functions.wording import (
    DEFAULT_WORDING,
    STATE_WORDINGS,
    render_wording,
    wording_name,
)
from claimpost.plans.coverage.pivot import (
    MEASURE_NAMES,
    MEASURES,
    VEHICLE_KEY,
    coverage_pivot,
    map_coverages_to_measures,
)
from claimpost.sources.tables import read_table


def recognized_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which known coverage type each row's code matches."""
    codes = [measure.coverage_type for measure in MEASURES]
    flags = {
        f"is_{code.lower()}": matches_code("coverage_type", code) for code in codes
    }
    coverages = read_table(spark, data_dir, "coverages")
    return coverages.select(*VEHICLE_KEY, "coverage_type").withColumns(flags)


def row_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each coverage row's amounts to the measures for its type, leaving the others null."""
    return map_coverages_to_measures(read_table(spark, data_dir, "coverages"))


def insured_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coverage rows per normalized policy number and VIN."""
    measure_rows = row_measures(spark, data_dir)
    return measure_rows.groupBy(*VEHICLE_KEY).agg(F.count("*").alias("row_count"))


def vehicle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved state for each insured vehicle."""
    return _select_vehicle_coverage(spark, data_dir, state=F.col("state"))


def chosen_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the wording selected for each insured vehicle's state."""
    state = F.col("state")
    return _select_vehicle_coverage(
        spark, data_dir, state=state, wording=wording_name(state)
    )


def deductibles_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which deductibles each insured vehicle has. A zero deductible counts as present."""
    return _select_vehicle_coverage(
        spark,
        data_dir,
        has_comp_ded=F.isnotnull("comp_ded"),
        has_coll_ded=F.isnotnull("coll_ded"),
    )


def printed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each insured vehicle's amounts as they appear in letters."""
    formatted_amounts = {name: concat_text(F.col(name)) for name in MEASURE_NAMES}
    return _select_vehicle_coverage(spark, data_dir, **formatted_amounts)


def deductible_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each insured vehicle's deductible clauses; a null deductible gives an empty clause."""
    clauses = {
        f"{clause.measure}_clause": optional_clause(
            clause.lead_text, F.col(clause.measure)
        )
        for clause in STATE_WORDINGS["CA"]
        if clause.optional
    }
    return _select_vehicle_coverage(spark, data_dir, **clauses)


def california_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every insured vehicle's coverage with the California wording."""
    return _select_vehicle_coverage(
        spark, data_dir, coverage_description=render_wording(STATE_WORDINGS["CA"])
    )


def texas_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every insured vehicle's coverage with the Texas wording."""
    return _select_vehicle_coverage(
        spark, data_dir, coverage_description=render_wording(STATE_WORDINGS["TX"])
    )


def default_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every insured vehicle's coverage with the wording for states without their own."""
    return _select_vehicle_coverage(
        spark, data_dir, coverage_description=render_wording(DEFAULT_WORDING)
    )


def _select_vehicle_coverage(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return coverage_pivot(spark, data_dir).select(*VEHICLE_KEY, *aliased_columns)
