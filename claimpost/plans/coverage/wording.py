"""Coverage wording for every insured vehicle, from built-in texts or from a table of clauses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key
from claimpost.functions.text import concat_text
from claimpost.functions.wording import coverage_description, wording_name
from claimpost.operators.joins import lookup_join
from claimpost.plans.coverage.pivot import MEASURE_NAMES, VEHICLE_KEY, coverage_pivot
from claimpost.sources.tables import read_table

# Wide enough for any bigint, plus two decimal places.
_MONEY_TYPE = "decimal(21, 2)"


def describe_vehicles(pivot: DataFrame) -> DataFrame:
    """Build each vehicle's coverage description, with amounts both as stored and as decimals."""
    state = F.col("state")
    decimal_description = coverage_description(
        state, lambda measure: F.col(measure).cast(_MONEY_TYPE)
    )
    return pivot.select(
        *VEHICLE_KEY,
        state,
        wording_name(state).alias("wording"),
        coverage_description(state).alias("coverage_description"),
        decimal_description.alias("decimal_description"),
    )


def describe_by_rules(pivot: DataFrame, rules: DataFrame) -> DataFrame:
    """Build each vehicle's description from its state's rules, falling back to null-state rules."""
    clause = F.struct("rule_id", "lead_text", "measure_name", "is_optional")
    state_clauses = rules.groupBy(normalize_key("state").alias("rules_of")).agg(
        F.sort_array(F.collect_list(clause)).alias("clauses")
    )
    states = state_clauses.select(F.col("rules_of").alias("state"), "rules_of")
    joined = lookup_join(
        lookup_join(pivot, states, ["state"]),
        state_clauses,
        ["rules_of"],
        null_safe=True,
    )

    def render_clause(rule: Column) -> Column:
        amounts = (
            F.when(rule["measure_name"] == name, F.col(name)) for name in MEASURE_NAMES
        )
        amount = F.coalesce(*(column.cast("string") for column in amounts))
        return F.when(
            amount.isNotNull() | ~rule["is_optional"],
            concat_text(rule["lead_text"], amount),
        )

    return joined.select(
        *VEHICLE_KEY,
        "state",
        F.isnull("rules_of").alias("used_default"),
        F.concat_ws("", F.transform("clauses", render_clause)).alias(
            "coverage_description"
        ),
    )


def coverage_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insured vehicle's state-specific coverage wording, with and without cents."""
    return describe_vehicles(coverage_pivot(spark, data_dir))


def rule_based_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build coverage wording from the ``wording_rules`` table, which compliance staff can edit.

    ``used_default`` flags vehicles whose state has no rules of its own.
    """
    rules = read_table(spark, data_dir, "wording_rules")
    return describe_by_rules(coverage_pivot(spark, data_dir), rules)
