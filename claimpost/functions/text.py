"""Null-safe string helpers for letters. A null renders as empty instead of nulling the sentence."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

VEHICLE_PARTS = ("model_year", "make", "model")


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns of any type, skipping nulls. Never returns null.

    Integers render as plain digits, decimals at their declared scale and dates as yyyy-MM-dd.
    """
    string_cols = (
        F.lit(part) if isinstance(part, str) else part.cast("string") for part in parts
    )
    return F.concat_ws("", *string_cols)


def optional_clause(prefix: str, value: Column) -> Column:
    """Return the prefixed value, or an empty string if it is null. Zero is still rendered."""
    return F.when(value.isNotNull(), concat_text(prefix, value)).otherwise("")


def vehicle_label(get_column: Callable[[str], Column] = F.col) -> Column:
    """Format a vehicle as "year make model", keeping both spaces even if a part is null."""
    year, make, model = map(get_column, VEHICLE_PARTS)
    return concat_text(year, " ", make, " ", model)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.rtrim(text), F.lit("")) == ""


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
