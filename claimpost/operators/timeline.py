"""Skew-tolerant window functions over each key's rows in time order.

Time is bucketed into short slots. The first window is partitioned by key and slot; the second links
the slots through one boundary row each. However hot a key is, a window partition therefore holds at
most one slot of its rows, or one row per slot.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimpost.functions.times import time_bucket

SLOT_WIDTH = timedelta(hours=1)


@dataclass(frozen=True)
class Timeline:
    """A logical window per key, ordered by ``time`` (nulls first) and then by ``tiebreak``."""

    keys: Sequence[str]
    time: str
    tiebreak: Sequence[str] = ()

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's value, like ``lag``."""
        return self._with_neighbor(df, output_col, value, F.desc)

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's value, like ``lead``."""
        return self._with_neighbor(df, output_col, value, F.asc)

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column, **next_values: Column
    ) -> DataFrame:
        """Add the running sum of ``value`` up to and including each row.

        ``next_values`` are added as in ``with_next``, but without extra shuffles.
        """
        return self._with_running(
            df, output_col, value, F.sum, _add_ignoring_nulls, next_values
        )

    def with_last_known(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Forward-fill ``value``: add the latest non-null value up to and including each row."""
        return self._with_running(df, output_col, value, _last_non_null, F.coalesce, {})

    def _with_neighbor(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        slot_window, cross_slot_window = self._windows(direction)
        slot_cols, neighbor_cols = _build_neighbor_columns(
            {output_col: value}, slot_window, cross_slot_window
        )
        with_neighbors = (
            self._slotted(df).withColumns(slot_cols).withColumns(neighbor_cols)
        )
        return with_neighbors.drop("_slot", *slot_cols)

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        next_values: Mapping[str, Column],
    ) -> DataFrame:
        slot_window, cross_slot_window = self._windows(F.asc)
        slot_cols, neighbor_cols = _build_neighbor_columns(
            next_values, slot_window, cross_slot_window
        )
        running_agg = aggregate(value).over(_cumulative_window(slot_window))
        partial_aggs = self._slotted(df).withColumns(
            {output_col: running_agg, **slot_cols}
        )
        preceding_window = cross_slot_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_agg = F.when(
            F.col("_edge"), aggregate(F.col(output_col)).over(preceding_window)
        )
        with_carry = partial_aggs.withColumns(
            {"_carry": preceding_agg, **neighbor_cols}
        )
        carry = F.first("_carry", ignorenulls=True).over(
            Window.partitionBy(*self.keys, "_slot")
        )
        combined = with_carry.withColumn(output_col, combine(F.col(output_col), carry))
        return combined.drop("_slot", "_carry", *slot_cols)

    def _slotted(self, df: DataFrame) -> DataFrame:
        slot = F.coalesce(time_bucket(F.col(self.time), SLOT_WIDTH), F.lit(-1))
        return df.withColumn("_slot", slot)

    def _windows(
        self, direction: Callable[[str], Column]
    ) -> tuple[WindowSpec, WindowSpec]:
        """Return the per-slot window and the cross-slot window over each key's boundary rows."""
        order_by = [direction(column) for column in (self.time, *self.tiebreak)]
        slot_unless_boundary = F.when(~F.col("_edge"), F.col("_slot"))
        return (
            Window.partitionBy(*self.keys, "_slot").orderBy(*order_by),
            Window.partitionBy(*self.keys, slot_unless_boundary).orderBy(*order_by),
        )


def as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Add the ``state_col`` of each row's key as of ``time_col``, or null if it had no state yet.

    ``states`` holds the keys, ``time_col`` and a non-null ``state_col``, one row per key and time.
    """
    combined = df.withColumn("_asks", F.lit(True)).unionByName(
        states.withColumn("_asks", F.lit(False)), allowMissingColumns=True
    )
    filled = Timeline(keys, time_col, ["_asks"]).with_last_known(
        combined, state_col, F.col(state_col)
    )
    return filled.where("_asks").drop("_asks")


def _build_neighbor_columns(
    values: Mapping[str, Column], slot_window: WindowSpec, cross_slot_window: WindowSpec
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the per-slot helper columns and the next-row value columns derived from them."""
    slot_cols = {"_edge": F.lead(F.lit(True)).over(slot_window).isNull()}
    neighbor_cols = {}
    for name, value in values.items():
        slot_cols[f"_next_{name}"] = F.lead(value).over(slot_window)
        slot_cols[f"_first_{name}"] = F.first(value).over(
            _cumulative_window(slot_window)
        )
        next_slot_value = F.lead(f"_first_{name}").over(cross_slot_window)
        neighbor_cols[name] = F.when(F.col("_edge"), next_slot_value).otherwise(
            F.col(f"_next_{name}")
        )
    return slot_cols, neighbor_cols


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
