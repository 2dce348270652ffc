"""Claims with their vehicles and coverage: the source data for every letter."""

from dataclasses import dataclass, field, replace
from typing import Protocol, Self, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key
from claimpost.functions.text import vehicle_label
from claimpost.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    semi_join,
    bloom_prefilter,
    with_children,
)
from claimpost.plans.coverage.pivot import pivot_coverages
from claimpost.sources.tables import Location, read_tables

# Coverage join keys, mapped to the names of their normalized columns.
COVERAGE_KEYS = {"policy_number": "_policy_key", "vin": "_vin_key"}


@runtime_checkable
class BookSource(Protocol):
    """A location that provides its own ``Book`` in place of the default three-table read."""

    def book(self, spark: SparkSession) -> "Book": ...


@dataclass(frozen=True)
class Book:
    """A book of business. Keys and codes are case-insensitive unless ``case_sensitive`` is set.

    ``by_state_first`` selects the aggregation strategy for ``pivot_coverages``. A precomputed
    ``pivot``, if given, is read instead of re-aggregating the coverage. Neither affects results.
    """

    claims: DataFrame
    vehicles: DataFrame
    coverages: DataFrame
    case_sensitive: bool = False
    by_state_first: bool = field(default=False, kw_only=True)
    pivot: DataFrame | None = field(default=None, kw_only=True)

    @classmethod
    def read(cls, spark: SparkSession, location: Location) -> "Book":
        if isinstance(location, BookSource):
            return location.book(spark)
        return cls(*read_tables(spark, location, "claims", "vehicles", "coverages"))

    def around(self, requests: DataFrame) -> Self:
        """Prune a freshly read book, keeping at least the claims referenced by ``requests``.

        Source tables do not support data skipping, so this implementation returns the whole book.
        """
        return self

    def only(self, wanted: DataFrame, row_count: int) -> Self:
        """Filter the book to the claims in ``wanted`` (materialized, at most ``row_count`` rows).

        Other claims' vehicles and other policies' coverage rows are dropped up front. For a small
        set of claims, this happens during the table scan, without a shuffle.

        Coverage is never shuffled by policy, since fleet policies would skew the partitions. For
        many claims it is Bloom-filtered, and the join on policy and VIN drops false positives.
        That leaves too many rows for a map-side sort, so they are pre-aggregated by state.
        """
        claims = self.claims
        if wanted is not claims:
            claims = semi_join(claims, wanted, ["claim_id"], row_count)
        policy_hash = F.xxhash64(normalize_key("policy_number")).alias("policy")
        coverages = self.coverages.select("*", policy_hash)
        policies = claims.select(policy_hash)
        if row_count <= MAX_BROADCAST_ROWS:
            coverages = semi_join(coverages, policies, ["policy"], row_count)
        else:
            coverages = bloom_prefilter(coverages, policies, ["policy"])
        return replace(
            self,
            claims=claims,
            vehicles=semi_join(self.vehicles, wanted, ["claim_id"], row_count),
            coverages=coverages.drop("policy"),
            by_state_first=row_count > MAX_BROADCAST_ROWS,
        )

    def claimed_vehicles(self) -> DataFrame:
        """Join each vehicle row to its claim. Claims without a vehicle are excluded."""
        return lookup_join(self.vehicles, self.claims, ["claim_id"], "inner")

    def with_coverage(self, df: DataFrame) -> DataFrame:
        """Add the amounts, state and ``is_covered`` flag for each row's policy and VIN."""
        join_keys = {
            key: normalize_key(column, case_sensitive=self.case_sensitive)
            for column, key in COVERAGE_KEYS.items()
        }
        return (
            self.join_coverage(df.withColumns(join_keys))
            .fillna({"is_covered": False})
            .drop(*join_keys)
        )

    def keyed_coverage(self) -> DataFrame:
        """Return the coverage pivot with ``is_covered`` and keys renamed per ``COVERAGE_KEYS``."""
        pivot = self.pivot
        if pivot is None:
            pivot = pivot_coverages(
                self.coverages,
                case_sensitive=self.case_sensitive,
                by_state_first=self.by_state_first,
            )
        return pivot.withColumnsRenamed(COVERAGE_KEYS).withColumn(
            "is_covered", F.lit(True)
        )

    def join_coverage(self, keyed_df: DataFrame) -> DataFrame:
        """Left join to ``keyed_coverage``, salting null join keys by claim to avoid skew."""
        join_keys = list(COVERAGE_KEYS.values())
        salt_column = "claim_id" if "claim_id" in keyed_df.columns else None
        return lookup_join(
            keyed_df, self.keyed_coverage(), join_keys, spread_by=salt_column
        )

    def letter_rows(self) -> DataFrame:
        """Left join claims to their vehicle rows, and add the vehicle label and coverage."""
        rows = with_children(self.claims, self.vehicles, ["claim_id"])
        return self.with_coverage(rows.withColumn("vehicle", vehicle_label()))

    def claim_states(self) -> DataFrame:
        """Return each claim with the maximum coverage ``state`` across its vehicles."""
        vehicle_coverage = self.with_coverage(self.claimed_vehicles())
        states = vehicle_coverage.groupBy("claim_id").agg(F.max("state").alias("state"))
        return self.claims.join(states, "claim_id", "left")
