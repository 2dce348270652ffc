"""Detect duplicate claims: same policy, a shared vehicle and nearly the same loss date.

A vehicle normally has one or two claims in any week, and these are paired with a self-join. A
vehicle with many claims, e.g. from a repeatedly loaded file, is a *hot key* and skips that join.
Claims with the same date that share a given set of hot vehicles form a *cohort*, and a claim's rank
in a cohort gives its number of earlier matches. Inclusion-exclusion over the subsets of a claim's
vehicles corrects for double-counting claims that share several vehicles.

Enumerating subsets is too expensive for a claim with many hot vehicles. Its cohort is compared with
the other cohorts instead, using a salted join to spread the work across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key_or_null, normalize_vin
from claimpost.operators.joins import (
    lookup_join,
    semi_join,
    force_shuffle_join,
    anti_join,
)
from claimpost.operators.ranking import with_exclusive_running_total
from claimpost.session import get_shuffle_partitions
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import materialize, materialize_and_count

MAX_DAYS_APART = 3
HOT_CLAIMS_PER_WEEK = 32
# Claims with more hot vehicles than this use a salted cohort join instead of subset enumeration.
MAX_SUBSET_VINS = 6

_VEHICLE_KEY = ["policy", "vin"]
_COHORT_KEY = ["policy", "day", "vins"]
_NUM_SALT_BUCKETS = 32


def find_duplicates(
    claims: DataFrame,
    vehicles: DataFrame,
    hot_claims_per_week: int = HOT_CLAIMS_PER_WEEK,
    max_subset_vins: int = MAX_SUBSET_VINS,
) -> DataFrame:
    """Return each claim that matches earlier claims, with its first match and exact match count."""
    losses = claims.select(
        "claim_id",
        normalize_key_or_null("policy_number").alias("policy"),
        F.unix_date("loss_date").alias("day"),
    )
    vins = vehicles.select("claim_id", normalize_vin("vin").alias("vin"))
    claim_vehicles = materialize(
        lookup_join(vins.dropna(), losses.dropna(), ["claim_id"], "inner").distinct()
    )

    weekly_counts = claim_vehicles.groupBy(
        *_VEHICLE_KEY, _week_bucket(F.col("day"))
    ).count()
    hot_keys, hot_key_count = materialize_and_count(
        weekly_counts.where(F.col("count") > hot_claims_per_week)
        .select(*_VEHICLE_KEY)
        .distinct()
    )
    non_hot_vehicles = (
        anti_join(claim_vehicles, hot_keys, _VEHICLE_KEY)
        if hot_key_count
        else claim_vehicles
    )
    pairs = _find_pairs_in_date_range(non_hot_vehicles, non_hot_vehicles)
    matches = pairs.where(F.col("other_id") < F.col("claim_id")).withColumn(
        "matches", F.lit(1)
    )
    if hot_key_count:
        hot_claims = materialize(
            semi_join(claim_vehicles, hot_keys, _VEHICLE_KEY)
            .groupBy("claim_id", "policy", "day")
            .agg(F.sort_array(F.collect_set("vin")).alias("vins"))
        )
        exceeds_vin_limit = F.size("vins") > max_subset_vins
        matches = _exclude_hot_vehicle_pairs(matches, hot_claims)
        matches = matches.unionByName(
            _match_by_vehicle_subsets(hot_claims.where(~exceeds_vin_limit))
        )
        if not hot_claims.where(exceeds_vin_limit).isEmpty():
            matches = matches.unionByName(
                _match_many_vehicle_claims(hot_claims, exceeds_vin_limit)
            )

    return matches.groupBy("claim_id").agg(
        F.min("other_id").alias("original_claim_id"),
        F.sum("matches").alias("earlier_matches"),
        F.min_by("days_apart", "other_id").alias("days_apart"),
    )


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that are likely duplicates of an earlier claim for the same loss.

    ``original_claim_id`` is the earliest direct match; matching is not transitive.
    """
    return find_duplicates(*read_tables(spark, data_dir, "claims", "vehicles"))


def _week_bucket(day: Column) -> Column:
    return F.floor(day / (2 * MAX_DAYS_APART + 1))


def _find_pairs_in_date_range(
    left: DataFrame, right: DataFrame, *, salted: bool = False
) -> DataFrame:
    """Pair each ``claim_id`` with every ``other_id`` sharing a vehicle within ``MAX_DAYS_APART``."""
    day = F.col("day")
    join_keys = [*_VEHICLE_KEY, "week"]
    weeks = F.sequence(
        _week_bucket(day - MAX_DAYS_APART), _week_bucket(day + MAX_DAYS_APART)
    )
    left = left.withColumn("week", F.explode(weeks))
    right = right.withColumn("week", _week_bucket(day)).withColumnsRenamed(
        {"claim_id": "other_id", "day": "other_day"}
    )
    if salted:
        # AQE sizes partitions by their input, which does not reflect how many pairs they produce.
        num_partitions = get_shuffle_partitions(left.sparkSession)
        join_keys = [*join_keys, "salt"]
        left = left.withColumn(
            "salt", F.pmod(F.hash("claim_id"), F.lit(_NUM_SALT_BUCKETS))
        )
        right = right.withColumn(
            "salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
        )
        right = force_shuffle_join(right.repartition(num_partitions, *join_keys))
        pairs = left.repartition(num_partitions, *join_keys).join(right, join_keys)
    else:
        pairs = lookup_join(left, right, join_keys, "inner")
    return (
        pairs.select(
            "claim_id", "other_id", F.abs(day - F.col("other_day")).alias("days_apart")
        )
        .where(F.col("days_apart") <= MAX_DAYS_APART)
        .distinct()
    )


def _exclude_hot_vehicle_pairs(pairs: DataFrame, hot_claims: DataFrame) -> DataFrame:
    """Drop pairs that also share a hot vehicle, since cohort matching already counts them."""
    vins = hot_claims.select("claim_id", "vins")
    pairs_with_vins = lookup_join(
        lookup_join(pairs, vins, ["claim_id"]),
        vins.toDF("other_id", "others"),
        ["other_id"],
    )
    return pairs_with_vins.where(
        ~F.arrays_overlap("vins", "others").eqNullSafe(True)
    ).select(*pairs.columns)


def _match_by_vehicle_subsets(hot_claims: DataFrame) -> DataFrame:
    """Count matches by inclusion-exclusion: one cohort per VIN subset, subtracting even sizes."""
    mask = F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, size(vins)) - 1")))
    subset = F.filter("vins", lambda _, index: F.getbit("mask", index) == 1)
    hot_claims = (
        hot_claims.withColumn("mask", mask).withColumn("vins", subset).drop("mask")
    )
    cohorts = materialize(
        hot_claims.groupBy(*_COHORT_KEY).agg(F.min("claim_id").alias("other_id"))
    )

    day_offset = F.explode(F.lit(list(range(-MAX_DAYS_APART, MAX_DAYS_APART + 1))))
    shifted_claims = hot_claims.withColumn("shift", day_offset).withColumn(
        "day", F.col("day") + F.col("shift")
    )
    candidates = lookup_join(shifted_claims, cohorts, _COHORT_KEY, "inner").where(
        F.col("other_id") <= F.col("claim_id")
    )
    member_weight = (F.col("shift") == 0).cast("long").alias("weight")
    days_apart = F.abs("shift").alias("days_apart")
    candidates = materialize(
        candidates.select("other_id", "vins", "claim_id", member_weight, days_apart)
    )
    ranked = with_exclusive_running_total(
        candidates, ["other_id", "vins"], "claim_id", "weight", "earlier"
    )
    signed_count = (F.col("earlier") * (F.size("vins") % 2 * 2 - 1)).alias("matches")
    return ranked.where(F.col("earlier") > 0).select(
        "claim_id", "other_id", "days_apart", signed_count
    )


def _match_many_vehicle_claims(
    hot_claims: DataFrame, exceeds_vin_limit: Column
) -> DataFrame:
    """Return matches in which at least one claim has too many hot vehicles for subset enumeration.

    Here a cohort's claims have identical sets of hot vehicles, and its ID is its lowest claim ID.
    """
    cohorts = materialize(
        hot_claims.groupBy(*_COHORT_KEY).agg(F.min("claim_id").alias("cohort"))
    )
    membership = lookup_join(hot_claims, cohorts, _COHORT_KEY, "inner").select(
        "cohort", "claim_id"
    )

    def explode_vins(cohort_df: DataFrame) -> DataFrame:
        vins = F.explode("vins").alias("vin")
        return cohort_df.select(
            F.col("cohort").alias("claim_id"), "policy", "day", vins
        )

    pairs = _find_pairs_in_date_range(
        explode_vins(cohorts),
        explode_vins(cohorts.where(exceeds_vin_limit)),
        salted=True,
    )
    neighbors = pairs.union(
        pairs.select("other_id", "claim_id", "days_apart")
    ).distinct()

    # Rank each claim within every matching cohort; only cohort members add to the running total.
    neighbors = neighbors.withColumnRenamed("claim_id", "cohort")
    probe_rows = lookup_join(membership, neighbors, ["cohort"], "inner").drop("cohort")
    member_rows = membership.withColumnRenamed("cohort", "other_id").withColumn(
        "member", F.lit(1)
    )
    candidates = materialize(
        probe_rows.unionByName(member_rows, allowMissingColumns=True)
        .groupBy("other_id", "claim_id")
        .agg(F.count("member").alias("weight"), F.max("days_apart").alias("days_apart"))
    )
    ranked = with_exclusive_running_total(
        candidates, ["other_id"], "claim_id", "weight", "matches"
    )
    return ranked.where(F.isnotnull("days_apart") & (F.col("matches") > 0)).drop(
        "weight"
    )
