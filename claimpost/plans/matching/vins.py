"""Find claimed vehicles that match no coverage because of a single-character VIN typo."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import VIN_LENGTH, normalize_key_or_null, normalize_vin
from claimpost.operators.joins import lookup_join, semi_join, force_shuffle_join
from claimpost.plans.letters.book import Book
from claimpost.sources.workspace import materialize

# Inclusive start and end positions of a VIN's two parts. The split falls inside the serial number
# so that neither part is constant across all vehicles of a model.
_VIN_PART_RANGES = [[1, 13], [14, VIN_LENGTH]]


def suggest_vins(book: Book) -> DataFrame:
    """For each uncovered VIN, suggest the lowest insured VIN on its policy at Hamming distance 1.

    Such VINs are equal once the differing position is masked, so an equi-join finds them, with at
    most one match per possible character even on a large fleet. They also match exactly on one of
    their two parts, which filters out most insured VINs before masking.
    """
    key_columns = [
        normalize_key_or_null("policy_number").alias("policy"),
        normalize_vin("vin").alias("vin"),
    ]
    insured = materialize(book.coverages.select(*key_columns).distinct()).dropna()
    claimed = book.claimed_vehicles().select("claim_id", *key_columns).dropna()
    uncovered = materialize(
        lookup_join(claimed, insured, ["policy", "vin"], "left_anti").distinct()
    )

    uncovered_parts = _explode_vin_parts(uncovered.select("policy", "vin").distinct())
    candidate_parts = semi_join(
        _explode_vin_parts(insured), uncovered_parts, ["other_part"]
    )
    join_keys = ["policy", "position", "masked"]
    candidates = _explode_masked_positions(candidate_parts).select(
        *join_keys, F.col("vin").alias("candidate")
    )
    suggestions = (
        lookup_join(
            _explode_masked_positions(uncovered_parts),
            force_shuffle_join(candidates),
            join_keys,
            "inner",
        )
        .groupBy("policy", "vin")
        .agg(
            F.min("candidate").alias("suggested_vin"),
            F.min_by("position", "candidate").alias("position"),
            F.count("*").alias("candidate_count"),
        )
    )
    return lookup_join(uncovered, suggestions, ["policy", "vin"], "inner").drop(
        "policy"
    )


def vin_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely corrections for claimed VINs that are not covered by their policy.

    ``position`` is where the suggestion differs, and ``candidate_count`` is the number of equally
    close insured VINs.
    """
    return suggest_vins(Book.read(spark, data_dir))


def _mask_vin_range(start: Column, end: Column) -> Column:
    return F.overlay("vin", F.lit(""), start, end - start + 1)


def _explode_vin_parts(vins: DataFrame) -> DataFrame:
    """Explode to one row per VIN ``part``, with a hash of the policy and the other part."""
    start, end = F.col("part")[0], F.col("part")[1]
    parts = vins.withColumn("part", F.explode(F.lit(_VIN_PART_RANGES)))
    return parts.withColumn(
        "other_part", F.xxhash64("policy", start, _mask_vin_range(start, end))
    )


def _explode_masked_positions(parts: DataFrame) -> DataFrame:
    """Explode to one row per ``position`` in the part, with the VIN ``masked`` at that position."""
    positions = F.sequence(F.col("part")[0], F.col("part")[1])
    masked_vin = _mask_vin_range(F.col("position"), F.col("position"))
    return parts.withColumn("position", F.explode(positions)).withColumn(
        "masked", masked_vin
    )
