"""Reports on letter request volume, distinct claims and adjuster workload."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key_or_null
from claimpost.functions.times import MICROSECOND, elapsed, month_start
from claimpost.operators.ranking import with_count_rank
from claimpost.operators.timeline import Timeline
from claimpost.plans.letters.routing import (
    OK,
    get_accepted_requests,
    deduplicate_requests,
    routed_requests,
    is_email_request,
)
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_table, read_tables
from claimpost.sources.workspace import make_unique_path, materialize

REPEAT_WINDOW = timedelta(minutes=10)

# 2**15 registers: a sketch of at most 32 KB with a standard error of 0.6%.
_SKETCH_BITS = 15


def roll_up_volume(routed_requests: DataFrame) -> DataFrame:
    """Roll up counts by month, letter type and status; ``level`` counts the grouped dimensions."""
    dimensions = ["month", "letter_type", "status"]
    counts = {
        "request_count": F.count("*"),
        "email_count": F.count_if("email"),
        "claim_count": F.count_distinct("claim_id"),
    }
    level = len(dimensions) - F.bit_count(F.grouping_id())
    totals = (
        routed_requests.withColumns(
            {"month": month_start(F.col("requested_at")), "email": is_email_request()}
        )
        .rollup(*dimensions)
        .agg(
            level.alias("level"), *(count.alias(name) for name, count in counts.items())
        )
    )
    # Spark's rollup omits the grand total on empty input, so union in a placeholder row.
    empty_total = routed_requests.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("level")
    )
    return (
        totals.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in counts))
    )


def compute_daily_workload(routed_requests: DataFrame) -> DataFrame:
    """Count requests per adjuster and day, with a rolling 7-day total and a daily rank."""
    daily_counts = materialize(
        routed_requests.where(F.col("adjuster_id").isNotNull())
        .groupBy("adjuster_id", F.col("requested_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("status") != OK).alias("rejected_count"),
        )
    )
    week_window = (
        Window.partitionBy("adjuster_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    rolling_counts = daily_counts.withColumn(
        "week_count", F.sum("request_count").over(week_window)
    )
    return with_count_rank(rolling_counts, ["day"], "request_count", "day_rank").drop(
        "group_total"
    )


def find_repeat_requests(
    accepted_requests: DataFrame, max_gap: timedelta = REPEAT_WINDOW
) -> DataFrame:
    """Return requests within ``max_gap`` of the previous one for the same claim and letter type."""
    letter_key = ["claim_id", "letter_type"]
    lagged_requests = Timeline(
        letter_key, "requested_at", ["request_id"]
    ).with_previous(
        accepted_requests, "previous", F.struct("request_id", "requested_at")
    )
    gaps = lagged_requests.select(
        "request_id",
        *letter_key,
        F.col("previous.request_id").alias("previous_request_id"),
        elapsed(
            F.col("previous.requested_at"), F.col("requested_at"), MICROSECOND
        ).alias("gap_micros"),
    )
    return gaps.where(F.col("gap_micros") <= max_gap // MICROSECOND)


def build_monthly_sketches(requests: DataFrame) -> DataFrame:
    """Return each month's request count and a HyperLogLog sketch of its claim numbers."""
    keyed_requests = deduplicate_requests(requests).withColumn(
        "number", normalize_key_or_null("claim_number")
    )
    return (
        keyed_requests.dropna(subset="number")
        .groupBy(month_start(F.col("requested_at")).alias("month"))
        .agg(
            F.count("*").alias("request_count"),
            F.hll_sketch_agg("number", _SKETCH_BITS).alias("sketch"),
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into monthly, yearly and overall request counts and distinct claim estimates."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_claims"),
        )
    )


def letter_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly volume report, with subtotals and a grand total.

    ``claim_count`` is a distinct count, so it is not additive across rows.
    """
    requests, claims = read_tables(spark, data_dir, "letter_requests", "claims")
    return roll_up_volume(routed_requests(requests, claims))


def adjuster_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adjuster's workload for every day on which they requested a letter."""
    requests, claims = read_tables(spark, data_dir, "letter_requests", "claims")
    return compute_daily_workload(routed_requests(requests, claims))


def repeat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely accidental duplicates: requests made shortly after one for the same letter.

    Each row includes the previous request's ID and the time between the two.
    """
    requests, claims = read_tables(spark, data_dir, "letter_requests", "claims")
    return find_repeat_requests(get_accepted_requests(requests, claims))


def approx_requested_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct claim numbers requested per month, per year and overall.

    The monthly sketches are stored, so other periods can be estimated without rereading requests.
    """
    sketches = build_monthly_sketches(read_table(spark, data_dir, "letter_requests"))
    out_dir = out_dir or make_unique_path(spark, "requested-claims")
    return combine_sketches(overwrite_table(sketches, f"{out_dir}/monthly_sketches"))
