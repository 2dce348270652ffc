"""Timeliness reports for letters to insureds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimpost.functions.times import month_start
from claimpost.operators.joins import lookup_join
from claimpost.plans.letters.routing import (
    ACKNOWLEDGMENT,
    LETTER_TYPES,
    get_accepted_requests,
)
from claimpost.sources.tables import read_tables

# A claim is overdue once it has waited longer than this for its acknowledgment.
ACKNOWLEDGMENT_DAYS = 15

DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def build_correspondence_timeline(claims: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each claim's count and first request time by letter type; flag out-of-order denials."""
    type_filters = {
        letter_type: F.col("letter_type") == letter_type for letter_type in LETTER_TYPES
    }
    letter_stats = (
        get_accepted_requests(requests, claims)
        .groupBy("claim_id")
        .agg(
            *(
                F.count_if(is_type).alias(f"{name}_count")
                for name, is_type in type_filters.items()
            ),
            *(
                F.min(F.when(is_type, F.col("requested_at"))).alias(f"first_{name}_at")
                for name, is_type in type_filters.items()
            ),
        )
    )
    acknowledged_at = F.col("first_acknowledgment_at")
    denied_at = F.col("first_denial_at")
    out_of_order = denied_at.isNotNull() & (
        acknowledged_at.isNull() | (acknowledged_at > denied_at)
    )
    return (
        claims.join(letter_stats, "claim_id", "left")
        .fillna(0)
        .select(
            *letter_stats.columns,
            F.datediff(acknowledged_at.cast("date"), "loss_date").alias(
                "days_to_acknowledge"
            ),
            out_of_order.alias("denied_unacknowledged"),
        )
    )


def compute_daily_backlog(
    claims: DataFrame, requests: DataFrame, allowed_days: int = ACKNOWLEDGMENT_DAYS
) -> DataFrame:
    """Count waiting and overdue claims for each day in the requests' date range.

    Each claim emits +1 on the day it enters the backlog and -1 when it is acknowledged. The running
    sum of these deltas has one row per day, which avoids a range join between claims and days.
    """
    request_date = F.col("requested_at").cast("date")
    acknowledgments = (
        get_accepted_requests(requests, claims, ACKNOWLEDGMENT)
        .groupBy("claim_id")
        .agg(F.min(request_date).alias("acknowledged"))
    )
    wait_intervals = claims.dropna(subset="loss_date").join(
        acknowledgments, "claim_id", "left"
    )

    def build_delta(day: Column, waiting: int = 0, overdue: int = 0) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(waiting).alias("waiting"),
            F.lit(overdue).alias("overdue"),
        )

    def get_interval_end(start: Column) -> Column:
        return F.when(
            F.col("acknowledged").isNotNull(), F.greatest(start, "acknowledged")
        )

    loss_date = F.col("loss_date")
    overdue_date = F.date_add("loss_date", allowed_days + 1)
    deltas = F.array(
        build_delta(loss_date, waiting=1),
        build_delta(get_interval_end(loss_date), waiting=-1),
        build_delta(overdue_date, overdue=1),
        build_delta(get_interval_end(overdue_date), overdue=-1),
    )
    date_range = requests.agg(
        F.sequence(F.min(request_date), F.max(request_date)).alias("days")
    )
    calendar = date_range.select(
        F.explode("days").alias("day"), F.lit(True).alias("reported")
    )
    daily_deltas = (
        wait_intervals.select(F.inline(deltas))
        .dropna(subset="day")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.sum("waiting").alias("waiting"),
            F.sum("overdue").alias("overdue"),
            F.bool_or("reported").alias("reported"),
        )
    )
    cumulative_window = Window.orderBy("day")
    backlog = daily_deltas.withColumns(
        {
            "waiting_claims": F.zeroifnull(F.sum("waiting").over(cumulative_window)),
            "overdue_claims": F.zeroifnull(F.sum("overdue").over(cumulative_window)),
        }
    )
    return backlog.where("reported").select("day", "waiting_claims", "overdue_claims")


def compute_delay_quantiles(claims: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute approximate quantiles of days from loss to request, by letter type and month."""
    loss_dates = claims.select("claim_id", "loss_date").dropna()
    delay_days = F.datediff(F.col("requested_at").cast("date"), "loss_date")
    quantiles = F.percentile_approx(
        delay_days, list(DELAY_QUANTILES.values()), accuracy=2_000
    )
    return (
        lookup_join(
            get_accepted_requests(requests, claims), loss_dates, ["claim_id"], "inner"
        )
        .groupBy("letter_type", month_start(F.col("requested_at")).alias("month"))
        .agg(
            F.count("*").alias("request_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def claim_letter_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize correspondence per claim to find denials with no prior acknowledgment."""
    return build_correspondence_timeline(
        *read_tables(spark, data_dir, "claims", "letter_requests")
    )


def acknowledgment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of unacknowledged and overdue claims."""
    return compute_daily_backlog(
        *read_tables(spark, data_dir, "claims", "letter_requests")
    )


def approx_letter_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of days from loss to letter request."""
    return compute_delay_quantiles(
        *read_tables(spark, data_dir, "claims", "letter_requests")
    )
