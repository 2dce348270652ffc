"""Forecast daily letter requests four weeks ahead for staffing and mail capacity planning.

Volume has weekly seasonality and slower seasonal drift, so the forecast scales a long-term weekday
profile to the level of the last few weeks.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimpost.plans.letters.routing import (
    LETTER_TYPES,
    deduplicate_requests,
    resolve_letter_type,
)
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 28

# Exponential decay half-lives, in weeks, for the weekday profile and the level.
_PROFILE_HALF_LIFE = 26
_LEVEL_HALF_LIFE = 2


def compute_daily_counts(requests: DataFrame, min_days: int) -> DataFrame:
    """Count requests per day and letter type as ``actual``, with each day's ``age`` in days.

    The date range spans the first to the last request, extended backward if needed to cover at
    least ``min_days``.
    """
    request_date = F.col("requested_at").cast("date")
    counts = materialize(
        deduplicate_requests(requests)
        .groupBy(request_date.alias("day"), resolve_letter_type().alias("letter_type"))
        .agg(F.count("*").alias("actual"))
    )
    start_date = F.least(F.min("day"), F.date_sub(F.max("day"), min_days - 1))
    date_spine = (
        counts.agg(start_date.alias("first"), F.max("day").alias("last"))
        .withColumn("day", F.explode(F.sequence("first", "last")))
        .withColumn("letter_type", F.explode(F.lit(list(LETTER_TYPES))))
        .select("day", "letter_type", F.datediff("last", "day").alias("age"))
    )
    return date_spine.join(counts, ["day", "letter_type"], "left").fillna({"actual": 0})


def forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Forecast requests per letter type and ``weekday`` from ``compute_daily_counts`` output."""

    def exp_weighted_mean(half_life: int) -> Column:
        weight = F.pow(0.5, F.floor(F.col("age") / 7) / half_life)
        return F.sum(weight * F.col("actual")) / F.sum(weight)

    weekday_means = history.groupBy(
        "letter_type", F.dayofweek("day").alias("weekday")
    ).agg(
        exp_weighted_mean(_PROFILE_HALF_LIFE).alias("usual"),
        exp_weighted_mean(_LEVEL_HALF_LIFE).alias("recent"),
    )
    window = Window.partitionBy("letter_type")
    level = F.try_divide(F.sum("recent").over(window), F.sum("usual").over(window))
    return weekday_means.select(
        "letter_type", "weekday", (F.col("usual") * level).alias("forecast")
    )


def backtest(requests: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon_days`` from earlier history and return forecasts with actuals."""
    daily_counts = compute_daily_counts(requests, horizon_days)
    is_held_out = F.col("age") < horizon_days
    holdout_df = daily_counts.where(is_held_out).withColumn(
        "weekday", F.dayofweek("day")
    )
    forecasts = forecast_by_weekday(daily_counts.where(~is_held_out))
    return holdout_df.join(forecasts, ["letter_type", "weekday"], "left").select(
        "day", "letter_type", "actual", F.zeroifnull("forecast").alias("forecast")
    )


def compute_mean_absolute_errors(forecasts: DataFrame) -> dict[str, float]:
    """Return the mean absolute error of the daily forecasts for each letter type."""
    mae = F.avg(F.abs(F.col("forecast") - F.col("actual")))
    return dict(forecasts.groupBy("letter_type").agg(mae).take(len(LETTER_TYPES)))


def request_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily requests by letter type for the last four weeks."""
    forecasts = materialize(backtest(read_table(spark, data_dir, "letter_requests")))
    log.info(
        "mean absolute error on the held-out days: %s",
        compute_mean_absolute_errors(forecasts),
    )
    return forecasts
