"""Claim version history (SCD Type 2), point-in-time lookups and detection of outdated letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.operators.joins import lookup_join, semi_join, anti_join
from claimpost.operators.ranking import get_latest_rows
from claimpost.operators.timeline import Timeline, as_of_join
from claimpost.plans.changes.merge import latest_changes
from claimpost.plans.letters.routing import get_accepted_requests, routed_requests
from claimpost.schemas import CLAIM_DETAILS
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import make_unique_path


def build_claim_versions(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per period in which a claim existed with unchanged details."""
    timeline = Timeline(["claim_id"], "valid_from")
    details = F.col("details")
    initial_states = _get_original_details(claims).withColumn(
        "valid_from", F.lit(None).cast("timestamp_ntz")
    )
    edits = _get_effective_changes(changes).select(
        "claim_id", details, F.col("changed_at").alias("valid_from")
    )

    states = semi_join(initial_states, changes, ["claim_id"]).unionByName(edits)
    transitions = timeline.with_previous(states, "before", details)
    transitions = transitions.where(~F.equal_null(details, "before")).drop("before")
    version_increment = details.isNotNull().cast("int")
    periods = timeline.with_running_sum(
        transitions, "version", version_increment, valid_to=F.col("valid_from")
    )

    never_changed = anti_join(initial_states, changes, ["claim_id"]).withColumn(
        "version", F.lit(1)
    )
    versions = periods.where(details.isNotNull()).unionByName(
        never_changed, allowMissingColumns=True
    )
    return versions.select(
        "claim_id", F.col("version").cast("int"), "valid_from", "valid_to", "details.*"
    )


def with_details_as_of(
    df: DataFrame, time_col: str, claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add each row's claim ``details`` as of ``time_col``, and the ``change_id`` that set them.

    The details are null if the claim was deleted or did not exist yet.
    """
    states = _get_effective_changes(changes).select(
        "claim_id",
        F.col("changed_at").alias(time_col),
        F.struct("change_id", "details").alias("then"),
    )
    with_state = as_of_join(df, states, ["claim_id"], time_col, "then")
    details = F.when(F.col("then").isNull(), F.col("details")).otherwise(
        F.col("then.details")
    )
    return (
        lookup_join(with_state, _get_original_details(claims), ["claim_id"])
        .withColumns({"details": details, "change_id": F.col("then.change_id")})
        .drop("then")
    )


def get_requests_with_details(
    requests: DataFrame, claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Match distinct requests on current or past claim numbers and add details as of request time."""
    claim_numbers = [df.select("claim_id", "claim_number") for df in (claims, changes)]
    matched_requests = routed_requests(
        requests, claim_numbers[0].union(claim_numbers[1])
    ).dropna(subset="claim_id")
    request_events = matched_requests.select(
        "request_id", "claim_id", "letter_type", "requested_at"
    )
    return with_details_as_of(request_events, "requested_at", claims, changes)


def get_claims_at_request_time(
    requests: DataFrame, claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the claim details as of each request, matching on current or past claim numbers."""
    return get_requests_with_details(requests, claims, changes).select(
        "request_id",
        "claim_id",
        "change_id",
        F.col("details").isNotNull().alias("existed"),
        "details.*",
    )


def find_outdated_emails(
    queued_emails: DataFrame, requests: DataFrame, claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the emails whose claim now differs from its state when they were last queued."""
    last_queued = queued_emails.groupBy("request_id").agg(
        F.max("queued_at").alias("queued_at")
    )
    latest_details = _with_details(latest_changes(changes)).select(
        "claim_id", F.col("details").alias("final")
    )
    accepted = get_accepted_requests(requests, claims).select(
        "request_id", "claim_id", "letter_type"
    )
    emailed = lookup_join(accepted, latest_details, ["claim_id"], "inner").join(
        last_queued, "request_id"
    )
    reason = (
        F.when(F.col("final").isNull(), "deleted")
        .when(F.col("details").isNull(), "restored")
        .otherwise("changed")
    )
    return (
        with_details_as_of(emailed, "queued_at", claims, changes)
        .where(~F.equal_null("details", "final"))
        .select(
            "request_id", "claim_id", "letter_type", "queued_at", reason.alias("reason")
        )
    )


def claim_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each claim's version history, for auditing past letters.

    Versions are numbered from 1. ``valid_from`` is null for details from the initial snapshot and
    ``valid_to`` is null for the current version; a deletion leaves a gap.
    """
    versions = build_claim_versions(
        *read_tables(spark, data_dir, "claims", "claim_changes")
    )
    return overwrite_table(
        versions, f"{out_dir or make_unique_path(spark, 'history')}/claim_history"
    )


def request_claim_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its claim as of request time, so the letter can be reprinted.

    ``existed`` is false, and the details are null, if the claim was deleted or not yet created.
    """
    return get_claims_at_request_time(
        *read_tables(spark, data_dir, "letter_requests", "claims", "claim_changes")
    )


def letters_to_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails that are outdated because their claim changed after they were queued.

    The ``reason`` is ``changed``, ``deleted`` or ``restored``. Edits that were later reverted are
    ignored.
    """
    return find_outdated_emails(
        *read_tables(
            spark,
            data_dir,
            "queued_emails",
            "letter_requests",
            "claims",
            "claim_changes",
        )
    )


def _get_original_details(claims: DataFrame) -> DataFrame:
    return claims.select("claim_id", F.struct(*CLAIM_DETAILS).alias("details"))


def _with_details(changes: DataFrame) -> DataFrame:
    return changes.withColumn(
        "details", F.when(~F.col("is_deleted"), F.struct(*CLAIM_DETAILS))
    )


def _get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that took effect: the highest ``change_id`` per claim and timestamp."""
    dedup_keys = ["claim_id", "changed_at"]
    return _with_details(
        get_latest_rows(changes.drop("received_at"), dedup_keys, ["change_id"])
    )
