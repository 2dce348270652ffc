"""Chronological audit trail of each claim's requests, queued emails, edits and deletions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.text import matching_condition_names
from claimpost.operators.joins import lookup_join, semi_join
from claimpost.operators.timeline import Timeline
from claimpost.plans.letters.routing import routed_requests
from claimpost.schemas import CLAIM_DETAILS
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import make_unique_path

# Tie-break order for events with the same timestamp.
_EDIT, _REQUEST, _EMAIL = range(3)


def build_edit_events(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Build deduplicated change and deletion events. Change events list the modified fields."""
    details = F.struct(*CLAIM_DETAILS)
    is_deleted = F.col("is_deleted")
    edits = changes.dropDuplicates(["change_id"]).select(
        "claim_id",
        F.col("changed_at").alias("event_at"),
        F.col("change_id").alias("source_id"),
        is_deleted,
        F.when(~is_deleted, details).alias("now"),
    )
    initial_states = semi_join(claims, changes, ["claim_id"]).select(
        "claim_id", details.alias("now")
    )
    states = edits.unionByName(initial_states, allowMissingColumns=True)
    transitions = Timeline(["claim_id"], "event_at", ["source_id"]).with_previous(
        states, "before", F.col("now")
    )
    change_conditions = {
        name: ~is_deleted & ~F.equal_null(f"now.{name}", f"before.{name}")
        for name in CLAIM_DETAILS
    }
    return transitions.dropna(subset="source_id").select(
        "claim_id",
        "event_at",
        F.lit(_EDIT).alias("kind"),
        F.when(is_deleted, "deletion").otherwise("change").alias("event_type"),
        "source_id",
        matching_condition_names(change_conditions).alias("changed_fields"),
    )


def build_letter_events(
    claims: DataFrame, requests: DataFrame, queued_emails: DataFrame
) -> DataFrame:
    """Build one event per request for a known claim, and one per time its email was queued."""
    matched_requests = routed_requests(requests, claims).dropna(subset="claim_id")
    request_events = matched_requests.withColumn("event_at", F.col("requested_at"))
    queue_times = queued_emails.select(
        "request_id", F.col("queued_at").alias("event_at")
    ).distinct()
    email_events = lookup_join(queue_times, matched_requests, ["request_id"], "inner")

    def to_event_schema(df: DataFrame, kind: int, event_type: str) -> DataFrame:
        return df.select(
            "claim_id",
            "event_at",
            F.lit(kind).alias("kind"),
            F.lit(event_type).alias("event_type"),
            F.col("request_id").alias("source_id"),
            "adjuster_id",
            "letter_type",
            F.array().cast("array<string>").alias("changed_fields"),
        )

    return to_event_schema(request_events, _REQUEST, "request").union(
        to_event_schema(email_events, _EMAIL, "email")
    )


def build_audit_trail(
    claims: DataFrame, changes: DataFrame, requests: DataFrame, queued_emails: DataFrame
) -> DataFrame:
    """Union all events and number them per claim, without shuffling a hot claim into one task."""
    events = build_letter_events(claims, requests, queued_emails).unionByName(
        build_edit_events(claims, changes), allowMissingColumns=True
    )
    timeline = Timeline(["claim_id"], "event_at", ["kind", "source_id"])
    numbered = timeline.with_running_sum(events, "event_number", F.lit(1))
    return numbered.select(
        "claim_id", "event_number", *events.drop("claim_id", "kind").columns
    )


def claim_audit_trail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each claim's audit trail: who requested which letter, and what was emailed or edited."""
    tables = read_tables(
        spark, data_dir, "claims", "claim_changes", "letter_requests", "queued_emails"
    )
    return overwrite_table(
        build_audit_trail(*tables),
        f"{out_dir or make_unique_path(spark, 'audit')}/audit_trail",
    )
