"""Pre-send validation: release requested letters that pass all checks and hold the rest.

Each check also has its own report with details for reviewers. Checks return only the failing claims
or requests, so their results are small and are joined just once. Validation and rendering share
intermediate results: requests are routed once, coverage is aggregated once, and the requested
claims are joined to their vehicles and coverage once.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key
from claimpost.functions.text import matching_condition_names
from claimpost.operators.joins import lookup_join, semi_join, bloom_prefilter
from claimpost.plans.changes.merge import claims_on_vehicles, latest_changes
from claimpost.plans.coverage.pivot import VEHICLE_KEY
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.recipients import validate_recipients
from claimpost.plans.letters.rendering import (
    Template,
    build_claim_contexts,
    read_templates,
    with_letters,
)
from claimpost.plans.letters.routing import get_accepted_requests, claim_number_key
from claimpost.plans.matching.duplicates import find_duplicates
from claimpost.plans.quality.coverage import (
    find_conflicts,
    find_outliers,
    pivot_with_conflicts,
)
from claimpost.plans.quality.readiness import assess_claims
from claimpost.plans.reports.volume import find_repeat_requests
from claimpost.schemas import CLAIM_DETAILS
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import (
    make_unique_path,
    materialize,
    materialize_and_count,
)

log = logging.getLogger(__name__)

RELEASED, HELD = "released", "held"


def find_outdated_claims(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Return claims whose latest change record is a delete or has different details."""
    details = F.struct(*CLAIM_DETAILS)
    latest_details = F.when(~F.col("is_deleted"), details).alias("final")
    latest_states = latest_changes(changes).select("claim_id", latest_details)
    candidates = bloom_prefilter(claims, changes, ["claim_id"])
    return candidates.join(latest_states, "claim_id").where(
        ~F.equal_null(details, "final")
    )


def run_claim_checks(
    book: Book,
    pivot: DataFrame,
    requested_book: Book,
    vehicle_coverage: DataFrame,
    changes: DataFrame,
) -> dict[str, DataFrame]:
    """Return failing claims keyed by hold reason. Checks that compare claims use the full book.

    ``pivot`` is the book's ``pivot_with_conflicts`` result. ``vehicle_coverage`` holds the vehicles
    in ``requested_book``, joined to their coverage.
    """
    shared_numbers = materialize(
        book.claims.groupBy(claim_number_key()).count().where(F.col("count") > 1)
    )
    claim_keys = requested_book.claims.select("claim_id", claim_number_key())
    conflicts = find_conflicts(book.coverages, pivot)
    outliers = find_outliers(book.coverages, pivot=pivot)
    return {
        "outdated": find_outdated_claims(requested_book.claims, changes),
        "gaps": assess_claims(requested_book, vehicle_coverage).where(~F.col("ready")),
        "shared_number": semi_join(
            bloom_prefilter(claim_keys, shared_numbers, ["number_key"]),
            shared_numbers,
            ["number_key"],
        ),
        "duplicate_claim": find_duplicates(book.claims, book.vehicles),
        "coverage_conflict": _find_affected_claims(
            requested_book, vehicle_coverage, conflicts
        ),
        "unusual_amount": _find_affected_claims(
            requested_book, vehicle_coverage, outliers
        ),
    }


def run_request_checks(
    requests: DataFrame, accepted: DataFrame, claims: DataFrame
) -> dict[str, DataFrame]:
    """Return failing requests keyed by hold reason, independent of claim-level checks."""
    recipients = validate_recipients(requests, claims, accepted)
    return {
        "repeat": find_repeat_requests(accepted),
        "unusual_address": recipients.where(F.col("verdict") == "unusual"),
    }


def screen_requests(
    requests: DataFrame, book: Book, changes: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Return each accepted request with its ``decision``, ``hold_reasons`` and rendered letter."""
    request_cols = ["request_id", "claim_id", "letter_type"]
    routed = get_accepted_requests(requests, book.claims)
    accepted, count = materialize_and_count(
        routed.select(*request_cols, "requested_at", "delivery", "recipient")
    )
    pivot = materialize(pivot_with_conflicts(book.coverages).drop("states", "mixed_bi"))
    requested_book = book.only(accepted, count)
    requested_book = replace(requested_book, claims=materialize(requested_book.claims))
    # The checks are case-insensitive, so a case-sensitive book cannot render from their pivot.
    if not book.case_sensitive:
        policies = requested_book.claims.select(
            normalize_key("policy_number").alias("policy_number")
        )
        filtered_pivot = bloom_prefilter(
            pivot.drop("conflicting_fields"), policies, ["policy_number"]
        )
        requested_book = replace(requested_book, pivot=filtered_pivot)
    claim_vehicles = requested_book.claimed_vehicles().select(
        *requested_book.vehicles.columns, "policy_number"
    )
    vehicle_coverage = materialize(requested_book.with_coverage(claim_vehicles))
    failures_by_key = {
        "claim_id": run_claim_checks(
            book, pivot, requested_book, vehicle_coverage, changes
        ),
        "request_id": run_request_checks(requests, accepted, requested_book.claims),
    }
    flagged = accepted
    for key, failures in failures_by_key.items():
        flagged = lookup_join(flagged, _build_failure_flags(failures, key), [key])
    reasons = matching_condition_names(
        {
            reason: F.col(reason)
            for results in failures_by_key.values()
            for reason in results
        }
    )
    decision = F.when(F.size(reasons) > 0, HELD).otherwise(RELEASED)
    screened = flagged.select(
        *request_cols, decision.alias("decision"), reasons.alias("hold_reasons")
    )
    return with_letters(
        screened,
        build_claim_contexts(requested_book, templates, vehicle_coverage),
        templates,
    )


def presend_letter_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Release valid letters and hold the rest for review, recording every hold reason.

    Writes the ``decision=released`` and ``decision=held`` partitions of ``screened_letters``. They
    are overwritten together, so a request is never in both, and a held letter is released by the
    first run after its data is corrected. ``hold_counts`` stores the number of held requests per
    reason. No letters are sent.
    """
    out_dir = out_dir or make_unique_path(spark, "screening")
    requests, changes = read_tables(spark, data_dir, "letter_requests", "claim_changes")
    book = Book.read(spark, data_dir)
    templates = read_templates(spark, data_dir)
    screened = screen_requests(requests, book, changes, templates)
    stored = overwrite_table(screened, f"{out_dir}/screened_letters", ["decision"])

    held = stored.where(F.col("decision") == HELD)
    by_reason = held.select(F.explode("hold_reasons").alias("reason")).groupBy("reason")
    counts = overwrite_table(
        by_reason.agg(F.count("*").alias("request_count")), f"{out_dir}/hold_counts"
    )
    log.info("held requests by reason: %s", dict(counts.collect()))
    return stored


def _find_affected_claims(
    book: Book, vehicle_coverage: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return claims on vehicles that fail a check, filtering out most others before any shuffle."""
    return claims_on_vehicles(
        book, materialize(failures.select(*VEHICLE_KEY)), vehicle_coverage
    )


def _build_failure_flags(failures: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per ``key`` that fails a check, with a boolean column for each reason."""
    failure_dfs = (
        df.select(key, F.lit(reason).alias("reason")) for reason, df in failures.items()
    )
    flags = [F.max(F.col("reason") == reason).alias(reason) for reason in failures]
    return reduce(DataFrame.union, failure_dfs).groupBy(key).agg(*flags)
