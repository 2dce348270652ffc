"""Registry of the jobs available from the CLI, grouped by subject."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimpost.plans.changes import audit, history, impact, merge
from claimpost.plans.coverage import feed, pivot, wording
from claimpost.plans.letters import (
    datasets,
    dispatch,
    export,
    fulfillment,
    outbox,
    prepared,
    recipients,
    rendering,
    routing,
    screening,
)
from claimpost.plans.matching import duplicates, groups, identity, names, vins
from claimpost.plans.models import denials, forecast, makes
from claimpost.plans.quality import coverage, keys, profile, readiness
from claimpost.plans.reports import compliance, timeliness, volume
from claimpost.plans.steps import claims as claim_steps
from claimpost.plans.steps import coverage as coverage_steps
from claimpost.plans.sync import extracts, replay, runs, snapshots, validation
from claimpost.streaming import activity, letters, tables, waiting

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, list[Job]] = {
    "letters": [
        datasets.acknowledgment_dataset,
        datasets.denial_dataset,
        datasets.claim_lookup,
        routing.route_requests,
        datasets.requested_letter_data,
        rendering.render_letters,
        export.export_letters,
        export.letter_documents,
        outbox.email_outbox,
        dispatch.email_dispatch,
        fulfillment.request_fulfillment,
        recipients.misdirected_email_check,
        screening.presend_letter_screening,
        prepared.prepared_letter_data,
        prepared.most_requested_claims,
    ],
    "coverage": [
        pivot.coverage_pivot,
        wording.coverage_wording,
        wording.rule_based_wording,
        feed.coverage_feed_ingest,
        feed.bulk_append,
        feed.coverage_pivot_merge,
    ],
    "sync": [
        snapshots.claim_snapshot_sync,
        snapshots.claim_snapshot_capped_sync,
        snapshots.denial_snapshot_sync,
        snapshots.acknowledgment_snapshot_sync,
        snapshots.scheduled_sync_run,
        snapshots.claim_extract,
        snapshots.first_claims,
        snapshots.extract_metrics,
        snapshots.positional_mapping,
        snapshots.positional_load,
        extracts.query_extract,
        extracts.parameterized_extract,
        validation.claim_extract_validation,
        runs.guarded_refresh_replay,
        runs.extract_run_diff,
        runs.extract_reconciliation,
        replay.sync_to_letter_replay,
    ],
    "changes": [
        merge.claim_upsert,
        merge.denial_snapshot_incremental,
        history.claim_history,
        history.request_claim_as_of,
        history.letters_to_reissue,
        impact.wording_change_impact,
        audit.claim_audit_trail,
    ],
    "quality": [
        readiness.letter_readiness,
        coverage.coverage_conflicts,
        coverage.unusual_coverage_amounts,
        coverage.case_sensitive_differences,
        keys.broken_references,
        keys.shared_claim_numbers,
        keys.approx_frequent_keys,
        profile.source_profile,
    ],
    "matching": [
        duplicates.duplicate_claims,
        vins.vin_typo_matches,
        groups.linked_claim_groups,
        names.standard_insured_names,
        identity.insured_identity_resolution,
    ],
    "reports": [
        volume.letter_volume_rollup,
        volume.adjuster_workload,
        volume.repeat_requests,
        volume.approx_requested_claims,
        timeliness.claim_letter_timeline,
        timeliness.acknowledgment_backlog,
        timeliness.approx_letter_delay_quantiles,
        compliance.denial_rate_by_state,
        compliance.wording_catalog,
        compliance.letter_review_sample,
    ],
    "models": [
        denials.denial_request_model,
        makes.vehicle_make_prediction,
        forecast.request_volume_forecast,
    ],
    "streaming": [
        letters.request_stream,
        letters.email_outbox_stream,
        waiting.waiting_requests_stream,
        activity.hourly_request_counts_stream,
        activity.adjuster_sessions_stream,
        tables.claim_changes_stream,
        tables.coverage_wording_stream,
    ],
    "steps": [
        claim_steps.claims_as_read,
        claim_steps.claim_captions,
        claim_steps.denial_reasons,
        claim_steps.labeled_vehicles,
        claim_steps.vehicle_labels,
        claim_steps.claims_with_vehicles,
        claim_steps.coverage_matches,
        claim_steps.claims_with_coverage,
        claim_steps.claim_descriptions,
        claim_steps.all_letter_data,
        coverage_steps.recognized_codes,
        coverage_steps.row_measures,
        coverage_steps.insured_vehicles,
        coverage_steps.vehicle_states,
        coverage_steps.chosen_wordings,
        coverage_steps.deductibles_present,
        coverage_steps.printed_amounts,
        coverage_steps.deductible_clauses,
        coverage_steps.california_wording,
        coverage_steps.texas_wording,
        coverage_steps.default_wording,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
