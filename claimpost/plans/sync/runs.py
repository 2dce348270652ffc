"""Validation, diffing and reconciliation of historical extracts from external claim systems."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key_or_null, normalize_key
from claimpost.functions.text import matching_condition_names
from claimpost.functions.times import is_invalid_date, parse_iso_date
from claimpost.operators.joins import aggregate_by_text, lookup_join
from claimpost.plans.letters.routing import build_claim_index
from claimpost.plans.sync.snapshots import CLAIM_SNAPSHOT_SCHEMA
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import make_unique_path

_DETAIL_COLUMNS = ("policy_number", "loss_date", "insured_name")


def validate_runs(runs: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add each run's ``fetched_rows`` and ``outcome``: ``loaded``, or the rejection reason."""
    run_stats = extracts.groupBy("run_id").agg(
        F.count("*").alias("fetched_rows"),
        F.bool_or(is_invalid_date(F.col("loss_date"))).alias("has_bad_value"),
    )
    outcome = (
        F.when(~F.col("fetch_ok"), "fetch_failed")
        .when(F.col("fetched_rows").isNull(), "empty")
        .when(F.col("has_bad_value"), "bad_value")
        .otherwise("loaded")
    )
    return runs.join(run_stats, "run_id", "left").select(
        "run_id",
        "source_name",
        "started_at",
        F.zeroifnull("fetched_rows").alias("fetched_rows"),
        outcome.alias("outcome"),
    )


def get_loaded_runs(run_outcomes: DataFrame) -> DataFrame:
    """Return loaded runs with the previous and next loaded run IDs for the same source."""
    source_window = Window.partitionBy("source_name").orderBy("started_at", "run_id")
    return run_outcomes.where(F.col("outcome") == "loaded").select(
        "run_id",
        "source_name",
        F.lag("run_id").over(source_window).alias("previous_run_id"),
        F.lead("run_id").over(source_window).alias("next_run_id"),
    )


def get_served_rows(run_outcomes: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return the rows of each source's latest loaded run, with parsed dates."""
    latest_runs = get_loaded_runs(run_outcomes).where(F.col("next_run_id").isNull())
    served_rows = lookup_join(extracts, latest_runs, ["run_id"], "inner").withColumns(
        {
            "number": F.col("claim_number"),
            "loss_date": parse_iso_date(F.col("loss_date")),
        }
    )
    return served_rows.select(
        "extract_row_id", "source_name", "run_id", *CLAIM_SNAPSHOT_SCHEMA.names
    )


def build_serving_timeline(run_outcomes: DataFrame) -> DataFrame:
    """Return each run's outcome and its source's latest loaded run as of that run."""
    source_window = Window.partitionBy("source_name").orderBy("started_at", "run_id")
    loaded_run = F.when(
        F.col("outcome") == "loaded", F.struct("run_id", "fetched_rows")
    )
    return run_outcomes.withColumn(
        "serving", F.last(loaded_run, ignorenulls=True).over(source_window)
    ).select(
        "run_id",
        "source_name",
        "fetched_rows",
        "outcome",
        F.col("serving.run_id").alias("serving_run_id"),
        F.zeroifnull("serving.fetched_rows").alias("serving_rows"),
    )


def diff_runs(run_outcomes: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return the claim numbers that each loaded run added, removed or changed.

    Each row is used in two comparisons: as the new side for its own run and as the old side for the
    next. A single aggregation then selects the latest row on each side, avoiding a full outer join.
    """
    run_id = F.col("run_id")
    previous_run_id = F.col("previous_run_id")
    next_run_id = F.col("next_run_id")
    run_pairs = F.array(
        F.struct(run_id.alias("new_run"), previous_run_id.alias("old_run")),
        F.struct(next_run_id.alias("new_run"), run_id.alias("old_run")),
    )
    comparisons = (
        get_loaded_runs(run_outcomes).select(run_id, F.inline(run_pairs)).dropna()
    )
    keyed_rows = extracts.withColumn(
        "number", normalize_key_or_null("claim_number")
    ).dropna(subset="number")
    row_struct = F.struct("extract_row_id", F.struct(*_DETAIL_COLUMNS).alias("details"))
    paired_details = aggregate_by_text(
        lookup_join(keyed_rows, comparisons, ["run_id"], "inner"),
        ["new_run", "old_run", "number"],
        F.max(F.when(run_id == F.col("new_run"), row_struct))["details"].alias("new"),
        F.max(F.when(run_id == F.col("old_run"), row_struct))["details"].alias("old"),
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return paired_details.where(~F.equal_null("old", "new")).select(
        F.col("new_run").alias("run_id"),
        "number",
        F.col("old_run").alias("previous_run_id"),
        change_type.alias("change"),
    )


def reconcile(served_rows: DataFrame, claims: DataFrame) -> DataFrame:
    """Match served rows to claims by claim number and list the columns that differ."""
    keyed_rows = served_rows.withColumn("number_key", normalize_key_or_null("number"))
    resolved_rows = lookup_join(keyed_rows, build_claim_index(claims), ["number_key"])
    claim_details = claims.select("claim_id", F.struct(*_DETAIL_COLUMNS).alias("claim"))
    column_matches = {
        "policy_number": F.equal_null(
            normalize_key("policy_number"), normalize_key("claim.policy_number")
        ),
        "loss_date": F.equal_null("loss_date", "claim.loss_date"),
        "insured_name": F.equal_null("insured_name", "claim.insured_name"),
    }
    is_known = F.col("claim_id").isNotNull()
    compared_rows = lookup_join(resolved_rows, claim_details, ["claim_id"]).withColumn(
        "differing",
        matching_condition_names(
            {name: is_known & ~is_equal for name, is_equal in column_matches.items()}
        ),
    )
    status = (
        F.when(~is_known, "unknown_claim")
        .when(F.size("differing") == 0, "same")
        .otherwise("different")
    )
    return compared_rows.select(
        "extract_row_id", "source_name", "claim_id", status.alias("status"), "differing"
    )


def guarded_refresh_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay historical extracts in order, rejecting failed, empty or invalid ones.

    Return one row per run, with its ``outcome`` and the run that its source served afterwards.
    Every load is a full refresh, so only each source's latest valid extract is written.
    """
    out_dir = out_dir or make_unique_path(spark, "refresh-replay")
    runs, extracts = read_tables(spark, data_dir, "sync_runs", "claim_extracts")
    run_outcomes = overwrite_table(
        validate_runs(runs, extracts), f"{out_dir}/run_outcomes"
    )
    overwrite_table(
        get_served_rows(run_outcomes, extracts), f"{out_dir}/source_snapshots"
    )
    return build_serving_timeline(run_outcomes)


def extract_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each source's consecutive valid extracts by claim number."""
    runs, extracts = read_tables(spark, data_dir, "sync_runs", "claim_extracts")
    return diff_runs(validate_runs(runs, extracts), extracts)


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows served from external systems against the internal claims table.

    Each served row has the status ``same``, ``different`` (with the mismatched columns listed in
    ``differing``) or ``unknown_claim``.
    """
    runs, extracts, claims = read_tables(
        spark, data_dir, "sync_runs", "claim_extracts", "claims"
    )
    return reconcile(get_served_rows(validate_runs(runs, extracts), extracts), claims)
