"""Row-level validation of claim extracts, so valid rows can be loaded even when others fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key
from claimpost.functions.text import is_blank
from claimpost.functions.times import is_invalid_date, parse_iso_date
from claimpost.operators.joins import lookup_join
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import make_unique_path, materialized


def check_extract_rows(extracts: DataFrame) -> DataFrame:
    """Add a ``status`` to each row. Only the latest valid row per run and claim number is ``ok``."""
    validation_error = F.when(is_blank("claim_number"), "missing_number").when(
        is_invalid_date(F.col("loss_date")), "bad_date"
    )
    checked_rows = extracts.withColumns(
        {"number": normalize_key("claim_number"), "fault": validation_error}
    )
    latest_valid_rows = (
        checked_rows.where(F.col("fault").isNull())
        .groupBy("run_id", "number")
        .agg(F.max("extract_row_id").alias("last_row_id"))
    )
    dedup_status = F.when(
        F.col("extract_row_id") == F.col("last_row_id"), "ok"
    ).otherwise("superseded")
    return lookup_join(checked_rows, latest_valid_rows, ["run_id", "number"]).select(
        *extracts.columns, F.coalesce("fault", dedup_status).alias("status")
    )


def validate_extracts(extracts: DataFrame, out_dir: str) -> DataFrame:
    """Write typed ``ok`` rows to ``valid`` and raw rejects to ``quarantine``; return both, typed."""
    is_ok = F.col("status") == "ok"
    with materialized(extracts.sparkSession, check_extract_rows(extracts)) as (
        checked_rows,
        _,
    ):
        valid_rows = overwrite_table(
            _cast_extract_columns(checked_rows.where(is_ok)), f"{out_dir}/valid"
        )
        quarantined_rows = overwrite_table(
            checked_rows.where(~is_ok), f"{out_dir}/quarantine"
        )
    return valid_rows.unionByName(_cast_extract_columns(quarantined_rows))


def claim_extract_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate extract rows individually so that a few invalid rows do not block a whole run.

    A row's ``status`` is ``missing_number``, ``bad_date``, ``superseded`` (by a later row with the
    same claim number in its run) or ``ok``.
    """
    extracts = read_table(spark, data_dir, "claim_extracts")
    return validate_extracts(
        extracts, out_dir or make_unique_path(spark, "extract-validation")
    )


def _cast_extract_columns(checked_rows: DataFrame) -> DataFrame:
    return checked_rows.select(
        "extract_row_id",
        "run_id",
        "status",
        normalize_key("claim_number").alias("number"),
        "policy_number",
        parse_iso_date(F.col("loss_date")).alias("loss_date"),
        "insured_name",
    )
