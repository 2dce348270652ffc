"""Coverage feed ingestion: parse the delivered files and load them into the target tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.operators.joins import lookup_join, anti_join
from claimpost.plans.coverage.pivot import (
    COVERAGE_FIELDS,
    VEHICLE_KEY,
    coverage_pivot,
    pivot_coverages,
)
from claimpost.plans.sync.loading import align_by_position
from claimpost.schemas import AMOUNT_COLUMNS, INPUT_SCHEMAS, LONG, schema_of
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.parquet_table import ParquetTable, overwrite_table
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import make_unique_path, materialized

log = logging.getLogger(__name__)

FEED_SCHEMA = INPUT_SCHEMAS["coverages"]
HEADER = "|".join(FEED_SCHEMA.names)

# An amount is empty or up to 18 digits, so it always fits in a bigint. Fields are never quoted.
_VALID_LINE_PATTERN = (
    r"\A"
    + r"\|".join(
        "[0-9]{0,18}" if name in AMOUNT_COLUMNS else "[^|]*+"
        for name in FEED_SCHEMA.names
    )
    + r"\z"
)


def parse_accepted_lines(feed: DataFrame) -> DataFrame:
    """Parse the valid lines into typed columns, keeping ``line_id`` and ``file_name``."""
    valid_lines = feed.where(
        _strip_carriage_return().rlike(_VALID_LINE_PATTERN)
    ).withColumn("fields", F.split(_strip_carriage_return(), r"\|"))
    typed_cols = [
        F.nullif(F.get("fields", index), F.lit(""))
        .cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(FEED_SCHEMA)
    ]
    return valid_lines.select("line_id", "file_name", *typed_cols)


def get_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the raw malformed lines, excluding headers, with a rejection ``reason``."""
    line = F.coalesce(_strip_carriage_return(), F.lit(""))
    has_all_fields = F.size(F.split(line, r"\|")) == len(FEED_SCHEMA)
    reason = F.when(has_all_fields, "bad_amount").otherwise("bad_field_count")
    return feed.where(~line.rlike(_VALID_LINE_PATTERN) & (line != HEADER)).withColumn(
        "reason", reason
    )


def read_accepted_coverages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's valid lines as coverage rows."""
    return parse_accepted_lines(read_table(spark, data_dir, "coverage_feed")).select(
        *FEED_SCHEMA.names
    )


def ingest_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write ``accepted``, ``quarantine`` and ``file_counts`` tables; return all non-header lines."""
    accepted = overwrite_table(parse_accepted_lines(feed), f"{out_dir}/accepted")
    quarantine = overwrite_table(get_rejected_lines(feed), f"{out_dir}/quarantine")
    lines = accepted.withColumn("status", F.lit("ok")).unionByName(
        quarantine.withColumnRenamed("reason", "status"), allowMissingColumns=True
    )
    is_ok = F.col("status") == "ok"
    file_counts = lines.groupBy("file_name").agg(
        F.count_if(is_ok).alias("accepted_lines"),
        F.count_if(~is_ok).alias("rejected_lines"),
    )
    overwrite_table(file_counts, f"{out_dir}/file_counts")
    log.info("accepted and rejected lines per file are in %s/file_counts", out_dir)
    return lines.select("line_id", "file_name", "status", *FEED_SCHEMA.names)


def append_new_lines(feed: DataFrame, table: ParquetTable) -> int:
    """Append the valid lines that have not been loaded yet, and return their count."""
    new_lines = anti_join(
        parse_accepted_lines(feed), table.receipts(schema_of(line_id=LONG)), ["line_id"]
    )
    with materialized(feed.sparkSession, new_lines) as (lines, line_count):
        if line_count:
            aligned = align_by_position(lines.select(*FEED_SCHEMA.names), table.schema)
            table.append(aligned, receipt=lines.select("line_id"))
    log.info("appended %d rows to %s", line_count, table)
    return line_count


def merge_coverages(table: FolderTable, coverages: DataFrame) -> None:
    """Upsert new coverage rows into a stored pivot, keeping the greater value of each field.

    Only changed vehicles are written. ``action`` is relative to the table's initial load.
    """
    incoming = pivot_coverages(coverages)
    existing = table.read().select(
        *VEHICLE_KEY, F.struct(*COVERAGE_FIELDS).alias("old"), "action"
    )
    joined = lookup_join(incoming, existing, VEHICLE_KEY, null_safe=True)

    def merge_field(field: str) -> Column:
        return F.greatest(field, f"old.{field}").alias(field)

    merged = joined.withColumn("new", F.struct(*map(merge_field, COVERAGE_FIELDS)))
    in_initial_load = F.col("action").isin("unchanged", "updated")
    action = F.when(in_initial_load, "updated").otherwise("inserted").alias("action")
    table.upsert(
        merged.where(~F.equal_null("old", "new")).select(*VEHICLE_KEY, "new.*", action)
    )


def coverage_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid coverage rows and quarantined lines.

    Every non-header line is returned with its ``status``: ``ok``, ``bad_field_count`` or
    ``bad_amount``.
    """
    feed = read_table(spark, data_dir, "coverage_feed")
    return ingest_feed(feed, out_dir or make_unique_path(spark, "coverage-feed"))


def bulk_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed's valid lines to the coverage table without modifying existing rows.

    The table is initialized from ``coverages``. Rows are not deduplicated, but the load is
    idempotent: lines appended by an earlier run are skipped.
    """
    path = f"{out_dir or make_unique_path(spark, 'bulk-append')}/coverages"
    table = ParquetTable.starting_with(read_table(spark, data_dir, "coverages"), path)
    append_new_lines(read_table(spark, data_dir, "coverage_feed"), table)
    return table.read()


def coverage_pivot_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the feed into a stored ``coverage_pivot`` without rereading old coverages.

    The result equals a pivot of the old and new rows combined. Each row's ``action`` is
    ``inserted``, ``updated`` or ``unchanged``.
    """
    out_dir = out_dir or make_unique_path(spark, "coverage-merge")
    initial_pivot = coverage_pivot(spark, data_dir).withColumn(
        "action", F.lit("unchanged")
    )
    table = FolderTable.starting_with(
        initial_pivot, f"{out_dir}/vehicle_limits", key=VEHICLE_KEY
    )
    merge_coverages(table, read_accepted_coverages(spark, data_dir))
    return table.read()


def _strip_carriage_return() -> Column:
    """Return ``line_text`` without the trailing carriage return left by CRLF line endings."""
    raw = F.col("line_text")
    return F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1)).otherwise(raw)
