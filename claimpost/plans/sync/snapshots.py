"""The serving tables that letter tools read, and the scheduled jobs that refresh them.

A job's ``out_dir`` may be a directory, a JDBC URL or ``catalog:DATABASE``. JDBC and catalog refreshes
are atomic for readers. If ``out_dir`` is omitted, the table is published in a new database.
"""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimpost.plans.letters.datasets import acknowledgment_dataset, denial_dataset
from claimpost.plans.sync.loading import (
    EmptyExtractError,
    RefreshReport,
    align_by_position,
    full_refresh,
    resume_refresh,
)
from claimpost.schemas import DATE, INT, LOCAL_TIME, LONG, STRING, schema_of
from claimpost.sources.tables import create_catalog_location, open_target, read_table
from claimpost.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

# Columns are loaded by position, so their order matters.
CLAIM_SNAPSHOT_SCHEMA = schema_of(
    number=STRING, policy_number=STRING, loss_date=DATE, insured_name=STRING
)
DENIAL_SNAPSHOT_SCHEMA = schema_of(
    claim_number=STRING,
    policy_number=STRING,
    insured_name=STRING,
    loss_date=DATE,
    coverage_description=STRING,
    denial_reason=STRING,
)
CLAIM_ARCHIVE_SCHEMA = schema_of(
    source_key=STRING,
    claim_id=STRING,
    policy=STRING,
    loss_time=LOCAL_TIME,
    insured=STRING,
    note=STRING,
)
_RUN_REPORT_SCHEMA = schema_of(
    job=STRING, fetched_rows=LONG, fetched_columns=INT, loaded_rows=LONG
)

# Row limit for a trial load.
TRIAL_ROWS = 100


def claim_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the claim snapshot columns for all claims."""
    claims = read_table(spark, data_dir, "claims")
    return claims.withColumnRenamed("claim_number", "number").select(
        *CLAIM_SNAPSHOT_SCHEMA.names
    )


def trial_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract claims for a trial load, using an unordered limit to avoid a full scan."""
    return claim_extract(spark, data_dir).limit(TRIAL_ROWS)


def first_claims(
    spark: SparkSession, data_dir: str, *, rows: int = TRIAL_ROWS
) -> DataFrame:
    """Return a deterministic preview of the claim snapshot: its first rows by claim number."""
    sort_columns = [F.asc_nulls_last(column) for column in CLAIM_SNAPSHOT_SCHEMA.names]
    return claim_extract(spark, data_dir).orderBy(*sort_columns).limit(rows)


def denial_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the denial snapshot columns for every claim and vehicle, keeping duplicates."""
    return denial_dataset(spark, data_dir).select(*DENIAL_SNAPSHOT_SCHEMA.names)


@dataclass(frozen=True)
class SyncJob:
    """A serving table and the extract that populates it."""

    table: str
    schema: StructType
    extract: Callable[[SparkSession, str], DataFrame]

    def run(
        self,
        spark: SparkSession,
        source: str,
        destination: str,
        stage_dir: str | None = None,
        *,
        resume: bool = False,
    ) -> RefreshReport:
        """Refresh the table. With ``resume``, reuse the extract staged in ``stage_dir``, if any."""
        log.info("%s: started", self.table)
        stage_path = f"{stage_dir}/{self.table}" if stage_dir else None
        try:
            target = open_target(spark, destination, self.table, self.schema)
            report = (
                resume_refresh(spark, stage_path, target)
                if stage_path and resume
                else None
            )
            report = report or full_refresh(
                self.extract(spark, source), target, stage_path
            )
        except Exception as error:
            log.error("%s: failed with %s", self.table, type(error).__name__)
            raise
        log.info("%s: finished, %s", self.table, report)
        return report


CLAIM_SYNC = SyncJob("claim_snapshot", CLAIM_SNAPSHOT_SCHEMA, claim_extract)
TRIAL_SYNC = SyncJob("claim_snapshot", CLAIM_SNAPSHOT_SCHEMA, trial_extract)
DENIAL_SYNC = SyncJob("denial_snapshot", DENIAL_SNAPSHOT_SCHEMA, denial_extract)
SCHEDULED_SYNCS = (CLAIM_SYNC, DENIAL_SYNC)


def claim_snapshot_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the claim lookup table used by letter tools and return its contents.

    If the source fails or is empty, this raises and leaves the table unchanged.
    """
    return _sync_and_read(CLAIM_SYNC, spark, data_dir, out_dir)


def claim_snapshot_capped_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the claim snapshot with a trial load of up to 100 claims."""
    return _sync_and_read(TRIAL_SYNC, spark, data_dir, out_dir)


def denial_snapshot_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the denial wording table used by letter tools and return its contents.

    If the source fails or is empty, this raises and leaves the table unchanged.
    """
    return _sync_and_read(DENIAL_SYNC, spark, data_dir, out_dir)


def acknowledgment_snapshot_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the acknowledgment serving table, rejecting a failed or empty extract."""
    extract = acknowledgment_dataset(spark, data_dir)
    destination = out_dir or create_catalog_location(spark, "serving")
    target = open_target(spark, destination, "acknowledgment_snapshot", extract.schema)
    full_refresh(extract, target)
    return target.read()


def scheduled_sync_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the claim and denial syncs and report what each fetched and loaded.

    A scheduler starts the same syncs with ``claimpost sync``; see ``claimpost.cli``.
    """
    destination = out_dir or create_catalog_location(spark, "serving")
    reports = [
        (job.table, *astuple(job.run(spark, data_dir, destination)))
        for job in SCHEDULED_SYNCS
    ]
    return spark.createDataFrame(reports, _RUN_REPORT_SCHEMA)


def extract_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the scheduled syncs and return each extract's row and column counts."""

    def compute_metrics(job: SyncJob) -> DataFrame:
        extract = job.extract(spark, data_dir)
        return extract.agg(
            F.lit(job.table).alias("job"),
            F.count("*").alias("fetched_rows"),
            F.lit(len(extract.columns)).alias("fetched_columns"),
        )

    return reduce(DataFrame.union, map(compute_metrics, SCHEDULED_SYNCS))


def positional_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``positional_load``, returning the claims aligned to the archive schema."""
    return align_by_position(
        read_table(spark, data_dir, "claims"), CLAIM_ARCHIVE_SCHEMA
    )


def positional_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all claims by position into an archive table with different column names and types.

    Each load overwrites the previous one. If there are no claims, the table is left unchanged.
    """
    destination = out_dir or make_unique_path(spark, "archive")
    target = open_target(spark, destination, "claim_archive", CLAIM_ARCHIVE_SCHEMA)
    with suppress(EmptyExtractError):
        full_refresh(read_table(spark, data_dir, "claims"), target)
    return target.read()


def _sync_and_read(
    job: SyncJob, spark: SparkSession, source: str, destination: str | None
) -> DataFrame:
    destination = destination or create_catalog_location(spark, "serving")
    job.run(spark, source, destination)
    return open_target(spark, destination, job.table, job.schema).read()
