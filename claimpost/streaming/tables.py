"""Update serving tables incrementally from streams instead of scheduled full refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimpost.functions.wording import coverage_description
from claimpost.operators.joins import anti_join
from claimpost.plans.changes.merge import ClaimStore, latest_changes
from claimpost.plans.coverage.pivot import VEHICLE_KEY, pivot_coverages
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.streams import StagingFolder, backfill_stream
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import make_unique_path
from claimpost.streaming.runner import start_upserts


def start_merging_changes(
    changes: DataFrame, claim_store: ClaimStore, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of changes into the claims table, handling out-of-order arrival.

    The latest change per claim is kept in Spark's streaming state. The state is seeded with the
    changes already applied to the table, so micro-batches never need to read the table.
    """
    table = claim_store.table
    applied = StagingFolder(
        changes.sparkSession, table.folder / "_stream/applied", table.schema
    )
    applied.append(
        anti_join(claim_store.applied_changes(), applied.read(), ["change_id"])
    )
    all_changes = applied.stream().unionByName(changes.select(*table.schema.names))
    return start_upserts(latest_changes(all_changes), table, interval)


def start_coverage_wording(
    coverages: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each vehicle's coverage amounts, state and wording into the table at ``path``.

    Running maxima are kept in Spark's streaming state, and each micro-batch writes only the
    vehicles it contains.
    """
    wording_df = pivot_coverages(coverages).withColumn(
        "coverage_description", coverage_description(F.col("state"))
    )
    table = FolderTable.ensure(
        coverages.sparkSession, path, wording_df.schema, key=VEHICLE_KEY
    )
    return start_upserts(wording_df, table, interval)


def claim_changes_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the streaming version of ``claim_upsert`` and return the updated claims."""
    out_dir = out_dir or make_unique_path(spark, "change-stream")
    claim_store = ClaimStore(f"{out_dir}/claims", read_table(spark, data_dir, "claims"))
    changes = backfill_stream(spark, data_dir, "claim_changes", out_dir)
    start_merging_changes(changes, claim_store).awaitTermination()
    return claim_store.claims()


def coverage_wording_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the streaming version of ``coverage_pivot``, adding each vehicle's denial wording."""
    out_dir = out_dir or make_unique_path(spark, "wording-stream")
    path = f"{out_dir}/vehicle_wording"
    start_coverage_wording(
        backfill_stream(spark, data_dir, "coverages", out_dir), path
    ).awaitTermination()
    return FolderTable(spark, path).read()
