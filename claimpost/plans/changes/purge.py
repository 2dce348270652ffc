"""Purge claims deleted in the claim system from every table that references them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.operators.joins import lookup_join, semi_join
from claimpost.plans.changes.merge import latest_changes
from claimpost.plans.letters.routing import build_claim_index, claim_number_key
from claimpost.plans.sync.loading import full_refresh, resume_refresh
from claimpost.schemas import INPUT_SCHEMAS
from claimpost.sources.tables import is_folder, open_target, read_raw_table
from claimpost.sources.workspace import materialize

# Child tables are purged before the parent tables that map their rows to claims, so a rerun after
# an interruption can still identify the same rows in the remaining tables.
PURGE_ORDER = (
    "queued_emails",
    "letter_requests",
    "claim_extracts",
    "vehicles",
    "claims",
    "claim_changes",
)

_PURGE_REPORT_KEY = ("table_name", "claim_id")


class DeletedClaims:
    """Lookup of claims whose latest change is a deletion, with their claim numbers and requests.

    A reused claim number resolves to the newest claim that ever had it.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        changes = tables["claim_changes"]
        deleted_ids = materialize(
            latest_changes(changes).where("is_deleted").select("claim_id")
        )
        claim_numbers = [
            df.select("claim_id", "claim_number") for df in (tables["claims"], changes)
        ]
        deleted_numbers = semi_join(
            build_claim_index(reduce(DataFrame.union, claim_numbers)),
            deleted_ids,
            ["claim_id"],
        )
        self._ids = deleted_ids.withColumn("owner", F.col("claim_id"))
        self._numbers = materialize(
            deleted_numbers.withColumnRenamed("claim_id", "owner")
        )
        requests = self.with_owner("letter_requests", tables["letter_requests"])
        self._requests = materialize(
            requests.select("request_id", "owner").dropna().distinct()
        )

    def with_owner(self, table_name: str, df: DataFrame) -> DataFrame:
        """Add ``owner``: the id of the deleted claim that each row belongs to, or null."""
        if table_name in ("letter_requests", "claim_extracts"):
            keyed = df.select("*", claim_number_key())
            return lookup_join(keyed, self._numbers, ["number_key"]).drop("number_key")
        if table_name == "queued_emails":
            return lookup_join(df, self._requests, ["request_id"])
        return lookup_join(df, self._ids, ["claim_id"])


def purge_deleted_claims(
    spark: SparkSession, location: str, staging_dir: str
) -> DataFrame:
    """Remove all rows of deleted claims from the six tables at ``location`` and return a report.

    The report has ``rows_before`` and ``rows_after`` for each ``table_name`` and deleted
    ``claim_id``, with all other rows counted under a null id. To resume after an interruption,
    rerun with the same ``staging_dir``; only retained rows are ever staged there.

    The tables must be in a database or the catalog, because a folder table keeps its old data
    files instead of deleting them.
    """
    if is_folder(location):
        raise ValueError(
            "a table in a folder keeps its earlier files, so it cannot be purged"
        )
    targets = {
        name: open_target(spark, location, name, INPUT_SCHEMAS[name], in_place=True)
        for name in PURGE_ORDER
    }
    for name, target in targets.items():
        resume_refresh(spark, f"{staging_dir}/{name}", target)
    deleted_claims = DeletedClaims(
        {name: read_raw_table(spark, location, name) for name in PURGE_ORDER}
    )

    def read_with_owner(name: str) -> DataFrame:
        return deleted_claims.with_owner(name, read_raw_table(spark, location, name))

    def count_rows_by_owner(output_col: str) -> DataFrame:
        owner_dfs = (
            read_with_owner(name).select(F.lit(name), "owner") for name in PURGE_ORDER
        )
        owners = reduce(DataFrame.union, owner_dfs).toDF(*_PURGE_REPORT_KEY)
        return materialize(
            owners.groupBy(*_PURGE_REPORT_KEY).agg(F.count("*").alias(output_col))
        )

    counts_before = count_rows_by_owner("rows_before")
    affected_tables = (
        counts_before.dropna().select("table_name").distinct().take(len(PURGE_ORDER))
    )
    for name, target in targets.items():
        if (name,) in affected_tables:
            retained = read_with_owner(name).where(F.isnull("owner")).drop("owner")
            full_refresh(retained, target, f"{staging_dir}/{name}", allow_empty=True)

    report = spark.range(1).select(
        F.explode(F.lit(list(PURGE_ORDER))).alias("table_name")
    )
    for counts in (counts_before, count_rows_by_owner("rows_after")):
        report = report.unionByName(counts, allowMissingColumns=True)
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    ]
    return report.groupBy(*_PURGE_REPORT_KEY).agg(*totals)
