"""Streaming lookup tables backed by Spark's keyed state.

A stream-static join rereads the static table for every micro-batch. Here, the table is instead
streamed once into the state of an aggregation on its key. Each batch sends its lookup keys to the
same aggregation, and in update mode Spark emits the state for only those keys. This costs one
RocksDB point lookup per distinct key, regardless of table size, and partial aggregation reduces a
hot key to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpost.schemas import LONG, schema_of
from claimpost.sources.files import Folder
from claimpost.sources.streams import StagingFolder


class StateTable:
    """A lookup table with one row per ``key``, loaded into state from a changelog at ``path``.

    It is initialized from ``rows``. Any data left at ``path`` by a previous run is refreshed.
    """

    def __init__(
        self, rows: DataFrame, key: str, path: str, edition: str | None = None
    ):
        self.key = key
        entry_schema = schema_of(
            key=rows.schema[key].dataType, version=LONG, row=rows.schema
        )
        self._entries = StagingFolder(rows.sparkSession, path, entry_schema)
        self._editions = Folder(rows.sparkSession, f"{path}/_editions")
        self.refresh(rows, edition)

    def refresh(self, rows: DataFrame, edition: str | None = None) -> None:
        """Replace the table's contents with ``rows``, effective from a running stream's next batch.

        Only inserted, updated and deleted keys are propagated. If ``edition`` (the source version)
        matches that of the last refresh, ``rows`` is not read. An interrupted refresh is completed
        by the next one. Rows with a null key are dropped, because they cannot be looked up.
        """
        markers = self._editions.names()
        if edition and markers and markers[-1].partition(".")[2] == edition:
            return
        self._editions.write_text(start_marker := f"{len(markers):010d}")
        self._entries.append(self._changes(rows))
        if edition:
            self._editions.write_text(f"{start_marker}.{edition}")

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return a stream of the rows that match each micro-batch of ``keys``.

        After a refresh, it also emits the changed rows for any previously requested keys.
        """
        lookups = keys.select(
            F.col(self.key).alias("key"), F.lit(True).alias("asked")
        ).dropna()
        state = (
            self._entries.stream()
            .unionByName(lookups, allowMissingColumns=True)
            .groupBy("key")
            .agg(F.max_by("row", "version").alias("row"), F.max("asked").alias("asked"))
        )
        return state.where(F.col("asked") & F.isnotnull("row")).select("row.*")

    def _changes(self, rows: DataFrame) -> DataFrame:
        incoming = rows.select(
            F.col(self.key).alias("key"), F.struct("*").alias("row")
        ).dropna()
        if self._entries.is_new():
            return incoming.withColumn("version", F.lit(1))
        by_key = self._entries.read().groupBy("key")
        stored = by_key.agg(
            F.max("version").alias("last"), F.max_by("row", "version").alias("was")
        )
        changed = incoming.join(stored, "key", "full").where(
            ~F.equal_null("row", "was")
        )
        return changed.select(
            "key", (F.coalesce("last", F.lit(0)) + 1).alias("version"), "row"
        )
