"""Exact deduplication using a stateful streaming query.

State is stored on disk in RocksDB and never expires. For each digest, it holds the ID and locator
(Parquet file and row index) of the first document seen, but no text. When a digest recurs, both
texts are fetched by locator and compared in full, so a hash collision never merges different texts.

Each incoming document is written exactly once to a ledger, from which duplicate groups are derived.
This module uses only the DataFrame API; no Python runs on the executors.
"""

import re
from collections.abc import Callable
from contextlib import suppress
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimpost.llm.corpus import doc_id, filter_kept_docs, texts_of, text_or_empty
from claimpost.operators.joins import (
    broadcast_if_small,
    lookup_join,
    force_shuffle_join,
)
from claimpost.schemas import LONG, STRING, schema_of
from claimpost.sources.files import Folder, NewFolder
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.streams import ALL_FILES, MAX_FILES_PER_BATCH, read_stream
from claimpost.sources.workspace import make_unique_path, materialized
from claimpost.streaming.runner import start_batches

Digest = Callable[[Column], Column]

# If a batch's digest matches span more files than this, skip file pruning and scan all files.
MAX_NAMED_FILES = 10_000

_LOCATOR_SCHEMA = schema_of(file=STRING, row=LONG)
_LEDGER_SCHEMA = schema_of(
    doc_id=LONG,
    digest=STRING,
    locator=_LOCATOR_SCHEMA,
    first_id=LONG,
    colliding_text=STRING,
)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


class DuplicateLedger:
    """Streaming state and ledger for an append-only document directory, stored in ``work_dir``.

    The ledger has one row per document: ``doc_id``, ``digest``, ``locator``, ``first_id`` (the
    first document seen with that digest) and ``colliding_text``, which is null unless the text
    differs from the first document's. Source files must not be modified or removed while the
    ledger is in use, since locators reference them.
    """

    def __init__(
        self, spark: SparkSession, source: str, work_dir: str, digest: Digest = sha256
    ):
        self._spark = spark
        self._source = source
        self._digest = digest
        source_schema = spark.read.parquet(source).schema
        self._schema = StructType([source_schema["doc_id"], source_schema["text"]])
        self._table = FolderTable.ensure(spark, work_dir, _LEDGER_SCHEMA)

    def start(
        self, interval: str | None = None, files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> StreamingQuery:
        """Start ingesting files added since the last run. Keep polling if ``interval`` is set."""
        stream = read_stream(
            self._spark, self._stream_path(), self._schema, files_per_batch
        )
        new_docs = stream.select(
            self._digest(text_or_empty()).alias("digest"),
            doc_id().alias("doc_id"),
            _row_locator(),
        )
        # A micro-batch's timestamp is fixed, even on replay, so the first-seen document is stable.
        first_seen = (
            new_docs.withColumn("batch_time", F.current_timestamp())
            .groupBy("digest")
            .agg(F.min(F.struct("batch_time", "doc_id", "locator")).alias("first"))
            .select("digest", "first.doc_id", "first.locator")
        )
        combined = new_docs.withColumn("from_state", F.lit(False)).unionByName(
            first_seen.withColumn("from_state", F.lit(True))
        )
        return start_batches(combined, self._enter, [self._table], interval)

    def catch_up(self, files_per_batch: int = ALL_FILES) -> None:
        """Ingest all new files, then stop.

        Defaults to a single batch, since each additional batch would reread earlier files.
        """
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def entries(self) -> DataFrame:
        return self._table.read()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per ledger entry.

        Exactly one row is kept per distinct text: the one with the largest ``doc_id``, or a single
        copy if that row is duplicated. A null ``doc_id`` sorts lowest, and a null text equals the
        empty string. Texts are compared in full regardless of length, other columns are ignored,
        and empty input produces no groups.
        """
        entries = self.entries()
        group_keys = ["digest", "first_id", "colliding_text"]
        groups = entries.groupBy(*group_keys).agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        return lookup_join(
            entries, groups.where(F.col("group_size") > 1), group_keys, null_safe=True
        ).select(
            "doc_id",
            F.coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("locator") == F.col("keeper.locator"), F.lit(True)).alias(
                "kept"
            ),
            "digest",
        )

    def _stream_path(self) -> str:
        """Return the path to stream. Spark requires a glob pattern to stream a single file."""
        if not Folder(self._spark, self._source).is_file():
            return self._source
        return re.sub(r"(.)$", r"[\1]", self._source)

    def _enter(self, batch: DataFrame, label: str) -> None:
        with materialized(self._spark, batch) as (batch_df, _):
            first_seen = batch_df.where("from_state").select(
                "digest",
                F.col("doc_id").alias("first_id"),
                F.col("locator").alias("first_locator"),
            )
            new_docs = lookup_join(
                batch_df.where(~F.col("from_state")), first_seen, ["digest"], "inner"
            )
            with materialized(self._spark, new_docs) as (new_docs, _):
                is_digest_match = F.col("locator") != F.col("first_locator")
                locators = new_docs.where(is_digest_match).select(
                    F.explode(F.array("locator", "first_locator")).alias("locator")
                )
                with (
                    materialized(self._spark, locators.distinct()) as (
                        locators,
                        locator_count,
                    ),
                    materialized(
                        self._spark, self._fetched(locators, locator_count)
                    ) as (texts, _),
                ):
                    matches = _detect_hash_collisions(
                        new_docs.where(is_digest_match), texts
                    )
                    entries = matches.unionByName(
                        new_docs.where(~is_digest_match), allowMissingColumns=True
                    )
                    self._table.append(entries.select(*_LEDGER_SCHEMA.names), label)

    def _fetched(self, wanted: DataFrame, locator_count: int) -> DataFrame:
        """Fetch ``text`` for each ``locator`` in ``wanted``, pruning files if few are needed."""
        source_df = self._spark.read.schema(self._schema).parquet(self._source)
        files = wanted.select("locator.file").distinct().take(MAX_NAMED_FILES + 1)
        if len(files) <= MAX_NAMED_FILES:
            source_df = source_df.where(
                F.col("_metadata.file_path").isin([row.file for row in files])
            )
        source_df = source_df.select(_row_locator(), text_or_empty().alias("text"))
        # Hash the locators to keep the join side small. False positives are never looked up.
        hashes = broadcast_if_small(
            wanted.select(F.xxhash64("locator").alias("hash")), locator_count
        )
        return source_df.join(
            hashes, F.xxhash64("locator") == F.col("hash"), "left_semi"
        )


def find_exact_duplicates(
    spark: SparkSession, source: str, digest: Digest = sha256
) -> DataFrame:
    """Stream a Parquet file or directory once, in place, and return ``DuplicateLedger.groups``."""
    work_dir = NewFolder(spark, make_unique_path(spark, "duplicates"))
    work_dir.remove_at_exit()
    ledger = DuplicateLedger(spark, source, work_dir.path, digest)
    ledger.catch_up()
    return ledger.groups()


def exact_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Return ``DuplicateLedger.groups`` for any DataFrame.

    A plain scan of a Parquet directory is streamed in place. Otherwise, the texts are written to a
    temporary staging directory first.
    """
    spark = docs.sparkSession
    if source_dir := _get_source_dir(docs):
        return find_exact_duplicates(spark, source_dir, digest)
    staging_dir = NewFolder(spark, make_unique_path(spark, "landing"))
    try:
        texts_of(docs).write.mode("append").parquet(staging_dir.path)
        return find_exact_duplicates(spark, staging_dir.path, digest)
    finally:
        staging_dir.remove()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all its columns."""
    keys = {"doc_id": doc_id(), "digest": sha256(text_or_empty())}
    return filter_kept_docs(docs, exact_duplicates(docs), keys)


def _get_source_dir(docs: DataFrame) -> str | None:
    """Return the Parquet directory if ``docs`` is a plain scan of one, otherwise ``None``."""
    if not ((files := docs.inputFiles()) and {"doc_id", "text"} <= set(docs.columns)):
        return None
    spark = docs.sparkSession
    source_dir = unquote(files[0].rpartition("/")[0])
    # sameSemantics requires identical path strings, so try each form of the path.
    for path in (
        source_dir,
        urlparse(source_dir).path,
        Folder(spark, source_dir).qualified_path,
    ):
        with suppress(AnalysisException):
            if spark.read.schema(docs.schema).parquet(path).sameSemantics(docs):
                return path
    return None


def _row_locator() -> Column:
    file = F.col("_metadata.file_path")
    row = F.col("_metadata.row_index")
    return F.struct(file.alias("file"), row.alias("row")).alias("locator")


def _detect_hash_collisions(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``colliding_text``: the row's text, or null if byte-identical to the first-seen text."""
    # Duplicates compress so well that file size underestimates memory use, so avoid a broadcast.
    texts = force_shuffle_join(texts)
    joined = lookup_join(matches, texts, ["locator"])
    joined = lookup_join(
        joined, texts.toDF("first_locator", "first_text"), ["first_locator"]
    )
    is_missing = F.isnull("text") | F.isnull("first_text")
    colliding_text = F.when(
        is_missing, F.raise_error("a file that the ledger points into has changed")
    )
    colliding_text = colliding_text.when(
        F.col("text") != F.col("first_text"), F.col("text")
    )
    return joined.withColumn("colliding_text", colliding_text).drop(
        "text", "first_text"
    )
