"""Start streaming queries whose micro-batches update tables exactly once.

Spark replays the last batch after a restart, so each batch has a label that tables use as an
idempotency key. No job sets a watermark, because late requests must never be dropped. State
therefore grows with the number of keys and is stored on disk in RocksDB rather than on the heap.
It holds all the history a batch needs, so no batch reads the tables it writes to.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimpost.session import default_settings
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.streams import StagingFolder
from claimpost.sources.workspace import materialized

BatchHandler = Callable[[DataFrame, str], object]
Sink = FolderTable | StagingFolder

# Compact a table after this many batch writes to keep reads cheap.
COMPACT_AFTER_BATCHES = 100

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates 4 MB of disk, regardless of its size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


def start_batches(
    stream: DataFrame,
    handle: BatchHandler,
    sinks: Sequence[Sink],
    interval: str | None = None,
    *,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``handle(batch, label)`` on each micro-batch's new or updated rows.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it
    stops after processing all available data. The checkpoint is stored inside the first of the
    ``sinks``, because the checkpoint and the output are only valid together.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handle(batch, f"batch-{batch_id}")
        for sink in sinks:
            if isinstance(sink, FolderTable):
                sink.compact(COMPACT_AFTER_BATCHES)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    with default_settings(
        stream.sparkSession, _get_stream_settings(stream.sparkSession)
    ):
        return writer.option(
            "checkpointLocation", sinks[0].folder / "_progress"
        ).start()


def start_upserts(
    stream: DataFrame, table: FolderTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a keyed table."""
    # No label: Spark requires a replayed batch to run in full, and the upsert is idempotent.
    return start_batches(
        stream, lambda batch, _label: table.upsert(batch), [table], interval
    )


def start_synchronized_streams(
    streams: Mapping[str, DataFrame],
    handle: Callable[..., object],
    sink: Sink,
    interval: str | None = None,
) -> StreamingQuery:
    """Run several streams as one query, calling ``handle(label, name=df, ...)`` for each batch.

    Each batch is materialized first, so the handler can read it repeatedly and its joins can use
    adaptive query execution, which Spark disables in stateful streams.
    """
    wrapped = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)

    def dispatch_batch(batch: DataFrame, label: str) -> None:
        with materialized(combined.sparkSession, batch) as (df, row_count):
            if row_count:
                by_stream = {
                    name: df.dropna(subset=name).select(f"{name}.*") for name in streams
                }
                handle(label, **by_stream)

    return start_batches(combined, dispatch_batch, [sink], interval)


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings a query captures at startup. Session settings take precedence."""
    settings = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition has its own state store, so the default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
