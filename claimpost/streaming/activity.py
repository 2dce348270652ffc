"""Streaming request metrics. Late requests update earlier results instead of being dropped."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimpost.functions.times import (
    MICROSECOND,
    hour_start,
    time_bucket_start,
    time_bucket,
)
from claimpost.plans.letters.routing import OK, deduplicate_requests, route
from claimpost.schemas import BOOLEAN, LOCAL_TIME, LONG, STRING, schema_of
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.streams import StagingFolder, backfill_stream
from claimpost.sources.tables import get_source_fingerprint, read_table
from claimpost.sources.workspace import make_unique_path
from claimpost.streaming.routing import ClaimNumberLookup
from claimpost.streaming.runner import start_synchronized_streams, start_upserts

LATE_AFTER = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)

HOURLY_COUNTS_SCHEMA = schema_of(
    hour_start=LOCAL_TIME,
    letter_type=STRING,
    request_count=LONG,
    rejected_count=LONG,
    late_count=LONG,
)
SESSIONS_SCHEMA = schema_of(
    adjuster_id=LONG, first_at=LOCAL_TIME, last_at=LOCAL_TIME, request_count=LONG
)

_ROUTED_SCHEMA = schema_of(
    request_id=LONG,
    requested_at=LOCAL_TIME,
    received_at=LOCAL_TIME,
    letter_type=STRING,
    status=STRING,
)
# Timestamps are microsecond integers internally, because pandas cannot represent every date.
_PARTIAL_SESSIONS_SCHEMA = schema_of(**dict.fromkeys(SESSIONS_SCHEMA.names, LONG))
_SESSION_UPDATES_SCHEMA = schema_of(
    **dict.fromkeys(SESSIONS_SCHEMA.names, LONG), is_gone=BOOLEAN
)
_SPAN_COLUMNS = ["first_at", "last_at", "request_count"]


def count_by_hour(routed: DataFrame) -> DataFrame:
    """Count requests, rejections and late arrivals by hour and letter type (batch or streaming)."""
    requested_at = F.col("requested_at")
    return routed.groupBy(
        hour_start(requested_at).alias("hour_start"), "letter_type"
    ).agg(
        F.count("*").alias("request_count"),
        F.count_if(F.col("status") != OK).alias("rejected_count"),
        F.count_if(F.col("received_at") - requested_at > LATE_AFTER).alias(
            "late_count"
        ),
    )


class HourlyCounts:
    """The hourly counts table at ``path`` and the two streaming queries that maintain it.

    One query assigns each request a status, and the other counts the routed requests. Both use
    stateful aggregations, which Spark cannot chain in one query without dropping late rows.
    """

    def __init__(self, path: str, claims: DataFrame, edition: str | None = None):
        spark = claims.sparkSession
        key = ["hour_start", "letter_type"]
        self.table = FolderTable.ensure(spark, path, HOURLY_COUNTS_SCHEMA, key=key)
        self.numbers = ClaimNumberLookup(claims, f"{path}/_stream/numbers", edition)
        self._routed = StagingFolder(spark, f"{path}/_stream/routed", _ROUTED_SCHEMA)

    def start_routing(
        self, requests: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def route_batch(_label: str, asked: DataFrame, index: DataFrame) -> None:
            self._routed.append(route(asked, index).select(*_ROUTED_SCHEMA.names))

        projected_requests = requests.drop("recipient", "delivery", "adjuster_id")
        streams = {
            "asked": projected_requests,
            "index": self.numbers.index_for(projected_requests),
        }
        return start_synchronized_streams(streams, route_batch, self._routed, interval)

    def start_counting(self, interval: str | None = None) -> StreamingQuery:
        counts = count_by_hour(deduplicate_requests(self._routed.stream()))
        return start_upserts(counts, self.table, interval)


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Stream each batch's new and updated sessions, plus deleted ones flagged with ``is_gone``.

    The state holds each adjuster's sessions, at 24 bytes each and at most 48 per day. Each task
    pre-aggregates its requests into half-hour buckets, so even a service account shuffles few rows.
    """
    event_time = F.col("requested_at")
    events = deduplicate_requests(
        requests.select("request_id", "adjuster_id", event_time).dropna()
    ).select(
        "adjuster_id",
        time_bucket(event_time, SESSION_GAP).alias("slot"),
        time_bucket(event_time, MICROSECOND).alias("time"),
    )
    by_adjuster = events.mapInArrow(
        _preaggregate_requests, _PARTIAL_SESSIONS_SCHEMA
    ).groupBy("adjuster_id")
    updates = by_adjuster.applyInPandasWithState(
        _update_session_state,
        _SESSION_UPDATES_SCHEMA,
        "sessions binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates.withColumns(
        {
            name: time_bucket_start(F.col(name), MICROSECOND)
            for name in ("first_at", "last_at")
        }
    )


def start_sessions(
    requests: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the sessions table at ``path``, writing only changes."""
    spark = requests.sparkSession
    key = ["adjuster_id", "first_at"]
    table = FolderTable.ensure(spark, path, SESSIONS_SCHEMA, key=key)

    def upsert_sessions(label: str, updates: DataFrame) -> None:
        upserts = updates.where(~F.col("is_gone")).drop("is_gone")
        table.upsert(upserts, label, delete=updates.where("is_gone"))

    return start_synchronized_streams(
        {"updates": sessionize_requests(requests)}, upsert_sessions, table, interval
    )


def hourly_request_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream requests into a dashboard table of counts by hour and letter type, and return it."""
    out_dir = out_dir or make_unique_path(spark, "hourly-counts")
    fingerprint = get_source_fingerprint(spark, data_dir, "claims")
    claims = read_table(spark, data_dir, "claims")
    counts = HourlyCounts(f"{out_dir}/hourly_counts", claims, fingerprint)
    requests = backfill_stream(spark, data_dir, "letter_requests", out_dir)
    counts.start_routing(requests).awaitTermination()
    counts.start_counting().awaitTermination()
    return counts.table.read()


def adjuster_sessions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the stream of letter requests by adjuster and return the sessions.

    A gap of more than 30 minutes ends a session, and a late request can merge two sessions.
    """
    out_dir = out_dir or make_unique_path(spark, "sessions")
    path = f"{out_dir}/sessions"
    requests = backfill_stream(spark, data_dir, "letter_requests", out_dir)
    start_sessions(requests, path).awaitTermination()
    return FolderTable(spark, path).read()


def _preaggregate_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate by adjuster and bucket. Buckets are one gap wide, so none spans two sessions."""
    for batch in batches:
        buckets = pa.table(batch).group_by(["adjuster_id", "slot"], use_threads=False)
        partial_sessions = buckets.aggregate(
            [("time", "min"), ("time", "max"), ("time", "count")]
        )
        yield from partial_sessions.drop_columns("slot").rename_columns(
            _PARTIAL_SESSIONS_SCHEMA.names
        ).to_batches()


def _update_session_state(
    key: tuple[int], pieces: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_SPAN_COLUMNS)
    )
    merged = previous
    for partial_sessions in pieces:
        merged = _merge_spans(
            np.vstack([merged, partial_sessions[_SPAN_COLUMNS].to_numpy("<i8")])
        )
    state.update((merged.tobytes(),))

    # Sessions change only by gaining requests, so comparing start times and counts is sufficient.
    _, old_idx, new_idx = np.intersect1d(
        previous[:, 0], merged[:, 0], return_indices=True
    )
    changed = np.delete(
        merged, new_idx[previous[old_idx, 2] == merged[new_idx, 2]], axis=0
    )
    updates = pd.DataFrame(
        np.vstack([changed, np.delete(previous, old_idx, axis=0)]),
        columns=_SPAN_COLUMNS,
    )
    yield updates.assign(adjuster_id=key[0], is_gone=updates.index >= len(changed))


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge ``(start, end, count)`` intervals that are at most ``SESSION_GAP`` apart."""
    starts, ends, counts = spans[np.argsort(spans[:, 0])].T
    gaps = starts[1:] - np.maximum.accumulate(ends)[:-1]
    offsets = np.append(0, np.flatnonzero(gaps > SESSION_GAP // MICROSECOND) + 1)
    return np.column_stack(
        [
            starts[offsets],
            np.maximum.reduceat(ends, offsets),
            np.add.reduceat(counts, offsets),
        ]
    )
