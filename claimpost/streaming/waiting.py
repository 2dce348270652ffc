"""Buffer requests for unsynced claims until the claim arrives on the change stream.

Either stream can lag the other by any amount, so both sides are buffered in keyed state. The first
query stages requests for unknown claims, along with changes that set a new earliest arrival for a
claim number. The second joins the two streams, resolving a request once when it is staged and again
when its claim number arrives. Until its claim is found, a request is stored as ``waiting`` with its
deadline in ``closed_at``; expiry is evaluated at read time.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimpost.plans.letters.routing import UNKNOWN_CLAIM, claim_number_key, route
from claimpost.schemas import LOCAL_TIME, LONG, STRING, schema_of
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.streams import StagingFolder, backfill_stream
from claimpost.sources.tables import get_source_fingerprint, read_table
from claimpost.sources.workspace import make_unique_path
from claimpost.streaming.routing import ClaimNumberLookup
from claimpost.streaming.runner import start_batches, start_synchronized_streams

MAX_WAIT = timedelta(hours=24)

# Number of salts used to spread one claim number's requests across state partitions.
_NUM_SALTS = 8

_ARRIVAL_SCHEMA = schema_of(received_at=LOCAL_TIME, change_id=LONG, claim_id=LONG)
_PENDING_REQUEST_FIELDS = {
    "request_id": LONG,
    "number_key": STRING,
    "received_at": LOCAL_TIME,
}
_DECISIONS_SCHEMA = schema_of(
    request_id=LONG, outcome=STRING, claim_id=LONG, change_id=LONG, closed_at=LOCAL_TIME
)


def track_earliest_arrivals(changes: DataFrame) -> DataFrame:
    """Emit a claim number's earliest ``arrival`` whenever a micro-batch sets a new minimum.

    Later changes are irrelevant: if the earliest misses a request's deadline, they all do.
    """
    # The timestamp is constant within a micro-batch and stays the same on replay.
    batch_time = F.current_timestamp()
    event = F.struct(
        F.struct(*_ARRIVAL_SCHEMA.names).alias("arrival"),
        batch_time.alias("batch_time"),
    )
    events = changes.where(~F.col("is_deleted")).select(
        claim_number_key(), event.alias("seen")
    )
    earliest = events.dropna().groupBy("number_key").agg(F.min("seen").alias("first"))
    return earliest.where(F.col("first.batch_time") == batch_time).select(
        "number_key", "first.arrival"
    )


def resolve_request_outcomes(candidates: DataFrame) -> DataFrame:
    """Mark each request ``found`` if its earliest ``arrival`` is on time, else ``waiting``."""
    deadline = F.col("received_at") + MAX_WAIT
    is_on_time = F.col("arrival.received_at") <= deadline
    earliest = candidates.groupBy("request_id", "received_at").agg(
        F.min("arrival").alias("arrival")
    )
    return earliest.select(
        "request_id",
        F.when(is_on_time, "found").otherwise("waiting").alias("outcome"),
        F.when(is_on_time, F.col("arrival.claim_id")).alias("claim_id"),
        F.when(is_on_time, F.col("arrival.change_id")).alias("change_id"),
        F.when(is_on_time, F.greatest("received_at", "arrival.received_at"))
        .otherwise(deadline)
        .alias("closed_at"),
    )


class PendingRequestStore:
    """Storage under ``out_dir`` for requests whose claim is missing from ``claims``."""

    def __init__(self, out_dir: str, claims: DataFrame, edition: str | None = None):
        spark = claims.sparkSession
        path = f"{out_dir}/held"
        self.held = FolderTable.ensure(
            spark, path, _DECISIONS_SCHEMA, key=["request_id"]
        )
        self.numbers = ClaimNumberLookup(claims, f"{path}/_stream/numbers", edition)
        staging_schema = schema_of(**_PENDING_REQUEST_FIELDS, arrival=_ARRIVAL_SCHEMA)
        self._admitted = StagingFolder(
            spark, f"{path}/_stream/admitted", staging_schema
        )

    def start_admitting(
        self, requests: DataFrame, changes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Stage unmatched requests and earliest claim arrivals for ``start_deciding``."""

        def stage_batch(
            _label: str, asked: DataFrame, index: DataFrame, arrivals: DataFrame
        ) -> None:
            pending = (
                route(asked, index)
                .where(F.col("status") == UNKNOWN_CLAIM)
                .select(*_PENDING_REQUEST_FIELDS)
            )
            self._admitted.append(
                pending.unionByName(arrivals, allowMissingColumns=True)
            )

        request_stream = requests.select(
            "request_id", "letter_type", "claim_number", "received_at"
        )
        streams = {
            "asked": request_stream,
            "index": self.numbers.index_for(request_stream),
            "arrivals": track_earliest_arrivals(changes),
        }
        return start_synchronized_streams(
            streams, stage_batch, self._admitted, interval
        )

    def start_deciding(self, interval: str | None = None) -> StreamingQuery:
        """Upsert the current outcome of each staged request. Duplicates get the same outcome.

        Most claim numbers have at most one pending request, so each arrival is stored once per
        claim number and replicated only to the salts that have a pending request for it.
        """
        staged = self._admitted.stream()
        salt = F.pmod(F.xxhash64("request_id"), F.lit(_NUM_SALTS))
        pending = staged.dropna(subset="request_id").select(
            *_PENDING_REQUEST_FIELDS, salt.cast("int").alias("salt")
        )
        arrivals = staged.dropna(subset="arrival").select("number_key", "arrival")
        salts_in_use = pending.select("number_key", "salt").dropDuplicates()
        matched = pending.join(
            arrivals.join(salts_in_use, "number_key"), ["number_key", "salt"]
        )
        candidates = pending.unionByName(matched, allowMissingColumns=True)

        def upsert_outcomes(batch: DataFrame, _label: str) -> None:
            self.held.upsert(resolve_request_outcomes(batch))

        return start_batches(
            candidates, upsert_outcomes, [self.held], interval, mode="append"
        )

    def outcomes(self, now: datetime) -> DataFrame:
        """Return each request as ``found``, ``expired`` or ``waiting`` as of local time ``now``."""
        deadline_passed = F.col("closed_at") <= F.lit(now.isoformat()).cast(LOCAL_TIME)
        outcome = F.when((F.col("outcome") == "waiting") & deadline_passed, "expired")
        return self.held.read().withColumn("outcome", F.coalesce(outcome, "outcome"))


def waiting_requests_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify requests for unknown claims that simply arrived before the claim was synced.

    A request is ``found`` if a change with its claim number arrived at most a day after it, and
    ``expired`` otherwise: the job writes its final ``outcomes`` assuming no more data will arrive.
    """
    out_dir = out_dir or make_unique_path(spark, "waiting-requests")
    fingerprint = get_source_fingerprint(spark, data_dir, "claims")
    claims = read_table(spark, data_dir, "claims")
    store = PendingRequestStore(out_dir, claims, fingerprint)
    requests = backfill_stream(spark, data_dir, "letter_requests", out_dir)
    changes = backfill_stream(spark, data_dir, "claim_changes", out_dir)
    store.start_admitting(requests, changes).awaitTermination()
    store.start_deciding().awaitTermination()
    return overwrite_table(store.outcomes(datetime.max), f"{out_dir}/outcomes")
