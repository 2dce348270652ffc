"""Send outbox messages through a mail service, with retries and a ledger of every result.

Sending is irreversible, and a task or the whole job may fail at any time. Messages are therefore
sent in small chunks, each with a write-ahead journal in shared storage that marks them
``unconfirmed`` before sending and records their receipts afterwards. A retried task or resumed run
recovers from the journals, so only the in-flight chunk can have an unknown outcome. Its messages
are resent only if the service deduplicates; otherwise they stay ``unconfirmed`` for manual review.
``deferred`` messages are retried by the next run; ``sent`` and ``refused`` are terminal states.
"""

import json
import math
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from claimpost.plans.letters.book import Book
from claimpost.plans.letters.outbox import MESSAGE_COLUMNS, Outbox, queue_emails
from claimpost.plans.letters.rendering import read_templates
from claimpost.schemas import INT, LONG, STRING, schema_of
from claimpost.sources.files import Folder, NewFolder, TaskFolder
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.mail import (
    DEFERRED,
    REFUSED,
    SENT,
    UNCONFIRMED,
    Mail,
    MailService,
    Receipt,
    SpoolFolder,
)
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import (
    make_unique_name,
    make_unique_path,
    write_and_count,
)

LEDGER_SCHEMA = schema_of(
    request_id=LONG,
    recipient=STRING,
    claim_id=LONG,
    letter_type=STRING,
    result=STRING,
    attempts=INT,
    detail=STRING,
)

# Allow one bare address, with no display name, list or line break, to prevent header injection.
_EMAIL_PATTERN = re.compile(r"[\w.!#$%&'*+/=?^`{|}~-]+@[\w-]+(\.[\w-]+)*", re.ASCII)

# Marker files, written after a run's chunks are stored and after its results are in the ledger.
_PLANNED, _ENTERED = "_PLANNED", "_ENTERED"

_INTERRUPTED_RECEIPT = Receipt(UNCONFIRMED, "its task broke off")


@dataclass(frozen=True)
class Dispatcher:
    """Sends messages, retrying failed attempts with exponential backoff.

    ``max_failures`` acts as a circuit breaker: after that many consecutive messages fail, a task
    assumes the service is down and defers its remaining messages to the next run.

    A lane is a partition of messages that one task sorts into chunks. Each connection gets enough
    lanes to keep them at about ``lane_size`` messages or fewer.
    """

    service: MailService
    sender: str = "letters@claims.invalid"
    connections: int = 8
    max_attempts: int = 4
    first_wait_seconds: float = 1.0
    max_failures: int = 5
    chunk_size: int = 10
    lane_size: int = 25_000

    def dispatch(self, messages: DataFrame, ledger_path: str) -> DataFrame:
        """Resume any interrupted runs, send pending messages, and return the whole ledger."""
        spark = messages.sparkSession
        speculation_enabled = (
            spark.conf.get("spark.speculation", "false").lower() == "true"
        )
        if speculation_enabled and not self.service.deduplicates:
            raise ValueError(
                "turn off spark.speculation: two tasks could send the same message"
            )
        ledger = FolderTable.ensure(
            spark, ledger_path, LEDGER_SCHEMA, key=["request_id"]
        )
        runs = Folder(spark, ledger.folder / "_runs")
        for name in runs.names():
            if runs.contains(f"{name}/{_PLANNED}") and not runs.contains(
                f"{name}/{_ENTERED}"
            ):
                self._carry_out(runs, name, ledger)

        name = make_unique_name("run")
        chunks_folder = NewFolder(spark, runs / f"{name}/chunks")
        if write_and_count(self._due_chunks(messages, ledger), chunks_folder):
            runs.write_text(f"{name}/{_PLANNED}")
            self._carry_out(runs, name, ledger)
        chunks_folder.remove()
        return ledger.read()

    @property
    def _retried(self) -> list[str]:
        return [DEFERRED, UNCONFIRMED] if self.service.deduplicates else [DEFERRED]

    def _due_chunks(self, messages: DataFrame, ledger: FolderTable) -> DataFrame:
        """Group pending ``messages`` into one row per chunk, in partitions of bounded size."""
        partitions_per_connection = math.ceil(
            messages.count() / (self.connections * self.lane_size)
        )
        num_partitions = self.connections * max(partitions_per_connection, 1)
        previous_results = ledger.read().select("request_id", "result", "attempts")
        row_index = (
            F.row_number().over(Window.partitionBy("lane").orderBy("request_id")) - 1
        )
        message = F.struct(*MESSAGE_COLUMNS, F.zeroifnull("attempts").alias("attempts"))
        return (
            messages.join(previous_results, "request_id", "left")
            .where(F.col("result").isNull() | F.col("result").isin(self._retried))
            .withColumn("lane", F.pmod(F.hash("request_id"), F.lit(num_partitions)))
            .repartitionById(num_partitions, "lane")
            .withColumn("number", F.floor(row_index / self.chunk_size))
            .groupBy("lane", "number")
            .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        )

    def _carry_out(self, runs: Folder, name: str, ledger: FolderTable) -> None:
        run_folder = Folder(ledger.spark, runs / name)
        chunks = ledger.spark.read.parquet(run_folder / "chunks").coalesce(
            self.connections
        )
        ledger.upsert(
            chunks.mapInArrow(
                partial(self._send_chunks, run_folder.uri), LEDGER_SCHEMA
            ),
            name,
        )
        run_folder.write_text(_ENTERED)

    def _send_chunks(
        self, uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        folder, failures = TaskFolder(uri), 0
        with closing(self.service):
            for batch in batches:
                entries = []
                for chunk in batch.to_pylist():
                    journal = _Journal(
                        folder, f"journal/{chunk['lane']}/{chunk['number']}.json"
                    )
                    failures = self._send_chunk(chunk["messages"], journal, failures)
                    entries += [
                        message | journal.entry(message)
                        for message in chunk["messages"]
                    ]
                yield pa.RecordBatch.from_pylist(
                    entries, to_arrow_schema(LEDGER_SCHEMA)
                )

    def _send_chunk(
        self, messages: list[dict], journal: "_Journal", failures: int
    ) -> int:
        """Send the chunk's pending messages and return the updated consecutive failure count."""
        pending_results = (None, UNCONFIRMED) if self.service.deduplicates else (None,)
        pending = [
            message
            for message in messages
            if journal.entry(message).get("result") in pending_results
        ]
        journal.save(about_to_send=pending)
        try:
            for message in pending:
                if failures >= self.max_failures:
                    journal.note(
                        message, Receipt(DEFERRED, "the service seems to be down"), 0
                    )
                    continue
                journal.note(message, _INTERRUPTED_RECEIPT, 0)
                receipt, attempts = self._send(message)
                journal.note(message, receipt, attempts)
                failures = 0 if receipt.result in (SENT, REFUSED) else failures + 1
        finally:
            journal.save()
        return failures

    def _send(self, message: dict) -> tuple[Receipt, int]:
        """Validate and send a message with retries. Return the last receipt and attempt count."""
        recipient = message["recipient"].strip()
        if not _EMAIL_PATTERN.fullmatch(recipient):
            return Receipt(REFUSED, "not a mail address"), 0
        if message["body"] is None:
            return Receipt(REFUSED, "there is no template for the letter"), 0

        idempotency_key = f"letter-{message['request_id']}"
        mail = Mail(
            idempotency_key, self.sender, recipient, message["subject"], message["body"]
        )
        receipt, attempts = self.service.send(mail), 1
        while receipt.result in self._retried and attempts < self.max_attempts:
            time.sleep(self.first_wait_seconds * 2 ** (attempts - 1))
            receipt = self.service.send(mail)
            attempts = attempts + 1
        return receipt, attempts


class _Journal:
    """The delivery status of one chunk's messages, persisted to a file to survive task failure."""

    def __init__(self, folder: TaskFolder, name: str):
        self._folder, self._name = folder, name
        try:
            with folder.open(name) as file:
                self._entries = json.loads(file.read())
        except FileNotFoundError:
            self._entries = {}

    def entry(self, message: dict) -> dict:
        return self._entries.get(str(message["request_id"]), {})

    def note(self, message: dict, receipt: Receipt, attempts: int) -> None:
        total_attempts = {"attempts": message["attempts"] + attempts}
        self._entries[str(message["request_id"])] = receipt._asdict() | total_attempts

    def save(self, about_to_send: Sequence[dict] = ()) -> None:
        unconfirmed = {
            str(message["request_id"]): _INTERRUPTED_RECEIPT._asdict()
            for message in about_to_send
        }
        self._folder.put(self._name, json.dumps(self._entries | unconfirmed).encode())


def email_dispatch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dispatcher: Dispatcher | None = None,
) -> DataFrame:
    """Queue pending emails and deliver each one once, by default to a spool folder."""
    out_dir = out_dir or make_unique_path(spark, "email")
    requests, queued_emails = read_tables(
        spark, data_dir, "letter_requests", "queued_emails"
    )
    outbox = Outbox(f"{out_dir}/outbox", queued_emails)
    queue_emails(
        outbox, requests, Book.read(spark, data_dir), read_templates(spark, data_dir)
    )
    dispatcher = dispatcher or Dispatcher(
        SpoolFolder(Folder(spark, f"{out_dir}/spool").uri),
        connections=spark.sparkContext.defaultParallelism,
    )
    return dispatcher.dispatch(outbox.messages(), f"{out_dir}/ledger")
