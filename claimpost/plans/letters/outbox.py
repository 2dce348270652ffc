"""Idempotent email outbox with one message per valid request. This module does not send mail."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.operators.joins import force_shuffle_join, anti_join
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.rendering import (
    Template,
    build_claim_contexts,
    read_templates,
    with_letters,
)
from claimpost.plans.letters.routing import get_accepted_requests, is_email_request
from claimpost.schemas import LONG, STRING
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import make_unique_path, materialize_and_count

LETTER_COLUMNS = {
    "claim_id": LONG,
    "letter_type": STRING,
    "subject": STRING,
    "body": STRING,
}
MESSAGE_COLUMNS = ("request_id", "recipient", *LETTER_COLUMNS)
ENVELOPE_COLUMNS = ("request_id", "recipient", "claim_id", "letter_type")


def has_email_address() -> Column:
    """Return whether ``recipient`` contains an ``@``, or false if it is null."""
    return F.coalesce(F.col("recipient").contains("@"), F.lit(False))


class Outbox:
    """A table of queued messages, seeded with ``existing_entries`` that have no letter content."""

    def __init__(self, path: str, existing_entries: DataFrame):
        null_letter_cols = {
            name: F.lit(None).cast(dtype) for name, dtype in LETTER_COLUMNS.items()
        }
        entries = existing_entries.withColumns(null_letter_cols)
        self.table = FolderTable.starting_with(entries, path)

    def not_queued(self, requests: DataFrame) -> DataFrame:
        """Return unqueued requests, using a shuffle join because the outbox grows without bound."""
        return anti_join(
            requests, force_shuffle_join(self.table.read()), ["request_id"]
        )

    def add(self, messages: DataFrame) -> DataFrame:
        """Append messages atomically and return the stored rows."""
        return self.table.rows_of(self.table.append(_entries(messages))).select(
            *MESSAGE_COLUMNS
        )

    def add_once(self, messages: DataFrame, batch_label: str) -> None:
        """Append a streaming micro-batch unless ``batch_label`` has already been committed."""
        self.table.append(_entries(messages), batch_label)

    def messages(self) -> DataFrame:
        """Return all queued messages, excluding the seed entries."""
        return (
            self.table.read()
            .where(F.col("claim_id").isNotNull())
            .select(*MESSAGE_COLUMNS)
        )


def queue_emails(
    outbox: Outbox, requests: DataFrame, book: Book, templates: Sequence[Template]
) -> DataFrame:
    """Queue the valid email requests that are not queued yet, and return their messages."""
    emails = outbox.not_queued(requests.where(is_email_request() & has_email_address()))
    accepted = get_accepted_requests(emails, book.claims)
    pending, count = materialize_and_count(accepted.select(*ENVELOPE_COLUMNS))
    return outbox.add(
        with_letters(
            pending,
            build_claim_contexts(book.only(pending, count), templates),
            templates,
        )
    )


def email_outbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue the letters requested for email delivery and return the new messages.

    A valid request has a known claim, a known letter type and an ``@`` in its recipient. Requests
    already in the outbox are skipped, so reruns are idempotent.
    """
    requests, existing_entries = read_tables(
        spark, data_dir, "letter_requests", "queued_emails"
    )
    outbox = Outbox(
        f"{out_dir or make_unique_path(spark, 'email')}/outbox", existing_entries
    )
    book = Book.read(spark, data_dir)
    return queue_emails(outbox, requests, book, read_templates(spark, data_dir))


def _entries(messages: DataFrame) -> DataFrame:
    return messages.select(*MESSAGE_COLUMNS, F.localtimestamp().alias("queued_at"))
