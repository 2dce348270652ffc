"""Process letter requests and queue their emails as the requests arrive.

Claims, vehicles and coverages are joined once and kept in streaming state keyed by claim number, so
the cost of a batch is independent of the number of claims. After those tables are refreshed, call
``LetterRequestProcessor.refresh`` or restart the job; both propagate only the changed claims. A
restarted job skips reading the source files if they are unchanged.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimpost.operators.joins import anti_join
from claimpost.operators.ranking import get_latest_rows
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.outbox import Outbox, has_email_address
from claimpost.plans.letters.rendering import (
    Template,
    build_claim_contexts,
    render_letter_columns,
    read_templates,
)
from claimpost.plans.letters.routing import (
    OK,
    deduplicate_requests,
    claim_number_key,
    route,
    is_email_request,
)
from claimpost.schemas import LOCAL_TIME, LONG, STRING, schema_of
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.streams import backfill_stream
from claimpost.sources.tables import get_source_fingerprint, read_table
from claimpost.sources.workspace import make_unique_path
from claimpost.streaming.runner import start_synchronized_streams
from claimpost.streaming.state import StateTable

RESPONSES_SCHEMA = schema_of(
    request_id=LONG,
    requested_at=LOCAL_TIME,
    letter_type=STRING,
    claim_id=LONG,
    status=STRING,
    subject=STRING,
    body=STRING,
)


class LetterRequestProcessor:
    """Routes requests and renders letters for one stream from claim contexts staged at ``path``."""

    def __init__(
        self,
        book: Book,
        templates: Sequence[Template],
        path: str,
        edition: str | None = None,
    ):
        # The state holds a block of lines per template, so order must be stable across restarts.
        self._templates = sorted(templates, key=lambda template: template.letter_type)
        self._files = StateTable(
            self._files_by_number(book), "number_key", path, edition
        )

    def refresh(self, book: Book) -> None:
        """Use the claim data in ``book`` for subsequent requests, without stopping the stream."""
        self._files.refresh(self._files_by_number(book))

    def files_for(self, requests: DataFrame) -> DataFrame:
        """Return a stream of the claim contexts needed by each batch of ``requests``."""
        return self._files.rows_for(requests.select(claim_number_key()))

    def answer(self, requests: DataFrame, claim_contexts: DataFrame) -> DataFrame:
        """Route a batch of requests against ``claim_contexts`` and render their letters."""
        index = claim_contexts.select(
            "number_key", "claim_id", F.struct("*").alias("file")
        )
        routed = route(requests, index).drop("claim_number", "number_key", "claim_id")
        return routed.select("*", "file.*").select(
            "*", *render_letter_columns(self._templates)
        )

    def _files_by_number(self, book: Book) -> DataFrame:
        latest_claims = get_latest_rows(
            book.claims.select("*", claim_number_key()), ["number_key"], ["claim_id"]
        )
        return build_claim_contexts(
            replace(book, claims=latest_claims), self._templates
        )


def start_letter_responses(
    requests: DataFrame,
    processor: LetterRequestProcessor,
    responses: FolderTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends exactly one letter or rejection per request to ``responses``."""

    def write_responses(label: str, new: DataFrame, files: DataFrame) -> None:
        responses.append(
            processor.answer(new, files).select(*RESPONSES_SCHEMA.names), label
        )

    projected_requests = requests.select(
        "request_id", "requested_at", "claim_number", "letter_type"
    )
    streams = {
        "new": deduplicate_requests(projected_requests),
        "files": processor.files_for(projected_requests),
    }
    return start_synchronized_streams(streams, write_responses, responses, interval)


def start_email_queueing(
    requests: DataFrame,
    processor: LetterRequestProcessor,
    outbox: Outbox,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that queues exactly one message per valid email request.

    Requests already in the outbox at startup, from any writer, are also loaded into state.
    """

    def enqueue_emails(
        label: str, new: DataFrame, files: DataFrame, queued: DataFrame
    ) -> None:
        pending = anti_join(new, queued, ["request_id"])
        outbox.add_once(
            processor.answer(pending, files).where(F.col("status") == OK), label
        )

    email_requests = requests.where(is_email_request() & has_email_address())
    projected_requests = email_requests.select(
        "request_id", "recipient", "claim_number", "letter_type"
    )
    queued_ids = outbox.table.read().select("request_id").distinct()
    # The stream deduplicates its own requests, so only external writes require a refresh.
    outbox_version = str(outbox.table.last_unlabelled_write())
    queued_lookup = StateTable(
        queued_ids, "request_id", outbox.table.folder / "_stream/queued", outbox_version
    )
    streams = {
        "new": deduplicate_requests(projected_requests),
        "files": processor.files_for(projected_requests),
        "queued": queued_lookup.rows_for(projected_requests),
    }
    return start_synchronized_streams(streams, enqueue_emails, outbox.table, interval)


def request_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the requests as a stream and return one response per request.

    A response contains the request's ``status`` and, if that is ``ok``, the rendered letter.
    """
    out_dir = out_dir or make_unique_path(spark, "request-stream")
    responses = FolderTable.ensure(spark, f"{out_dir}/answers", RESPONSES_SCHEMA)
    requests = backfill_stream(spark, data_dir, "letter_requests", out_dir)
    start_letter_responses(
        requests, _create_request_processor(spark, data_dir, responses), responses
    ).awaitTermination()
    return responses.read()


def email_outbox_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the streaming version of ``email_outbox`` and return all messages it has queued."""
    out_dir = out_dir or make_unique_path(spark, "outbox-stream")
    outbox = Outbox(f"{out_dir}/outbox", read_table(spark, data_dir, "queued_emails"))
    requests = backfill_stream(spark, data_dir, "letter_requests", out_dir)
    start_email_queueing(
        requests, _create_request_processor(spark, data_dir, outbox.table), outbox
    ).awaitTermination()
    return outbox.messages()


def _create_request_processor(
    spark: SparkSession, data_dir: str, sink: FolderTable
) -> LetterRequestProcessor:
    fingerprint = get_source_fingerprint(
        spark, data_dir, "claims", "vehicles", "coverages", "letter_templates"
    )
    book = Book.read(spark, data_dir)
    templates = read_templates(spark, data_dir)
    return LetterRequestProcessor(
        book, templates, sink.folder / "_stream/claim_files", fingerprint
    )
