"""End-to-end processing of each request into a downloadable letter, queued email or rejection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.operators.joins import (
    lookup_join,
    semi_join,
    force_shuffle_join,
    anti_join,
)
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.outbox import (
    ENVELOPE_COLUMNS,
    LETTER_COLUMNS,
    Outbox,
    has_email_address,
)
from claimpost.plans.letters.rendering import (
    Template,
    build_claim_contexts,
    read_templates,
    with_letters,
)
from claimpost.plans.letters.routing import OK, routed_requests, is_email_request
from claimpost.schemas import LONG, schema_of
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import (
    make_unique_path,
    materialize_and_count,
    materialized,
)

DOWNLOAD = "download"
QUEUED = "queued"
ALREADY_QUEUED = "already_queued"
NO_RECIPIENT = "no_recipient"

_DOWNLOADS_SCHEMA = schema_of(request_id=LONG, **LETTER_COLUMNS)


def decide_outcomes(routed: DataFrame, queued_emails: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each routed request."""
    queued_ids = (
        queued_emails.select("request_id")
        .distinct()
        .withColumn("was_queued", F.lit(True))
    )
    outcome = (
        F.when(F.col("status") != OK, F.col("status"))
        .when(~is_email_request(), DOWNLOAD)
        .when(F.col("was_queued"), ALREADY_QUEUED)
        .when(~has_email_address(), NO_RECIPIENT)
        .otherwise(QUEUED)
    )
    joined = lookup_join(routed, force_shuffle_join(queued_ids), ["request_id"])
    return joined.withColumn("outcome", outcome).drop("was_queued")


def fulfill_requests(
    requests: DataFrame,
    queued_emails: DataFrame,
    book: Book,
    templates: Sequence[Template],
    out_dir: str,
) -> DataFrame:
    """Write the ``rejected``, ``downloads`` and ``outbox`` tables; return each request's result.

    A letter is appended only if its request is not in the target table, so runs are idempotent and
    can restart at any point. Rejections are recomputed, since a missing claim may have arrived.
    """
    spark = requests.sparkSession
    outcome = F.col("outcome")
    classified = decide_outcomes(routed_requests(requests, book.claims), queued_emails)
    classified, count = materialize_and_count(
        classified.select(*ENVELOPE_COLUMNS, "claim_number", outcome)
    )

    rejected = classified.where(~outcome.isin(DOWNLOAD, QUEUED, ALREADY_QUEUED))
    overwrite_table(
        rejected.withColumnRenamed("outcome", "reason"), f"{out_dir}/rejected"
    )

    downloads = FolderTable.ensure(spark, f"{out_dir}/downloads", _DOWNLOADS_SCHEMA)
    outbox = Outbox(f"{out_dir}/outbox", queued_emails)
    to_download = classified.where(outcome == DOWNLOAD)
    to_queue = classified.where(outcome == QUEUED)
    existing = [(DOWNLOAD, downloads.read()), (QUEUED, outbox.messages())]
    letters = [
        (
            outcome_name,
            semi_join(df, classified.where(outcome == outcome_name), ["request_id"]),
        )
        for outcome_name, df in existing
        if not df.isEmpty()
    ]
    filtered_book = book.only(classified.where(outcome.isin(DOWNLOAD, QUEUED)), count)
    with materialized(spark, build_claim_contexts(filtered_book, templates)) as (
        contexts,
        _,
    ):
        pending = anti_join(to_download, downloads.read(), ["request_id"])
        write = downloads.append(
            with_letters(pending, contexts, templates).select(*_DOWNLOADS_SCHEMA.names)
        )
        letters.append((DOWNLOAD, downloads.rows_of(write)))
        pending = outbox.not_queued(to_queue)
        letters.append((QUEUED, outbox.add(with_letters(pending, contexts, templates))))

    # Letters are the widest rows, so union them with the other results instead of joining.
    results = [
        df.withColumn("outcome", F.lit(outcome_name)) for outcome_name, df in letters
    ]
    null_letter_columns = dict.fromkeys(["subject", "body"], F.lit(None).cast("string"))
    results.append(
        classified.where(~outcome.isin(DOWNLOAD, QUEUED)).withColumns(
            null_letter_columns
        )
    )
    columns = ["request_id", "outcome", *LETTER_COLUMNS]
    return reduce(DataFrame.union, (df.select(*columns) for df in results))


def request_fulfillment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all requests end to end and return the outcome of each.

    The ``outcome`` is ``download`` or ``queued``, which include the letter, or else
    ``already_queued``, ``no_recipient``, ``unknown_claim`` or ``unknown_type``.
    """
    return fulfill_requests(
        *read_tables(spark, data_dir, "letter_requests", "queued_emails"),
        Book.read(spark, data_dir),
        read_templates(spark, data_dir),
        out_dir or make_unique_path(spark, "fulfillment"),
    )
