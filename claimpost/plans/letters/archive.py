"""A point-in-time archive of every letter as of its request time.

The archive has two append-only tables. ``documents`` stores each distinct text of a claim's letter
once, as a numbered version, and ``links`` maps each request to its version. Documents are committed
before their links, so a run that fails between the two commits leaves no dangling links, and the
next run reuses the documents and appends only the links.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    semi_join,
    shuffle_if_large,
    anti_join,
)
from claimpost.operators.timeline import Timeline
from claimpost.plans.changes.history import get_requests_with_details
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.rendering import (
    Template,
    build_claim_contexts,
    read_templates,
    with_letters,
)
from claimpost.plans.letters.routing import resolve_letter_type
from claimpost.schemas import INT, LOCAL_TIME, LONG, STRING, schema_of
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.tables import Location, read_tables
from claimpost.sources.workspace import make_unique_path, materialized

log = logging.getLogger(__name__)

DOCUMENTS_SCHEMA = schema_of(
    claim_id=LONG,
    letter_type=STRING,
    version=INT,
    first_requested_at=LOCAL_TIME,
    subject=STRING,
    body=STRING,
    sha256=STRING,
)
LINKS_SCHEMA = schema_of(
    request_id=LONG, claim_id=LONG, letter_type=STRING, version=INT
)

_LETTER_KEY = ["claim_id", "letter_type"]
_CONTENT_KEY = [*_LETTER_KEY, "sha256"]


@dataclass(frozen=True)
class ArchiveReport:
    """The number of documents and links appended by one run."""

    documents: int
    links: int


class LetterArchive:
    """A letter archive stored at ``path``, created empty if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.documents = FolderTable.ensure(
            spark, f"{path}/documents", DOCUMENTS_SCHEMA
        )
        self.links = FolderTable.ensure(spark, f"{path}/links", LINKS_SCHEMA)

    def letters(self) -> DataFrame:
        """Return every archived request with its document, without reading any source table."""
        documents = self.documents.read().drop("sha256")
        return lookup_join(
            self._stored_links(), documents, [*_LETTER_KEY, "version"], "inner"
        )

    def add(
        self,
        requests: DataFrame,
        book: Book,
        changes: DataFrame,
        templates: Sequence[Template],
    ) -> ArchiveReport:
        """Archive unlinked requests that have a template and whose claim existed at request time.

        New texts get the next version numbers, ordered by first request time. A late-arriving
        request never changes the version or timestamp of an existing document.
        """
        has_template = resolve_letter_type().isin(
            [template.letter_type for template in templates]
        )
        unlinked = anti_join(
            requests.where(has_template), self._stored_links(), ["request_id"]
        )
        pending = get_requests_with_details(unlinked, book.claims, changes).dropna(
            subset="details"
        )
        staged = partial(materialized, self._spark)
        with (
            staged(pending) as (pending, _),
            staged(_build_drafts(pending)) as (drafts, draft_count),
            staged(_render_drafts(drafts, draft_count, book, templates)) as (
                rendered,
                _,
            ),
            staged(self._versions(rendered, draft_count)) as (existing, existing_count),
        ):
            new_documents = self._new_documents(
                rendered, shuffle_if_large(existing, existing_count)
            )
            documents_write = self.documents.append(new_documents)
            appended = self.documents.rows_of(documents_write).select(*existing.columns)
            versions = shuffle_if_large(
                existing.union(appended), existing_count + documents_write.row_count
            )
            versioned = lookup_join(
                rendered.select(*_CONTENT_KEY, "details"),
                versions,
                _CONTENT_KEY,
                "inner",
            )
            linked = lookup_join(pending, versioned, [*_LETTER_KEY, "details"], "inner")
            links_write = self.links.append(linked.select(*LINKS_SCHEMA.names))
        log.info(
            "archived %d documents and %d links",
            documents_write.row_count,
            links_write.row_count,
        )
        return ArchiveReport(documents_write.row_count, links_write.row_count)

    def _stored_links(self) -> DataFrame:
        """Read the links, forcing a shuffle join if there are too many to broadcast."""
        return shuffle_if_large(self.links.read(), self.links.count())

    def _versions(self, rendered: DataFrame, row_count: int) -> DataFrame:
        """Return existing versions for the claims in ``rendered``, without reading their text."""
        existing = self.documents.read().select(*_CONTENT_KEY, "version")
        if not self.documents.count():
            return existing
        return semi_join(existing, rendered, ["claim_id"], row_count)

    def _new_documents(self, rendered: DataFrame, existing: DataFrame) -> DataFrame:
        """Deduplicate the texts not in ``existing`` and assign each letter's next versions."""
        max_versions = existing.groupBy(*_LETTER_KEY).agg(
            F.max("version").alias("last")
        )
        new_texts = (
            anti_join(rendered, existing, _CONTENT_KEY)
            .groupBy(*_CONTENT_KEY)
            .agg(
                F.min("first_requested_at").alias("first_requested_at"),
                F.min("draft").alias("draft"),
            )
        )
        # A claim has only one set of details at any timestamp, so the ranking has no ties.
        ranked = Timeline(_LETTER_KEY, "first_requested_at").with_running_sum(
            new_texts, "rank", F.lit(1)
        )
        version = (F.coalesce("last", F.lit(0)) + F.col("rank")).alias("version")
        versioned = lookup_join(ranked, max_versions, _LETTER_KEY).select(
            "draft", "first_requested_at", version
        )
        return (
            rendered.drop("first_requested_at")
            .join(versioned, "draft")
            .select(*DOCUMENTS_SCHEMA.names)
        )


def letter_archive(
    spark: SparkSession,
    data_dir: Location,
    out_dir: str | None = None,
    *,
    before: datetime | None = None,
) -> DataFrame:
    """Archive all requests, or those made ``before`` a local time, and return the whole archive."""
    requests, changes = read_tables(spark, data_dir, "letter_requests", "claim_changes")
    if before:
        cutoff = F.lit(before.isoformat()).cast(LOCAL_TIME)
        requests = requests.where(F.col("requested_at") < cutoff)
    archive = LetterArchive(
        spark, f"{out_dir or make_unique_path(spark, 'archive')}/letter_archive"
    )
    archive.add(
        requests, Book.read(spark, data_dir), changes, read_templates(spark, data_dir)
    )
    return archive.letters()


def _build_drafts(asked: DataFrame) -> DataFrame:
    """Deduplicate requests into one draft per claim, letter type and claim details."""
    first_requested_at = F.min("requested_at").alias("first_requested_at")
    drafts = asked.groupBy(*_LETTER_KEY, "details").agg(first_requested_at)
    return drafts.withColumn("draft", F.monotonically_increasing_id())


def _render_drafts(
    drafts: DataFrame, draft_count: int, book: Book, templates: Sequence[Template]
) -> DataFrame:
    """Render and hash each draft, using its draft ID as a surrogate claim ID."""
    surrogate_id = F.col("draft").alias("claim_id")
    draft_claims = drafts.select("claim_id", "draft", "details.*")
    as_of_book = replace(book, claims=draft_claims).only(draft_claims, draft_count)
    if draft_count > MAX_BROADCAST_ROWS:
        # Prefiltering the vehicles would cost the same shuffle as joining them to the drafts.
        as_of_book = replace(as_of_book, vehicles=book.vehicles)
    vehicles = replace(
        as_of_book, claims=shuffle_if_large(draft_claims, draft_count)
    ).claimed_vehicles()
    vehicle_coverage = as_of_book.with_coverage(
        vehicles.withColumn("claim_id", surrogate_id)
    )
    draft_book = replace(as_of_book, claims=drafts.select(surrogate_id, "details.*"))
    contexts = build_claim_contexts(draft_book, templates, vehicle_coverage)
    to_render = drafts.select(
        F.struct("*").alias("wanted"), surrogate_id, "letter_type"
    )
    # Prefix the subject's length so the boundary between subject and body is unambiguous.
    digest = F.sha2(F.concat_ws(":", F.length("subject"), "subject", "body"), 256)
    rendered = with_letters(to_render, contexts, templates)
    return rendered.select("wanted.*", "subject", "body", digest.alias("sha256"))
