"""Generate letters for caller-supplied claim numbers, without a stored request."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.operators.joins import semi_join
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.export import file_name
from claimpost.plans.letters.rendering import (
    Template,
    build_claim_contexts,
    read_templates,
    with_letters,
)
from claimpost.plans.letters.routing import build_claim_index, claim_number_key, route
from claimpost.sources.files import Folder, TaskFolder
from claimpost.sources.tables import Location
from claimpost.sources.workspace import materialize


def render_for_claim_numbers(
    book: Book,
    templates: Sequence[Template],
    letter_type: str | None,
    claim_numbers: Sequence[str | None],
) -> DataFrame:
    """Return a letter or a rejection for each claim number, with its 1-based ``position``.

    Entries are routed the same way as stored requests. Only the requested claims are rendered.
    """
    entries = pa.table(
        {
            "position": pa.array(range(1, len(claim_numbers) + 1), pa.int32()),
            "claim_number": pa.array(claim_numbers, pa.string()),
        }
    )
    requests = book.claims.sparkSession.createDataFrame(entries).withColumns(
        dict.fromkeys(["asked_type", "letter_type"], F.lit(letter_type).cast("string"))
    )
    book = book.around(requests)
    keyed_claims = book.claims.select("*", claim_number_key())
    matched_claims = semi_join(
        keyed_claims, requests.select(claim_number_key()), ["number_key"], len(entries)
    )
    routed = materialize(route(requests, build_claim_index(matched_claims)))
    contexts = build_claim_contexts(
        book.only(routed.dropna(subset="letter_type"), len(entries)), templates
    )
    results = routed.select(
        "asked_type", "position", "claim_number", "letter_type", "claim_id", "status"
    )
    return with_letters(results, contexts, templates)


def write_letter_files(results: DataFrame, out_dir: str) -> None:
    """Write each distinct letter as a text file, using the same file name as the bulk export."""
    text = F.concat("subject", F.lit("\n\n"), "body")
    files = (
        results.select(file_name("txt").alias("name"), text.alias("text"))
        .dropna()
        .distinct()
    )
    write_partition = partial(_write_files, Folder(results.sparkSession, out_dir).uri)
    files.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def generate_letters_on_demand(
    spark: SparkSession,
    source: Location,
    letter_type: str | None,
    claim_numbers: Sequence[str | None],
    out_dir: str,
) -> DataFrame:
    """Render letters for the claim numbers, write them to ``out_dir`` and return the results."""
    book = Book.read(spark, source)
    templates = read_templates(spark, source)
    results = materialize(
        render_for_claim_numbers(book, templates, letter_type, claim_numbers)
    )
    write_letter_files(results, out_dir)
    return results


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    for batch in batches:
        for file in batch.to_pylist():
            folder.put(file["name"], file["text"].encode())
        yield batch.select(["name"])
