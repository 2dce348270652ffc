"""Bulk export of requested letters, as a table of texts or as one Word document each."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimpost.functions.documents import build_document_xml, pack_document
from claimpost.functions.keys import normalize_key_or_null
from claimpost.operators.joins import lookup_join, shuffle_if_large
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.rendering import (
    Template,
    build_claim_contexts,
    render_letter_columns,
    read_templates,
)
from claimpost.plans.letters.routing import LETTER_TYPES, get_accepted_requests
from claimpost.schemas import LONG, STRING, schema_of
from claimpost.session import default_settings, get_shuffle_partitions
from claimpost.sources.files import Folder, TaskFolder
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import make_unique_path, materialize_and_count

# A claim number is used in a file name only if it is short and valid on every file system.
_FILE_SAFE_NUMBER_PATTERN = r"\A[A-Z0-9-]{1,64}\z"

# Documents are hashed into this many subfolders per letter type.
_NUM_SUBFOLDERS = 256

# Allow more concurrent writers than letter types, or each task sorts its letters before writing.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(LETTER_TYPES) + 1)
}


def file_name(extension: str) -> Column:
    """Build a letter's file name. The claim ID keeps it unique when claims share a number."""
    claim_number = normalize_key_or_null("claim_number")
    safe_number = F.when(claim_number.rlike(_FILE_SAFE_NUMBER_PATTERN), claim_number)
    stem = F.concat_ws(
        "_", "letter_type", safe_number, F.col("claim_id").cast("string")
    )
    return F.concat(stem, F.lit(f".{extension}"))


def render_requested_letters(
    requests: DataFrame, book: Book, templates: Sequence[Template]
) -> DataFrame:
    """Render each distinct requested letter once, with its ``request_count``."""
    accepted = get_accepted_requests(requests, book.claims)
    has_template = F.col("letter_type").isin(
        [template.letter_type for template in templates]
    )
    requested, count = materialize_and_count(
        accepted.where(has_template)
        .groupBy("claim_id", "letter_type")
        .agg(F.count("*").alias("request_count"))
    )
    filtered_book = book.only(requested, count)
    vehicles = filtered_book.with_coverage(filtered_book.claimed_vehicles())
    # Join requests to claims first, so the task holding the vehicle lines runs only one join.
    requested_claims = lookup_join(
        book.claims, shuffle_if_large(requested, count), ["claim_id"], "inner"
    )
    contexts = build_claim_contexts(
        replace(filtered_book, claims=requested_claims), templates, vehicles
    )
    return contexts.select(
        *requested.columns, "claim_number", *render_letter_columns(templates)
    )


def export_texts(letters: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the ``letters`` table, partitioned by letter type, and read it back."""
    output = letters.withColumn("file_name", file_name("txt")).select(
        "claim_id", "letter_type", "file_name", "request_count", "subject", "body"
    )
    with default_settings(letters.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        return overwrite_table(
            output, f"{out_dir}/letters", partition_by=["letter_type"]
        )


def export_documents(letters: DataFrame, out_dir: str) -> DataFrame:
    """Write one Word file per letter under ``documents``, and list them in the ``manifest`` table.

    Each letter's path and content are deterministic, so task retries are idempotent.
    """
    spark = letters.sparkSession
    subfolder = F.format_string(
        "%03d", F.pmod(F.xxhash64("claim_id"), F.lit(_NUM_SUBFOLDERS))
    )
    # Repartition explicitly: packing costs far more per byte than Spark assumes when sizing tasks.
    documents = letters.repartition(
        get_shuffle_partitions(spark), subfolder, "claim_id"
    ).select(
        "claim_id",
        "letter_type",
        "request_count",
        F.concat_ws("/", "letter_type", subfolder, file_name("docx")).alias("path"),
        build_document_xml(F.col("subject"), F.col("body")).alias("xml"),
    )
    manifest_schema = StructType(
        [*documents.drop("xml").schema, *schema_of(byte_count=LONG, sha256=STRING)]
    )
    write_partition = partial(
        _write_documents, Folder(spark, f"{out_dir}/documents").uri
    )
    return overwrite_table(
        documents.mapInPandas(write_partition, manifest_schema), f"{out_dir}/manifest"
    )


def export_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the text of each requested letter for bulk download.

    Each letter appears once, however often it was requested, under a file name that is stable
    across runs.
    """
    return export_texts(
        _read_requested_letters(spark, data_dir),
        out_dir or make_unique_path(spark, "export"),
    )


def letter_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Word file for each requested letter and return the manifest.

    Each row gives a file's path relative to ``documents``, with its size and checksum.
    """
    letters = _read_requested_letters(spark, data_dir)
    return export_documents(letters, out_dir or make_unique_path(spark, "documents"))


def _read_requested_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "letter_requests")
    return render_requested_letters(
        requests, Book.read(spark, data_dir), read_templates(spark, data_dir)
    )


def _write_documents(
    uri: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    folder = TaskFolder(uri)
    for batch in batches:
        contents = [pack_document(xml) for xml in batch.pop("xml")]
        for path, content in zip(batch["path"], contents):
            folder.put(path, content)
        yield batch.assign(
            byte_count=[len(content) for content in contents],
            sha256=[sha256(content).hexdigest() for content in contents],
        )
