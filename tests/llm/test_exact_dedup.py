"""Test streaming exact deduplication against a reference that groups by the full text."""

import os
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimpost.llm.exact_dedup import DuplicateLedger, exact_duplicates, sha256
from claimpost.llm.queries import exact_duplicate_groups
from claimpost.sources.folder_table import FolderTable
from claimpost.statements import get_statement
from tests.llm.support import documents, make_edge_case_docs
from tests.support import as_multiset


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def weak_digest(text):
    return (F.length(text) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_only_byte_identical_texts_are_duplicates(spark, digest):
    rows = [
        *enumerate(["ab", "ab ", "Ab", "ab", "cd", "cd", "é", "é", "ab"]),
        *make_edge_case_docs(),
    ]
    actual = exact_duplicates(documents(spark, rows), digest)
    assert as_multiset(actual.drop("digest")) == as_multiset(
        reference_duplicate_groups(rows)
    )


def test_streams_long_texts_directly_from_source_parquet(spark, tmp_path, monkeypatch):
    long_text = "word " * 400_000
    path = str(tmp_path / "with space")
    rows = [(1, f"{long_text}a"), (2, f"{long_text}b"), (3, f"{long_text}a")]
    documents(spark, rows).write.parquet(path)
    parquet_df = spark.read.parquet(path)
    filtered = exact_duplicates(parquet_df.where("doc_id < 3"))
    assert as_multiset(filtered.drop("digest")) == as_multiset(
        reference_duplicate_groups(rows[:2])
    )
    monkeypatch.delattr("claimpost.llm.exact_dedup.texts_of")
    assert as_multiset(
        exact_duplicates(parquet_df, weak_digest).drop("digest")
    ) == as_multiset(reference_duplicate_groups(rows))


def test_verifies_digest_matches_when_max_named_files_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr("claimpost.llm.exact_dedup.MAX_NAMED_FILES", 1)
    rows = [(n, f"text {n % 7}") for n in range(40)]
    actual = exact_duplicates(documents(spark, rows, partitions=5), weak_digest)
    assert as_multiset(actual.drop("digest")) == as_multiset(
        reference_duplicate_groups(rows)
    )


def test_state_persists_across_restarts_and_never_expires(
    spark, tmp_path, out_dir, monkeypatch
):
    batches = [
        [(5, "old"), (6, "own")],
        [(9, "old"), (1, "new")],
        [(2, "old"), (3, "new")],
    ]
    input_dir = tmp_path / "with space"
    input_dir.mkdir()

    def write_batch(index):
        ids, texts = zip(*batches[index])
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts}), input_dir / f"{9 - index}.parquet"
        )
        os.utime(input_dir / f"{9 - index}.parquet", (0, 1e9 - index * 1e8))
        return DuplicateLedger(spark, str(input_dir), out_dir)

    write_batch(0).catch_up()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(FolderTable, "compact")
        write_batch(1).catch_up()
    ledger = write_batch(2)
    ledger.catch_up()

    assert as_multiset(ledger.groups().drop("digest")) == as_multiset(
        reference_duplicate_groups(sum(batches, []))
    )
    first_ids = ledger.entries().select("doc_id", "first_id")
    assert dict(first_ids.collect()) == {5: 5, 6: 6, 9: 5, 1: 1, 2: 5, 3: 1}


def test_sample_duplicate_groups_match_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.execute(get_statement("exact_duplicate_groups")).fetchall()
    assert as_multiset(exact_duplicate_groups(spark, str(data_dir))) == as_multiset(
        expected
    )
