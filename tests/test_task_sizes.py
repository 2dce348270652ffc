"""Test that letter jobs keep per-task data small regardless of the number of claims."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from claimpost.plans.coverage.pivot import pivot_coverages
from claimpost.plans.letters.archive import letter_archive
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.datasets import claim_lookup, requested_letter_data
from claimpost.plans.letters.dispatch import email_dispatch
from claimpost.plans.letters.export import export_letters, letter_documents
from claimpost.plans.letters.fulfillment import request_fulfillment
from claimpost.plans.letters.outbox import email_outbox
from claimpost.schemas import INPUT_SCHEMAS
from claimpost.statements import get_statement
from tests.support import (
    assert_matches_sql,
    as_multiset,
    get_executed_plan,
    make_df,
    write_tables,
)

JOBS_WITH_SQL = [
    email_outbox,
    letter_archive,
    requested_letter_data,
    request_fulfillment,
    export_letters,
]
JOBS_THAT_WRITE_FILES = [
    email_dispatch,
    letter_documents,
]


def force_large_claims_plan(monkeypatch):
    """Force the plan for large claim sets and return a list capturing the joined coverage pivots."""
    original_keyed_coverage = Book.keyed_coverage
    pivots = []

    def keyed_coverage_spy(book):
        pivots.append(
            original_keyed_coverage(
                replace(book, coverages=book.coverages.localCheckpoint())
            )
        )
        return original_keyed_coverage(book)

    monkeypatch.setattr("claimpost.plans.letters.book.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(Book, "keyed_coverage", keyed_coverage_spy)
    return pivots


def sorts_what_it_reads(pivot):
    return "Sort" in get_executed_plan(pivot).rpartition("Exchange")[2]


def test_preaggregating_by_state_keeps_column_maxima_independent(spark):
    rows = [
        ("P", "V", "BI", 9, 1, None, None, "CA"),
        ("p ", "v", "bi", 1, 8, None, None, "tx "),
        ("P", "V", "PD", None, None, 7, None, None),
        ("P", None, "COMP", None, None, None, 0, "a state written in full"),
        ("P", None, "COLL", None, None, None, 5, "a state written out"),
        (None, None, "UM", 1, 1, 1, 1, None),
    ]
    coverages_df = make_df(spark, rows * 2, INPUT_SCHEMAS["coverages"])
    assert as_multiset(
        pivot_coverages(coverages_df, by_state_first=True)
    ) == as_multiset(
        [
            ("P", "V", 9, 8, 7, None, None, "TX"),
            ("P", None, None, None, None, 0, 5, "A STATE WRITTEN OUT"),
            (None,) * 8,
        ]
    )


@pytest.mark.parametrize("job", JOBS_THAT_WRITE_FILES)
def test_large_plan_writes_files_without_sorting_all_coverage(
    spark, awkward_dir, monkeypatch, job
):
    small_plan_rows = as_multiset(job(spark, awkward_dir))
    pivots = force_large_claims_plan(monkeypatch)
    assert as_multiset(job(spark, awkward_dir)) == small_plan_rows
    assert pivots and not any(map(sorts_what_it_reads, pivots))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_large_plan_renders_letters_without_sorting_all_coverage(
    spark, awkward_dir, monkeypatch, job
):
    pivots = force_large_claims_plan(monkeypatch)
    assert_matches_sql(
        job(spark, awkward_dir), awkward_dir, get_statement(job.__name__)
    )
    assert pivots and not any(map(sorts_what_it_reads, pivots))


def test_null_policy_or_vin_does_not_skew_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    data_dir = write_tables(
        tmp_path,
        claims=[(n, f"C{n}", None if n % 3 == 1 else "P") for n in range(400)],
        vehicles=[
            (0, "V"),
            *((n, "V" if n % 3 == 1 else None) for n in range(400) if n % 3),
        ],
        coverages=[
            (policy, vin, "BI", 1, 2) for policy in ("P", None) for vin in ("V", None)
        ],
        letter_requests=[(n, None, f"C{n}") for n in range(400)],
    )
    force_large_claims_plan(monkeypatch)
    result_df = claim_lookup(spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_statement("claim_lookup"))
    assert "state#" not in get_executed_plan(result_df)
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(as_multiset([row.task] for row in rows).values()) < 400 / 3
