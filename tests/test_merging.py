"""Test that table updates are idempotent and write only the affected rows."""

from pathlib import Path
from claimpost.plans.coverage.feed import (
    HEADER,
    bulk_append,
    coverage_feed_ingest,
    coverage_pivot_merge,
)
from claimpost.plans.letters.outbox import email_outbox
from claimpost.sources.folder_table import FolderTable
from claimpost.statements import get_statement
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, as_multiset, write_tables


def rows_written(spark, table_dir):
    """Return one DataFrame per table update, oldest first."""
    return [
        spark.read.parquet(str(path)) for path in sorted(Path(table_dir).glob("*.rows"))
    ]


def test_merging_the_same_feed_again_writes_no_rows(spark, awkward_dir, out_dir):
    for _ in range(2):
        merged_df = coverage_pivot_merge(spark, awkward_dir, out_dir)
    assert_matches_sql(merged_df, awkward_dir, get_statement("coverage_pivot_merge"))
    changed_count = merged_df.where("action != 'unchanged'").count()
    updates = rows_written(spark, f"{out_dir}/vehicle_limits")
    assert [update_df.count() for update_df in updates] == [changed_count, 0]


def test_bulk_append_is_idempotent(spark, tmp_path, out_dir):
    feed = [(n, "a.txt", "P|V|BI|5||||CA") for n in range(3)]
    for line_count, expected_count in ((2, 3), (2, 3), (3, 4)):
        data_dir = write_tables(
            tmp_path, coverages=[("P", "V")], coverage_feed=feed[:line_count]
        )
        assert bulk_append(spark, data_dir, out_dir).count() == expected_count


def test_outbox_rerun_queues_no_new_emails(spark, awkward_dir, out_dir):
    queued_count = email_outbox(spark, awkward_dir, out_dir).count()
    assert email_outbox(spark, awkward_dir, out_dir).isEmpty()
    existing_count = len(generate_edge_case_tables()["queued_emails"])
    assert (
        FolderTable(spark, f"{out_dir}/outbox").count() == existing_count + queued_count
    )


def test_rejected_lines_are_quarantined_unmodified_and_counted(
    spark, tmp_path, out_dir
):
    # The malformed lines are synthetic test data.
    rejected = [
        (3, "a.txt", "P|V|BI|$5||||CA\r", "bad_amount"),
        (4, "b.txt", None, "bad_field_count"),
    ]
    feed = [(1, "a.txt", HEADER), (2, "a.txt", "P|V|BI|05||||CA"), *rejected]
    coverage_feed_ingest(spark, write_tables(tmp_path, coverage_feed=feed), out_dir)

    def read_output(name):
        return as_multiset(spark.read.parquet(f"{out_dir}/{name}"))

    assert read_output("accepted") == as_multiset(
        [(2, "a.txt", "P", "V", "BI", 5, None, None, None, "CA")]
    )
    assert read_output("quarantine") == as_multiset(rejected)
    assert read_output("file_counts") == as_multiset([("a.txt", 1, 1), ("b.txt", 0, 1)])
