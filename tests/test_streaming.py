"""Streaming jobs match their batch SQL statements despite restarts and late-arriving data."""

import os
import time
from concurrent.futures import wait
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from claimpost.jobs import JOBS, JOBS_BY_SUBJECT
from claimpost.schemas import INPUT_SCHEMAS
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.streams import backfill_stream, read_stream
from claimpost.statements import get_statement
from claimpost.streaming import runner
from claimpost.streaming.waiting import MAX_WAIT, PendingRequestStore
from tests.awkward import START, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    as_multiset,
    make_df,
    write_input_file,
    write_tables,
)


def check_restart(spark, folder, name):
    """Fail a stream between a batch's write and commit, then restart it with a year-old file."""
    tables = generate_edge_case_tables(seed=2)
    streamed_tables = (
        ["coverages"] if "coverage" in name else ["letter_requests", "claim_changes"]
    )
    input_dir = folder / name / "inbox"
    out_dir = str(folder / name / "out")
    for table, rows in tables.items():
        for part, chunk in enumerate(
            [rows[0::3], rows[1::3]] if table in streamed_tables else [rows]
        ):
            write_input_file(
                input_dir / f"{table}.parquet/{part}.parquet", table, chunk
            )
    with pytest.raises(StreamingQueryException, match="power cut"):
        JOBS[name](spark, str(input_dir), out_dir)

    for table in streamed_tables:
        write_input_file(
            late_file := input_dir / f"{table}.parquet/late.parquet",
            table,
            tables[table][2::3],
        )
        os.utime(late_file, (0, time.time() - 365 * 86_400))
    data_dir = write_tables(folder / name, **tables)
    assert_matches_sql(
        JOBS[name](spark, str(input_dir), out_dir), data_dir, get_statement(name)
    )


@pytest.fixture(scope="module")
def restart_checks(spark, tmp_path_factory, side_by_side):
    original_compact = FolderTable.compact
    failed_tables = set()

    def compact_and_fail_once(table, max_writes):
        original_compact(table, max_writes)
        if table.folder.contains("_progress") and str(table) not in failed_tables:
            failed_tables.add(str(table))
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FolderTable, "compact", compact_and_fail_once)
        patch.setattr(runner, "COMPACT_AFTER_BATCHES", 2)
        check = partial(check_restart, spark, tmp_path_factory.mktemp("streams"))
        futures = side_by_side(test_a_replayed_batch_and_late_rows_do_no_harm, check)
        wait(futures.values())
    return futures


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS_BY_SUBJECT["streaming"]])
def test_a_replayed_batch_and_late_rows_do_no_harm(restart_checks, name):
    restart_checks[name].result()


def test_pending_request_expires_after_max_wait(spark, tmp_path, out_dir):
    request = (1, START, "C1", "denial", None, None, 1, START)
    data_dir = write_tables(tmp_path, letter_requests=[request])
    JOBS["waiting_requests_stream"](spark, data_dir, out_dir)
    store = PendingRequestStore(out_dir, make_df(spark, [], INPUT_SCHEMAS["claims"]))
    outcomes = [
        store.outcomes(now).first().outcome for now in (START, START + MAX_WAIT)
    ]
    assert outcomes == ["waiting", "expired"]


def test_backfill_splits_single_file_into_multiple_batches(spark, awkward_dir, out_dir):
    stream = backfill_stream(spark, awkward_dir, "vehicles", out_dir)
    sink = FolderTable.ensure(spark, f"{out_dir}/copy", stream.schema)
    query = runner.start_batches(stream, sink.append, [sink])
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert as_multiset(sink.read()) == as_multiset(
        generate_edge_case_tables()["vehicles"]
    )


def test_backfill_streams_folder_in_place_and_reads_only_new_files(
    spark, tmp_path, out_dir
):
    sink = FolderTable.ensure(spark, f"{out_dir}/copy", INPUT_SCHEMAS["vehicles"])
    for claim_id in (1, 2):
        write_input_file(
            tmp_path / f"vehicles.parquet/{claim_id}.parquet", "vehicles", [(claim_id,)]
        )
        stream = backfill_stream(spark, str(tmp_path), "vehicles", out_dir)
        runner.start_batches(stream, sink.append, [sink]).awaitTermination()
    assert as_multiset(sink.read().select("claim_id")) == as_multiset([(1,), (2,)])


def test_running_stream_picks_up_new_files(spark, tmp_path, out_dir):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = read_stream(spark, str(input_dir), INPUT_SCHEMAS["vehicles"])
    sink = FolderTable.ensure(spark, out_dir, stream.schema)
    query = runner.start_batches(
        stream, sink.append, [sink], interval="100 milliseconds"
    )
    try:
        for claim_id in (1, 2):
            write_input_file(input_dir / ".draft", "vehicles", [(claim_id,)])
            (input_dir / ".draft").rename(input_dir / f"{claim_id}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_multiset(sink.read().select("claim_id")) == as_multiset([(1,), (2,)])
