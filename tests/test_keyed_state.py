"""Tests for keyed streaming state, which keeps micro-batch cost independent of history size."""

from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimpost.jobs import JOBS
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.outbox import Outbox
from claimpost.plans.letters.rendering import Template
from claimpost.schemas import INPUT_SCHEMAS
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.streams import StagingFolder, read_stream
from claimpost.sources.tables import read_table
from claimpost.statements import get_statement
from claimpost.streaming.activity import HourlyCounts, start_sessions
from claimpost.streaming.letters import (
    RESPONSES_SCHEMA,
    LetterRequestProcessor,
    start_letter_responses,
    start_email_queueing,
)
from claimpost.streaming.state import StateTable
from claimpost.streaming.waiting import PendingRequestStore
from tests.awkward import START
from tests.support import (
    assert_matches_sql,
    as_multiset,
    file_bytes_read,
    make_df,
    write_input_file,
    write_tables,
)

TEMPLATE = Template(
    "denial", "Claim {claim_number}", "Dear {insured_name}", "{vehicle}"
)
INTERVAL = "50 milliseconds"
BATCH_SIZE = 1_000


def request(request_id, number, minutes=0, adjuster=1):
    timestamp = START + timedelta(minutes=minutes)
    return (
        request_id,
        timestamp,
        number,
        "denial",
        "nobody@mail.test",
        "email",
        adjuster,
        timestamp,
    )


def change(change_id, claim_id, insured_name="Bo", minutes=0):
    timestamp = START + timedelta(minutes=minutes)
    return (
        change_id,
        claim_id,
        timestamp,
        timestamp,
        False,
        f"N{claim_id}",
        "P",
        None,
        insured_name,
    )


class StreamInputs:
    """File source directories that feed requests and claim changes to streaming queries."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._numbers = count()

    def stream(self, name="letter_requests"):
        (self._folder / name).mkdir(parents=True, exist_ok=True)
        return read_stream(self._spark, str(self._folder / name), INPUT_SCHEMAS[name])

    def deliver(self, queries, **tables):
        for name, rows in tables.items():
            write_input_file(temp_file := self._folder / name / ".draft", name, rows)
            temp_file.rename(temp_file.with_name(f"{next(self._numbers)}.parquet"))
        # Wait twice: the first call may return based on a listing taken before the file arrived.
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()


@contextmanager
def running(*queries):
    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)
        yield queries


def answering(spark, data_dir, inbox, out_dir):
    responses = FolderTable.ensure(spark, f"{out_dir}/answers", RESPONSES_SCHEMA)
    processor = LetterRequestProcessor(
        Book.read(spark, data_dir), [TEMPLATE], f"{out_dir}/desk"
    )
    return [start_letter_responses(inbox.stream(), processor, responses, INTERVAL)]


def queueing(spark, data_dir, inbox, out_dir):
    outbox = Outbox(f"{out_dir}/outbox", read_table(spark, data_dir, "queued_emails"))
    processor = LetterRequestProcessor(
        Book.read(spark, data_dir), [TEMPLATE], f"{out_dir}/desk"
    )
    return [start_email_queueing(inbox.stream(), processor, outbox, INTERVAL)]


def counting(spark, data_dir, inbox, out_dir):
    counts = HourlyCounts(out_dir, read_table(spark, data_dir, "claims"))
    return [
        counts.start_routing(inbox.stream(), INTERVAL),
        counts.start_counting(INTERVAL),
    ]


def waiting(spark, data_dir, inbox, out_dir):
    store = PendingRequestStore(out_dir, read_table(spark, data_dir, "claims"))
    ingest_query = store.start_admitting(
        inbox.stream(), inbox.stream("claim_changes"), INTERVAL
    )
    return [ingest_query, store.start_deciding(INTERVAL)]


def sessions(spark, data_dir, inbox, out_dir):
    return [start_sessions(inbox.stream(), out_dir, INTERVAL)]


def bytes_read(spark, queries):
    """Return the total bytes read so far from files and the queries' state stores."""
    operators = [
        op
        for q in queries
        for progress in q.recentProgress
        for op in progress.stateOperators
    ]
    state_bytes = sum(
        operator.customMetrics[name]
        for operator in operators
        for name in ("rocksdbTotalBytesRead", "rocksdbTotalBytesReadThroughIterator")
    )
    return file_bytes_read(spark) + state_bytes


def measure_batch_bytes_read(spark, folder, start_queries, size):
    """Return the bytes read to process ``BATCH_SIZE`` keys after loading ``size`` rows per input."""
    data_dir = write_tables(
        folder,
        claims=[(n, f"C{n}", f"P{n}", None, f"Insured {n * n}") for n in range(size)],
        queued_emails=[(-n, START, "nobody@mail.test") for n in range(1, size)],
    )

    def make_inputs(first_id, keys):
        requests = [
            request(first_id + k, f"{'CN'[n % 2]}{k}", adjuster=k % 50) for n, k in keys
        ]
        changes = [change(first_id + k, k) for _, k in keys]
        return {"letter_requests": requests, "claim_changes": changes}

    inbox = StreamInputs(spark, folder / "inbox")
    inbox.deliver([], **make_inputs(0, list(enumerate(range(size)))))
    with running(
        *start_queries(spark, data_dir, inbox, str(folder / "out"))
    ) as queries:
        inbox.deliver(queries)
        baseline_bytes = bytes_read(spark, queries)
        for name, batch in make_inputs(
            size, list(enumerate(range(0, size, size // BATCH_SIZE)))
        ).items():
            inbox.deliver(queries, **{name: batch})
        return bytes_read(spark, queries) - baseline_bytes


@pytest.mark.parametrize("start", [answering, queueing, counting, waiting, sessions])
def test_batch_bytes_read_stay_flat_on_10x_larger_tables(
    spark, tmp_path, counted_reads, start
):
    small, large = (
        measure_batch_bytes_read(spark, tmp_path / str(n), start, n)
        for n in (4_000, 40_000)
    )
    assert 0 < large < 1.3 * small


def test_claim_change_fans_out_only_to_keys_with_pending_requests(
    spark, tmp_path, out_dir
):
    inbox = StreamInputs(spark, tmp_path)
    store = PendingRequestStore(out_dir, make_df(spark, [], INPUT_SCHEMAS["claims"]))

    def process_batch(requests, changes):
        """Process the inputs and return the number of state rows the decision query updated."""
        inbox.deliver([], letter_requests=requests * 2, claim_changes=changes * 2)
        store.start_admitting(
            inbox.stream(), inbox.stream("claim_changes")
        ).awaitTermination()
        (decision_query := store.start_deciding()).awaitTermination()
        return sum(
            op.numRowsUpdated
            for p in decision_query.recentProgress
            for op in p.stateOperators
        )

    null_number_change = (2_000, 2_000, START, START, False, None)
    changes = [*(change(n, n, minutes=60) for n in range(1, 501)), null_number_change]
    requests = [
        request(1, "n1 "),
        request(2, None),
        request(3, " "),
        request(4, "N999"),
    ]
    assert process_batch(requests, changes) < 2 * len(changes)

    # After a restart, send many requests for a known claim number (a hot key) and an
    # out-of-order change with an earlier timestamp for another.
    hot_key_request_ids = range(100, 150)
    process_batch(
        [request(n, "N2") for n in hot_key_request_ids],
        [change(1_001, 1), change(999, 999)],
    )
    actual = dict(store.outcomes(START).select("request_id", "change_id").collect())
    assert actual == {1: 1_001, 2: None, 3: None, 4: 999} | dict.fromkeys(
        hot_key_request_ids, 2
    )


def test_running_stream_uses_refreshed_book(spark, tmp_path, out_dir):
    def make_book(name, **insureds):
        claims = [
            (int(number[1:]), number, "P", None, insured)
            for number, insured in insureds.items()
        ]
        return Book.read(spark, write_tables(tmp_path / name, claims=claims))

    inbox = StreamInputs(spark, tmp_path)
    responses = FolderTable.ensure(spark, out_dir, RESPONSES_SCHEMA)
    processor = LetterRequestProcessor(
        make_book("old", C1="Ada", C2="Bo", C3="Cy"), [TEMPLATE], f"{tmp_path}/desk"
    )
    with running(
        start_letter_responses(inbox.stream(), processor, responses, INTERVAL)
    ) as queries:
        inbox.deliver(
            queries, letter_requests=[request(n, f"c{n} ") for n in (1, 2, 3, 4)]
        )
        for _ in range(2):
            processor.refresh(make_book("new", C1="Ada", C2="Bob", C4="Di"))
        inbox.deliver(
            queries, letter_requests=[request(10 + n, f"C{n}") for n in (1, 2, 3, 4)]
        )

    bodies = dict(responses.read().select("request_id", "body").collect())
    assert [bodies[n] for n in (1, 2, 3, 4)] == ["Dear Ada", "Dear Bo", "Dear Cy", None]
    assert [bodies[n] for n in (11, 12, 13, 14)] == [
        "Dear Ada",
        "Dear Bob",
        None,
        "Dear Di",
    ]
    changelog_df = spark.read.parquet(f"{tmp_path}/desk").select("key", "version")
    assert as_multiset(changelog_df) == as_multiset(
        [("C1", 1), ("C2", 1), ("C3", 1), ("C2", 2), ("C3", 2), ("C4", 1)]
    )


def test_restarted_job_reloads_book_only_if_source_file_changed(
    spark, tmp_path, out_dir
):
    def run_and_get_subjects(request_id):
        requests = [request(request_id, "C")]
        write_input_file(
            tmp_path / "letter_requests.parquet", "letter_requests", requests
        )
        messages = JOBS["email_outbox_stream"](spark, str(tmp_path), out_dir)
        return dict(messages.select("request_id", "subject").collect())

    def count_refreshes():
        return sum(
            not marker.suffix
            for marker in Path(out_dir).glob("outbox/_stream/*/_editions/0*")
        )

    templates = [("denial", "{insured_name}", "b", "v")]
    write_tables(
        tmp_path, claims=[(1, "C", "P", None, "Ada")], letter_templates=templates
    )
    assert (run_and_get_subjects(1), count_refreshes()) == ({1: "Ada"}, 2)
    assert (run_and_get_subjects(2), count_refreshes()) == ({1: "Ada", 2: "Ada"}, 2)
    write_input_file(
        tmp_path / "claims.parquet", "claims", [(1, "C", "P", None, "Eve")]
    )
    assert (run_and_get_subjects(3), count_refreshes()) == (
        {1: "Ada", 2: "Ada", 3: "Eve"},
        3,
    )


def test_same_source_version_is_reloaded_only_after_intervening_refresh(spark, out_dir):
    old_df, new_df = (
        make_df(spark, [(1, name)], "id long, name string") for name in ("old", "new")
    )
    table = StateTable(old_df, "id", out_dir, "first")
    table.refresh(
        old_df.withColumn("name", F.raise_error("it was read").cast("string")), "first"
    )
    table.refresh(new_df)
    table.refresh(old_df, "first")
    changelog_df = spark.read.parquet(out_dir).select("version", "row.name")
    assert as_multiset(changelog_df) == as_multiset(
        [(1, "old"), (2, "new"), (3, "old")]
    )


@pytest.mark.parametrize(
    "name", ["hourly_request_counts_stream", "waiting_requests_stream"]
)
def test_rows_staged_twice_are_deduplicated(
    spark, awkward_dir, out_dir, monkeypatch, name
):
    original_append = StagingFolder.append

    def append_then_fail(staging, df):
        original_append(staging, df)
        if staging.folder.contains("_progress"):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StagingFolder, "append", append_then_fail)
        JOBS[name](spark, awkward_dir, out_dir)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, out_dir), awkward_dir, get_statement(name)
    )


def test_late_request_merges_two_sessions_without_rewriting_others(
    spark, tmp_path, out_dir
):
    common_fields = "C", "denial", None, None, 2**62 + 1, START
    outlier_requests = [
        (year, datetime(year, 1, 1), *common_fields) for year in (1600, 9999)
    ]
    initial_requests = [
        request(n, "C", minutes) for n, minutes in enumerate([0, 60, 500])
    ]
    inbox = StreamInputs(spark, tmp_path)
    with running(start_sessions(inbox.stream(), out_dir, INTERVAL)) as queries:
        inbox.deliver(queries, letter_requests=initial_requests + outlier_requests)
        inbox.deliver(
            queries, letter_requests=[request(7, "C", minutes=30), initial_requests[0]]
        )

    expected = [
        (1, START, initial_requests[1][1], 3),
        (1, initial_requests[2][1], initial_requests[2][1], 1),
    ]
    expected += [(row[6], row[1], row[1], 1) for row in outlier_requests]
    assert as_multiset(FolderTable(spark, out_dir).read()) == as_multiset(expected)
    assert spark.read.parquet(f"{out_dir}/*.batch-1").count() == 2
