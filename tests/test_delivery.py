"""Tests for exactly-once delivery of letters to tables, files and recipients."""

import email
import email.policy
import os
import smtplib
import time
import zipfile
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path
from unittest.mock import MagicMock
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from claimpost.plans.letters.dispatch import LEDGER_SCHEMA, Dispatcher, email_dispatch
from claimpost.plans.letters.export import export_documents, export_texts
from claimpost.plans.letters.fulfillment import request_fulfillment
from claimpost.plans.letters.outbox import Outbox
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.mail import Mail, Receipt, SmtpRelay
from claimpost.sources.parquet_table import ParquetTable
from claimpost.statements import get_statement
from tests.support import (
    assert_matches_sql,
    as_multiset,
    get_executed_plan,
    make_df,
    run_statement,
)

# Synthetic letters and addresses; the special characters are intentional.
BODY = "Dear Zoë & <Sons>,\r\n\r\n• 𝐀\tزلف\n\x00{signature}"
LETTERS = [
    (1, "denial", 1, "clm-1 ", "Re: <1>", BODY),
    (2, "denial", 2, "CLM-1", "", ""),
    (1, "acknowledgment", 1, "../../etc", "Re", "Hello"),
    (-1, "acknowledgment", 1, None, "Re", "Hello"),
]
LETTER_SCHEMA = (
    "claim_id long, letter_type string, request_count long, claim_number string,"
    " subject string, body string"
)
MESSAGE_SCHEMA = (
    "request_id long, recipient string, claim_id long, letter_type string,"
    " subject string, body string"
)
WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def test_fulfillment_recovers_from_interruption_between_writes(
    spark, awkward_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Outbox, "add", MagicMock(side_effect=KeyboardInterrupt))
        request_fulfillment(spark, awkward_dir, out_dir)
    results = request_fulfillment(spark, awkward_dir, out_dir)
    assert_matches_sql(results, awkward_dir, get_statement("request_fulfillment"))

    reasons = ("unknown_type", "unknown_claim", "no_recipient")
    rejected_df = (
        ParquetTable(spark, f"{out_dir}/rejected").read().select("request_id", "reason")
    )
    assert as_multiset(rejected_df) == as_multiset(
        row[:2] for row in results.collect() if row.outcome in reasons
    )


def test_initial_fulfillment_has_no_shuffle(spark, awkward_dir, out_dir):
    assert "Exchange" not in get_executed_plan(
        request_fulfillment(spark, awkward_dir, out_dir)
    )


def test_export_partitions_by_letter_type_and_sanitizes_file_names(spark, out_dir):
    for _ in range(2):
        exported_df = export_texts(make_df(spark, LETTERS, LETTER_SCHEMA), out_dir)
    assert as_multiset(exported_df.select("file_name", "body")) == as_multiset(
        [
            ("denial_CLM-1_1.txt", BODY),
            ("denial_CLM-1_2.txt", ""),
            ("acknowledgment_1.txt", "Hello"),
            ("acknowledgment_-1.txt", "Hello"),
        ]
    )
    partition_dirs = {Path(file).parent.name for file in exported_df.inputFiles()}
    assert partition_dirs == {"letter_type=acknowledgment", "letter_type=denial"}
    assert spark.read.parquet(f"{out_dir}/letters").count() == len(LETTERS)
    assert len(list(Path(out_dir, "letters").rglob("*.parquet"))) == len(
        exported_df.inputFiles()
    )


def test_export_writes_without_buffering_all_letters(spark, out_dir):
    def repeat_until_both_partitions_exist(batches):
        batches = list(batches)
        deadline = time.monotonic() + 20
        while len(list(Path(out_dir).rglob("letter_type=*/*.parquet"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("the letters are being held back")
            yield from batches * 10
            time.sleep(0.05)

    letters = make_df(spark, LETTERS, LETTER_SCHEMA).coalesce(1)
    repeated_df = letters.mapInArrow(repeat_until_both_partitions_exist, LETTER_SCHEMA)
    assert export_texts(repeated_df, out_dir).distinct().count() == len(LETTERS)


def test_exported_documents_are_docx_files_with_letter_text(spark, tmp_path):
    out_dir = tmp_path / "with space"
    for _ in range(2):
        manifest = export_documents(
            make_df(spark, LETTERS, LETTER_SCHEMA), str(out_dir)
        ).collect()
    files = {path for path in (out_dir / "documents").rglob("*") if path.is_file()}
    assert (
        files == {out_dir / "documents" / row.path for row in manifest}
        and len(files) == 4
    )

    (row,) = (
        row for row in manifest if (row.claim_id, row.letter_type) == (1, "denial")
    )
    path = out_dir / "documents" / row.path
    assert row.byte_count == path.stat().st_size
    assert row.sha256 == sha256(path.read_bytes()).hexdigest()
    with zipfile.ZipFile(path) as package:
        parts = {
            name: ElementTree.fromstring(package.read(name))
            for name in package.namelist()
        }
    assert set(parts) == {"[Content_Types].xml", "_rels/.rels", "word/document.xml"}
    whitespace_by_tag = {f"{WORD_NAMESPACE}br": "\n", f"{WORD_NAMESPACE}tab": "\t"}
    paragraphs = [
        "".join(
            whitespace_by_tag.get(node.tag) or node.text or ""
            for node in paragraph.iter()
        )
        for paragraph in parts["word/document.xml"].iter(f"{WORD_NAMESPACE}p")
    ]
    assert paragraphs == [
        "Re: <1>",
        "Dear Zoë & <Sons>,",
        "• 𝐀\tزلف\n\N{REPLACEMENT CHARACTER}{signature}",
    ]


def test_dispatch_spools_each_queued_letter_once(spark, awkward_dir, out_dir):
    first_ledger = as_multiset(email_dispatch(spark, awkward_dir, out_dir))
    spool_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out_dir, "spool").rglob("*.eml")
    }
    ledger = email_dispatch(spark, awkward_dir, out_dir)
    assert as_multiset(ledger) == first_ledger
    assert {path: path.stat().st_mtime_ns for path in spool_mtimes} == spool_mtimes

    queued_by_id = {
        row["request_id"]: row for row in run_statement(awkward_dir, "email_outbox")
    }
    deliverable_ids = {
        request_id
        for request_id, row in queued_by_id.items()
        if row["recipient"] != "@"
    }
    assert as_multiset(ledger.select("request_id", "result")) == as_multiset(
        (request_id, "sent" if request_id in deliverable_ids else "refused")
        for request_id in queued_by_id
    )
    assert len(spool_mtimes) == len(deliverable_ids) > 0
    for path in spool_mtimes:
        message = email.message_from_bytes(
            path.read_bytes(), policy=email.policy.default
        )
        expected = queued_by_id[int(path.stem.removeprefix("letter-"))]
        assert message["To"] == expected["recipient"].strip()
        assert message.get_content() == expected["body"]


@dataclass
class FakeMailService:
    """Fake mail service that logs attempts to disk. The recipient's local part sets the outcome."""

    folder: Path
    deduplicates: bool = False

    def send(self, mail):
        attempt_log = self.folder / mail.key
        is_first_attempt = not attempt_log.exists()
        with attempt_log.open("a") as file:
            file.write("x")
        scenario = mail.recipient.partition("@")[0]
        if scenario == "crash" and is_first_attempt:
            raise MemoryError
        if scenario == "killed" and is_first_attempt:
            os._exit(1)
        persistent_failures = {"unknown": "refused", "down": "deferred"}
        transient_failures = (
            {"busy": "deferred", "cut": "unconfirmed"} if is_first_attempt else {}
        )
        return Receipt((persistent_failures | transient_failures).get(scenario, "sent"))

    def close(self):
        pass

    def attempts(self):
        return [
            len(attempt_log.read_text())
            for attempt_log in sorted(self.folder.glob("letter-*"))
        ]


def dispatch(spark, service, scenarios, **options):
    rows = [
        (n, f"{scenario}@mail.test", 1, "denial", "Re", "Hi")
        for n, scenario in enumerate(scenarios)
    ]
    dispatcher = Dispatcher(
        service, connections=1, max_attempts=3, first_wait_seconds=0, **options
    )
    ledger = dispatcher.dispatch(
        make_df(spark, rows, MESSAGE_SCHEMA), str(service.folder / "ledger")
    )
    return [
        (row.result, row.attempts) for row in ledger.orderBy("request_id").collect()
    ]


def test_retries_only_retryable_failures(spark, tmp_path):
    service = FakeMailService(tmp_path)
    scenarios = ["fine", "busy", "unknown", "cut", "a\r\nBcc: b", "down"]
    terminal_results = [
        ("sent", 1),
        ("sent", 2),
        ("refused", 1),
        ("unconfirmed", 1),
        ("refused", 0),
    ]
    assert dispatch(spark, service, scenarios) == [*terminal_results, ("deferred", 3)]
    assert dispatch(spark, service, scenarios) == [*terminal_results, ("deferred", 6)]
    assert service.attempts() == [1, 2, 1, 1, 6]


def test_large_queue_is_chunked_across_partitions(spark, tmp_path):
    message = make_df(
        spark, [(0, "fine@mail.test", 1, "denial", "Re", "Hi")], MESSAGE_SCHEMA
    )
    messages = (
        spark.range(100_000).toDF("request_id").crossJoin(message.drop("request_id"))
    )
    ledger = FolderTable.ensure(
        spark, str(tmp_path / "ledger"), LEDGER_SCHEMA, key=["request_id"]
    )
    chunks = Dispatcher(FakeMailService(tmp_path), connections=1)._due_chunks(
        messages, ledger
    )
    partition_counts = (
        chunks.groupBy(F.spark_partition_id()).agg(F.sum(F.size("messages"))).collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 100_000 and max(sizes) < 26_000


def test_single_connection_sends_each_message_once_across_lanes(spark, tmp_path):
    service = FakeMailService(tmp_path)
    scenarios = ["crash" if n == 30 else "fine" for n in range(60)]
    results = as_multiset(dispatch(spark, service, scenarios, lane_size=15))
    assert results == {("sent", 1): 59, ("unconfirmed", 0): 1}
    assert service.attempts() == [1] * 60


def test_task_retry_does_not_resend(spark, tmp_path):
    service = FakeMailService(tmp_path)
    assert dispatch(spark, service, ["crash"]) == [("unconfirmed", 0)]
    assert service.attempts() == [1]


@pytest.mark.parametrize(("mood", "most_in_doubt"), [("crash", 1), ("killed", 10)])
@pytest.mark.parametrize(
    "troubled", [[14], [14, 57]], ids=["task is retried", "job stops"]
)
def test_failure_leaves_only_in_flight_chunk_unconfirmed(
    spark, tmp_path, mood, most_in_doubt, troubled
):
    service = FakeMailService(tmp_path)
    scenarios = [mood if n in troubled else "fine" for n in range(200)]
    if len(troubled) > 1:
        with pytest.raises(Exception, match="MemoryError|crashed"):
            dispatch(spark, service, scenarios)
    results = as_multiset(dispatch(spark, service, scenarios))
    unconfirmed_count = most_in_doubt * len(troubled)
    assert results == {
        ("sent", 1): 200 - unconfirmed_count,
        ("unconfirmed", 0): unconfirmed_count,
    }
    assert set(service.attempts()) == {1}


def test_resends_unconfirmed_messages_when_service_deduplicates(spark, tmp_path):
    results = dispatch(
        spark, FakeMailService(tmp_path, deduplicates=True), ["crash", "cut"]
    )
    assert [result for result, _ in results] == ["sent", "sent"]


def test_task_stops_sending_after_max_failures(spark, tmp_path):
    results = dispatch(spark, FakeMailService(tmp_path), ["down"] * 5, max_failures=2)
    assert sorted(results) == [("deferred", 0)] * 3 + [("deferred", 3)] * 2


@pytest.mark.parametrize(
    ("step", "error", "expected"),
    [
        ("starttls", ConnectionResetError(), "deferred"),
        ("sendmail", smtplib.SMTPDataError(451, b"later"), "deferred"),
        (
            "sendmail",
            smtplib.SMTPRecipientsRefused({"b@mail.test": (550, b"who")}),
            "refused",
        ),
        ("sendmail", smtplib.SMTPServerDisconnected(), "unconfirmed"),
        ("sendmail", None, "sent"),
    ],
)
def test_smtp_errors_are_classified_by_retryability(monkeypatch, step, error, expected):
    connection = MagicMock(**{f"{step}.side_effect": error})
    monkeypatch.setattr(smtplib, "SMTP", MagicMock(return_value=connection))
    mail = Mail("key", "a@mail.test", "b@mail.test", "Re", "Hi")
    assert SmtpRelay("relay.test").send(mail).result == expected
