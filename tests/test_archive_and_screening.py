"""Test that the letter archive is append-only and screening holds or releases each request."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from claimpost.cli import main
from claimpost.plans.letters.archive import LetterArchive, letter_archive
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.screening import presend_letter_screening
from claimpost.sources.folder_table import FolderTable
from claimpost.statements import get_statement
from tests.awkward import START, generate_edge_case_tables
from tests.support import assert_matches_sql, as_multiset, record_scans, write_tables

TEMPLATES = [("denial", "Claim {claim_number}", "Dear {insured_name}", "")]


def day(number):
    return START + timedelta(days=number)


def request(request_id, requested_at, number="C1"):
    return request_id, requested_at, number, "denial", None, "download", 1, requested_at


def read_parquet_bytes(folder):
    return {file: file.read_bytes() for file in Path(folder).rglob("*.parquet")}


def test_archive_stays_append_only_when_run_fails_before_writing_links(
    spark, awkward_dir, out_dir, monkeypatch
):
    times = sorted(row[1] for row in generate_edge_case_tables()["letter_requests"])
    initial_count = letter_archive(
        spark, awkward_dir, out_dir, before=times[len(times) // 2]
    ).count()
    initial_files = read_parquet_bytes(out_dir)
    original_append = FolderTable.append

    def fail_on_links_append(table, rows):
        if str(table).endswith("links"):
            raise OSError("power cut")
        return original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FolderTable, "append", fail_on_links_append)
        letter_archive(spark, awkward_dir, out_dir)
    archive = LetterArchive(spark, f"{out_dir}/letter_archive")
    assert 0 < initial_count == archive.letters().count() == archive.links.count()

    letters = letter_archive(spark, awkward_dir, out_dir)
    assert_matches_sql(letters, awkward_dir, get_statement("letter_archive"))
    assert archive.documents.count() == letters.drop("request_id").distinct().count()
    assert initial_files.items() < read_parquet_bytes(out_dir).items()


def test_reverted_text_reuses_original_version(spark, tmp_path, out_dir):
    edits = [("P", "ada"), ("P", "Ada"), ("Not printed", "Ada"), None]
    changes = [
        (n, 1, day(n), day(n), not edit, "C1", edit and edit[0], None, edit and edit[1])
        for n, edit in enumerate(edits, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        claims=[(1, "C1", "P", None, "Ada")],
        claim_changes=changes,
        letter_requests=[request(n, day(n)) for n in (0, 0, 1, 2, 3, 4)],
        letter_templates=TEMPLATES,
    )
    for _ in range(2):
        assert main(["archive", "--source", data_dir, "--destination", out_dir]) == 0
    write_tables(tmp_path)

    archive = LetterArchive(spark, f"{out_dir}/letter_archive")
    v1 = (1, day(0), "Dear Ada")
    v2 = (2, day(1), "Dear ada")
    actual = archive.letters().select(
        "request_id", "version", "first_requested_at", "body"
    )
    assert as_multiset(actual) == as_multiset([(0, *v1), (1, *v2), (2, *v1), (3, *v1)])
    assert archive.documents.count() == 2


@pytest.mark.parametrize("few", [0, 100])
def test_incremental_run_scans_stored_documents_once(
    spark, tmp_path, out_dir, monkeypatch, few
):
    for module in ("operators.joins", "plans.letters.book", "plans.letters.archive"):
        monkeypatch.setattr(f"claimpost.{module}.MAX_BROADCAST_ROWS", few)
    changes = [
        (n, 1, day(n), day(n), False, "C1", policy)
        for n, policy in ((2, "Q"), (4, "p "))
    ]
    requests = [request(n, day(n)) for n in (0, 3, 5)]
    requests += [
        request(6, day(0), "C2"),
        request(7, day(1), "C3"),
        request(8, day(1), None),
    ]
    data_dir = write_tables(
        tmp_path,
        claims=[(1, "C1", "P"), (2, "C2", None), (3, "C3", "P")],
        vehicles=[(1, "V"), (1, "V"), (1, None), (2, "V"), (None, "V")],
        coverages=[
            ("P", "V", "BI", 100),
            ("Q", "V", "BI", 200),
            (None, "V", "BI", 300),
        ],
        claim_changes=changes,
        letter_requests=requests * 2,
        letter_templates=[
            ("denial", "{claim_number}", "{vehicle_lines}", "{bi_per_person}")
        ],
    )
    letter_archive(spark, data_dir, out_dir, before=day(1))
    scans = record_scans(monkeypatch)
    letters = letter_archive(spark, data_dir, out_dir)
    assert_matches_sql(letters, data_dir, get_statement("letter_archive"))
    versions = dict(letters.select("request_id", "version").collect())
    assert versions == {0: 1, 3: 2, 5: 1, 6: 1, 7: 1}
    # One scan of the first run's links, and one of its documents.
    assert scans.count("0000000001.0000000001.rows") == 2


def test_held_letter_is_released_after_data_correction(spark, tmp_path, out_dir):
    def run_screening(insured_name):
        data_dir = write_tables(
            tmp_path,
            claims=[(1, "C1", "P", date(2024, 1, 1), insured_name)],
            vehicles=[(1, "V")],
            coverages=[
                ("P", "V", coverage_type, 1, 2, 3, None, "TX")
                for coverage_type in ("BI", "PD")
            ],
            letter_requests=[
                request(1, START),
                request(2, START),
                request(3, START, "unknown"),
            ],
            letter_templates=TEMPLATES,
        )
        presend_letter_screening(spark, data_dir, out_dir)
        letters = spark.read.parquet(f"{out_dir}/screened_letters")
        counts = dict(spark.read.parquet(f"{out_dir}/hold_counts").collect())
        return (
            as_multiset(letters.select("request_id", "decision", "hold_reasons")),
            counts,
        )

    held = as_multiset([(1, "held", ["gaps"]), (2, "held", ["gaps", "repeat"])])
    assert run_screening(" ") == (held, {"gaps": 2, "repeat": 1})
    assert run_screening("Ada") == (
        as_multiset([(1, "released", []), (2, "held", ["repeat"])]),
        {"repeat": 1},
    )


def test_screening_joins_coverage_once_for_checks_and_letters(
    spark, awkward_dir, monkeypatch
):
    join_calls, original_join = [], Book.join_coverage
    monkeypatch.setattr(
        Book,
        "join_coverage",
        lambda *args: join_calls.append(args) or original_join(*args),
    )
    screened_df = presend_letter_screening(spark, awkward_dir)
    assert_matches_sql(
        screened_df, awkward_dir, get_statement("presend_letter_screening")
    )
    assert len(join_calls) == 1


def test_screening_reads_coverage_and_requests_once(spark, tmp_path, monkeypatch):
    def make_email_request(request_id, number, address):
        return request_id, day(request_id), number, "denial", address, "email", 1, START

    # The claims, requests and addresses are synthetic.
    policies = ["P", "p ", "P", None, "P"]
    requests = [make_email_request(n, f"C{n}", "a@desk.example") for n in (1, 2, 4)]
    requests += [
        make_email_request(3, "C3", "b@desk.example"),
        make_email_request(5, "C5", None),
        make_email_request(6, None, "a@b"),
    ]
    base_coverages = [
        ("P", vin, coverage_type, 1, 2, 3, None, "TX")
        for vin in "VWX"
        for coverage_type in ("BI", "PD")
    ]
    edge_case_coverages = [
        ("p", "w ", "BI", None, None, None, None, "CA"),
        ("P", "V", "BI", 1, 2, None, None, None),
        ("P", "X", "PD", None, None, 3_000, None, "TX"),
        ("P", "Y", "PD", None, None, 3, None, "TX"),
        *((None, "V", "BI", limit, 2, 3, None, "TX") for limit in (1, 9_000)),
        *(("P", None, "BI", limit, 2, 3, None, "TX") for limit in (1, 9_000)),
    ]
    data_dir = write_tables(
        tmp_path,
        claims=[
            (n, f"C{n}", p, date(2024, n, 1), "Ada") for n, p in enumerate(policies, 1)
        ],
        vehicles=[
            (1, "V"),
            (1, "V"),
            (2, "W"),
            (3, "x"),
            (4, "V"),
            (5, None),
            (None, "W"),
        ],
        coverages=base_coverages + edge_case_coverages,
        letter_requests=requests * 2,
        letter_templates=[
            ("denial", "{claim_number}", "{vehicle_lines}", "{pd_limit}")
        ],
    )
    scans = record_scans(monkeypatch)
    screened_df = presend_letter_screening(spark, data_dir)
    assert_matches_sql(screened_df, data_dir, get_statement("presend_letter_screening"))
    assert dict(screened_df.select("request_id", "hold_reasons").collect()) == {
        1: [],
        2: ["coverage_conflict"],
        3: ["coverage_conflict", "unusual_amount", "unusual_address"],
        4: ["gaps"],
        5: ["gaps"],
    }
    assert (
        scans.count("coverages.parquet") == scans.count("letter_requests.parquet") == 1
    )
