"""Test that tables that grow with business volume are not broadcast, regardless of file size."""

import pytest

from claimpost.plans.letters import archive, datasets, export, fulfillment, outbox
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.rendering import read_templates
from claimpost.plans.letters.routing import routed_requests
from claimpost.sources.tables import read_tables
from claimpost.statements import get_statement
from tests.awkward import START
from tests.support import (
    assert_matches_sql,
    as_multiset,
    get_planned_broadcasts,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # The claims, requests and address are synthetic.
    requests = [
        (n, START, f"C{n}", "denial", "a@desk.example", "email", 1, START)
        for n in (1, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("growing"),
        claims=[(n, f"C{n}", "P") for n in (1, 2, 3)],
        vehicles=[(n, f"V{n}") for n in (1, 2, 3)],
        coverages=[
            ("P", f"V{n}", "BI", n * 100, 1, None, None, "TX") for n in (1, 2, 3)
        ],
        letter_requests=requests * 2,
        queued_emails=[(1, START), (1, START), (9, START)],
        letter_templates=[
            ("denial", "{claim_number}", "{vehicle_lines}", "{bi_per_person}")
        ],
    )


@pytest.fixture
def as_many(monkeypatch):
    """Set the broadcast row threshold to zero so that any non-empty input exceeds it."""
    for module in ("operators.joins", "plans.letters.book", "plans.letters.archive"):
        monkeypatch.setattr(f"claimpost.{module}.MAX_BROADCAST_ROWS", 0)


def test_outbox_is_not_broadcast(spark, data_dir, out_dir):
    requests, queued = read_tables(spark, data_dir, "letter_requests", "queued_emails")
    pending_df = (
        outbox.Outbox(out_dir, queued).not_queued(requests).select("request_id")
    )
    assert as_multiset(pending_df) == as_multiset([(2,), (2,)])
    assert get_planned_broadcasts(pending_df) == []


@pytest.mark.parametrize(
    ("row_count", "broadcasts"), [(2, [{"claim_id"}]), (10**9, [])]
)
def test_claim_filter_is_broadcast_only_below_threshold(
    spark, data_dir, row_count, broadcasts
):
    book = Book.read(spark, data_dir)
    filtered_book = book.only(book.claims.where("claim_id < 3"), row_count)
    for df in (filtered_book.claims, filtered_book.vehicles):
        assert as_multiset(df.select("claim_id")) == as_multiset([(1,), (2,)])
        assert get_planned_broadcasts(df) == broadcasts


def test_links_and_drafts_are_not_broadcast_above_threshold(
    spark, data_dir, out_dir, as_many, monkeypatch
):
    original_materialized = archive.materialized
    broadcasts = []

    def materialized_spy(session, df):
        broadcasts.extend(get_planned_broadcasts(df))
        return original_materialized(session, df)

    monkeypatch.setattr(archive, "materialized", materialized_spy)
    archive.letter_archive(spark, data_dir, out_dir)
    assert not any({"claim_id", "draft"} <= columns for columns in broadcasts)

    broadcasts.clear()
    letters = archive.letter_archive(spark, data_dir, out_dir).select(
        "request_id", "body"
    )
    assert {"request_id"} not in broadcasts
    assert get_planned_broadcasts(letters) == []
    assert as_multiset(letters) == as_multiset([(1, "100"), (2, "200")])


def test_letter_data_requests_are_not_broadcast_above_threshold(
    spark, data_dir, as_many
):
    df = datasets.requested_letter_data(spark, data_dir)
    assert not any("request_id" in columns for columns in get_planned_broadcasts(df))
    assert_matches_sql(df, data_dir, get_statement("requested_letter_data"))


def test_decide_outcomes_does_not_broadcast_queued_ids(spark, data_dir):
    *tables, queued = read_tables(
        spark, data_dir, "letter_requests", "claims", "queued_emails"
    )
    result_df = fulfillment.decide_outcomes(routed_requests(*tables), queued)
    outcomes = result_df.select("request_id", "outcome")
    assert as_multiset(outcomes) == as_multiset([(1, "already_queued"), (2, "queued")])
    assert {"request_id", "was_queued"} not in get_planned_broadcasts(outcomes)


def test_requested_letters_are_not_broadcast_above_threshold(spark, data_dir, as_many):
    (requests,) = read_tables(spark, data_dir, "letter_requests")
    book = Book.read(spark, data_dir)
    templates = read_templates(spark, data_dir)
    letters = export.render_requested_letters(requests, book, templates)
    assert as_multiset(letters) == as_multiset(
        (n, "denial", 1, f"C{n}", f"C{n}", f"{n}00") for n in (1, 2)
    )
    assert {"claim_id", "letter_type", "request_count"} not in get_planned_broadcasts(
        letters
    )
