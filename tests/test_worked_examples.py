"""Small test cases with hand-computed results. All names and addresses are synthetic."""

import uuid
from datetime import date, datetime

import pytest

from claimpost.jobs import JOBS
from claimpost.plans.changes.purge import PURGE_ORDER, purge_deleted_claims
from claimpost.schemas import INPUT_SCHEMAS
from claimpost.sources.catalog import CatalogTable
from tests.support import as_multiset, make_df, write_tables


def at(day):
    return datetime(2024, 12, day, 9)


def make_claim(claim_id, name="Ada", policy="P", loss_date=None):
    return claim_id, f"C{claim_id}", policy, loss_date, name


def change(change_id, claim_id, day, name):
    """Build a change record that sets the insured name, or deletes the claim if none is given."""
    claim_fields = make_claim(claim_id, name)[1:] if name else ()
    return change_id, claim_id, at(day), at(30), not name, *claim_fields


def request(request_id, claim_id, day=1, letter_type="denial", recipient="a@mail.test"):
    return (
        request_id,
        at(day),
        f"c{claim_id} ",
        letter_type,
        recipient,
        "email",
        7,
        at(day),
    )


CHANGES = [
    change(1, 1, 2, "Ada"),
    change(2, 1, 3, "Overruled"),
    change(3, 1, 3, "Ida"),
    change(3, 1, 3, "Ida"),
    change(4, 1, 5, None),
    change(5, 1, 7, "Ida"),
    change(6, 2, 4, None),
]
RUNS = [
    (1, "s", at(2), True),
    (2, "s", at(4), False),
    (3, "s", at(6), True),
    (4, "t", at(8), True),
]
EXTRACTS = [
    (1, 1, "C1", "P", None, "First"),
    (2, 1, "C2", "P", None, "Bo"),
    (3, 2, "C9", "P", None, "Never loaded"),
    (4, 3, "c1", "P", None, "First"),
    (5, 3, "C1 ", "P", "2024-02-29", "Second"),
    (6, 3, "C3", "P", None, "Cy"),
    (7, 4, "C4", "P", "2023-02-29", "Bad date"),
]

# Job name -> (input tables, columns to compare, expected rows).
EXAMPLES = {
    "claim_history": (
        {
            "claims": [make_claim(1), make_claim(2), make_claim(3)],
            "claim_changes": CHANGES,
        },
        "claim_id version valid_from valid_to insured_name",
        [
            (1, 1, None, at(3), "Ada"),
            (1, 2, at(3), at(5), "Ida"),
            (1, 3, at(7), None, "Ida"),
            (2, 1, None, at(4), "Ada"),
            (3, 1, None, None, "Ada"),
        ],
    ),
    "letters_to_reissue": (
        {
            "claims": [make_claim(1), make_claim(2)],
            "claim_changes": CHANGES,
            "letter_requests": [request(n, 1 + n // 4) for n in range(1, 6)],
            "queued_emails": list(zip([1, 2, 2, 3, 4, 5], map(at, [1, 1, 3, 6, 1, 4]))),
        },
        "request_id queued_at reason",
        [(1, at(1), "changed"), (3, at(6), "restored"), (4, at(1), "deleted")],
    ),
    "claim_audit_trail": (
        {
            "claims": [make_claim(1)],
            "claim_changes": CHANGES[2:6],
            "letter_requests": [request(1, 1, 3), request(1, 1, 3), request(2, 9)],
            "queued_emails": [(1, at(3)), (1, at(3)), (2, at(3))],
        },
        "event_number event_type source_id adjuster_id changed_fields",
        [
            (1, "change", 3, None, ["insured_name"]),
            (2, "request", 1, 7, []),
            (3, "email", 1, 7, []),
            (4, "deletion", 4, None, []),
            (5, "change", 5, None, ["claim_number", "policy_number", "insured_name"]),
        ],
    ),
    "acknowledgment_backlog": (
        {
            "claims": [
                make_claim(1, loss_date=date(2024, 11, 16)),
                make_claim(2, loss_date=date(2024, 12, 2)),
                make_claim(3),
            ],
            "letter_requests": [request(1, 2, 1), request(2, 1, 3, "acknowledgment")],
        },
        "day waiting_claims overdue_claims",
        [(at(1).date(), 1, 0), (at(2).date(), 2, 1), (at(3).date(), 1, 0)],
    ),
    "coverage_conflicts": (
        {
            "coverages": [
                ("P", "V1", "BI", 10, 40, 1, 1, "TX"),
                ("p", "v1 ", "bi", 20, 30, 2, 2, "ca"),
                ("P", "V2", "COLL", 1, 1, 1, 0, None),
                ("P", "V2", "COLL", 2, 2, 2, 5, None),
                ("P", "V3", "PD", 1, 1, 7, 1, "CA"),
                ("P", "V3", "PD", 2, 2, None, 2, "ca "),
                ("P", None, "PD", 1, 1, 1, 1, "CA"),
                ("P", None, "PD", 2, 2, 2, 2, "TX"),
            ]
        },
        "vin conflicting_fields states mixed_bi",
        [
            ("V1", ["bi_per_person", "bi_per_accident", "state"], ["CA", "TX"], True),
            ("V2", ["coll_ded"], [], False),
        ],
    ),
    "extract_run_diff": (
        {"sync_runs": RUNS, "claim_extracts": EXTRACTS},
        "run_id number previous_run_id change",
        [(3, "C1", 1, "changed"), (3, "C2", 1, "removed"), (3, "C3", 1, "added")],
    ),
    "sync_to_letter_replay": (
        {
            "sync_runs": RUNS,
            "claim_extracts": EXTRACTS,
            "claims": [make_claim(1)],
            "vehicles": [(1, "V", 2020, "Alpha", "Van")],
            "letter_templates": [
                (
                    "denial",
                    "",
                    "{insured_name}{loss_date}{vehicle_lines}",
                    "<{vehicle}>",
                )
            ],
            "letter_requests": [
                *(request(day, 1, day) for day in (1, 5, 6)),
                *(request(10 + claim_id, claim_id, 9) for claim_id in (2, 3, 4, 9)),
                request(20, 1, 9, "other"),
            ],
        },
        "request_id outcome extract_row_id body",
        [
            (1, "not_yet_synced", None, None),
            (5, "served", 1, "First<2020 Alpha Van>"),
            (6, "served", 5, "Second2024-02-29<2020 Alpha Van>"),
            (12, "dropped", None, None),
            (13, "served", 6, "Cy<  >"),
            (14, "never_synced", None, None),
            (19, "never_synced", None, None),
            (20, "unknown_type", None, None),
        ],
    ),
    "misdirected_email_check": (
        {
            "claims": [
                make_claim(n, policy=policy) for n, policy in enumerate("PpQR ")
            ],
            "letter_requests": [
                request(n, claim_id, recipient=f"{local_part}@")
                for n, (claim_id, local_part) in enumerate(
                    zip([0, 1, 1, 1, 2, 2, 3, 4], "bBaaxwyz")
                )
            ],
        },
        "request_id support usual_address verdict",
        [
            *((n, 2, "B@", "usual") for n in (0, 1)),
            *((n, 1, "B@", "unusual") for n in (2, 3)),
            *((n, 1, "W@", "tied") for n in (4, 5)),
            (6, 1, "Y@", "only"),
            (7, None, None, "no_policy"),
        ],
    ),
    "rule_based_wording": (
        {
            "coverages": [
                ("P", "V1", "PD", 0, 0, 5, 0, "S7"),
                ("P", "V2", "PD", 0, 0, 5, 0, "ZZ"),
            ],
            "wording_rules": [
                (
                    n,
                    f"s{n // 3}",
                    f"<{n}>",
                    ["pd_limit", "coll_ded", None][n % 3],
                    n % 3 < 2,
                )
                for n in range(6_000)
            ],
        },
        "vin used_default coverage_description",
        [("V1", False, "<21>5<23>"), ("V2", True, "")],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables, columns, _ = EXAMPLES[name]
        return as_multiset(
            JOBS[name](spark, write_tables(base_dir / name, **tables)).select(
                columns.split()
            )
        )

    return side_by_side(test_worked_example, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert results[name].result() == as_multiset(EXAMPLES[name][2])


def test_interrupted_purge_recovers_on_rerun(spark, out_dir, monkeypatch):
    # Claim 2 is deleted. Claim 1 used number C2 before it, and claim 3 owns C3, which it took later.
    tables = {
        "claims": [(1, "C2"), (2, "C2"), (3, "C3")],
        "claim_changes": [(1, 2, at(1), at(1), False, "C3"), change(2, 2, 2, None)],
        "vehicles": [(2, "V"), (2, "V"), (1, "W"), (None, "X")],
        "letter_requests": [request(1, 2), request(2, 3)],
        "queued_emails": [(1, at(1)), (2, at(1)), (9, at(1))],
        "claim_extracts": [(1, 1, "c2"), (2, 1, None)],
    }
    database = f"purge_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    for name, rows in tables.items():
        make_df(spark, rows, INPUT_SCHEMAS[name]).write.saveAsTable(
            f"{database}.{name}"
        )
    original_replace = CatalogTable.replace

    def interrupt_claims_overwrite(table, df):
        if table.name.endswith(".claims"):
            table.truncate()
            raise KeyboardInterrupt
        original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogTable, "replace", interrupt_claims_overwrite)
        purge_deleted_claims(spark, f"catalog:{database}", out_dir)
    report_df = purge_deleted_claims(spark, f"catalog:{database}", out_dir)

    assert as_multiset(report_df.dropna()) == as_multiset([("claim_changes", 2, 2, 0)])
    remaining_ids = [
        {row[0] for row in spark.table(f"{database}.{n}").collect()}
        for n in PURGE_ORDER
    ]
    assert remaining_ids == [{2, 9}, {2}, {2}, {1, None}, {1, 3}, set()]
    with pytest.raises(ValueError, match="cannot be purged"):
        purge_deleted_claims(spark, out_dir, out_dir)
