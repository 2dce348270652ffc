"""Small edge-case input tables with many nulls, duplicates, ties, dirty keys and extreme values.

All names, addresses, adversarial strings and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from claimpost.plans.coverage.feed import HEADER

# Shortly before the DST transition (02:00 to 03:00) in the test session's time zone.
START = datetime(2024, 3, 10, 0, 30)

CLAIM_IDS = [-7, 0, *range(1, 110), 2**40, 2**62 + 1]
NEW_CLAIM_IDS = list(range(500, 512))
POLICIES = ["FLEET"] * 5 + ["P-1", "P-2", "P-3", "P-é", "P-𝐀", "P-4"]
VINS = [
    *(
        f"Q{maker}AAAAAAAAAAAA{serial:03d}"
        for maker in "1B"
        for serial in (0, 1, 2, 11, 120)
    ),
    "Q1AAAAAAAAAAA𝐀000",
    "UNKNOWN",
]
NAMES = [
    "Ada Quill",
    "Quill, Ada",
    "ADA  QUILL",
    "Ada Quall",
    "Ida Qualls",
    "Bo O'Vine",
    "bo o'vine",
    "Zoë {claim_number} \\ $1",
    "Велдрана Орзуник",
    'Line\nBreak & "Sons" <fleet>',
    "Al",
    ",",
    "",
    "  ",
    None,
]
AMOUNTS = [0, 5, 500, 500, 500, 1_000, 1_000, 25_000, 25_001, 2**63 - 1, -1, None]
STATES = ["CA", "CA", "CA", "TX", "NY", "AZ", "AZ"]
DATE_TEXTS = ["2024-02-29", "2024-03-01", "0001-01-01", "9999-12-31", None]
BAD_DATE_TEXTS = [
    "2023-02-29",
    "0000-01-01",
    "2024-3-1",
    "2024-03-01\n",
    " 2024-03-01",
    "",
    "n/a",
]

TEMPLATES = [
    (
        "acknowledgment",
        "Claim {claim_number} {vehicle}",
        "Dear {insured_name},\n\n{{loss_date}} on {policy_number}:\n{vehicle_lines}\n{signature}",
        "{vehicle}: ${bi_per_person}/{bi_per_accident} {pd_limit} {comp_ded}{coll_ded} {loss_date}",
    ),
    (
        "denial",
        "{vehicle_lines}",
        "{denial_reason} 100%s \\{claim_number}",
        "{coverage_description}",
    ),
    ("Reminder ", "No placeholders", "{", "-"),
]
WORDING_RULES = [
    (30, None, " property ", "pd_limit", False),
    (10, None, "Person ", "bi_per_person", False),
    (20, "ca ", "Up to $", "bi_per_accident", False),
    (25, "CA", ", less $", "coll_ded", True),
    (26, "CA", ". See notice.", None, False),
    (40, "NY", "never shown", None, True),
    (50, "", "Blank state ", "PD_LIMIT", False),
]


class _RandomRowGenerator(random.Random):
    def dirty(self, key):
        variants = [
            key.lower(),
            key + "  ",
            key.title() + " ",
            " " + key,
            key + "\t",
            key + "\xa0",
        ]
        return self.choice([*variants, "", " ", None]) if self.random() < 0.25 else key

    def key(self, keys):
        return self.dirty(self.choice(keys))

    def number(self, max_number):
        skewed_numbers = [1, self.randint(1, max_number), self.randint(1, max_number)]
        return self.dirty(f"CLM-{self.choice(skewed_numbers)}")

    def time(self):
        return START + timedelta(
            days=self.choice([0, 0, 0, 0, 1, 6, 7, 30, 300]),
            minutes=10 * self.randrange(18),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def delay(self):
        hours = self.choice([0, 0, 1, 24, 72])
        return timedelta(hours=hours, microseconds=self.choice([0, 1]))

    def details(self, number):
        nearby_date = START.date() + timedelta(days=self.randint(-18, 4))
        loss_date = self.choice(
            [nearby_date] * 9 + [None, date(1900, 1, 1), date(2031, 1, 1)]
        )
        return (
            self.dirty(f"CLM-{number}"),
            self.key(POLICIES),
            loss_date,
            self.choice(NAMES),
        )

    def with_repeats(self, rows):
        with_duplicates = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(with_duplicates, len(with_duplicates))

    def coverage(self):
        coverage_type = self.key(["BI", "BI", "PD", "COMP", "COLL", "UM"])
        amounts = self.choices(AMOUNTS, k=4)
        return (
            self.key(POLICIES),
            self.key(VINS[2:]),
            coverage_type,
            *amounts,
            self.key(STATES),
        )

    def vehicle(self):
        return (
            self.choice(
                [*CLAIM_IDS[:-12], *CLAIM_IDS[-2:], *NEW_CLAIM_IDS, *[1] * 9, None]
            ),
            self.key(VINS),
            self.choice([2020, 2011, 0, None]),
            self.choice(["Alpha", "alpha ", "Ｂeta", "𝐀lpha", "", None]),
            self.choice(["Van", "{vehicle}", None]),
        )

    def request(self, request_id):
        requested_at = self.time()
        return (
            request_id,
            requested_at,
            self.number(125),
            self.key(
                [
                    "acknowledgment",
                    "acknowledgment",
                    "denial",
                    "DENIAL",
                    "acknowledgement",
                ]
            ),
            self.choice(["a@mail.test", "b@mail.test ", "@", "none", "", None]),
            self.key(["email", "email", "download"]),
            self.choice([1, 1, 2, 3, 4, 5, 6, 7, None]),
            requested_at + self.delay(),
        )

    def change(self, change_id, claims):
        claim_id = self.choice([*CLAIM_IDS[:45], *NEW_CLAIM_IDS, *[1] * 20])
        updated = self.details(self.randint(95, 120))
        is_deleted = self.random() < 0.2
        details = (
            [None] * 4
            if is_deleted
            else self.choice([updated, claims.get(claim_id, updated)])
        )
        changed_at = self.time()
        return (
            change_id,
            claim_id,
            changed_at,
            changed_at + self.delay(),
            is_deleted,
            *details,
        )

    def extract_row(self, row_id, claims):
        run_id = self.choice([1, 2, 3, 4, 6, 7, 8, 9, 99])
        claim_number, policy, loss_date, name = claims[self.choice(CLAIM_IDS[:30])]
        date_texts = DATE_TEXTS + BAD_DATE_TEXTS * 3 if run_id in (3, 9) else DATE_TEXTS
        if self.random() < 0.4:
            return (
                row_id,
                run_id,
                self.number(125),
                self.key(POLICIES),
                self.choice(date_texts),
                name,
            )
        return (
            row_id,
            run_id,
            claim_number,
            policy,
            loss_date and loss_date.isoformat(),
            name,
        )

    def feed_line(self):
        fields = ["" if field is None else str(field) for field in self.coverage()]
        if self.random() < 0.25:
            fields[0] = "P-NEW"
            fields[self.randint(3, 6)] = self.choice(
                ["007", "9" * 18, "1,000", " 5", "５", "5\n"]
            )
        line = "|".join(fields)
        malformed = [
            HEADER,
            HEADER.upper(),
            line + "|",
            line[:9],
            line.replace("|", ","),
            "",
        ]
        return self.choice([line] * 20 + malformed) + self.choice(
            ["", "", "", "\r", "\r\r", "\r\n"]
        )


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    claims = {claim_id: rng.details(claim_id % 100) for claim_id in CLAIM_IDS}
    claims[1] = ("CLM-1", "FLEET", START.date(), "Ada Quill")
    del claims[101]
    runs = [
        ("north", 0),
        ("north", 0),
        ("north", 1),
        ("north", 2),
        ("north", 3),
        ("north", 4),
    ]
    runs += [("North", 5), ("North", 1), ("south", 0)]
    return {
        "claims": [(claim_id, *details) for claim_id, details in claims.items()],
        "vehicles": rng.with_repeats([rng.vehicle() for _ in range(220)]),
        "coverages": rng.with_repeats([rng.coverage() for _ in range(380)]),
        "letter_requests": rng.with_repeats([rng.request(n) for n in range(-1, 420)]),
        "queued_emails": rng.with_repeats(
            [(rng.randrange(450), rng.time(), "a@mail.test") for _ in range(260)]
        ),
        "claim_changes": rng.with_repeats([rng.change(n, claims) for n in range(220)]),
        "claim_extracts": [rng.extract_row(n, claims) for n in range(300)],
        "coverage_feed": [(0, "a.txt", None)]
        + [(n, rng.choice(["a.txt", "b.txt"]), rng.feed_line()) for n in range(1, 240)],
        "sync_runs": [
            (run_id, source, START + timedelta(weeks=week), run_id != 6)
            for run_id, (source, week) in enumerate(runs, 1)
        ],
        "letter_templates": TEMPLATES,
        "wording_rules": WORDING_RULES,
    }
