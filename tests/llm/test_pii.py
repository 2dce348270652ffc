"""Tests comparing PII detection with reference regexes. All addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from claimpost.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    label_candidates,
)
from claimpost.llm.queries import read_corpus_table, personal_data_spans
from tests.llm.support import TextGenerator, documents, make_edge_case_docs
from tests.support import as_multiset, get_executed_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + position % 2), 10))
        for position, d in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_base_spans(docs):
    rows = find_personal_data(docs).collect()
    return [
        (row.doc_id, [span[:3] for span in row.spans if span.is_base]) for row in rows
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = (
        "a@b.c _d x.y @ . .. - + ( ) 1 00 255 256 10.0.0.1 0000000000255 😀 é \n".split(
            " "
        )
    )
    fragments += [
        " ",
        " ",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "9" * 12,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_500)]
    rows = [*enumerate(texts), (7, texts[7]), (8, "me@mail.test"), (None, "1.2.3.4")]
    rows += make_edge_case_docs(2_000)
    assert as_multiset(detect_base_spans(documents(spark, rows))) == as_multiset(
        (n, reference_spans(t)) for n, t in rows
    )


def test_long_repetitive_text_does_not_overflow_stack_or_hang(spark):
    size = 300_000
    texts = [
        "1" * size,
        "a" * size,
        "1 " * size,
        "a@" + "b." * size + "c",
        "a@b.c " * 20_000,
    ]
    assert dict(detect_base_spans(documents(spark, list(enumerate(texts))))) == {
        0: [],
        1: [],
        2: [],
        3: [("email", 0, 2 * size + 3)],
        4: [("email", 6 * n, 6 * n + 5) for n in range(20_000)],
    }


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    cases = {
        "Dear Maria Lopez, thank you.": [("name", "Maria Lopez")],
        "It was signed by Dr. Quillon Smith today.": [("name", "Quillon Smith")],
        "Under the General Public License in New York.": [],
        "Please call (202) 555-0100 soon.": [("local_phone", "(202) 555-0100")],
        "Or call +1 (202) 555-0100.": [],
        "Order 100-000-0000 has shipped.": [],
        "My SSN is 219-09-9999.": [("national_id", "219-09-9999")],
        "Part 000-00-0000": [],
        "IBAN: GB82 WEST 1234 5698 7654 32.": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "token = 'a1b2c3d4e5f6a7b8c9d0e1f2'": [("secret", "a1b2c3d4e5f6a7b8c9d0e1f2")],
        "See commit 9f8e7d6c5b4a39281706f5e4": [],
        "Write to kim [at] mail [dot] org": [
            ("spelled_email", "kim [at] mail [dot] org")
        ],
        "She lives at 12 Quiet Elm Street now.": [("address", "12 Quiet Elm Street")],
        "It counted 4111111111111112 steps.": [],
    }
    texts = list(cases)
    classifier_spans = {
        texts[doc_id]: [
            (s.kind, texts[doc_id][s.start : s.end]) for s in spans if not s.is_base
        ]
        for doc_id, spans in find_personal_data(
            documents(spark, list(enumerate(texts)))
        ).collect()
    }
    assert classifier_spans == cases


def detect_names(spark, texts):
    rows = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    return {
        (n, texts[n][s.start : s.end])
        for n, spans in rows
        for s in spans
        if s.kind == "name"
    }


def make_fake_name(text_gen):
    parts = (
        "".join(text_gen.choices(["ka", "mi", "ro", "zu", "te"], k=4)) for _ in range(2)
    )
    return " ".join(parts).title()


def test_detects_unlisted_names_from_context_cues(spark):
    text_gen = TextGenerator(23)
    names = [
        "Jessica Clark",
        "Priya Raman",
        "Siobhán O'Brien",
        "Jan-Willem van der Berg",
    ]
    names += [
        "Ngozi T. McAllister",
        "Иван Петров",
        *(make_fake_name(text_gen) for _ in range(14)),
    ]
    contexts = [
        "Dear {},",
        "Patient {} was admitted",
        "and Dr. {} then",
        "Regards,\n{}",
    ]
    contexts += ["my name is {}.", "so {} said no", "Written by {}", "Name: {}"]
    positives = [(context.format(name), name) for name in names for context in contexts]
    positives.append(("ask Mrs Okafor", "Okafor"))
    negative_contexts = [
        "It runs on {} today.",
        "Read {} first.",
        "The {} River floods.",
        "Dear {} Team,",
    ]
    texts = [text for text, _ in positives]
    texts += [
        template.format(make_fake_name(text_gen)) for template in negative_contexts * 60
    ]

    detected = detect_names(
        spark, [f"{text_gen.text(9)}. {text} {text_gen.text(9)}" for text in texts]
    )
    true_positives = detected & {(n, name) for n, (_, name) in enumerate(positives)}
    assert len(true_positives) == len(positives) == len(detected)


def test_learns_context_not_covered_by_labeling_functions_from_listed_names(spark):
    text_gen = TextGenerator(24)
    listed_names = [
        f"{a} {b}"
        for a in ("Anna", "Carlos", "Emma")
        for b in ("Dubois", "Meyer", "Smith")
    ]
    unlisted_names = [make_fake_name(text_gen) for _ in range(20)]
    texts = [f"We interviewed {name} yesterday." for name in unlisted_names]
    texts += [f"We bought {make_fake_name(text_gen)} shares." for _ in range(20)]
    assert not detect_names(spark, texts)

    training_texts = [f"We interviewed {name} yesterday." for name in listed_names * 5]
    training_texts += [
        f"It lies near {make_fake_name(text_gen)} Bank today." for _ in range(90)
    ]
    detected = detect_names(spark, texts + training_texts)
    assert {(n, name) for n, name in detected if n < len(texts)} == set(
        enumerate(unlisted_names)
    )


def test_estimates_reliabilities_from_agreement_without_ground_truth():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    size = 40_000
    true_labels = np.where(rng.random((size, 1)) < 0.35, 1, -1)
    votes = np.where(rng.random((size, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((size, 4)) < 0.7
    votes, counts = np.unique(votes, axis=0, return_counts=True)
    kind_indicators = np.ones((len(counts), 1))
    known_labels = np.zeros(len(counts))
    estimates, priors, _ = estimate_reliabilities(
        votes, kind_indicators, known_labels, counts
    )
    assert [*estimates, *priors] == pytest.approx([*accuracies, 0.35], abs=0.02)


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "me@mail.test")])
    for result in (label_candidates(docs), find_personal_data(docs)):
        assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_sample_documents_match_reference(spark, sample_data):
    def reference_summary(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()

    data_dir = str(sample_data / "sf0.01")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    actual = personal_data_spans(spark, data_dir).collect()
    assert as_multiset(row[:-1] for row in actual) == as_multiset(
        reference_summary(*row) for row in docs
    )
    doc_ids_with_secret = {
        doc_id for doc_id, text in docs if 'token = "' in text.lower()
    }
    assert doc_ids_with_secret <= {
        row.doc_id for row in actual if "secret:" in row.spans
    }
    assert not any("name:" in row.spans for row in actual)
