"""Tests comparing suffix sorting with Python's sort, and passage removal with a brute-force window lookup."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimpost.llm.anchor_tallies import MAX_FAN_OUT, AnchorCounter
from claimpost.llm.queries import read_corpus_table, repeated_passages
from claimpost.llm.suffix_dedup import remove_repeated_passages
from claimpost.llm.suffix_sort import sort_suffixes
from tests.llm.support import TextGenerator, documents, make_edge_case_docs
from tests.support import as_multiset


def reference_suffix_dedup(rows, width):
    ranked = [(2**63 if n is None else n, n, (text or "").encode()) for n, text in rows]
    min_rank_by_window = {}
    for rank, _, content in sorted(ranked, key=lambda row: -row[0]):
        min_rank_by_window.update(
            (content[offset : offset + width], rank)
            for offset in range(len(content) - width + 1)
        )
    for rank, doc_id, content in ranked:
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - width + 1):
            if min_rank_by_window[content[offset : offset + width]] < rank:
                duplicate_mask[offset : offset + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(content), spans, bytes(
            b for b, is_duplicate in zip(content, duplicate_mask) if not is_duplicate
        )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\x00", b"ab" * 9, b"a" * 30]), max_size=40
    ),
    st.integers(1, 60),
    st.sampled_from([0, 8, 16, 100]),
)
def test_sorts_suffixes_and_groups_ties(fragments, depth, shallow_depth):
    content = b"".join(fragments)
    suffixes = np.arange(max(len(content) - depth + 1, 0))
    text = np.frombuffer(content, np.uint8)
    bucket_bounds = np.array([0, len(suffixes)])
    suffix_array, run_bounds = sort_suffixes(
        text, suffixes, bucket_bounds, depth, shallow_depth
    )
    windows = [content[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(suffixes) and windows == sorted(windows)
    assert [windows[start] for start in run_bounds[:-1]] == sorted(set(windows))


@pytest.mark.parametrize(
    ("width", "frequent_anchor", "fan_out"),
    [(50, 8_192, MAX_FAN_OUT), (50, 3, MAX_FAN_OUT), (9, 20, MAX_FAN_OUT), (50, 3, 3)],
)
def test_passage_removal_matches_brute_force(
    spark, monkeypatch, width, frequent_anchor, fan_out
):
    monkeypatch.setattr("claimpost.llm.anchor_tallies.MAX_FAN_OUT", fan_out)
    text_gen = TextGenerator(3)
    passages = [text_gen.text(length) for length in (7, 9, 12, 30, 80)]

    def sample_excerpt():
        passage = text_gen.choice(passages)
        return passage[text_gen.randrange(20) : len(passage) - text_gen.randrange(20)]

    rows = [
        (n, "".join(text_gen.text(3) + sample_excerpt() for _ in range(n % 4)))
        for n in range(60)
    ]
    full_window = "0123456789" * 5
    rows += [
        (70, full_window),
        (71, f"<{full_window}>"),
        (72, full_window[:49]),
        (73, full_window + full_window),
        (74, "a" * 60),
    ]
    rows += [(80, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (81, "abcdefghijklmnopqrstuvwxyz")]
    rows += [(82, rows[-2][1] + rows[-1][1]), *make_edge_case_docs()]
    long_text = text_gen.text(12_000)
    rows += [(2**62, long_text), (90, long_text[:30_000] + "!" + long_text[30_000:])]

    actual = remove_repeated_passages(documents(spark, rows), width, frequent_anchor)
    assert as_multiset(actual) == as_multiset(reference_suffix_dedup(rows, width))


def test_shuffle_fan_in_is_bounded_and_anchors_stay_batched_at_100_tb():
    anchor_counter = AnchorCounter.for_corpus(50, 100 * 10**12, 16)
    rng = np.random.default_rng(7)
    passage = rng.bytes(700)
    mappers_per_group = Counter()
    for mapper_id in range(12):
        texts = [passage + rng.bytes(1_300) for _ in range(1_000)]
        batch = pa.record_batch(
            {"handle": 1_000 * mapper_id + np.arange(1_000), "text": texts}
        )
        rows = pa.Table.from_batches(anchor_counter.listed(iter([batch])))
        lengths = (
            rows["anchors"].combine_chunks().value_lengths().drop_null().to_numpy()
        )
        assert lengths.mean() > 20 and lengths.max() < 3 * lengths.mean()
        mappers_per_group.update(set(rows["tally"].to_pylist()))
    assert anchor_counter.passes == 2 and max(mappers_per_group.values()) <= 2


@pytest.mark.parametrize(
    "rows", [[], [(1, "short")], [(1, "nothing is repeated " + "here" * 9)]]
)
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert as_multiset(remove_repeated_passages(documents(spark, rows))) == as_multiset(
        reference_suffix_dedup(rows, 50)
    )


def test_sample_documents_match_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    rows = read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    assert as_multiset(repeated_passages(spark, data_dir)) == as_multiset(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_suffix_dedup(rows, 50)
    )
