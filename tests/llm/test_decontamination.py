"""Test greedy string tiling and contamination detection against brute-force references."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimpost.llm.decontamination import find_contamination
from claimpost.llm.queries import benchmark_contamination, read_corpus_table
from claimpost.llm.tiling import greedy_string_tiling
from tests.llm.support import TextGenerator, documents, make_edge_case_docs
from tests.support import as_multiset, make_df

ITEMS_SCHEMA = "item_id long, text string"


def reference_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(p, t):
        size = 0
        while (
            p + size < len(pattern)
            and pattern[p + size : p + size + 1] == text[t + size :][:1]
        ):
            size += 1
        return -size, p, t

    while matches := [
        match_at(p, t) for p in range(len(pattern)) for t in range(len(text))
    ]:
        size, p, t = min(matches)
        if -size < min_length:
            break
        pattern[p : p - size], text[t : t - size] = ["used"] * -size, ["taken"] * -size
        tiles.append((p, t, -size))
    return tiles


def hash_words(text):
    return [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]


TOKEN_RUNS_STRATEGY = st.lists(
    st.sampled_from([[0], [1], [2], [0, 1] * 6, list(range(25))]), max_size=7
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(TOKEN_RUNS_STRATEGY, TOKEN_RUNS_STRATEGY, st.integers(1, 5))
def test_tiling_matches_naive_greedy_search(pattern, text, min_length):
    pattern, text = sum(pattern, []), sum(text, [])
    assert greedy_string_tiling(pattern, text, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_contamination_matches_all_pairs_tiling(spark):
    text_gen = TextGenerator(4)
    prefix = "which of the following is true of".split()
    items = [(n, " ".join(prefix * (n % 2) + text_gen.words(6 + n))) for n in range(24)]
    items += [
        (None, text_gen.text(12)),
        items[0],
        (30, None),
        (31, ""),
        (32, "one"),
        (33, "la " * 9),
    ]

    def make_contaminated_text(index):
        words = items[index % 25][1].split()
        splits = sorted(text_gen.sample(range(len(words)), 2))
        parts = [words[: splits[0]], words[splits[0] : splits[1]], words[splits[1] :]]
        sampled_parts = text_gen.sample(parts, text_gen.choice([1, 2, 3, 3]))
        return ". ".join(
            text_gen.text(5) + " “" + ",\n".join(part).title() for part in sampled_parts
        )

    rows = [(n, make_contaminated_text(n)) for n in range(100)] + [
        (100, " ".join(prefix)),
        *make_edge_case_docs(),
    ]
    rows += [(None, items[2][1]), (101, items[4][1]), (101, items[4][1])]
    expected = []
    for doc_id, text in set(rows):
        for item_id, item in set(items):
            tiles = greedy_string_tiling(
                hash_words(item), hash_words(text), min(len(hash_words(item)), 4) or 1
            )
            if (
                tiles
                and (coverage := sum(t.length for t in tiles) / len(hash_words(item)))
                >= 0.5
            ):
                expected.append((doc_id, item_id, coverage, tiles))

    actual = find_contamination(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert as_multiset(actual.drop("text_hash")) == as_multiset(expected)
    assert sum(len(tiles) > 1 for *_, tiles in expected) > 10


def test_detects_short_and_cjk_items_including_at_end_of_long_text(spark):
    long_text = TextGenerator(22).text(200_000)
    items = [
        (1, "世界上最高的山峰是哪一座？"),
        (2, "Define entropy."),
        (3, "17 times 23"),
        (4, "?"),
    ]
    rows = [
        (1, "老师问我们：世界上最高的山峰是哪一座？没有人回答。"),
        (2, f"{long_text} DEFINE\nentropy, then 17 times 23"),
        (3, "Entropy: define it 17 times. 世界上有很多山。"),
        (4, f"是哪一座 {long_text} 世界上最高的山峰"),
    ]
    actual = find_contamination(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert as_multiset(actual.select("doc_id", "item_id", "coverage")) == as_multiset(
        [(1, 1, 1.0), (2, 2, 1.0), (2, 3, 1.0), (4, 1, 1.0)]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_input_has_no_contamination(spark, rows, items):
    assert find_contamination(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_corpus_table(spark, data_dir).collect()
    }
    actual = benchmark_contamination(spark, data_dir).collect()
    assert all(row.contaminated == (row.coverage is not None) for row in actual)
    assert as_multiset(row[:2] for row in actual) == as_multiset(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
