"""Tests comparing SimHash groups with reference fingerprints and brute-force pairwise matching."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from claimpost.llm.queries import read_corpus_table, simhash_groups
from claimpost.llm.simhash import (
    build_grid_masks,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import TextGenerator, documents, make_edge_case_docs
from tests.support import as_multiset, make_df, least_connected

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    votes = [2 * bits.count("1") > len(hashes) for bits in zip(*hashes)]
    return sum(vote << bit for bit, vote in enumerate(reversed(votes)))


def reference_groups(fingerprints, distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= distance]
    return least_connected(fingerprints, edges)


@pytest.mark.parametrize("distance", range(6))
def test_some_grid_masks_out_every_change_within_distance(distance):
    masks = build_grid_masks(distance)
    for axes in combinations(range(32), distance):
        changed_bits = sum(0b11 << 2 * axis for axis in axes)
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize(("distance", "cell_points"), [(4, 4_096), (4, 5), (2, 3)])
def test_connected_components_match_brute_force(spark, distance, cell_points):
    rng = random.Random(1)
    fingerprints = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 5]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    # These share the same segment counts, so only the exact Hamming distance distinguishes them.
    fingerprints += [
        int("".join(rng.choices(["01", "10"], k=12)) + "01" * 20, 2) for _ in range(40)
    ]
    fingerprints = {bits - (bits >> 63 << 64) for bits in fingerprints}

    fingerprints_df = make_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, cell_points).collect()
    assert least_connected(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


@pytest.mark.parametrize("cell_points", [4_096, 300])
def test_dense_cells_keep_groups_and_outliers_separate(spark, cell_points):
    rng = random.Random(3)
    # Equal segment counts put the centers in the same cell of every grid.
    centers = [int("".join(rng.choices(["01", "10"], k=31)), 2) for _ in range(400)]
    fingerprints = set(centers)
    for center in rng.choices(centers[:3], k=1_500):
        fingerprints.add(
            center ^ sum(1 << bit for bit in rng.sample(range(30), rng.randrange(9)))
        )

    fingerprints_df = make_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    groups = reference_groups(fingerprints)
    assert (
        least_connected(
            fingerprints,
            find_near_duplicate_edges(fingerprints_df, 4, cell_points).collect(),
        )
        == groups
    )
    assert len(centers) < len(set(groups.values())) < len(fingerprints) - 600


def test_groups_match_reference_for_near_duplicates_and_edge_cases(spark):
    text_gen = TextGenerator(2)
    base_words = text_gen.words(2_000)
    rows = [
        (n, " ".join([*base_words[: 50 * n], "changed", *base_words[50 * n + 1 :]]))
        for n in range(12)
    ]
    rows += [
        (20, "A b\tC\nd"),
        (21, "a  B c d"),
        (22, "É b c d"),
        (23, "é b c d"),
        (24, "a b"),
    ]
    rows += [(30, text_gen.text(200_000)), *make_edge_case_docs()]
    actual = near_duplicate_groups(documents(spark, rows)).collect()

    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(set(fingerprints))
    doc_groups = sorted(
        (row[0], groups[bits])
        for row, bits in zip(rows, fingerprints)
        if row[0] is not None
    )
    min_id_by_group = {group: doc_id for doc_id, group in reversed(doc_groups)}
    assert as_multiset(
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual
    ) == as_multiset(
        (doc_id, bits, min_id_by_group[groups[bits]])
        for (doc_id, _), bits in zip(rows, fingerprints)
    )
    assert sorted(row.doc_id for row in actual if row.kept) == sorted(
        min_id_by_group.values()
    )
    assert len(min_id_by_group) < len(set(fingerprints))


def test_sample_documents_match_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    fingerprints = {
        r.doc_id: reference_fingerprint(r.text)
        for r in read_corpus_table(spark, data_dir).collect()
    }
    groups = reference_groups(set(fingerprints.values()))
    min_id_by_group = {
        groups[bits]: doc_id
        for doc_id, bits in sorted(fingerprints.items(), reverse=True)
    }
    assert as_multiset(simhash_groups(spark, data_dir).drop("kept")) == as_multiset(
        (doc_id, f"{bits:016x}", min_id_by_group[groups[bits]])
        for doc_id, bits in fingerprints.items()
    )
