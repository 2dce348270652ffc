"""Test product quantization against a brute-force reference implementation."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from claimpost.llm.gnat import Gnat
from claimpost.llm.queries import read_corpus_table, vector_codes
from claimpost.llm.vector_codes import ProductQuantizer
from tests.llm.support import (
    make_embeddings_df,
    make_edge_case_vectors,
    filter_finite_vectors,
)
from tests.support import as_multiset


def pairwise_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def reference_vector_codes(rows):
    rows = sorted(
        filter_finite_vectors(rows),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    width = 4 * math.ceil(max(len(row[1]) for row in rows) / 4)
    points = [
        [math.floor(1024 * x) for x in v] + [0] * (width - len(v)) for _, v, _ in rows
    ]
    codes, errors, codebook_values = [""] * len(rows), 0, []
    for subvectors in np.hsplit(np.array(points), 4):
        codebook = subvectors[:256].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, codebook).argmin(
                axis=1
            )
            for index in set(assignments):
                codebook[index] = subvectors[assignments == index].sum(axis=0) // sum(
                    assignments == index
                )
        distances = pairwise_squared_distances(subvectors, codebook)
        codes = [
            f"{code}{index:02x}" for code, index in zip(codes, distances.argmin(axis=1))
        ]
        errors, codebook_values = (
            errors + distances.min(axis=1),
            codebook_values + codebook.ravel().tolist(),
        )
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return [
        (r[0], code, e, error_by_label[r[2]], digest)
        for r, code, e in zip(rows, codes, errors)
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    entries=st.integers(1, 256),
    width=st.integers(1, 5),
    spread=st.sampled_from([1, 3, 30, 1_000]),
    stretch=st.sampled_from([1, 499_999]),
    degree=st.sampled_from([2, 5, 12]),
)
def test_gnat_finds_nearest_centroid_and_breaks_ties_by_index(
    seed, entries, width, spread, stretch, degree
):
    points = stretch * np.random.default_rng(seed).integers(
        -spread, spread, (entries + 60, width)
    )
    codebook = points[:entries]
    queries = points[entries - 1 :]
    actual = Gnat(codebook, degree, 2).nearest(queries)
    distances = pairwise_squared_distances(queries, codebook)
    assert actual.index.tolist() == distances.argmin(axis=1).tolist()
    assert actual.squared.tolist() == distances.min(axis=1).tolist()


def test_gnat_prunes_subtrees_on_clustered_data():
    rng = np.random.default_rng(1)
    centres = rng.integers(-999, 999, (8, 16))
    points = centres[np.arange(2_256) % 8] + rng.integers(0, 50, (2_256, 16))
    assert Gnat(points[:256]).nearest(points[256:]).comparisons < 0.2 * 256 * 2_000


@pytest.mark.parametrize(("count", "width"), [(700, 8), (5, 6)])
def test_codes_match_reference_on_edge_cases(spark, tmp_path, count, width):
    coarse_vectors = np.random.default_rng(2).integers(-12, 12, (count, width)) / 2_048
    rows = [
        (count - n, vector, n % 3 or None)
        for n, vector in enumerate(coarse_vectors.tolist())
    ]
    rows += make_edge_case_vectors(width)
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert as_multiset(vector_codes(spark, str(tmp_path))) == as_multiset(
        reference_vector_codes(rows)
    )


def test_codes_match_reference_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = read_corpus_table(spark, data_dir, "embeddings").collect()
    assert as_multiset(vector_codes(spark, data_dir)) == as_multiset(
        reference_vector_codes(rows)
    )


def test_encode_decode_round_trips_small_dataset(spark):
    vectors = np.random.default_rng(3).normal(size=(20, 8))
    df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    quantizer = ProductQuantizer.fit(df, iterations=1)
    encoded_df = quantizer.encode(df).orderBy("vec_id")
    decoded = encoded_df.select(
        quantizer.decode(F.when(F.col("vec_id") > 0, F.col("code")))
    ).collect()
    assert decoded[0][0] is None
    assert np.abs([row[0] for row in decoded[1:]] - vectors[1:]).max() < 0.51 / 1_024


def test_saved_codebooks_encode_new_vectors_identically_and_cannot_be_overwritten(
    spark, out_dir
):
    vectors = np.random.default_rng(4).normal(size=(60, 8)).tolist()
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    quantizer = ProductQuantizer.fit(
        make_embeddings_df(spark, rows[:30]), entries=9, iterations=1
    )
    quantizer.save(spark, out_dir)
    loaded = ProductQuantizer.load(spark, out_dir)
    held_out_df = make_embeddings_df(spark, rows[30:])
    assert loaded.sha256 == quantizer.sha256
    assert as_multiset(loaded.encode(held_out_df)) == as_multiset(
        quantizer.encode(held_out_df)
    )
    with pytest.raises(FileExistsError):
        quantizer.save(spark, out_dir)
    with pytest.raises(PythonException, match="more than the 8 components"):
        loaded.encode(make_embeddings_df(spark, [(1, [0.0] * 9, 0)])).collect()


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [math.nan], 0)]])
def test_encode_returns_no_codes_without_valid_vectors(spark, rows):
    df = make_embeddings_df(spark, rows)
    assert ProductQuantizer.fit(df).encode(df).isEmpty()


def test_fit_rejects_component_that_would_overflow(spark):
    with pytest.raises(ValueError, match="a component is beyond"):
        ProductQuantizer.fit(make_embeddings_df(spark, [(1, [-3e38, 0, 0, 0], 0)]))
