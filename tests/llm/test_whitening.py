"""Test whitening against NumPy's covariance and eigendecomposition."""

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimpost.llm.eigen import leading_eigenpairs
from claimpost.llm.queries import read_corpus_table, whitened_embeddings
from claimpost.llm.whitening import Whitener
from tests.llm.support import (
    make_embeddings_df,
    make_edge_case_vectors,
    filter_finite_vectors,
)


def reference_whitening(rows):
    rows = filter_finite_vectors(rows)
    width = max(len(row[1]) for row in rows)
    points = [
        tuple(math.floor(256 * c) for c in v) + (0,) * (width - len(v))
        for _, v, _ in rows
    ]
    distinct = np.array(sorted(set(points)))
    n = len(distinct)
    sums = distinct.sum(axis=0).tolist()
    covariance = np.cov(distinct.T, bias=True)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    for component in range(1, 5):
        eigenvalue = eigenvalues[-component]
        axis = eigenvectors[:, -component]
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        for (vec_id, _, _), x in zip(rows, points):
            deviation = sum((n * entry - total) ** 2 for entry, total in zip(x, sums))
            whitened = (x - distinct.mean(axis=0)) @ axis / math.sqrt(eigenvalue)
            yield vec_id, component, n, deviation, whitened, eigenvalue / covariance.trace(), 0


def assert_whitening_matches_reference(spark, data_dir):
    df = read_corpus_table(spark, data_dir, "embeddings")
    rows = df.select("vec_id", "embedding", "label").collect()
    actual, expected = (
        sorted(result, key=lambda row: str(row[:4]))
        for result in (
            whitened_embeddings(spark, data_dir).collect(),
            reference_whitening(rows),
        )
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], 0, 1e-9
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    spectrum=st.lists(
        st.sampled_from([0, 1e-9, 0.3, 1, 1 + 1e-15, 1 + 1e-10, 1.0001, 1.002, 7]),
        min_size=1,
        max_size=20,
    ),
    size=st.sampled_from([1e-6, 1, 1e18]),
    turned=st.integers(0, 20),
)
def test_eigenpairs_are_accurate_with_clustered_eigenvalues(spectrum, size, turned):
    rotation = np.eye(len(spectrum))
    turned = min(turned, len(spectrum))
    rotation[:turned, :turned] = np.linalg.qr(
        np.random.default_rng(4).normal(size=(turned,) * 2)
    )[0]
    matrix = size * (rotation * spectrum) @ rotation.T
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 6)
    assert eigenvalues / size == pytest.approx(sorted(spectrum)[::-1][:6], abs=1e-12)
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvectors))).max() < 1e-11
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-12 * size
    )


def test_whitening_matches_reference_on_sample_data(spark, sample_data):
    assert_whitening_matches_reference(spark, str(sample_data / "sf0.01"))


def test_whitening_matches_reference_on_edge_cases_and_duplicates(spark, tmp_path):
    vectors = (np.random.default_rng(5).normal(size=(200, 6)) * range(1, 7)).tolist()
    rows = [
        (n, vector, 0) for n, vector in enumerate(vectors + vectors[:1] * 100)
    ] + make_edge_case_vectors(6)
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_whitening_matches_reference(spark, str(tmp_path))


def test_whitening_is_stable_with_equal_variances_and_large_mean(spark):
    corners = [
        [60_000 + a / 256, b / 256 - 60_000, 5.0] for a in (0, 1) for b in (0, 1)
    ]
    df = make_embeddings_df(spark, [(n, vector, 0) for n, vector in enumerate(corners)])
    whitener = Whitener.fit(df)
    assert whitener.explained == pytest.approx([0.5, 0.5], abs=1e-14)
    assert whitener.identity_error < 1e-14

    large_count_whitener = replace(
        whitener, count=whitener.count << 31, sums=whitener.sums << 31
    )
    for fitted, deviation in [(whitener, 8), (large_count_whitener, None)]:
        row = fitted.transform(df).first()
        assert row.deviation == deviation and math.hypot(
            *row.whitened
        ) == pytest.approx(2**0.5)


def test_reloaded_whitener_matches_original_on_new_vectors(spark, out_dir):
    vectors = (np.random.default_rng(6).normal(size=(4_000, 5)) * range(1, 6)).tolist()
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    whitener = Whitener.fit(make_embeddings_df(spark, rows[::2]))
    held_out_df = make_embeddings_df(spark, rows[1::2])
    whitener.save(spark, out_dir)
    actual = sorted(Whitener.load(spark, out_dir).transform(held_out_df).collect())
    whitened = np.array([row.whitened for row in actual])
    assert np.allclose(
        whitened,
        [row.whitened for row in sorted(whitener.transform(held_out_df).collect())],
    )
    assert np.abs(np.cov(whitened.T) - np.eye(4)).max() < 0.15


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [0.5, 1.0], 0)] * 2])
def test_zero_variance_input_yields_no_components(spark, tmp_path, rows):
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).isEmpty()
