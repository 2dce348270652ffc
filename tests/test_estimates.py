"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from claimpost.plans.quality.keys import (
    WATCHED_KEYS,
    approx_frequent_keys,
    find_frequent_values,
)
from claimpost.plans.reports.compliance import letter_review_sample, sample_by_state
from claimpost.plans.reports.timeliness import (
    DELAY_QUANTILES,
    approx_letter_delay_quantiles,
)
from claimpost.plans.reports.volume import approx_requested_claims
from claimpost.statements import get_statement
from tests.support import as_multiset, get_executed_plan, run_sql, run_statement


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, sample_data):
    return awkward_dir if request.param == "awkward" else str(sample_data / "sf0.1")


def test_frequent_keys(spark, data_dir):
    estimates = approx_frequent_keys(spark, data_dir).collect()
    for table, column in WATCHED_KEYS.items():
        keys_sql = (
            f"SELECT upper(rtrim({column}, ' ')) AS key FROM {table} WHERE key <> ''"
        )
        exact = Counter(key for (key,) in run_sql(data_dir, keys_sql)[1])
        total = sum(exact.values())
        rows = [row for row in estimates if row.source == f"{table}.{column}"]
        assert {key for key in exact if exact[key] >= total / 1_000} <= {
            r.key_value for r in rows
        }
        for row in rows:
            assert row.total_rows == total
            assert exact[row.key_value] >= total / 2_000
            assert abs(row.approx_count - exact[row.key_value]) <= total / 2_000


def test_detects_value_at_frequency_threshold_in_high_cardinality_column(spark):
    key = F.expr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 ELSE id END"
    )
    (row,) = find_frequent_values(spark.range(600_000), key).collect()
    assert row.key_value == -1 and abs(row.approx_count - 600) <= 300


def test_requested_claims(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT period, count(DISTINCT request_id), count(DISTINCT upper(rtrim(claim_number, ' ')))
        FROM letter_requests,
            unnest([strftime(requested_at, '%Y-%m'), strftime(requested_at, '%Y'), 'all']) p(period)
        WHERE rtrim(claim_number, ' ') <> ''
        GROUP BY period
        """,
    )
    estimates = approx_requested_claims(spark, data_dir).collect()
    for row, (period, request_count, claim_count) in zip(
        sorted(estimates), sorted(exact), strict=True
    ):
        assert row == (
            period,
            request_count,
            pytest.approx(claim_count, rel=0.05, abs=2),
        )


def test_delay_quantiles(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""
        SELECT letter_type, date_trunc('month', requested_at)::DATE,
            list_sort(list(requested_at::DATE - loss_date))
        FROM ({get_statement("routed_requests")}) JOIN claims USING (claim_id)
        WHERE status = 'ok' AND loss_date IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = approx_letter_delay_quantiles(spark, data_dir).collect()
    for row, (letter_type, month, delays) in zip(
        sorted(estimates), sorted(exact), strict=True
    ):
        size = len(delays)
        assert row[:3] == (letter_type, month, size)
        for name, quantile in DELAY_QUANTILES.items():
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == row[name]]
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.005 * size + 1
            )


def test_review_sample_stratifies_denial_letters_by_state(spark, awkward_dir):
    populations = defaultdict(set)
    for claim in run_statement(awkward_dir, "denials_by_claim"):
        if claim["denied"]:
            populations[claim["state"]].add(claim["claim_id"])
    letters = run_statement(awkward_dir, "render_letters")
    bodies = {
        row["claim_id"]: row["body"]
        for row in letters
        if row["letter_type"] == "denial"
    }

    sampled_rows = letter_review_sample(spark, awkward_dir, size=4).collect()
    assert len({row.claim_id for row in sampled_rows}) == len(sampled_rows)
    assert Counter(row.state for row in sampled_rows) == {
        state: min(4, len(claim_ids)) for state, claim_ids in populations.items()
    }
    for row in sampled_rows:
        assert row.claim_id in populations[row.state]
        assert (row.population, row.body) == (
            len(populations[row.state]),
            bodies[row.claim_id],
        )


def test_sampling_is_uniform_deterministic_and_limited_before_shuffle(spark):
    claims = spark.range(40_000).select(
        F.col("id").alias("claim_id"), F.expr("id % 20 AS state")
    )
    sample = sample_by_state(claims, 50, seed=0)
    assert "row_number(), 50, Partial" in get_executed_plan(sample)
    sampled_rows = sample.collect()
    assert mean(row.claim_id / 40_000 for row in sampled_rows) == pytest.approx(
        0.5, abs=0.045
    )
    assert as_multiset(
        sample_by_state(claims.orderBy(F.desc("claim_id")), 50, seed=0)
    ) == as_multiset(sampled_rows)
    assert as_multiset(sample_by_state(claims, 50, seed=1)) != as_multiset(sampled_rows)
