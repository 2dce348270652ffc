"""Test that the skew-resistant operators return the same rows as their naive equivalents."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from statistics import median_low

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimpost.operators.components import connected_components
from claimpost.operators.joins import (
    lookup_join,
    semi_join,
    bloom_prefilter,
    anti_join,
    with_children,
)
from claimpost.operators.ranking import (
    compute_lower_medians,
    with_count_rank,
    with_exclusive_running_total,
)
from claimpost.operators.similarity import build_fuzzy_match_edges
from claimpost.operators.timeline import Timeline, as_of_join
from tests.support import (
    as_multiset,
    edit_distance,
    get_executed_plan,
    make_df,
    least_connected,
)

NOON = datetime(2024, 3, 9, 12)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower AQE thresholds so a few thousand rows trigger a skew join."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    payload = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(9_000, numPartitions=4).select(
        key.alias("key"), payload.alias("payload")
    )


@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda df, keys_df: lookup_join(df, keys_df, ["key"]), id="lookup"
        ),
        pytest.param(lambda df, keys_df: semi_join(df, df, ["key"]), id="matched"),
        pytest.param(
            lambda df, keys_df: anti_join(df, keys_df.where("key > 0"), ["key"]),
            id="anti",
        ),
        pytest.param(
            lambda df, keys_df: with_children(keys_df, df, ["key"]), id="with_children"
        ),
    ],
)
def test_skewed_partition_is_split_between_aggregations(as_if_large, hot_rows, join):
    joined_df = join(hot_rows, hot_rows.groupBy("key").count())
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    df = make_df(spark, [("a", None), (None, "a")], "x string, y string")
    lookup_df = make_df(spark, [("a", None, 1)], "x string, y string, found int")
    assert as_multiset(lookup_join(df, lookup_df, ["x", "y"], "inner")) == as_multiset(
        []
    )
    assert as_multiset(
        lookup_join(df, lookup_df, ["x", "y"], "inner", null_safe=True)
    ) == as_multiset([("a", None, 1)])


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_timeline_matches_window_partitioned_by_key(spark):
    rng = random.Random(3)
    times = [
        None,
        datetime(1, 1, 1),
        *(NOON + timedelta(minutes=12 * n * n) for n in range(12)),
    ]
    keys = ["a", "a", "b", None]
    events_df = make_df(
        spark,
        [
            (rng.choice(keys), rng.choice(times), n, None if n % 3 else n)
            for n in range(150)
        ],
        "key string, at timestamp_ntz, n long, value long",
    )
    timeline = Timeline(["key"], "at", ["n"])
    value = F.col("value")
    result_df = timeline.with_previous(events_df, "previous", value)
    result_df = timeline.with_next(result_df, "next", value)
    result_df = timeline.with_running_sum(result_df, "sum", value)
    result_df = timeline.with_last_known(result_df, "known", value)

    window = Window.partitionBy("key").orderBy("at", "n")
    window_exprs = (
        F.lag(value),
        F.lead(value),
        F.sum(value),
        F.last(value, ignorenulls=True),
    )
    assert as_multiset(result_df) == as_multiset(
        events_df.select("*", *(expr.over(window) for expr in window_exprs))
    )


def test_as_of_join_start_time_is_inclusive(spark):
    tick = timedelta(microseconds=1)
    week = timedelta(weeks=1)
    expected = {
        NOON - tick: None,
        NOON: "old",
        NOON + week - tick: "old",
        NOON + 9 * week: "new",
    }
    df = make_df(
        spark, [(1, timestamp) for timestamp in expected], "key int, at timestamp_ntz"
    )
    states_df = make_df(
        spark,
        [(1, NOON, "old"), (1, NOON + week, "new"), (2, NOON - week, "other")],
        "key int, at timestamp_ntz, state string",
    )
    joined_df = as_of_join(df, states_df, ["key"], "at", "state")
    assert as_multiset(joined_df.select("at", "state")) == as_multiset(expected.items())


def test_count_rank_matches_window_rank(spark):
    rows = [(key, count) for key in ("a", None) for count in (9, 4, 4, 4, 2, 1, 1)]
    counts_df = make_df(spark, rows, "key string, n long")
    window = Window.partitionBy("key")
    expected_df = counts_df.select(
        "*", F.rank().over(window.orderBy(F.desc("n"))), F.sum("n").over(window)
    )
    assert as_multiset(with_count_rank(counts_df, ["key"], "n", "rank")) == as_multiset(
        expected_df
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(-5, 5), min_size=30, max_size=60
    )
)
def test_running_totals_and_medians_are_exact_across_bigint_range(spark, values):
    counts = [(None, value, count) for value, count in Counter(values).items()]
    histogram_df = make_df(spark, counts, "key string, value long, count long")
    totals_df = with_exclusive_running_total(
        histogram_df, ["key"], "value", "count", "below"
    )
    expected_totals = {
        value: sum(other < value for other in values) for value in values
    }
    assert as_multiset(totals_df.select("value", "below")) == as_multiset(
        expected_totals.items()
    )
    assert as_multiset(
        compute_lower_medians(histogram_df, ["key"], "value", "m")
    ) == as_multiset([(None, median_low(values))])


@pytest.mark.parametrize("final_edges", [0, 40, 1_000])
def test_connected_components_on_path_star_and_random_graphs(spark, final_edges):
    rng = random.Random(5)
    path_edges = list(pairwise(rng.sample(range(-100, 100), 120)))
    star_edges = [(2**62, 1_000 + leaf) for leaf in range(80)]
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(600, 700)) for _ in range(60)
    ]
    edges = path_edges + star_edges + random_edges
    edges_df = make_df(
        spark, [*edges, *star_edges, (9_999, 9_999)], "left long, right long"
    )
    expected = least_connected({node for edge in edges for node in edge}, edges)
    assert as_multiset(connected_components(edges_df, final_edges)) == as_multiset(
        expected.items()
    )


@pytest.mark.parametrize(
    "small_scope", [0, 6, 100], ids=["patterns", "mixed", "comparisons"]
)
@pytest.mark.parametrize("characters_per_edit", [0.5, 3])
def test_fuzzy_match_edges_yield_same_components_as_brute_force(
    spark, small_scope, characters_per_edit
):
    rng = random.Random(7)
    words = {
        (scope, "".join(rng.choices("ab𝐀", k=rng.randint(1, 9))))
        for scope in range(360)
        for _ in range(7 if scope < 60 else 2)
    }
    texts = dict(enumerate(sorted(words)))
    expected = {
        (left, right)
        for (left, (scope, a)), (right, (other_scope, b)) in combinations(
            texts.items(), 2
        )
        if scope == other_scope
        and edit_distance(a, b) <= min(2, min(len(a), len(b)) // characters_per_edit)
    }
    rows = [(node, *text) for node, text in texts.items()]
    df = make_df(spark, rows, "node long, scope int, text string")
    max_edits = F.least(F.floor(F.length("text") / characters_per_edit), F.lit(2))
    edges_df = build_fuzzy_match_edges(df, max_edits, small_scope)
    actual = {
        tuple(sorted(edge))
        for edge in edges_df.where("left != right").distinct().collect()
    }
    assert actual == expected if small_scope == 100 else actual <= expected
    assert least_connected(texts, actual) == least_connected(texts, expected)


def test_edge_count_scales_linearly_for_names_with_shared_prefix(spark):
    def count_edges_per_name(count):
        name = F.format_string("CONSOLIDATED NORTHERN HAULAGE BRANCH %06d", "id").alias(
            "text"
        )
        names_df = spark.range(count).select(
            F.lit(0).alias("scope"), name, F.col("id").alias("node")
        )
        return build_fuzzy_match_edges(names_df).count() / count

    assert count_edges_per_name(4_000) < 2 * count_edges_per_name(400) < 200


def test_bloom_prefilter_has_no_false_negatives_even_when_undersized(spark):
    df = make_df(
        spark, [(None,), *((key // 2,) for key in range(-600, 600))], "key long"
    )
    keys_df = make_df(
        spark, [(None,), (0,), *((key,) for key in range(-300, 300, 10))], "key long"
    )
    matches = as_multiset((key,) for key in range(-300, 300, 10) for _ in range(2))
    assert as_multiset(bloom_prefilter(df, keys_df, ["key"])) == matches
    assert (
        matches
        < as_multiset(bloom_prefilter(df, keys_df, ["key"], words=2))
        < as_multiset(df.dropna())
    )
