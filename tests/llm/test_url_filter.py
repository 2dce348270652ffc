"""Test URL rules against reference SQL and the model on held-out URLs. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
import xxhash

from claimpost.llm.queries import url_verdicts
from claimpost.llm.url_filter import (
    ALLOW,
    BLOCK,
    NUM_FOLDS,
    PRIOR_URLS,
    Rule,
    UrlModel,
    filter_urls,
    lexical_features,
)
from claimpost.statements import get_statement
from tests.support import as_multiset, make_df, run_sql

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com?x=/",
    "HTTPS://WWW.Example.COM/en/Ä?q#f",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://user@İ.net/es/\n?",
    "http://planet/fr/",
    "?to=http://x.net/fr/#://y.com/",
    "http://" + "a." * 100_000 + "net/es/" + "b/" * 100_000 + "?" + "c=&" * 100_000,
]


def make_labelled_urls(seed, count):
    """Yield (url, blocked) pairs in which each blocked URL has exactly one anomaly."""
    rng = random.Random(seed)

    def random_word():
        return "".join(rng.choices(["ta", "ne", "ri", "so", "la"], k=rng.randint(2, 7)))

    for _ in range(count):
        parts = dict(
            host=random_word(),
            top=rng.choice(["test", "example"]),
            path=random_word(),
            end=".htm",
        )
        anomalies = [
            {"host": f"{rng.getrandbits(48):012x}"},
            {"top": "invalid"},
            {"path": "/".join("abcdefg")},
            {"end": ".exe"},
            {"end": "?a=1&b=2&c=3&d"},
        ]
        parts |= rng.choice(anomalies) if (blocked := rng.random() < 0.4) else {}
        yield "https://{host}.{top}/{path}{end}".format(**parts), blocked


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Fit and save a model, then reload it as a later run would."""
    labelled_df = make_df(
        spark,
        [*make_labelled_urls(1, 2_000), (None, True), ("x", None)],
        LABELLED_URLS_SCHEMA,
    )
    path = str(tmp_path_factory.mktemp("urls") / "model")
    UrlModel.fit(labelled_df).save(path)
    return UrlModel.load(spark, path)


def test_model_learns_all_anomaly_types_but_rules_take_precedence(spark, model):
    held_out = list(make_labelled_urls(2, 500))
    pages = make_df(
        spark, [(n, url) for n, (url, _) in enumerate(held_out)], PAGES_SCHEMA
    )
    verdicts = dict(
        filter_urls(pages, [], model).select("page_id", "verdict").collect()
    )
    assert (
        sum(
            (verdicts[n] == BLOCK) == blocked for n, (_, blocked) in enumerate(held_out)
        )
        >= 495
    )

    rule_matches = (
        filter_urls(pages, [Rule(ALLOW, "invalid", "/")], model)
        .dropna(subset="rule")
        .collect()
    )
    assert rule_matches and all(
        row.verdict == ALLOW and row.score > 0.5 for row in rule_matches
    )


def extract_suffixes(url):
    _, host, path, *_ = urlsplit(url)
    labels, (_, dot, extension) = host.split("."), path.rpartition(".")
    return labels[-1:], labels[-2:], dot and extension


def evaluate_tree(lines, features):
    """Return a decision tree's prediction by traversing the lines of its Spark debug string."""
    while condition := re.match(r"( +)If \(feature (\d+) <= (.+)\)", lines[0]):
        else_index = next(
            n for n, line in enumerate(lines) if line.startswith(f"{condition[1]}Else")
        )
        lines = lines[
            (
                1
                if features[int(condition[2])] <= float(condition[3])
                else else_index + 1
            ) :
        ]
    return float(lines[0].split()[-1])


def test_suffix_statistics_and_scores_match_reference(spark, model):
    labels_by_url = dict(sorted([*make_labelled_urls(1, 2_000), ("", True)]))
    training_rows = [
        (
            extract_suffixes(url),
            xxhash.xxh64_intdigest(url.encode(), 42) % NUM_FOLDS,
            blocked,
        )
        for url, blocked in labels_by_url.items()
    ]
    rows = [
        (url, *urlsplit(url)[1:4], n % 5)
        for n, (url, _) in enumerate(make_labelled_urls(3, 100))
    ]
    urls = make_df(
        spark, rows, "url string, host string, path string, query string, fold int"
    )
    scores = dict(model.score(urls, ["url"]).select("url", "score").collect())
    trees = [tree.toDebugString.splitlines()[1:] for tree in model.trees.trees]
    weights = model.trees.treeWeights

    for row in model.with_features(urls).collect():
        expected = []
        for i, suffix in enumerate(extract_suffixes(row.url)):
            labels = [
                label
                for suffixes, fold, label in training_rows
                if suffixes[i] == suffix and fold != row.fold
            ]
            expected.append((sum(labels) + PRIOR_URLS / 2) / (len(labels) + PRIOR_URLS))
            expected.append(
                math.log1p(len(labels) / (NUM_FOLDS - (row.fold < NUM_FOLDS)))
            )
        assert list(row.features[-6:]) == pytest.approx(expected)
        if row.fold == NUM_FOLDS:
            margin = sum(
                w * evaluate_tree(tree, row.features) for w, tree in zip(weights, trees)
            )
            assert scores[row.url] == pytest.approx(1 / (1 + math.exp(-2 * margin)))


def test_lexical_features_match_reference(spark):
    def entropy(text):
        probabilities = [
            count / len(text.encode()) for count in Counter(text.encode()).values()
        ]
        return -sum(p * math.log2(p) for p in probabilities)

    parts = url, host, path, query = (
        "s://a-1.é/x//y2?k=v&flag&e=",
        "a-1.é",
        "/x//y2",
        "k=v&flag&e=",
    )
    urls = make_df(
        spark, [parts, ("",) * 4], "url string, host string, path string, query string"
    )
    expected = [*map(len, parts), 2, 2, 3, 1, 2 / len(url), 1 / 5, 1 / len(url)]
    assert as_multiset(urls.select(*lexical_features().values())) == as_multiset(
        [[*expected, entropy(url), entropy(host)], [0] * 13]
    )


@pytest.mark.parametrize("table", ["odd", "sample"])
def test_hosts_paths_and_rules_match_sql(spark, tmp_path, sample_data, table):
    data_dir = str(tmp_path if table == "odd" else sample_data / "sf0.01")
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[6]),
        (None, EDGE_CASE_URLS[6]),
    ]
    conflicting_schema = "page_id long, url string, host int, score int, features int, fold int, `a.b` int"
    make_df(spark, rows, conflicting_schema).toPandas().convert_dtypes().to_parquet(
        tmp_path / "pages.parquet"
    )

    actual = url_verdicts(spark, data_dir).collect()
    assert all(row.verdict in (ALLOW, BLOCK) and 0 <= row.score <= 1 for row in actual)
    rule_verdicts = as_multiset((*row[:4], row.rule and row.verdict) for row in actual)
    assert rule_verdicts == as_multiset(
        run_sql(data_dir, get_statement("url_rules"))[1]
    )


@pytest.mark.parametrize(
    "labelled", [[], [("http://a.test/", True)] * 2], ids=["none", "one kind"]
)
def test_model_with_insufficient_labels_blocks_nothing(spark, labelled):
    model = UrlModel.fit(make_df(spark, labelled, LABELLED_URLS_SCHEMA))
    pages = make_df(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    assert filter_urls(pages, [], model).first().verdict == ALLOW
    assert filter_urls(pages.limit(0), [], model).isEmpty()
