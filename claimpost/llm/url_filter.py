"""URL filtering with allow/block rules and a fallback classifier.

A gradient-boosted tree classifier is trained on labelled URLs. It uses lexical features (length,
depth, digits, entropy and query parameters) and the block rate of labelled URLs with the same
suffixes. Suffix statistics are aggregated over all labelled URLs and joined in, so they need not
fit on one machine. Training uses out-of-fold statistics, because a rare suffix would otherwise
leak the URL's label.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.llm.arrays import flatten_bytes, iter_text_slices
from claimpost.llm.corpus import bounded_sample, text_or_empty
from claimpost.operators.joins import broadcast_if_small, lookup_join
from claimpost.schemas import column_named
from claimpost.sources.files import Folder, NewFolder
from claimpost.sources.workspace import materialize_and_count, materialized

ALLOW, BLOCK = "allow", "block"
BLOCK_SCORE = 0.5
NUM_FOLDS = 4
# Each suffix's block rate is smoothed toward a prior of 0.5, weighted as this many URLs.
PRIOR_URLS = 10

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)\??+([^#]*+)"
_MANIFEST_FILE = "manifest.json"
_MAX_BROADCAST_SUFFIXES = 200_000
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for URLs on a lowercase ``host`` or its subdomains with a ``path`` prefix."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class BoostingParams:
    """GBT hyperparameters. Training uses at most ``max_examples`` distinct labelled URLs."""

    trees: int = 16
    depth: int = 4
    step: float = 0.3
    min_leaf_urls: int = 5
    max_examples: int = 500_000


@dataclass(frozen=True)
class UrlModel:
    """Labelled URL counts by ``suffix`` and fold, the suffix count, and an optional GBT model."""

    suffixes: DataFrame
    suffix_count: int
    trees: GBTClassificationModel | None = None

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, params: BoostingParams = BoostingParams()
    ) -> Self:
        """Train on the ``url`` column and the boolean ``blocked`` label, ignoring other columns.

        Unlabelled rows are dropped and null URLs are treated as empty strings. URLs are
        deduplicated, and labelled as blocked if any duplicate is. Unless both classes are present,
        no classifier is trained and every score is 0.
        """
        rows = labelled_df.select(
            text_or_empty("url").alias("url"), F.col("blocked").cast("int")
        )
        deduped = rows.dropna().groupBy("url").agg(F.max("blocked").alias("label"))
        url_hash = F.xxhash64("url")
        deduped = _with_url_parts(deduped).withColumn(
            "fold", F.pmod(url_hash, F.lit(NUM_FOLDS)).cast("int")
        )
        with materialized(labelled_df.sparkSession, deduped) as (urls, count):
            model = cls(*materialize_and_count(_count_by_suffix(urls)))
            examples = model.with_features(urls).select(
                url_hash.alias("draw"), "label", "features"
            )
            sample = bounded_sample(examples, F.col("draw"), params.max_examples, count)
            return replace(model, trees=_train_gbt_classifier(sample, params))

    def save(self, path: str) -> None:
        """Save to a folder that must be new. Unsaved counts last only for the Spark session."""
        folder = NewFolder(self.suffixes.sparkSession, path)
        self.suffixes.write.parquet(folder / "suffixes")
        if self.trees:
            self.trees.save(folder / "trees")
        folder.write_json(
            _MANIFEST_FILE,
            {"suffixes": self.suffix_count, "has_trees": bool(self.trees)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        manifest = (folder := Folder(spark, path)).read_json(_MANIFEST_FILE)
        trees = (
            GBTClassificationModel.load(folder / "trees")
            if manifest["has_trees"]
            else None
        )
        return cls(spark.read.parquet(folder / "suffixes"), manifest["suffixes"], trees)

    def score(
        self, pages: DataFrame, keep_cols: Sequence[str] = ("page_id",)
    ) -> DataFrame:
        """Return ``keep_cols``, ``host``, ``path`` and the block probability ``score`` per row."""
        passthrough = F.struct(*map(column_named, keep_cols)).alias("carried")
        urls = _with_url_parts(
            pages.select(passthrough, text_or_empty("url").alias("url"))
        )
        score = F.lit(0.0)
        if self.trees:
            urls = self.trees.transform(
                self.with_features(urls.withColumn("fold", F.lit(NUM_FOLDS)))
            )
            score = vector_to_array(F.col("probability"))[1]
        return urls.select("carried.*", "host", "path", score.alias("score"))

    def with_features(self, urls: DataFrame) -> DataFrame:
        """Add ``features`` to rows with a ``url``, its parsed parts, and a ``fold`` to hold out."""

        def sum_out_of_fold(counts: Column) -> Column:
            total = sum(counts[fold] for fold in range(NUM_FOLDS))
            return F.coalesce(
                total - F.coalesce(F.get(counts, "fold"), F.lit(0)), F.lit(0)
            )

        suffix_stats = broadcast_if_small(
            self.suffixes, self.suffix_count, _MAX_BROADCAST_SUFFIXES
        )
        features = list(lexical_features().values())
        for name, suffix in _suffix_hashes().items():
            urls = lookup_join(
                urls.withColumn("suffix", suffix),
                suffix_stats.toDF("suffix", name),
                ["suffix"],
            )
            seen = sum_out_of_fold(F.col(f"{name}.seen"))
            blocked = sum_out_of_fold(F.col(f"{name}.blocked"))
            folds_used = F.when(F.col("fold") < NUM_FOLDS, NUM_FOLDS - 1).otherwise(
                NUM_FOLDS
            )
            features += [
                (blocked + PRIOR_URLS / 2) / (seen + PRIOR_URLS),
                F.log1p(seen / folds_used),
            ]
        feature_array = F.array(*(feature.cast("double") for feature in features))
        return urls.withColumn("features", array_to_vector(feature_array))


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = F.regexp_extract(url, _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def match_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` matching a row's ``host`` and ``path``, or null if none.

    The longest matching rule takes precedence, with ties broken by order in ``rules``.
    """
    host, path = F.col("host"), F.col("path")
    cases = [
        F.when(rule.fits(host, path), F.struct(F.lit(str(rule)), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(*cases, F.lit(None)).cast("struct<rule: string, verdict: string>")


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build training data (``url``, ``blocked``) from the rows that match a rule."""
    urls = _with_url_parts(pages.select(text_or_empty("url").alias("url")))
    return urls.select(
        "url", (match_rule(rules)["verdict"] == BLOCK).alias("blocked")
    ).dropna()


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    block_threshold: float = BLOCK_SCORE,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``), ignoring other columns.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` if any, the ``verdict`` and the
    model's ``score``. If no rule matches, a URL is blocked when its score is at least
    ``block_threshold``. A URL that is null or has no ``://`` gets an empty host and path and falls
    back to the model. URLs are never truncated, duplicate rows are preserved, and empty input
    produces empty output.
    """
    scored = model.score(pages).withColumn("fit", match_rule(rules))
    model_verdict = F.when(F.col("score") >= block_threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select("page_id", "host", "path", "fit.rule", verdict, "score")


def lexical_features() -> dict[str, Column]:
    """Return the features derived solely from a row's ``url``, ``host``, ``path`` and ``query``."""

    def count_matches(part: str, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    def char_ratio(part: str, exclude_pattern: str) -> Column:
        return F.length(F.regexp_replace(part, exclude_pattern, "")) / F.greatest(
            F.length(part), F.lit(1)
        )

    return {
        **{
            f"{part}_length": F.length(part)
            for part in ("url", "host", "path", "query")
        },
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "parameters": count_matches("query", r"[^&;]+"),
        "parameter_values": count_matches("query", r"=[^&;]+"),
        "url_digits": char_ratio("url", r"[^0-9]+"),
        "host_digits": char_ratio("host", r"[^0-9]+"),
        "url_symbols": char_ratio("url", r"[^-_%@~+]+"),
        "url_entropy": _entropy(F.col("url")),
        "host_entropy": _entropy(F.col("host")),
    }


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = F.col("url")
    path, query = (F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (2, 3))
    return urls.withColumns({"host": extract_host(url), "path": path, "query": query})


def _suffix_hashes() -> dict[str, Column]:
    """Return hashes of the top-level domain, the last two host labels, and the file extension."""
    file_name = F.lower(F.substring_index("path", "/", -1))
    suffixes = {
        "top_domain": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.when(
            file_name.contains("."), F.substring_index(file_name, ".", -1)
        ),
    }
    return {name: F.xxhash64(F.lit(name), suffix) for name, suffix in suffixes.items()}


def _count_by_suffix(examples: DataFrame) -> DataFrame:
    def count_by_fold(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") == fold))
                for fold in range(NUM_FOLDS)
            )
        )

    seen = count_by_fold(F.lit(True))
    blocked = count_by_fold(F.col("label") == 1)
    suffixes = examples.withColumn(
        "suffix", F.explode(F.array(*_suffix_hashes().values()))
    )
    counts = F.struct(seen.alias("seen"), blocked.alias("blocked"))
    return suffixes.groupBy("suffix").agg(counts.alias("counts"))


def _train_gbt_classifier(
    examples: DataFrame, params: BoostingParams
) -> GBTClassificationModel | None:
    with materialized(examples.sparkSession, examples) as (examples, count):
        if examples.where("label = 1").count() in (0, count):
            return None
        classifier = GBTClassifier(
            maxIter=params.trees,
            maxDepth=params.depth,
            stepSize=params.step,
            minInstancesPerNode=params.min_leaf_urls,
            seed=0,
        )
        # Split candidates are sampled by row position; the input sample is always ordered by hash.
        return classifier.fit(
            examples.repartition(math.ceil(count / _EXAMPLES_PER_TASK))
        )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string's bytes, in bits per byte."""

    def compute_slice_entropy(texts: pa.Array) -> np.ndarray:
        content, bounds = flatten_bytes(texts)
        lengths = np.diff(bounds)
        row_byte_keys = np.repeat(np.arange(len(texts)), lengths) << 8 | content
        row_byte_keys, counts = np.unique(row_byte_keys, return_counts=True)
        probs = counts / lengths[row_byte_keys >> 8]
        return np.bincount(row_byte_keys >> 8, probs * np.log2(1 / probs), len(texts))

    @F.arrow_udf("double")
    def entropy(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([*map(compute_slice_entropy, iter_text_slices(texts)), []]),
            pa.float64(),
        )

    return entropy(text)
