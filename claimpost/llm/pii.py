"""Finding personal data without labelled examples, by weak supervision.

Labelers vote on every candidate span. Expectation-maximisation estimates from their agreement how
reliable each one is, which gives every candidate a soft label, and a logistic span classifier is
trained on those labels (Ratner and others, "Data programming", NeurIPS 2016). Well-formed emails,
IP addresses, card numbers and international phone numbers always count; the classifier adds spans
of the kinds that a pattern alone cannot settle.

Beside the votes, the classifier sees hashed features of a span and its context. It learns their
weights from the spans that labelers voted on, and so accepts one that no labeler knows if it stands
where real ones stand, or is spelled as they are.

Spans are found, voted on, counted and scored by DataFrame functions alone. The reliabilities and
the votes' weights are fitted to the counts of the distinct vote patterns, a table whose size
depends on the labelers and not on the corpus. The features' weights are trained by aggregations.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimpost.llm.corpus import text_hash, texts_of
from claimpost.llm.logistic import fit_logistic, logit, sigmoid
from claimpost.llm.pii_candidates import DOCUMENT_KEYS, KINDS, find_candidates
from claimpost.llm.pii_labelers import (
    hashed_features,
    auxiliary_features,
    labeler_votes,
)
from claimpost.operators.joins import lookup_join
from claimpost.sources.workspace import materialize

MIN_SCORE = 0.5

# Priors for labeler accuracy and the candidate positive rate, and the pseudo-count that sets the
# strength of each prior.
_PRIOR_ACCURACY = 0.8
_PRIOR_SHARE = 0.3
_PRIOR_WEIGHT = 10
# Clip estimates so that labelers beat chance and kind alone never makes a candidate positive.
_ACCURACY_RANGE = (0.55, 0.98)
_SHARE_RANGE = (0.1, 0.45)
_EM_STEPS = 200
_RIDGE = 5.0
# All of a span's feature weights are updated simultaneously, so each step is damped.
_FEATURE_STEPS = 3
_FEATURE_STEP_SIZE = 0.3
_FEATURE_RIDGE = 1.0
# Subtracted from a span's margin when every labeler abstains.
_NO_VOTE_PENALTY = 1.0


@dataclass(frozen=True)
class SpanModel:
    """A span classifier, with the estimated accuracy of each labeler.

    ``weights`` covers kinds, votes and auxiliary features. ``feature_weights`` holds a ``weight``
    for each hashed ``feature`` bucket.
    """

    reliabilities: dict[str, float]
    weights: dict[str, float]
    feature_weights: DataFrame

    @classmethod
    def fit(cls, labeled_df: DataFrame) -> Self:
        """Fit on all rows from ``label_candidates``. Empty input falls back to the priors."""
        labelers = list(labeler_votes())
        aux_cols = list(auxiliary_features())
        patterns = (
            labeled_df.groupBy("kind", "is_base", *labelers, *aux_cols)
            .count()
            .collect()
        )
        patterns.sort()

        def to_array(columns: list[str]) -> np.ndarray:
            values = [[row[column] for column in columns] for row in patterns]
            return np.array(values, float).reshape(len(patterns), len(columns))

        kinds = np.eye(len(KINDS))[[KINDS.index(row.kind) for row in patterns]]
        counts, is_base = to_array(["count", "is_base"]).T
        accuracy, prior, labels = estimate_reliabilities(
            to_array(labelers), kinds, is_base, counts
        )
        initial_weights = np.concatenate(
            [logit(prior), logit(accuracy), np.zeros(len(aux_cols))]
        )
        features = np.hstack([kinds, to_array(labelers + aux_cols)])
        weights = fit_logistic(features, labels, counts, initial_weights, _RIDGE)
        coefs = dict(zip([*KINDS, *labelers, *aux_cols], weights.tolist()))

        train_counts = counts * to_array(labelers).any(axis=1) * (1 - is_base)
        baseline_margins = logit(
            ((train_counts * labels) @ kinds + 1) / (train_counts @ kinds + 2)
        )
        train_df = labeled_df.where(~F.col("is_base") & _has_votes()).select(
            *hashed_features(),
            _sigmoid(_margin(coefs)).alias("label"),
            _margin(dict(zip(KINDS, baseline_margins.tolist()))).alias("usual"),
        )
        return cls(
            dict(zip(labelers, accuracy.tolist())),
            coefs,
            _fit_feature_weights(train_df),
        )

    def scored(self, labeled_df: DataFrame) -> DataFrame:
        """Add the ``score``: how likely a row of ``voted_candidates`` is to be personal data."""
        penalty = F.when(_has_votes(), 0).otherwise(_NO_VOTE_PENALTY)
        score = _sigmoid(_margin(self.weights) + F.col("evidence") - penalty)
        evidence_df = _with_evidence(labeled_df, self.feature_weights)
        return evidence_df.select(*labeled_df.columns, score.alias("score"))


def estimate_reliabilities(
    votes: np.ndarray, kinds: np.ndarray, is_known: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate labeler accuracies, per-kind positive rates and per-pattern soft labels with EM.

    Each row is a vote pattern shared by ``counts`` candidates, with its kind one-hot encoded.
    Known positives, flagged by ``is_known``, are fixed at label 1.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    priors = np.full(kinds.shape[1], _PRIOR_SHARE)
    for _ in range(_EM_STEPS):
        labels = np.maximum(
            sigmoid(kinds @ logit(priors) + votes @ logit(accuracies)), is_known
        )
        pos, neg = counts * labels, counts * (1 - labels)
        correct = (
            pos @ (votes > 0) + neg @ (votes < 0) + _PRIOR_WEIGHT * _PRIOR_ACCURACY
        )
        accuracies = np.clip(
            correct / (counts @ (votes != 0) + _PRIOR_WEIGHT), *_ACCURACY_RANGE
        )
        pos_by_kind = pos @ kinds + _PRIOR_WEIGHT * _PRIOR_SHARE
        priors = np.clip(pos_by_kind / (counts @ kinds + _PRIOR_WEIGHT), *_SHARE_RANGE)
    return accuracies, priors, labels


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return all candidate spans with their labeler votes and auxiliary and hashed features."""
    spans_df = find_candidates(texts_of(docs).withColumn("text_hash", text_hash()))
    labeled_df = spans_df.withColumns(
        labeler_votes() | auxiliary_features() | hashed_features()
    )
    return labeled_df.drop("value", "before", "after")


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, with spans sorted by ``KINDS``, then start.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, ``is_base``, and the
    classifier's ``score``. Base spans are kept regardless of score and may overlap if their kinds
    differ; classifier-added spans never overlap a base span. Null or empty text has no spans.
    Duplicate rows get the same spans and count once in training, and a null ``doc_id`` is treated
    like any other ID. Text is never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    labeled_df = materialize(label_candidates(docs))
    scored_df = SpanModel.fit(labeled_df).scored(labeled_df)
    accepted_df = scored_df.where(F.col("is_base") | (F.col("score") >= min_score))

    w = Window.partitionBy(*DOCUMENT_KEYS)
    prev_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(w.orderBy("start"))
    next_start = F.min(F.when(F.col("is_base"), F.col("start"))).over(
        w.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    span = F.struct("kind", "start", "end", "is_base", "score").alias("span")
    sortable_span = F.struct(F.array_position(F.lit(KINDS), F.col("kind")), span)
    spans_df = (
        accepted_df.withColumn("overlaps", overlaps)
        .where(F.col("is_base") | ~F.col("overlaps"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
    doc_keys_df = texts_of(docs).select("doc_id", text_hash().alias("text_hash"))
    joined_df = lookup_join(doc_keys_df, spans_df, DOCUMENT_KEYS, null_safe=True)
    return joined_df.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Fit a logistic regression of the soft ``label`` on hashed features, offset by ``usual``.

    Votes are excluded because they would leak the label and leave the features nothing to learn.
    The second derivative of each span's loss is bounded by 1/4, so no step overshoots.
    """
    weights_df = train_df.select(
        F.lit(0).alias("feature"), F.lit(0.0).alias("weight")
    ).limit(0)
    error = (F.col("label") - _sigmoid(F.col("usual") + F.col("evidence"))).alias(
        "error"
    )
    grad = F.sum("error") - _FEATURE_RIDGE * F.max("weight")
    new_weight = F.max("weight") + _FEATURE_STEP_SIZE * grad / (
        F.count("*") / 4 + _FEATURE_RIDGE
    )
    for _ in range(_FEATURE_STEPS):
        terms_df = (
            _with_evidence(train_df, weights_df)
            .select(error, F.inline("weighted"))
            .dropna()
        )
        weights_df = materialize(
            terms_df.groupBy("feature").agg(new_weight.alias("weight"))
        )
    return weights_df


def _with_evidence(spans_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Add ``weighted``, an array of (feature, weight) pairs, and ``evidence``, the total weight."""
    weight_cols = {
        name: F.coalesce(f"{name}_weight", F.lit(0.0)) for name in hashed_features()
    }
    for name in weight_cols:
        # Safe to broadcast: the table has at most one row per hash bucket.
        spans_df = spans_df.join(
            F.broadcast(weights_df.toDF(name, f"{name}_weight")), name, "left"
        )
    pairs = (
        F.struct(F.col(n).alias("feature"), w.alias("weight"))
        for n, w in weight_cols.items()
    )
    return spans_df.withColumns(
        {"weighted": F.array(*pairs), "evidence": sum(weight_cols.values())}
    )


def _has_votes() -> Column:
    return sum(F.abs(labeler) for labeler in labeler_votes()) > 0


def _margin(weights: dict[str, float]) -> Column:
    return sum(
        weight * (F.col("kind") == name if name in KINDS else F.col(name)).cast("int")
        for name, weight in weights.items()
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
