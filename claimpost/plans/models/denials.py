"""Predict which claims will need a denial letter from vehicle and coverage features."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.plans.letters.book import Book
from claimpost.plans.letters.routing import with_denied_flag
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import make_unique_name, make_unique_path, materialize

log = logging.getLogger(__name__)

# Claims with an earlier loss date form the training set; all others are scored.
TRAINING_CUTOFF = date(2024, 7, 1)


@dataclass(frozen=True)
class FeatureLimits:
    """Feature bounds that limit the influence of outliers without dropping any claims.

    An out-of-range age or deductible is a data entry error, such as a two-digit year or an amount
    in cents, and is treated as missing. The vehicle count is capped at ``vehicles``.
    """

    vehicle_age: int = 40
    deductible: int = 5_000
    vehicles: int = 5


def build_claim_features(
    book: Book, limits: FeatureLimits = FeatureLimits()
) -> DataFrame:
    """Return one row per claim with ``loss_date`` and numeric features, zero-filled if missing."""
    is_covered = F.col("is_covered")
    age = F.year("loss_date") - F.col("model_year").cast("long")
    age = F.when(age.between(-1, limits.vehicle_age), age)

    def max_valid_deductible(column: str) -> Column:
        return F.max(F.when(F.col(column).between(0, limits.deductible), F.col(column)))

    feature_exprs = {
        "has_vehicle": F.count("*") > 0,
        "vehicle_count": F.least(F.count("*"), F.lit(limits.vehicles)),
        "any_covered": F.bool_or(is_covered),
        "all_covered": F.bool_and(is_covered),
        "has_injury_limit": F.count("bi_per_person") > 0,
        "has_comprehensive": F.count("comp_ded") > 0,
        "has_collision": F.count("coll_ded") > 0,
        "injury_limit": F.log1p(F.max("bi_per_person")),
        "comprehensive_deductible": max_valid_deductible("comp_ded"),
        "collision_deductible": max_valid_deductible("coll_ded"),
        "has_age": F.count(age) > 0,
        "vehicle_age": F.coalesce(F.max(F.when(is_covered, age)), F.avg(age)),
    }
    claim_features = (
        book.with_coverage(book.claimed_vehicles())
        .groupBy("claim_id")
        .agg(*(expr.cast("double").alias(name) for name, expr in feature_exprs.items()))
    )
    claims = book.claims.select("claim_id", "loss_date")
    return claims.join(claim_features, "claim_id", "left").fillna(
        0.0, list(feature_exprs)
    )


def train(train_df: DataFrame, feature_columns: list[str]) -> PipelineModel:
    """Fit a logistic regression predicting ``denied``; its probabilities need no calibration."""
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(_with_label(train_df))


def score(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Add the estimated probability of a denial request as ``score``."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(claims).select(*claims.columns, probability.alias("score"))


def evaluate_predictions(predictions: DataFrame) -> dict[str, float]:
    """Return the claim count, observed denial rate, mean score and area under the ROC curve."""
    labeled = _with_label(predictions)
    summary = labeled.agg(
        F.count("*").alias("claims"),
        F.avg("label").alias("denied_share"),
        F.avg("score").alias("mean_score"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labeled)
    return {**summary.first().asDict(), "area_under_roc": auc}


def denial_request_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    limits: FeatureLimits = FeatureLimits(),
) -> DataFrame:
    """Score recent claims by how likely they are to need a denial letter."""
    out_dir = out_dir or make_unique_path(spark, "denial-model")
    book = Book.read(spark, data_dir)
    features = build_claim_features(book, limits)
    requests = read_table(spark, data_dir, "letter_requests")
    examples = materialize(with_denied_flag(features, requests, book.claims))
    is_before_cutoff = F.coalesce(F.col("loss_date") < cutoff, F.lit(False))
    train_df = examples.where(is_before_cutoff)
    holdout_df = examples.where(~is_before_cutoff)

    if train_df.isEmpty():
        log.warning(
            "no claim before %s to learn from; all claims get even odds", cutoff
        )
        predictions = holdout_df.withColumn("score", F.lit(0.5))
    else:
        model_path = f"{out_dir}/{make_unique_name('model')}"
        train(train_df, features.drop("claim_id", "loss_date").columns).save(model_path)
        log.info("saved the denial model to %s", model_path)
        predictions = score(PipelineModel.load(model_path), holdout_df)

    scores = overwrite_table(
        predictions.select("claim_id", "denied", "score"), f"{out_dir}/scores"
    )
    log.info("denial model on held-out claims: %s", evaluate_predictions(scores))
    return scores


def _with_label(claims: DataFrame) -> DataFrame:
    return claims.withColumn("label", F.col("denied").cast("double"))
