"""Predict a vehicle's make from its VIN to impute missing makes in letters.

The model is a decision list. Each character trigram at each VIN position yields a rule that
predicts its most frequent make. The best-scoring positions are selected, and each VIN is assigned
the make of its most reliable matching rule. Training only counts occurrences, so it takes one pass
and the model size is bounded by the character set.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import VIN_LENGTH, normalize_key_or_null, normalize_vin
from claimpost.operators.joins import lookup_join
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import materialize

log = logging.getLogger(__name__)

_NGRAM_LENGTH = 3
_NUM_SELECTED_POSITIONS = 3


@dataclass(frozen=True)
class MakeModel:
    """Decision list: ``rules`` per position and n-gram, selected positions and a fallback make."""

    rules: DataFrame
    positions: list[int]
    commonest_make: str | None

    def predict(self, vins: DataFrame) -> DataFrame:
        """Add ``predicted_make`` to a DataFrame with a ``vin`` column."""
        fallback_make = F.lit(self.commonest_make).cast("string")
        default_rule = F.struct(
            F.lit(0.0).alias("reliability"), fallback_make.alias("make")
        )
        predictions = vins.withColumn("best", default_rule)
        for position in self.positions:
            rules = self.rules.where(F.col("position") == position)
            predictions = lookup_join(
                predictions.withColumn(
                    "run", F.substring("vin", position, _NGRAM_LENGTH)
                ),
                rules.select("run", F.struct("reliability", "make").alias("rule")),
                ["run"],
            )
            predictions = predictions.withColumn(
                "best", F.greatest("best", "rule")
            ).drop("rule")
        return predictions.select(
            *vins.columns, F.col("best.make").alias("predicted_make")
        )


def label_vins(vehicles: DataFrame) -> DataFrame:
    """Label each complete VIN with its most frequent make and its dataset split (``role``)."""
    make = F.col("make")
    make_counts = vehicles.groupBy(
        normalize_vin("vin").alias("vin"), normalize_key_or_null(make).alias("make")
    ).count()
    sort_key = F.when(make.isNotNull(), F.struct(-F.col("count"), make))
    vins = make_counts.groupBy("vin").agg(F.min_by(make, sort_key).alias("known_make"))
    split = (
        F.when(F.col("known_make").isNull(), "unlabeled")
        .when(F.substring("vin", -1, 1).between("0", "9"), "test")
        .otherwise("train")
    )
    return vins.dropna(subset="vin").select("vin", split.alias("role"), "known_make")


def train(vins: DataFrame) -> MakeModel:
    """Fit the decision list. Every input VIN must have a ``known_make``."""
    start_positions = F.sequence(F.lit(1), F.lit(VIN_LENGTH - _NGRAM_LENGTH + 1))
    ngram = F.substring("vin", F.col("position"), _NGRAM_LENGTH).alias("run")
    grouped = vins.withColumn("position", F.explode(start_positions)).groupBy(
        "position", ngram, "known_make"
    )
    rules = materialize(
        grouped.count()
        .groupBy("position", "run")
        .agg(
            F.max_by("known_make", F.struct("count", "known_make")).alias("make"),
            F.max("count").alias("hits"),
            (F.max("count") / (F.sum("count") + 2)).alias("reliability"),
        )
    )
    # Every rule trivially matches the VIN it was learned from, so discount one hit per rule.
    position_scores = rules.groupBy("position").agg(
        F.sum(F.col("hits") - 1).alias("merit")
    )
    top_positions = position_scores.orderBy(F.desc("merit"), "position").take(
        _NUM_SELECTED_POSITIONS
    )
    top_make = (
        vins.groupBy("known_make")
        .count()
        .orderBy(F.desc("count"), "known_make")
        .first()
    )
    return MakeModel(
        rules, [row.position for row in top_positions], top_make and top_make.known_make
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or ``None`` if it is empty."""
    is_correct = (F.col("predicted_make") == F.col("known_make")).cast("int")
    return predictions.where(F.col("role") == "test").agg(F.avg(is_correct)).first()[0]


def vehicle_make_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known and predicted make for every VIN."""
    vins = materialize(label_vins(read_table(spark, data_dir, "vehicles")))
    predictions = train(vins.where(F.col("role") == "train")).predict(vins)
    log.info(
        "make predicted from the VIN, accuracy on test VINs: %s",
        compute_accuracy(predictions),
    )
    return predictions
