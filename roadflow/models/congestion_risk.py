"""Predict each road's probability of congestion in the next hour using logistic regression.

Features are the road's seasonal baseline occupancy for the target and previous hours, and its observed occupancy in
the previous hour. Occupancy is log-transformed so that deviations from baseline are relative, regardless of road size.
"""

import json
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, exp, greatest, least, lit, log1p

from roadflow.functions.instants import HOUR
from roadflow.functions.measures import (
    CONGESTION_THRESHOLD,
    MAX_OCCUPANCY,
    round_for_comparison,
)
from roadflow.models.hourly import (
    Rhythm,
    with_previous_hour,
    hourly_levels,
    read_parameters,
)
from roadflow.operators.events import prepare_event_time_readings
from roadflow.session import cached, materialize
from roadflow.sources import files

# Just enough regularization to keep the weights finite when the training data is perfectly separable.
_REGULARIZATION = 1e-4


@dataclass(frozen=True)
class CongestionPredictor:
    """Congestion model holding per-road seasonal baselines and the logistic regression intercept and weights."""

    rhythm: Rhythm
    intercept: float
    weights: list[float]
    threshold: float

    @classmethod
    def train(
        cls,
        levels: DataFrame,
        cutoff: datetime,
        path: str,
        threshold: float = CONGESTION_THRESHOLD,
    ) -> None:
        """Fit on occupancy levels for hours ending at or before ``cutoff`` and save the model to ``path``."""
        train_levels = levels.filter(col("hour_start") <= cutoff - HOUR)
        baseline = Rhythm.fit(
            train_levels.withColumn("level", _log_occupancy("level")), "road_id", path
        )
        features = _feature_columns(threshold)
        examples = baseline.attach_to(
            with_previous_hour(train_levels, "road_id")
        ).select(
            _is_above("level", threshold).cast("double").alias("label"),
            array_to_vector(array(*features)).alias("features"),
        )
        with cached(examples):
            n_positive, n_negative = examples.agg(
                *(count_if(col("label") == label) for label in (1, 0))
            ).first()
            if n_positive and n_negative:
                model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(
                    examples
                )
                intercept, weights = (
                    model.intercept,
                    model.coefficients.toArray().tolist(),
                )
            else:
                intercept, weights = math.log((n_positive + 1) / (n_negative + 1)), [
                    0.0
                ] * len(features)
        parameters = {
            "intercept": intercept,
            "weights": weights,
            "threshold": threshold,
        }
        files.write_note(
            levels.sparkSession, f"{path}/model.json", json.dumps(parameters)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CongestionPredictor":
        """Load the model that ``train`` saved to ``path``."""
        return cls(
            Rhythm.load(spark, "road_id", path),
            **read_parameters(spark, f"{path}/model.json"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` to rows with a ``road_id``, the target ``hour_start`` and the ``previous`` level."""
        terms = (
            feature * weight
            for feature, weight in zip(
                _feature_columns(self.threshold), self.weights, strict=True
            )
        )
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return self.rhythm.attach_to(df).select(
            *df.columns, probability.alias("probability")
        )


def backtest_predictor(
    readings: DataFrame,
    split: datetime,
    path: str,
    threshold: float = CONGESTION_THRESHOLD,
) -> DataFrame:
    """Train on readings before ``split``, then return the saved model's holdout predictions with actual outcomes."""
    levels = materialize(
        hourly_levels(
            prepare_event_time_readings(readings), "road_id", "occupancy_rate"
        )
    )
    CongestionPredictor.train(levels, split, path, threshold)
    holdout = with_previous_hour(levels, "road_id").filter(col("hour_start") >= split)
    predictions = CongestionPredictor.load(readings.sparkSession, path).predict(holdout)
    return predictions.select(
        "road_id",
        "hour_start",
        _is_above("previous", threshold).alias("was_congested"),
        _is_above("level", threshold).alias("is_congested"),
        "probability",
    )


def _feature_columns(threshold: float) -> list[Column]:
    was_congested = _is_above("previous", threshold).cast("double")
    return [
        col("usual"),
        col("usual_before"),
        _log_occupancy("previous"),
        was_congested,
    ]


def _log_occupancy(column: str) -> Column:
    return log1p(least(greatest(column, lit(0.0)), lit(MAX_OCCUPANCY)))


def _is_above(column: str, threshold: float) -> Column:
    return round_for_comparison(column) > threshold
