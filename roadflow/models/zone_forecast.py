"""Hour-ahead traffic forecast per zone: the seasonal level plus a fraction of the previous hour's residual."""

import json
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    unix_seconds,
)

from roadflow.functions.instants import HOUR
from roadflow.functions.measures import MAX_VEHICLE_COUNT
from roadflow.models.hourly import (
    Rhythm,
    with_previous_hour,
    hourly_levels,
    lagged_level,
    read_parameters,
)
from roadflow.operators.events import prepare_event_time_readings
from roadflow.session import materialize
from roadflow.sources import files

# Naive forecast baselines and their lags in hours.
BASELINES = {"last_hour": 1, "last_day": 24, "last_week": 168}
# Cap the decay at this many half-lives so that weights never underflow to zero.
_MAX_HALF_LIVES = 60


def has_valid_zone_count() -> Column:
    """Check that a reading has a zone and a vehicle count that is not an error code."""
    return col("zone").isNotNull() & col("vehicle_count").between(0, MAX_VEHICLE_COUNT)


def zone_levels(readings: DataFrame) -> DataFrame:
    """Compute the mean vehicle count per zone and hour, as ``level``."""
    return hourly_levels(
        prepare_event_time_readings(readings).filter(has_valid_zone_count()),
        "zone",
        "vehicle_count",
    )


@dataclass(frozen=True)
class ZoneForecaster:
    """Seasonal model with AR(1) residuals. ``persistence`` is the fraction of a residual carried to the next hour."""

    rhythm: Rhythm
    persistence: float
    trained_until: datetime

    @classmethod
    def train(
        cls,
        levels: DataFrame,
        cutoff: datetime,
        path: str,
        half_life: timedelta | None = None,
    ) -> None:
        """Fit on all hours that ended by ``cutoff`` and save the model to ``path``.

        If ``half_life`` is set, weights decay exponentially with age, measured from the zone's latest training hour.
        """
        train_df = levels.filter(col("hour_start") <= cutoff - HOUR).withColumn(
            "weight", _recency_weight(half_life)
        )
        weight = col("weight")
        seasonal_profile = Rhythm.fit(train_df, "zone", path, weight)
        prev_residual = col("previous") - col("usual_before")
        residual = col("level") - col("usual")
        lagged_df = seasonal_profile.attach_to(with_previous_hour(train_df, "zone"))
        slope = lagged_df.agg(
            try_divide(
                F.sum(weight * prev_residual * residual),
                F.sum(weight * prev_residual * prev_residual),
            )
        ).first()[0]
        persistence = 1.0 if slope is None else min(max(slope, 0.0), 1.0)
        parameters = {"persistence": persistence, "trained_until": cutoff.isoformat()}
        files.write_note(
            levels.sparkSession, f"{path}/model.json", json.dumps(parameters)
        )

    @classmethod
    def is_stored(cls, spark: SparkSession, path: str) -> bool:
        """Return whether a fully trained model exists at ``path``."""
        return files.read_marker(spark, f"{path}/model.json") is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ZoneForecaster":
        """Load the model that ``train`` saved to ``path``."""
        parameters = read_parameters(spark, f"{path}/model.json")
        trained_until = datetime.fromisoformat(parameters["trained_until"])
        return cls(
            Rhythm.load(spark, "zone", path), parameters["persistence"], trained_until
        )

    def forecast(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows with a ``zone``, the ``hour_start`` to forecast and the ``previous`` level."""
        prediction = (
            col("usual") + (col("previous") - col("usual_before")) * self.persistence
        )
        return self.rhythm.attach_to(hourly_df).select(
            *hourly_df.columns, greatest(prediction, lit(0.0)).alias("predicted")
        )


def backtest_forecaster(readings: DataFrame, split: datetime, path: str) -> DataFrame:
    """Train on readings before ``split``, then return the saved model's forecasts and the actuals from ``split`` on."""
    levels = materialize(zone_levels(readings))
    ZoneForecaster.train(levels, split, path)
    test_df = with_previous_hour(levels, "zone").filter(col("hour_start") >= split)
    return ZoneForecaster.load(readings.sparkSession, path).forecast(
        test_df.withColumnRenamed("level", "actual")
    )


def backtest_baselines(readings: DataFrame) -> DataFrame:
    """Compute the number of scored hours, MAE and RMSE per zone and naive baseline."""
    error = col("level") - col("forecast")
    return (
        zone_levels(readings)
        .withColumns(
            {name: lagged_level("zone", hours) for name, hours in BASELINES.items()}
        )
        .unpivot(["zone", "level"], list(BASELINES), "baseline", "forecast")
        .filter(col("forecast").isNotNull())
        .groupBy("zone", "baseline")
        .agg(
            count("*").alias("n_hours"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def _recency_weight(half_life: timedelta | None) -> Column:
    if half_life is None:
        return lit(1.0)
    age = F.max(unix_seconds("hour_start")).over(
        Window.partitionBy("zone")
    ) - unix_seconds("hour_start")
    return F.pow(lit(0.5), least(age / half_life.total_seconds(), lit(_MAX_HALF_LIVES)))
