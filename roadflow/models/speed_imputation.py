"""Impute missing speeds from occupancy using per-road linear regression."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, grouping, least, lit, when

from roadflow.functions.measures import MAX_OCCUPANCY, MAX_SPEED
from roadflow.operators.events import prepare_event_time_readings
from roadflow.operators.roads import is_plausible_speed_and_occupancy
from roadflow.scaling.joins import Lookup
from roadflow.schemas import ROAD_KEYS, Schema
from roadflow.sources import files

_COEFFICIENTS_SCHEMA: Schema = {
    "scope": "string",
    "road_id": "string",
    "road_type": "string",
    "intercept": "double",
    "slope": "double",
}
# Minimum sample size and occupancy variance for a fit to be considered reliable.
_MIN_READINGS = 20
_MIN_VARIANCE = 4.0
# A typical urban speed limit in km/h, used when there is no training data.
_FALLBACK_SPEED = 50.0


@dataclass(frozen=True)
class SpeedImputer:
    """Regressions of speed on occupancy per road, per road type and citywide; uses the most specific reliable fit."""

    lines: DataFrame

    @classmethod
    def train(cls, readings: DataFrame, path: str) -> None:
        """Fit in one pass on readings with a plausible speed and occupancy, and save the coefficients."""
        x = col("occupancy_rate")
        y = col("average_speed")
        terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
        sums = readings.filter(is_plausible_speed_and_occupancy()).groupBy(*ROAD_KEYS)
        sums = sums.agg(*(F.sum(term).alias(name) for name, term in terms.items()))

        def mean(name: str) -> Column:
            return F.sum(name) / F.sum("n")

        variance = mean("xx") - mean("x") * mean("x")
        is_reliable = (F.sum("n") >= _MIN_READINGS) & (variance >= _MIN_VARIANCE)
        slope = when(
            is_reliable, (mean("xy") - mean("x") * mean("y")) / variance
        ).otherwise(0.0)
        coefficients = sums.rollup("road_type", "road_id").agg(
            when(grouping("road_type") == 1, "city")
            .when(grouping("road_id") == 1, "type")
            .otherwise("road")
            .alias("scope"),
            (mean("y") - slope * mean("x")).alias("intercept"),
            slope.alias("slope"),
            is_reliable.alias("is_trusted"),
        )
        usable_coefficients = coefficients.filter(
            col("is_trusted") | (col("scope") == "city")
        )
        files.replace_table(
            usable_coefficients.select(*_COEFFICIENTS_SCHEMA), f"{path}/speed_lines"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpeedImputer":
        """Load the model that ``train`` saved to ``path``."""
        return cls(files.read_table(spark, f"{path}/speed_lines", _COEFFICIENTS_SCHEMA))

    def estimate(self, readings: DataFrame) -> DataFrame:
        """Add a non-null ``estimated_speed`` column, leaving the measured speed unchanged."""
        prediction = col("intercept") + col("slope") * col("occupancy_rate")
        estimates = readings.withColumn("estimated_speed", lit(None).cast("double"))
        for scope, join_keys in (("road", ROAD_KEYS), ("type", ["road_type"])):
            coefficients = self.lines.filter(col("scope") == scope).select(
                *join_keys, "intercept", "slope"
            )
            estimates = (
                Lookup(coefficients, join_keys, is_stored=True)
                .attach_to(estimates, "left")
                .select(
                    *readings.columns,
                    coalesce("estimated_speed", prediction).alias("estimated_speed"),
                )
            )
        city_coefficients = (
            self.lines.filter(col("scope") == "city")
            .select("intercept", "slope")
            .first()
        )
        intercept, slope = city_coefficients or (_FALLBACK_SPEED, 0.0)
        speed = coalesce("estimated_speed", col("occupancy_rate") * slope + intercept)
        return estimates.withColumn(
            "estimated_speed", least(greatest(speed, lit(0.0)), lit(MAX_SPEED))
        )


def impute_missing_speed(readings: DataFrame, split: datetime, path: str) -> DataFrame:
    """Train on readings before ``split``, then estimate all missing speeds and, as a holdout, the later known ones."""
    timestamped_readings = prepare_event_time_readings(readings)
    is_training = col("event_ts") < split
    speed = col("average_speed")
    SpeedImputer.train(timestamped_readings.filter(is_training), path)
    readings_to_score = timestamped_readings.filter(
        col("occupancy_rate").between(0, MAX_OCCUPANCY)
        & (speed.isNull() | (speed.between(0, MAX_SPEED) & ~is_training))
    ).select("sensor_id", *ROAD_KEYS, "event_ts", "occupancy_rate", "average_speed")
    return SpeedImputer.load(readings.sparkSession, path).estimate(readings_to_score)
