"""Incident detection on archived readings: congestion episodes, occupancy anomalies and sudden speed drops."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_samp, try_divide

from roadflow.functions.instants import utc_hour
from roadflow.functions.measures import CONGESTION_THRESHOLD, is_below_after_rounding
from roadflow.operators.events import prepare_event_time_readings
from roadflow.operators.sensors import build_sensor_timeline
from roadflow.scaling.joins import Lookup
from roadflow.scaling.sequences import find_runs, with_trailing_mean


def congestion_episodes(
    readings: DataFrame,
    threshold: float = CONGESTION_THRESHOLD,
    max_gap: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find each sensor's congestion episodes. An uncongested timestamp or a gap over ``max_gap`` ends an episode."""
    occupancy_series = (
        prepare_event_time_readings(readings)
        .dropna(subset=["sensor_id", "occupancy_rate"])
        .groupBy("sensor_id", "event_ts")
        .agg(F.max("occupancy_rate").alias("peak_occupancy"))
        .withColumn("is_congested", col("peak_occupancy") > threshold)
    )
    episodes = find_runs(
        occupancy_series,
        build_sensor_timeline(readings),
        same=["is_congested"],
        max_gap=max_gap,
        peaks=["peak_occupancy"],
        keep=col("is_congested"),
    )
    return episodes.drop("is_congested")


def occupancy_anomalies(readings: DataFrame, min_z_score: float = 3.0) -> DataFrame:
    """Return readings whose occupancy z-score for their road and hour of day exceeds ``min_z_score``."""

    def z_score(occupancy_col: str) -> Column:
        return try_divide(col(occupancy_col) - col("usual_occupancy"), col("deviation"))

    group_keys = ["road_id", "hour_of_day"]
    valid_readings = (
        prepare_event_time_readings(readings)
        .dropna(subset=["road_id", "occupancy_rate"])
        .withColumn("hour_of_day", utc_hour("event_ts"))
    )
    groups_with_anomalies = (
        valid_readings.groupBy(*group_keys)
        .agg(
            avg("occupancy_rate").alias("usual_occupancy"),
            stddev_samp("occupancy_rate").alias("deviation"),
            F.min("occupancy_rate").alias("lowest"),
            F.max("occupancy_rate").alias("highest"),
        )
        .filter((col("lowest") < col("highest")) & (z_score("highest") > min_z_score))
        .drop("lowest", "highest")
    )
    return (
        Lookup(groups_with_anomalies, group_keys)
        .attach_to(valid_readings)
        .withColumn("z_score", z_score("occupancy_rate"))
        .filter(is_below_after_rounding(lit(min_z_score), col("z_score")))
        .select(
            "sensor_id",
            "road_id",
            "event_ts",
            "occupancy_rate",
            "usual_occupancy",
            "z_score",
        )
    )


def sudden_speed_drops(
    readings: DataFrame,
    lookback: timedelta = timedelta(minutes=30),
    min_samples: int = 2,
) -> DataFrame:
    """Find timestamps where a sensor's speed is below half its trailing mean over the ``lookback`` window."""
    speed_series = (
        prepare_event_time_readings(readings)
        .filter(col("sensor_id").isNotNull() & (col("average_speed") >= 0))
        .groupBy("sensor_id", "event_ts")
        .agg(F.min("average_speed").alias("speed"))
    )
    return (
        with_trailing_mean(
            speed_series, build_sensor_timeline(readings), "speed", lookback
        )
        .withColumnsRenamed(
            {"trailing_mean": "recent_speed", "trailing_count": "n_recent"}
        )
        .filter(
            (col("n_recent") >= min_samples)
            & is_below_after_rounding(col("speed") * 2, col("recent_speed"))
        )
        .select(*speed_series.columns, "recent_speed", "n_recent")
    )
