"""Queries for sensor state, health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import places, sensors
from roadflow.operators.events import decode_events
from roadflow.plans.analytics_tables import (
    write_clean_readings,
    write_sensor_assignment_history,
)
from roadflow.plans.serving_tables import SensorState
from roadflow.session import new_workspace
from roadflow.sources.exports import read_export


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of readings deduplicated by sensor and timestamp, flagging conflicting duplicates."""
    root = new_workspace(spark, "clean")
    readings = read_export(spark, data_dir, "sensor_readings")
    return write_clean_readings(readings, f"{root}/analytics", f"{root}/quarantine")


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, invalid timestamps, missing values and out-of-range measurements per sensor."""
    return sensors.reading_quality_report(
        read_export(spark, data_dir, "sensor_readings")
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's typical reporting interval, outages and availability."""
    return sensors.sensor_outages(read_export(spark, data_dir, "sensor_readings"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reported identical values."""
    return sensors.stuck_sensors(read_export(spark, data_dir, "sensor_readings"))


def sensor_speed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's speed bias relative to other sensors on the same road in the same hours."""
    return sensors.sensor_speed_bias(read_export(spark, data_dir, "sensor_readings"))


def sensor_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sensor's road and zone assignments with their validity periods."""
    readings = read_export(spark, data_dir, "sensor_readings")
    return write_sensor_assignment_history(readings, new_workspace(spark, "register"))


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of zones, road types and roads that split one location across aggregation groups."""
    return places.place_spelling_variants(
        read_export(spark, data_dir, "sensor_readings")
    )


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill incomplete reading locations from the sensor's last complete location."""
    return places.fill_missing_places(read_export(spark, data_dir, "sensor_readings"))


def sensor_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each sensor's latest reading from the archive, then upsert the topic's messages."""
    state = SensorState(spark, new_workspace(spark, "sensor-state"))
    state.merge(1, read_export(spark, data_dir, "sensor_readings"))
    state.merge(2, decode_events(read_export(spark, data_dir, "traffic_messages")))
    return state.read()
