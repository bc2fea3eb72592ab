"""Jobs that each rebuild one table in the analytics layer.

Each job overwrites only its own directory under ``analytics_dir``, and under ``quarantine_dir`` if it rejects
rows, and returns the stored table.
"""

from functools import partial

from pyspark.sql import DataFrame

from roadflow.functions.instants import utc_day
from roadflow.operators import events, history, sensors, sketches, zones
from roadflow.session import run_concurrently
from roadflow.sources.files import replace_table


def write_validated_messages(
    messages: DataFrame, analytics_dir: str, quarantine_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid messages as decoded readings with their event time, and quarantine the rest with a reason."""
    valid, rejected = events.reject_bad_event_time(messages)
    writes = [
        partial(replace_table, valid.drop("value"), f"{analytics_dir}/valid_messages"),
        partial(
            replace_table,
            rejected.hint("rebalance"),
            f"{quarantine_dir}/rejected_messages",
        ),
    ]
    stored, quarantined = run_concurrently(messages.sparkSession, writes)
    return stored, quarantined


def write_clean_readings(
    readings: DataFrame, analytics_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write deduplicated readings partitioned by day, and quarantine rows without a sensor id or valid timestamp."""
    deduped = sensors.dedupe_readings(readings).withColumn(
        "event_day", utc_day("event_ts")
    )
    rejected = sensors.find_unidentified_readings(readings).hint("rebalance")
    writes = [
        partial(
            replace_table, deduped, f"{analytics_dir}/clean_readings", ["event_day"]
        ),
        partial(replace_table, rejected, f"{quarantine_dir}/unidentified_readings"),
    ]
    stored, _ = run_concurrently(readings.sparkSession, writes)
    return stored.drop("event_day")


def write_sensor_assignment_history(
    readings: DataFrame, analytics_dir: str
) -> DataFrame:
    """Write each sensor's location history."""
    return replace_table(
        sensors.sensor_assignment_history(readings), f"{analytics_dir}/sensor_register"
    )


def write_daily_cube(readings: DataFrame, analytics_dir: str) -> DataFrame:
    """Write the traffic cube by day, zone and road type, including all subtotals."""
    return replace_table(
        zones.daily_traffic_cube(readings), f"{analytics_dir}/daily_traffic_cube"
    )


def write_sensor_sketches(readings: DataFrame, analytics_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per zone and day, for estimating active sensor counts over any date range."""
    return replace_table(
        sketches.build_sensor_sketches(readings), f"{analytics_dir}/sensor_sketches"
    )


def write_hourly_history(zone_metrics: DataFrame, analytics_dir: str) -> DataFrame:
    """Write the zone history downsampled to hourly granularity. The full history is left unchanged."""
    return replace_table(
        history.history_hourly_downsample(zone_metrics),
        f"{analytics_dir}/zone_metrics_hourly",
    )
