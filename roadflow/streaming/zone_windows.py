"""Streaming aggregations per zone and event-time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.instants import (
    HOUR,
    floor_timestamp,
    format_interval,
    pane_duration,
    shift_timestamp,
    utc_day,
)
from roadflow.functions.measures import CONGESTION_THRESHOLD, round_for_comparison
from roadflow.operators.events import decode_timestamped_messages
from roadflow.schemas import Schema
from roadflow.sources.loads import LoadId
from roadflow.sources.merge_table import MergeTable
from roadflow.streaming.runner import (
    EVERY_MINUTE,
    NO_OUT_OF_ORDER_DELAY,
    TriggerInterval,
    append_to_table,
    for_each_batch,
    with_watermark,
)

ALLOWED_LATENESS = timedelta(minutes=10)
_WINDOW_KEY_SCHEMA: Schema = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "zone": "string",
}
ZONE_VOLUME_SCHEMA: Schema = {**_WINDOW_KEY_SCHEMA, "total_vehicles": "bigint"}
WINDOW_ALERT_SCHEMA: Schema = {
    **_WINDOW_KEY_SCHEMA,
    "n_readings": "bigint",
    "avg_occupancy_rate": "double",
    "peak_occupancy": "double",
}


def aggregate_closed_windows(
    readings: DataFrame,
    agg_expr: Column,
    size: timedelta,
    lateness: timedelta,
    disorder: timedelta,
) -> DataFrame:
    """Aggregate timestamped messages per zone and tumbling window, emitting each window once when it closes.

    Each reading is filtered on its own ``broker_time``: its event time must not be later than that, or one skewed
    clock would close every window, and it must arrive less than ``lateness`` after its window ends. Spark's
    watermark then has nothing left to drop, so results don't depend on micro-batch boundaries.
    """
    arrival_time = col("broker_time")
    deadline = shift_timestamp(floor_timestamp("event_ts", size), size + lateness)
    on_time_readings = readings.filter(
        (col("event_ts") <= arrival_time) & (arrival_time < deadline)
    )
    return (
        with_watermark(on_time_readings, "event_ts", lateness + disorder)
        .groupBy(window("event_ts", format_interval(size)), "zone")
        .agg(agg_expr)
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )


def stream_zone_volume(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
    disorder: timedelta = NO_OUT_OF_ORDER_DELAY,
) -> StreamingQuery:
    """Append each zone's vehicle total per window to a table, once, when the window closes."""
    total_vehicles = F.sum("vehicle_count").alias("total_vehicles")
    totals = aggregate_closed_windows(
        decode_timestamped_messages(messages), total_vehicles, size, lateness, disorder
    )
    return append_to_table(totals, path, checkpoint, interval)


def stream_congestion_alerts(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    size: timedelta = timedelta(minutes=15),
    slide: timedelta = timedelta(minutes=5),
    threshold: float = CONGESTION_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of the sliding windows in which a zone's mean occupancy is above the threshold.

    Late readings are always accepted, so any window may still change and streaming state would be unbounded.
    Instead, the table stores the sums for all windows, partitioned by day, with an alert flag. Each micro-batch
    rewrites only the affected partitions, so a single upsert raises, corrects and retracts alerts.
    """
    mean_occupancy = F.sum("occupancy_sum") / F.sum("n_readings")
    merge_aggs = [
        F.sum("n_readings").alias("n_readings"),
        F.sum("occupancy_sum").alias("occupancy_sum"),
        F.max("peak_occupancy").alias("peak_occupancy"),
        mean_occupancy.alias("avg_occupancy_rate"),
        (round_for_comparison(mean_occupancy) > threshold).alias("is_alert"),
    ]

    def merge_batch(batch: DataFrame, load_id: LoadId) -> None:
        panes = batch.groupBy(
            "zone",
            floor_timestamp("event_ts", pane_duration(size, slide)).alias("pane"),
        ).agg(
            count("*").alias("n_readings"),
            F.sum("occupancy_rate").alias("occupancy_sum"),
            F.max("occupancy_rate").alias("peak_occupancy"),
        )
        window_start = col("window.start")
        updates = (
            panes.withColumn(
                "window", window("pane", format_interval(size), format_interval(slide))
            )
            .withColumns(
                {
                    "window_start": window_start,
                    "window_end": col("window.end"),
                    "day": utc_day(window_start),
                }
            )
            .drop("pane", "window")
        )
        _window_table(batch.sparkSession, path).upsert(
            load_id, updates, ["day", *_WINDOW_KEY_SCHEMA], merge_aggs
        )

    readings = (
        decode_timestamped_messages(messages)
        .dropna(subset="occupancy_rate")
        .select("zone", "event_ts", "occupancy_rate")
    )
    return for_each_batch(readings, merge_batch, checkpoint, interval)


def read_congestion_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the windows currently flagged as alerts by ``stream_congestion_alerts``."""
    return (
        _window_table(spark, path)
        .read()
        .filter("is_alert")
        .select(*WINDOW_ALERT_SCHEMA)
    )


def _window_table(spark: SparkSession, path: str) -> MergeTable:
    schema = {
        **WINDOW_ALERT_SCHEMA,
        "occupancy_sum": "double",
        "is_alert": "boolean",
        "day": "date",
    }
    return MergeTable(spark, path, schema, partition_by="day")
