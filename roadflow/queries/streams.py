"""Queries that run the streaming jobs against the archived topic.

The topic is replayed in arrival order, in ``parts`` batches. After each batch, the job processes all available data
and stops, then resumes from its checkpoint for the next. Results do not depend on the number of batches.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.deployment import Deployment
from roadflow.operators.events import parse_lake_readings
from roadflow.operators.metrics import union_snapshots
from roadflow.session import new_workspace
from roadflow.sources.exports import read_export
from roadflow.sources.files import read_table
from roadflow.sources.snapshots import scan_snapshots
from roadflow.sources.topics import MessageLog, split_by_arrival
from roadflow.streaming import (
    dedupe,
    forecasts,
    jams,
    road_alerts,
    running_stats,
    silence,
    zone_windows,
)
from roadflow.streaming.runner import AVAILABLE_NOW, TriggerInterval

_REPLAY_PARTS = 2


def stream_running_stats(
    spark: SparkSession, data_dir: str, *, parts: int = _REPLAY_PARTS
) -> DataFrame:
    """Return the latest all-time zone, road and congestion statistics published by the stream."""

    def start_query(
        messages: DataFrame, root: str, checkpoint: str, interval: TriggerInterval
    ) -> StreamingQuery:
        return running_stats.stream_running_stats(
            messages, Deployment.under(root, checkpoints=checkpoint), interval
        )

    deployment = Deployment.under(_replay_topic(spark, data_dir, start_query, parts))
    return union_snapshots(scan_snapshots(spark, deployment.processed)).drop(
        "processing_time"
    )


def lake_plus_live_view(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_over: datetime = datetime(2024, 1, 27, tzinfo=UTC),
    parts: int = _REPLAY_PARTS,
) -> DataFrame:
    """Compute zone statistics from the lake before ``cut_over`` and from the stream after it."""
    readings = parse_lake_readings(read_export(spark, data_dir, "lake_lines"))
    job = partial(
        running_stats.stream_lake_plus_live, archive=readings, cut_over=cut_over
    )
    return running_stats.read_zone_view(
        spark, _replay_topic(spark, data_dir, job, parts)
    )


def stream_zone_volume(
    spark: SparkSession, data_dir: str, *, parts: int = _REPLAY_PARTS
) -> DataFrame:
    """Sum vehicle counts per zone and hour, emitting each total when its window closes."""
    path = _replay_topic(spark, data_dir, zone_windows.stream_zone_volume, parts)
    return read_table(spark, path, zone_windows.ZONE_VOLUME_SCHEMA)


def stream_congestion_alerts(
    spark: SparkSession, data_dir: str, *, parts: int = _REPLAY_PARTS
) -> DataFrame:
    """Find 15-minute windows of sustained high occupancy per zone, updating them as late readings arrive."""
    path = _replay_topic(spark, data_dir, zone_windows.stream_congestion_alerts, parts)
    return zone_windows.read_congestion_alerts(spark, path)


def stream_dedupe_readings(
    spark: SparkSession, data_dir: str, *, parts: int = _REPLAY_PARTS
) -> DataFrame:
    """Deduplicate readings, keeping the first to arrive."""
    return read_table(
        spark,
        _replay_topic(spark, data_dir, dedupe.stream_dedupe_readings, parts),
        dedupe.DEDUPED_READING_SCHEMA,
    )


def stream_congestion_sessions(
    spark: SparkSession, data_dir: str, *, parts: int = _REPLAY_PARTS
) -> DataFrame:
    """Build congestion sessions per road, extending and merging them as readings arrive."""
    return jams.read_congestion_sessions(
        spark, _replay_topic(spark, data_dir, jams.stream_congestion_sessions, parts)
    )


def stream_silent_sensors(
    spark: SparkSession, data_dir: str, *, parts: int = _REPLAY_PARTS
) -> DataFrame:
    """Detect sensor reporting gaps longer than 30 minutes, including ongoing ones."""
    return silence.read_silence_alarms(
        spark, _replay_topic(spark, data_dir, silence.stream_silent_sensors, parts)
    )


def stream_slowdown_vs_baseline(
    spark: SparkSession, data_dir: str, *, parts: int = _REPLAY_PARTS
) -> DataFrame:
    """Find messages with a speed below half the historical baseline for their road and hour."""
    job = partial(
        road_alerts.stream_slowdown_vs_baseline,
        archive=read_export(spark, data_dir, "sensor_readings"),
    )
    return read_table(
        spark, _replay_topic(spark, data_dir, job, parts), road_alerts.SLOWDOWN_SCHEMA
    )


def stream_confirmed_congestion(
    spark: SparkSession, data_dir: str, *, parts: int = _REPLAY_PARTS
) -> DataFrame:
    """Return congestion messages confirmed by a second sensor on the same road."""
    path = _replay_topic(
        spark, data_dir, road_alerts.stream_confirmed_congestion, parts
    )
    return road_alerts.read_confirmed_congestion(spark, path)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_over: datetime = datetime(2024, 1, 22, tzinfo=UTC),
    parts: int = _REPLAY_PARTS,
) -> DataFrame:
    """Return the stream's hour-ahead zone forecasts with model age and actual volume."""
    archive = read_export(spark, data_dir, "sensor_readings")
    job = partial(forecasts.stream_forecast_refresh, archive=archive, cut_over=cut_over)
    return forecasts.read_forecasts(spark, _replay_topic(spark, data_dir, job, parts))


def _replay_topic(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, str, TriggerInterval], StreamingQuery],
    parts: int,
) -> str:
    """Replay the archived topic through a streaming job and return its output path."""
    root = new_workspace(spark, "stream")
    topic = MessageLog(f"{root}/topic")
    for batch in split_by_arrival(
        read_export(spark, data_dir, "traffic_messages"), parts
    ):
        topic.publish(batch)
        job(
            topic.stream(spark), f"{root}/output", f"{root}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()
    return f"{root}/output"
