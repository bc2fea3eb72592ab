"""Zone, road and congestion statistics, and the jobs that publish them to snapshots and history tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.deployment import Deployment
from roadflow.operators import metrics
from roadflow.operators.history import RUN_INTERVAL
from roadflow.plans import publish
from roadflow.plans.end_to_end import run_topic_to_dashboard
from roadflow.plans.incremental import publish_incrementally
from roadflow.plans.lake_upkeep import restore_lake
from roadflow.schemas import (
    HISTORY_SCHEMAS,
    HISTORY_TABLE_BY_SNAPSHOT,
    ROAD_METRICS_SCHEMA,
)
from roadflow.session import run_concurrently, new_workspace, union_by_name
from roadflow.sources import snapshots
from roadflow.sources.exports import export_path, read_export
from roadflow.sources.files import read_table
from roadflow.sources.history import HistoryStore, create_scratch_jdbc_history
from roadflow.sources.topics import MessageLog

_RUN_AT = datetime(2024, 1, 31, tzinfo=UTC)
_PARTIAL_LOAD_CUTOFF = datetime(2024, 1, 26, tzinfo=UTC)


def zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean vehicle count and occupancy per zone over all readings."""
    return metrics.zone_stats(read_export(spark, data_dir, "sensor_readings"))


def road_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed per road and road type over all readings."""
    return metrics.road_stats(read_export(spark, data_dir, "sensor_readings"))


def congestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count congested readings per zone."""
    return metrics.congestion_stats(read_export(spark, data_dir, "sensor_readings"))


def filter_congested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that count as congested."""
    return metrics.filter_congested(read_export(spark, data_dir, "sensor_readings"))


def stamp_processing_time(
    spark: SparkSession, data_dir: str, *, at: datetime = _RUN_AT
) -> DataFrame:
    """Add the run's processing time to the congestion counts, matching the history table format."""
    return metrics.stamp_processing_time(congestion_stats(spark, data_dir), at)


def sink_json_snapshot(
    spark: SparkSession, data_dir: str, *, at: datetime = _RUN_AT
) -> DataFrame:
    """Publish the zone statistics as a JSON snapshot, and load it as the dashboard does."""
    root = new_workspace(spark, "json-snapshot")
    snapshots.sink_json_snapshot(
        metrics.stamp_processing_time(zone_stats(spark, data_dir), at),
        root,
        "zone_stats",
    )
    return snapshots.scan_processed_json(spark, root, "zone_stats")


def sink_parquet_snapshot(
    spark: SparkSession, data_dir: str, *, at: datetime = _RUN_AT
) -> DataFrame:
    """Publish the road statistics as a Parquet snapshot, and read it back."""
    root = new_workspace(spark, "parquet-snapshot")
    snapshot_df = metrics.stamp_processing_time(road_stats(spark, data_dir), at)
    snapshots.sink_parquet_snapshot(snapshot_df, root, "road_stats")
    return read_table(spark, f"{root}/road_stats", ROAD_METRICS_SCHEMA)


def batch_publish_metrics(
    spark: SparkSession, data_dir: str, *, at: datetime = _RUN_AT
) -> DataFrame:
    """Run the batch job over the restored lake and return the union of its three JSON snapshots."""
    deployment = _create_restored_deployment(spark, data_dir)
    publish.publish_metrics(spark, deployment, at)
    return metrics.union_snapshots(
        snapshots.scan_snapshots(spark, deployment.processed)
    )


def incremental_publish_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime = _RUN_AT,
    earlier_run: datetime = _PARTIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Publish all-time statistics in two incremental runs that read only new files, and return the history."""
    deployment = _create_scratch_deployment(spark)
    lines = read_export(spark, data_dir, "lake_lines")
    landed_at = col("landed_at")
    batches = [
        (earlier_run, landed_at < earlier_run),
        (at, (landed_at >= earlier_run) & (landed_at < at)),
    ]
    for batch_id, (run_at, is_new) in enumerate(batches):
        restore_lake(lines.filter(is_new), deployment.lake, f"landing-{batch_id}")
        publish_incrementally(spark, deployment, run_at)
    return _read_combined_history(spark, deployment.history)


def batch_run_summary(
    spark: SparkSession, data_dir: str, *, at: datetime = _RUN_AT
) -> DataFrame:
    """Run a new deployment's first cycle and return the reading count and rows written per history table."""
    return publish.run_scheduled_cycle(
        spark, _create_restored_deployment(spark, data_dir), at
    )


def scheduled_metrics_run(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime = _RUN_AT,
    first_landing_until: datetime = _PARTIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Return the reports of three cycles run on a copy of the history, with an empty, partial and full lake."""
    deployment = _create_scratch_deployment(spark)
    copy_tasks = (
        partial(deployment.history.append, read_export(spark, data_dir, name), name)
        for name in HISTORY_SCHEMAS
    )
    run_concurrently(spark, copy_tasks)
    lines = read_export(spark, data_dir, "lake_lines")
    in_first_batch = col("landed_at") < first_landing_until

    reports = [publish.run_scheduled_cycle(spark, deployment, at)]
    for cycle, batch_filter in enumerate([in_first_batch, ~in_first_batch], start=1):
        restore_lake(lines.filter(batch_filter), deployment.lake, f"landing-{cycle}")
        reports.append(
            publish.run_scheduled_cycle(spark, deployment, at + cycle * RUN_INTERVAL)
        )
    return union_by_name(reports)


def backfill_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the archive with one run per midnight and return the union of its three tables."""
    history = _create_scratch_deployment(spark).history
    publish.backfill_history(read_export(spark, data_dir, "sensor_readings"), history)
    return _read_combined_history(spark, history)


def topic_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the topic to the dashboard metrics, and reconcile message counts."""
    topic = MessageLog(export_path(data_dir, "traffic_messages"))
    return run_topic_to_dashboard(spark, topic, _create_scratch_deployment(spark))


def _read_combined_history(spark: SparkSession, history: HistoryStore) -> DataFrame:
    return metrics.union_snapshots(
        {
            name: history.read(spark, table)
            for name, table in HISTORY_TABLE_BY_SNAPSHOT.items()
        }
    )


def _create_scratch_deployment(spark: SparkSession) -> Deployment:
    """Create an empty deployment, storing its history in the scratch database if the session configures one."""
    root = new_workspace(spark, "site")
    jdbc_history = create_scratch_jdbc_history(spark)
    return (
        Deployment.under(root, history=jdbc_history)
        if jdbc_history
        else Deployment.under(root)
    )


def _create_restored_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    deployment = _create_scratch_deployment(spark)
    restore_lake(
        read_export(spark, data_dir, "lake_lines"), deployment.lake, "restored"
    )
    return deployment
