"""Dashboard metrics for each capture of the published JSON snapshots."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import dashboard
from roadflow.sources.exports import read_export


def scan_processed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone and road snapshots as one typed table."""
    return _read_snapshot_records(spark, data_dir, "zone_stats", "road_stats")


def dashboard_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic intensity index, global average speed and active zone count for each capture."""
    return dashboard.headline_kpis(read_export(spark, data_dir, "snapshot_lines"))


def traffic_intensity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated sum of per-zone average vehicle counts for each capture with zone records."""
    return dashboard.traffic_intensity_index(
        _read_snapshot_records(spark, data_dir, "zone_stats"), by=["capture_id"]
    )


def global_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of per-road average speeds for each capture with road records."""
    return dashboard.global_avg_speed(
        _read_snapshot_records(spark, data_dir, "road_stats"), by=["capture_id"]
    )


def active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zones displayed for each capture with zone records."""
    return dashboard.active_zones(
        _read_snapshot_records(spark, data_dir, "zone_stats"), by=["capture_id"]
    )


def congestion_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one human-readable alert per congested zone and capture."""
    alerts = dashboard.congestion_alert_feed(
        _read_snapshot_records(spark, data_dir, "congestion_stats")
    )
    return alerts.select("capture_id", "zone", "congestion_events", "message")


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed and unexpected lines, missing snapshots and snapshot timestamp skew for each capture."""
    return dashboard.snapshot_health(read_export(spark, data_dir, "snapshot_lines"))


def _read_snapshot_records(
    spark: SparkSession, data_dir: str, *folders: str
) -> DataFrame:
    return dashboard.snapshot_records(
        read_export(spark, data_dir, "snapshot_lines"), folders
    )
