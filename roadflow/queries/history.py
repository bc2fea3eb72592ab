"""Dashboard panels, audits and serving tables built on the metric history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadflow.operators import history, panels
from roadflow.plans.analytics_tables import write_hourly_history
from roadflow.plans.serving_tables import CurrentRoadMetrics
from roadflow.schemas import HISTORY_SCHEMAS
from roadflow.session import new_workspace, union_by_name
from roadflow.sources.exports import read_export
from roadflow.sources.history import Period, create_scratch_history

_PANEL_PERIOD = (datetime(2024, 1, 8, tzinfo=UTC), datetime(2024, 1, 14, tzinfo=UTC))


def filter_time_range(
    spark: SparkSession, data_dir: str, *, period: Period = _PANEL_PERIOD
) -> DataFrame:
    """Return the road history rows within ``period``."""
    return panels.filter_time_range(
        read_export(spark, data_dir, "road_metrics"), *period
    )


def zone_traffic_recent(
    spark: SparkSession, data_dir: str, *, period: Period = _PANEL_PERIOD
) -> DataFrame:
    """Return every zone's published traffic levels within ``period``, numbered newest first."""
    return panels.zone_traffic_recent(
        read_export(spark, data_dir, "zone_metrics"), *period
    )


def zone_traffic_timeline(
    spark: SparkSession, data_dir: str, *, period: Period = _PANEL_PERIOD
) -> DataFrame:
    """Return a time series of published traffic levels for each zone, numbered oldest first."""
    return panels.zone_traffic_timeline(
        read_export(spark, data_dir, "zone_metrics"), *period
    )


def avg_speed_in_range(
    spark: SparkSession, data_dir: str, *, period: Period = _PANEL_PERIOD
) -> DataFrame:
    """Compute the speed gauge value: the mean of all per-road average speeds published within ``period``."""
    return panels.avg_speed_in_range(
        read_export(spark, data_dir, "road_metrics"), *period
    )


def congestion_totals_in_range(
    spark: SparkSession, data_dir: str, *, period: Period = _PANEL_PERIOD
) -> DataFrame:
    """Sum each zone's congestion counts over the runs within ``period``."""
    return panels.congestion_totals_in_range(
        read_export(spark, data_dir, "congestion_alerts"), *period
    )


def sink_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the congestion history to a new database table, and read the full table back."""
    database = create_scratch_history(spark)
    database.append(
        read_export(spark, data_dir, "congestion_alerts"), "congestion_alerts"
    )
    return database.read(spark, "congestion_alerts")


def scan_metrics_table(
    spark: SparkSession, data_dir: str, *, period: Period = _PANEL_PERIOD
) -> DataFrame:
    """Load the zone history into a new database table, and read back ``period`` over parallel connections."""
    database = create_scratch_history(spark)
    database.append(read_export(spark, data_dir, "zone_metrics"), "zone_metrics")
    return database.read(spark, "zone_metrics", period)


def published_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history table's total row count and the number of rows written by the latest run."""

    def count_rows(table_name: str) -> DataFrame:
        df = read_export(spark, data_dir, table_name)
        latest_processing_time = df.agg(F.max("processing_time")).scalar()
        return history.published_row_count(df, latest_processing_time).select(
            lit(table_name).alias("history_table"), "*"
        )

    return union_by_name(map(count_rows, HISTORY_SCHEMAS))


def history_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed, partially published and duplicate runs per five-minute slot."""
    return history.history_run_audit(
        {name: read_export(spark, data_dir, name) for name in HISTORY_SCHEMAS}
    )


def congestion_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative congestion counts into new events per zone and run."""
    return history.congestion_increments(
        read_export(spark, data_dir, "congestion_alerts")
    )


def history_hourly_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the zone history to one point per hour and write the result."""
    return write_hourly_history(
        read_export(spark, data_dir, "zone_metrics"), new_workspace(spark, "hourly")
    )


def road_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of change of each road's published average speed."""
    return history.road_speed_trend(read_export(spark, data_dir, "road_metrics"))


def speed_vs_published_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured speeds with the published average as of each reading, per road and day."""
    readings, road_metrics = (
        read_export(spark, data_dir, name)
        for name in ("sensor_readings", "road_metrics")
    )
    return history.speed_vs_published(readings, road_metrics)


def current_road_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    live_from: datetime = datetime(2024, 1, 15, tzinfo=UTC)
) -> DataFrame:
    """Upsert the runs since ``live_from``, then the older ones, and return each road's latest published speed."""
    road_metrics = read_export(spark, data_dir, "road_metrics")
    is_recent = col("processing_time") >= live_from
    table = CurrentRoadMetrics(spark, new_workspace(spark, "current-roads"))
    table.merge(1, road_metrics.filter(is_recent))
    table.merge(2, road_metrics.filter(~is_recent))
    return table.read()
