"""Analyses of the archived readings by zone, road and time."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import events, incidents, metrics, roads, sketches, zones
from roadflow.operators.history import RUN_INTERVAL
from roadflow.plans.analytics_tables import write_daily_cube, write_sensor_sketches
from roadflow.session import new_workspace
from roadflow.sources.exports import read_export


def tag_rush_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its UTC timestamp and a rush-hour flag."""
    return events.tag_rush_hour(_load_readings(spark, data_dir))


def windowed_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per zone in one-hour tumbling windows."""
    return zones.windowed_zone_stats(_load_readings(spark, data_dir))


def sliding_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per zone in one-hour windows that slide every five minutes."""
    return zones.windowed_zone_stats(
        _load_readings(spark, data_dir), slide=RUN_INTERVAL
    )


def congestion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congested reading count and mean occupancy by zone and hour of day."""
    return zones.congestion_heatmap(_load_readings(spark, data_dir))


def congestion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's congestion rate and share of total congestion."""
    return zones.congestion_rate(_load_readings(spark, data_dir))


def congestion_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each zone's congestion at occupancy thresholds from 10% to 90%."""
    return zones.congestion_threshold_sweep(_load_readings(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's three busiest hours of the day."""
    return zones.peak_hours(_load_readings(spark, data_dir))


def critical_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by number of congested hours."""
    return zones.critical_zones(_load_readings(spark, data_dir))


def rush_hour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak and off-peak traffic per zone and road type."""
    return zones.rush_hour_comparison(_load_readings(spark, data_dir))


def daily_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a traffic cube by day, zone and road type, including all subtotals."""
    return write_daily_cube(
        _load_readings(spark, data_dir), new_workspace(spark, "cube")
    )


def zone_congestion_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lead-lag relationships between occupancy anomalies in different zones."""
    return zones.zone_congestion_lead_lag(_load_readings(spark, data_dir))


def bottleneck_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest roads."""
    return roads.bottleneck_roads(metrics.road_stats(_load_readings(spark, data_dir)))


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that rank among their zone's three slowest in rush hour, and count the days they do."""
    return roads.recurring_bottlenecks(_load_readings(spark, data_dir))


def vehicle_weighted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle-weighted speed with the unweighted mean of road means, per road type and hour."""
    return roads.vehicle_weighted_speed(_load_readings(spark, data_dir))


def road_speed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles per road."""
    return roads.road_speed_reliability(_load_readings(spark, data_dir))


def speed_occupancy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit speed against occupancy to estimate each road's free-flow speed and slope."""
    return roads.speed_occupancy_fit(_load_readings(spark, data_dir))


def week_over_week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each road's daily volume with the same day a week earlier and with its trailing seven days."""
    return roads.week_over_week_volume(_load_readings(spark, data_dir))


def road_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each road's speed to 15-minute intervals, filling gaps of up to two hours."""
    return roads.road_series_gap_fill(_load_readings(spark, data_dir))


def road_volume_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each road's hourly traffic volume."""
    return roads.road_volume_smoothing(_load_readings(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's congestion episodes with their start, end and peak."""
    return incidents.congestion_episodes(_load_readings(spark, data_dir))


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with occupancy far above the baseline for their road and hour."""
    return incidents.occupancy_anomalies(_load_readings(spark, data_dir))


def sudden_speed_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a sensor's speed drops below half its trailing 30-minute baseline."""
    return incidents.sudden_speed_drops(_load_readings(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per zone and day."""
    return sketches.approx_speed_quantiles(_load_readings(spark, data_dir))


def approx_top_congested_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that account for roughly 1% or more of all congestion, with approximate counts."""
    return sketches.approx_top_congested_roads(_load_readings(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct sensor counts per zone from stored daily sketches."""
    daily_sketches = write_sensor_sketches(
        _load_readings(spark, data_dir), new_workspace(spark, "sketches")
    )
    return sketches.approx_active_sensors(daily_sketches)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "sensor_readings")
