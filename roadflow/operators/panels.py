"""Time-range queries over the metric history for dashboard panels. Both range bounds are inclusive."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc

from roadflow.functions.measures import finite_or_null
from roadflow.scaling.ranks import with_row_number


def filter_time_range(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter the history by ``processing_time``. The predicate is pushed down to Parquet and database scans."""
    return history.filter(col("processing_time").between(start, end))


def zone_traffic_recent(
    zone_metrics: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return zone mean vehicle counts in the range, numbered by ``row_no``: latest first, then by zone and value."""
    order = [desc("time"), asc_nulls_last("zone"), *_vehicle_count_sort_order()]
    numbered = with_row_number(
        _select_zone_traffic(zone_metrics, start, end), [], order, "row_no"
    )
    return numbered.select("row_no", "time", "zone", "avg_vehicle_count")


def zone_traffic_timeline(
    zone_metrics: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return a time series of mean vehicle counts per zone, numbered chronologically by ``point_no``."""
    order = ["time", *_vehicle_count_sort_order()]
    return with_row_number(
        _select_zone_traffic(zone_metrics, start, end), ["zone"], order, "point_no"
    )


def avg_speed_in_range(
    road_metrics: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Average all road mean speeds published in the range into one row; the value is null if there are none."""
    return filter_time_range(road_metrics, start, end).agg(
        avg(finite_or_null("avg_speed")).alias("avg_speed")
    )


def congestion_totals_in_range(
    congestion_alerts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Sum each zone's published congestion counts over the range.

    The counts are cumulative, so a reading counts once per run in the range. For totals that count each
    reading once, see ``history.congestion_increments``.
    """
    return (
        filter_time_range(congestion_alerts, start, end)
        .groupBy("zone")
        .agg(F.sum("congestion_events").alias("congestion_events"))
    )


def _vehicle_count_sort_order() -> list[Column]:
    return [
        asc_nulls_last(finite_or_null("avg_vehicle_count")),
        asc_nulls_last("avg_vehicle_count"),
    ]


def _select_zone_traffic(
    zone_metrics: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return filter_time_range(zone_metrics, start, end).select(
        col("processing_time").alias("time"), "avg_vehicle_count", "zone"
    )
