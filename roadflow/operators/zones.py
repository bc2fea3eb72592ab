"""Traffic and congestion per zone, by event time.

Duplicate and late readings are included. Time-based aggregations exclude readings without a valid timestamp
and use UTC hours and days.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    grouping_id,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from roadflow.functions.instants import (
    HOUR,
    floor_timestamp,
    format_interval,
    is_rush_hour,
    pane_duration,
    time_bucket_index,
    utc_day,
    utc_hour,
)
from roadflow.functions.measures import (
    CONGESTION_THRESHOLD,
    finite_or_null,
    is_congested,
    mean_from_totals,
    round_for_comparison,
    merge_totals_aggs,
    reading_totals_aggs,
)
from roadflow.operators.events import prepare_event_time_readings
from roadflow.session import materialize

_MIN_VARIANCE = 1e-12


def windowed_zone_stats(
    readings: DataFrame, size: timedelta = HOUR, slide: timedelta | None = None
) -> DataFrame:
    """Compute the reading count, mean vehicle count and mean occupancy per zone and window.

    Windows are tumbling unless ``slide`` is given. For overlapping windows, readings are pre-aggregated into
    shared panes, so only pane totals are replicated across windows.
    """
    slide = slide or size
    pane = pane_duration(size, slide)
    window = F.window("event_ts", format_interval(size), format_interval(slide))
    if pane == size:
        totals = (
            prepare_event_time_readings(readings)
            .groupBy(window, "zone")
            .agg(*reading_totals_aggs())
        )
    else:
        panes = prepare_event_time_readings(readings).groupBy(
            floor_timestamp("event_ts", pane).alias("event_ts"), "zone"
        )
        totals = (
            panes.agg(*reading_totals_aggs())
            .groupBy(window, "zone")
            .agg(*merge_totals_aggs())
        )
    return totals.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "zone",
        "n_readings",
        mean_from_totals("vehicle_count").alias("avg_vehicle_count"),
        mean_from_totals("occupancy_rate").alias("avg_occupancy_rate"),
    )


def congestion_heatmap(
    readings: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Compute the congested reading count and mean occupancy per zone and hour of day, across all days."""
    return (
        prepare_event_time_readings(readings)
        .groupBy("zone", utc_hour("event_ts").alias("hour_of_day"))
        .agg(
            count_if(is_congested(threshold)).alias("congestion_events"),
            avg("occupancy_rate").alias("avg_occupancy_rate"),
        )
    )


def congestion_rate(
    readings: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Compute each zone's congested fraction of occupancy readings and its share of citywide congestion events."""
    totals = readings.groupBy("zone").agg(*reading_totals_aggs(threshold))
    zones = materialize(totals.select("zone", "congestion_events", "occupancy_rate_n"))
    city_events = zones.agg(F.sum("congestion_events")).scalar()
    return zones.select(
        "zone",
        try_divide("congestion_events", "occupancy_rate_n").alias("congestion_rate"),
        try_divide("congestion_events", city_events).alias("congestion_share"),
    )


def congestion_threshold_sweep(
    readings: DataFrame, thresholds: Sequence[float] = range(10, 100, 10)
) -> DataFrame:
    """Compute each zone's congestion count and rate per candidate threshold in one pass, for threshold tuning."""
    threshold_aggs = [
        struct(
            lit(float(cutoff)).alias("threshold"),
            count_if(is_congested(cutoff)).alias("congestion_events"),
        )
        for cutoff in thresholds
    ]
    return (
        readings.groupBy("zone")
        .agg(
            count(finite_or_null("occupancy_rate")).alias("measured"),
            array(*threshold_aggs).alias("outcomes"),
        )
        .select("zone", inline("outcomes"), "measured")
        .withColumn("congestion_rate", try_divide("congestion_events", "measured"))
        .drop("measured")
    )


def peak_hours(readings: DataFrame, k: int = 3) -> DataFrame:
    """Return each zone's top ``k`` hours of day by mean vehicle count, breaking ties by the earlier hour."""
    rank_window = Window.partitionBy("zone").orderBy(
        desc("avg_vehicle_count"), "hour_of_day"
    )
    return (
        prepare_event_time_readings(readings)
        .filter(col("vehicle_count").isNotNull())
        .groupBy("zone", utc_hour("event_ts").alias("hour_of_day"))
        .agg(avg("vehicle_count").alias("avg_vehicle_count"))
        .withColumn("peak_rank", row_number().over(rank_window))
        .filter(col("peak_rank") <= k)
    )


def critical_zones(
    readings: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Count each zone's clock hours with mean occupancy above the threshold, and the distinct days they fall on.

    ``zone_rank`` is a dense rank, starting at 1 for the most congested hours.
    """
    zones = materialize(
        windowed_zone_stats(readings)
        .filter(round_for_comparison("avg_occupancy_rate") > threshold)
        .groupBy("zone")
        .agg(
            count("*").alias("congested_hours"),
            count_distinct(utc_day("window_start")).alias("congested_days"),
        )
    )
    # The number of distinct counts is bounded by the time span in hours, regardless of the number of zones.
    distinct_counts = zones.agg(
        sort_array(collect_set("congested_hours"), asc=False)
    ).scalar()
    return zones.withColumn(
        "zone_rank", array_position(distinct_counts, col("congested_hours")).cast("int")
    )


def rush_hour_comparison(readings: DataFrame) -> DataFrame:
    """Compare rush-hour and off-peak reading count, mean vehicle count and mean speed per zone and road type."""
    is_rush = is_rush_hour("event_ts")

    def build_period_aggs(measure: str, suffix: str) -> list[Column]:
        return [
            avg(when(is_rush, col(measure))).alias(f"rush_{suffix}"),
            avg(when(~is_rush, col(measure))).alias(f"offpeak_{suffix}"),
        ]

    return (
        prepare_event_time_readings(readings)
        .groupBy("zone", "road_type")
        .agg(
            count_if(is_rush).alias("rush_readings"),
            count_if(~is_rush).alias("offpeak_readings"),
            *build_period_aggs("vehicle_count", "vehicles"),
            *build_period_aggs("average_speed", "speed"),
        )
        .withColumn("speed_ratio", try_divide("rush_speed", "offpeak_speed"))
    )


def daily_traffic_cube(
    readings: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Build a traffic cube over day, zone and road type, with all eight grouping sets and exact sensor counts.

    ``rolled_up`` is the grouping id, which distinguishes a subtotal from a null key: it adds 4 if day is rolled
    up, 2 for zone and 1 for road type. Readings are pre-aggregated per sensor, so only those rows are expanded
    into the eight grouping sets.
    """
    return (
        prepare_event_time_readings(readings)
        .groupBy(
            utc_day("event_ts").alias("event_day"), "zone", "road_type", "sensor_id"
        )
        .agg(*reading_totals_aggs(threshold))
        .cube("event_day", "zone", "road_type")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("sensor_id").alias("n_sensors"),
            *merge_totals_aggs(),
        )
        .select(
            "rolled_up",
            "event_day",
            "zone",
            "road_type",
            "n_readings",
            "n_sensors",
            col("vehicle_count_sum").alias("total_vehicles"),
            mean_from_totals("average_speed").alias("avg_speed"),
            "congestion_events",
        )
    )


def zone_congestion_lead_lag(
    readings: DataFrame, max_lag_hours: int = 3, min_hours: int = 24
) -> DataFrame:
    """Cross-correlate occupancy residuals between pairs of zones at lags of 0 to ``max_lag_hours`` hours.

    A residual is the hourly mean occupancy minus the zone's mean for that hour of day. This removes daily
    seasonality, so shared rush hours don't cause spurious correlation. The self-join uses hourly aggregates
    rather than raw readings, and only for zones with at least ``min_hours`` hours of data.
    """
    hour_of_day_window = Window.partitionBy("zone", pmod("hour", lit(24)))
    residuals = materialize(
        prepare_event_time_readings(readings)
        .dropna(subset=["zone", "occupancy_rate"])
        .groupBy("zone", time_bucket_index("event_ts", HOUR).alias("hour"))
        .agg(avg("occupancy_rate").alias("level"))
        .withColumn("zone_hours", count("*").over(Window.partitionBy("zone")))
        .filter(col("zone_hours") >= min_hours)
        .select(
            "zone",
            "hour",
            (col("level") - avg("level").over(hour_of_day_window)).alias("excess"),
        )
    )
    leading = residuals.toDF("leading_zone", "hour", "before")
    following = (
        residuals.toDF("following_zone", "hour", "after")
        .withColumn("lag_hours", explode(sequence(lit(0), lit(max_lag_hours))))
        .withColumn("hour", col("hour") - col("lag_hours"))
    )
    has_variance = least(var_pop("before"), var_pop("after")) >= _MIN_VARIANCE
    correlation = try_divide(
        covar_pop("before", "after"), sqrt(var_pop("before") * var_pop("after"))
    )
    return (
        leading.join(following, "hour")
        .filter(col("leading_zone") != col("following_zone"))
        .groupBy("leading_zone", "following_zone", "lag_hours")
        .agg(
            count("*").alias("n_hours"),
            when(has_variance, correlation).alias("correlation"),
        )
        .filter(col("n_hours") >= min_hours)
    )
