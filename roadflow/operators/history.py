"""Audits and analyses of the append-only metric history.

A run may have been written twice, possibly with slightly different values. Where one value per key and timestamp
is needed, rows are deduplicated by taking the maximum.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    regr_slope,
    try_divide,
    unix_micros,
    when,
)

from roadflow.functions.instants import (
    DAY,
    HOUR,
    floor_timestamp,
    to_micros,
    micros_between,
    utc_day,
)
from roadflow.functions.measures import finite_or_null, sum_where
from roadflow.operators.events import (
    select_keys_and_event_ts,
    prepare_event_time_readings,
)
from roadflow.scaling.sequences import join_as_of, with_previous
from roadflow.scaling.timeline import Timeline
from roadflow.schemas import HISTORY_KEYS, ROAD_KEYS
from roadflow.session import materialize, union_by_name

RUN_INTERVAL = timedelta(minutes=5)


def published_row_count(
    history: DataFrame, run_ts: datetime | Column, row_weight: Column | int = 1
) -> DataFrame:
    """Return one row with a history table's total ``n_rows`` and the number of rows processed at ``run_ts``.

    If the table is pre-aggregated by processing time, pass its count column as ``row_weight``.
    """
    counts = {
        "n_rows": lit(row_weight),
        "n_rows_this_run": when(col("processing_time") == run_ts, row_weight),
    }
    return history.agg(
        *(coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items())
    )


def history_run_audit(
    tables: Mapping[str, DataFrame], interval: timedelta = RUN_INTERVAL
) -> DataFrame:
    """For each schedule slot with data, count the runs per table, duplicate rows and slots missed before it.

    ``tables`` holds the three history tables by name. A slot is complete if all three have the same run count.
    """
    run_count_cols = {
        "zone_metrics": "zone_runs",
        "road_metrics": "road_runs",
        "congestion_alerts": "alert_runs",
    }
    row_keys = union_by_name(
        tables[name].select(
            lit(name).alias("table"), "processing_time", *HISTORY_KEYS[name]
        )
        for name in run_count_cols
    )
    slot_stats = materialize(
        row_keys.groupBy(*row_keys.columns)
        .count()
        .groupBy("table", "processing_time")
        .agg(F.sum(col("count") - 1).alias("surplus_rows"))
        .groupBy(floor_timestamp("processing_time", interval).alias("slot_start"))
        .agg(
            *(
                count_if(col("table") == name).alias(count_col)
                for name, count_col in run_count_cols.items()
            ),
            F.sum("surplus_rows").alias("surplus_rows"),
        )
    )
    elapsed_slots = (
        micros_between("previous", "slot_start") / to_micros(interval)
    ).cast("bigint")
    return with_previous(slot_stats, Timeline([], "slot_start"), "slot_start").select(
        "slot_start",
        *run_count_cols.values(),
        (least(*run_count_cols.values()) == greatest(*run_count_cols.values())).alias(
            "is_complete"
        ),
        "surplus_rows",
        coalesce(elapsed_slots - 1, lit(0)).alias("missed_before"),
    )


def congestion_increments(congestion_alerts: DataFrame) -> DataFrame:
    """Count new congestion events per zone and run. A decrease is a counter reset, so the whole count is new."""
    count = col("congestion_events")
    previous = col("previous")
    deduplicated = congestion_alerts.groupBy("zone", "processing_time").agg(
        F.max(count).alias("congestion_events")
    )
    timeline = Timeline.fit(congestion_alerts, ["zone"], "processing_time")
    return with_previous(deduplicated, timeline, "congestion_events").select(
        *deduplicated.columns,
        when(count < previous, count).otherwise(count - previous).alias("new_events"),
        coalesce(count < previous, lit(False)).alias("is_reset"),
    )


def history_hourly_downsample(zone_metrics: DataFrame) -> DataFrame:
    """Downsample to one row per zone and hour: run count, min and max vehicle count, and the latest run's values."""
    vehicles = finite_or_null("avg_vehicle_count")
    occupancy = finite_or_null("avg_occupancy_rate")
    return (
        zone_metrics.groupBy("zone", "processing_time")
        .agg(
            F.max(vehicles).alias("vehicles"),
            F.min(vehicles).alias("fewest"),
            F.max(occupancy).alias("occupancy"),
        )
        .groupBy("zone", floor_timestamp("processing_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_runs"),
            F.min("fewest").alias("min_vehicle_count"),
            F.max("vehicles").alias("max_vehicle_count"),
            F.max("processing_time").alias("last_time"),
            max_by("vehicles", "processing_time").alias("last_vehicle_count"),
            max_by("occupancy", "processing_time").alias("last_occupancy_rate"),
        )
    )


def road_speed_trend(road_metrics: DataFrame) -> DataFrame:
    """Return each road's first and last published speed, and the least-squares slope per day."""
    slope_per_microsecond = regr_slope(
        "published_speed", unix_micros("processing_time")
    )
    return (
        _get_published_speeds(road_metrics)
        .groupBy(*ROAD_KEYS)
        .agg(
            F.count("*").alias("n_points"),
            min_by("published_speed", "processing_time").alias("first_speed"),
            max_by("published_speed", "processing_time").alias("last_speed"),
            (slope_per_microsecond * to_micros(DAY)).alias("slope_per_day"),
        )
    )


def speed_vs_published(readings: DataFrame, road_metrics: DataFrame) -> DataFrame:
    """Compare measured speeds with the dashboard's published mean as of each reading, per road and day.

    ``n_matched`` counts the readings taken once the road had a published speed, and ``n_slower`` those below it.
    """
    speed = col("average_speed")
    published_speed = col("published_speed")
    count = col("count")
    speed_counts = (
        prepare_event_time_readings(readings)
        .dropna(subset=[*ROAD_KEYS, "average_speed"])
        .groupBy(*ROAD_KEYS, "event_ts", "average_speed")
        .count()
        # Always true, but prevents the count from being pruned in either join pass, so both can reuse one shuffle.
        .filter(count > 0)
    )
    timestamps = select_keys_and_event_ts(readings, ROAD_KEYS).union(
        road_metrics.select(*ROAD_KEYS, "processing_time")
    )
    speed_updates = _get_published_speeds(road_metrics).withColumnRenamed(
        "processing_time", "event_ts"
    )
    n_matched = sum_where(published_speed.isNotNull(), count)
    return (
        join_as_of(
            speed_counts,
            speed_updates,
            Timeline.fit(timestamps, ROAD_KEYS, "event_ts"),
            "published_speed",
        )
        .groupBy(*ROAD_KEYS, utc_day("event_ts").alias("event_day"))
        .agg(
            F.sum(count).alias("n_readings"),
            (F.sum(speed * count) / F.sum(count)).alias("avg_speed"),
            n_matched.alias("n_matched"),
            sum_where(speed < published_speed, count).alias("n_slower"),
            try_divide(F.sum(published_speed * count), n_matched).alias(
                "avg_published_speed"
            ),
        )
    )


def _get_published_speeds(road_metrics: DataFrame) -> DataFrame:
    return (
        road_metrics.filter(finite_or_null("avg_speed").isNotNull())
        .groupBy(*ROAD_KEYS, "processing_time")
        .agg(F.max("avg_speed").alias("published_speed"))
    )
