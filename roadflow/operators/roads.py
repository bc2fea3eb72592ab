"""Speed and volume per road: bottlenecks, reliability, baselines and resampled time series.

Windows partitioned by road run on one row per day, hour or quarter hour, so partition size is bounded by the
time span regardless of how many readings a road has.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    floor,
    lag,
    lead,
    lit,
    regr_slope,
    row_number,
    sequence,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from roadflow.functions.instants import (
    DAY,
    HOUR,
    is_rush_hour,
    time_bucket_index,
    time_bucket_start,
    utc_day,
    utc_hour,
)
from roadflow.functions.measures import MAX_OCCUPANCY, MAX_SPEED, round_for_comparison
from roadflow.operators.events import (
    prepare_event_time_readings,
    nullify_non_finite_measures,
)
from roadflow.scaling.ranks import values_at_ranks
from roadflow.schemas import ROAD_KEYS
from roadflow.session import materialize

# Standard speed percentiles in traffic engineering.
SPEED_PERCENTILES = {"p15_speed": 0.15, "median_speed": 0.5, "p85_speed": 0.85}

# A smoothing weight below this is lost in rounding, and its inverse is still far from overflowing.
_NEGLIGIBLE_WEIGHT = 1e-150


def bottleneck_roads(road_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` slowest roads, ranked by ``speed_rank``; ties are broken by ascending road id, then type.

    Each task emits only its local top ``k``, so the unpartitioned window only ranks the final ``k`` rows.
    """
    slowest_first = [
        column.asc_nulls_last()
        for column in (round_for_comparison("avg_speed"), *map(col, ROAD_KEYS))
    ]
    return (
        road_stats.orderBy(*slowest_first)
        .limit(k)
        .select(
            row_number().over(Window.orderBy(*slowest_first)).alias("speed_rank"),
            *ROAD_KEYS,
            "avg_speed",
        )
    )


def recurring_bottlenecks(readings: DataFrame, k: int = 3) -> DataFrame:
    """Find roads among their zone's ``k`` slowest in a day's rush hours, with their day count and longest streak."""
    group_keys = ["zone", "road_id"]
    daily_speeds = materialize(
        prepare_event_time_readings(readings)
        .dropna(subset=[*group_keys, "average_speed"])
        .filter(is_rush_hour("event_ts"))
        .groupBy(*group_keys, time_bucket_index("event_ts", DAY).alias("day"))
        .agg(round_for_comparison(avg("average_speed")).alias("speed"))
    )
    # Filtering directly after ranking lets each task shuffle only its local top k per zone and day.
    # Streaks use gaps and islands: the day minus the row number is constant across consecutive days.
    bottlenecks = (
        daily_speeds.withColumn(
            "place",
            row_number().over(
                Window.partitionBy("zone", "day").orderBy("speed", "road_id")
            ),
        )
        .filter(col("place") <= k)
        .withColumn(
            "streak",
            col("day")
            - row_number().over(Window.partitionBy(*group_keys).orderBy("day")),
        )
        .groupBy(*group_keys, "streak")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("days_listed"), F.max("count").alias("longest_streak")
        )
    )
    return (
        daily_speeds.groupBy(*group_keys)
        .agg(count("*").alias("days_observed"))
        .join(bottlenecks, group_keys)
    )


def vehicle_weighted_speed(readings: DataFrame) -> DataFrame:
    """Compute mean speed per road type and hour of day: over roads, over readings and weighted by vehicle count."""
    speed = col("average_speed")
    vehicles = when(col("vehicle_count") > 0, col("vehicle_count"))
    return (
        prepare_event_time_readings(readings)
        .filter(speed.isNotNull())
        .groupBy(*ROAD_KEYS, utc_hour("event_ts").alias("hour_of_day"))
        .agg(
            count("*").alias("n"),
            F.sum(speed).alias("total"),
            F.sum(vehicles).alias("vehicles"),
            F.sum(speed * vehicles).alias("weighted_total"),
        )
        .groupBy("road_type", "hour_of_day")
        .agg(
            count("*").alias("n_roads"),
            avg(col("total") / col("n")).alias("mean_of_road_means"),
            (F.sum("total") / F.sum("n")).alias("avg_speed"),
            (F.sum("weighted_total") / F.sum("vehicles")).alias("weighted_speed"),
        )
    )


def count_speeds_by_road(readings: DataFrame) -> DataFrame:
    """Return the ``count`` of readings per road and finite ``average_speed`` value."""
    with_speed = nullify_non_finite_measures(readings).filter(
        col("average_speed").isNotNull()
    )
    return with_speed.groupBy(*ROAD_KEYS, "average_speed").count()


def road_speed_reliability(readings: DataFrame) -> DataFrame:
    """Compute exact, interpolated percentiles of each road's positive speeds, and the p85/p15 ratio."""
    ranks = {}
    for name, quantile in SPEED_PERCENTILES.items():
        ranks[f"{name}_low"] = (
            lambda total, quantile=quantile: floor((total - 1) * quantile) + 1
        )
        ranks[f"{name}_high"] = (
            lambda total, quantile=quantile: ceil((total - 1) * quantile) + 1
        )

    def interpolate_percentile(name: str, quantile: float) -> Column:
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        return (low + (high - low) * ((col("n_values") - 1) * quantile % 1)).alias(name)

    speed_counts = materialize(
        count_speeds_by_road(readings.filter(col("average_speed") > 0))
    )
    return (
        values_at_ranks(speed_counts, ROAD_KEYS, "average_speed", ranks)
        .select(
            *ROAD_KEYS,
            col("n_values").alias("n_readings"),
            *(
                interpolate_percentile(name, quantile)
                for name, quantile in SPEED_PERCENTILES.items()
            ),
        )
        .withColumn("spread_ratio", col("p85_speed") / col("p15_speed"))
    )


def is_plausible_speed_and_occupancy() -> Column:
    """Return whether speed and occupancy are both within the valid range for a working sensor."""
    return col("average_speed").between(0, MAX_SPEED) & col("occupancy_rate").between(
        0, MAX_OCCUPANCY
    )


def speed_occupancy_fit(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of speed on occupancy per road. The intercept is the free-flow speed."""
    speed = "average_speed"
    occupancy = "occupancy_rate"
    slope = regr_slope(speed, occupancy)
    r_squared = try_divide(slope * covar_pop(speed, occupancy), var_pop(speed))
    return (
        readings.filter(is_plausible_speed_and_occupancy())
        .groupBy(*ROAD_KEYS)
        .agg(
            count("*").alias("n_readings"),
            (avg(speed) - slope * avg(occupancy)).alias("free_flow_speed"),
            slope.alias("slope"),
            when(F.min(speed) < F.max(speed), r_squared).alias("r_squared"),
            (F.min(occupancy) < F.max(occupancy)).alias("has_line"),
        )
        .filter("has_line")
        .drop("has_line")
    )


def week_over_week_volume(readings: DataFrame) -> DataFrame:
    """Compare each road's daily mean vehicle count with the value a week earlier and the rolling 7-day mean."""
    day_window = Window.partitionBy("road_id").orderBy(unix_date("event_day"))
    rolling_window = day_window.rangeBetween(-6, 0)
    daily_avg = col("avg_vehicle_count")
    week_before = col("week_before")
    return (
        prepare_event_time_readings(readings)
        .filter(col("vehicle_count").isNotNull())
        .groupBy("road_id", utc_day("event_ts").alias("event_day"))
        .agg(F.sum("vehicle_count").alias("total"), count("*").alias("n"))
        .withColumn("avg_vehicle_count", col("total") / col("n"))
        .withColumns(
            {
                "week_before": F.max(daily_avg).over(day_window.rangeBetween(-7, -7)),
                "avg_7_days": F.sum("total").over(rolling_window)
                / F.sum("n").over(rolling_window),
            }
        )
        .select(
            "road_id",
            "event_day",
            daily_avg,
            week_before,
            try_divide(daily_avg, week_before).alias("weekly_ratio"),
            "avg_7_days",
        )
    )


def road_series_gap_fill(
    readings: DataFrame,
    step: timedelta = timedelta(minutes=15),
    max_empty_buckets: int = 8,
) -> DataFrame:
    """Resample each road's speed to ``step``, linearly interpolating only gaps of up to ``max_empty_buckets``."""
    window = Window.partitionBy("road_id").orderBy("slot")
    distance = col("distance")
    offset = col("ahead")
    speed = col("speed")
    buckets_to_fill = when(distance <= max_empty_buckets + 1, distance - 1).otherwise(0)
    is_filled = offset > 0
    interpolated_speed = speed + (col("next_speed") - speed) * offset / distance
    return (
        prepare_event_time_readings(readings)
        .dropna(subset=["road_id", "average_speed"])
        .groupBy("road_id", time_bucket_index("event_ts", step).alias("slot"))
        .agg(count("*").alias("n"), avg("average_speed").alias("speed"))
        .withColumns(
            {
                "distance": lead("slot").over(window) - col("slot"),
                "next_speed": lead(speed).over(window),
            }
        )
        .withColumn("ahead", explode(sequence(lit(0), buckets_to_fill)))
        .select(
            "road_id",
            time_bucket_start(col("slot") + offset, step).alias("slot_start"),
            when(is_filled, 0).otherwise(col("n")).alias("n_readings"),
            when(is_filled, interpolated_speed).otherwise(speed).alias("avg_speed"),
            is_filled.alias("is_filled"),
        )
    )


def road_volume_smoothing(readings: DataFrame, retention: float = 0.7) -> DataFrame:
    """Exponentially smooth each road's hourly mean vehicle count, with ``retention`` as the hourly decay factor.

    The recurrence unrolls to a sum of hourly contributions decayed by age, which is computed as a running sum.
    Decay is measured from the start of a block of hours. Blocks are short enough to avoid overflow and underflow
    in the weights, and long enough that anything before the previous block decays below double precision.
    """
    if not 0 < retention < 1:
        raise ValueError(
            f"retention must lie strictly between 0 and 1, not {retention}."
        )
    block_hours = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, retention))
    hour = col("hour")
    block = col("block")
    scaled = col("scaled")
    hour_window = Window.partitionBy("road_id").orderBy(hour)

    def compute_decay(hours: Column) -> Column:
        return F.pow(lit(retention), hours)

    alpha = 1 - coalesce(compute_decay(hour - lag(hour).over(hour_window)), lit(0.0))
    decay_in_block = compute_decay(hour - block * block_hours)
    block_running_sum = F.sum(scaled).over(
        Window.partitionBy("road_id", block).orderBy(hour)
    )
    prev_block_sum = F.sum(scaled).over(
        Window.partitionBy("road_id").orderBy(block).rangeBetween(-1, -1)
    )
    carryover = coalesce(prev_block_sum, lit(0.0)) * retention**block_hours
    return (
        prepare_event_time_readings(readings)
        .filter(col("road_id").isNotNull() & (col("vehicle_count") >= 0))
        .groupBy("road_id", time_bucket_index("event_ts", HOUR).alias("hour"))
        .agg(avg("vehicle_count").alias("avg_vehicle_count"))
        .withColumn("block", floor(hour / block_hours))
        .withColumn("scaled", col("avg_vehicle_count") * alpha / decay_in_block)
        .select(
            "road_id",
            time_bucket_start(hour, HOUR).alias("hour_start"),
            "avg_vehicle_count",
            ((block_running_sum + carryover) * decay_in_block).alias("smoothed"),
        )
    )
