"""Single-pass, fixed-memory approximate aggregations for dashboards over a very large data lake."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from roadflow.functions.instants import utc_day
from roadflow.functions.measures import CONGESTION_THRESHOLD, is_congested
from roadflow.operators.events import prepare_event_time_readings
from roadflow.operators.roads import SPEED_PERCENTILES

# 2**14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# Per-task sketches are merged by this many reducers before the final merge.
_MERGE_FAN_IN = 256


def approx_speed_quantiles(readings: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate speed percentiles per zone and day, with a relative rank error of at most ``rank_error``."""
    estimates = percentile_approx(
        "average_speed", list(SPEED_PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        prepare_event_time_readings(readings)
        .filter(col("average_speed").isNotNull())
        .groupBy("zone", utc_day("event_ts").alias("event_day"))
        .agg(
            count("*").alias("n_readings"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(SPEED_PERCENTILES)
            ),
        )
    )


def build_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Count readings and build a HyperLogLog ``sketch`` of sensor ids per zone and day."""
    # Ids are hashed first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), _HLL_PRECISION)
    return (
        prepare_event_time_readings(readings)
        .filter(col("sensor_id").isNotNull())
        .groupBy("zone", utc_day("event_ts").alias("event_day"))
        .agg(count("*").alias("n_readings"), sketch.alias("sketch"))
    )


def approx_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate each zone's daily and rolling 7-day distinct sensor counts from ``build_sensor_sketches`` output."""
    rolling_window = (
        Window.partitionBy("zone").orderBy(unix_date("event_day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "zone",
        "event_day",
        "n_readings",
        hll_sketch_estimate("sketch").alias("sensors_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            "sensors_7_days"
        ),
    )


def approx_sensors_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate each zone's distinct sensors over an inclusive date range from ``build_sensor_sketches`` output."""
    return (
        sketches.filter(col("event_day").between(first_day, last_day))
        .groupBy("zone")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_sensors"))
    )


def approx_top_congested_roads(
    readings: DataFrame,
    min_share: float = 0.01,
    threshold: float = CONGESTION_THRESHOLD,
) -> DataFrame:
    """Return every road with at least ``min_share`` of all congested readings, and none with less than half that.

    A frequent-items sketch tracks enough roads to keep its error below a fifth of ``min_share``, so
    filtering the estimates at ``0.75 * min_share`` satisfies both guarantees.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = lit(10 * top_k)
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        readings.filter(col("road_id").isNotNull() & is_congested(threshold))
        .withColumn("reducer", spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("reducer")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("road_id"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("events"),
        )
        # Group by a constant so that empty input yields no groups; Spark fails when combining zero sketches.
        .groupBy(lit("city"))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("events").alias("total_events"),
        )
        .select(inline(estimates).alias("road_id", "est_events"), "total_events")
        .filter(col("est_events") >= col("total_events") * (0.75 * min_share))
    )
