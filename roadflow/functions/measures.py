"""Validity limits, congestion checks and aggregations for vehicle count, speed and occupancy."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from roadflow.schemas import Schema

# Occupancy, in percent, above which a reading is congested.
CONGESTION_THRESHOLD = 20.0

# Upper bounds for valid sensor values. Error codes are negative or exceed these bounds.
MAX_VEHICLE_COUNT = 100
MAX_SPEED = 200.0
MAX_OCCUPANCY = 100.0

# Partial aggregates (sums and counts) used to derive every published mean. Unlike means they are additive,
# so one scan can feed several snapshots and new loads can be merged into stored totals.
TOTALS_SCHEMA: Schema = {
    "n_readings": "bigint",
    "vehicle_count_sum": "bigint",
    "vehicle_count_n": "bigint",
    "average_speed_sum": "double",
    "average_speed_n": "bigint",
    "occupancy_rate_sum": "double",
    "occupancy_rate_n": "bigint",
    "congestion_events": "bigint",
}


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinity with null so that they don't propagate into means."""
    return when(F.abs(column) < math.inf, col(column))


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places so that comparisons don't depend on floating-point summation order."""
    return F.round(value, 6)


def is_below_after_rounding(left: Column, right: Column) -> Column:
    """Check whether ``left < right`` at six decimal places. Rounding is slow, so compare unrounded values first."""
    return (left < right) & (round_for_comparison(left) < round_for_comparison(right))


def is_congested(threshold: float = CONGESTION_THRESHOLD) -> Column:
    """Check whether ``occupancy_rate`` is finite and strictly above the threshold. Supports predicate pushdown."""
    occupancy = col("occupancy_rate")
    return (occupancy > threshold) & (occupancy < math.inf)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``. Other rows contribute 0."""
    return F.sum(when(condition, value).otherwise(0))


def reading_totals_aggs(threshold: float = CONGESTION_THRESHOLD) -> list[Column]:
    """Return aggregate expressions that compute the ``TOTALS_SCHEMA`` columns from readings."""
    measures = {
        "vehicle_count": col("vehicle_count"),
        "average_speed": finite_or_null("average_speed"),
        "occupancy_rate": finite_or_null("occupancy_rate"),
    }
    aggs = [count("*").alias("n_readings")]
    for name, value in measures.items():
        aggs += [F.sum(value).alias(f"{name}_sum"), count(value).alias(f"{name}_n")]
    return [*aggs, count_if(is_congested(threshold)).alias("congestion_events")]


def merge_totals_aggs() -> list[Column]:
    """Return aggregate expressions that merge ``TOTALS_SCHEMA`` rows by summing each column."""
    return [F.sum(name).alias(name) for name in TOTALS_SCHEMA]


def mean_from_totals(measure: str) -> Column:
    """Compute a measure's mean from a ``TOTALS_SCHEMA`` row, returning null if its count is zero."""
    return try_divide(f"{measure}_sum", f"{measure}_n")
