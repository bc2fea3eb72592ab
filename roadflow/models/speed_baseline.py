"""Baseline speed per road, with outliers removed by iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, max_by, sqrt, struct

from roadflow.operators.roads import count_speeds_by_road
from roadflow.scaling.joins import Lookup
from roadflow.schemas import ROAD_KEYS
from roadflow.session import materialize, union_by_name

# Prevents floating-point error from clipping speeds that are all equal.
_TOLERANCE = 1e-9
_RESULT_COLUMNS = [*ROAD_KEYS, "n_readings", "n_kept", "n_rounds", "baseline_speed"]


def clipped_speed_baseline(
    readings: DataFrame, n_sigma: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Return each road's reading count, inlier count, number of passes that removed outliers, and mean inlier speed.

    The readings are scanned once to count each road's distinct speeds. Inliers form a contiguous speed range, so
    each pass is a single aggregation over the counts of unconverged roads, however many speeds a road has.
    """
    speed_counts = materialize(count_speeds_by_road(readings))
    speed, count, mean, centre = (
        col(name) for name in ("average_speed", "count", "baseline_speed", "centre")
    )
    # Compute moments about the road's modal speed to avoid catastrophic cancellation when the variance is small.
    first_moment, second_moment = (
        F.sum(F.pow(speed - centre, power) * count) / F.sum(count) for power in (1, 2)
    )
    clip_margin = sqrt(greatest(col("variance"), lit(0.0))) * n_sigma + _TOLERANCE
    lower_bound = greatest("slowest", mean - clip_margin)
    upper_bound = least("fastest", mean + clip_margin)

    modal_speed = max_by(speed, struct(count, -F.abs(speed)))
    bounds = materialize(
        speed_counts.groupBy(*ROAD_KEYS).agg(
            F.sum(count), modal_speed, F.min(speed), F.max(speed)
        )
    )
    results = []
    for iteration in range(max_passes + 1):
        unconverged = Lookup(
            bounds.toDF(*ROAD_KEYS, "n_readings", "centre", "low", "high"),
            ROAD_KEYS,
            is_stored=True,
        )
        if results and unconverged.is_empty:
            break
        inliers = unconverged.attach_to(speed_counts).filter(
            speed.between(col("low"), col("high"))
        )
        road_stats = materialize(
            inliers.groupBy(*ROAD_KEYS, "n_readings", centre).agg(
                F.sum(count).alias("n_kept"),
                lit(iteration).alias("n_rounds"),
                (centre + first_moment).alias("baseline_speed"),
                (second_moment - first_moment * first_moment).alias("variance"),
                F.min(speed).alias("slowest"),
                F.max(speed).alias("fastest"),
            )
        )
        should_continue = (
            (lower_bound > col("slowest")) | (upper_bound < col("fastest"))
        ) & lit(iteration < max_passes)
        results.append(road_stats.filter(~should_continue).select(*_RESULT_COLUMNS))
        bounds = road_stats.filter(should_continue).select(
            *ROAD_KEYS, "n_readings", centre, lower_bound, upper_bound
        )
    return union_by_name(results)
