"""Adjust road speeds for hour-of-day effects, so roads whose sensors report at different hours are comparable."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from roadflow.functions.instants import utc_hour
from roadflow.operators.events import prepare_event_time_readings
from roadflow.session import materialize

_HOURS_PER_DAY = 24


def time_adjusted_road_speed(readings: DataFrame) -> DataFrame:
    """Return each road's mean and adjusted speed, from the least-squares fit ``speed = adjusted_speed + hour_effect``.

    A road's adjusted speed is its mean speed minus its mean hour effect. Substituting this leaves 24 equations
    in the hour effects alone, regardless of the number of roads, so the fit is exact and needs no iteration.
    """
    road_stats = materialize(
        prepare_event_time_readings(readings)
        .dropna(subset=["road_id", "average_speed"])
        .groupBy("road_id", utc_hour("event_ts").alias("hour"))
        .agg(count("*").alias("n"), F.sum("average_speed").alias("total"))
        .groupBy("road_id")
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("avg_speed"),
            collect_list(struct("hour", "n", "total")).alias("hours"),
        )
    )
    effects = lit(_fit_hour_effects(road_stats).tolist())
    total_effect = aggregate(
        "hours",
        lit(0.0),
        lambda acc, hour_stats: acc + hour_stats.n * effects[hour_stats.hour],
    )
    adjusted_speed = col("avg_speed") - total_effect / col("n_readings")
    return road_stats.select(
        "road_id", "n_readings", "avg_speed", adjusted_speed.alias("adjusted_speed")
    )


def _fit_hour_effects(road_stats: DataFrame) -> np.ndarray:
    n = col("n")
    overlap_exprs = [
        F.sum(n / col("n_readings") * col("n_by_hour")[other_hour])
        for other_hour in range(_HOURS_PER_DAY)
    ]
    equations = (
        road_stats.withColumn("n_by_hour", map_from_arrays("hours.hour", "hours.n"))
        .select("n_readings", "avg_speed", "n_by_hour", inline("hours"))
        .groupBy("hour")
        .agg(
            F.sum(n), F.sum(col("total") - n * col("avg_speed")), array(*overlap_exprs)
        )
        .collect()
    )
    effects = np.zeros(_HOURS_PER_DAY)
    if not equations:
        return effects
    hours, counts, residuals, overlap_rows = (
        list(column) for column in zip(*equations, strict=True)
    )
    counts = np.array(counts, dtype=float)
    overlap = np.array([[row[hour] or 0.0 for hour in hours] for row in overlap_rows])

    # Effects are only identified up to a constant per connected component of hours (linked by shared roads). Adding
    # each component's weighted mean effect to its equations constrains that mean to zero.
    same_component = np.linalg.matrix_power(overlap > 0, _HOURS_PER_DAY)
    zero_mean_constraint = same_component * np.outer(
        counts / (same_component @ counts), counts
    )
    effects[hours] = np.linalg.solve(
        np.diag(counts) - overlap + zero_mean_constraint, residuals
    )
    return effects
