"""Test fitted models against reference solutions, on holdout data, and with insufficient training data."""

import random
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadflow.functions.instants import HOUR
from roadflow.models.congestion_risk import backtest_predictor
from roadflow.models.hour_effects import time_adjusted_road_speed
from roadflow.models.road_profiles import cluster_roads
from roadflow.models.speed_baseline import clipped_speed_baseline
from roadflow.models.speed_imputation import impute_missing_speed
from roadflow.models.zone_forecast import backtest_forecaster
from roadflow.operators.events import prepare_event_time_readings, with_event_ts
from roadflow.operators.roads import road_volume_smoothing
from roadflow.scaling.limits import BROADCAST_BYTES, ROWS_PER_GROUP
from roadflow.schemas import READING_SCHEMA
from roadflow.sources.exports import read_export
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    make_reading,
    collect_rows,
    settings,
)

SPLIT_TIME = at("2024-01-15")


@pytest.fixture(scope="module")
def archive(spark, data_root):
    return read_export(spark, str(data_root / "sf0.01"), "sensor_readings")


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_export(spark, awkward_dir, "sensor_readings")


def halve_measure_from(readings, start_time, measure):
    """Halve a measure from `start_time` onward, leaving values outside 0-100 unchanged."""
    should_halve = (col("event_ts") >= start_time) & col(measure).between(0, 100)
    value = when(should_halve, col(measure) / 2).otherwise(col(measure))
    return (
        with_event_ts(readings)
        .withColumn(measure, value.cast(READING_SCHEMA[measure]))
        .select(*READING_SCHEMA)
    )


def compute_consecutive_hourly_means(readings, key_col, measure):
    groups = {}
    for key, event_ts, value in collect_rows(
        prepare_event_time_readings(readings)
        .select(key_col, "event_ts", measure)
        .dropna()
    ):
        groups.setdefault(
            (key, event_ts.replace(minute=0, second=0, microsecond=0)), []
        ).append(value)
    return [
        (key, hour, fmean(values), fmean(groups[key, hour - HOUR]))
        for (key, hour), values in groups.items()
        if hour >= SPLIT_TIME and (key, hour - HOUR) in groups
    ]


def test_zone_forecast_beats_previous_hour_baseline(archive, tmp_path):
    rows = backtest_forecaster(archive, SPLIT_TIME, str(tmp_path)).collect()
    assert len(rows) >= 500
    error = sum(abs(row.predicted - row.actual) for row in rows)
    assert error < 0.7 * sum(abs(row.previous - row.actual) for row in rows)


def test_congestion_probability_beats_previous_hour_baseline(archive, tmp_path):
    rows = backtest_predictor(archive, SPLIT_TIME, str(tmp_path)).collect()
    assert len(rows) >= 500
    baseline_errors = sum(row.was_congested != row.is_congested for row in rows)
    assert (
        sum((row.probability - row.is_congested) ** 2 for row in rows)
        < 0.6 * baseline_errors
    )


def test_speed_imputation_beats_mean_baseline(archive, tmp_path):
    labeled_rows = (
        impute_missing_speed(archive, SPLIT_TIME, str(tmp_path))
        .dropna(subset="average_speed")
        .collect()
    )
    mean = fmean(row.average_speed for row in labeled_rows)
    error = sum(abs(row.estimated_speed - row.average_speed) for row in labeled_rows)
    assert error < 0.3 * sum(abs(mean - row.average_speed) for row in labeled_rows)


def test_forecast_covers_all_consecutive_hours(awkward, tmp_path):
    forecasts = backtest_forecaster(awkward, SPLIT_TIME, str(tmp_path))
    expected = compute_consecutive_hourly_means(
        awkward.where("vehicle_count BETWEEN 0 AND 100"), "zone", "vehicle_count"
    )
    assert_rows_equal(
        forecasts.where("predicted BETWEEN 0 AND 1000").drop("predicted"), expected
    )


def test_congestion_probability_covers_all_consecutive_hours(awkward, tmp_path):
    predictions = backtest_predictor(awkward, SPLIT_TIME, str(tmp_path))
    means = compute_consecutive_hourly_means(awkward, "road_id", "occupancy_rate")
    expected = [
        (road, hour, previous > 20, current > 20)
        for road, hour, current, previous in means
    ]
    assert_rows_equal(
        predictions.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def test_imputation_covers_all_missing_and_holdout_speeds(awkward, tmp_path):
    estimates = impute_missing_speed(awkward, SPLIT_TIME, str(tmp_path))
    expected = [
        (*ids, event_ts, occupancy, speed)
        for *ids, event_ts, occupancy, speed in collect_rows(
            prepare_event_time_readings(awkward).select(*estimates.columns[:-1])
        )
        if occupancy is not None and 0 <= occupancy <= 100
        if speed is None or (0 <= speed <= 200 and event_ts >= SPLIT_TIME)
    ]
    assert_rows_equal(
        estimates.where("estimated_speed BETWEEN 0 AND 200").drop("estimated_speed"),
        expected,
    )


@pytest.mark.parametrize(
    ("backtest", "measure"),
    [(backtest_forecaster, "vehicle_count"), (backtest_predictor, "occupancy_rate")],
)
def test_hour_ahead_models_have_no_target_leakage(awkward, tmp_path, backtest, measure):
    def predict_split_hour(readings, run_name):
        result = backtest(readings, SPLIT_TIME, f"{tmp_path}/{run_name}").where(
            col("hour_start") == SPLIT_TIME
        )
        return collect_rows(result.select(result.columns[0], result.columns[-1]))

    original = predict_split_hour(awkward, "original")
    assert original
    assert_rows_equal(
        predict_split_hour(halve_measure_from(awkward, SPLIT_TIME, measure), "changed"),
        original,
    )


def test_speed_imputation_has_no_holdout_leakage(awkward, tmp_path):
    original = impute_missing_speed(awkward, SPLIT_TIME, f"{tmp_path}/original")
    changed = impute_missing_speed(
        halve_measure_from(awkward, SPLIT_TIME, "average_speed"),
        SPLIT_TIME,
        f"{tmp_path}/changed",
    )
    assert_rows_equal(changed.drop("average_speed"), original.drop("average_speed"))


@pytest.mark.parametrize(
    ("backtest", "fallback"),
    [
        (backtest_forecaster, 10.0),
        (backtest_predictor, 0.5),
        (impute_missing_speed, 50.0),
    ],
)
def test_models_use_fallback_without_training_data(spark, tmp_path, backtest, fallback):
    readings = create_df(
        spark, [make_reading("2024-01-20T07:00"), make_reading("2024-01-20T08:00")]
    )
    assert {
        row[-1] for row in backtest(readings, SPLIT_TIME, str(tmp_path)).collect()
    } == {fallback}


def test_adjusted_speeds_match_least_squares_solution(spark):
    rng = random.Random(4)
    hours_by_road = {
        "a": [7, 8],
        "b": [8, 9, 10],
        "c": [10],
        "night": [1, 2],
        "late": [2, 3],
        "alone": [15],
    }
    connected_components = [{"a", "b", "c"}, {"night", "late"}, {"alone"}]
    rows = [
        (road, hour, rng.uniform(20, 90))
        for road, hours in hours_by_road.items()
        for hour in hours
        for _ in range(rng.randrange(1, 6))
    ]
    roads = list(hours_by_road)
    design = np.array(
        [
            [term in (road, hour) for term in [*roads, *range(24)]]
            for road, hour, _ in rows
        ]
    )
    constraints = [
        design[[row[0] in component for row in rows]].sum(axis=0) * ([0] * 6 + [1] * 24)
        for component in connected_components
    ]
    coefficients = np.linalg.lstsq(
        np.vstack([design, *constraints]), [row[2] for row in rows] + [0] * 3
    )[0]

    readings = [
        make_reading(f"{hour:02}:30", road_id=road, average_speed=speed)
        for road, hour, speed in rows
    ]
    readings += [
        make_reading(None),
        make_reading(road_id=None),
        make_reading(average_speed=float("nan")),
    ]
    adjusted = time_adjusted_road_speed(create_df(spark, readings)).select(
        "road_id", "adjusted_speed"
    )
    assert_rows_equal(adjusted, zip(roads, coefficients.tolist(), strict=False))


def test_clusters_are_compact_and_distances_match_stored_centroids(
    spark, archive, tmp_path
):
    readings_pdf = (
        prepare_event_time_readings(archive)
        .where("vehicle_count BETWEEN 0 AND 100")
        .toArrow()
        .to_pandas()
    )
    hourly_means = (
        readings_pdf.groupby(
            ["road_id", readings_pdf.event_ts.dt.tz_convert("UTC").dt.hour]
        )
        .vehicle_count.mean()
        .unstack()
    )
    profiles = hourly_means.div(hourly_means.mean(axis=1), axis=0).fillna(1)

    result = (
        cluster_roads(archive, str(tmp_path))
        .toPandas()
        .set_index("road_id")
        .loc[profiles.index]
    )
    centroids = profiles.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    stored_centroids = (
        spark.read.parquet(f"{tmp_path}/mean_profiles").orderBy("cluster_id").collect()
    )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose([row.mean_profile for row in stored_centroids], centroids)
    assert list(result.hours_observed) == list(hourly_means.count(axis=1))
    assert list(result.cluster_id) == list(distances.argmin(axis=1))
    assert np.allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() < 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_equal_profiles_share_one_cluster(spark, tmp_path):
    readings = create_df(
        spark,
        [
            make_reading(road_id="a"),
            make_reading(road_id="b"),
            make_reading(road_id="idle", vehicle_count=0),
        ],
    )
    assert_rows_equal(
        cluster_roads(readings, str(tmp_path)), [("a", 1, 0, 0.0), ("b", 1, 0, 0.0)]
    )


@pytest.mark.parametrize("shapes", [2, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, shapes):
    readings = [
        make_reading(time, road_id=f"{profile_id}{suffix}", vehicle_count=count)
        for profile_id in range(shapes)
        for suffix in "ab"
        for time, count in (("07:00", 10), ("08:00", 10 * profile_id))
    ]
    result = cluster_roads(create_df(spark, readings), str(tmp_path))
    assert_rows_equal(
        result.select("cluster_id", "distance"),
        [(cluster, 0.0) for cluster in range(shapes)] * 2,
    )


@pytest.mark.parametrize("limit", [2, 100_000], ids=["salted", "broadcast"])
def test_sigma_clipping_stops_at_max_passes(spark, limit):
    speeds_by_road = {
        "endless": [50.0, 51.0] * 20 + [10.0**power for power in range(3, 9)],
        "steady": [33.3] * 7,
    }

    def expected_baseline(speeds):
        retained, passes = speeds, 0
        for _ in range(3):
            inliers = [
                speed
                for speed in retained
                if abs(speed - fmean(retained)) <= 3 * pstdev(retained) + 1e-9
            ]
            retained, passes = inliers, passes + (inliers != retained)
        return len(speeds), len(retained), passes, fmean(retained)

    readings = [
        make_reading(road_id=road, average_speed=speed)
        for road, speeds in speeds_by_road.items()
        for speed in speeds
    ]
    with settings(
        spark, {ROWS_PER_GROUP.setting: limit, BROADCAST_BYTES.setting: limit}
    ):
        result = clipped_speed_baseline(create_df(spark, readings), max_passes=3)
    assert_rows_equal(
        result,
        [
            (road, "Street", *expected_baseline(speeds))
            for road, speeds in speeds_by_road.items()
        ],
    )


@pytest.mark.parametrize("retention", [0.01, 0.7, 0.999])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, retention):
    rng = random.Random(6)
    hours = [-500_000, *sorted(rng.sample(range(3000), 2000)), 60_000]
    expected, smoothed, previous_hour = [], None, None
    for hour in hours:
        volume = float(rng.randrange(100))
        weight = 0 if previous_hour is None else retention ** (hour - previous_hour)
        smoothed = weight * (smoothed or 0) + (1 - weight) * volume
        previous_hour = hour
        expected.append(("r1", SPLIT_TIME + hour * HOUR, volume, smoothed))
    readings = create_df(
        spark,
        [
            make_reading(event_ts, vehicle_count=int(volume))
            for _, event_ts, volume, _ in expected
        ],
    )
    assert_rows_equal(road_volume_smoothing(readings, retention), expected)
