"""Test that approximate metrics stay within their error bounds, even when the input exceeds sketch capacity."""

from collections import Counter
from datetime import date, timedelta

import pytest

from roadflow.operators import sketches
from roadflow.operators.events import prepare_event_time_readings
from roadflow.operators.roads import SPEED_PERCENTILES
from roadflow.sources.exports import read_export
from tests.support import assert_rows_equal, collect_rows, settings


@pytest.fixture(scope="module")
def readings(spark, awkward_dir):
    """Return the edge-case readings plus synthetic rows with high-cardinality sensors, roads and speeds."""
    synthetic_df = spark.range(60_000, numPartitions=6).selectExpr(
        "concat('s', id % 25001) AS sensor_id",
        "CASE WHEN id % 97 = 0 THEN 'heavy' WHEN id % 211 = 0 THEN 'light' ELSE concat('road', id) END AS road_id",
        "'Street' AS road_type",
        "'Busy' AS zone",
        "1 AS vehicle_count",
        "sqrt(id * 7919 % 10007) AS average_speed",
        "50D AS occupancy_rate",
        "concat('2024-01-0', 1 + id % 9) AS event_time",
    )
    return read_export(spark, awkward_dir, "sensor_readings").union(synthetic_df)


def group_by_zone_and_day(readings, column):
    groups = {}
    timestamped_df = prepare_event_time_readings(readings).dropna(subset=column)
    for zone, event_ts, value in collect_rows(
        timestamped_df.select("zone", "event_ts", column)
    ):
        groups.setdefault((zone, event_ts.date()), []).append(value)
    return groups


def test_speed_quantiles(readings):
    speeds = group_by_zone_and_day(readings, "average_speed")
    result = sketches.approx_speed_quantiles(readings).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, len(values)) for key, values in speeds.items()],
    )
    for row in result:
        values = speeds[row.zone, row.event_day]
        for name, quantile in SPEED_PERCENTILES.items():
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.01
            ) * len(values)


def test_active_sensors(readings):
    sensors = group_by_zone_and_day(readings, "sensor_id")

    def expected_distinct_count(zone, last_day, days):
        distinct_sensors = {
            sensor
            for days_ago in range(days)
            for sensor in sensors.get((zone, last_day - timedelta(days_ago)), [])
        }
        return pytest.approx(len(distinct_sensors), rel=0.03)

    daily_sketches = sketches.build_sensor_sketches(readings)
    result = {
        (zone, day): rest
        for zone, day, *rest in sketches.approx_active_sensors(daily_sketches).collect()
    }
    assert result == {
        key: [
            len(ids),
            expected_distinct_count(*key, 1),
            expected_distinct_count(*key, 7),
        ]
        for key, ids in sensors.items()
    }
    in_range = sketches.approx_sensors_between(
        daily_sketches, date(2024, 1, 3), date(2024, 1, 5)
    )
    assert dict(in_range.collect()) == {
        "Busy": expected_distinct_count("Busy", date(2024, 1, 5), 3)
    }


@pytest.mark.parametrize("adaptive", [True, False])
def test_top_congested_roads(spark, readings, adaptive):
    road_occupancies = collect_rows(
        readings.select("road_id", "occupancy_rate").dropna()
    )
    event_counts = Counter(
        road for road, occupancy in road_occupancies if 20 < occupancy < float("inf")
    )
    total = event_counts.total()
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        result = {
            road: rest
            for road, *rest in sketches.approx_top_congested_roads(readings).collect()
        }
    assert {road for road, count in event_counts.items() if count >= 0.01 * total} | {
        "heavy"
    } <= result.keys()
    for road, metrics in result.items():
        assert event_counts[road] >= 0.005 * total
        assert metrics == [pytest.approx(event_counts[road], abs=0.002 * total), total]
