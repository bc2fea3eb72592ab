"""Tests for analyses and audits against hand-computed results, covering ties, nulls and boundary values."""

import math
from datetime import date, timedelta

from roadflow.operators import (
    dashboard,
    history,
    ingest_audit,
    places,
    roads,
    sensors,
    zones,
)
from roadflow.schemas import HISTORY_SCHEMAS, LAKE_LINE_SCHEMA, SNAPSHOT_LINE_SCHEMA
from tests.support import assert_rows_equal, at, create_df, make_reading


def create_readings_df(spark, field_names: str, rows: list[tuple]):
    """Create a readings DataFrame from (event time, *values) tuples and space-separated field names."""
    return create_df(
        spark,
        [
            make_reading(
                event_time, **dict(zip(field_names.split(), values, strict=True))
            )
            for event_time, *values in rows
        ],
    )


def test_peak_hours(spark):
    rows = [
        ("07:00", "Quay", 10),
        ("2024-01-02T07:59:59.999999", "Quay", 30),
        ("08:00", "Quay", 20),
        ("09:00", "Quay", 20),
        ("23:00", "Quay", 21),
        ("05:00", "Quay", None),
        (None, "Quay", 99),
        ("00:00", None, 0),
    ]
    expected = [
        ("Quay", 23, 21.0, 1),
        ("Quay", 7, 20.0, 2),
        ("Quay", 8, 20.0, 3),
        (None, 0, 0.0, 1),
    ]
    assert_rows_equal(
        zones.peak_hours(create_readings_df(spark, "zone vehicle_count", rows)),
        expected,
    )


def test_critical_zones(spark):
    rows = [
        *(("23:59:59", "a", 21.0), ("2024-01-02", "a", 21.0)),
        *(
            ("07:00", None, 0.0),
            ("07:30", None, 40.2),
            ("07:45", None, None),
            ("08:00", None, 90.0),
        ),
        *(("07:00", "b", 20.000001), (None, "b", 90.0)),
        *(
            ("07:00", "calm", 10.0),
            ("07:10", "calm", 30.0),
            ("08:00", "calm", 20.0000001),
        ),
    ]
    expected = [("a", 2, 2, 1), (None, 2, 1, 1), ("b", 1, 1, 2)]
    assert_rows_equal(
        zones.critical_zones(create_readings_df(spark, "zone occupancy_rate", rows)),
        expected,
    )


def test_congestion_rate_heatmap_and_threshold_sweep(spark):
    rows = [
        *(
            ("07:00", "a", 20.0),
            ("2024-01-05T07:59", "a", 40.0),
            ("07:30", "a", math.nan),
            ("08:00", "a", 10.0),
        ),
        *((None, "a", 50.0), ("07:00", None, 20.5), ("07:00", "A", None)),
    ]
    readings_df = create_readings_df(spark, "zone occupancy_rate", rows)
    assert_rows_equal(
        zones.congestion_rate(readings_df),
        [("a", 2 / 4, 2 / 3), (None, 1.0, 1 / 3), ("A", None, 0.0)],
    )
    assert_rows_equal(
        zones.congestion_rate(readings_df.filter("occupancy_rate <= 20")),
        [("a", 0.0, None)],
    )
    expected_heatmap = [
        ("a", 7, 1, 30.0),
        ("a", 8, 0, 10.0),
        (None, 7, 1, 20.5),
        ("A", 7, 0, None),
    ]
    assert_rows_equal(zones.congestion_heatmap(readings_df), expected_heatmap)
    expected_sweep = [
        ("a", 10.0, 3, 0.75),
        ("a", 40.0, 1, 0.25),
        (None, 10.0, 1, 1.0),
        (None, 40.0, 0, 0.0),
    ]
    expected_null_occupancy = [("A", 10.0, 0, None), ("A", 40.0, 0, None)]
    assert_rows_equal(
        zones.congestion_threshold_sweep(readings_df, [10, 40]),
        expected_sweep + expected_null_occupancy,
    )


def test_recurring_bottlenecks(spark):
    speeds_by_day = {
        1: (10.0, 20.0),
        2: (15.0, 15.0),
        3: (30.0, 20.0),
        4: (10.0, None),
        6: (10.0, 20.0),
    }
    rows = [
        (f"2024-01-0{day}T09:59", road, speeds[road == "b"])
        for day, speeds in speeds_by_day.items()
        for road in "ab"
    ]
    ignored_rows = [("10:00", "b", 1.0), ("06:59", "c", 1.0), ("17:00", None, 1.0)]
    bottlenecks_df = roads.recurring_bottlenecks(
        create_readings_df(spark, "road_id average_speed", rows + ignored_rows), k=1
    )
    assert_rows_equal(bottlenecks_df, [("Quay", "a", 5, 4, 2), ("Quay", "b", 4, 1, 1)])


def test_zone_congestion_lead_lag(spark):
    # Zone a's 07:00 occupancy is above its mean on day 1 and below on day 2. Zone b matches this at 08:00 and inverts it at 07:00.
    occupancy_by_zone_hour = {
        ("a", "07"): (40.0, 20.0),
        ("b", "08"): (15.0, 5.0),
        ("b", "07"): (1.0, 3.0),
        ("flat", "09"): (9.0, 9.0),
    }
    rows = [
        (f"2024-01-0{i + 1}T{hour}:30", zone, rates[i])
        for (zone, hour), rates in occupancy_by_zone_hour.items()
        for i in (0, 1)
    ]
    readings_df = create_readings_df(
        spark,
        "zone occupancy_rate",
        [*rows, ("07:00", None, 50.0), ("08:00", "brief", 50.0)],
    )
    expected = [
        ("a", "b", 0, 2, -1.0),
        ("b", "a", 0, 2, -1.0),
        ("a", "b", 1, 2, 1.0),
        ("b", "flat", 1, 2, None),
    ]
    assert_rows_equal(
        zones.zone_congestion_lead_lag(readings_df, max_lag_hours=1, min_hours=2),
        expected,
    )


def test_history_run_audit(spark):
    rows_by_table = {
        "zone_metrics": [
            (None, 1.0, 1.0, at("07:00")),
            (None, 2.0, 2.0, at("07:00")),
            ("a", 1.0, 1.0, at("07:05")),
        ],
        "road_metrics": [
            ("r", None, 1.0, at("07:00:02")),
            ("r", "Street", 1.0, at("07:00:02")),
        ],
        "congestion_alerts": [
            ("a", 1, at("07:04:59.999999")),
            ("a", 1, at("07:20")),
            ("a", 1, at("07:21")),
        ],
    }
    tables = {
        name: create_df(spark, rows_by_table[name], schema)
        for name, schema in HISTORY_SCHEMAS.items()
    }
    expected = [
        (at("07:00"), 1, 1, 1, True, 1, 0),
        (at("07:05"), 1, 0, 0, False, 0, 0),
        (at("07:20"), 0, 0, 2, False, 0, 2),
    ]
    assert_rows_equal(history.history_run_audit(tables, timedelta(minutes=5)), expected)


def test_snapshot_health(spark):
    # The truncated JSON line is synthetic test data.
    lines = [
        (1, "zone_stats", "part-0.json", '{"processing_time": "2024-01-01T07:00:00Z"}'),
        (1, "zone_stats", "part-0.json", '{"zone": "Qu'),
        (
            1,
            "road_stats",
            "part-0.json",
            '{"processing_time": "2024-01-01T07:05:00.5Z"}',
        ),
        (1, "congestion_stats", "backup.json", "{}"),
        (2, "congestion_stats", "part-0.json", "{}"),
    ]
    health_df = dashboard.snapshot_health(create_df(spark, lines, SNAPSHOT_LINE_SCHEMA))
    assert_rows_equal(health_df, [(1, 2, 1, 1, 1, 300.5), (2, 1, 0, 0, 2, None)])


def test_sensor_speed_bias(spark):
    first_hour_rows = [
        ("07:00", "a", 50.0),
        ("07:59", "a", 70.0),
        ("07:10", "b", 50.0),
        ("07:20", "c", 40.0),
    ]
    second_hour_rows = [("08:00", "a", 55.0), ("08:00", "b", 50.0)]
    ignored_rows = [
        ("08:00", "c", 255.0),
        ("08:00", None, 10.0),
        ("09:00", "alone", 50.0),
    ]
    bias_df = sensors.sensor_speed_bias(
        create_readings_df(
            spark,
            "sensor_id average_speed",
            first_hour_rows + second_hour_rows + ignored_rows,
        )
    )
    assert_rows_equal(
        bias_df, [("a", 2, 10.0, 5.0), ("b", 2, -2.5, 2.5), ("c", 1, -15.0, 0.0)]
    )


def test_duplicate_lake_files(spark):
    files = [
        ("z.json", "Quay", "07:00", "xy"),
        ("a.json", "Quay", "07:01", "xy"),
        ("reordered.json", "Quay", "07:02", "yx"),
        ("longer.json", "Quay", "07:02", "xyy"),
        ("m.json", "Mill", "07:03", "xy"),
        ("n.json", "Mill", "07:03", "xy"),
    ]
    day = date(2024, 1, 1)
    lines = [
        (name, line_number, day, zone, at(time), line)
        for name, zone, time, text in files
        for line_number, line in enumerate(text, 1)
    ]
    expected = [
        (day, "Quay", "a.json", "z.json", 2),
        (day, "Mill", "n.json", "m.json", 2),
    ]
    assert_rows_equal(
        ingest_audit.duplicate_lake_files(create_df(spark, lines, LAKE_LINE_SCHEMA)),
        expected,
    )


def test_place_spelling_variants(spark):
    rows = [
        (None, "quay", "street"),
        (None, "quay", "Street"),
        (None, " Quay", None),
        (None, "Qu ay", "Quay"),
    ]
    variants_df = places.place_spelling_variants(
        create_readings_df(spark, "zone road_type", rows)
    )
    assert_rows_equal(
        variants_df,
        [("zone", " Quay", "quay", 1), ("road_type", "street", "Street", 1)],
    )


def test_fill_missing_places(spark):
    complete_rows = [
        ("07:00", "r2", "Quay"),
        ("07:00", "r1", "Quay"),
        ("2024-01-03", "r3", "Mill"),
    ]
    fillable_rows = [
        ("07:00", None, "Quay"),
        ("2024-01-02", "r1", ""),
        ("2024-01-02", None, None),
        ("2024-01-04", "r3", None),
    ]
    unfillable_rows = [
        ("06:59", None, "Quay"),
        ("2024-01-05", None, "Quay"),
        (None, None, "Quay"),
    ]
    expected = [
        ("s1", at("07:00"), "r1", "Street", "Quay", at("07:00"), 1),
        ("s1", at("2024-01-02"), "r1", "Street", "Quay", at("07:00"), 2),
        ("s1", at("2024-01-04"), "r3", "Street", "Mill", at("2024-01-03"), 1),
    ]
    assert_rows_equal(
        places.fill_missing_places(
            create_readings_df(
                spark, "road_id zone", complete_rows + fillable_rows + unfillable_rows
            )
        ),
        expected,
    )
