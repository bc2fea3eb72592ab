"""Tests that merge tables apply each load exactly once, regardless of where a run is interrupted."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from roadflow.plans.serving_tables import (
    CurrentRoadMetrics,
    DailyZoneFigures,
    SensorState,
)
from roadflow.schemas import ROAD_METRICS_SCHEMA
from roadflow.sources import files
from roadflow.sources.loads import MicroBatch
from roadflow.sources.merge_table import MergeTable
from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    create_df,
    make_reading,
)

SCHEMA = {"day": "date", "n": "bigint"}
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def add(table, load_id, *rows):
    table.upsert(
        load_id, create_df(table.spark, rows, SCHEMA), ["day"], [F.sum("n").alias("n")]
    )


def add_with_crash_before_marker(marker_name, monkeypatch, *args):
    original_write_marker = files.write_note

    def write_marker_or_crash(spark, path, line=""):
        if marker_name in path.rsplit("/", 1)[1]:
            raise SimulatedCrash
        original_write_marker(spark, path, line)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_note", write_marker_or_crash)
        add(*args)


@pytest.mark.parametrize("partition_by", [None, "day"])
@pytest.mark.parametrize("note", ["pending", "load="])
@pytest.mark.parametrize(
    "afterwards", ["bc", "cb"], ids=["retried at once", "retried after another load"]
)
def test_interrupted_merge_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, partition_by, note, afterwards
):
    table = MergeTable(spark, str(tmp_path), SCHEMA, partition_by)
    loads = {"b": (MONDAY, 10), "c": (MONDAY, 100)}
    add(table, "a", (MONDAY, 1), (TUESDAY, 1))
    add_with_crash_before_marker(note, monkeypatch, table, "b", loads["b"])
    for load_id in afterwards:
        add(table, load_id, loads[load_id])
    assert_rows_equal(table.read(), [(MONDAY, 111), (TUESDAY, 1)])


def test_micro_batches_do_not_accumulate_marker_files(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA)
    file_counts = []
    for batch_id in range(4):
        for _ in range(2):
            add(table, MicroBatch("live", batch_id), (MONDAY, 1))
        file_counts.append(
            sum(
                not path.name.startswith((".", "part-")) for path in tmp_path.rglob("*")
            )
        )
    assert_rows_equal(table.read(), [(MONDAY, 4)])
    assert file_counts[1] == file_counts[-1]


@pytest.mark.parametrize("note", ["pending", "series/live"])
def test_batch_with_truncated_marker_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, note
):
    table = MergeTable(spark, str(tmp_path), SCHEMA, "day")
    for batch_id in range(2):
        add(table, MicroBatch("live", batch_id), (MONDAY, 1))
    add_with_crash_before_marker(
        note.rpartition("/")[2], monkeypatch, table, MicroBatch("live", 2), (MONDAY, 10)
    )
    files.write_bytes(spark, f"{tmp_path}/{note}", b"")
    for _ in range(2):
        add(table, MicroBatch("live", 2), (MONDAY, 10))
    assert_rows_equal(table.read(), [(MONDAY, 12)])


def test_interrupted_first_load_is_discarded(spark, tmp_path, monkeypatch):
    table = MergeTable(spark, str(tmp_path), SCHEMA, "day")
    add_with_crash_before_marker("load=", monkeypatch, table, "a", (MONDAY, 1))
    assert table.read().isEmpty()
    add(table, "b/../b", (TUESDAY, 2))
    assert_rows_equal(table.read(), [(TUESDAY, 2)])


def test_last_load_tolerates_truncated_pending_marker(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA)
    for load_id in ("9", "10"):
        add(table, load_id, (MONDAY, 1))
        assert table.last_load() == load_id
    for file_name in ("pending", ".pending.crc"):
        (tmp_path / file_name).write_text("")
    assert table.last_load() == "10"


def test_merges_extreme_dates_from_unset_clocks(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, "day")
    days = [date.min, date(1582, 10, 10), date.max]
    for load_id in "ab":
        add(table, load_id, *((day, 1) for day in days))
    assert_rows_equal(table.read(), [(day, 2) for day in days])


def test_merge_can_delete_all_rows_in_partition(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, "day")
    add(table, "a", (MONDAY, 1), (TUESDAY, 2))
    table.merge("b", lambda existing_df: existing_df.filter("n > 5"), ["2024-01-01"])
    assert_rows_equal(table.read(), [(TUESDAY, 2)])


def test_late_data_rewrites_only_affected_partitions(spark, tmp_path):
    daily_metrics = DailyZoneFigures(spark, str(tmp_path))
    daily_metrics.merge(
        1,
        create_df(
            spark, [make_reading("2024-01-01T07:00"), make_reading("2024-01-02T07:00")]
        ),
    )
    monday_partition = tmp_path / "current" / "event_day=2024-01-01"
    mtimes_before = get_data_file_mtimes(monday_partition)
    late_readings = [
        make_reading("2024-01-02T08:00", vehicle_count=20, occupancy_rate=30.0),
        make_reading("2024-01-02T09:00", zone=None),
    ]
    for _ in range(2):
        daily_metrics.merge(2, create_df(spark, late_readings))
    assert mtimes_before and get_data_file_mtimes(monday_partition) == mtimes_before
    assert_rows_equal(
        daily_metrics.read(),
        [
            (MONDAY, "Quay", 1, 1, 10.0, 0, "unchanged"),
            (TUESDAY, "Quay", 1, 2, 15.0, 1, "restated"),
            (TUESDAY, None, 0, 1, 10.0, 0, "inserted"),
        ],
    )


@pytest.mark.parametrize("order", [[0, 1], [1, 0], [1, 0, 1, 0]], ids=str)
def test_older_speed_does_not_overwrite_newer_null(spark, tmp_path, order):
    older_ts, newer_ts = at("07:00"), at("08:00")
    loads = [
        [("r1", None, 50.0, older_ts), ("r2", None, 30.0, older_ts)],
        [("r1", None, None, newer_ts)],
    ]
    table = CurrentRoadMetrics(spark, str(tmp_path))
    for load_id, index in enumerate(order):
        table.merge(load_id, create_df(spark, loads[index], ROAD_METRICS_SCHEMA))
    assert_rows_equal(
        table.read(),
        [
            ("r1", None, None, newer_ts, older_ts),
            ("r2", None, 30.0, older_ts, older_ts),
        ],
    )


def test_sensor_state_updates_only_on_strictly_later_reading(spark, tmp_path):
    state = SensorState(spark, str(tmp_path))
    state.merge(
        1,
        create_df(
            spark, [make_reading(sensor_id="tie"), make_reading(sensor_id="later")]
        ),
    )
    updates = [
        make_reading(sensor_id="tie", vehicle_count=99),
        make_reading("07:01", sensor_id="later", vehicle_count=None),
    ]
    updates = create_df(spark, [*updates, make_reading(sensor_id="new")])

    def read_state():
        return state.read().select("sensor_id", "vehicle_count", "status")

    state.merge(2, updates)
    assert_rows_equal(
        read_state(),
        [("tie", 10, "kept"), ("later", None, "updated"), ("new", 10, "inserted")],
    )
    state.merge(3, updates)
    assert_rows_equal(
        read_state(),
        [("tie", 10, "kept"), ("later", None, "kept"), ("new", 10, "kept")],
    )
