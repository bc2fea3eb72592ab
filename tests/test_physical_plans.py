"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    udf,
    xxhash64,
)

from roadflow.operators.events import reading_as_json, decode_timestamped_messages
from roadflow.operators.ingest_audit import ingest_lag_report
from roadflow.operators.sensors import sensor_outages
from roadflow.queries import publishing, traffic
from roadflow.queries.catalog import all_queries
from roadflow.sources.exports import read_export
from roadflow.sources.lake import read_lake_lines, sink_raw_lake
from tests.support import get_physical_plan, make_reading

QUERIES = all_queries()
EXPECTED_SHUFFLE_COUNTS = {
    "decode_events": 0,
    "encode_events": 0,
    "scan_processed_json": 0,
    "zone_stats": 1,
    "road_stats": 1,
    "bottleneck_roads": 1,
    "congestion_heatmap": 1,
    "dashboard_headline_kpis": 1,
    "rush_hour_comparison": 1,
    "speed_occupancy_fit": 1,
    "windowed_zone_stats": 1,
    "road_series_gap_fill": 2,
    "road_volume_smoothing": 2,
    "sliding_zone_stats": 2,
    "sudden_speed_drops": 2,
    "topic_lake_reconciliation": 2,
    "week_over_week_volume": 2,
    "congestion_episodes": 3,
    "stuck_sensors": 3,
}


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_shuffle_count(spark, awkward_dir, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    "name", ["congestion_episodes", "stuck_sensors", "sudden_speed_drops"]
)
def test_chained_windows_reuse_sorts(spark, awkward_dir, name):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Sort",
                get_physical_plan(QUERIES[name](spark, awkward_dir)),
                re.MULTILINE,
            )
        )
        == 2
    )


def test_congestion_stats_pushes_down_filter_and_prunes_columns(spark, awkward_dir):
    plan = get_physical_plan(publishing.congestion_stats(spark, awkward_dir))
    assert "GreaterThan(occupancy_rate,20.0)" in plan
    assert "ReadSchema: struct<zone:string,occupancy_rate:double>" in plan


def test_timestamp_parsing_preserves_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(traffic.road_volume_smoothing(spark, awkward_dir))
    assert "GreaterThanOrEqual(vehicle_count,0)" in plan
    assert (
        "ReadSchema: struct<road_id:string,vehicle_count:int,event_time:string>" in plan
    )


def test_read_lake_lines_does_not_shuffle_without_line_numbers(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    assert "Exchange" not in get_physical_plan(
        read_lake_lines(spark, str(tmp_path)).drop("line_no")
    )


def test_filters_on_decoded_fields_do_not_reparse(spark, awkward_dir):
    decoded = decode_timestamped_messages(
        read_export(spark, awkward_dir, "traffic_messages")
    )
    filtered = decoded.filter(
        "occupancy_rate > 20 AND zone <> road_id AND event_ts < broker_time"
    )
    for expensive_expr in ("from_json(", "RLIKE("):
        assert (
            get_physical_plan(filtered).count(expensive_expr)
            == get_physical_plan(decoded).count(expensive_expr)
            > 0
        )


@pytest.mark.parametrize(
    "name", ["congestion_episodes", "stuck_sensors", "sudden_speed_drops"]
)
def test_windows_use_time_slices_instead_of_full_sensor_history(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all("_slice" in window or "_inside" in window for window in windows)


@pytest.mark.parametrize(
    ("name", "scans"), [("fill_missing_places", 2), ("ingest_lag_report", 1)]
)
def test_scan_count(spark, awkward_dir, name, scans):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet",
                get_physical_plan(QUERIES[name](spark, awkward_dir)),
                re.M,
            )
        )
        == scans
    )


def test_lake_sink_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    zone_udf = udf(
        lambda row_id: rows_read.add(1) or f"z{row_id % 2}"
    ).asNondeterministic()
    df = spark.range(40, numPartitions=2).withColumns(
        {"date": lit("2024-01-01"), "value": lit("{}")}
    )
    sink_raw_lake(df.withColumn("zone", zone_udf("id")), str(tmp_path), "once")
    assert rows_read.value == 40


@pytest.mark.parametrize("report", [sensor_outages, ingest_lag_report])
def test_exact_quantiles_checkpoint_far_fewer_rows_than_input(
    spark, monkeypatch, report
):
    event_ts = timestamp_micros(col("id") * 10**6 + pmod(xxhash64("id"), lit(10**6)))
    fields = {name: lit(value) for name, value in make_reading().items()} | {
        "event_time": event_ts.cast("string")
    }
    input_df = spark.range(20_000).withColumns(fields)
    input_df = input_df.withColumns(
        {"value": reading_as_json(), "broker_time": timestamp_seconds(lit(30_000))}
    )
    checkpointed_dfs = []
    checkpoint = type(input_df).checkpoint
    monkeypatch.setattr(
        type(input_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )
    assert report(input_df).count() == 1
    assert 0 < sum(df.count() for df in checkpointed_dfs) < 500
