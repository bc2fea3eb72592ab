"""Test the batch job, its scheduled checks, and its history tables in Parquet and an embedded database."""

import json
import os
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from roadflow.deployment import Deployment
from roadflow.operators import metrics, panels
from roadflow.plans import publish
from roadflow.plans.end_to_end import compute_dashboard_metrics
from roadflow.plans.incremental import merge_new_history_runs, publish_incrementally
from roadflow.plans.lake_upkeep import backfill_lake
from roadflow.plans.serving_tables import AllTimeStats, CurrentRoadMetrics
from roadflow.queries.publishing import backfill_metric_history
from roadflow.schemas import (
    HISTORY_TABLE_BY_SNAPSHOT,
    ROAD_METRICS_SCHEMA,
    ZONE_METRICS_SCHEMA,
)
from roadflow.sources.history import (
    SCRATCH_URL_SETTING,
    JdbcHistory,
    ParquetHistoryStore,
    create_scratch_history,
)
from roadflow.sources.snapshots import scan_processed_json
from tests import golden
from tests.definitions import DEFINITIONS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    create_df,
    get_physical_plan,
    make_reading,
    settings,
)

FIRST_RUN = at("2024-01-03T00:00:00.123456")
SECOND_RUN = FIRST_RUN + timedelta(minutes=5)


@pytest.fixture(params=["parquet", "jdbc"])
def history(request, spark, tmp_path):
    return (
        create_scratch_history(spark)
        if request.param == "jdbc"
        else ParquetHistoryStore(f"{tmp_path}/history")
    )


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    backfill_lake(
        create_df(spark, golden.READINGS),
        f"{root}/lake",
        f"{root}/quarantine",
        "golden",
    )
    return f"{root}/lake"


def expected_snapshot_rows(name, *run_times):
    return [
        (*row, run_time)
        for row in golden.EXPECTED_SNAPSHOTS[name]
        for run_time in run_times
    ]


@pytest.mark.parametrize("name", golden.EXPECTED_SNAPSHOTS)
def test_metrics_match_golden_snapshots(spark, name):
    assert_rows_equal(
        getattr(metrics, name)(create_df(spark, golden.READINGS)),
        golden.EXPECTED_SNAPSHOTS[name],
    )


def test_second_run_overwrites_snapshots_and_appends_history(
    spark, tmp_path, lake, history
):
    deployment = Deployment.under(str(tmp_path), lake=lake, history=history)
    assert publish.publish_metrics(spark, deployment, FIRST_RUN) == 7
    report = publish.run_scheduled_cycle(spark, deployment, SECOND_RUN)

    rows_per_run = {"zone_metrics": 3, "road_metrics": 4, "congestion_alerts": 2}
    assert_rows_equal(
        report,
        [
            (SECOND_RUN, table, 7, 2 * count, count)
            for table, count in rows_per_run.items()
        ],
    )
    for name, table in HISTORY_TABLE_BY_SNAPSHOT.items():
        assert_rows_equal(
            scan_processed_json(spark, deployment.processed, name),
            expected_snapshot_rows(name, SECOND_RUN),
        )
        assert_rows_equal(
            history.read(spark, table),
            expected_snapshot_rows(name, FIRST_RUN, SECOND_RUN),
        )
    assert sorted(path.name for path in (tmp_path / "analytics").iterdir()) == [
        "road_stats",
        "zone_stats",
    ]
    for name in publish.ANALYTICS_SNAPSHOTS:
        assert_rows_equal(
            spark.read.parquet(f"{deployment.analytics}/{name}"),
            expected_snapshot_rows(name, SECOND_RUN),
        )
    assert_rows_equal(
        compute_dashboard_metrics(spark, deployment.processed),
        [golden.EXPECTED_DASHBOARD],
    )

    run_times = (FIRST_RUN, SECOND_RUN)
    alerts = history.read(spark, "congestion_alerts", run_times)
    assert_rows_equal(
        panels.congestion_totals_in_range(alerts, *run_times),
        [("Downtown", 4), (None, 4)],
    )
    assert_rows_equal(
        panels.avg_speed_in_range(
            history.read(spark, "road_metrics", run_times), *run_times
        ),
        [(46.25,)],
    )
    recent = panels.zone_traffic_recent(
        history.read(spark, "zone_metrics", run_times), *run_times
    )
    newest_first = [
        (run_time, zone)
        for run_time in reversed(run_times)
        for zone in ("Downtown", "Suburb", None)
    ]
    assert_rows_equal(
        recent.drop("avg_vehicle_count"),
        [(row_number, *row) for row_number, row in enumerate(newest_first, 1)],
    )


@pytest.mark.parametrize("content", [None, " \n\n"], ids=["missing lake", "blank lake"])
def test_empty_lake_preserves_existing_outputs(spark, tmp_path, lake, content):
    publish.publish_metrics(
        spark, Deployment.under(str(tmp_path), lake=lake), FIRST_RUN
    )
    if content:
        (tmp_path / "lake").mkdir()
        (tmp_path / "lake" / "blank.json").write_text(content)
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert (
        publish.publish_metrics(spark, Deployment.under(str(tmp_path)), SECOND_RUN) == 0
    )
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_incremental_runs_match_full_run_with_late_files_and_retries(
    spark, tmp_path, monkeypatch
):
    deployment = Deployment.under(str(tmp_path))
    partition_dir = tmp_path / "lake/date=2024-01-01/zone=any"
    partition_dir.mkdir(parents=True)

    def write_lake_file(name, readings, mtime):
        (partition_dir / name).write_text(
            "\ufeff" + "\n".join(map(json.dumps, readings))
        )
        os.utime(partition_dir / name, (at(mtime).timestamp(),) * 2)

    def raise_interrupted(*_):
        raise InterruptedError

    write_lake_file("prompt.json", golden.READINGS[:2], "07:05")
    publish_incrementally(spark, deployment, FIRST_RUN)
    # Overwrite the processed file so that reprocessing it would change the results.
    write_lake_file("prompt.json", golden.READINGS, "07:06")
    write_lake_file("slow-commit.json", golden.READINGS[2:4], "06:00")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AllTimeStats, "merge", raise_interrupted)
        publish_incrementally(spark, deployment, FIRST_RUN)
    for _ in range(2):
        backfill_lake(
            create_df(spark, golden.READINGS[4:]),
            deployment.lake,
            deployment.quarantine,
            "retried",
        )
        publish_incrementally(spark, deployment, FIRST_RUN)
        for name in golden.EXPECTED_SNAPSHOTS:
            assert_rows_equal(
                scan_processed_json(spark, deployment.processed, name),
                expected_snapshot_rows(name, FIRST_RUN),
            )


def test_backfilled_and_completed_runs_merge_into_current_road_metrics(
    spark, tmp_path, history
):
    table = CurrentRoadMetrics(spark, f"{tmp_path}/roads")
    earlier_run = at("2024-01-08")
    later_run = at("2024-01-18")
    for row in [
        ("r1", "Street", 50.0, later_run),
        ("r1", "Street", 30.0, earlier_run),
        ("r2", None, 70.0, later_run),
    ]:
        history.append(create_df(spark, [row], ROAD_METRICS_SCHEMA), "road_metrics")
        merge_new_history_runs(spark, table, history)
    assert_rows_equal(
        table.read(),
        [
            ("r1", "Street", 50.0, later_run, earlier_run),
            ("r2", None, 70.0, later_run, later_run),
        ],
    )


def test_jdbc_run_sizes_pushes_down_aggregation(spark):
    store = create_scratch_history(spark)
    store.append(
        create_df(
            spark,
            expected_snapshot_rows("zone_stats", FIRST_RUN, SECOND_RUN),
            ZONE_METRICS_SCHEMA,
        ),
        "zone_metrics",
    )
    sizes = store.run_sizes(spark, "zone_metrics")
    assert "Aggregate" not in get_physical_plan(sizes)
    assert_rows_equal(sizes, [(FIRST_RUN, 3), (SECOND_RUN, 3)])


def test_congestion_threshold_is_configurable(spark, tmp_path, lake):
    deployment = Deployment.under(str(tmp_path), lake=lake, threshold=50)
    publish.publish_metrics(spark, deployment, FIRST_RUN)
    assert_rows_equal(
        scan_processed_json(spark, deployment.processed, "congestion_stats"),
        [("Downtown", 1, FIRST_RUN)],
    )


def test_scheduled_cycle_fails_if_no_history_is_appended(spark, tmp_path, lake):
    class NoOpHistoryStore(ParquetHistoryStore):
        def append(self, rows, table):
            pass

    deployment = Deployment.under(
        str(tmp_path), lake=lake, history=NoOpHistoryStore(f"{tmp_path}/history")
    )
    with pytest.raises(publish.NothingPublishedError):
        publish.run_scheduled_cycle(spark, deployment)


def test_history_backfill_is_idempotent(spark, history):
    readings = create_df(spark, [*golden.READINGS, make_reading(None)])
    for _ in range(2):
        publish.backfill_history(readings, history)
    jan_2, jan_3 = at("2024-01-02"), at("2024-01-03")
    expected = [("Downtown", 2, jan_2), ("Downtown", 2, jan_3), (None, 2, jan_3)]
    assert_rows_equal(history.read(spark, "congestion_alerts"), expected)
    assert_rows_equal(
        history.read(spark, "road_metrics", (jan_3, jan_3)),
        expected_snapshot_rows("road_stats", jan_3),
    )


def test_append_missing_completes_partially_written_run(spark, history):
    run_rows = expected_snapshot_rows("zone_stats", FIRST_RUN)
    history.append(create_df(spark, run_rows[1:], ZONE_METRICS_SCHEMA), "zone_metrics")
    history.append_missing(
        create_df(spark, run_rows, ZONE_METRICS_SCHEMA),
        "zone_metrics",
        (FIRST_RUN, FIRST_RUN),
    )
    assert_rows_equal(history.read(spark, "zone_metrics"), run_rows)


def test_uncommitted_files_from_aborted_append_are_ignored(spark, tmp_path):
    history = ParquetHistoryStore(str(tmp_path))
    run_df = create_df(
        spark, expected_snapshot_rows("zone_stats", FIRST_RUN), ZONE_METRICS_SCHEMA
    )
    run_df.write.parquet(
        f"{tmp_path}/zone_metrics/_temporary/0/task_1/run_day=2024-01-03"
    )
    history.append_missing(run_df, "zone_metrics")
    assert_rows_equal(history.read(spark, "zone_metrics"), run_df)


def test_time_range_filter_is_pushed_down_to_store(spark, history):
    assert history.read(spark, "zone_metrics").isEmpty()
    history.append(
        create_df(
            spark, expected_snapshot_rows("zone_stats", FIRST_RUN), ZONE_METRICS_SCHEMA
        ),
        "zone_metrics",
    )
    plan = get_physical_plan(
        history.read(spark, "zone_metrics", (FIRST_RUN, SECOND_RUN))
    )
    assert "GreaterThanOrEqual(processing_time" in plan
    assert (
        "numPartitions=8"
        if isinstance(history, JdbcHistory)
        else "PartitionFilters: [isnotnull(run_day"
    ) in plan


def test_full_table_jdbc_read_is_partitioned(spark):
    store = create_scratch_history(spark)
    store.append(
        create_df(
            spark,
            expected_snapshot_rows("zone_stats", FIRST_RUN, SECOND_RUN),
            ZONE_METRICS_SCHEMA,
        ),
        "zone_metrics",
    )
    assert "numPartitions=8" in get_physical_plan(store.read(spark, "zone_metrics"))


def test_catalog_query_uses_configured_database(spark, awkward_dir):
    with settings(spark, {SCRATCH_URL_SETTING: create_scratch_history(spark).url}):
        result = backfill_metric_history(spark, awkward_dir)
    assert "JDBCRelation" in get_physical_plan(result)
    assert_matches_sql(result, awkward_dir, DEFINITIONS["backfill_metric_history"])


def test_unreachable_database_raises_instead_of_returning_empty(spark):
    missing_db_url = create_scratch_history(spark).url.removesuffix(";create=true")
    with pytest.raises(Py4JJavaError, match="not found"):
        JdbcHistory(missing_db_url).read(spark, "zone_metrics")


def test_dashboard_skips_unrelated_files_and_malformed_lines(spark, tmp_path):
    assert_rows_equal(compute_dashboard_metrics(spark, str(tmp_path)), [(0, 0.0, 0, 0)])
    snapshot_dir = tmp_path / "zone_stats"
    snapshot_dir.mkdir()
    # The truncated line is synthetic test data.
    (snapshot_dir / "part-0.json").write_text(
        '{"avg_vehicle_count": 2.9}\n{"zone": "Qu\n\n{}\n'
    )
    (snapshot_dir / "backup.json").write_text('{"avg_vehicle_count": 100}\n')
    assert_rows_equal(compute_dashboard_metrics(spark, str(tmp_path)), [(2, 0.0, 2, 0)])
