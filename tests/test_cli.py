"""End-to-end tests that run the CLI commands in sequence on a small deployment."""

from itertools import count

import pytest

from roadflow.cli.main import main
from roadflow.sources.history import create_scratch_history
from roadflow.streaming.jams import read_congestion_sessions
from tests import golden
from tests.support import assert_rows_equal, at, create_df

ALL_TIME_ARGS = ["--start", "2000-01-01", "--end", "2200-01-01"]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Replay, ingest and publish the golden readings, and return the deployment's root directory."""
    root = tmp_path_factory.mktemp("site")
    create_df(spark, golden.READINGS).write.parquet(f"{root}/archive")
    main(["replay", "--readings", f"{root}/archive", "--topic", f"{root}/inbox"], spark)
    main(["ingest", "--root", str(root), "--topic", f"{root}/inbox", "--once"], spark)
    main(["publish", "--root", str(root), "--at", "2024-01-03T01:00+01:00"], spark)
    return str(root)


@pytest.fixture
def result_of(spark, tmp_path):
    run_ids = count()

    def run_command(*argv):
        output_path = f"{tmp_path}/result-{next(run_ids)}"
        main([*argv, "--output", output_path], spark)
        return spark.read.parquet(output_path)

    return run_command


def test_dashboard_and_alerts(spark, site, result_of, capsys):
    assert_rows_equal(
        result_of("dashboard", "--root", site), [golden.EXPECTED_DASHBOARD]
    )
    main(["alerts", "--root", site], spark)
    assert (
        "High Congestion detected in **unknown**! (2 high occupancy events logged)"
        in capsys.readouterr().out
    )


def test_panel_bounds_are_inclusive(site, result_of):
    assert_rows_equal(
        result_of(
            "panel",
            "speed",
            "--root",
            site,
            "--start",
            "2024-01-03",
            "--end",
            "2024-01-03",
        ),
        [(46.25,)],
    )


def test_scheduled_run_writes_to_database(spark, site, tmp_path, result_of):
    common_args = [
        "--root",
        str(tmp_path),
        "--lake",
        f"{site}/lake",
        "--jdbc-url",
        create_scratch_history(spark).url,
    ]
    assert result_of("scheduled-run", *common_args, "--threshold", "60").count() == 3
    assert_rows_equal(
        result_of("panel", "congestion", *common_args, *ALL_TIME_ARGS),
        [("Downtown", 1)],
    )


def test_jdbc_options_are_passed_to_connection(spark, site, result_of):
    jdbc_args = [
        "--root",
        site,
        "--jdbc-url",
        create_scratch_history(spark).url,
        "--jdbc-option",
        "driver=no.such.Class",
    ]
    with pytest.raises(Exception, match="no.such.Class"):
        result_of("panel", "speed", *jdbc_args, *ALL_TIME_ARGS)


def test_chain_matches_running_stats(spark, site, tmp_path, result_of):
    topic_args = ["--topic", f"{site}/inbox"]
    assert_rows_equal(
        result_of("chain", "--root", f"{tmp_path}/batch", *topic_args),
        [(7, 7, 0, *golden.EXPECTED_DASHBOARD)],
    )
    main(["running-stats", "--root", f"{tmp_path}/live", *topic_args, "--once"], spark)
    assert_rows_equal(
        result_of("dashboard", "--root", f"{tmp_path}/live"),
        [golden.EXPECTED_DASHBOARD],
    )


def test_backfills(spark, site, tmp_path, result_of):
    root_args = ["--root", str(tmp_path)]
    main(
        ["backfill-lake", *root_args, "--readings", f"{site}/archive", "--load", "old"],
        spark,
    )
    main(["backfill-history", *root_args], spark)
    assert_rows_equal(
        result_of("panel", "congestion", *root_args, *ALL_TIME_ARGS),
        [("Downtown", 4), (None, 2)],
    )


def test_inventory_and_compaction_for_single_date(site, result_of):
    common_args = ["--root", site, "--date", "2024-01-01"]
    # Replay normalizes timestamps to UTC, which moves the Suburb evening reading to the next date partition.
    expected = [("Downtown", 3), ("Suburb", 1)]
    assert_rows_equal(
        result_of("inventory", *common_args).select("folder_zone", "n_rows"), expected
    )
    assert_rows_equal(
        result_of("compact", *common_args).select("folder_zone", "n_readings"), expected
    )


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        ("all-time-stats", 4),
        ("daily-figures", 4),
        ("sensor-state", 1),
        ("current-roads", 4),
    ],
)
def test_merge_is_idempotent(site, result_of, table, rows):
    first_df, second_df = (result_of("merge", table, "--root", site) for _ in range(2))
    assert first_df.count() == rows
    assert_rows_equal(second_df, first_df)


def test_repair_then_incremental_publishing(spark, site, tmp_path, result_of):
    repair_args = [
        "repair-lake",
        "--root",
        str(tmp_path),
        "--topic",
        f"{site}/inbox",
        "--until",
        "2200-01-01",
    ]
    # The seven golden readings include one duplicate, which the repair drops.
    assert [result_of(*repair_args).count() for _ in range(2)] == [6, 0]
    main(["publish-incrementally", "--root", str(tmp_path)], spark)
    assert_rows_equal(
        result_of("dashboard", "--root", str(tmp_path)), [golden.EXPECTED_DASHBOARD]
    )


def test_live_jobs(spark, site):
    common_args = ["--root", site, "--topic", f"{site}/inbox", "--once"]
    main(
        ["live", "jams", *common_args, "--threshold", "20.1", "--set", "max_gap=10800"],
        spark,
    )
    sessions_df = read_congestion_sessions(spark, f"{site}/analytics/jams").filter(
        "road_id = 'r1'"
    )
    assert_rows_equal(sessions_df, [("r1", at("07:00"), at("09:59:59.5"), 2, 80.0)])

    with pytest.raises(SystemExit, match="Option size"):
        main(["live", "zone-volume", *common_args, "--set", "size=an hour"], spark)
    with pytest.raises(SystemExit, match="needs --cut-over"):
        main(["live", "lake-plus-live", *common_args], spark)
    main(["live", "lake-plus-live", *common_args, "--cut-over", "2024-01-02"], spark)
    view_df = spark.read.parquet(f"{site}/analytics/lake-plus-live/current").select(
        "zone", "n_lake", "n_live"
    )
    assert_rows_equal(view_df, [("Downtown", 3, 0), ("Suburb", 1, 1), (None, 0, 2)])


def test_queries_run_on_exported_data(spark, site, tmp_path, result_of):
    export_args = ["--data-dir", f"{tmp_path}/export"]
    main(["export", "--root", site, "--topic", f"{site}/inbox", *export_args], spark)
    assert_rows_equal(
        result_of("query", "zone_stats", *export_args),
        golden.EXPECTED_SNAPSHOTS["zone_stats"],
    )
    assert_rows_equal(
        result_of("query", "dashboard_headline_kpis", *export_args),
        [(0, *golden.EXPECTED_DASHBOARD[:3])],
    )
    assert (
        result_of("query", "topic_lake_reconciliation", *export_args)
        .filter("n_topic <> n_lake")
        .isEmpty()
    )
    assert_rows_equal(
        result_of(
            "query",
            "avg_speed_in_range",
            *export_args,
            "--set",
            "period=2024-01-01/2024-01-04",
        ),
        [(46.25,)],
    )
    with pytest.raises(SystemExit, match="has no option"):
        result_of("query", "avg_speed_in_range", *export_args, "--set", "zone=Quay")
