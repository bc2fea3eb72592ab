"""Tests for streaming jobs: intermediate output, and consistent results across batch sizes and restarts."""

import json
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from roadflow.deployment import Deployment
from roadflow.models.zone_forecast import ZoneForecaster
from roadflow.plans.end_to_end import run_topic_to_dashboard
from roadflow.queries import streams
from roadflow.schemas import MESSAGE_SCHEMA
from roadflow.session import run_concurrently
from roadflow.sources.files import read_table
from roadflow.sources.lake import read_lake_lines, scan_raw_lake
from roadflow.sources.topics import DropFolder, MessageLog, split_by_arrival
from roadflow.streaming import (
    dedupe,
    forecasts,
    ingest,
    jams,
    road_alerts,
    runner,
    running_stats,
    silence,
    zone_windows,
)
from tests import golden
from tests.definitions import DEFINITIONS, check_queries_concurrently
from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    create_df,
    make_message,
    make_reading,
    collect_rows,
)

STREAMING_QUERY_NAMES = sorted(name for name in DEFINITIONS if hasattr(streams, name))
CONGESTED_FIELDS = {"occupancy_rate": 50.0}


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits = [
        path for path in Path(checkpoint, "commits").glob("*") if path.name.isdigit()
    ]
    if commits:
        last_commit = max(commits, key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


class ResumableStreamRunner:
    """Run a streaming job once per set of published messages, resuming from its checkpoint each time."""

    def __init__(self, spark, root, job, **options):
        self.path = f"{root}/output"
        self.checkpoint = f"{root}/checkpoint"
        self._spark = spark
        self._job = job
        self._options = options
        self._topic = MessageLog(f"{root}/topic")
        self._ids = count(1)

    def receive(self, *arrivals, **fields):
        """Publish messages and run the job. Each arrival is a timestamp or an (arrival time, event time) pair."""
        timestamps = [
            (arrival,) if isinstance(arrival, str) else arrival for arrival in arrivals
        ]
        self._topic.publish(
            create_df(
                self._spark,
                [make_message(next(self._ids), *pair, **fields) for pair in timestamps],
                MESSAGE_SCHEMA,
            )
        )
        stream_df = self._topic.stream(self._spark)
        self.query = self._job(
            stream_df, self.path, self.checkpoint, runner.AVAILABLE_NOW, **self._options
        )
        self.query.awaitTermination()


@pytest.fixture(scope="module")
def outcomes_with_stops(spark, awkward_dir):
    original_start = runner.start

    def start_with_simulated_crash(writer, checkpoint, interval):
        delete_last_commit(checkpoint)
        original_start(writer, checkpoint, interval).awaitTermination()
        return original_start(writer, checkpoint, interval)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "start", start_with_simulated_crash)
        return check_queries_concurrently(
            spark, awkward_dir, STREAMING_QUERY_NAMES, parts=6
        )


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_micro_batch_replay_is_idempotent(outcomes_with_stops, name):
    outcomes_with_stops[name].result()


def test_ingest_is_exactly_once_across_restart(spark, tmp_path):
    topic = MessageLog(f"{tmp_path}/topic")
    deployment = Deployment.under(str(tmp_path))
    payloads = [fields | {"lane": {"side": "left"}} for fields in golden.READINGS]
    # The three invalid messages are synthetic test data.
    raw_values = ['{"zone": "Qu', "{}", '{"event_time": 5}'] + [
        json.dumps(fields, indent=1) for fields in payloads
    ]
    messages = [
        (message_id, at("07:00"), value) for message_id, value in enumerate(raw_values)
    ]

    topic.publish(create_df(spark, messages[:6], MESSAGE_SCHEMA))
    run_topic_to_dashboard(spark, topic, deployment)
    delete_last_commit(f"{deployment.checkpoints}/ingest")
    topic.publish(create_df(spark, messages[6:], MESSAGE_SCHEMA))

    assert_rows_equal(
        run_topic_to_dashboard(spark, topic, deployment),
        [(10, 7, 3, *golden.EXPECTED_DASHBOARD)],
    )
    ingested_payloads = [
        json.dumps(json.loads(row.line))
        for row in read_lake_lines(spark, deployment.lake).collect()
    ]
    assert sorted(ingested_payloads) == sorted(map(json.dumps, payloads))
    rejected_df = ingest.read_rejected_messages(spark, deployment).select(
        "value", "reason"
    )
    assert_rows_equal(
        rejected_df,
        zip(
            raw_values,
            ["not_json_object", "no_event_time", "bad_event_time"],
            strict=False,
        ),
    )


def test_ingest_keeps_running_with_processing_time_trigger(spark, tmp_path):
    inbox = DropFolder(f"{tmp_path}/inbox")
    deployment = Deployment.under(str(tmp_path))
    Path(inbox.path).mkdir()
    query = ingest.stream_ingest(
        inbox.stream(spark), deployment, timedelta(milliseconds=200)
    )
    try:
        for message_count in (1, 2):
            inbox.publish(
                create_df(spark, [make_message(message_count, "07:00")], MESSAGE_SCHEMA)
            )
            query.processAllAvailable()
            assert scan_raw_lake(spark, deployment.lake).count() == message_count
    finally:
        query.stop()
    ingest_metrics = [
        progress.observedMetrics["ingest"]
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert ingest_metrics == [(1, 0), (1, 0)]


def test_each_refresh_is_written_to_history_exactly_once(spark, tmp_path):
    def job(stream_df, _path, _checkpoint, interval):
        return running_stats.stream_running_stats(stream_df, deployment, interval)

    deployment = Deployment.under(str(tmp_path))
    stream_runner = ResumableStreamRunner(spark, tmp_path, job)
    stream_runner.receive("07:00", **CONGESTED_FIELDS)
    delete_last_commit(f"{deployment.checkpoints}/running-stats")
    stream_runner.receive(("07:05", "1999-01-01"), **CONGESTED_FIELDS)

    alerts = sorted(
        collect_rows(deployment.history.read(spark, "congestion_alerts")),
        key=lambda row: row[2],
    )
    assert [event_count for _, event_count, _ in alerts] == [1, 2]
    for table in ("zone_metrics", "road_metrics"):
        assert_rows_equal(
            deployment.history.read(spark, table).select("processing_time"),
            [row[2:] for row in alerts],
        )


def test_window_is_emitted_on_close_and_never_updated(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, zone_windows.stream_zone_volume
    )

    def read_windows():
        return read_table(
            spark, stream_runner.path, zone_windows.ZONE_VOLUME_SCHEMA
        ).select("window_start", "total_vehicles")

    stream_runner.receive("07:10", ("07:20", "2031-01-01"), "08:09:59.999999")
    assert read_windows().isEmpty()
    stream_runner.receive(("08:09:59.999999", "07:30"), ("08:10", "07:40"), "08:10")
    stream_runner.receive(("08:30", "07:50"))
    assert_rows_equal(read_windows(), [(at("07:00"), 20)])


def test_windows_include_rows_from_lagging_partition(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, zone_windows.stream_zone_volume, disorder=timedelta(hours=1)
    )
    stream_runner.receive("07:10", "08:30")
    stream_runner.receive("07:50", "12:00")
    windows_df = read_table(
        spark, stream_runner.path, zone_windows.ZONE_VOLUME_SCHEMA
    ).select("window_start", "total_vehicles")
    assert_rows_equal(windows_df, [(at("07:00"), 20), (at("08:00"), 10)])


def test_rows_dropped_by_watermark_are_logged(spark, tmp_path, caplog):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, zone_windows.stream_zone_volume
    )
    stream_runner.receive("07:10", "12:00")
    stream_runner.receive("07:50")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert "dropped 1 rows" in caplog.text


def test_out_of_order_message_within_tolerance_corrects_silence_alarm(
    spark, tmp_path, caplog
):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, silence.stream_silent_sensors, disorder=timedelta(hours=1)
    )
    stream_runner.receive("03:00", "07:00", "07:50")
    finalized_alarm = ("s1", at("03:00"), at("07:00"))
    assert_rows_equal(
        silence.read_silence_alarms(spark, stream_runner.path),
        [finalized_alarm, ("s1", at("07:00"), at("07:50"))],
    )
    stream_runner.receive("07:25", "08:10")
    stream_runner.receive("05:00")
    assert_rows_equal(
        silence.read_silence_alarms(spark, stream_runner.path), [finalized_alarm]
    )
    assert "1 messages were overtaken" in caplog.text


def test_finalized_alarms_are_partitioned_by_day(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, silence.stream_silent_sensors
    )
    for arrivals in (["07:00", "08:00"], ["09:00"], ["2024-01-02T07:00"]):
        stream_runner.receive(*arrivals)
    partitions = sorted(
        path.name for path in Path(stream_runner.path, "current").glob("segment=*")
    )
    assert partitions == ["segment=2024-01-01", "segment=2024-01-02", "segment=open"]
    assert silence.read_silence_alarms(spark, stream_runner.path).count() == 3


def test_congestion_session_batch_prunes_unaffected_partitions(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, jams.stream_congestion_sessions, max_gap=timedelta(hours=10)
    )
    stream_runner.receive(
        "2023-06-01T12:00",
        "23:00",
        *(f"2024-01-02T{hour}:00" for hour in ("08", "17", "23")),
        **CONGESTED_FIELDS,
    )
    # Corrupt the file so that any batch that reads it fails.
    [old_partition_file] = get_data_file_mtimes(
        Path(stream_runner.path, "current", "start_day=2023-06-01")
    )
    old_partition_file.write_text("no Parquet")
    stream_runner.receive("2024-01-03T08:00", "2024-01-03T17:00", **CONGESTED_FIELDS)
    stream_runner.receive("2024-01-04T02:00", **CONGESTED_FIELDS)
    updated_partition_df = spark.read.parquet(
        f"{stream_runner.path}/current/start_day=2024-01-01"
    )
    assert_rows_equal(
        updated_partition_df.select(*jams.CONGESTION_SESSION_SCHEMA),
        [("r1", at("23:00"), at("2024-01-04T02:00"), 7, 50.0)],
    )


def test_congestion_confirmation_includes_rows_from_lagging_partition(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark,
        tmp_path,
        road_alerts.stream_confirmed_congestion,
        disorder=timedelta(hours=1),
    )
    stream_runner.receive("07:00", "08:00", sensor_id="a", **CONGESTED_FIELDS)
    stream_runner.receive("07:01", sensor_id="b", **CONGESTED_FIELDS)
    assert_rows_equal(
        road_alerts.read_confirmed_congestion(spark, stream_runner.path).select(
            "message_id"
        ),
        [(1,), (3,)],
    )


def test_late_reading_retracts_alert(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, zone_windows.stream_congestion_alerts
    )

    def read_alerts():
        return zone_windows.read_congestion_alerts(spark, stream_runner.path).select(
            "window_start"
        )

    stream_runner.receive("07:00", occupancy_rate=30.0)
    assert_rows_equal(read_alerts(), [(at("06:50"),), (at("06:55"),), (at("07:00"),)])
    stream_runner.receive(("2024-03-01", "07:05"), occupancy_rate=10.0)
    assert_rows_equal(read_alerts(), [(at("06:50"),)])


def test_dedupe_evicts_expired_state_but_retains_future_dated_readings(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, dedupe.stream_dedupe_readings
    )
    stream_runner.receive("07:00", ("07:01", "2031-01-01"))
    stream_runner.receive("2024-01-02T07:00")
    stream_runner.receive(("2024-01-02T07:00", "07:00"), "2024-01-09")
    stream_runner.receive(("2024-01-09", "2031-01-01"), ("2024-01-09", "07:00"))
    assert_rows_equal(
        read_table(spark, stream_runner.path, dedupe.DEDUPED_READING_SCHEMA).select(
            "message_id"
        ),
        [(1,), (2,), (3,), (5,)],
    )
    # Remaining state rows: the latest reading, the future-dated reading, and the latest broker clock tick.
    assert stream_runner.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
    assert any(
        name.startswith("rocksdb")
        for name in stream_runner.query.lastProgress["stateOperators"][0][
            "customMetrics"
        ]
    )


def test_late_reading_merges_congestion_sessions_across_midnight(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, jams.stream_congestion_sessions
    )
    stream_runner.receive(
        "2023-06-01T12:00", "23:45", "2024-01-02T00:15", **CONGESTED_FIELDS
    )
    old_partition = Path(stream_runner.path, "current", "start_day=2023-06-01")
    mtimes_before = get_data_file_mtimes(old_partition)
    stream_runner.receive(("2024-02-01", "2024-01-02T00:00"), **CONGESTED_FIELDS)
    stream_runner.receive(("2024-02-01", "2024-01-02T00:30"), occupancy_rate=70.0)
    assert mtimes_before and get_data_file_mtimes(old_partition) == mtimes_before
    assert_rows_equal(
        jams.read_congestion_sessions(spark, stream_runner.path).filter(
            "n_readings > 1 OR started_at > '2024'"
        ),
        [("r1", at("23:45"), at("2024-01-02T00:30"), 4, 70.0)],
    )


def test_silence_alarm_opens_on_timeout_and_closes_when_sensor_resumes(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, silence.stream_silent_sensors
    )
    stream_runner.receive("07:00", sensor_id="quiet")
    stream_runner.receive("07:30")
    assert silence.read_silence_alarms(spark, stream_runner.path).isEmpty()
    stream_runner.receive("07:31")
    assert_rows_equal(
        silence.read_silence_alarms(spark, stream_runner.path),
        [("quiet", at("07:00"), None)],
    )
    stream_runner.receive("07:50", sensor_id="quiet")
    assert_rows_equal(
        silence.read_silence_alarms(spark, stream_runner.path),
        [("quiet", at("07:00"), at("07:50"))],
    )


def test_late_reading_updates_earliest_confirmation_time(spark, tmp_path):
    stream_runner = ResumableStreamRunner(
        spark, tmp_path, road_alerts.stream_confirmed_congestion
    )

    def read_confirmations():
        return road_alerts.read_confirmed_congestion(spark, stream_runner.path).select(
            "message_id", "witness_ts"
        )

    stream_runner.receive("07:05", "07:06", sensor_id="a", **CONGESTED_FIELDS)
    assert read_confirmations().isEmpty()
    stream_runner.receive("07:10", sensor_id="b", **CONGESTED_FIELDS)
    assert_rows_equal(
        read_confirmations(), [(1, at("07:10")), (2, at("07:10")), (3, at("07:05"))]
    )
    stream_runner.receive(
        ("07:10", "07:00"), "09:00", sensor_id="c", **CONGESTED_FIELDS
    )
    assert_rows_equal(
        read_confirmations(),
        [(1, at("07:00")), (2, at("07:10")), (3, at("07:05")), (4, at("07:05"))],
    )


def test_forecasts_adapt_to_traffic_drift_regardless_of_batching(spark, tmp_path):
    def make_hourly_timestamps(start_date, num_days):
        return [
            at(start_date) + timedelta(hours=hour, minutes=30)
            for hour in range(24 * num_days)
        ]

    def run_forecast_job(num_batches):
        path = f"{tmp_path}/{num_batches}"
        topic = MessageLog(f"{path}-topic")
        checkpoint = f"{path}-checkpoint"
        job = partial(
            forecasts.stream_forecast_refresh,
            archive=archive_df,
            cut_over=at("2024-01-08"),
        )
        for batch_df in split_by_arrival(
            create_df(spark, live_messages, MESSAGE_SCHEMA), num_batches
        ):
            topic.publish(batch_df)
            delete_last_commit(checkpoint)
            job(
                topic.stream(spark), path, checkpoint, runner.AVAILABLE_NOW
            ).awaitTermination()
        columns = ["hour_start", "predicted", "actual", "trained_until"]
        return collect_rows(forecasts.read_forecasts(spark, path).select(*columns))

    old_reading = make_reading("2023-01-02T12:00", zone="Old Town", vehicle_count=90)
    archive_df = create_df(
        spark,
        [
            old_reading,
            *(make_reading(ts) for ts in make_hourly_timestamps("2024-01-05", 1)),
        ],
    )
    vehicle_counts = {
        ts.isoformat(): 60 if ts.hour == 13 else 10
        for ts in make_hourly_timestamps("2024-01-08", 4)
    }
    live_messages = [
        make_message(0, ts, vehicle_count=vehicle_count)
        for ts, vehicle_count in vehicle_counts.items()
    ]
    single_batch_rows, *multi_batch_results = run_concurrently(
        spark, (partial(run_forecast_job, num_batches) for num_batches in (1, 2, 6))
    )
    for rows in multi_batch_results:
        assert_rows_equal(rows, single_batch_rows)

    forecasts_by_hour = {hour: values for hour, *values in single_batch_rows}
    assert len(forecasts_by_hour) == len(single_batch_rows) == 95
    assert all(
        trained_until == (hour - timedelta(hours=1)).replace(hour=0)
        for hour, (_, _, trained_until) in forecasts_by_hour.items()
    )
    assert (
        forecasts_by_hour[at("2024-01-08T13:00")][0]
        < 15
        < 40
        < forecasts_by_hour[at("2024-01-11T13:00")][0]
    )
    first_model = ZoneForecaster.load(
        spark, str(min(Path(tmp_path, "1", "models").iterdir()))
    )
    assert dict(collect_rows(first_model.rhythm.by_key))["Old Town"][12] > 60
