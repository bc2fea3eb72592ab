"""Tests for the message wire format and topic transports."""

import json
import math
import os
from time import time as now

import pytest

from roadflow.operators.events import encode_events
from roadflow.queries.ingest import replay_readings_to_stream
from roadflow.queries.traffic import tag_rush_hour
from roadflow.schemas import MESSAGE_SCHEMA, READING_SCHEMA
from roadflow.sources.topics import (
    DropFolder,
    KafkaTopic,
    MessageLog,
    from_kafka_records,
    open_topic,
    split_by_arrival,
)
from roadflow.streaming.runner import AVAILABLE_NOW, for_each_batch
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    make_message,
    make_reading,
    collect_rows,
)


def test_wire_format(spark):
    edge_case_reading = make_reading(
        zone='Süd "A"\n',
        average_speed=12.34,
        occupancy_rate=math.nan,
        event_time="2024-01-01T02:00-05:00",
    )
    [(encoded,), (encoded_all_null,)] = collect_rows(
        encode_events(create_df(spark, [edge_case_reading, {}]))
    )
    expected = edge_case_reading | {
        "average_speed": 12.3,
        "event_time": "2024-01-01T07:00:00.000000+00:00",
    }
    del expected["occupancy_rate"]
    assert "\n" not in encoded
    assert (json.loads(encoded), json.loads(encoded_all_null)) == (expected, {})


def test_replay_round_trips_all_readings(spark, awkward_dir):
    def round_to_one_decimal(value):
        if value is None or not math.isfinite(value):
            return None
        return math.copysign(int(abs(value) * 10 + 0.5) / 10, value)

    def build_expected_row(row):
        *unchanged_fields, speed, occupancy, raw_event_time, event_ts, _ = row
        event_time = (
            event_ts.isoformat(timespec="microseconds") if event_ts else raw_event_time
        )
        return (
            *unchanged_fields,
            round_to_one_decimal(speed),
            round_to_one_decimal(occupancy),
            event_time,
        )

    replayed_df = replay_readings_to_stream(spark, awkward_dir).select(*READING_SCHEMA)
    assert_rows_equal(
        replayed_df,
        map(build_expected_row, collect_rows(tag_rush_hour(spark, awkward_dir))),
    )


def test_open_topic_parses_addresses():
    assert open_topic("kafka://a:9092,b:9092/roads", "latest") == KafkaTopic(
        "a:9092,b:9092", "roads", "latest"
    )
    assert open_topic("kafka://a:9092") == KafkaTopic("a:9092", "traffic-events")
    assert open_topic("log:hdfs:///topic") == MessageLog("hdfs:///topic")
    assert open_topic("hdfs:///inbox") == DropFolder("hdfs:///inbox")


def test_kafka_defaults_to_earliest_offset_with_optional_batch_limit(spark):
    options = KafkaTopic("a:9092").stream_options(spark)
    assert options == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "traffic-events",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    rate_limited_topic = open_topic("kafka://a:9092", batch_size=100)
    assert rate_limited_topic.stream_options(spark) == options | {
        "maxOffsetsPerTrigger": "100"
    }


def test_backlog_processing_respects_batch_size(spark, tmp_path):
    inbox = open_topic(f"{tmp_path}/inbox", batch_size=2)
    batch_sizes = []
    inbox.publish(spark.range(5, numPartitions=5).selectExpr("string(id) AS value"))
    query = for_each_batch(
        inbox.stream(spark),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        f"{tmp_path}/checkpoint",
        AVAILABLE_NOW,
    )
    query.awaitTermination()
    assert batch_sizes == [2, 2, 1]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    records = [
        (0, 0, at("07:00"), "Süd".encode()),
        (1, 0, at("07:00"), None),
        (0, 1, at("07:01"), b"{}"),
    ]
    messages_df = from_kafka_records(create_df(spark, records, schema))
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert collect_rows(messages_df) == [
        (0, at("07:00"), "Süd"),
        (1, at("07:00"), None),
        (65536, at("07:01"), "{}"),
    ]


def test_split_by_arrival_includes_each_message_once_in_order(spark):
    arrivals = ["07:00", "07:00", "07:30", "08:00", "09:59", "10:00"]
    messages_df = create_df(
        spark,
        [
            make_message(message_id, arrival)
            for message_id, arrival in enumerate(arrivals)
        ],
        MESSAGE_SCHEMA,
    )
    ids_per_batch = [
        sorted(row.message_id for row in batch_df.collect())
        for batch_df in split_by_arrival(messages_df, 3)
    ]
    assert ids_per_batch == [[0, 1, 2], [3], [4, 5]]


def test_drop_folder_reads_late_file_with_month_old_mtime(spark, tmp_path):
    inbox, received_rows = tmp_path / "inbox", []
    inbox.mkdir()
    for name, age_in_days in [("first", 0), ("second", 0), ("archived", 30)]:
        (inbox / name).write_text(name)
        os.utime(inbox / name, (now() - age_in_days * 86400,) * 2)
        stream_df = DropFolder(str(inbox)).stream(spark).select("value")
        query = for_each_batch(
            stream_df,
            lambda batch_df, _: received_rows.extend(collect_rows(batch_df)),
            f"{tmp_path}/checkpoint",
            AVAILABLE_NOW,
        )
        query.awaitTermination()
    assert received_rows == [("first",), ("second",), ("archived",)]


def test_drop_folder_assigns_unique_ids_to_duplicate_lines(spark, tmp_path):
    for name, text in {
        "a": "\ufeffsame\r\nsame\n\nsame\n",
        "b": "same",
        "empty": "",
    }.items():
        (tmp_path / name).write_bytes(text.encode())
    messages_df = DropFolder(str(tmp_path)).read(spark)
    assert_rows_equal(messages_df.select("value"), [("same",)] * 4 + [("",)])
    assert messages_df.select("message_id").distinct().count() == 5


def test_message_log_assigns_ids_and_timestamps_to_replayed_events(spark, tmp_path):
    message_log = MessageLog(f"{tmp_path}/log")
    for _ in range(2):
        message_log.publish(encode_events(create_df(spark, [make_reading()] * 3)))
    assert message_log.read(spark).dropna().select("message_id").distinct().count() == 6


@pytest.mark.parametrize("address", ["/inbox", "log:/topic"])
def test_file_topics_reject_latest_starting_offset(address):
    with pytest.raises(ValueError, match="Only a Kafka topic"):
        open_topic(address, "latest")
