"""Bulk writes to the raw lake: backfill, restore and repair."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadflow.operators.events import (
    decode_events,
    partition_keys,
    reading_as_json,
    invalid_timestamp_reason,
    with_event_ts,
)
from roadflow.operators.ingest_audit import lost_messages
from roadflow.scaling.joins import join_null_safe
from roadflow.schemas import LAKE_PARTITION_COLUMNS, READING_SCHEMA
from roadflow.session import run_concurrently, materialize
from roadflow.sources.lake import read_lake_lines, scan_lake_files, sink_raw_lake
from roadflow.sources.loads import append_load


def backfill_lake(
    readings: DataFrame, lake: str, quarantine_path: str, load_id: str
) -> None:
    """Append archived readings to the lake in the streaming layout, and quarantine those without a valid timestamp.

    ``load_id`` identifies the backfill: rerunning with the same ID is idempotent.
    """
    validated = with_event_ts(readings).withColumn("reason", invalid_timestamp_reason())
    valid = validated.filter(col("reason").isNull()).withColumn(
        "value", reading_as_json()
    )
    invalid = validated.filter(col("reason").isNotNull()).select(
        *READING_SCHEMA, "reason"
    )
    writes = [
        partial(sink_raw_lake, partition_keys(valid), lake, load_id),
        partial(append_load, invalid.hint("rebalance"), quarantine_path, load_id),
    ]
    run_concurrently(readings.sparkSession, writes)


def restore_lake(lines: DataFrame, lake: str, load_id: str) -> None:
    """Write exported lake lines back to a lake unchanged, each in its original date and zone partition."""
    keyed_lines = lines.select(*LAKE_PARTITION_COLUMNS, "line").toDF(
        "date", "zone", "value"
    )
    sink_raw_lake(keyed_lines, lake, load_id)


def repair_lake(messages: DataFrame, lake: str) -> DataFrame:
    """Write one copy of each reading in ``messages`` that is missing from the lake, and read back the new files.

    Pass only messages that the ingest stream has already consumed. A rerun skips readings written by an earlier
    attempt and adds the rest.
    """
    spark = messages.sparkSession
    join_keys = ["sensor_id", "event_time"]
    missing = materialize(
        decode_events(lost_messages(messages, read_lake_lines(spark, lake)))
    )
    written = scan_lake_files(
        spark,
        sink_raw_lake(partition_keys(missing), lake, f"repair-{uuid.uuid4().hex}"),
    )
    return join_null_safe(
        written, missing.select(*join_keys, "message_id"), join_keys, "left"
    ).select("message_id", *READING_SCHEMA)
