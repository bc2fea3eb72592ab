"""Conversion between messages and readings: decoding, validation, encoding and partition keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, when

from roadflow.functions.evaluation import with_columns_evaluated_once
from roadflow.functions.instants import (
    is_rush_hour,
    parse_timestamp,
    normalize_timestamp_string,
    extract_local_date,
)
from roadflow.functions.json_text import is_blank, to_single_line, with_json_fields
from roadflow.functions.measures import finite_or_null
from roadflow.schemas import READING_SCHEMA

UNKNOWN_ZONE = "unknown"


def decode_events(messages: DataFrame, column: str = "value") -> DataFrame:
    """Add the eight reading fields and ``is_object`` to a batch or streaming DataFrame of JSON strings."""
    return with_json_fields(messages, column, READING_SCHEMA)


def parse_lake_readings(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into a reading. All fields are null if the line is not a JSON object."""
    return decode_events(lines.filter(~is_blank(col("line"))), "line").select(
        *READING_SCHEMA
    )


def with_event_ts(readings: DataFrame) -> DataFrame:
    """Add ``event_ts``: ``event_time`` parsed as a timestamp, or null if it is invalid."""
    return with_columns_evaluated_once(
        readings, {"event_ts": parse_timestamp(col("event_time"))}
    )


def select_keys_and_event_ts(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys and ``event_ts``. Unlike ``with_event_ts``, parsing is pruned if a job uses only the keys."""
    return readings.select(*keys, parse_timestamp(col("event_time")).alias("event_ts"))


def invalid_timestamp_reason() -> Column:
    """Return the reason a reading has no ``event_ts``, or null if it has one."""
    return when(col("event_time").isNull(), "no_event_time").when(
        col("event_ts").isNull(), "bad_event_time"
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``event_ts`` and a rejection ``reason``, which is null if valid for lake ingestion."""
    reason = when(col("is_object"), invalid_timestamp_reason()).otherwise(
        "not_json_object"
    )
    return with_event_ts(decode_events(messages)).withColumn("reason", reason)


def reject_bad_event_time(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into valid readings with ``event_ts``, and unmodified rejected messages with a ``reason``."""
    validated_messages = validate_messages(messages)
    is_valid = col("reason").isNull()
    return (
        validated_messages.filter(is_valid).drop("is_object", "reason"),
        validated_messages.filter(~is_valid).select(*messages.columns, "reason"),
    )


def nullify_non_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return readings.withColumns(
        {name: finite_or_null(name) for name in ("average_speed", "occupancy_rate")}
    )


def prepare_event_time_readings(readings: DataFrame) -> DataFrame:
    """Prepare for event-time analysis: add ``event_ts``, drop invalid timestamps and nullify non-finite measures."""
    return nullify_non_finite_measures(
        with_event_ts(readings).filter(col("event_ts").isNotNull())
    )


def decode_timestamped_messages(
    messages: DataFrame, column: str = "value"
) -> DataFrame:
    """Decode batch or streaming JSON messages into readings with a valid ``event_ts``, keeping the input columns."""
    return prepare_event_time_readings(decode_events(messages, column))


def tag_rush_hour(readings: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``is_rush_hour``; both are null if the event time is invalid."""
    return with_event_ts(readings).withColumn("is_rush_hour", is_rush_hour("event_ts"))


def encode_events(readings: DataFrame) -> DataFrame:
    """Serialize each reading to ``value`` in the sensor wire format: one-decimal measures and valid times in UTC."""
    fields = {name: col(name) for name in READING_SCHEMA} | {
        "average_speed": F.round(finite_or_null("average_speed"), 1),
        "occupancy_rate": F.round(finite_or_null("occupancy_rate"), 1),
        "event_time": normalize_timestamp_string(col("event_time")),
    }
    return readings.withColumns(fields).select(reading_as_json().alias("value"))


def reading_as_json() -> Column:
    """Serialize the eight reading fields, unmodified, as a single-line JSON object."""
    return to_json(struct(*READING_SCHEMA))


def partition_keys(valid_messages: DataFrame) -> DataFrame:
    """Select the lake partition keys ``date`` and ``zone``, and the single-line payload ``value``, of decoded messages.

    The date is the local date reported by the device. A missing, null or empty zone maps to the unknown partition.
    This affects only the partition key: the payload is kept as sent, including unrecognized fields.
    """
    zone = col("zone")
    return valid_messages.select(
        extract_local_date(col("event_time")).alias("date"),
        when(zone != "", zone).otherwise(UNKNOWN_ZONE).alias("zone"),
        to_single_line(col("value")).alias("value"),
    )
