"""Ingestion audits: lake inventory, data loss, ingestion lag and payload schema drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from roadflow.functions.instants import (
    to_micros,
    micros_between,
    utc_day,
    extract_local_date,
)
from roadflow.functions.json_text import explode_field_types, is_blank, with_json_fields
from roadflow.functions.measures import sum_where
from roadflow.operators.events import decode_timestamped_messages
from roadflow.scaling.joins import Lookup, join_null_safe
from roadflow.scaling.ranks import (
    build_histogram,
    percentile_to_rank,
    values_at_ranks_from_histogram,
)
from roadflow.schemas import LAKE_PARTITION_COLUMNS, READING_SCHEMA
from roadflow.session import materialize, union_by_name


def lake_inventory(lines: DataFrame) -> DataFrame:
    """Report the file count, non-blank line count, size in bytes and freshness of each lake partition."""
    return lines.groupBy(*LAKE_PARTITION_COLUMNS).agg(
        count_distinct("file_name").alias("n_files"),
        count_if(~is_blank(col("line"))).alias("n_rows"),
        F.sum(octet_length("line")).alias("n_bytes"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def duplicate_lake_files(lines: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file in their partition (e.g. from a retried flush), with the original.

    Files are compared by line count and a 64-bit fingerprint of their numbered lines, so no text is shuffled.
    """
    content_keys = [*LAKE_PARTITION_COLUMNS, "n_lines", "fingerprint"]
    lake_files = materialize(
        lines.groupBy(*LAKE_PARTITION_COLUMNS, "file_name").agg(
            count("*").alias("n_lines"),
            bit_xor(xxhash64("line_no", "line")).alias("fingerprint"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    earliest_file = min_by("file_name", struct("landed_at", "file_name"))
    originals = lake_files.groupBy(*content_keys).agg(
        earliest_file.alias("original_file"), count("*").alias("n_files")
    )
    return (
        Lookup(originals.filter("n_files > 1"), content_keys)
        .attach_to(lake_files)
        .filter(col("file_name") != col("original_file"))
        .select(*LAKE_PARTITION_COLUMNS, "file_name", "original_file", "n_lines")
    )


def topic_lake_reconciliation(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile topic and lake record counts per sensor and device-reported date.

    A reading is keyed by its sensor and raw ``event_time`` string. ``n_missing`` counts records that never landed,
    ``n_surplus`` extra copies in the lake, and ``n_lake_only`` records absent from the topic. Both sides are counted
    in one aggregation rather than joined, so duplicate readings don't cause fan-out.
    """
    topic_count = col("sent")
    lake_count = col("landed")
    return (
        _group_by_reading_key(messages, lines)
        .agg(
            count_if("on_topic").alias("sent"),
            count_if(~col("on_topic")).alias("landed"),
        )
        .groupBy(extract_local_date(col("event_time")).alias("event_date"), "sensor_id")
        .agg(
            F.sum(topic_count).alias("n_topic"),
            F.sum(lake_count).alias("n_lake"),
            sum_where(topic_count > lake_count, topic_count - lake_count).alias(
                "n_missing"
            ),
            sum_where(
                (topic_count > 0) & (lake_count > topic_count), lake_count - topic_count
            ).alias("n_surplus"),
            sum_where(topic_count == 0, lake_count).alias("n_lake_only"),
        )
    )


def lost_messages(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the message with the lowest id for each reading that is on the topic but missing from the lake."""
    lost_readings = (
        _group_by_reading_key(messages, lines)
        .agg(
            F.min("message_id").alias("message_id"),
            bool_and("on_topic").alias("is_lost"),
        )
        .filter("is_lost")
    )
    return messages.join(lost_readings, "message_id", "left_semi").dropDuplicates(
        ["message_id"]
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Report message count, sensor count and first/last seen time for each top-level field name and JSON type."""
    json_objects = with_json_fields(messages, "value", {"sensor_id": "string"}).filter(
        "is_object"
    )
    return (
        explode_field_types(
            json_objects.select("sensor_id", "broker_time", "value"), "value"
        )
        .groupBy("field_name", "json_type")
        .agg(
            col("field_name").isin(*READING_SCHEMA).alias("in_schema"),
            count("*").alias("n_messages"),
            count_distinct("sensor_id").alias("n_sensors"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def ingest_lag_report(
    messages: DataFrame, late: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Report late and early message counts and the exact median, p95 and max lag per zone and arrival day.

    Lag is the time from event to broker arrival, in seconds. It can be negative if a sensor's clock runs ahead.
    """
    keys = ["arrival_day", "zone"]
    lag = col("lag")
    lags = decode_timestamped_messages(messages).select(
        utc_day("broker_time").alias("arrival_day"),
        "zone",
        micros_between("event_ts", "broker_time").alias("lag"),
    )
    lag_conditions = {"n_late": lag > to_micros(late), "n_early": lag < 0}
    counts = (
        count_if(condition).alias(name) for name, condition in lag_conditions.items()
    )
    histogram = build_histogram(lags, keys, "lag", *counts, F.max(lag).alias("max_lag"))
    totals = histogram.groupBy(*keys).agg(
        F.sum("count").alias("n_messages"),
        *(F.sum(name).alias(name) for name in lag_conditions),
        F.max("max_lag").alias("max_lag"),
    )
    ranks = {"median_lag": percentile_to_rank(50), "p95_lag": percentile_to_rank(95)}
    report = join_null_safe(
        totals,
        values_at_ranks_from_histogram(lags, histogram, keys, "lag", ranks),
        keys,
        "left",
    )
    lag_seconds_cols = ((col(name) / 1e6).alias(name) for name in [*ranks, "max_lag"])
    return report.select(*keys, "n_messages", *lag_conditions, *lag_seconds_cols)


def _group_by_reading_key(messages: DataFrame, lines: DataFrame) -> GroupedData:
    topic_df = messages.select("message_id", "value", lit(True).alias("on_topic"))
    lake_df = lines.select(col("line").alias("value"), lit(False).alias("on_topic"))
    return decode_timestamped_messages(union_by_name([topic_df, lake_df])).groupBy(
        "sensor_id", "event_time"
    )
