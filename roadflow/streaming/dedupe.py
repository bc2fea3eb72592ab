"""Streaming deduplication of readings resent by sensors and producers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.instants import MINUTE, floor_timestamp, shift_timestamp
from roadflow.operators.events import decode_timestamped_messages
from roadflow.schemas import MEASURE_COLUMNS, LOCATION_KEYS, READING_SCHEMA, Schema
from roadflow.session import union_by_name, state_on_disk
from roadflow.sources.loads import append_load
from roadflow.streaming.runner import (
    EVERY_MINUTE,
    NO_OUT_OF_ORDER_DELAY,
    TriggerInterval,
    for_each_batch,
    with_watermark,
)

DEDUPED_READING_SCHEMA: Schema = {
    "sensor_id": "string",
    "event_ts": "timestamp",
    "message_id": "bigint",
    **{name: READING_SCHEMA[name] for name in LOCATION_KEYS + MEASURE_COLUMNS},
}


def stream_dedupe_readings(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    horizon: timedelta = timedelta(hours=24),
    disorder: timedelta = NO_OUT_OF_ORDER_DELAY,
) -> StreamingQuery:
    """Deduplicate readings by sensor and event time, appending the earliest arrival of each to a table.

    Messages that arrive more than ``horizon`` after their event time are dropped, so state can be evicted after that
    long. Uses an aggregation instead of ``dropDuplicates``, which would keep an arbitrary duplicate within a batch
    and would shuffle a burst of resends to a single task. State is stored on disk.
    """
    is_within_horizon = col("broker_time") <= shift_timestamp("event_ts", horizon)
    readings_df = decode_timestamped_messages(messages).filter(
        col("sensor_id").isNotNull() & is_within_horizon
    )
    # Drive the watermark with broker-time heartbeats so that a sensor's clock skew can't advance it.
    # A future-dated reading stays in state until the watermark passes its event time.
    heartbeats_df = messages.select(
        floor_timestamp("broker_time", MINUTE).alias("event_ts")
    )
    heartbeats_df = with_watermark(
        heartbeats_df, "event_ts", horizon + disorder + MINUTE
    )

    # In a stream, ``current_timestamp`` is the micro-batch timestamp, which is stable across replays.
    deduped_df = (
        union_by_name(
            [heartbeats_df, readings_df.withColumn("batch_time", current_timestamp())]
        )
        .groupBy("event_ts", "sensor_id")
        .agg(
            F.min(
                struct("broker_time", "message_id", *LOCATION_KEYS, *MEASURE_COLUMNS)
            ).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new_reading"),
        )
        .filter("is_new_reading")
        .select("sensor_id", "event_ts", "first.*")
        .select(*DEDUPED_READING_SCHEMA)
    )
    with state_on_disk(messages.sparkSession):
        return for_each_batch(
            deduped_df,
            lambda batch_df, load: append_load(batch_df, path, load),
            checkpoint,
            interval,
            "update",
        )
