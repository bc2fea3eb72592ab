"""Streaming per-message alerts: slowdowns against a baseline, and congestion confirmed by a second sensor."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.instants import shift_timestamp, utc_hour
from roadflow.functions.measures import (
    CONGESTION_THRESHOLD,
    is_below_after_rounding,
    is_congested,
)
from roadflow.operators.events import (
    decode_timestamped_messages,
    prepare_event_time_readings,
)
from roadflow.scaling.joins import Lookup
from roadflow.scaling.sequences import with_earliest_other_source_time
from roadflow.scaling.timeline import Timeline
from roadflow.schemas import ROAD_KEYS, Schema
from roadflow.session import cached, union_by_name
from roadflow.sources import files
from roadflow.sources.loads import LoadId
from roadflow.streaming.open_rows import OpenRowsTable, get_max_timestamp
from roadflow.streaming.runner import (
    EVERY_MINUTE,
    NO_OUT_OF_ORDER_DELAY,
    TriggerInterval,
    append_to_table,
    for_each_batch,
)

SLOWDOWN_SCHEMA: Schema = {
    "message_id": "bigint",
    "sensor_id": "string",
    "road_id": "string",
    "road_type": "string",
    "event_ts": "timestamp",
    "average_speed": "double",
    "usual_speed": "double",
}
CONFIRMATION_SCHEMA: Schema = {
    "message_id": "bigint",
    "road_id": "string",
    "sensor_id": "string",
    "event_ts": "timestamp",
    "witness_ts": "timestamp",
}


def stream_slowdown_vs_baseline(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    archive: DataFrame,
) -> StreamingQuery:
    """Append to a table the messages whose speed is below half the archive's mean for their road and hour of day.

    The archive is aggregated only on the first start, and the baseline is stored with the checkpoint so that a
    restart compares against the same values. The job is otherwise stateless.
    """
    join_keys = [*ROAD_KEYS, "hour_of_day"]
    baseline_speeds = (
        prepare_event_time_readings(archive)
        .dropna(subset=[*ROAD_KEYS, "average_speed"])
        .groupBy(*ROAD_KEYS, utc_hour("event_ts").alias("hour_of_day"))
        .agg(avg("average_speed").alias("usual_speed"))
    )
    baseline = Lookup(
        files.write_if_absent(baseline_speeds, f"{checkpoint}/baseline"),
        join_keys,
        is_stored=True,
    )
    speed = col("average_speed")
    readings = (
        decode_timestamped_messages(messages)
        .filter(speed >= 0)
        .withColumn("hour_of_day", utc_hour("event_ts"))
    )
    slowdowns = baseline.attach_to(readings).filter(
        is_below_after_rounding(speed * 2, col("usual_speed"))
    )
    return append_to_table(
        slowdowns.select(*SLOWDOWN_SCHEMA), path, checkpoint, interval
    )


def stream_confirmed_congestion(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    reach: timedelta = timedelta(minutes=5),
    max_delay: timedelta = timedelta(minutes=10),
    disorder: timedelta = NO_OUT_OF_ORDER_DELAY,
    threshold: float = CONGESTION_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of congested messages confirmed by another sensor on the same road within +/- ``reach``.

    Only messages that arrive within ``max_delay`` of their event time are considered. A message stays in the
    table's open segment until no more confirmations can arrive, and is visible there as soon as it is confirmed.
    It is then moved to the day's segment if confirmed, and dropped otherwise.
    """
    event_keys = ["road_id", "sensor_id", "event_ts"]

    def merge_batch(batch: DataFrame, load_id: LoadId) -> None:
        def update_confirmations(open_rows: DataFrame) -> DataFrame:
            candidates = union_by_name([open_rows, batch])
            distinct_events = candidates.select(*event_keys).distinct()
            timeline = Timeline.fit(candidates, ["road_id"], "event_ts")
            confirmations = with_earliest_other_source_time(
                distinct_events, timeline, "sensor_id", reach
            ).dropna()
            max_broker_time = candidates.agg(F.max("broker_time")).scalar()
            is_open = (
                shift_timestamp("event_ts", reach + max_delay + disorder)
                >= max_broker_time
            )
            return (
                Lookup(confirmations, event_keys)
                .attach_to(candidates, "left")
                .withColumns(
                    {
                        "witness_ts": least("witness_ts", "earliest_other"),
                        "is_open": is_open,
                    }
                )
                .filter(col("is_open") | col("witness_ts").isNotNull())
            )

        with cached(batch):
            if batch_max_ts := get_max_timestamp(batch, "broker_time"):
                _confirmation_table(batch.sparkSession, path).revise(
                    load_id, batch_max_ts, update_confirmations
                )

    is_on_time = col("broker_time").between(
        col("event_ts"), shift_timestamp("event_ts", max_delay)
    )
    congested = (
        decode_timestamped_messages(messages)
        .dropna(subset=event_keys)
        .filter(is_congested(threshold) & is_on_time)
    )
    return for_each_batch(
        congested.select("message_id", "broker_time", *event_keys),
        merge_batch,
        checkpoint,
        interval,
    )


def read_confirmed_congestion(spark: SparkSession, path: str) -> DataFrame:
    """Return the messages confirmed so far, each with the timestamp of its earliest confirming reading."""
    return (
        _confirmation_table(spark, path)
        .read()
        .filter(col("witness_ts").isNotNull())
        .select(*CONFIRMATION_SCHEMA)
    )


def _confirmation_table(spark: SparkSession, path: str) -> OpenRowsTable:
    return OpenRowsTable(
        spark, path, {**CONFIRMATION_SCHEMA, "broker_time": "timestamp"}
    )
