"""Inactivity alarms for sensors that have stopped reporting."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, least, unix_micros
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.instants import to_micros, shift_timestamp
from roadflow.operators.events import decode_timestamped_messages
from roadflow.scaling.spans import merge_spans, to_spans
from roadflow.schemas import Schema
from roadflow.session import cached, union_by_name
from roadflow.sources.loads import LoadId
from roadflow.streaming.open_rows import OpenRowsTable, get_max_timestamp
from roadflow.streaming.runner import (
    EVERY_MINUTE,
    NO_OUT_OF_ORDER_DELAY,
    TriggerInterval,
    for_each_batch,
)

log = logging.getLogger(__name__)

SILENCE_SCHEMA: Schema = {
    "sensor_id": "string",
    "last_heard": "timestamp",
    "resumed_at": "timestamp",
}


def stream_silent_sensors(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    patience: timedelta = timedelta(minutes=30),
    disorder: timedelta = NO_OUT_OF_ORDER_DELAY,
) -> StreamingQuery:
    """Record an alarm when a sensor sends no valid reading for longer than ``patience``, and close it on recovery.

    Time is tracked as the maximum ``broker_time`` across all sensors, so a replay gives the same alarms as the live
    run. Raising an alarm is delayed by ``disorder``, and for that long after it ends an out-of-order message can
    still shorten, split or retract it. Messages that arrive later than that are counted in a logged warning.
    """

    def merge_batch(batch: DataFrame, load_id: LoadId) -> None:
        with cached(
            to_spans(
                batch,
                "sensor_id",
                "broker_time",
                patience,
                count("*").alias("n_messages"),
            )
        ) as spans:
            if batch_max_ts := get_max_timestamp(spans, "ended_at"):
                table = _silence_table(batch.sparkSession, path)
                table.revise(
                    load_id,
                    batch_max_ts,
                    lambda open_rows: _compute_silence_periods(
                        open_rows, spans, patience, disorder
                    ),
                )

    heartbeats = (
        decode_timestamped_messages(messages)
        .dropna(subset="sensor_id")
        .select("sensor_id", "broker_time")
    )
    return for_each_batch(heartbeats, merge_batch, checkpoint, interval)


def read_silence_alarms(spark: SparkSession, path: str) -> DataFrame:
    """Read all alarms written by ``stream_silent_sensors``; ``resumed_at`` is null while an alarm is active."""
    return _silence_table(spark, path).read().filter("is_alarm").select(*SILENCE_SCHEMA)


def _compute_silence_periods(
    open_rows: DataFrame, new_spans: DataFrame, patience: timedelta, disorder: timedelta
) -> DataFrame:
    """Return one row per span of sensor activity, from ``heard_from`` to ``last_heard``, with the gap that follows."""
    sensor_window = Window.partitionBy("sensor_id")
    previous_max_ts = open_rows.agg(F.max("last_heard")).scalar()
    existing_spans = open_rows.select(
        "sensor_id",
        coalesce("heard_from", "last_heard").alias("started_at"),
        col("last_heard").alias("ended_at"),
        least(
            "heard_from", "last_heard", shift_timestamp(previous_max_ts, -disorder)
        ).alias("final_until"),
    )
    spans = union_by_name([existing_spans, new_spans])
    watermark_micros = spans.agg(unix_micros(F.max("ended_at"))).scalar() - to_micros(
        disorder
    )
    spans = spans.withColumn(
        "is_too_late",
        (col("ended_at") < F.min("final_until").over(sensor_window)).eqNullSafe(True),
    )
    if n_too_late := spans.filter("is_too_late").agg(F.sum("n_messages")).first()[0]:
        log.warning(
            "%d messages were overtaken by more than the job's disorder and can correct no alarm.",
            n_too_late,
        )
    is_last = col("resumed_at").isNull()
    return (
        merge_spans(spans.filter(~col("is_too_late")), "sensor_id", patience)
        .withColumn(
            "resumed_at", lead("started_at").over(sensor_window.orderBy("started_at"))
        )
        .select(
            "sensor_id",
            col("started_at").alias("heard_from"),
            col("ended_at").alias("last_heard"),
            "resumed_at",
            (
                ~is_last
                | (watermark_micros - unix_micros("ended_at") > to_micros(patience))
            ).alias("is_alarm"),
            (is_last | (unix_micros("resumed_at") > watermark_micros)).alias("is_open"),
        )
    )


def _silence_table(spark: SparkSession, path: str) -> OpenRowsTable:
    return OpenRowsTable(
        spark,
        path,
        {**SILENCE_SCHEMA, "heard_from": "timestamp", "is_alarm": "boolean"},
    )
