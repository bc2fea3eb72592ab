"""Streaming sessionization of congested readings per road, across all of the road's sensors."""

import json
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.instants import DAY, shift_timestamp, time_bucket_index, utc_day
from roadflow.functions.measures import CONGESTION_THRESHOLD, is_congested
from roadflow.operators.events import decode_timestamped_messages
from roadflow.scaling.spans import merge_spans, to_spans
from roadflow.schemas import Schema
from roadflow.session import cached, union_by_name
from roadflow.sources import files
from roadflow.sources.loads import LoadId
from roadflow.sources.merge_table import MergeTable
from roadflow.streaming.runner import EVERY_MINUTE, TriggerInterval, for_each_batch

CONGESTION_SESSION_SCHEMA: Schema = {
    "road_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "n_readings": "bigint",
    "peak_occupancy": "double",
}
_OVERNIGHT_INDEX_FILE = "overnight.json"


def stream_congestion_sessions(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    max_gap: timedelta = timedelta(minutes=15),
    threshold: float = CONGESTION_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of congestion sessions: runs of a road's congested readings at most ``max_gap`` apart.

    Lateness is unbounded and a late reading can merge two old sessions, so Spark's session windows would have to keep
    every session in state. Sessions are instead stored partitioned by start day. Each micro-batch reads and merges
    only the partitions it can affect, using a small index of overnight sessions to find them.
    """
    peak_occupancy = F.max("peak_occupancy").alias("peak_occupancy")

    def merge_sessions(spans_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        total_readings = F.sum("n_readings").alias("n_readings")
        sessions_df = merge_spans(
            union_by_name([existing_df.select(*CONGESTION_SESSION_SCHEMA), spans_df]),
            "road_id",
            max_gap,
            total_readings,
            peak_occupancy,
        )
        return sessions_df.withColumns(
            {"start_day": utc_day("started_at"), "end_day": utc_day("ended_at")}
        )

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        table = _congestion_session_table(batch_df.sparkSession, path)
        with cached(
            to_spans(
                batch_df,
                "road_id",
                "event_ts",
                max_gap,
                count("*").alias("n_readings"),
                peak_occupancy,
            )
        ) as spans_df:
            if not (candidate_days := _find_candidate_days(spans_df, max_gap)):
                return
            overnight_index = _read_overnight_index(table)
            overlapping_partitions = {
                day
                for day, (start_day, end_day) in overnight_index.items()
                if any(
                    start_day < epoch_day <= end_day
                    for epoch_day in candidate_days.values()
                )
            }
            affected_partitions = sorted({*candidate_days, *overlapping_partitions})
            table.merge(load, partial(merge_sessions, spans_df), affected_partitions)
        overnight_index |= _build_overnight_index(
            table.read_partitions(affected_partitions)
        )
        files.write_note(
            table.spark, f"{path}/{_OVERNIGHT_INDEX_FILE}", json.dumps(overnight_index)
        )

    congested_df = decode_timestamped_messages(messages).filter(
        col("road_id").isNotNull() & is_congested(threshold)
    )
    readings_df = congested_df.select(
        "road_id", "event_ts", col("occupancy_rate").alias("peak_occupancy")
    )
    return for_each_batch(readings_df, process_batch, checkpoint, interval)


def read_congestion_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read all sessions written by ``stream_congestion_sessions``, including ongoing ones."""
    return (
        _congestion_session_table(spark, path).read().select(*CONGESTION_SESSION_SCHEMA)
    )


def _find_candidate_days(spans_df: DataFrame, max_gap: timedelta) -> dict[str, int]:
    """Return the dates whose sessions could merge with the spans, each mapped to its epoch day."""
    start_day = time_bucket_index(shift_timestamp("started_at", -max_gap), DAY)
    end_day = time_bucket_index(shift_timestamp("ended_at", max_gap), DAY)
    days_df = spans_df.select(
        explode(sequence(start_day, end_day)).alias("day")
    ).distinct()
    return dict(
        days_df.select(
            date_from_unix_date(col("day").cast("int")).cast("string"), "day"
        ).collect()
    )


def _read_overnight_index(table: MergeTable) -> dict[str, list[int]]:
    """Read the overnight index, rebuilding it with a full table scan only if its file is missing or truncated."""
    if index_json := files.read_marker(
        table.spark, f"{table.path}/{_OVERNIGHT_INDEX_FILE}"
    ):
        return json.loads(index_json)
    table.recover()
    return _build_overnight_index(table.read())


def _build_overnight_index(sessions_df: DataFrame) -> dict[str, list[int]]:
    """Map each start date that has an overnight session to ``[start day, latest end day]``, in epoch days."""
    day_ranges_df = (
        sessions_df.filter(col("end_day") > col("start_day"))
        .groupBy("start_day")
        .agg(F.max("end_day").alias("last"))
    )
    index_df = day_ranges_df.select(
        col("start_day").cast("string"),
        array(unix_date("start_day"), unix_date("last")),
    )
    return dict(index_df.collect())


def _congestion_session_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(
        spark,
        path,
        {**CONGESTION_SESSION_SCHEMA, "end_day": "date", "start_day": "date"},
        partition_by="start_day",
    )
