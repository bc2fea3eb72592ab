"""Gap-based sessionization of events using pre-aggregated time spans."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from roadflow.functions.instants import to_micros, micros_between, time_bucket_index


def to_spans(
    events_df: DataFrame,
    key_col: str,
    time_col: str,
    max_gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events into one span (``started_at`` to ``ended_at``) per key and time bucket of width ``max_gap``.

    Events in the same bucket always belong to the same session, so ``merge_spans`` can use the spans instead of
    raw events. This limits even a hot key to one row per time bucket.
    """
    buckets = events_df.groupBy(
        key_col, time_bucket_index(time_col, max_gap).alias("_slot")
    )
    return buckets.agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *aggregates
    ).drop("_slot")


def merge_spans(
    spans_df: DataFrame, key_col: str, max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(key_col).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = micros_between(max_previous_end, "started_at") <= to_micros(
        max_gap
    )
    return (
        spans_df.withColumn("_starts", when(continues_session, 0).otherwise(1))
        .withColumn("_chain", F.sum("_starts").over(window))
        .groupBy(key_col, "_chain")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggregates
        )
        .drop("_chain")
    )
