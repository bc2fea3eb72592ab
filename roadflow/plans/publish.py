"""The main batch job: aggregate the raw lake into the published snapshots and the metric history."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadflow.deployment import Deployment
from roadflow.functions.measures import CONGESTION_THRESHOLD
from roadflow.operators.history import published_row_count
from roadflow.operators.metrics import (
    build_midnight_snapshots,
    aggregate_location_totals,
    build_snapshots_from_totals,
    stamp_processing_time,
)
from roadflow.plans.compaction import scan_lake
from roadflow.schemas import HISTORY_TABLE_BY_SNAPSHOT
from roadflow.session import cached, run_concurrently, materialize, union_by_name
from roadflow.sources.history import HistoryStore
from roadflow.sources.snapshots import sink_json_snapshot, sink_parquet_snapshot

log = logging.getLogger(__name__)

ANALYTICS_SNAPSHOTS = ("zone_stats", "road_stats")


class NothingPublishedError(RuntimeError):
    """Raised when a run found readings but is missing from the history."""


def empty_input_guard(readings: DataFrame) -> bool:
    """Return whether the input is empty. Stops at the first row, regardless of input size."""
    return readings.isEmpty()


def publish_metrics(
    spark: SparkSession, deployment: Deployment, processing_time: datetime | None = None
) -> int:
    """Aggregate the whole lake in one scan, publish it with ``processing_time``, and return the number of readings.

    Compacted data is read from Parquet. An empty or missing lake publishes nothing, leaving previous outputs
    in place. A rerun overwrites the snapshots and appends another run to the history.
    """
    readings = scan_lake(spark, deployment.lake, deployment.compacted)
    return _publish_readings(readings, deployment, processing_time or datetime.now(UTC))


def publish_totals(
    totals: DataFrame,
    deployment: Deployment,
    processing_time: datetime,
    *,
    may_be_replay: bool = False,
) -> None:
    """Write ``totals`` as three JSON and two Parquet snapshots, and append to the three history tables.

    ``totals`` is the cached or stored output of ``aggregate_location_totals``. With ``may_be_replay``, only rows
    that an earlier attempt with the same processing time did not write are appended to the history.
    """
    spark = totals.sparkSession
    history = deployment.history
    append_history = (
        partial(history.append_missing, period=(processing_time, processing_time))
        if may_be_replay
        else history.append
    )

    def write_to_sinks(name: str, df: DataFrame) -> None:
        # Materialize once: floating-point sums depend on order, so the sinks could otherwise differ in the last digit.
        snapshot = materialize(stamp_processing_time(df, processing_time))
        writes = [
            partial(sink_json_snapshot, snapshot, deployment.processed, name),
            partial(append_history, snapshot, HISTORY_TABLE_BY_SNAPSHOT[name]),
        ]
        if name in ANALYTICS_SNAPSHOTS:
            writes.append(
                partial(sink_parquet_snapshot, snapshot, deployment.analytics, name)
            )
        run_concurrently(spark, writes)

    run_concurrently(
        spark,
        (
            partial(write_to_sinks, *snapshot)
            for snapshot in build_snapshots_from_totals(totals).items()
        ),
    )
    log.info("Published the run of %s.", processing_time)


def run_scheduled_cycle(
    spark: SparkSession, deployment: Deployment, processing_time: datetime | None = None
) -> DataFrame:
    """Run one scheduled cycle: check for input data, publish it, and verify the history.

    Returns one row per history table with the number of readings found, its total row count and this run's row count.
    Raises ``NothingPublishedError`` if there was input but the zone history has no rows for this run.
    """
    processing_time = processing_time or datetime.now(UTC)
    readings = scan_lake(spark, deployment.lake, deployment.compacted)
    n_readings = (
        0
        if empty_input_guard(readings)
        else _publish_readings(readings, deployment, processing_time)
    )
    report = materialize(
        union_by_name(
            published_row_count(
                deployment.history.run_sizes(spark, table),
                processing_time,
                col("n_rows"),
            ).select(
                lit(processing_time).alias("processing_time"),
                lit(table).alias("history_table"),
                lit(n_readings).cast("bigint").alias("lake_rows"),
                "*",
            )
            for table in HISTORY_TABLE_BY_SNAPSHOT.values()
        )
    )
    published_counts = dict(report.select("history_table", "n_rows_this_run").collect())
    if n_readings and not published_counts["zone_metrics"]:
        raise NothingPublishedError(
            f"The run at {processing_time} found {n_readings} readings but stored no zone metrics."
        )
    return report


def backfill_history(
    readings: DataFrame, history: HistoryStore, threshold: float = CONGESTION_THRESHOLD
) -> None:
    """Backfill the history as if the job had run every midnight. Existing rows aren't duplicated."""
    run_concurrently(
        readings.sparkSession,
        (
            partial(history.append_missing, df, HISTORY_TABLE_BY_SNAPSHOT[name])
            for name, df in build_midnight_snapshots(readings, threshold).items()
        ),
    )


def _publish_readings(
    readings: DataFrame, deployment: Deployment, processing_time: datetime
) -> int:
    with cached(aggregate_location_totals(readings, deployment.threshold)) as totals:
        n_readings = totals.agg(F.sum("n_readings")).first()[0] or 0
        log.info("Found %d readings in %s.", n_readings, deployment.lake)
        if n_readings:
            publish_totals(totals, deployment, processing_time)
    return n_readings
