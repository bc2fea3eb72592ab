"""CLI command handlers. Each handler's docstring is also its help text."""

import os
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.deployment import Deployment
from roadflow.operators import dashboard, events, ingest_audit, panels
from roadflow.plans import (
    compaction,
    end_to_end,
    incremental,
    lake_upkeep,
    publish,
    serving_tables,
)
from roadflow.plans.export import export_tables
from roadflow.queries.catalog import all_queries
from roadflow.schemas import READING_SCHEMA, to_ddl
from roadflow.sources.history import JdbcHistory
from roadflow.sources.lake import read_lake_lines
from roadflow.sources.snapshots import scan_processed_json
from roadflow.sources.topics import Topic, open_topic
from roadflow.streaming import (
    dedupe,
    forecasts,
    ingest,
    jams,
    road_alerts,
    running_stats,
    silence,
    zone_windows,
)
from roadflow.streaming.runner import AVAILABLE_NOW

# Read credentials from environment variables to keep them out of process listings and shell history.
_JDBC_VARIABLES = {"user": "ROADFLOW_JDBC_USER", "password": "ROADFLOW_JDBC_PASSWORD"}
LOCATIONS = ("lake", "quarantine", "processed", "analytics", "checkpoints")

PANELS = {
    "recent": ("zone_metrics", panels.zone_traffic_recent),
    "timeline": ("zone_metrics", panels.zone_traffic_timeline),
    "speed": ("road_metrics", panels.avg_speed_in_range),
    "congestion": ("congestion_alerts", panels.congestion_totals_in_range),
}
SERVING_TABLES = {
    "all-time-stats": serving_tables.AllTimeStats,
    "daily-figures": serving_tables.DailyZoneFigures,
    "sensor-state": lambda spark, path, _threshold: serving_tables.SensorState(
        spark, path
    ),
    "current-roads": lambda spark, path, _threshold: serving_tables.CurrentRoadMetrics(
        spark, path
    ),
}
# Streaming jobs and the arguments each takes in addition to its input stream, output path and checkpoint.
LIVE_JOBS = {
    "zone-volume": (zone_windows.stream_zone_volume, []),
    "congestion-alerts": (zone_windows.stream_congestion_alerts, ["threshold"]),
    "dedupe": (dedupe.stream_dedupe_readings, []),
    "jams": (jams.stream_congestion_sessions, ["threshold"]),
    "silent-sensors": (silence.stream_silent_sensors, []),
    "slowdowns": (road_alerts.stream_slowdown_vs_baseline, ["archive"]),
    "confirmed-congestion": (road_alerts.stream_confirmed_congestion, ["threshold"]),
    "lake-plus-live": (
        running_stats.stream_lake_plus_live,
        ["archive", "cut_over", "threshold"],
    ),
    "forecasts": (forecasts.stream_forecast_refresh, ["archive", "cut_over"]),
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp argument, assuming UTC if it has no offset."""
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is not an ISO 8601 date or time") from None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE argument into a (name, value) tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest messages from the topic into the raw lake and quarantine invalid ones."""
    ingest.stream_ingest(
        _stream_messages(spark, args), _build_deployment(args), **_interval_kwargs(args)
    ).awaitTermination()


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the raw lake into metrics, overwrite the snapshots and append to the history tables."""
    publish.publish_metrics(spark, _build_deployment(args), args.at)


def run_publish_incrementally(spark: SparkSession, args: Namespace) -> None:
    """Publish metrics incrementally from stored totals, reading only files added since the last run."""
    incremental.publish_incrementally(
        spark, _build_deployment(args), args.at or datetime.now(UTC)
    )


def run_scheduled_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the lake, publish metrics, and fail if no history rows were added."""
    return publish.run_scheduled_cycle(spark, _build_deployment(args), args.at)


def run_running_stats(spark: SparkSession, args: Namespace) -> None:
    """Update the snapshots and history tables by streaming from the topic."""
    query = running_stats.stream_running_stats(
        _stream_messages(spark, args), _build_deployment(args), **_interval_kwargs(args)
    )
    query.awaitTermination()


def run_chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest available messages, publish, and report the dashboard metrics."""
    return end_to_end.run_topic_to_dashboard(
        spark, _open_topic(args), _build_deployment(args), args.at
    )


def run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report summary metrics from the published snapshots."""
    return end_to_end.compute_dashboard_metrics(
        spark, _build_deployment(args).processed
    )


def run_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report one alert per zone in the published congestion snapshot."""
    return dashboard.congestion_alert_feed(
        scan_processed_json(
            spark, _build_deployment(args).processed, "congestion_stats"
        )
    )


def run_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a dashboard panel query over the history from --start to --end, inclusive."""
    table, panel = PANELS[args.name]
    return panel(
        _build_deployment(args).history.read(spark, table, (args.start, args.end)),
        args.start,
        args.end,
    )


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of readings to the topic in the sensors' wire format."""
    _open_topic(args).publish(events.encode_events(_load_readings(spark, args)))


def run_backfill_lake(spark: SparkSession, args: Namespace) -> None:
    """Backfill the raw lake from a table of readings."""
    deployment = _build_deployment(args)
    lake_upkeep.backfill_lake(
        _load_readings(spark, args),
        deployment.lake,
        f"{deployment.quarantine}/readings",
        args.load,
    )


def run_backfill_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill the history tables as if metrics had been published daily at midnight."""
    publish.backfill_history(
        _load_readings(spark, args), _build_deployment(args).history, args.threshold
    )


def run_inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report file counts, row counts and freshness per lake partition."""
    return ingest_audit.lake_inventory(_load_lake_lines(spark, args))


def run_compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the raw lake into typed Parquet in ANALYTICS/readings."""
    deployment = _build_deployment(args)
    return compaction.compact_lake(
        _load_lake_lines(spark, args),
        deployment.compacted,
        f"{deployment.quarantine}/lines",
    )


def run_repair_lake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Re-ingest readings missing from the lake. Ingestion must have caught up to --until."""
    ingested_df = _open_topic(args).read(spark).filter(col("broker_time") < args.until)
    return lake_upkeep.repair_lake(ingested_df, _build_deployment(args).lake)


def run_merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge data added since the last load into the serving table ANALYTICS/TABLE."""
    deployment = _build_deployment(args)
    table = SERVING_TABLES[args.table](
        spark, f"{deployment.analytics}/{args.table}", args.threshold
    )
    if isinstance(table, serving_tables.CurrentRoadMetrics):
        incremental.merge_new_history_runs(spark, table, deployment.history)
    else:
        incremental.merge_new_lake_files(spark, table, deployment.lake)
    return table.read()


def run_live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that writes to ANALYTICS/JOB."""
    deployment, (job, arg_names) = _build_deployment(args), LIVE_JOBS[args.job]
    if "cut_over" in arg_names and not args.cut_over:
        raise SystemExit(f"{args.job} needs --cut-over.")
    extra_kwargs = {
        name: _load_readings(spark, args) if name == "archive" else getattr(args, name)
        for name in arg_names
    }
    path = f"{deployment.analytics}/{args.job}"
    checkpoint = f"{deployment.checkpoints}/{args.job}"
    options = _interval_kwargs(args) | extra_kwargs | _options(job, args)
    job(_stream_messages(spark, args), path, checkpoint, **options).awaitTermination()


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the topic, lake, snapshots and history as Parquet tables for querying."""
    export_tables(spark, _open_topic(args), _build_deployment(args), args.data_dir)


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of exported tables."""
    query = all_queries()[args.name]
    return query(spark, args.data_dir, **_options(query, args))


def _options(function: Callable, args: Namespace) -> dict:
    """Parse the ``--set`` options, inferring each type from the default of the matching keyword-only parameter."""
    defaults = function.__kwdefaults__ or {}
    options = {}
    for name, text in args.set:
        if name not in defaults:
            raise SystemExit(
                f"{function.__name__} has no option {name}; it has: {', '.join(defaults) or 'none'}."
            )
        try:
            options[name] = _parse_as_default_type(defaults[name], text)
        except (ArgumentTypeError, ValueError) as error:
            raise SystemExit(f"Option {name}: {error}") from None
    return options


def _build_deployment(args: Namespace) -> Deployment:
    overrides = {name: getattr(args, name) for name in LOCATIONS if getattr(args, name)}
    if args.jdbc_url:
        credentials = {
            option: os.environ[name]
            for option, name in _JDBC_VARIABLES.items()
            if name in os.environ
        }
        overrides["history"] = JdbcHistory(
            args.jdbc_url, credentials | dict(args.jdbc_option)
        )
    return Deployment.under(args.root, threshold=args.threshold, **overrides)


def _open_topic(args: Namespace) -> Topic:
    try:
        return open_topic(args.topic, args.starting, args.batch_size)
    except ValueError as error:
        raise SystemExit(str(error)) from None


def _stream_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic(args).stream(spark)


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.readings:
        return (
            spark.read.schema(to_ddl(READING_SCHEMA))
            .parquet(args.readings)
            .select(*READING_SCHEMA)
        )
    deployment = _build_deployment(args)
    return compaction.scan_lake(spark, deployment.lake, deployment.compacted)


def _load_lake_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    lake_path = _build_deployment(args).lake
    return read_lake_lines(
        spark, f"{lake_path}/date={args.date}" if args.date else lake_path
    )


def _interval_kwargs(args: Namespace) -> dict:
    """Return the trigger ``interval`` keyword argument, or an empty dict to use the job's default."""
    if args.once:
        return {"interval": AVAILABLE_NOW}
    return (
        {} if args.interval is None else {"interval": timedelta(seconds=args.interval)}
    )


def _parse_as_default_type(default: object, text: str) -> object:
    match default:
        case datetime():
            return instant(text)
        case timedelta():
            return timedelta(seconds=float(text))
        case tuple():
            start, end = text.split("/")
            return instant(start), instant(end)
    return type(default)(text)
