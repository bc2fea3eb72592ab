"""Queries that read, backfill and maintain the raw lake, and incrementally load the tables derived from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from roadflow.operators import ingest_audit
from roadflow.operators.events import parse_lake_readings
from roadflow.plans import publish
from roadflow.plans.compaction import compact_lake
from roadflow.plans.lake_upkeep import backfill_lake, repair_lake, restore_lake
from roadflow.plans.serving_tables import AllTimeStats, DailyZoneFigures
from roadflow.session import new_workspace
from roadflow.sources import lake
from roadflow.sources.exports import read_export


def scan_raw_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the lake's files and read them as typed readings."""
    path = new_workspace(spark, "lake")
    restore_lake(read_export(spark, data_dir, "lake_lines"), path, "restored")
    return lake.scan_raw_lake(spark, path)


def sink_raw_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty lake from the archive, then read it back and summarize each partition."""
    root = new_workspace(spark, "backfill")
    backfill_lake(
        read_export(spark, data_dir, "sensor_readings"),
        f"{root}/lake",
        f"{root}/quarantine",
        "archive",
    )
    return (
        lake.read_readings_with_partitions(spark, f"{root}/lake")
        .groupBy("lake_date", "lake_zone")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("zone").isNull()).alias("n_null_zone"),
            F.sum("vehicle_count").alias("total_vehicles"),
        )
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file count, row count, size in bytes and freshness of each lake partition."""
    return ingest_audit.lake_inventory(read_export(spark, data_dir, "lake_lines"))


def duplicate_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lake files, which are double-counted in every statistic."""
    return ingest_audit.duplicate_lake_files(read_export(spark, data_dir, "lake_lines"))


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the reading count and whether the batch job would skip the lake as empty."""
    readings = parse_lake_readings(read_export(spark, data_dir, "lake_lines"))
    is_empty = publish.empty_input_guard(readings)
    return readings.agg(lit(is_empty).alias("is_empty"), count("*").alias("n_readings"))


def lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the lake, backfill missing readings from the topic, and read them back from the new files."""
    path = new_workspace(spark, "lake")
    restore_lake(read_export(spark, data_dir, "lake_lines"), path, "restored")
    return repair_lake(read_export(spark, data_dir, "traffic_messages"), path)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's small JSON files into fewer Parquet files and return a per-partition report."""
    root = new_workspace(spark, "compaction")
    return compact_lake(
        read_export(spark, data_dir, "lake_lines"),
        f"{root}/readings",
        f"{root}/quarantine",
    )


def incremental_stats_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    second_from: datetime = datetime(2024, 1, 24, tzinfo=UTC),
    third_from: datetime = datetime(2024, 1, 27, tzinfo=UTC),
) -> DataFrame:
    """Merge three batches, split by ingestion time, into all-time statistics. The second is retried idempotently."""
    lines = read_export(spark, data_dir, "lake_lines")
    landed_at = col("landed_at")
    batch_filters = {
        1: landed_at < second_from,
        2: (landed_at >= second_from) & (landed_at < third_from),
        3: landed_at >= third_from,
    }
    stats = AllTimeStats(spark, new_workspace(spark, "all-time-stats"))
    for batch_id in (1, 2, 2, 3):
        stats.merge(
            batch_id, parse_lake_readings(lines.filter(batch_filters[batch_id]))
        )
    return stats.read()


def late_data_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    published_at: datetime = datetime(2024, 1, 26, tzinfo=UTC),
) -> DataFrame:
    """Build daily zone metrics from data ingested before ``published_at``, then restate them with late data."""
    lines = read_export(spark, data_dir, "lake_lines")
    is_late = col("landed_at") >= published_at
    daily_metrics = DailyZoneFigures(spark, new_workspace(spark, "daily-figures"))
    daily_metrics.merge(1, parse_lake_readings(lines.filter(~is_late)))
    daily_metrics.merge(2, parse_lake_readings(lines.filter(is_late)))
    return daily_metrics.read()
