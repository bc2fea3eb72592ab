"""Dashboard records, KPIs and alerts derived from the published JSON snapshots.

The input has one row per line of a snapshot file. ``capture_id`` identifies each independent load of the
snapshot folders, so any number of loads can be evaluated in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    unix_micros,
    when,
)

from roadflow.functions.instants import parse_timestamp
from roadflow.functions.json_text import with_json_fields
from roadflow.functions.measures import finite_or_null
from roadflow.operators.events import UNKNOWN_ZONE
from roadflow.schemas import HISTORY_SCHEMAS, HISTORY_TABLE_BY_SNAPSHOT

# Alert message template, formatted with the zone and its congestion event count.
ALERT_FORMAT = "High Congestion detected in **%s**! (%d high occupancy events logged)"


def snapshot_records(lines: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Parse the given snapshot folders into typed records, keeping ``capture_id`` and ``folder``.

    A record is a line containing one JSON object, in a file named ``part-*.json``. Checksums, backups,
    partially copied files and truncated lines are skipped.
    """
    parsed_lines = _parse_snapshot_lines(
        lines.filter(col("folder").isin(*folders)), folders
    )
    return parsed_lines.filter("is_object").drop("is_data", "is_object")


def traffic_intensity_index(zone_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the per-zone mean vehicle counts and truncate to an integer, defaulting to 0."""
    return zone_stats.groupBy(*by).agg(_intensity_index())


def global_avg_speed(road_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted average of the per-road mean speeds, defaulting to 0."""
    return road_stats.groupBy(*by).agg(_mean_of_road_means())


def active_zones(zone_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows in the zone snapshot, including the null zone."""
    return zone_stats.groupBy(*by).agg(F.count("*").alias("active_zones"))


def headline_kpis(lines: DataFrame) -> DataFrame:
    """Compute the three headline KPIs per capture in one pass. A missing folder is treated as empty."""
    is_zone_record = col("is_object") & (col("folder") == "zone_stats")
    return (
        _parse_snapshot_lines(lines, ["zone_stats", "road_stats"])
        .groupBy("capture_id")
        .agg(
            _intensity_index(),
            _mean_of_road_means(),
            count_if(is_zone_record).alias("active_zones"),
        )
    )


def snapshot_health(lines: DataFrame) -> DataFrame:
    """Report, per capture, the data quality issues that the dashboard silently ignores.

    Snapshots are replaced sequentially and not atomically, so a load can see a missing folder, a truncated line, or
    records from different runs. Mixed runs show up as a ``stamp_spread`` of more than a few seconds.
    """
    is_record = col("is_object")
    processing_micros = unix_micros("processing_time")
    missing_flags = [
        count_if(is_record & (col("folder") == folder)) == 0
        for folder in HISTORY_TABLE_BY_SNAPSHOT
    ]
    return (
        _parse_snapshot_lines(lines, list(HISTORY_TABLE_BY_SNAPSHOT))
        .groupBy("capture_id")
        .agg(
            count_if(is_record).alias("n_records"),
            count_if(col("is_data") & ~is_record).alias("n_unreadable"),
            count_if(~col("is_data")).alias("n_foreign"),
            sum(is_missing.cast("int") for is_missing in missing_flags).alias(
                "missing_snapshots"
            ),
            ((F.max(processing_micros) - F.min(processing_micros)) / 1e6).alias(
                "stamp_spread"
            ),
        )
    )


def congestion_alert_feed(congestion_stats: DataFrame) -> DataFrame:
    """Add an alert ``message`` for each congested zone, null if its count is null. No rows means no congestion."""
    count = col("congestion_events")
    message = format_string(ALERT_FORMAT, coalesce("zone", lit(UNKNOWN_ZONE)), count)
    return congestion_stats.withColumn("message", when(count.isNotNull(), message))


def _parse_snapshot_lines(lines: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Parse each line into a row, flagging records with ``is_object``. Fields outside its folder's schema are null."""
    schemas = {
        folder: HISTORY_SCHEMAS[HISTORY_TABLE_BY_SNAPSHOT[folder]] for folder in folders
    }
    fields = {
        name: dtype
        for schema in schemas.values()
        for name, dtype in schema.items()
        if dtype != "timestamp"
    }
    file_name = col("file_name")
    is_data_file = (
        col("folder").isin(*folders)
        & file_name.startswith("part-")
        & file_name.endswith(".json")
    )

    def mask_field_by_folder(name: str) -> Column:
        folders_with_field = [
            folder for folder, schema in schemas.items() if name in schema
        ]
        return when(col("folder").isin(*folders_with_field), col(name)).alias(name)

    masked_lines = lines.withColumn("line", when(is_data_file, col("line")))
    return with_json_fields(
        masked_lines, "line", fields | {"processing_time": "string"}
    ).select(
        "capture_id",
        "folder",
        is_data_file.alias("is_data"),
        "is_object",
        *map(mask_field_by_folder, fields),
        parse_timestamp(col("processing_time")).alias("processing_time"),
    )


def _intensity_index() -> Column:
    total = F.sum(finite_or_null("avg_vehicle_count")).try_cast("bigint")
    return coalesce(total, lit(0)).alias("traffic_intensity_index")


def _mean_of_road_means() -> Column:
    return coalesce(avg(finite_or_null("avg_speed")), lit(0.0)).alias(
        "global_avg_speed"
    )
