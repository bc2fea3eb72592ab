"""Access to exported tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import (
    HISTORY_SCHEMAS,
    LAKE_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    SNAPSHOT_LINE_SCHEMA,
    to_ddl,
)

EXPORT_SCHEMAS = {
    "sensor_readings": READING_SCHEMA,
    "traffic_messages": MESSAGE_SCHEMA,
    "lake_lines": LAKE_LINE_SCHEMA,
    "snapshot_lines": SNAPSHOT_LINE_SCHEMA,
    **HISTORY_SCHEMAS,
}


def export_path(data_dir: str, table: str) -> str:
    """Return the path of a table in an export directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(to_ddl(EXPORT_SCHEMAS[table])).parquet(
        export_path(data_dir, table)
    )
