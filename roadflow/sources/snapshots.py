"""Published snapshots: JSON for the dashboard and Parquet for analysts, both overwritten on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadflow.operators.dashboard import snapshot_records
from roadflow.schemas import HISTORY_TABLE_BY_SNAPSHOT, SNAPSHOT_LINE_SCHEMA
from roadflow.session import empty_dataframe
from roadflow.sources import files

# Spark truncates JSON timestamps to milliseconds by default, which would make them differ from the other outputs.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def sink_json_snapshot(snapshot: DataFrame, root: str, name: str) -> None:
    """Overwrite the JSON snapshot ``name``."""
    snapshot.write.mode("overwrite").options(**_TIMESTAMP_OPTIONS).json(
        f"{root}/{name}"
    )


def sink_parquet_snapshot(snapshot: DataFrame, root: str, name: str) -> None:
    """Overwrite the Parquet snapshot ``name``."""
    snapshot.write.mode("overwrite").parquet(f"{root}/{name}")


def read_snapshot_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the lines of a JSON snapshot's current data files with ``capture_id`` 0, or no rows if it is missing."""
    snapshot_dir = f"{root}/{name}"
    if not files.exists(spark, snapshot_dir):
        return empty_dataframe(spark, SNAPSHOT_LINE_SCHEMA)
    return spark.read.text(
        snapshot_dir, lineSep="\n", pathGlobFilter="part-*.json"
    ).select(
        lit(0).cast("bigint").alias("capture_id"),
        lit(name).alias("folder"),
        "_metadata.file_name",
        col("value").alias("line"),
    )


def scan_processed_json(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a JSON snapshot as a typed DataFrame (empty if missing), skipping unrelated files and malformed lines."""
    return snapshot_records(read_snapshot_lines(spark, root, name), [name]).drop(
        "capture_id", "folder"
    )


def scan_snapshots(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Return all three JSON snapshots, keyed by name."""
    return {
        name: scan_processed_json(spark, root, name)
        for name in HISTORY_TABLE_BY_SNAPSHOT
    }
