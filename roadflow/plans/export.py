"""Export a deployment's data as typed Parquet, so analyses can run without touching the live system."""

from pyspark.sql import SparkSession

from roadflow.deployment import Deployment
from roadflow.schemas import HISTORY_SCHEMAS, HISTORY_TABLE_BY_SNAPSHOT
from roadflow.session import union_by_name
from roadflow.sources.exports import export_path
from roadflow.sources.lake import read_lake_lines, scan_raw_lake
from roadflow.sources.snapshots import read_snapshot_lines
from roadflow.sources.topics import Topic


def export_tables(
    spark: SparkSession, topic: Topic, deployment: Deployment, data_dir: str
) -> None:
    """Write the seven tables that the built-in queries read. Fails rather than overwriting an existing export."""
    tables = {
        "traffic_messages": topic.read(spark),
        "lake_lines": read_lake_lines(spark, deployment.lake),
        "sensor_readings": scan_raw_lake(spark, deployment.lake),
        "snapshot_lines": union_by_name(
            read_snapshot_lines(spark, deployment.processed, name)
            for name in HISTORY_TABLE_BY_SNAPSHOT
        ),
        **{table: deployment.history.read(spark, table) for table in HISTORY_SCHEMAS},
    }
    for table, df in tables.items():
        df.write.parquet(export_path(data_dir, table))
