"""Run the end-to-end pipeline in one call: topic, raw lake, published snapshots, dashboard metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadflow.deployment import Deployment
from roadflow.operators import dashboard
from roadflow.plans.publish import publish_metrics
from roadflow.session import union_by_name
from roadflow.sources.snapshots import scan_snapshots
from roadflow.sources.topics import Topic
from roadflow.streaming.ingest import read_rejected_messages, stream_ingest
from roadflow.streaming.runner import AVAILABLE_NOW


def compute_dashboard_metrics(spark: SparkSession, processed_path: str) -> DataFrame:
    """Return one row with the headline KPIs and the alert count, computed from the current JSON snapshots."""
    snapshots = scan_snapshots(spark, processed_path)
    metrics = union_by_name(
        [
            dashboard.traffic_intensity_index(snapshots["zone_stats"]),
            dashboard.global_avg_speed(snapshots["road_stats"]),
            dashboard.active_zones(snapshots["zone_stats"]),
            snapshots["congestion_stats"].agg(F.count("*").alias("n_alerts")),
        ]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def run_topic_to_dashboard(
    spark: SparkSession,
    topic: Topic,
    deployment: Deployment,
    processing_time: datetime | None = None,
) -> DataFrame:
    """Ingest new messages, publish the metrics, and return the dashboard metrics as one row.

    The row also includes message counts, measured at their destination: the lake or quarantine.
    """
    stream_ingest(topic.stream(spark), deployment, AVAILABLE_NOW).awaitTermination()
    n_landed = publish_metrics(spark, deployment, processing_time)
    n_rejected = read_rejected_messages(spark, deployment).count()
    counts = {
        "n_messages": n_landed + n_rejected,
        "n_landed": n_landed,
        "n_rejected": n_rejected,
    }
    return compute_dashboard_metrics(spark, deployment.processed).select(
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()), "*"
    )
