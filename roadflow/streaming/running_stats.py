"""All-time statistics updated incrementally from the stream, without rescanning the lake.

The state is one row of totals per key, so it grows with the road network and not with time. That is why
these jobs need no watermark and never drop a late reading.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from roadflow.deployment import Deployment
from roadflow.functions.instants import from_micros
from roadflow.functions.measures import (
    CONGESTION_THRESHOLD,
    TOTALS_SCHEMA,
    mean_from_totals,
    merge_totals_aggs,
    reading_totals_aggs,
)
from roadflow.operators.events import (
    decode_timestamped_messages,
    prepare_event_time_readings,
)
from roadflow.operators.history import RUN_INTERVAL
from roadflow.operators.metrics import aggregate_location_totals
from roadflow.plans.publish import publish_totals
from roadflow.schemas import Schema
from roadflow.session import cached, empty_dataframe, union_by_name
from roadflow.sources import files
from roadflow.sources.loads import LoadId
from roadflow.streaming.runner import EVERY_MINUTE, TriggerInterval, for_each_batch

ZONE_VIEW_SCHEMA: Schema = {
    "zone": "string",
    "n_lake": "bigint",
    "n_live": "bigint",
    "avg_vehicle_count": "double",
    "avg_occupancy_rate": "double",
    "congestion_events": "bigint",
}
_ZONE_TOTALS_SCHEMA: Schema = {"zone": "string", **TOTALS_SCHEMA}


def stream_running_stats(
    messages: DataFrame,
    deployment: Deployment,
    interval: TriggerInterval = RUN_INTERVAL,
) -> StreamingQuery:
    """Publish the same outputs as the batch job on each trigger, computed from running totals.

    Each refresh uses its micro-batch timestamp, which Spark stores in the checkpoint. A batch replayed after
    a restart therefore has the same timestamp, and fills in missing history rows without creating duplicates.
    """

    def publish_batch(totals: DataFrame, _load_id: LoadId) -> None:
        with cached(totals):
            refreshed_at_micros = totals.agg(
                unix_micros(F.max("refreshed_at"))
            ).first()[0]
            if refreshed_at_micros is not None:
                publish_totals(
                    totals,
                    deployment,
                    from_micros(refreshed_at_micros),
                    may_be_replay=True,
                )

    totals = aggregate_location_totals(
        decode_timestamped_messages(messages), deployment.threshold
    )
    timestamped_totals = totals.withColumn("refreshed_at", current_timestamp())
    return for_each_batch(
        timestamped_totals,
        publish_batch,
        f"{deployment.checkpoints}/running-stats",
        interval,
        "complete",
    )


def stream_lake_plus_live(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    interval: TriggerInterval = EVERY_MINUTE,
    *,
    archive: DataFrame,
    cut_over: datetime,
    threshold: float = CONGESTION_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of zone statistics from the lake's ``archive`` before ``cut_over`` and the stream from then on.

    Splitting by event time ensures that readings present in both are counted once. The lake is aggregated only
    on the first start; to change the cut-over, start with a new checkpoint.
    """
    spark = messages.sparkSession
    lake_totals_path = f"{checkpoint}/lake-totals"

    def aggregate_zone_totals(readings: DataFrame) -> DataFrame:
        return readings.groupBy("zone").agg(*reading_totals_aggs(threshold))

    def refresh_view(live: DataFrame, _load_id: LoadId = "") -> None:
        lake = files.read_table(
            live.sparkSession, lake_totals_path, _ZONE_TOTALS_SCHEMA
        )
        combined = union_by_name(
            [
                lake.withColumn("n_live", lit(0)),
                live.withColumn("n_live", col("n_readings")),
            ]
        )
        merged_totals = combined.groupBy("zone").agg(
            F.sum("n_live").alias("n_live"), *merge_totals_aggs()
        )
        view = merged_totals.withColumns(
            {
                "n_lake": col("n_readings") - col("n_live"),
                "avg_vehicle_count": mean_from_totals("vehicle_count"),
                "avg_occupancy_rate": mean_from_totals("occupancy_rate"),
            }
        )
        files.replace_table(view.select(*ZONE_VIEW_SCHEMA), _view_path(path))

    files.write_if_absent(
        aggregate_zone_totals(
            prepare_event_time_readings(archive).filter(col("event_ts") < cut_over)
        ),
        lake_totals_path,
    )
    if not files.exists(spark, _view_path(path)):
        refresh_view(empty_dataframe(spark, _ZONE_TOTALS_SCHEMA))
    live_totals = aggregate_zone_totals(
        decode_timestamped_messages(messages).filter(col("event_ts") >= cut_over)
    )
    return for_each_batch(live_totals, refresh_view, checkpoint, interval, "complete")


def read_zone_view(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``stream_lake_plus_live`` as of its last refresh."""
    return files.read_table(spark, _view_path(path), ZONE_VIEW_SCHEMA)


def _view_path(path: str) -> str:
    return f"{path}/current"
