"""Streaming ingestion from the topic into the raw lake."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from roadflow.deployment import Deployment
from roadflow.operators.events import partition_keys, validate_messages
from roadflow.schemas import MESSAGE_SCHEMA, Schema
from roadflow.session import cached
from roadflow.sources import files
from roadflow.sources.lake import sink_raw_lake
from roadflow.sources.loads import LoadId, append_load
from roadflow.streaming.runner import TriggerInterval, for_each_batch

FLUSH_INTERVAL = timedelta(seconds=10)
REJECTED_MESSAGE_SCHEMA: Schema = {**MESSAGE_SCHEMA, "reason": "string"}


def stream_ingest(
    messages: DataFrame,
    deployment: Deployment,
    interval: TriggerInterval = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Write each valid message to the lake as one line, and quarantine the rest with their payload and a reason.

    Duplicate and late messages are kept. The topic is read and parsed once for both outputs, and both writes are
    idempotent if a micro-batch is replayed after a restart. Each batch's progress report includes its total and
    rejected message counts in the ``ingest`` observed metrics.
    """

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        is_valid = col("reason").isNull()
        with cached(batch_df):
            sink_raw_lake(
                partition_keys(batch_df.filter(is_valid)), deployment.lake, load
            )
            rejected_df = (
                batch_df.filter(~is_valid)
                .select(*REJECTED_MESSAGE_SCHEMA)
                .hint("rebalance")
            )
            append_load(rejected_df, _quarantine_path(deployment), load)

    validated_df = validate_messages(messages).select(
        *REJECTED_MESSAGE_SCHEMA, "zone", "event_time"
    )
    observed_df = validated_df.observe(
        "ingest", count("*").alias("n_messages"), count("reason").alias("n_rejected")
    )
    return for_each_batch(
        observed_df, process_batch, f"{deployment.checkpoints}/ingest", interval
    )


def read_rejected_messages(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Read all messages quarantined during ingestion."""
    return files.read_table(
        spark, _quarantine_path(deployment), REJECTED_MESSAGE_SCHEMA
    )


def _quarantine_path(deployment: Deployment) -> str:
    return f"{deployment.quarantine}/messages"
