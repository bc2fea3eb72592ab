"""Queries covering the ingestion of sensor messages into the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.deployment import Deployment
from roadflow.functions.json_text import field_count
from roadflow.operators import events, ingest_audit
from roadflow.plans.analytics_tables import write_validated_messages
from roadflow.schemas import MESSAGE_SCHEMA, READING_SCHEMA
from roadflow.session import new_workspace
from roadflow.sources.exports import export_path, read_export
from roadflow.sources.files import read_table
from roadflow.sources.lake import read_readings_with_partitions
from roadflow.sources.topics import DropFolder, MessageLog
from roadflow.streaming import ingest
from roadflow.streaming.runner import AVAILABLE_NOW, append_to_table


def source_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic as a stream from its earliest message, and return all received messages."""
    root = new_workspace(spark, "consume")
    messages = MessageLog(export_path(data_dir, "traffic_messages")).stream(spark)
    append_to_table(
        messages, f"{root}/received", f"{root}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return read_table(spark, f"{root}/received", MESSAGE_SCHEMA)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into a typed reading, flagging whether its payload is a JSON object."""
    messages = read_export(spark, data_dir, "traffic_messages")
    return events.decode_events(messages).select(
        "message_id", "is_object", *READING_SCHEMA
    )


def reject_bad_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages as readings, and return the quarantined messages with their rejection reason."""
    root = new_workspace(spark, "validate")
    messages = read_export(spark, data_dir, "traffic_messages")
    _, rejected = write_validated_messages(
        messages, f"{root}/analytics", f"{root}/quarantine"
    )
    return rejected.select("message_id", "reason", "value")


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message as a single line, with its date and zone partition keys."""
    return events.partition_keys(
        events.decode_timestamped_messages(
            read_export(spark, data_dir, "traffic_messages")
        )
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty lake, and return the ingested readings with their partitions and field counts."""
    deployment = Deployment.under(new_workspace(spark, "ingest"))
    messages = MessageLog(export_path(data_dir, "traffic_messages")).stream(spark)
    ingest.stream_ingest(messages, deployment, AVAILABLE_NOW).awaitTermination()
    readings = read_readings_with_partitions(spark, deployment.lake)
    return readings.withColumn("n_fields", field_count(col("line"))).drop("line")


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every archived reading as a message in the sensors' wire format."""
    return events.encode_events(read_export(spark, data_dir, "sensor_readings"))


def sink_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the topic's valid messages to a drop folder, and read them back as a consumer."""
    target = DropFolder(new_workspace(spark, "forward"))
    target.publish(partition_keys(spark, data_dir))
    return target.read(spark).select("value")


def replay_readings_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived readings in the wire format, then read back and decode the messages as a consumer."""
    target = DropFolder(new_workspace(spark, "replay"))
    target.publish(encode_events(spark, data_dir))
    return events.decode_events(target.read(spark)).select("value", *READING_SCHEMA)


def topic_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake against the topic, reporting missing and duplicate readings per sensor and date."""
    messages, lines = (
        read_export(spark, data_dir, table)
        for table in ("traffic_messages", "lake_lines")
    )
    return ingest_audit.topic_lake_reconciliation(messages, lines)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payload field and JSON type seen on the topic, including those that the fixed schema drops."""
    return ingest_audit.payload_schema_drift(
        read_export(spark, data_dir, "traffic_messages")
    )


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and arrival on the topic, per zone and day."""
    return ingest_audit.ingest_lag_report(
        read_export(spark, data_dir, "traffic_messages")
    )
