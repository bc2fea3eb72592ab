"""Event stream transports. Each yields ``message_id``, ``broker_time`` and the payload as ``value``."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    shiftleft,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from roadflow.functions.instants import from_micros
from roadflow.schemas import MESSAGE_SCHEMA, to_ddl
from roadflow.sources import files

_MESSAGES_PER_FILE = 50_000
# By default a file stream ignores files that are a week older than the newest, such as an archive that is copied in.
_UNLIMITED_FILE_AGE = "3650000d"


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of messages that resumes from the job's checkpointed offsets."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def publish(self, messages: DataFrame) -> None:
        """Publish messages to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyless UTF-8 messages. Requires the ``spark-sql-kafka-0-10`` package.

    ``starting`` sets the starting offsets for a job without a checkpoint: ``earliest`` or ``latest``.
    """

    servers: str
    name: str = "traffic-events"
    starting: str = "earliest"
    max_messages_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.stream_options(spark))
            .load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self._subscription(spark)).load()
        )

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select("value").write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def stream_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the options for the Kafka streaming source."""
        options = self._subscription(spark) | {"startingOffsets": self.starting}
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def _subscription(self, spark: SparkSession) -> dict[str, str]:
        # Spark splits offset ranges to reach this many tasks, so a hot partition isn't parsed by a single core.
        min_partitions = str(spark.sparkContext.defaultParallelism)
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "minPartitions": min_partitions,
        }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID packs offset and partition, so it is unique and sorts by offset."""
    return records_df.select(
        (shiftleft("offset", 16) + col("partition")).alias("message_id"),
        col("timestamp").alias("broker_time"),
        col("value").cast("string"),
    )


@dataclass(frozen=True)
class DropFolder:
    """A directory of text files with one message per line, for sites without a broker.

    A message's arrival time is its file's modification time, and its ID is a hash of the file name and line number.
    A stream must read each file whole to number its lines, so keep file sizes to megabytes, not gigabytes.
    """

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            _file_stream_reader(spark, self.max_files_per_batch).text(
                self.path, wholetext=True
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(spark.read.text(self.path, wholetext=True))

    def publish(self, messages: DataFrame) -> None:
        files.with_isolated_append(messages.select("value").write).option(
            "maxRecordsPerFile", _MESSAGES_PER_FILE
        ).text(self.path)

    @staticmethod
    def _as_messages(text_df: DataFrame) -> DataFrame:
        text_without_bom = ltrim("value", lit("\ufeff"))
        lines = regexp_extract_all(text_without_bom, lit(r"(?!\z)([^\r\n]*+)\r?\n?"))
        file_name = col("_metadata.file_name")
        modified_at = col("_metadata.file_modification_time")
        return text_df.select(
            file_name,
            modified_at.alias("broker_time"),
            posexplode(lines).alias("index", "value"),
        ).select(
            xxhash64("file_name", "index").alias("message_id"), "broker_time", "value"
        )


@dataclass(frozen=True)
class MessageLog:
    """A topic archived as Parquet. Broker IDs and timestamps are preserved, or generated if the columns are absent."""

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = _file_stream_reader(spark, self.max_files_per_batch).schema(
            to_ddl(MESSAGE_SCHEMA)
        )
        if files.is_file(spark, self.path):
            # The file stream source rejects a single file path, but accepts a glob that matches only that file.
            parent_dir, separator, file_name = self.path.rpartition("/")
            return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
        return reader.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        if "message_id" not in messages.columns:
            existing_df = files.read_table(
                messages.sparkSession, self.path, MESSAGE_SCHEMA
            )
            next_id = existing_df.agg(F.max("message_id") + 1).first()[0] or 0
            messages = messages.withColumn(
                "message_id", monotonically_increasing_id() + next_id
            )
        if "broker_time" not in messages.columns:
            messages = messages.withColumn("broker_time", current_timestamp())
        files.with_isolated_append(messages.select(*MESSAGE_SCHEMA).write).parquet(
            self.path
        )


def open_topic(
    address: str, starting_offsets: str = "earliest", batch_size: int | None = None
) -> Topic:
    """Return the topic at ``kafka://<servers>/<name>``, ``log:<Parquet path>`` or a drop folder path.

    ``batch_size`` limits each micro-batch, in messages for Kafka and in files otherwise. Any excess is deferred to
    the next batch. File sources are unordered, so only Kafka can start from the latest offset.
    """
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(
            servers, name or KafkaTopic.name, starting_offsets, batch_size
        )
    if starting_offsets != "earliest":
        raise ValueError(
            f"Only a Kafka topic can start at the {starting_offsets} message, and {address} is none."
        )
    if address.startswith("log:"):
        return MessageLog(address.removeprefix("log:"), batch_size)
    return DropFolder(address, batch_size)


def split_by_arrival(messages: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split messages into consecutive ``broker_time`` ranges so they can be replayed in arrival order."""
    arrival_time = col("broker_time")
    min_micros, max_micros = messages.agg(
        unix_micros(F.min(arrival_time)), unix_micros(F.max(arrival_time))
    ).first()
    if min_micros is None:
        return [messages]
    boundaries = [
        from_micros(min_micros + (max_micros + 1 - min_micros) * i // num_splits)
        for i in range(num_splits + 1)
    ]
    return [
        messages.filter((arrival_time >= start) & (arrival_time < end))
        for start, end in pairwise(boundaries)
    ]


def _file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
