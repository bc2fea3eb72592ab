"""Helpers to start streaming queries and assign load IDs to micro-batches for exactly-once writes."""

import logging
import uuid
from collections.abc import Callable
from datetime import timedelta
from threading import Lock
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from roadflow.functions.instants import format_interval
from roadflow.sources import files
from roadflow.sources.loads import LoadId, MicroBatch

log = logging.getLogger(__name__)

# How often a job triggers a micro-batch. ``AVAILABLE_NOW`` processes all available data and then stops.
TriggerInterval = timedelta | None
AVAILABLE_NOW: TriggerInterval = None
EVERY_MINUTE: TriggerInterval = timedelta(minutes=1)

# A job's ``disorder`` is how far a message's ``broker_time`` may lag behind that of one already processed, e.g. when
# a topic's partitions are consumed at different rates. The job delays finalizing rows and evicting state by that long.
NO_OUT_OF_ORDER_DELAY = timedelta(0)


class _DroppedRowsListener(StreamingQueryListener):
    sessions: WeakSet = WeakSet()
    lock = Lock()

    def onQueryProgress(self, event) -> None:
        if n_dropped := sum(
            operator.numRowsDroppedByWatermark
            for operator in event.progress.stateOperators
        ):
            message = "Stream %s dropped %d rows or partial sums that came behind its watermark. Raise its disorder."
            log.warning(message, event.progress.id, n_dropped)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def with_watermark(stream: DataFrame, time: str, delay: timedelta) -> DataFrame:
    """Add a watermark to the stream and log a warning whenever it drops late rows."""
    _register_dropped_rows_listener(stream.sparkSession)
    return stream.withWatermark(time, format_interval(delay))


def start(
    writer: DataStreamWriter, checkpoint: str, interval: TriggerInterval
) -> StreamingQuery:
    """Start a stream from its checkpoint, or from the beginning of its source if no checkpoint exists."""
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": format_interval(interval)}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_to_table(
    stream: DataFrame, path: str, checkpoint: str, interval: TriggerInterval
) -> StreamingQuery:
    """Append a stream's finalized rows to a Parquet table using Spark's exactly-once file sink."""
    return start(
        stream.writeStream.format("parquet").option("path", path), checkpoint, interval
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, LoadId], None],
    checkpoint: str,
    interval: TriggerInterval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its load ID.

    On restart, Spark replays the uncommitted batch with the same rows, and it gets the same load ID. Batch IDs
    reset with a new checkpoint, so the load ID also includes a token stored in the checkpoint. Load IDs from the
    same checkpoint sort in batch order.
    """
    spark = stream.sparkSession
    token_path = f"{checkpoint}/load-token"
    token = files.read_marker(spark, token_path)
    if token is None:
        token = uuid.uuid4().hex[:12]
        files.write_note(spark, token_path, token)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(
            batch, MicroBatch(f"stream-{token}", batch_id)
        )
    )
    return start(writer.outputMode(output_mode), checkpoint, interval)


def _register_dropped_rows_listener(spark: SparkSession) -> None:
    with _DroppedRowsListener.lock:
        if spark not in _DroppedRowsListener.sessions:
            _DroppedRowsListener.sessions.add(spark)
            spark.streams.addListener(_DroppedRowsListener())
