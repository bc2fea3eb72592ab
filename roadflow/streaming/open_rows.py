"""Tables whose open rows can still be updated and whose finalized rows are partitioned by day."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from roadflow.functions.instants import from_micros
from roadflow.schemas import Schema
from roadflow.session import union_by_name
from roadflow.sources.loads import LoadId
from roadflow.sources.merge_table import MergeTable

_OPEN_SEGMENT = "open"


class OpenRowsTable:
    """A table with one ``segment`` partition for open rows and one for each UTC day on which rows were finalized.

    A micro-batch rewrites only the open partition and its own day's partition, so its cost doesn't grow with history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._table = MergeTable(
            spark, path, {**schema, "segment": "string"}, partition_by="segment"
        )

    def read(self) -> DataFrame:
        """Read all rows, both open and finalized."""
        return self._table.read()

    def revise(
        self, load: LoadId, now: datetime, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the open rows with the output of ``transform``, which must flag those still open in ``is_open``."""
        today = now.date().isoformat()
        was_open = col("segment") == _OPEN_SEGMENT

        def update_segments(existing_df: DataFrame) -> DataFrame:
            segment = when(col("is_open"), _OPEN_SEGMENT).otherwise(today)
            return union_by_name(
                [
                    existing_df.filter(~was_open),
                    transform(existing_df.filter(was_open)).withColumn(
                        "segment", segment
                    ),
                ]
            )

        self._table.merge(load, update_segments, [_OPEN_SEGMENT, today])


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    """Return the maximum timestamp in a column, or ``None`` if it has no non-null values."""
    max_micros = df.agg(unix_micros(F.max(timestamp_col))).first()[0]
    return None if max_micros is None else from_micros(max_micros)
