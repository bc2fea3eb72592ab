"""Incrementally updated serving tables. Merges are idempotent: each load ID is applied only once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from roadflow.functions.instants import utc_day
from roadflow.functions.measures import (
    CONGESTION_THRESHOLD,
    TOTALS_SCHEMA,
    finite_or_null,
    mean_from_totals,
    merge_totals_aggs,
    reading_totals_aggs,
)
from roadflow.operators.events import prepare_event_time_readings
from roadflow.operators.metrics import aggregate_location_totals
from roadflow.operators.sensors import latest_readings
from roadflow.schemas import (
    MEASURE_COLUMNS,
    LOCATION_KEYS,
    READING_SCHEMA,
    ROAD_KEYS,
    ROAD_METRICS_SCHEMA,
)
from roadflow.sources.merge_table import MergeTable


class ServingTable(ABC):
    """Base class for a persisted table and the logic that merges a load into it."""

    _table: MergeTable

    @property
    def path(self) -> str:
        """The directory containing the table's data and metadata."""
        return self._table.path

    @abstractmethod
    def merge(self, load_id: int, df: DataFrame, /) -> None:
        """Merge a load, unless this load ID has already been applied."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read()

    def last_load(self) -> int | None:
        """Return the latest load ID, if any, after completing any interrupted load."""
        self._table.recover()
        load_id = self._table.last_load()
        return None if load_id is None else int(load_id)


class CurrentRoadMetrics(ServingTable):
    """Each road's latest published speed and first publish time. Loads may arrive out of order and may overlap."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, {**ROAD_METRICS_SCHEMA, "first_published": "timestamp"}
        )

    def merge(self, load_id: int, road_metrics: DataFrame) -> None:
        """Upsert road history rows. The latest speed is always used, even if it is null."""
        latest = F.max(struct("processing_time", "avg_speed"))
        merge_aggs = [
            latest["avg_speed"].alias("avg_speed"),
            latest["processing_time"].alias("processing_time"),
            F.min("first_published").alias("first_published"),
        ]
        updates = road_metrics.withColumns(
            {
                "avg_speed": finite_or_null("avg_speed"),
                "first_published": col("processing_time"),
            }
        )
        self._table.upsert(str(load_id), updates, ROAD_KEYS, merge_aggs)


class AllTimeStats(ServingTable):
    """All-time statistics per zone, road and road type, updated from each new load without rescanning earlier ones."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = CONGESTION_THRESHOLD
    ):
        self._table = MergeTable(
            spark,
            path,
            {
                **dict.fromkeys(LOCATION_KEYS, "string"),
                **TOTALS_SCHEMA,
                "last_load": "int",
            },
        )
        self._threshold = threshold

    def merge(self, load_id: int, readings: DataFrame) -> None:
        """Aggregate the load's readings and add them to the stored totals."""
        totals = aggregate_location_totals(readings, self._threshold).withColumn(
            "last_load", lit(load_id)
        )
        self._table.upsert(
            str(load_id),
            totals,
            LOCATION_KEYS,
            [*merge_totals_aggs(), F.max("last_load").alias("last_load")],
        )

    def totals(self) -> DataFrame:
        """Return the stored sums and counts used to publish the snapshots."""
        return self._table.read()

    def read(self) -> DataFrame:
        """Return the reading count, the three averages, congestion events and latest load ID for each key."""
        return self._table.read().select(
            "zone",
            *ROAD_KEYS,
            "n_readings",
            mean_from_totals("vehicle_count").alias("avg_vehicle_count"),
            mean_from_totals("average_speed").alias("avg_speed"),
            mean_from_totals("occupancy_rate").alias("avg_occupancy_rate"),
            "congestion_events",
            "last_load",
        )


class DailyZoneFigures(ServingTable):
    """Metrics per UTC day and zone, partitioned by day so late-arriving readings rewrite only the affected days."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = CONGESTION_THRESHOLD
    ):
        schema = {
            "event_day": "date",
            "zone": "string",
            "n_before": "bigint",
            **TOTALS_SCHEMA,
        }
        self._table = MergeTable(spark, path, schema, partition_by="event_day")
        self._threshold = threshold

    def merge(self, load_id: int, readings: DataFrame) -> None:
        """Merge newly ingested readings. The initial load is the baseline; later loads are corrections."""
        totals = (
            prepare_event_time_readings(readings)
            .groupBy(utc_day("event_ts").alias("event_day"), "zone")
            .agg(*reading_totals_aggs(self._threshold))
            .withColumn(
                "n_before", col("n_readings") if self._table.is_new() else lit(0)
            )
        )
        merge_aggs = [F.sum("n_before").alias("n_before"), *merge_totals_aggs()]
        self._table.upsert(str(load_id), totals, ["event_day", "zone"], merge_aggs)

    def read(self) -> DataFrame:
        """Return the metrics with a ``status`` of inserted, unchanged or restated, relative to the initial load."""
        baseline_count = col("n_before")
        status = when(baseline_count == 0, "inserted").when(
            baseline_count == col("n_readings"), "unchanged"
        )
        return self._table.read().select(
            "event_day",
            "zone",
            "n_before",
            "n_readings",
            mean_from_totals("vehicle_count").alias("avg_vehicle_count"),
            "congestion_events",
            status.otherwise("restated").alias("status"),
        )


class SensorState(ServingTable):
    """Each sensor's latest known reading, with its merge status from the last load: inserted, updated or kept."""

    _VALUES = {"event_ts": "timestamp"} | {
        name: READING_SCHEMA[name] for name in ["road_id", "zone", *MEASURE_COLUMNS]
    }

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, {"sensor_id": "string", **self._VALUES, "status": "string"}
        )

    def merge(self, load_id: int, readings: DataFrame) -> None:
        """Upsert readings. Only a strictly newer reading updates an existing row, and it replaces the whole row."""

        def upsert_latest(existing: DataFrame) -> DataFrame:
            old, new = col("old"), col("new")
            values = struct(*self._VALUES)
            status = (
                when(old.isNull(), "inserted")
                .when(new.event_ts > old.event_ts, "updated")
                .otherwise("kept")
            )
            return (
                existing.select("sensor_id", values.alias("old"))
                .join(
                    latest_readings(readings).select("sensor_id", values.alias("new")),
                    "sensor_id",
                    "full",
                )
                .withColumns(
                    {
                        "winner": when(status == "kept", old).otherwise(new),
                        "status": status,
                    }
                )
                .select("sensor_id", "winner.*", "status")
            )

        self._table.merge(str(load_id), upsert_latest)
