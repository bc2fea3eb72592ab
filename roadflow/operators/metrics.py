"""The three published statistics: traffic per zone, speed per road and congestion per zone.

All readings are included, even duplicates and error codes. Grouping keys are not normalized, and null keys form
their own group.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from roadflow.functions.instants import DAY, time_bucket_index, time_bucket_start
from roadflow.functions.measures import (
    CONGESTION_THRESHOLD,
    TOTALS_SCHEMA,
    finite_or_null,
    is_congested,
    mean_from_totals,
    merge_totals_aggs,
    reading_totals_aggs,
)
from roadflow.operators.events import prepare_event_time_readings
from roadflow.scaling.joins import Lookup
from roadflow.schemas import LOCATION_KEYS, ROAD_KEYS
from roadflow.session import materialize, union_by_name

Snapshots = Mapping[str, DataFrame]


def zone_stats(readings: DataFrame) -> DataFrame:
    """Compute the mean vehicle count and occupancy per zone."""
    return readings.groupBy("zone").agg(
        avg("vehicle_count").alias("avg_vehicle_count"),
        avg(finite_or_null("occupancy_rate")).alias("avg_occupancy_rate"),
    )


def road_stats(readings: DataFrame) -> DataFrame:
    """Compute the mean speed per road and road type, not weighted by vehicle count."""
    return readings.groupBy(*ROAD_KEYS).agg(
        avg(finite_or_null("average_speed")).alias("avg_speed")
    )


def filter_congested(
    readings: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Return the readings whose occupancy is strictly above the threshold."""
    return readings.filter(is_congested(threshold))


def congestion_stats(
    readings: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Count congested readings per zone, omitting zones that have none."""
    return (
        filter_congested(readings, threshold)
        .groupBy("zone")
        .agg(count("*").alias("congestion_events"))
    )


def aggregate_location_totals(
    readings: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Aggregate additive totals per road, road type and zone, so all three statistics share a single pass."""
    return readings.groupBy(*LOCATION_KEYS).agg(*reading_totals_aggs(threshold))


def build_snapshots_from_totals(totals: DataFrame) -> Snapshots:
    """Build the three snapshots, keyed by name, from the output of ``aggregate_location_totals``."""
    return _build_snapshots(
        totals.groupBy("zone").agg(*merge_totals_aggs()),
        totals.groupBy(*ROAD_KEYS).agg(*merge_totals_aggs()),
    )


def stamp_processing_time(snapshot: DataFrame, at: datetime) -> DataFrame:
    """Add the run's ``processing_time`` as a literal, so every write of the snapshot has the same timestamp."""
    return snapshot.withColumn("processing_time", lit(at))


def union_snapshots(snapshots: Snapshots) -> DataFrame:
    """Union the three timestamped snapshots, with ``snapshot`` as the discriminator column."""
    return union_by_name(
        df.withColumn("snapshot", lit(name)) for name, df in snapshots.items()
    ).select(
        "snapshot",
        "zone",
        *ROAD_KEYS,
        "avg_vehicle_count",
        "avg_occupancy_rate",
        "avg_speed",
        "congestion_events",
        "processing_time",
    )


def build_midnight_snapshots(
    readings: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> Snapshots:
    """Build timestamped snapshots as if a run took place at the UTC midnight after each day with readings.

    Each run covers all readings with an earlier event time. Readings are aggregated by day once; running sums
    give each key's cumulative totals, which are then forward-filled until its next day with readings.
    """
    daily_totals = materialize(
        prepare_event_time_readings(readings)
        .groupBy(time_bucket_index("event_ts", DAY).alias("day"), *LOCATION_KEYS)
        .agg(*reading_totals_aggs(threshold))
    )
    # This table is bounded in size: valid timestamps span fewer than four million days.
    runs = materialize(
        daily_totals.agg(sort_array(collect_set("day")).alias("days")).select(
            size("days").alias("n_runs"), posexplode("days").alias("run", "day")
        )
    )
    run_times = runs.select(
        "run", time_bucket_start(col("day") + 1, DAY).alias("processing_time")
    )
    run_lookup = Lookup(runs, ["day"], is_stored=True)
    time_lookup = Lookup(run_times, ["run"], is_stored=True)

    def build_cumulative_totals(keys: Sequence[str]) -> DataFrame:
        run_window = Window.partitionBy(*keys).orderBy("run")
        return time_lookup.attach_to(
            run_lookup.attach_to(
                daily_totals.groupBy(*keys, "day").agg(*merge_totals_aggs())
            )
            .withColumns(
                {name: F.sum(name).over(run_window) for name in TOTALS_SCHEMA}
                | {"next_run": coalesce(lead("run").over(run_window), "n_runs")}
            )
            .withColumn("run", explode(sequence("run", col("next_run") - 1)))
        )

    return _build_snapshots(
        build_cumulative_totals(["zone"]),
        build_cumulative_totals(ROAD_KEYS),
        "processing_time",
    )


def _build_snapshots(
    zone_totals: DataFrame, road_totals: DataFrame, *kept: str
) -> Snapshots:
    return {
        "zone_stats": zone_totals.select(
            "zone",
            mean_from_totals("vehicle_count").alias("avg_vehicle_count"),
            mean_from_totals("occupancy_rate").alias("avg_occupancy_rate"),
            *kept,
        ),
        "road_stats": road_totals.select(
            *ROAD_KEYS, mean_from_totals("average_speed").alias("avg_speed"), *kept
        ),
        "congestion_stats": zone_totals.select(
            "zone", "congestion_events", *kept
        ).filter("congestion_events > 0"),
    }
