"""Sensor diagnostics derived from readings: duplicates, data quality, outages, stuck sensors and relocations."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from roadflow.functions.instants import (
    HOUR,
    to_micros,
    micros_between,
    time_bucket_index,
)
from roadflow.functions.measures import MAX_OCCUPANCY, MAX_SPEED, sum_where
from roadflow.operators.events import (
    select_keys_and_event_ts,
    invalid_timestamp_reason,
    prepare_event_time_readings,
    with_event_ts,
    nullify_non_finite_measures,
)
from roadflow.scaling.joins import Lookup
from roadflow.scaling.ranks import (
    build_histogram,
    with_row_number,
    percentile_to_rank,
    values_at_ranks_from_histogram,
)
from roadflow.scaling.sequences import find_runs, with_previous
from roadflow.scaling.timeline import Timeline
from roadflow.schemas import MEASURE_COLUMNS, LOCATION_KEYS, READING_SCHEMA, ROAD_KEYS
from roadflow.session import materialize

# Min/max over structs forces a sort-based aggregation, which is faster with a timestamp or hash before the id.
_READING_KEY = ["event_ts", "sensor_id"]


def build_sensor_timeline(readings: DataFrame) -> Timeline:
    """Build the time slices used to process each sensor's readings in ``event_ts`` order."""
    return Timeline.fit(
        select_keys_and_event_ts(readings, ["sensor_id"]), ["sensor_id"], "event_ts"
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by sensor and timestamp, adding the number of copies and a conflict flag.

    All values come from a single row, the maximum by measures and then location, so the result doesn't
    depend on input order.
    """
    payload = struct(*MEASURE_COLUMNS, *LOCATION_KEYS)
    return (
        prepare_event_time_readings(readings)
        .filter(col("sensor_id").isNotNull())
        .groupBy(*_READING_KEY)
        .agg(
            F.max(payload).alias("greatest"),
            F.min(payload).alias("least"),
            count("*").alias("n_copies"),
        )
        .select(
            "sensor_id",
            "event_ts",
            *(f"greatest.{name}" for name in LOCATION_KEYS + MEASURE_COLUMNS),
            "n_copies",
            (col("least") != col("greatest")).alias("has_conflict"),
        )
    )


def find_unidentified_readings(readings: DataFrame) -> DataFrame:
    """Return the rows ``dedupe_readings`` drops for a null sensor id or invalid timestamp, with their ``reason``."""
    reason = when(col("sensor_id").isNull(), "no_sensor_id").otherwise(
        invalid_timestamp_reason()
    )
    return (
        with_event_ts(readings)
        .select(*READING_SCHEMA, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest reading, breaking ties by the highest measures, road and zone."""
    latest = F.max(struct("event_ts", *MEASURE_COLUMNS, "road_id", "zone"))
    return (
        prepare_event_time_readings(readings)
        .filter(col("sensor_id").isNotNull())
        .groupBy(xxhash64("sensor_id"), "sensor_id")
        .agg(latest.alias("latest"))
        .select("sensor_id", "latest.*")
    )


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Report each sensor's row count, exact duplicates, failures per quality check and fraction of clean rows.

    The checks flag an invalid timestamp, a null or empty location field, a missing measure, and a measure that is
    negative or impossibly high. A row can fail several checks.
    """

    def any_of(conditions: list[Column]) -> Column:
        return coalesce(reduce(or_, conditions), lit(False))

    n_copies = col("count")
    exceeds_max = [
        col("occupancy_rate") > MAX_OCCUPANCY,
        col("average_speed") > MAX_SPEED,
    ]
    failure_conditions = {
        "n_bad_time": col("event_ts").isNull(),
        "n_no_place": any_of(
            [col(name).isNull() | (col(name) == "") for name in LOCATION_KEYS]
        ),
        "n_no_measure": any_of([col(name).isNull() for name in MEASURE_COLUMNS]),
        "n_out_of_range": any_of(
            [col(name) < 0 for name in MEASURE_COLUMNS] + exceeds_max
        ),
    }
    distinct_rows = (
        nullify_non_finite_measures(readings).groupBy(*READING_SCHEMA).count()
    )
    return (
        with_event_ts(distinct_rows)
        .groupBy("sensor_id")
        .agg(
            F.sum(n_copies).alias("n_rows"),
            (F.sum(n_copies) - count("*")).alias("n_repeats"),
            *(
                sum_where(condition, n_copies).alias(name)
                for name, condition in failure_conditions.items()
            ),
            (
                sum_where(~any_of(list(failure_conditions.values())), n_copies)
                / F.sum(n_copies)
            ).alias("clean_share"),
        )
    )


def sensor_outages(
    readings: DataFrame, outage: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute each sensor's median and longest gap in seconds, number of gaps above ``outage``, and availability.

    Availability is the fraction of time between the sensor's first and last reading that falls outside outages.
    """
    timestamps = (
        prepare_event_time_readings(readings).select(*_READING_KEY).dropna().distinct()
    )
    gap = col("gap")
    gaps = with_previous(timestamps, build_sensor_timeline(readings), "event_ts")
    gaps = gaps.select(
        *_READING_KEY, micros_between("previous", "event_ts").alias("gap")
    )
    histogram = build_histogram(
        gaps,
        ["sensor_id"],
        "gap",
        # The struct forces a sort-based aggregation. Hash aggregation could use up memory that the window needs.
        F.min(struct("event_ts")).event_ts.alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.max(gap).alias("longest"),
        count_if(gap > to_micros(outage)).alias("n_outages"),
        sum_where(gap <= to_micros(outage), gap).alias("available"),
        F.sum(gap).alias("elapsed"),
    )
    sensor_stats = histogram.groupBy("sensor_id").agg(
        F.min("first_seen").alias("first_seen"),
        *(F.max(name).alias(name) for name in ("last_seen", "longest")),
        F.sum("n_outages").alias("n_outages"),
        (F.sum("available") / F.sum("elapsed")).alias("availability"),
    )
    medians = values_at_ranks_from_histogram(
        gaps, histogram, ["sensor_id"], "gap", {"median": percentile_to_rank(50)}
    )
    return sensor_stats.join(medians, "sensor_id", "left").select(
        "sensor_id",
        "first_seen",
        "last_seen",
        (col("median") / 1e6).alias("usual_gap"),
        (col("longest") / 1e6).alias("longest_gap"),
        "n_outages",
        "availability",
    )


def stuck_sensors(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs in which a sensor reported the same three measures at least ``min_points`` times in a row.

    A stuck sensor keeps reporting, so it never appears in outage reports and silently skews the means. Duplicate
    readings count once.
    """
    points = (
        prepare_event_time_readings(readings)
        .select(*_READING_KEY, *MEASURE_COLUMNS)
        .dropna()
        .distinct()
    )
    runs = find_runs(
        points,
        build_sensor_timeline(readings),
        same=MEASURE_COLUMNS,
        keep=col("n_points") >= min_points,
    )
    return runs.select(
        "sensor_id", "started_at", "ended_at", "n_points", *MEASURE_COLUMNS
    )


def sensor_speed_bias(readings: DataFrame) -> DataFrame:
    """Measure how much faster each sensor reads than the others on its road, to find those needing calibration.

    For each clock hour shared with other sensors, a sensor's mean speed is compared with the leave-one-out mean,
    which is derived from the road total to avoid a pairwise self-join. ``bias`` is the mean difference over those
    hours and ``bias_deviation`` its standard deviation. Error codes are excluded.
    """
    join_keys = [*ROAD_KEYS, "hour"]
    sensor_hours = materialize(
        prepare_event_time_readings(readings)
        .dropna(subset=["sensor_id", *ROAD_KEYS])
        .filter(col("average_speed").between(0, MAX_SPEED))
        .groupBy(
            "sensor_id", *ROAD_KEYS, time_bucket_index("event_ts", HOUR).alias("hour")
        )
        .agg(avg("average_speed").alias("speed"))
    )
    road_hours = sensor_hours.groupBy(*join_keys).agg(
        count("*").alias("n_sensors"), F.sum("speed").alias("total")
    )
    difference = col("speed") - (col("total") - col("speed")) / (col("n_sensors") - 1)
    return (
        Lookup(road_hours.filter("n_sensors > 1"), join_keys)
        .attach_to(sensor_hours)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n_hours"),
            avg(difference).alias("bias"),
            stddev_pop(difference).alias("bias_deviation"),
        )
    )


def sensor_assignment_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per sensor assignment to a road, road type and zone.

    A version is valid until the next one starts. If a timestamp has several locations, the minimum is used.
    """
    points = (
        prepare_event_time_readings(readings)
        .dropna(subset=["sensor_id", *LOCATION_KEYS])
        .groupBy(*_READING_KEY)
        .agg(F.min(struct(*LOCATION_KEYS)).alias("place"))
        .select("sensor_id", "event_ts", "place.*")
    )
    assignments = find_runs(points, build_sensor_timeline(readings), same=LOCATION_KEYS)
    versions = with_row_number(
        assignments.drop("ended_at"), ["sensor_id"], ["started_at"], "version_no"
    )
    next_versions = versions.select(
        "sensor_id",
        (col("version_no") - 1).alias("version_no"),
        col("started_at").alias("valid_to"),
    )
    return versions.join(next_versions, ["sensor_id", "version_no"], "left").select(
        "sensor_id",
        col("version_no").cast("int"),
        *LOCATION_KEYS,
        col("started_at").alias("valid_from"),
        "valid_to",
        col("n_points").alias("n_instants"),
    )
