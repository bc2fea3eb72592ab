"""Data quality operators for inconsistently spelled or missing location fields.

The published statistics use raw location values. These operators show where that splits a group or leaves
readings without a location.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    count,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    trim,
    when,
)

from roadflow.operators.events import prepare_event_time_readings
from roadflow.operators.sensors import build_sensor_timeline
from roadflow.scaling.sequences import forward_fill
from roadflow.schemas import LOCATION_KEYS
from roadflow.session import materialize


def place_spelling_variants(readings: DataFrame) -> DataFrame:
    """Find road ids, road types and zones that differ from the canonical spelling only in case or surrounding spaces.

    The canonical spelling is the one with the most readings, with ties broken by code point order.
    """
    join_keys = ["field", "folded"]
    spellings = materialize(
        readings.groupBy(*LOCATION_KEYS)
        .count()
        .unpivot("count", LOCATION_KEYS, "field", "spelling")
        .dropna(subset="spelling")
        .groupBy("field", "spelling")
        .agg(
            F.sum("count").alias("n_readings"), lower(trim("spelling")).alias("folded")
        )
    )
    most_common = min_by("spelling", struct(-col("n_readings"), "spelling"))
    return (
        spellings.join(
            spellings.groupBy(*join_keys).agg(most_common.alias("usual_spelling")),
            join_keys,
        )
        .filter(col("spelling") != col("usual_spelling"))
        .select("field", "spelling", "usual_spelling", "n_readings")
    )


def fill_missing_places(readings: DataFrame) -> DataFrame:
    """Forward-fill each sensor's last complete location for readings missing a road, road type or zone.

    Returns one row per sensor and timestamp, with the location, when it was reported and the number of readings
    filled. A location is only used if it matches the reading's populated fields, since the sensor may have moved.
    """
    prepared = prepare_event_time_readings(readings)
    cleaned = prepared.dropna(subset="sensor_id").withColumns(
        {name: nullif(name, lit("")) for name in LOCATION_KEYS}
    )
    is_complete = concat(*LOCATION_KEYS).isNotNull()
    # Per sensor and timestamp, complete locations share one group and each distinct incomplete location gets its own.
    groups = cleaned.groupBy(
        "event_ts", "sensor_id", when(~is_complete, struct(*LOCATION_KEYS)).alias("own")
    ).agg(
        count("*").alias("count"),
        F.min(
            when(is_complete, struct(*LOCATION_KEYS, col("event_ts").alias("given_at")))
        ).alias("known"),
    )
    reported = col("own")
    last_known = col("known")
    matches = array(
        *(
            reported[name].isNull() | (reported[name] == last_known[name])
            for name in LOCATION_KEYS
        )
    )
    return (
        forward_fill(groups, build_sensor_timeline(readings), "known")
        .filter(last_known.isNotNull() & array_min(matches))
        .groupBy("sensor_id", "event_ts", "known")
        .agg(F.sum("count").alias("n_readings"))
        .select("sensor_id", "event_ts", "known.*", "n_readings")
    )
