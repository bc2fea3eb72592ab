"""Hourly time series per zone or road, and their seasonal profiles. Shared by both hour-ahead models.

A levels table has a key column, ``hour_start`` and ``level``. It has one row per key and hour, so a key's
row count is bounded by the time range regardless of how many readings it sent.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform,
    unix_seconds,
)

from roadflow.functions.evaluation import array_literal
from roadflow.functions.instants import (
    HOUR,
    floor_timestamp,
    is_weekend,
    shift_timestamp,
    utc_hour,
)
from roadflow.sources import files

# 24 weekday hours followed by 24 weekend hours.
_N_SEASONAL_BUCKETS = 48
# Weight of the citywide prior, in hours. Shrinking toward it stabilizes the profiles of sparse keys.
_PRIOR_HOURS = 3.0


def hourly_levels(readings: DataFrame, key: str, measure: str) -> DataFrame:
    """Average ``measure`` per key and UTC hour of ``event_ts``, ignoring rows with a missing key or measure."""
    return (
        readings.dropna(subset=[key, measure])
        .groupBy(key, floor_timestamp("event_ts", HOUR).alias("hour_start"))
        .agg(avg(measure).alias("level"))
    )


def lagged_level(key: str, hours: int) -> Column:
    """Return the key's level exactly ``hours`` hours before each row, or null if that hour is missing."""
    offset_seconds = -hours * 3600
    return F.max("level").over(
        Window.partitionBy(key)
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(offset_seconds, offset_seconds)
    )


def with_previous_hour(levels: DataFrame, key: str) -> DataFrame:
    """Add the preceding hour's level as ``previous``, dropping rows that have none."""
    return levels.withColumn("previous", lagged_level(key, 1)).filter(
        col("previous").isNotNull()
    )


@dataclass(frozen=True)
class Rhythm:
    """Seasonal profile: each key's expected level by weekday and weekend hour, with a citywide fallback."""

    key: str
    by_key: DataFrame
    city: list[float]

    @classmethod
    def fit(
        cls, levels: DataFrame, key: str, path: str, weight: Column | float = 1.0
    ) -> "Rhythm":
        """Fit on non-negative levels, save to ``path`` and return the saved profile.

        ``weight`` is each level's sample weight, in hours, and must be positive.
        """
        weighted_sum = F.sum(col("level") * weight)
        total_weight = F.sum(lit(weight))
        bucket_stats = levels.groupBy(
            key, _seasonal_bucket("hour_start").alias("slot")
        ).agg(weighted_sum.alias("total"), total_weight.alias("hours"))
        bucket_means = dict(
            levels.groupBy(_seasonal_bucket("hour_start"))
            .agg(weighted_sum / total_weight)
            .collect()
        )
        overall_mean = sum(bucket_means.values()) / max(len(bucket_means), 1)
        city_profile = [
            bucket_means.get(bucket, overall_mean)
            for bucket in range(_N_SEASONAL_BUCKETS)
        ]

        city_levels = array_literal(city_profile, "double")
        prior_total = _PRIOR_HOURS * overall_mean or 1.0
        expected_total = F.sum(col("hours") * city_levels[col("slot")])
        key_stats = bucket_stats.groupBy(key).agg(
            ((F.sum("total") + prior_total) / (expected_total + prior_total)).alias(
                "scale"
            ),
            map_from_entries(
                collect_list(struct("slot", struct("total", "hours")))
            ).alias("cells"),
        )

        def smooth_level(city_level: Column, bucket: Column) -> Column:
            observed = col("cells")[bucket]
            expected = city_level * col("scale")
            return coalesce(
                (observed.total + expected * _PRIOR_HOURS)
                / (observed.hours + _PRIOR_HOURS),
                expected,
            )

        by_key = files.replace_table(
            key_stats.select(key, transform(city_levels, smooth_level).alias("rhythm")),
            f"{path}/keys",
        )
        files.write_note(
            levels.sparkSession, f"{path}/city.json", json.dumps(city_profile)
        )
        return cls(key, by_key, city_profile)

    @classmethod
    def load(cls, spark: SparkSession, key: str, path: str) -> "Rhythm":
        """Load the seasonal profile that ``fit`` saved to ``path``."""
        by_key = files.read_table(
            spark, f"{path}/keys", {key: "string", "rhythm": "array<double>"}
        )
        return cls(key, by_key, read_parameters(spark, f"{path}/city.json"))

    def attach_to(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``usual`` and ``usual_before``: the seasonal levels at ``hour_start`` and one hour earlier."""
        profile = coalesce("rhythm", array_literal(self.city, "double"))
        seasonal_cols = {
            "usual": profile[_seasonal_bucket("hour_start")],
            "usual_before": profile[
                _seasonal_bucket(shift_timestamp("hour_start", -HOUR))
            ],
        }
        return (
            hourly_df.join(self.by_key, self.key, "left")
            .withColumns(seasonal_cols)
            .drop("rhythm")
        )


def read_parameters(spark: SparkSession, path: str):
    """Read a model's saved JSON parameters."""
    content = files.read_marker(spark, path)
    if content is None:
        raise FileNotFoundError(f"No trained model: {path} is missing or incomplete.")
    return json.loads(content)


def _seasonal_bucket(hour_start: Column | str) -> Column:
    return utc_hour(hour_start) + is_weekend(hour_start).cast("int") * 24
