"""Cluster roads by their daily traffic profile, such as morning-heavy or evening-heavy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from roadflow.functions.instants import utc_hour
from roadflow.functions.measures import MAX_VEHICLE_COUNT
from roadflow.operators.events import prepare_event_time_readings
from roadflow.session import materialize
from roadflow.sources.files import replace_table

_HOURS_PER_DAY = 24
_MAX_ITERATIONS = 100


def road_profiles(readings: DataFrame) -> DataFrame:
    """Build a ``profile`` for each road with traffic: 24 hourly mean counts, normalized by their mean.

    Hours without readings are filled with 1, the normalized average.
    """
    normalized_profile = transform(
        sequence(lit(0), lit(_HOURS_PER_DAY - 1)),
        lambda hour: coalesce(col("levels")[hour] / col("mean_level"), lit(1.0)),
    )
    return (
        prepare_event_time_readings(readings)
        .filter(
            col("road_id").isNotNull()
            & col("vehicle_count").between(0, MAX_VEHICLE_COUNT)
        )
        .groupBy("road_id", utc_hour("event_ts").alias("hour"))
        .agg(avg("vehicle_count").alias("level"))
        .groupBy("road_id")
        .agg(
            map_from_entries(collect_list(struct("hour", "level"))).alias("levels"),
            avg("level").alias("mean_level"),
        )
        .filter(col("mean_level") > 0)
        .select(
            "road_id",
            size("levels").alias("hours_observed"),
            normalized_profile.alias("profile"),
        )
    )


def cluster_roads(
    readings: DataFrame, path: str, k: int = 4, seed: int = 7
) -> DataFrame:
    """Assign roads to at most ``k`` k-means clusters and save the centroids as ``mean_profiles`` under ``path``.

    Returns each road's ``cluster_id`` and its Euclidean ``distance`` from that cluster's saved centroid.
    """
    profiles = materialize(road_profiles(readings)).withColumn(
        "features", array_to_vector("profile")
    )
    # Spark's k-means needs at least two clusters, and fails if there are fewer distinct points than clusters.
    n_clusters = profiles.select("profile").distinct().limit(k).count()
    if n_clusters < 2:
        assignments = materialize(profiles.withColumn("cluster_id", lit(0)))
    else:
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=k,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        assignments = k_means.fit(profiles).transform(profiles)

    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)))
    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("n_roads"), mean_profile.alias("mean_profile")
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    broadcast_centroids = broadcast(replace_table(centroids, f"{path}/mean_profiles"))
    return assignments.join(broadcast_centroids, "cluster_id").select(
        "road_id", "hours_observed", "cluster_id", distance.alias("distance")
    )
