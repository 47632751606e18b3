"""Cluster stations by hourly departure profile, e.g. into commuter, leisure and night stations."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, when

from stagelake.operators.execution import run_concurrently
from stagelake.sources.scratch import materialize
from stagelake.tables.database import Table

HOURS = range(24)
# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4, 5, 6)


def build_usage_profiles(trips: DataFrame, min_departures: int) -> DataFrame:
    """Build a ``profile`` of 24 hourly departure shares per station with at least ``min_departures``."""
    hourly_counts = (
        trips.dropna(subset=["start_station_id", "starttime"])
        .groupBy(
            col("start_station_id").alias("station_id"),
            F.hour("starttime").alias("hour"),
        )
        .count()
    )
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    return (
        hourly_counts.groupBy("station_id")
        .agg(
            F.sum("count").alias("departures"), expr(f"array({shares_sql}) AS profile")
        )
        .filter(col("departures") >= min_departures)
    )


def cluster_stations(
    trips: DataFrame, means: Table, clusters: int = 4, min_departures: int = 20
) -> DataFrame:
    """Assign stations to clusters and write the cluster centroids to the ``means`` table.

    Clusters are numbered by their minimum station ID. ``distance`` is the distance to the centroid.
    Fewer clusters than requested are returned only if there are too few distinct profiles.
    """
    profiles = materialize(build_usage_profiles(trips, min_departures), "profiles")
    target_k = profiles.select("profile").distinct().limit(clusters).count()
    assignments = _k_means(profiles, target_k)
    while (actual_k := assignments.select("cluster").distinct().count()) < target_k:
        assignments = _reseed_empty_cluster(assignments, new_cluster=-actual_k)

    cluster_no = row_number().over(Window.orderBy("least_station_id")).cast("bigint")
    means.replace(_compute_centroids(assignments).withColumn("cluster_no", cluster_no))
    return _with_centroid_distance(assignments, means.read()).select(
        "station_id", "departures", "cluster_no", "distance"
    )


def _k_means(profiles: DataFrame, clusters: int) -> DataFrame:
    if clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=100, predictionCol="cluster")
        for seed in SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _reseed_empty_cluster(assignments: DataFrame, new_cluster: int) -> DataFrame:
    """Reseed an empty cluster with the profile farthest from its assigned centroid."""
    distances = _with_centroid_distance(assignments, _compute_centroids(assignments))
    farthest = (
        distances.orderBy(desc("distance"), "station_id").select("profile").limit(1)
    )
    updated_cluster = when(col("profile") == farthest.scalar(), new_cluster).otherwise(
        col("cluster")
    )
    return materialize(assignments.withColumn("cluster", updated_cluster), "clusters")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    return assignments.groupBy("cluster").agg(
        F.min("station_id").alias("least_station_id"),
        count("*").alias("num_stations"),
        expr(f"array({means_sql}) AS mean_profile"),
    )


def _with_centroid_distance(assignments: DataFrame, means: DataFrame) -> DataFrame:
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - mean_profile[{hour}], 2)" for hour in HOURS
    )
    return assignments.join(means, "cluster").withColumn(
        "distance", expr(f"sqrt({squared_distance_sql})")
    )
