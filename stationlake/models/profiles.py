"""Clustering of stations by daily NO2 profile, used to validate or impute their declared site type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.plans.series import nullify_implausible
from stationlake.sources import exports
from stationlake.sources.scratch import materialize

_HOURS = range(24)
_SEEDS = range(10)


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return hourly NO2 means normalised by their average, ``mean_no2``, for stations covering all 24 hours."""
    return (
        nullify_implausible(readings, "no2")
        .filter("no2 IS NOT NULL")
        .groupBy("id_estacion", F.hour("fecha_carg").alias("hour"))
        .agg(F.avg("no2").alias("no2"))
        .groupBy("id_estacion")
        .agg(
            F.avg("no2").alias("mean_no2"),
            F.expr("sort_array(collect_list((hour, no2))).no2 AS means"),
        )
        .filter((F.size("means") == len(_HOURS)) & (F.col("mean_no2") > 0))
        .selectExpr(
            "id_estacion",
            "mean_no2",
            "transform(means, mean -> round(mean / mean_no2, 12)) AS profile",
        )
    )


def _with_clusters(profiles_df: DataFrame, clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with another seed if any cluster is empty."""
    clusters = profiles_df.select("profile").distinct().limit(clusters).count()
    if clusters < 2:
        return profiles_df.withColumn("cluster", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    for seed in _SEEDS:
        model = KMeans(
            k=clusters, seed=seed, tol=1e-9, maxIter=200, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            break
    return model.transform(features_df)


def cluster_profiles(readings: DataFrame, clusters: int = 3) -> DataFrame:
    """Return each station's cluster and the Euclidean distance from its profile to the cluster centroid."""
    clustered_df = _with_clusters(
        materialize(compute_daily_profiles(readings), "profiles"), clusters
    )
    centroid = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in _HOURS))
    squared_diffs = "zip_with(profile, centre, (own, usual) -> power(own - usual, 2))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    centroids_df = F.broadcast(
        clustered_df.groupBy("cluster").agg(centroid.alias("centre"))
    )
    return clustered_df.join(centroids_df, "cluster").selectExpr(
        "id_estacion", "mean_no2", "cluster", distance
    )


def profile_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``cluster_profiles`` on the export in ``data_dir``."""
    return cluster_profiles(exports.read_readings(spark, data_dir))
