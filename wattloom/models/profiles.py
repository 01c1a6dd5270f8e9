"""Cluster device-days by the shape of their power curve, which reflects orientation and shading."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import POWER
from wattloom.functions.epochs import DAY, HOUR
from wattloom.functions.numbers import total
from wattloom.functions.readings import has_plausible_power, reading_day, reading_time
from wattloom.operators.keyed import keyed
from wattloom.parallel import parallel_map

DAYLIGHT_HOURS = range(7, 17)


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return `shape`, hourly mean power normalized to sum to 1, for device-days covering all daylight hours."""
    hour = F.floor(F.pmod(reading_time(), F.lit(DAY)) / HOUR)
    hourly = (
        keyed(readings)
        .where(
            has_plausible_power() & hour.between(DAYLIGHT_HOURS[0], DAYLIGHT_HOURS[-1])
        )
        .groupBy("device_sn", reading_day())
        .agg(
            *(
                F.avg(F.when(hour == hour_no, F.col(POWER))).alias(f"hour_{hour_no}")
                for hour_no in DAYLIGHT_HOURS
            )
        )
    )
    means = [F.col(f"hour_{hour_no}") for hour_no in DAYLIGHT_HOURS]
    shape = F.array(*(mean / F.col("day_sum") for mean in means))
    complete_days = hourly.withColumn("day_sum", total(means)).where(
        F.col("day_sum") > 0
    )
    return complete_days.select("device_sn", "reading_day", shape.alias("shape"))


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 3, num_runs: int = 6
) -> DataFrame:
    """Add `cluster_no` from the lowest-cost of `num_runs` k-means runs. `profiles` is scanned many times."""
    num_clusters = profiles.select("shape").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_no", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("shape"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster_no"
        ).fit(features)

    best_model = min(
        parallel_map(profiles.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features).drop("features")


def cluster_means(clustered: DataFrame) -> DataFrame:
    mean = F.array(
        *(F.avg(F.col("shape")[index]) for index in range(len(DAYLIGHT_HOURS)))
    )
    return clustered.groupBy("cluster_no").agg(
        mean.alias("mean_shape"), F.count("*").alias("profiles")
    )


def with_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each profile's cluster and its Euclidean distance from the cluster centroid."""
    squared_diffs = (
        (F.col("shape")[index] - F.col("mean_shape")[index]) ** 2
        for index in range(len(DAYLIGHT_HOURS))
    )
    joined = clustered.join(F.broadcast(centroids), "cluster_no")
    return joined.select(
        "device_sn",
        "reading_day",
        "cluster_no",
        F.sqrt(total(squared_diffs)).alias("distance"),
    )
