"""K-means clustering of loggers' daily underwater light profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.functions.times import epoch_hour, utc_date
from tidegust.runtime import create_local_dataframe, materialize

BLOCKS_PER_DAY = 8

# K-means fails on values whose squares overflow.
_MAX_SAFE_MAGNITUDE = 1e100


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute three-hour block means per series and day, dropping days with an empty block."""
    block = F.floor(F.pmod(epoch_hour("time"), 24) * BLOCKS_PER_DAY / 24)
    means = [
        F.avg(F.when(F.col("block") == i, F.col("value")))
        for i in range(BLOCKS_PER_DAY)
    ]
    return (
        readings.withColumn("block", block)
        .groupBy("series_id", utc_date("time").alias("reading_date"))
        .agg(F.array_compact(F.array(*means)).alias("profile"))
        .filter(F.size("profile") == BLOCKS_PER_DAY)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign profiles to non-empty k-means clusters, numbered from darkest to brightest.

    Adds ``mean_light``, ``cluster_no`` and the ``distance`` to the cluster centroid. Returns fewer
    than ``n_clusters`` clusters only if there are too few distinct profiles.
    """
    profiles = materialize(profiles)
    labelled = profiles.withColumn("label", F.lit(0))
    k = profiles.select("profile").distinct().limit(n_clusters).count()
    if k > 1:
        capped_profile = F.transform(
            "profile", lambda mean: F.least(mean, F.lit(_MAX_SAFE_MAGNITUDE))
        )
        vectors = profiles.withColumn("features", array_to_vector(capped_profile))
        # One initialization step per cluster finds k centroids even with a few extreme outliers.
        k_means = KMeans(
            k=k, initSteps=k, seed=seed, maxIter=100, tol=1e-9, predictionCol="label"
        )
        labelled = k_means.fit(vectors).transform(vectors).drop("features")

    while True:
        clustered, labels, can_split = _with_centroid_distances(labelled)
        if len(labels) == n_clusters or not can_split:
            return clustered.drop("label", "profile", "is_mixed")
        # K-means left a cluster empty: reseed it with the profile farthest from its centroid.
        farthest_profile = (
            clustered.filter("is_mixed").agg(F.max_by("profile", "distance")).first()[0]
        )
        new_label = F.when(F.col("profile") == F.lit(farthest_profile), max(labels) + 1)
        labelled = labelled.withColumn("label", new_label.otherwise(F.col("label")))


def _with_centroid_distances(labelled: DataFrame) -> tuple[DataFrame, list[int], bool]:
    """Return profiles with centroid distances, the labels, and whether any cluster can be split."""
    values = [F.col("profile")[i] for i in range(BLOCKS_PER_DAY)]
    cluster_stats = labelled.groupBy("label").agg(
        F.array(*map(F.avg, values)).alias("centre"),
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
    )
    rows = sorted(cluster_stats.collect(), key=lambda row: sum(row.centre))
    centroids = create_local_dataframe(
        labelled.sparkSession,
        [(*row, cluster_no) for cluster_no, row in enumerate(rows)],
        "label int, centre array<double>, is_mixed boolean, cluster_no int",
    )
    squared_diffs = [
        (value - F.col("centre")[i]) ** 2 for i, value in enumerate(values)
    ]
    clustered = labelled.join(F.broadcast(centroids), "label").withColumns(
        {
            "mean_light": sum(values) / BLOCKS_PER_DAY,
            "distance": F.sqrt(sum(squared_diffs)),
        }
    )
    return (
        clustered.drop("centre"),
        [row.label for row in rows],
        any(row.is_mixed for row in rows),
    )
