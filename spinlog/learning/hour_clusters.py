"""Cluster artists by the distribution of their plays over the hours of the day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    lit,
    transform,
    when,
)

from spinlog.history import History
from spinlog.operators.catalog import plays_per_artist
from spinlog.operators.timeline import HOURS
from spinlog.sources.scratch import materialize

# k-means can produce an empty cluster, in which case it is retried with the next seed.
SEEDS = range(10)


def cluster_hour_profiles(
    history: History, n_clusters: int = 4, min_plays: int = 50
) -> DataFrame:
    """Assign a `cluster` to each artist with at least `min_plays`, using k-means on hourly shares.

    Each artist's shares sum to 1, so all artists have equal weight regardless of play count.
    """
    counts = plays_per_artist(history.timed(), history.clock.hour().alias("hour"))
    hour_cols = (
        when(col("hour") == hour, col("scrobbles")).otherwise(0) for hour in HOURS
    )
    artists = counts.groupBy("artist").agg(
        F.sum("scrobbles").alias("plays"), array(*map(F.sum, hour_cols)).alias("hours")
    )
    profiles = materialize(
        artists.filter(col("plays") >= min_plays).select(
            "artist",
            "plays",
            (array_position("hours", array_max("hours")) - 1).alias("peak_hour"),
            transform("hours", lambda count: count / col("plays")).alias("shares"),
        )
    )
    k = profiles.select("shares").distinct().limit(n_clusters).count()
    labelled = (
        _run_kmeans(profiles, k) if k > 1 else profiles.withColumn("label", lit(0))
    )
    cluster = col("label").cast("long").alias("cluster")
    return labelled.select("artist", "plays", "peak_hour", cluster)


def _run_kmeans(profiles: DataFrame, k: int) -> DataFrame:
    features_df = profiles.withColumn("features", array_to_vector(col("shares")))
    kmeans = KMeans(k=k, initSteps=k, maxIter=100, predictionCol="label")
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model.transform(features_df)
