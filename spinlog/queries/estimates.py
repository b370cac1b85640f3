"""Sketches, listening flow rankings and ML models. These have no exact SQL equivalent."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spinlog.learning import durations, forecast, hour_clusters, neighbours, skips
from spinlog.operators import sessions, sketches
from spinlog.queries.common import AS_OF
from spinlog.sources.data_folder import read_history, read_table

SKIPS_LEARNED_BEFORE = datetime(2025, 1, 1, tzinfo=timezone.utc)


def approx_active_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct artists and tracks played per month, per year and overall."""
    return sketches.approx_active_catalog(read_history(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's heavy-hitter tracks without keeping a count for every track."""
    return sketches.approx_heavy_tracks(read_history(spark, data_dir))


def approx_play_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 75th, 90th and 99th percentiles of plays per track for each year."""
    return sketches.approx_play_count_quantiles(read_history(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by incoming listening transitions from other artists."""
    return sessions.artist_flow_rank(read_table(spark, data_dir, "staged_plays"))


def similar_tracks_by_listening(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find each track's nearest neighbours based on listening co-occurrence."""
    return neighbours.similar_tracks_by_listening(
        read_table(spark, data_dir, "staged_plays"), k
    )


def impute_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for tracks that lack one, and for a held-out test set of known ones."""
    return durations.impute_durations(read_table(spark, data_dir, "tracks")).predictions


def forecast_track_plays(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each track's plays in a four-week chart period from the preceding history."""
    return forecast.forecast_track_plays(
        read_history(spark, data_dir), as_of
    ).predictions


def cluster_hour_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster artists by the hours of the day at which they are played."""
    return hour_clusters.cluster_hour_profiles(read_history(spark, data_dir), clusters)


def predict_export_skips(
    spark: SparkSession, data_dir: str, train_before: datetime = SKIPS_LEARNED_BEFORE
) -> DataFrame:
    """Train on exported playbacks before `train_before`, and predict later skip probabilities."""
    files = read_table(spark, data_dir, "export_files")
    return skips.predict_skips(files, train_before).predictions
