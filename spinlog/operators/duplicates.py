"""Detect artists stored under multiple spellings and remap tracks and plays when merging them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from spinlog.functions.text import normalize_name
from spinlog.history import History
from spinlog.operators.joins import lookup_join
from spinlog.operators.rankings import played_tracks
from spinlog.sources.scratch import materialize


def duplicate_artists(history: History) -> DataFrame:
    """Find artists whose names match after normalizing case, whitespace and Unicode form.

    Each row includes the artist's `scrobbles` and its duplicate group's size and total plays.
    `main_id` is the group's most played artist, with ties broken by lowest id.
    """
    by_artist = played_tracks(history).groupBy(col("artist_id").alias("id"))
    play_counts = by_artist.agg(F.sum("scrobbles").alias("scrobbles"))
    normalized = history.artists.withColumn("spelling", normalize_name(col("name")))
    artists = materialize(
        normalized.join(play_counts, "id", "left").fillna({"scrobbles": 0})
    )
    groups = artists.groupBy("spelling").agg(
        min_by("id", struct(-col("scrobbles"), "id")).alias("main_id"),
        count("*").alias("group_artists"),
        F.sum("scrobbles").alias("group_scrobbles"),
    )
    duplicate_groups = groups.filter(col("group_artists") > 1)
    return lookup_join(artists, duplicate_groups, "spelling", spread_by="id").drop(
        "spelling"
    )


def find_duplicates(df: DataFrame, key: list[str]) -> DataFrame:
    """Return all but the lowest-id row per key, with that id as `kept_id`. Skip keys with nulls."""
    non_null = df.dropna(subset=key)
    groups = non_null.groupBy(key).agg(
        F.min("id").alias("kept_id"), count("*").alias("size")
    )
    duplicate_keys = materialize(groups.filter(col("size") > 1).drop("size"))
    return lookup_join(non_null, duplicate_keys, key, spread_by="id").filter(
        col("id") > col("kept_id")
    )


def remap_foreign_key(
    df: DataFrame, foreign_key: str, duplicates: DataFrame
) -> DataFrame:
    """Replace each `foreign_key` value that matches an `id` in `duplicates` with its `kept_id`."""
    id_mapping = duplicates.select(col("id").alias(foreign_key), "kept_id")
    joined = lookup_join(df, id_mapping, foreign_key, "left", spread_by="id")
    return joined.withColumn(foreign_key, coalesce("kept_id", foreign_key)).select(
        df.columns
    )
