"""Match versions of a song, such as live recordings and remasters, by base title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from spinlog.functions.durations import is_duration_missing
from spinlog.functions.text import base_title
from spinlog.history import History
from spinlog.operators.catalog import all_tracks
from spinlog.operators.graphs import connected_components
from spinlog.operators.joins import lookup_join, materialize_lookup
from spinlog.operators.ordering import lower_median
from spinlog.sources.scratch import materialize

SONG_KEY = ["artist_id", "base_title"]


def similar_tracks(tracks: DataFrame, seeds: DataFrame) -> DataFrame:
    """For each seed `track_id`, return the other tracks with the same base title, by any artist.

    Use `base_title_groups` for the whole catalogue, since common titles produce too many pairs.
    """
    with_titles = _with_base_title(tracks)
    seed_ids = seeds.select(col("track_id").alias("id"))
    seed_titles = with_titles.join(seed_ids, "id", "left_semi").select(
        col("id").alias("seed_id"), "base_title"
    )
    matches = lookup_join(
        with_titles, materialize_lookup(seed_titles), "base_title", spread_by="id"
    )
    url = concat(lit("/tracks/"), col("id").cast("string")).alias("track_url")
    return matches.filter(col("id") != col("seed_id")).select(
        "seed_id", "id", "track", url
    )


def base_title_groups(tracks: DataFrame) -> DataFrame:
    """Return each track's base title and the number of other tracks, by any artist, sharing it."""
    with_titles = _with_base_title(tracks)
    other_counts = with_titles.groupBy("base_title").agg(
        (count("*") - 1).alias("others")
    )
    shared_titles = other_counts.filter(col("others") > 0)
    return lookup_join(
        with_titles, shared_titles, "base_title", "left", spread_by="id"
    ).select("id", "track", "base_title", zeroifnull("others").alias("similar_count"))


def song_counts_across_versions(history: History) -> DataFrame:
    """Count plays and versions per artist and base title, and find the most played version."""
    by_song = all_tracks(history).groupBy(
        "artist", base_title(col("track")).alias("base_title")
    )
    songs = by_song.agg(
        count("*").alias("versions"),
        F.sum("scrobbles").alias("scrobbles"),
        F.min(struct(-col("scrobbles"), "track_id", "track")).alias("top"),
    )
    top_version = {"top_track_id": col("top.track_id"), "top_track": col("top.track")}
    return songs.withColumns(top_version).drop("top")


def durations_from_versions(tracks: DataFrame) -> DataFrame:
    """Estimate each missing duration as the median of the same artist's other versions."""
    with_titles = _with_base_title(tracks).dropna(subset="artist_id")
    missing = with_titles.filter(is_duration_missing())
    known = with_titles.filter(col("duration_ms") > 0)
    donors = lookup_join(
        known,
        missing.select(SONG_KEY).distinct(),
        SONG_KEY,
        "left_semi",
        spread_by="id",
    )
    medians = lower_median(donors, SONG_KEY, "duration_ms")
    return lookup_join(missing, medians, SONG_KEY, spread_by="id").select(
        "id", "track", col("size").alias("donors"), col("median").alias("proposed_ms")
    )


def release_families(tracks: DataFrame) -> DataFrame:
    """Group each artist's tracks into connected components linked by album or base title.

    Each album is first contracted to one node, and each song is assigned to its lowest album node.
    The iterative search then only processes edges between albums, far fewer than there are tracks.
    """
    with_titles = _with_base_title(tracks)
    album_key = ["artist_id", "album_name"]
    albums = (
        with_titles.dropna(subset=album_key)
        .groupBy(album_key)
        .agg(F.min("id").alias("album_node"))
    )
    members = lookup_join(with_titles, albums, album_key, "left", spread_by="id")
    # A track with an album but no artist gets its own album node.
    album_node = when(isnotnull("album_name"), coalesce("album_node", "id"))
    members = materialize(
        members.select("id", *SONG_KEY, album_node.alias("album_node"))
    )

    song_node = coalesce(F.min("album_node"), F.min("id")).alias("node")
    songs = members.dropna(subset="artist_id").groupBy(SONG_KEY).agg(song_node)
    members = lookup_join(members, songs, SONG_KEY, "left", spread_by="id")
    node = coalesce("node", "id").alias("node")
    members = materialize(members.select("id", "album_node", node))

    components = connected_components(members.select("album_node", "node"))
    members = lookup_join(members, components, "node", "left", spread_by="id")
    members = members.withColumn("component", coalesce("component", "node"))
    families = members.groupBy("component").agg(
        F.min("id").alias("family_id"),
        count("*").alias("family_tracks"),
        count_if(col("id") == col("album_node")).alias("family_albums"),
    )
    members = lookup_join(members, families, "component", spread_by="id")
    return members.select("id", "family_id", "family_tracks", "family_albums")


def _with_base_title(tracks: DataFrame) -> DataFrame:
    with_titles = tracks.withColumn("base_title", base_title(col("name")))
    return with_titles.withColumnRenamed("name", "track")
