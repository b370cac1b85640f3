"""Occasional maintenance jobs for the warehouse tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    struct,
    when,
)

from spinlog.operators import duplicates
from spinlog.operators.catalog import artist_names
from spinlog.operators.joins import lookup_join
from spinlog.operators.loading import PLAY_KEY
from spinlog.operators.lookups import get_latest_metadata
from spinlog.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Track metadata columns, each mapped to the sentinel that, like null, marks a missing value.
MISSING_VALUES = {"album_name": None, "duration_ms": 0, "global_playcount": 0}


def backfill_metadata(warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    """Fill missing metadata from the latest lookup that has it, and return the updated tracks.

    A load uses only a track's first lookup, so a failed lookup would otherwise leave a permanent
    gap. Known values are never overwritten, and the updates are written atomically.
    """
    join_keys = ["artist", "name"]
    metadata = get_latest_metadata(lookups).withColumnRenamed("track", "name")
    metadata = metadata.select(*join_keys, struct(*MISSING_VALUES).alias("offer"))
    history = warehouse.history()
    tracks = lookup_join(
        history.tracks, artist_names(history), "artist_id", spread_by="id"
    )
    fill_values = {
        name: when(isnull(name) | (col(name) == sentinel), col("offer")[name])
        for name, sentinel in MISSING_VALUES.items()
    }
    with_metadata = lookup_join(tracks, metadata, join_keys, spread_by="id")
    changed = with_metadata.filter(greatest(*map(isnotnull, fill_values.values())))
    filled_cols = {name: coalesce(value, name) for name, value in fill_values.items()}
    return warehouse.tracks.upsert(changed.withColumns(filled_cols))


def merge_duplicate_artists(warehouse: Warehouse) -> dict[str, int]:
    """Merge each `duplicate_artists` group into its canonical artist, and count the rows removed.

    Tracks are then deduplicated by artist and name, and plays by track and timestamp, keeping the
    lowest id. The warehouse's `merged` tables map each removed id to its replacement.

    Plays are rewritten before tracks, and tracks before artists, so an interruption leaves no
    orphaned rows. Because this moves plays between artists, a rerun reuses the recorded mapping
    for artists whose merge is still pending.
    """
    history = warehouse.history()
    merged = warehouse.merged
    artist_map = (
        merged["artists"].read().join(history.artists, ["id", "name"], "left_semi")
    )
    if artist_map.isEmpty():
        groups = duplicates.duplicate_artists(history).withColumnRenamed(
            "main_id", "kept_id"
        )
        artist_map = merged["artists"].upsert(
            groups.filter(col("id") != col("kept_id"))
        )
    all_tracks = duplicates.remap_foreign_key(history.tracks, "artist_id", artist_map)
    with_artist = lookup_join(
        all_tracks, artist_names(history), "artist_id", spread_by="id"
    )
    track_map = merged["tracks"].upsert(
        duplicates.find_duplicates(with_artist, ["artist_id", "name"])
    )
    all_plays = duplicates.remap_foreign_key(history.scrobbles, "track_id", track_map)
    play_map = merged["scrobbles"].upsert(
        duplicates.find_duplicates(all_plays, PLAY_KEY)
    )

    removed = {
        "artists": artist_map.count(),
        "tracks": track_map.count(),
        "scrobbles": play_map.count(),
    }
    if removed["scrobbles"] or removed["tracks"]:
        warehouse.scrobbles.replace(
            all_plays.join(play_map.select("id"), "id", "left_anti")
        )
    if removed["tracks"] or removed["artists"]:
        warehouse.tracks.replace(
            all_tracks.join(track_map.select("id"), "id", "left_anti")
        )
    if removed["artists"]:
        warehouse.artists.replace(
            history.artists.join(artist_map.select("id"), "id", "left_anti")
        )
    log.info("Rows removed by the merge: %s", removed)
    return removed
