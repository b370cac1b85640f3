"""Play-level tables enriched with local time and track metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc_nulls_last

from spinlog.functions.clock import weekday_name
from spinlog.functions.durations import MS_PER_MINUTE
from spinlog.history import History
from spinlog.operators.catalog import (
    artist_names,
    tracks_with_artists,
    track_attributes,
)
from spinlog.sources.scratch import materialize

# Number of recent plays to try per requested row before falling back to joining all plays.
SHORTLIST_FACTOR = 10


def local_time_scrobbles(history: History) -> DataFrame:
    """Build the play model: every play with its local time and calendar fields."""
    clock = history.clock
    return history.scrobbles.select(
        "id",
        "track_id",
        "is_loved",
        col("uts").alias("ts_utc"),
        clock.time().alias("ts_local"),
        clock.day().alias("listen_date"),
        clock.hour().alias("listen_hour"),
        weekday_name(clock.weekday()).alias("day_of_week"),
        clock.month().alias("listen_month"),
    )


def join_plays_to_tracks(history: History, tracks: DataFrame) -> DataFrame:
    """Join plays to `tracks`, which must have one row per `track_id`.

    Sampling for hot keys would scan all plays twice, so skew is left to adaptive query execution.
    This only works if `tracks` isn't the direct result of a join or aggregation on `track_id`.
    """
    return history.scrobbles.join(tracks, "track_id")


def scrobble_facts(history: History) -> DataFrame:
    """Build the denormalized fact table of plays that have a matching track and artist."""
    return join_plays_to_tracks(history, tracks_with_artists(history)).select(
        "id",
        "track_id",
        "uts",
        history.clock.time().alias("ts_local"),
        "is_loved",
        "track",
        "album",
        "duration_ms",
        "global_playcount",
        "artist_id",
        "artist",
    )


def recent_scrobbles(history: History, k: int = 10) -> DataFrame:
    """Return the `k` latest plays that have a matching track and artist.

    A small set of the latest plays nearly always suffices, and can be selected and joined without
    a shuffle. If too few of those candidates match, fall back to joining all plays.
    """
    latest_first = [desc_nulls_last("uts"), "id"]
    candidates = history.scrobbles.orderBy(*latest_first).limit(k * SHORTLIST_FACTOR)
    with_track = broadcast(candidates).join(track_attributes(history), "track_id")
    enriched = materialize(
        broadcast(with_track).join(artist_names(history), "artist_id")
    )
    if enriched.count() < k:
        enriched = scrobble_facts(history)
    latest = enriched.orderBy(*latest_first).limit(k)
    return latest.select(
        "id",
        history.clock.time().alias("ts_local"),
        "track",
        "artist",
        "album",
        (col("duration_ms") / MS_PER_MINUTE).alias("duration_min"),
    )
