"""Play counts and top lists by artist, album and track title.

Grouping is by name only, so identical titles or album names are merged across artists.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from spinlog.history import History
from spinlog.operators.catalog import (
    artist_names,
    tracks_with_artists,
    plays_per_track,
    track_attributes,
)
from spinlog.operators.ordering import top_k, top_k_per_group

DIMENSIONS = ("artist", "album", "track")


def played_tracks(history: History, counts: DataFrame | None = None) -> DataFrame:
    """Return the title, album, `artist_id` and `scrobbles` of each played track.

    Pass `counts` to reuse precomputed play counts per track and period.
    """
    if counts is None:
        counts = plays_per_track(history)
    else:
        counts = counts.groupBy("track_id").agg(F.sum("scrobbles").alias("scrobbles"))
    tracks = counts.join(track_attributes(history), "track_id")
    return tracks.select("track", "album", "artist_id", "scrobbles")


def plays_by_name(history: History, counts: DataFrame, dimension: str) -> DataFrame:
    """Aggregate `played_tracks` output by "artist", "album" or "track"."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"The dimension is one of {DIMENSIONS}, not {dimension!r}.")
    total = F.sum("scrobbles").alias("scrobbles")
    if dimension == "artist":
        counts = (
            counts.groupBy("artist_id")
            .agg(total)
            .join(artist_names(history), "artist_id")
        )
    return counts.filter(col(dimension).isNotNull()).groupBy(dimension).agg(total)


def play_counts(
    history: History, dimension: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Count plays per "artist", "album" or "track" name, optionally filtered to local `years`."""
    history = history.in_years(years)
    return plays_by_name(history, played_tracks(history), dimension)


def get_top_names(counts: DataFrame, dimension: str, k: int = 10) -> DataFrame:
    """Return the `k` most played names from `play_counts` output, breaking ties by name."""
    return top_k(counts, [desc("scrobbles"), dimension], k)


def top_list(
    history: History, dimension: str, years: Iterable[int] | None = None, k: int = 10
) -> DataFrame:
    """Return the `k` most played "artist", "album" or "track" names across the given years."""
    return get_top_names(play_counts(history, dimension, years), dimension, k)


def yearly_top_lists(history: History, k: int = 10) -> DataFrame:
    """Return each year's top artists, albums and titles, with their previous-year position."""
    by_year = history.dated().scrobbles.groupBy(
        "track_id", history.clock.year().alias("year")
    )
    counts = (
        by_year.count()
        .join(tracks_with_artists(history, "left"), "track_id")
        .unpivot(["year", "count"], list(DIMENSIONS), "dimension", "name")
        .filter(col("name").isNotNull())
        .groupBy("year", "dimension", "name")
        .agg(F.sum("count").alias("scrobbles"))
    )
    top_lists = top_k_per_group(
        counts, ["year", "dimension"], [desc("scrobbles"), "name"], k
    )
    prev_year_window = (
        Window.partitionBy("dimension", "name").orderBy("year").rangeBetween(-1, -1)
    )
    prev_position = F.max("position").over(prev_year_window).alias("prev_position")
    return top_lists.select(
        "year", "dimension", "position", "name", "scrobbles", prev_position
    )
