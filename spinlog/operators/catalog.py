"""The track catalog: tracks with their artists and play counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, zeroifnull

from spinlog.history import History
from spinlog.operators.joins import lookup_join
from spinlog.operators.ordering import Order, numbered


def play_count_order() -> Order:
    return [desc("scrobbles"), "track_id"]


def track_attributes(history: History) -> DataFrame:
    """Return the tracks table with report column names: `track_id`, `track` and `album`."""
    renames = {"id": "track_id", "name": "track", "album_name": "album"}
    return history.tracks.withColumnsRenamed(renames)


def artist_names(history: History) -> DataFrame:
    """Return the artists table with report column names: `artist_id` and `artist`."""
    return history.artists.withColumnsRenamed({"id": "artist_id", "name": "artist"})


def tracks_with_artists(history: History, how: str = "inner") -> DataFrame:
    """Join tracks to their `artist`. Use `how="left"` to keep tracks with no matching artist."""
    return lookup_join(
        track_attributes(history),
        artist_names(history),
        "artist_id",
        how,
        spread_by="track_id",
    )


def aggregate_by_track(history: History, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute named aggregates over plays per `track_id`, in one scan that reports can share."""
    by_track = history.scrobbles.groupBy("track_id")
    return by_track.agg(*(expr.alias(name) for name, expr in aggregates.items()))


def plays_per_track(history: History, *periods: Column) -> DataFrame:
    """Count `scrobbles` per `track_id` and, optionally, per calendar period.

    Aggregating before any join reduces a hot track to one row, or one row per period.
    """
    return history.scrobbles.groupBy("track_id", *periods).agg(
        count("*").alias("scrobbles")
    )


def plays_per_artist(history: History, period: Column) -> DataFrame:
    """Count `scrobbles` per `artist` name and calendar period."""
    counts = plays_per_track(history, period)
    joined = counts.join(
        tracks_with_artists(history).select("track_id", "artist"), "track_id"
    )
    return joined.groupBy("artist", counts.columns[1]).agg(
        F.sum("scrobbles").alias("scrobbles")
    )


def with_play_counts(history: History, tracks: DataFrame) -> DataFrame:
    """Add a `scrobbles` count by `track_id`, defaulting to 0 for tracks that were never played."""
    with_counts = tracks.join(plays_per_track(history), "track_id", "left")
    return with_counts.withColumn("scrobbles", zeroifnull("scrobbles"))


def all_tracks(history: History) -> DataFrame:
    """Return every track that has a known artist, with its play count (0 if never played)."""
    tracks = tracks_with_artists(history).select("track_id", "track", "artist", "album")
    return with_play_counts(history, tracks)


def catalog_pages(
    history: History, page_size: int = 20, page: int | None = None
) -> DataFrame:
    """Paginate the catalog, most played first. Return all pages, or only `page` (1-based)."""
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("The page size and the page number count from 1.")
    catalog, offset = all_tracks(history), 0
    if page is not None:
        catalog, offset = _filter_to_position_range(
            catalog, (page - 1) * page_size, page * page_size
        )
    row_index = col("place") - 1 + offset
    pages = numbered(catalog, play_count_order(), "place").select(
        (floor(row_index / page_size) + 1).alias("page"),
        (row_index % page_size + 1).alias("position"),
        *catalog.columns,
    )
    return pages if page is None else pages.filter(col("page") == page)


def most_played_tracks(history: History, k: int) -> DataFrame:
    """Return the `track_id` of the `k` most played tracks, including those without an artist."""
    with_counts = with_play_counts(history, track_attributes(history))
    return with_counts.orderBy(*play_count_order()).limit(k).select("track_id")


def _filter_to_position_range(
    catalog: DataFrame, start: int, end: int
) -> tuple[DataFrame, int]:
    """Return the tracks at positions [`start`, `end`), including ties, and their row offset."""
    histogram = catalog.groupBy("scrobbles").count()
    histogram = histogram.withColumn(
        "through", F.sum("count").over(Window.orderBy(desc("scrobbles")))
    )
    preceding_rows = col("through") - col("count")
    in_range = histogram.filter((preceding_rows < end) & (col("through") > start))
    min_plays, max_plays, offset = in_range.agg(
        F.min("scrobbles"), F.max("scrobbles"), F.min(preceding_rows)
    ).first()
    return (
        catalog.filter(col("scrobbles").between(lit(min_plays), lit(max_plays))),
        offset or 0,
    )
