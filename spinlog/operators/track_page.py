"""Build the track page tables for a small set of selected tracks.

Plays are filtered to the selected tracks, or to their albums, at scan time. Only the chart ranks
depend on all other tracks.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    unix_date,
)

from spinlog.history import History
from spinlog.operators import charts, details, search, versions
from spinlog.operators.catalog import track_attributes
from spinlog.operators.details import ALBUM_KEY
from spinlog.operators.joins import materialize_lookup


def build_track_page(
    history: History, as_of: datetime, track_id: int | None = None, **filters: str
) -> dict[str, DataFrame]:
    """Build one track's page tables, by id or else by `track`, `artist` and `album` filters."""
    if track_id is None:
        return build_page_tables(
            history, search.select_track(history, **filters), as_of
        )
    return build_page_tables(
        history, track_attributes(history.of_track(track_id)), as_of
    )


def build_page_tables(
    history: History, selected: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Build the page tables for the selected tracks. `track_id` identifies each row's page."""
    track_ids = materialize_lookup(selected.select("track_id").distinct())
    track_history = history.of_tracks(track_ids)
    albums = materialize_lookup(
        track_attributes(track_history).select("track_id", *ALBUM_KEY)
    )
    album_tracks = track_attributes(history).join(
        albums.select(ALBUM_KEY), ALBUM_KEY, "left_semi"
    )
    album_summaries = details.album_summary(
        history.of_tracks(materialize_lookup(album_tracks))
    )
    ranks = charts.track_ranks(history, as_of).withColumnRenamed("id", "track_id")
    similar = versions.similar_tracks(history.tracks, track_ids)
    return {
        "details": details.track_details(track_history, as_of).withColumnRenamed(
            "id", "track_id"
        ),
        "ranks": ranks.join(track_ids, "track_id", "left_semi"),
        "daily_history": details.track_daily_history(track_history),
        "hours": details.track_hours_of_day(track_history),
        "weekdays": details.track_day_of_week(track_history),
        "album": albums.join(
            album_summaries.withColumnRenamed("track_id", "id"), ALBUM_KEY
        ),
        "similar": similar.withColumnRenamed("seed_id", "track_id"),
    }


def assemble_request_pages(
    selected: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each `select_tracks` row to its ranks and its page's lists, collected into arrays."""

    def collect_sorted(table_name: str, *struct_fields: Column | str) -> DataFrame:
        entries = sort_array(collect_list(struct(*struct_fields)))
        return tables[table_name].groupBy("track_id").agg(entries.alias(table_name))

    pages = selected.select("request_id", "track_id", "scrobbles")
    for section in (
        tables["ranks"].select("track_id", "rank_4w", "rank_6m"),
        collect_sorted("daily_history", -unix_date("day"), "day", "scrobbles"),
        collect_sorted("album", -col("plays"), "track", "id"),
        collect_sorted("similar", "id"),
    ):
        pages = pages.join(section, "track_id", "left")
    array_fields = {
        "history_days": "daily_history.day",
        "history_plays": "daily_history.scrobbles",
        "album_ids": "album.id",
        "similar_ids": "similar.id",
    }
    arrays = (
        coalesce(field, array()).alias(name) for name, field in array_fields.items()
    )
    return pages.select(
        "request_id", "track_id", "scrobbles", "rank_4w", "rank_6m", *arrays
    )
