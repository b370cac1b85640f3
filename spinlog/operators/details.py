"""Metrics for track detail pages, computed for the whole catalogue or a single `track_id`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from spinlog.functions.clock import weekday_name
from spinlog.functions.durations import MS_PER_DAY
from spinlog.functions.periods import epoch_seconds, recent_period_starts
from spinlog.history import History
from spinlog.operators.catalog import (
    tracks_with_artists,
    aggregate_by_track,
    plays_per_track,
    track_attributes,
)
from spinlog.operators.joins import lookup_join, materialize_lookup
from spinlog.operators.ordering import top_k_per_group
from spinlog.operators.sizing import estimate_partition_count
from spinlog.operators.timeline import HOURS

ALBUM_KEY = ["artist_id", "album"]
WEEKDAYS = range(1, 8)


def detail_aggregates(history: History, as_of: datetime) -> dict[str, Column]:
    """Return the per-track aggregate expressions required by `track_details`."""
    as_of_uts = epoch_seconds(as_of)
    past_uts = when(col("uts") <= as_of_uts, col("uts"))
    recent_counts = {
        f"scrobbles_last_{period}": count_if(col("uts").between(start, as_of_uts))
        for period, start in recent_period_starts(as_of, history.clock).items()
    }
    return {
        "past_plays": count(past_uts),
        "first_uts": F.min(past_uts),
        "last_uts": F.max(past_uts),
    } | recent_counts


def track_details(
    history: History,
    as_of: datetime,
    track_id: int | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the track-details model: metadata, lifetime plays and recent plays up to `as_of`.

    Only played tracks with an artist are included. `duration` is a fraction of a day, as
    spreadsheet time formats expect, and `pct_global_plays` is a fraction, not a percentage.
    Pass `totals` to reuse precomputed per-track `detail_aggregates`.
    """
    history = history.of_track(track_id).until(as_of)
    if totals is None:
        totals = aggregate_by_track(history, detail_aggregates(history, as_of))
    played_tracks = totals.filter(col("past_plays") > 0)
    return played_tracks.join(tracks_with_artists(history), "track_id").select(
        col("track_id").alias("id"),
        col("track").alias("name"),
        "artist",
        "album",
        "global_playcount",
        (col("duration_ms") / MS_PER_DAY).alias("duration"),
        try_divide("past_plays", "global_playcount").alias("pct_global_plays"),
        col("past_plays").alias("scrobbles"),
        history.clock.time("first_uts").alias("first_scrobble"),
        history.clock.time("last_uts").alias("last_scrobble"),
        *(
            f"scrobbles_last_{period}"
            for period in recent_period_starts(as_of, history.clock)
        ),
    )


def recent_activity(
    history: History, as_of: datetime, track_id: int | None = None
) -> DataFrame:
    """Return each played track's shortest recent period with a play, or null if none in a year."""
    candidates = []
    for period, start in recent_period_starts(as_of, history.clock).items():
        play_count = col(f"scrobbles_last_{period}")
        activity = struct(
            lit(period).alias("period"),
            history.clock.time(lit(start)).alias("period_start"),
            play_count.alias("period_scrobbles"),
        )
        candidates.append(when(play_count > 0, activity))
    details = track_details(history, as_of, track_id).withColumn(
        "last", coalesce(*candidates)
    )
    return details.select("id", "scrobbles", "last.*")


def track_daily_history(history: History, track_id: int | None = None) -> DataFrame:
    """Count plays per track and day, with a running total for each track."""
    history = history.of_track(track_id)
    daily_counts = _plays_per_period(history, history.clock.day().alias("day"))
    running_total = F.sum("plays").over(Window.partitionBy("track_id").orderBy("day"))
    return _with_titles(
        history, daily_counts.withColumn("accum_scrobbles", running_total)
    ).select(
        "track_id", "day", "track", col("plays").alias("scrobbles"), "accum_scrobbles"
    )


def track_hours_of_day(history: History, track_id: int | None = None) -> DataFrame:
    """Count plays per track and hour of day, omitting hours with no plays."""
    hour = history.clock.hour().alias("hour")
    return _plays_per_stored_track(history.of_track(track_id), hour).drop("track")


def track_day_of_week(history: History, track_id: int | None = None) -> DataFrame:
    """Count plays per track and weekday (Monday = 1), omitting weekdays with no plays."""
    weekday = history.clock.weekday().alias("day_number")
    return _plays_per_stored_track(history.of_track(track_id), weekday).select(
        "track_id",
        "day_number",
        weekday_name("day_number").alias("day_of_week"),
        "plays",
    )


def album_summary(
    history: History, track_id: int | None = None, scope: str = "album", k: int = 10
) -> DataFrame:
    """Return the top `k` tracks by plays, with their shares, for each album or one track's album.

    Albums are keyed by artist and album name. With `scope="track"`, each track is its own group,
    so its share is 1.
    """
    if scope not in ("album", "track"):
        raise ValueError(f'The scope is "album" or "track", not {scope!r}.')
    tracks = track_attributes(history).dropna(subset=ALBUM_KEY)
    group_cols = ALBUM_KEY if scope == "album" else ["track_id"]
    if track_id is not None:
        target_key = tracks.filter(col("track_id") == track_id).select(group_cols)
        tracks = materialize_lookup(
            tracks.join(broadcast(target_key), group_cols, "left_semi")
        )
        history = history.of_tracks(tracks)
    play_counts = plays_per_track(history).withColumnRenamed("scrobbles", "plays")
    track_plays = play_counts.join(tracks, "track_id")
    totals = track_plays.groupBy(group_cols).agg(
        F.sum("plays").alias("total_album_plays")
    )
    top_tracks = top_k_per_group(
        track_plays, group_cols, [desc("plays"), "track", "track_id"], k
    )
    share = (col("plays") / col("total_album_plays")).alias("pct_of_album")
    return top_tracks.join(totals, group_cols).select(
        *ALBUM_KEY, "track_id", "track", "plays", "total_album_plays", share
    )


def track_links(history: History) -> DataFrame:
    """Return each track's name and the relative link to its page."""
    return history.tracks.select("id", "name", _link("id"))


def profile_aggregates(history: History) -> dict[str, Column]:
    """Return the per-track aggregate expressions required by `track_pages`."""
    hour_col = history.clock.hour()
    weekday_col = history.clock.weekday()
    return {
        "scrobbles": count("*"),
        "hours": array(*(count_if(hour_col == hour) for hour in HOURS)),
        "weekdays": array(*(count_if(weekday_col == weekday) for weekday in WEEKDAYS)),
    }


def track_pages(history: History, totals: DataFrame) -> DataFrame:
    """Build one record per track with its names, hourly and weekday profiles, and album share.

    Unplayed tracks are included. `totals` holds the per-track `profile_aggregates`.
    """
    profiles = totals.select("track_id", "scrobbles", "hours", "weekdays")
    album_totals = (
        profiles.join(track_attributes(history).dropna(subset=ALBUM_KEY), "track_id")
        .groupBy(ALBUM_KEY)
        .agg(F.sum("scrobbles").alias("album_plays"))
    )
    tracks = tracks_with_artists(history, "left")
    tracks = lookup_join(tracks, album_totals, ALBUM_KEY, "left", spread_by="track_id")
    scrobbles = zeroifnull("scrobbles")
    return tracks.join(profiles, "track_id", "left").select(
        col("track_id").alias("id"),
        _link("track_id"),
        "track",
        "artist",
        "album",
        scrobbles.alias("scrobbles"),
        coalesce("hours", _zeros(len(HOURS))).alias("hour_plays"),
        coalesce("weekdays", _zeros(len(WEEKDAYS))).alias("weekday_plays"),
        (scrobbles / col("album_plays")).alias("pct_of_album"),
    )


def _plays_per_stored_track(history: History, period: Column) -> DataFrame:
    return _with_titles(history, _plays_per_period(history, period))


def _plays_per_period(history: History, period: Column) -> DataFrame:
    """Count `plays` per `track_id` and period, in bounded-size partitions keyed by track.

    There are nearly as many groups as plays, too many for map-side aggregation. Partial counts
    are first computed per input partition, so a hot track's task only receives subtotals.
    """
    num_partitions = estimate_partition_count(history.scrobbles)
    plays = (
        history.dated()
        .scrobbles.filter(isnotnull("track_id"))
        .select("track_id", period)
    )
    salted = plays.withColumn("_part", spark_partition_id())
    subtotals = (
        salted.repartition(num_partitions, *salted.columns)
        .groupBy(salted.columns)
        .count()
    )
    by_period = subtotals.repartition(num_partitions, "track_id").groupBy(plays.columns)
    return by_period.agg(zeroifnull(F.sum("count")).alias("plays"))


def _with_titles(history: History, counts: DataFrame) -> DataFrame:
    return counts.join(
        track_attributes(history).select("track_id", "track"), "track_id"
    )


def _link(track_id: str) -> Column:
    return concat(lit("tracks/"), col(track_id).cast("string")).alias("link")


def _zeros(length: int) -> Column:
    return array_repeat(lit(0).cast("long"), length)
