"""Charts: play counts and ranks per period, with period-over-period movement.

Tied entries share a rank and leave a gap after them. Entries with no plays in a period are unranked.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
)

from spinlog.functions.clock import TimeRange
from spinlog.functions.periods import chart_periods, epoch_seconds
from spinlog.history import History
from spinlog.operators.catalog import (
    artist_names,
    tracks_with_artists,
    aggregate_by_track,
    plays_per_artist,
    track_attributes,
)
from spinlog.operators.ordering import rank_distinct_counts, top_k_per_group
from spinlog.sources.scratch import materialize

CHARTS = ("4w", "6m")
CHART_DAYS = 28


def period_aggregates(
    as_of: datetime, charts: Sequence[str] = CHARTS
) -> dict[str, Column]:
    """Build aggregates that count plays in each chart's current and previous periods."""
    return {
        name: count_if(period.holds())
        for name, period in _chart_time_ranges(as_of, charts).items()
    }


def period_play_counts(
    history: History, as_of: datetime, charts: Sequence[str] = CHARTS
) -> DataFrame:
    """Count plays per chart period in one scan, for each track `id` played in any period."""
    start = min(period.first for period in _chart_time_ranges(as_of, charts).values())
    recent_history = history.during(TimeRange(start, epoch_seconds(as_of)))
    return _filter_to_stored_tracks(
        history, aggregate_by_track(recent_history, period_aggregates(as_of, charts))
    )


def period_ranks(
    history: History, as_of: datetime, charts: Sequence[str] = CHARTS
) -> DataFrame:
    """Return `period_play_counts` with a rank column for each count column."""
    return _with_ranks(period_play_counts(history, as_of, charts), "id")


def track_ranks(
    history: History, as_of: datetime, totals: DataFrame | None = None
) -> DataFrame:
    """Build the chart model: each track's plays, rank and movement, in columns suffixed by chart.

    Pass `totals` to reuse precomputed `period_aggregates` per track.
    """
    if totals is None:
        counts = period_play_counts(history, as_of)
    else:
        count_cols = list(_chart_time_ranges(as_of, CHARTS))
        played_tracks = totals.filter(greatest(*count_cols) > 0).select(
            "track_id", *count_cols
        )
        counts = _filter_to_stored_tracks(history, played_tracks)
    columns = [
        column.alias(f"{name}_{chart}")
        for chart in CHARTS
        for name, column in _movement_columns(chart).items()
    ]
    return _with_ranks(counts, "id").select("id", *columns)


def track_rank_lookup(ranks: DataFrame, track_id: int | None = None) -> DataFrame:
    """Return the track page's view of the chart model, which omits the `play_pct_delta` columns."""
    projected = ranks.drop(*(f"play_pct_delta_{chart}" for chart in CHARTS))
    return projected if track_id is None else projected.filter(col("id") == track_id)


def unpivot_charts(ranks: DataFrame, *keys: str) -> DataFrame:
    """Unpivot chart-suffixed count and rank columns into one row per chart `period`."""
    metric_names = (
        "play_count",
        "prev_play_count",
        "rank",
        "prev_rank",
        "rank_delta",
        "rank_status",
    )
    structs = []
    for chart in CHARTS:
        movement = _movement_columns(chart)
        metrics = (movement[name].alias(name) for name in metric_names)
        structs.append(struct(lit(chart).alias("period"), *metrics))
    return ranks.select(*keys, inline(array(*structs)))


def artist_ranks(history: History, as_of: datetime) -> DataFrame:
    """Build both charts for artists, using the same periods and rules as the track charts."""
    counts = period_play_counts(history, as_of)
    artists = tracks_with_artists(history).select(col("track_id").alias("id"), "artist")
    sums = [F.sum(name).alias(name) for name in counts.columns if name != "id"]
    by_artist = counts.join(artists, "id").groupBy("artist").agg(*sums)
    return unpivot_charts(_with_ranks(by_artist, "artist"), "artist")


def chart_movers(
    history: History, as_of: datetime, chart: str = "4w", k: int = 10
) -> DataFrame:
    """Return a chart's top `k` rank gains and losses, and its highest new entries and drop-outs."""
    changes = period_ranks(history, as_of, [chart]).withColumns(
        _movement_columns(chart)
    )
    changes = changes.filter(col("rank_status") != "unchanged").withColumnRenamed(
        "id", "track_id"
    )
    sort_key = coalesce(-F.abs("rank_delta"), "rank", "prev_rank")
    movers = top_k_per_group(changes, ["rank_status"], [sort_key, "track_id"], k)
    # Safe to broadcast: there are at most 4 * k movers, regardless of catalog size.
    with_track = broadcast(movers).join(track_attributes(history), "track_id")
    return with_track.join(artist_names(history), "artist_id", "left").select(
        "rank_status", "position", "track_id", "track", "artist", "rank", "prev_rank"
    )


def weekly_chart_history(history: History, k: int = 100) -> DataFrame:
    """Build the four-week track chart for every Monday, down to rank `k`, with cumulative stats.

    A chart covers the 28 local days before its date. `prev_rank` is the rank 28 days earlier, even
    if outside the top `k`; `weeks_on_chart` and `peak_rank` cover the track's entries to date.
    """
    counts = materialize(_plays_by_chart_date(history))
    ranks = rank_distinct_counts(counts, ["chart_date"], "play_count")
    count_keys = ["chart_date", "play_count"]
    entry_keys = ["chart_date", "track_id"]
    track_window = Window.partitionBy("track_id").orderBy("chart_date")
    top_k_ranks = broadcast(ranks.filter(col("rank") <= k))
    entries = materialize(
        counts.join(top_k_ranks, count_keys)
        .withColumn("weeks_on_chart", count("*").over(track_window))
        .withColumn("peak_rank", F.min("rank").over(track_window))
    )

    def shift_chart_date(df: DataFrame, days: int) -> DataFrame:
        return df.withColumn("chart_date", date_add("chart_date", days))

    prev_counts = counts.join(
        shift_chart_date(entries, -CHART_DAYS), entry_keys, "left_semi"
    )
    prev_ranks = prev_counts.join(ranks, count_keys).select(
        *entry_keys, col("rank").alias("prev_rank")
    )
    return entries.join(
        shift_chart_date(prev_ranks, CHART_DAYS), entry_keys, "left"
    ).select(
        *entry_keys, "play_count", "rank", "prev_rank", "weeks_on_chart", "peak_rank"
    )


def trailing_artist_plays(history: History) -> DataFrame:
    """Count artist plays in 28-day windows starting every Monday. Each play is in four windows."""
    weekly_counts = plays_per_artist(
        history.timed(), history.clock.week().alias("week")
    )
    window_starts = array(*(date_sub("week", days) for days in range(0, CHART_DAYS, 7)))
    periods = weekly_counts.select(
        explode(window_starts).alias("period_start"), "artist", "scrobbles"
    )
    return periods.groupBy("period_start", "artist").agg(
        F.sum("scrobbles").alias("plays")
    )


def _chart_time_ranges(as_of: datetime, charts: Sequence[str]) -> dict[str, TimeRange]:
    periods, time_ranges = chart_periods(as_of), {}
    for chart in charts:
        time_ranges[f"play_count_{chart}"] = periods[chart].current
        time_ranges[f"prev_play_count_{chart}"] = periods[chart].previous
    return time_ranges


def _filter_to_stored_tracks(history: History, counts: DataFrame) -> DataFrame:
    return counts.withColumnRenamed("track_id", "id").join(
        history.tracks.select("id"), "id"
    )


def _plays_by_chart_date(history: History) -> DataFrame:
    """Return each track's `play_count` for the 28 days before every Monday, omitting zero counts.

    Each week with plays generates the track's chart rows up to its next week with plays. The counts
    are rolling sums over the last four, three, two and one weeks, avoiding a second aggregation.
    """
    week = unix_date(history.clock.week()).alias("week")
    weekly_counts = history.timed().scrobbles.groupBy("track_id", week).count()
    track_window = Window.partitionBy("track_id").orderBy("week")
    rolling_sums = [
        F.sum("count").over(track_window.rangeBetween(day, 0))
        for day in (-21, -14, -7, 0)
    ]
    charts = (
        weekly_counts.join(track_attributes(history), "track_id")
        .withColumns(
            {"sums": array(*rolling_sums), "next_week": lead("week").over(track_window)}
        )
        .select(
            "track_id", "week", "next_week", posexplode("sums").alias("n", "play_count")
        )
    )
    chart_day = col("week") + 7 * (col("n") + 1)
    return charts.filter(isnull("next_week") | (chart_day <= col("next_week"))).select(
        date_from_unix_date(chart_day).alias("chart_date"), "track_id", "play_count"
    )


def _with_ranks(counts: DataFrame, key: str) -> DataFrame:
    """Add a `*rank*` column for each `*play_count*` column. Expects one row per key."""
    count_cols = [name for name in counts.columns if name != key]
    by_period = counts.select(
        key, posexplode(array(*count_cols)).alias("period", "play_count")
    )
    # Safe to broadcast: one row per distinct count, so the size is O(sqrt(total plays)).
    ranks = broadcast(rank_distinct_counts(by_period, ["period"], "play_count"))
    columns = []
    for period, name in enumerate(count_cols):
        for metric in ("play_count", "rank"):
            value = F.max(when(col("period") == period, col(metric)))
            columns.append(value.alias(name.replace("play_count", metric)))
    return (
        by_period.join(ranks, ["period", "play_count"], "left")
        .groupBy(key)
        .agg(*columns)
    )


def _movement_columns(chart: str) -> dict[str, Column]:
    plays = col(f"play_count_{chart}")
    prev_plays = col(f"prev_play_count_{chart}")
    rank = col(f"rank_{chart}")
    prev_rank = col(f"prev_rank_{chart}")
    rank_delta = prev_rank - rank
    status = (
        when(rank_delta > 0, "improved")
        .when(rank_delta < 0, "declined")
        .when(rank_delta == 0, "unchanged")
        .when(rank.isNotNull(), "new entry")
        .when(prev_rank.isNotNull(), "dropped out")
        .otherwise("not ranked")
    )
    return {
        "play_count": plays,
        "prev_play_count": prev_plays,
        "play_delta": plays - prev_plays,
        "play_pct_delta": try_divide(plays - prev_plays, prev_plays),
        "rank": rank,
        "prev_rank": prev_rank,
        "rank_delta": rank_delta,
        "rank_status": status,
        "has_rank_delta": rank_delta.isNotNull(),
    }
