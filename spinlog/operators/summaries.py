"""Summary metrics for all time, for selected years and per year."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    when,
    year,
    zeroifnull,
)

from spinlog.functions.durations import MS_PER_HOUR, MS_PER_MINUTE, total_ms
from spinlog.history import History
from spinlog.operators.catalog import artist_names, plays_per_track, track_attributes
from spinlog.operators.timeline import daily_scrobbles, daily_totals


def total_scrobbles(history: History, years: Iterable[int] | None = None) -> DataFrame:
    """Return one row with the total play count."""
    return history.in_years(years).scrobbles.agg(count("*").alias("total_scrobbles"))


def total_artists(history: History) -> DataFrame:
    """Return one row with the number of stored artists, including those with no plays."""
    return history.artists.agg(count("*").alias("total_artists"))


def active_artists(history: History, years: Iterable[int] | None = None) -> DataFrame:
    """Return one row with the number of artists that have at least one play."""
    return _played_artists(history.in_years(years)).agg(
        count("*").alias("total_artists")
    )


def total_time(history: History, years: Iterable[int] | None = None) -> DataFrame:
    """Return one row with the total minutes listened; null if no play has a known duration."""
    tracks = plays_per_track(history.in_years(years)).join(
        track_attributes(history), "track_id"
    )
    minutes = total_ms("duration_ms", col("scrobbles")) / MS_PER_MINUTE
    return tracks.agg(minutes.alias("total_minutes"))


def avg_counts_per_day(
    history: History, years: Iterable[int] | None = None
) -> DataFrame:
    """Return one row with the mean plays per day, excluding days with no plays."""
    return daily_scrobbles(history, years).agg(_avg_counts())


def avg_daily_time(history: History, years: Iterable[int] | None = None) -> DataFrame:
    """Return one row with the mean hours per day, over days with a play of known duration."""
    return daily_totals(history.in_years(years)).agg(_avg_hours())


def peak_day(history: History, years: Iterable[int] | None = None) -> DataFrame:
    """Return the day with the most plays (the earliest on ties); empty if there are no plays."""
    return daily_scrobbles(history, years).orderBy(desc("scrobbles"), "day").limit(1)


def summary_aggregates() -> list[Column]:
    """Return aggregates over `daily_totals` for the overview's totals, daily means and peak day."""
    return [
        _total_scrobbles(),
        _total_minutes(),
        _avg_counts(),
        _avg_hours(),
        *_peak_day_aggregates(),
    ]


def selected_years_summary(
    history: History, years: Iterable[int] | None = None
) -> DataFrame:
    """Return one row of overview metrics aggregated across the given local years."""
    history = history.in_years(years)
    metrics = daily_totals(history).agg(*summary_aggregates())
    artist_count = active_artists(history).scalar().alias("total_artists")
    return metrics.select(metrics.columns[0], artist_count, *metrics.columns[1:])


def headline(
    history: History, totals: DataFrame, top_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of all-time metrics from `daily_totals` and each dimension's top list."""
    top_entry_cols = []
    for dimension, top_list in top_lists.items():
        top_entry = top_list.filter(col("position") == 1).select(struct("*")).scalar()
        top_entry_cols += [
            top_entry[dimension].alias(f"top_{dimension}"),
            top_entry["scrobbles"].alias(f"top_{dimension}_scrobbles"),
        ]
    return totals.agg(
        _total_scrobbles(), _total_minutes(), *_peak_day_aggregates()
    ).select(
        "total_scrobbles",
        total_artists(history).scalar().alias("total_artists"),
        "total_minutes",
        *top_entry_cols,
        "peak_day",
        "peak_day_scrobbles",
    )


def yearly_comparison(history: History) -> DataFrame:
    """Return metrics per year, including new artists and the year-over-year change in plays."""
    history = history.dated()
    by_year = daily_totals(history).groupBy(year("day").cast("long").alias("year"))
    yearly_metrics = by_year.agg(
        F.sum("scrobbles").alias("scrobbles"),
        count("*").alias("active_days"),
        _avg_counts(),
        _total_minutes(),
        *_peak_day_aggregates(),
    )
    is_first_year = col("year") == F.min("year").over(Window.partitionBy("artist_id"))
    artist_counts = (
        _played_artists(history, year=history.clock.year())
        .withColumn("is_new", is_first_year)
        .groupBy("year")
        .agg(count("*").alias("active"), count_if("is_new").alias("new"))
    )
    prev_year_plays = F.max("scrobbles").over(
        Window.orderBy("year").rangeBetween(-1, -1)
    )
    return yearly_metrics.join(artist_counts, "year", "left").select(
        "year",
        "scrobbles",
        "active_days",
        "avg_counts",
        zeroifnull("active").alias("active_artists"),
        zeroifnull("new").alias("new_artists"),
        "total_minutes",
        "peak_day",
        (col("scrobbles") - prev_year_plays).alias("play_delta"),
    )


def _played_artists(history: History, **periods: Column) -> DataFrame:
    """Return the distinct stored artists that have plays, per period if `periods` are given."""
    tracks = (
        history.scrobbles.withColumns(periods).select("track_id", *periods).distinct()
    )
    artists = tracks.join(track_attributes(history), "track_id").select(
        "artist_id", *periods
    )
    return artists.distinct().join(
        artist_names(history).select("artist_id"), "artist_id"
    )


# The aggregates below expect one input row per day.


def _total_scrobbles() -> Column:
    return zeroifnull(F.sum("scrobbles")).alias("total_scrobbles")


def _total_minutes() -> Column:
    return (F.sum("listen_ms") / MS_PER_MINUTE).alias("total_minutes")


def _avg_counts() -> Column:
    return avg(_null_if_undated(col("scrobbles"))).alias("avg_counts")


def _avg_hours() -> Column:
    return (avg(_null_if_undated(col("listen_ms"))) / MS_PER_HOUR).alias("avg_hours")


def _peak_day_aggregates() -> list[Column]:
    peak_sort_key = _null_if_undated(struct(-col("scrobbles"), "day"))
    return [
        min_by("day", peak_sort_key).alias("peak_day"),
        F.max(_null_if_undated(col("scrobbles"))).alias("peak_day_scrobbles"),
    ]


def _null_if_undated(value: Column) -> Column:
    """Set `value` to null where `day` is null, so that aggregates ignore undated plays."""
    return when(col("day").isNotNull(), value)
