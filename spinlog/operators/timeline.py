"""Listening activity aggregated by local hour, day, week and year.

"Listening time" sums the catalog duration of each track played, ignoring unknown durations.
Window functions here run over daily or weekly rows, so their size is bounded by the date range.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    trunc,
    unix_date,
    zeroifnull,
)

from spinlog.functions.clock import Clock, TimeRange, hour_label
from spinlog.functions.durations import MS_PER_HOUR, total_ms
from spinlog.history import History
from spinlog.operators.catalog import (
    plays_per_artist,
    plays_per_track,
    track_attributes,
)

HOURS = range(24)


def available_years(history: History) -> DataFrame:
    """Return the local years with at least one play."""
    return (
        history.dated().scrobbles.select(history.clock.year().alias("year")).distinct()
    )


def daily_scrobbles(history: History, years: Iterable[int] | None = None) -> DataFrame:
    """Count plays per day. Days with no plays are omitted."""
    plays = history.in_years(years).dated().scrobbles
    return plays.groupBy(history.clock.day().alias("day")).agg(
        count("*").alias("scrobbles")
    )


def daily_track_counts(history: History) -> DataFrame:
    """Count `scrobbles` per `track_id` and `day`."""
    return plays_per_track(history, history.clock.day().alias("day"))


def daily_totals(history: History, counts: DataFrame | None = None) -> DataFrame:
    """Return total `scrobbles` per `day`, plus `known_scrobbles` and `listen_ms` for stored tracks.

    Undated plays are aggregated into a row with a null day. All overview series and averages are
    derived from this small table. Pass `counts` to reuse precomputed `daily_track_counts` output.
    """
    counts = daily_track_counts(history) if counts is None else counts
    durations = track_attributes(history).select(
        "track_id", "duration_ms", lit(1).alias("known")
    )
    by_day = counts.join(durations, "track_id", "left").groupBy("day")
    return by_day.agg(
        F.sum("scrobbles").alias("scrobbles"),
        F.sum(col("scrobbles") * zeroifnull("known")).alias("known_scrobbles"),
        total_ms("duration_ms", col("scrobbles")).alias("listen_ms"),
    )


def listen_time_by_day(totals: DataFrame) -> DataFrame:
    """Return hours per day from `daily_totals` output; null where no duration is known."""
    hours = col("listen_ms") / MS_PER_HOUR
    return _days_with_known_tracks(totals).select(
        "day", hours.alias("total_listen_time_hrs")
    )


def daily_listen_time(
    history: History, years: Iterable[int] | None = None
) -> DataFrame:
    """Return the hours listened for each day on which a stored track was played."""
    return listen_time_by_day(daily_totals(history.in_years(years)))


def smoothed_weeks(totals: DataFrame) -> DataFrame:
    """Compute a centered three-week moving average of plays and hours from `daily_totals` output.

    The window is row-based, so it uses the nearest weeks with plays regardless of any gaps.
    """
    by_week = _days_with_known_tracks(totals).groupBy(
        trunc("day", "week").alias("week")
    )
    weekly = by_week.agg(
        F.sum("known_scrobbles").alias("plays"), F.sum("listen_ms").alias("ms")
    )
    window = Window.orderBy("week").rowsBetween(-1, 1)
    return weekly.select(
        "week",
        avg("plays").over(window).alias("plays"),
        (avg("ms").over(window) / MS_PER_HOUR).alias("hours"),
    )


def weekly_trend(history: History) -> DataFrame:
    """Return weekly plays and hours as a three-week moving average."""
    return smoothed_weeks(daily_totals(history))


def monthly_counts(
    plays: Mapping[str, DataFrame], time_range: TimeRange, clock: Clock
) -> DataFrame:
    """Count the rows of each named DataFrame in `plays` for every local `month` in `time_range`."""
    start, end = (clock.month(lit(bound)) for bound in time_range)
    month_spine = explode(sequence(start, end, expr("INTERVAL 1 MONTH"))).alias("month")
    rows = next(iter(plays.values())).sparkSession.range(1).select(month_spine)
    for name, subset in plays.items():
        tagged = subset.select(clock.month().alias("month"), lit(1).alias(name))
        rows = rows.unionByName(tagged, allowMissingColumns=True)
    return rows.groupBy("month").agg(*(count(name).alias(name) for name in plays))


def dense_hour_profile(hourly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill `plays` per `hour` to cover all 24 hours, per group or overall."""
    pivoted = hourly.groupBy(*keys).pivot("hour", list(HOURS)).sum("plays")
    hours = pivoted.select(
        *keys, posexplode(array(*map(str, HOURS))).alias("hour", "plays")
    )
    return hours.withColumns(
        {"hour": col("hour").cast("long"), "plays": zeroifnull("plays")}
    )


def hours_of_day(history: History) -> DataFrame:
    """Count plays in each of the 24 hours of the day, across all years."""
    by_hour = history.dated().scrobbles.groupBy(history.clock.hour().alias("hour"))
    return dense_hour_profile(by_hour.agg(count("*").alias("plays")))


def hour_of_day_labeled(history: History) -> DataFrame:
    """Build the overview's hourly table with 12-hour labels.

    By that table's convention, hours with no plays show 1. Use `hours_of_day` for actual counts.
    """
    return hours_of_day(history).select(
        col("hour").alias("hour_number"),
        hour_label("hour").alias("hour"),
        greatest("plays", lit(1)).alias("plays"),
    )


def artist_listening_streaks(history: History) -> DataFrame:
    """Return each artist's active days, number of consecutive-day streaks and longest streak."""
    artist_days = plays_per_artist(history.dated(), history.clock.day().alias("day"))
    # Gaps and islands: the day minus its per-artist row number is constant within a streak.
    streak_key = date_sub(
        "day", row_number().over(Window.partitionBy("artist").orderBy("day"))
    )
    by_streak = artist_days.withColumn("run", streak_key).groupBy("artist", "run")
    streaks = by_streak.agg(count("*").alias("days"), F.min("day").alias("start"))
    # Pack longest-then-earliest ordering into one number; all dates fit within 2^22 days.
    streak_sort_key = col("days") * 2**22 - unix_date("start")
    artist_stats = streaks.groupBy("artist").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        max_by("start", streak_sort_key).alias("longest_start"),
    )
    last_day = date_add("longest_start", col("longest_days").cast("int") - 1)
    return artist_stats.withColumn("longest_end", last_day)


def _days_with_known_tracks(totals: DataFrame) -> DataFrame:
    return totals.filter(col("day").isNotNull() & (col("known_scrobbles") > 0))
