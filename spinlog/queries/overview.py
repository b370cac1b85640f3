"""Queries for the overview page: totals, top lists, and listening by hour, day, week and year."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators import plays, rankings, summaries, timeline, year_selector
from spinlog.plans import publish
from spinlog.queries.common import SELECTED_YEARS, create_publication
from spinlog.queries.sql_parts import IN_SELECTED_YEARS, PLAYS_CTE
from spinlog.sources.data_folder import read_history

Years = Iterable[int] | None


def scrobble_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to its track and artist."""
    return plays.scrobble_facts(read_history(spark, data_dir))


SCROBBLE_FACTS_SQL = f"""
WITH {PLAYS_CTE}
SELECT id, track_id, uts, ts_local, is_loved, track, album, duration_ms, global_playcount,
       artist_id, artist
FROM plays WHERE artist IS NOT NULL
"""


def recent_scrobbles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the latest k plays with their track, artist and album."""
    return plays.recent_scrobbles(read_history(spark, data_dir), k)


RECENT_SCROBBLES_SQL = f"""
WITH {PLAYS_CTE}
SELECT id, ts_local, track, artist, album, duration_ms / 60000 AS duration_min
FROM plays WHERE artist IS NOT NULL ORDER BY uts DESC NULLS LAST, id LIMIT 10
"""


def _counts_sql(name: str, condition: str = "true") -> str:
    return f"""
WITH {PLAYS_CTE}
SELECT {name}, count(*) AS scrobbles FROM plays WHERE {name} IS NOT NULL AND {condition} GROUP BY 1
"""


def _top_ten_sql(name: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY scrobbles DESC, {name}) AS position, *
FROM ({_counts_sql(name, IN_SELECTED_YEARS)}) QUALIFY position <= 10
"""


def artist_counts(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Count plays per artist."""
    return rankings.play_counts(read_history(spark, data_dir), "artist", years)


def album_counts(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Count plays per album name."""
    return rankings.play_counts(read_history(spark, data_dir), "album", years)


def track_counts(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Count plays per track title."""
    return rankings.play_counts(read_history(spark, data_dir), "track", years)


ARTIST_COUNTS_SQL = _counts_sql("artist")
ALBUM_COUNTS_SQL = _counts_sql("album")
TRACK_COUNTS_SQL = _counts_sql("track")


def top_artists(
    spark: SparkSession, data_dir: str, years: Years = SELECTED_YEARS, k: int = 10
) -> DataFrame:
    """Return the k most played artists in the selected years."""
    return rankings.top_list(read_history(spark, data_dir), "artist", years, k)


def top_albums(
    spark: SparkSession, data_dir: str, years: Years = SELECTED_YEARS, k: int = 10
) -> DataFrame:
    """Return the k most played album names in the selected years."""
    return rankings.top_list(read_history(spark, data_dir), "album", years, k)


def top_tracks(
    spark: SparkSession, data_dir: str, years: Years = SELECTED_YEARS, k: int = 10
) -> DataFrame:
    """Return the k most played track titles in the selected years."""
    return rankings.top_list(read_history(spark, data_dir), "track", years, k)


TOP_ARTISTS_SQL = _top_ten_sql("artist")
TOP_ALBUMS_SQL = _top_ten_sql("album")
TOP_TRACKS_SQL = _top_ten_sql("track")


def yearly_top_lists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each year's top k artists, albums and track titles, with their prior-year position."""
    return rankings.yearly_top_lists(read_history(spark, data_dir), k)


YEARLY_TOP_LISTS_SQL = f"""
WITH {PLAYS_CTE}, named AS (
    UNPIVOT (SELECT year(day) AS year, artist, album, track FROM plays WHERE day IS NOT NULL)
    ON artist, album, track INTO NAME dimension VALUE name
), lists AS (
    SELECT year, dimension,
           row_number() OVER (PARTITION BY year, dimension ORDER BY count(*) DESC, name)
               AS position,
           name, count(*) AS scrobbles
    FROM named GROUP BY year, dimension, name QUALIFY position <= 10
)
SELECT l.*, p.position AS prev_position
FROM lists l
LEFT JOIN lists p ON p.year = l.year - 1 AND p.dimension = l.dimension AND p.name = l.name
"""


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years that have plays, for the year selector."""
    return timeline.available_years(read_history(spark, data_dir))


AVAILABLE_YEARS_SQL = f"""
WITH {PLAYS_CTE} SELECT DISTINCT year(day) AS year FROM plays WHERE day IS NOT NULL
"""


def daily_scrobbles(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Count plays per day for the calendar heatmap."""
    return timeline.daily_scrobbles(read_history(spark, data_dir), years)


DAILY_SCROBBLES_SQL = _counts_sql("day")


def daily_listen_time(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Sum listening hours per day for the calendar heatmap."""
    return timeline.daily_listen_time(read_history(spark, data_dir), years)


DAILY_LISTEN_TIME_SQL = f"""
WITH {PLAYS_CTE}
SELECT day, sum(duration_ms)::DOUBLE / 3600000 AS total_listen_time_hrs
FROM plays WHERE day IS NOT NULL AND track IS NOT NULL GROUP BY day
"""


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-week moving average of weekly plays and listening hours."""
    return timeline.weekly_trend(read_history(spark, data_dir))


WEEKLY_TREND_SQL = f"""
WITH {PLAYS_CTE}, weeks AS (
    SELECT day - (isodow(day) - 1)::INTEGER AS week, count(*) AS n, sum(duration_ms) AS ms
    FROM plays WHERE day IS NOT NULL AND track IS NOT NULL GROUP BY 1
)
SELECT week, (sum(n) OVER near)::DOUBLE / count(n) OVER near AS plays,
       (sum(ms) OVER near)::DOUBLE / count(ms) OVER near / 3600000 AS hours
FROM weeks WINDOW near AS (ORDER BY week ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
"""


def hours_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays in each of the 24 hours of the day."""
    return timeline.hours_of_day(read_history(spark, data_dir))


HOURS_OF_DAY_SQL = f"""
WITH {PLAYS_CTE}
SELECT h AS hour, (SELECT count(*) FROM plays WHERE hour(ts_local) = h) AS plays
FROM range(24) AS hours(h)
"""


def hour_of_day_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly play counts with 12-hour labels. Hours with no plays report a count of 1."""
    return timeline.hour_of_day_labeled(read_history(spark, data_dir))


HOUR_OF_DAY_LABELED_SQL = f"""
SELECT h.hour AS hour_number, strftime(make_timestamp(h.hour * 3600000000), '%-I %p') AS hour,
       greatest(h.plays, 1) AS plays
FROM ({HOURS_OF_DAY_SQL}) h
"""


def artist_listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's longest streak of consecutive days with a play."""
    return timeline.artist_listening_streaks(read_history(spark, data_dir))


ARTIST_LISTENING_STREAKS_SQL = f"""
WITH {PLAYS_CTE}, days AS (
    SELECT DISTINCT artist, day FROM plays WHERE artist IS NOT NULL AND day IS NOT NULL
), starts AS (
    SELECT artist, day FROM days EXCEPT SELECT artist, day + 1 FROM days
), ends AS (
    SELECT artist, day FROM days EXCEPT SELECT artist, day - 1 FROM days
), runs AS (
    SELECT s.artist, s.day AS first_day, e.day AS last_day, e.day - s.day + 1 AS n
    FROM starts s ASOF JOIN ends e ON s.artist = e.artist AND s.day <= e.day
)
SELECT artist, sum(n)::BIGINT AS active_days, count(*) AS streaks, max(n) AS longest_days,
       first(first_day ORDER BY n DESC, first_day) AS longest_start,
       first(last_day ORDER BY n DESC, first_day) AS longest_end
FROM runs GROUP BY artist
"""


def selected_years_summary(
    spark: SparkSession, data_dir: str, years: Years = SELECTED_YEARS
) -> DataFrame:
    """Return the overview metrics for the selected years."""
    return summaries.selected_years_summary(read_history(spark, data_dir), years)


SELECTED_YEARS_SUMMARY_SQL = f"""
WITH {PLAYS_CTE}, chosen AS (SELECT * FROM plays WHERE {IN_SELECTED_YEARS}),
peak AS (SELECT day, count(*) AS n FROM chosen GROUP BY day ORDER BY n DESC, day LIMIT 1)
SELECT count(*) AS total_scrobbles, count(DISTINCT artist_id) AS total_artists,
       sum(duration_ms)::DOUBLE / 60000 AS total_minutes,
       count(*) / nullif(count(DISTINCT day), 0) AS avg_counts,
       sum(duration_ms)::DOUBLE / count(DISTINCT day) FILTER (duration_ms IS NOT NULL) / 3600000
           AS avg_hours,
       (SELECT day FROM peak) AS peak_day, (SELECT n FROM peak) AS peak_day_scrobbles
FROM chosen
"""


def total_scrobbles(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Return the total play count."""
    return summaries.total_scrobbles(read_history(spark, data_dir), years)


def total_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored artists, including those with no plays."""
    return summaries.total_artists(read_history(spark, data_dir))


def total_time(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Return the total listening time in minutes."""
    return summaries.total_time(read_history(spark, data_dir), years)


TOTAL_SCROBBLES_SQL = "SELECT count(*) AS total_scrobbles FROM scrobbles"
TOTAL_ARTISTS_SQL = "SELECT count(*) AS total_artists FROM artists"
TOTAL_TIME_SQL = f"WITH {PLAYS_CTE} SELECT sum(duration_ms)::DOUBLE / 60000 AS total_minutes FROM plays"


def active_artists(
    spark: SparkSession, data_dir: str, years: Years = SELECTED_YEARS
) -> DataFrame:
    """Count the distinct artists played in the selected years."""
    return summaries.active_artists(read_history(spark, data_dir), years)


def avg_counts_per_day(
    spark: SparkSession, data_dir: str, years: Years = SELECTED_YEARS
) -> DataFrame:
    """Return the mean daily play count in the selected years, excluding days with no plays."""
    return summaries.avg_counts_per_day(read_history(spark, data_dir), years)


def avg_daily_time(
    spark: SparkSession, data_dir: str, years: Years = SELECTED_YEARS
) -> DataFrame:
    """Return the mean daily listening hours in the selected years, excluding days with no plays."""
    return summaries.avg_daily_time(read_history(spark, data_dir), years)


def peak_day(
    spark: SparkSession, data_dir: str, years: Years = SELECTED_YEARS
) -> DataFrame:
    """Return the day with the most plays in the selected years."""
    return summaries.peak_day(read_history(spark, data_dir), years)


ACTIVE_ARTISTS_SQL = f"SELECT total_artists FROM ({SELECTED_YEARS_SUMMARY_SQL})"
AVG_COUNTS_PER_DAY_SQL = f"SELECT avg_counts FROM ({SELECTED_YEARS_SUMMARY_SQL})"
AVG_DAILY_TIME_SQL = f"SELECT avg_hours FROM ({SELECTED_YEARS_SUMMARY_SQL})"
PEAK_DAY_SQL = f"{_counts_sql('day', IN_SELECTED_YEARS)} ORDER BY 2 DESC, 1 LIMIT 1"


def yearly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overview metrics per year, with new-artist counts and year-over-year play change."""
    return summaries.yearly_comparison(read_history(spark, data_dir))


YEARLY_COMPARISON_SQL = f"""
WITH {PLAYS_CTE}, dated AS (
    SELECT *, year(day) AS year, count(*) OVER (PARTITION BY day) AS plays_that_day,
           min(year(day)) OVER (PARTITION BY artist_id) AS first_year
    FROM plays WHERE day IS NOT NULL
), years AS (
    SELECT year, count(*) AS scrobbles, count(DISTINCT day) AS active_days,
           count(*) / count(DISTINCT day) AS avg_counts,
           count(DISTINCT artist_id) AS active_artists,
           count(DISTINCT artist_id) FILTER (year = first_year) AS new_artists,
           sum(duration_ms)::DOUBLE / 60000 AS total_minutes,
           first(day ORDER BY plays_that_day DESC, day) AS peak_day
    FROM dated GROUP BY year
)
SELECT y.*, y.scrobbles - p.scrobbles AS play_delta
FROM years y LEFT JOIN years p ON p.year = y.year - 1
"""


def publish_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview page's datasets, and return its row of headline metrics."""
    history = read_history(spark, data_dir)
    return publish.publish_overview(history, create_publication(spark))["headline"]


def _top_entry_sql(name: str, alias: str) -> str:
    return f"""
LEFT JOIN (SELECT {name} AS {alias}, count(*) AS {alias}_scrobbles FROM plays
           WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) ON true"""


PUBLISH_OVERVIEW_SQL = f"""
WITH {PLAYS_CTE}
SELECT * FROM (SELECT count(*) AS total_scrobbles, (SELECT count(*) FROM artists) AS total_artists,
                      sum(duration_ms)::DOUBLE / 60000 AS total_minutes FROM plays)
{_top_entry_sql("artist", "top_artist")}
{_top_entry_sql("album", "top_album")}
{_top_entry_sql("track", "top_track")}
{_top_entry_sql("day", "peak_day")}
"""


def publish_year_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year selector's summary tables, and query them for every year range."""
    tables = publish.publish_year_selector(
        read_history(spark, data_dir), create_publication(spark)
    )
    return year_selector.query_all_year_spans(tables)


def _top_names_sql(name: str) -> str:
    return f"""
LEFT JOIN (SELECT from_year, to_year, list({name} ORDER BY n DESC, {name})[:10] AS {name}_list
           FROM (SELECT from_year, to_year, {name}, count(*) AS n FROM pooled
                 WHERE {name} IS NOT NULL GROUP BY ALL)
           GROUP BY from_year, to_year) USING (from_year, to_year)"""


PUBLISH_YEAR_SELECTOR_SQL = f"""
WITH {PLAYS_CTE}, years AS (SELECT DISTINCT year(day) AS year FROM plays), pooled AS (
    SELECT a.year AS from_year, b.year AS to_year, plays.*,
           count(*) OVER (PARTITION BY a.year, b.year, day) AS plays_that_day
    FROM years a, years b, plays WHERE year(day) BETWEEN a.year AND b.year
), figures AS (
    SELECT from_year, to_year, count(*) AS total_scrobbles,
           count(DISTINCT artist_id) AS total_artists,
           sum(duration_ms)::DOUBLE / 60000 AS total_minutes,
           count(*) / count(DISTINCT day) AS avg_counts,
           sum(duration_ms)::DOUBLE / count(DISTINCT day) FILTER (duration_ms IS NOT NULL) / 3600000
               AS avg_hours,
           first(day ORDER BY plays_that_day DESC, day) AS peak_day,
           max(plays_that_day) AS peak_day_scrobbles
    FROM pooled GROUP BY from_year, to_year
)
SELECT figures.*, coalesce(artist_list, []) AS top_artists, coalesce(album_list, []) AS top_albums,
       coalesce(track_list, []) AS top_tracks
FROM figures {_top_names_sql("artist")} {_top_names_sql("album")} {_top_names_sql("track")}
"""
