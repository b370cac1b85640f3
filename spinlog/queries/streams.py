"""Streaming queries. Each replays an input table through a job and returns the final output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from spinlog.operators.loading import NAMES, track_keys
from spinlog.queries.common import AS_OF_AFTER_LOAD, create_publication, copy_warehouse
from spinlog.queries.sql_parts import FETCHED_CTE, FIXES_CTE, PLAYS_CTE, STORED_CTE
from spinlog.sources.data_folder import read_history, read_table
from spinlog.sources.scratch import scratch_folder
from spinlog.streaming import plays, totals
from spinlog.streaming import warehouse as warehouse_streams
from spinlog.streaming.runner import replay_table


def stream_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF_AFTER_LOAD
) -> DataFrame:
    """Stream history responses into a copy of the warehouse and return play counts per track."""
    warehouse = copy_warehouse(spark, data_dir)
    max_existing_id = warehouse.scrobbles.read().agg(F.max("id")).scalar()
    pages = replay_table(spark, data_dir, "play_pages")
    lookups = read_table(spark, data_dir, "track_lookups")
    warehouse_streams.stream_refresh(
        warehouse, pages, lookups, create_publication(spark), as_of
    )

    history = warehouse.history()
    flagged_plays = history.scrobbles.withColumn(
        "was_stored", col("id") <= max_existing_id
    )
    track_stats = flagged_plays.groupBy("track_id").agg(
        count("*").alias("plays"),
        count_if("was_stored").alias("stored"),
        F.max("uts").alias("uts"),
    )
    grouped_by_name = track_stats.join(track_keys(history), "track_id").groupBy(NAMES)
    return grouped_by_name.agg(
        F.sum("plays").alias("scrobbles"),
        F.sum(col("plays") - col("stored")).alias("added"),
        F.max("uts").alias("last_uts"),
    )


STREAM_REFRESH_SQL = f"""
WITH {FETCHED_CTE}, {STORED_CTE}, loaded AS (
    SELECT *, false AS is_added FROM stored_plays
    UNION ALL SELECT *, true FROM (SELECT artist, track, uts FROM fetched EXCEPT FROM stored_plays)
)
SELECT artist, track, count(*) AS scrobbles, count(*) FILTER (is_added) AS added,
       max(uts) AS last_uts
FROM loaded GROUP BY artist, track
"""


def stream_duration_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream manual duration fixes into a copy of the track table and return the updated tracks."""
    warehouse = copy_warehouse(spark, data_dir)
    fixes = replay_table(spark, data_dir, "duration_fixes")
    active_fixes = warehouse_streams.stream_duration_fixes(warehouse, fixes)
    return active_fixes.join(warehouse.tracks.read(), "id").select(
        "id", "duration_ms", "fix_seq"
    )


STREAM_DURATION_FIXES_SQL = f"""
WITH {FIXES_CTE} SELECT track_id AS id, fixed_ms AS duration_ms, fix_seq FROM winning_fixes
"""


def stream_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of staged plays and exclude plays that are already stored."""
    staged = replay_table(spark, data_dir, "staged_plays")
    output_dir = scratch_folder(spark, "new-plays")
    return plays.stream_new_plays(read_history(spark, data_dir), staged, output_dir)


STREAM_NEW_PLAYS_SQL = f"""
WITH {STORED_CTE}
SELECT * FROM (SELECT artist, track, uts FROM staged_plays EXCEPT FROM stored_plays)
LEFT JOIN track_index USING (artist, track)
"""


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed plays, merging sessions bridged by a late-arriving play."""
    staged = replay_table(spark, data_dir, "staged_plays")
    return plays.stream_listening_sessions(staged, scratch_folder(spark, "sessions"))


STREAM_LISTENING_SESSIONS_SQL = """
WITH seconds AS (
    SELECT username, uts, count(DISTINCT (artist, track)) AS n,
           uts - lag(uts) OVER (PARTITION BY username ORDER BY uts) AS gap
    FROM staged_plays WHERE uts > 0 GROUP BY username, uts
), labelled AS (
    SELECT *, max(if(gap <= 1800, NULL, uts)) OVER (PARTITION BY username ORDER BY uts) AS start_uts
    FROM seconds
)
SELECT username, start_uts, max(uts) AS end_uts, sum(n)::BIGINT AS plays FROM labelled GROUP BY 1, 2
"""


def stream_daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily plays and hours, updating past days for late-arriving plays."""
    scrobbles = replay_table(spark, data_dir, "scrobbles")
    output_dir = scratch_folder(spark, "daily-listening")
    return totals.stream_daily_listening(
        read_history(spark, data_dir), scrobbles, output_dir
    )


STREAM_DAILY_LISTENING_SQL = f"""
WITH {PLAYS_CTE}
SELECT day, count(*) AS scrobbles, sum(duration_ms)::DOUBLE / 3600000 AS hours
FROM plays WHERE day IS NOT NULL GROUP BY day
"""


def stream_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each track's lifetime play count and first and last play times."""
    scrobbles = replay_table(spark, data_dir, "scrobbles")
    return totals.stream_track_totals(scrobbles, scratch_folder(spark, "track-totals"))


STREAM_TRACK_TOTALS_SQL = f"""
WITH {PLAYS_CTE}
SELECT track_id, count(*) AS scrobbles, count(*) FILTER (is_loved) AS loved_scrobbles,
       min(ts_local) AS first_scrobble, max(ts_local) AS last_scrobble
FROM plays WHERE track_id IS NOT NULL AND uts IS NOT NULL GROUP BY track_id
"""


def stream_trailing_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count each artist's plays over a four-week window that slides weekly."""
    scrobbles = replay_table(spark, data_dir, "scrobbles")
    output_dir = scratch_folder(spark, "trailing-plays")
    return totals.stream_trailing_artist_plays(
        read_history(spark, data_dir), scrobbles, output_dir
    )


STREAM_TRAILING_ARTIST_PLAYS_SQL = f"""
WITH {PLAYS_CTE}
SELECT day - n::INTEGER AS period_start, artist, count(*) AS plays
FROM plays, range(28) AS earlier(n)
WHERE uts > 0 AND artist IS NOT NULL AND isodow(day - n::INTEGER) = 1 GROUP BY 1, 2
"""
