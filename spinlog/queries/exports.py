"""Queries that load and analyse uploaded history exports and use them to backfill missing data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators import export_reports, exports
from spinlog.operators.loading import track_keys
from spinlog.operators.plays import join_plays_to_tracks
from spinlog.plans import exports as export_jobs
from spinlog.queries.common import create_empty_warehouse, copy_warehouse
from spinlog.queries.sql_parts import CATALOG_CTE, STORED_CTE, local_time
from spinlog.sources import schemas
from spinlog.sources.data_folder import read_history, read_table

_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(json_extract_string(record, '$.{name}') AS {dtype}) AS {name}"
    for name, dtype in map(str.split, schemas.EXPORT_RECORD.split(","))
    if name != "ts"
)
_RECORDS = f"""
arrays AS (
    SELECT DISTINCT file_id, username,
           CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS entries
    FROM export_files
), records AS (
    SELECT file_id, pos, username,
           make_timestamp(epoch_us(TRY_CAST(record ->> 'ts' AS TIMESTAMPTZ))) AS ts, {_TYPED_FIELDS}
    FROM (SELECT file_id, username, generate_subscripts(entries, 1) - 1 AS pos,
                 unnest(entries) AS record FROM arrays)
    WHERE json_type(record) = 'OBJECT'
), playbacks AS (
    SELECT DISTINCT * EXCLUDE (file_id, pos), floor(epoch(ts))::BIGINT AS end_uts,
           master_metadata_album_artist_name AS artist, master_metadata_track_name AS track
    FROM records WHERE ts IS NOT NULL
)"""


def load_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of all export files to one typed table, and return it."""
    files_df = read_table(spark, data_dir, "export_files")
    return export_jobs.load_exports(create_empty_warehouse(spark), files_df).drop(
        "username"
    )


LOAD_HISTORY_EXPORT_SQL = f"WITH {_RECORDS} SELECT * EXCLUDE (username) FROM records"


def analyze_history_export(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Profile the exports by time, platform and mode, with the top k artists, tracks and shows."""
    return export_reports.export_profile(
        read_table(spark, data_dir, "export_files"), k=k
    )


ANALYZE_HISTORY_EXPORT_SQL = f"""
WITH {_RECORDS}, described AS (
    SELECT ms_played, skipped, 'all' AS overall,
           CASE WHEN track IS NOT NULL THEN 'track' WHEN episode_name IS NOT NULL THEN 'episode'
                WHEN audiobook_title IS NOT NULL THEN 'audiobook' ELSE 'unknown' END AS kind,
           year(ended)::VARCHAR AS year, strftime(ended, '%Y-%m') AS month,
           dayname(ended) AS weekday, hour(ended)::VARCHAR AS hour, platform,
           conn_country AS country, reason_start, reason_end, shuffle::VARCHAR AS shuffle,
           offline::VARCHAR AS offline, artist, artist || ' \N{EM DASH} ' || track AS track,
           episode_show_name AS "show"
    FROM (SELECT *, {local_time("end_uts")} AS ended FROM playbacks)
), profile AS (
    SELECT section, value, count(*) AS playbacks,
           coalesce(sum(ms_played), 0)::DOUBLE / 60000 AS minutes,
           count(*) FILTER (skipped) / nullif(count(skipped), 0) AS skip_rate
    FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (ms_played, skipped))
          INTO NAME section VALUE value)
    GROUP BY section, value
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY minutes DESC, value) AS position,
       value, playbacks, minutes,
       minutes / nullif((SELECT minutes FROM profile WHERE section = 'overall'), 0) AS share,
       skip_rate
FROM profile QUALIFY position <= 10 OR section NOT IN ('artist', 'track', 'show')
"""


def export_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual listening time and skip rate by user, year and content type."""
    return export_reports.export_listening_summary(
        read_table(spark, data_dir, "export_files")
    )


EXPORT_LISTENING_SUMMARY_SQL = f"""
WITH {_RECORDS}
SELECT username, year({local_time("end_uts")}) AS year,
       CASE WHEN track IS NOT NULL THEN 'track' WHEN episode_name IS NOT NULL THEN 'episode'
            WHEN audiobook_title IS NOT NULL THEN 'audiobook' ELSE 'unknown' END AS kind,
       count(*) AS playbacks, coalesce(sum(ms_played), 0)::DOUBLE / 60000 AS minutes,
       count(*) FILTER (skipped) / nullif(count(skipped), 0) AS skip_rate
FROM playbacks GROUP BY 1, 2, 3
"""


def durations_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing track durations from completed playbacks in the exports."""
    files_df = read_table(spark, data_dir, "export_files")
    return exports.durations_from_exports(read_history(spark, data_dir), files_df)


DURATIONS_FROM_EXPORTS_SQL = f"""
WITH {_RECORDS}, {CATALOG_CTE}
SELECT track_id AS id, track, artist, count(*) AS playbacks,
       list(ms_played ORDER BY ms_played)[(count(*) + 1) // 2] AS proposed_ms
FROM (SELECT DISTINCT username, ts, ms_played, artist, track
      FROM playbacks WHERE reason_end = 'trackdone' AND ms_played > 0)
JOIN catalog USING (artist, track)
WHERE coalesce(duration_ms, 0) = 0 GROUP BY track_id, track, artist
"""


def merge_export_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the plays found only in exports into a copy of the warehouse, and return them."""
    warehouse = copy_warehouse(spark, data_dir)
    result = export_jobs.merge_export_plays(
        warehouse, read_table(spark, data_dir, "export_files")
    )
    inserted = replace(warehouse.history(), scrobbles=result.scrobbles.rows)
    return join_plays_to_tracks(inserted, track_keys(inserted)).select(
        "artist", "track", "uts"
    )


MERGE_EXPORT_PLAYS_SQL = f"""
WITH {_RECORDS}, {STORED_CTE}, exported AS (
    SELECT DISTINCT artist, track, end_uts - ms_played // 1000 AS uts
    FROM playbacks WHERE ms_played > 0 AND skipped IS NOT TRUE AND artist <> '' AND track <> ''
)
SELECT * FROM exported e
ANTI JOIN stored_plays s ON s.artist = e.artist AND s.track = e.track AND abs(s.uts - e.uts) <= 60
"""
