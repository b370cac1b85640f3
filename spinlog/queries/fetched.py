"""Queries that validate fetched data and identify new records before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from spinlog.functions.clock import TimeRange
from spinlog.history import filter_by_time_ranges
from spinlog.operators import loading, lookups, pages
from spinlog.queries.common import BACKFILL_RANGE
from spinlog.queries.sql_parts import (
    FETCHED_CTE,
    STORED_CTE,
    TRACK_INFO_CTE,
    parse_integer,
)
from spinlog.sources.data_folder import read_history, read_table


def read_play_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and item count of each raw history response."""
    return pages.read_play_pages(read_table(spark, data_dir, "play_pages"))


def _page_attribute_sql(name: str) -> str:
    attribute_expr = f"""json_extract_string(doc, '$.recenttracks."@attr".{name}')"""
    return f"if(status = 'ok', {parse_integer(attribute_expr)}, NULL)"


READ_PLAY_PAGES_SQL = f"""
WITH {FETCHED_CTE}
SELECT page_id, username, status, {_page_attribute_sql("page")} AS page,
       {_page_attribute_sql("totalPages")} AS total_pages, len(entries) AS item_count
FROM responses
"""


def clean_page_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid plays from the raw history responses, normalizing their field formats."""
    return pages.get_valid_plays(
        pages.validate_pages(read_table(spark, data_dir, "play_pages"))
    )


CLEAN_PAGE_PLAYS_SQL = f"WITH {FETCHED_CTE} SELECT * FROM fetched"


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    from_ts: int | None = BACKFILL_RANGE.first,
    to_ts: int | None = BACKFILL_RANGE.last,
) -> DataFrame:
    """Filter the fetched plays to a load's time range. A bound of 0 or None means unbounded."""
    return filter_by_time_ranges(
        clean_page_plays(spark, data_dir), TimeRange(from_ts or None, to_ts or None)
    )


FILTER_TIME_RANGE_SQL = (
    f"{CLEAN_PAGE_PLAYS_SQL} WHERE uts BETWEEN 1704052800 AND 1735675199"
)


def read_track_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first lookup for each requested track, and whether it succeeded."""
    first_df = lookups.read_track_info(read_table(spark, data_dir, "track_lookups"))
    return first_df.withColumn("succeeded", isnotnull("payload")).drop(
        "response", "payload"
    )


READ_TRACK_INFO_SQL = f"""
WITH {TRACK_INFO_CTE}
SELECT artist, track, lookup_id,
       json_type(doc, '$.track') IS NOT DISTINCT FROM 'OBJECT' AS succeeded
FROM first_responses
"""


def normalize_track_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one album, duration and global play count for each track that was looked up."""
    return lookups.normalize_track_info(read_table(spark, data_dir, "track_lookups"))


NORMALIZE_TRACK_INFO_SQL = f"WITH {TRACK_INFO_CTE} SELECT * FROM track_info"


def first_seen_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's first staged album, used as a fallback when its lookup has no album."""
    return loading.first_seen_album(read_table(spark, data_dir, "staged_plays"))


FIRST_SEEN_ALBUM_SQL = """
SELECT DISTINCT ON (artist, track) artist, track, album
FROM staged_plays WHERE album <> '' ORDER BY seq
"""


def track_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored track's id and its (artist, track) join key."""
    return loading.track_keys(read_history(spark, data_dir))


TRACK_KEYS_SQL = f"WITH {STORED_CTE} SELECT track_id, artist, track FROM stored_tracks"


def new_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged artists that aren't stored yet."""
    staged_df = read_table(spark, data_dir, "staged_plays")
    return loading.new_artists(read_table(spark, data_dir, "artists"), staged_df)


NEW_ARTISTS_SQL = (
    "SELECT artist AS name FROM staged_plays EXCEPT SELECT name FROM artists"
)


def new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tracks that aren't stored yet, each with its first staged album."""
    batch_df = loading.staged_batch(read_table(spark, data_dir, "staged_plays"))
    return loading.new_tracks(
        loading.match_tracks(read_history(spark, data_dir), batch_df)
    )


NEW_TRACKS_SQL = f"""
WITH {STORED_CTE}
SELECT * FROM (SELECT artist, track FROM staged_plays EXCEPT SELECT artist, track FROM track_index)
LEFT JOIN ({FIRST_SEEN_ALBUM_SQL}) USING (artist, track)
"""


def enrich_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tracks that aren't stored yet, enriched with lookup metadata."""
    lookups_df = read_table(spark, data_dir, "track_lookups")
    return loading.enrich_tracks(new_tracks(spark, data_dir), lookups_df)


ENRICH_TRACKS_SQL = f"""
WITH {TRACK_INFO_CTE}
SELECT artist, track, coalesce(track_info.album, staged.album) AS album_name,
       coalesce(duration_ms, 0) AS duration_ms, coalesce(global_playcount, 0) AS global_playcount
FROM ({NEW_TRACKS_SQL}) staged LEFT JOIN track_info USING (artist, track)
"""


def resolve_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged plays that match a stored track, with names resolved to track ids."""
    batch_df = loading.staged_batch(read_table(spark, data_dir, "staged_plays"))
    index_df = loading.track_index(read_history(spark, data_dir))
    return loading.resolve_track_ids(batch_df, index_df).withColumnRenamed(
        "arrival", "seq"
    )


RESOLVE_TRACK_IDS_SQL = f"""
WITH {STORED_CTE}
SELECT DISTINCT track_id, uts, is_loved, seq
FROM staged_plays JOIN track_index USING (artist, track)
"""


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest stored play, from which the incremental load resumes."""
    return loading.high_water_mark(read_table(spark, data_dir, "scrobbles"))


HIGH_WATER_MARK_SQL = "SELECT max(uts) AS uts FROM scrobbles"


def classify_staged_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged plays as duplicate, stored, new, or too late for the incremental load."""
    staged_df = read_table(spark, data_dir, "staged_plays")
    return loading.classify_staged_plays(read_history(spark, data_dir), staged_df)


CLASSIFY_STAGED_PLAYS_SQL = f"""
WITH {STORED_CTE}, batch AS (
    SELECT DISTINCT seq, artist, track, uts, (SELECT max(uts) FROM scrobbles) AS mark,
           min(seq) OVER (PARTITION BY artist, track, uts) AS first_seq
    FROM staged_plays
), verdicts AS (
    SELECT *, CASE WHEN seq > first_seq THEN 'repeat'
                   WHEN EXISTS (FROM stored_plays s
                                WHERE s.artist = b.artist AND s.track = b.track AND s.uts = b.uts)
                   THEN 'stored'
                   WHEN uts < mark THEN 'late' ELSE 'new' END AS verdict
    FROM batch b
)
SELECT seq, verdict, if(verdict = 'late', mark - uts, NULL) AS seconds_late FROM verdicts
"""
