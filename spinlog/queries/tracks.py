"""Track page queries: catalogue, search, play history and track versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spinlog.history import History
from spinlog.operators import (
    catalog,
    charts,
    details,
    search,
    timeline,
    track_page,
    versions,
)
from spinlog.plans import publish
from spinlog.queries.common import AS_OF, create_publication
from spinlog.queries.models import TRACK_DETAILS_SQL, TRACK_STANDINGS
from spinlog.queries.sql_parts import CATALOG_CTE, PLAYS_CTE, base_title
from spinlog.sources.data_folder import read_history, read_table
from spinlog.sources.scratch import materialize

_TITLED = f"{CATALOG_CTE}, titled AS (SELECT *, {base_title('track')} AS base_title FROM catalog)"


def all_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalogue with play counts, including unplayed tracks."""
    return catalog.all_tracks(read_history(spark, data_dir))


ALL_TRACKS_SQL = f"""
WITH {CATALOG_CTE}
SELECT track_id, track, artist, album, scrobbles FROM catalog WHERE artist IS NOT NULL
"""


def catalog_pages(
    spark: SparkSession, data_dir: str, page_size: int = 20, page: int | None = None
) -> DataFrame:
    """Paginate the catalogue, ranked by play count."""
    return catalog.catalog_pages(read_history(spark, data_dir), page_size, page)


CATALOG_PAGES_SQL = f"""
SELECT (row_number() OVER ranked - 1) // 20 + 1 AS page,
       (row_number() OVER ranked - 1) % 20 + 1 AS position, *
FROM ({ALL_TRACKS_SQL}) WINDOW ranked AS (ORDER BY scrobbles DESC, track_id)
"""


def track_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link to each track's page."""
    return details.track_links(read_history(spark, data_dir))


TRACK_LINKS_SQL = "SELECT id, name, format('tracks/{}', id) AS link FROM tracks"


def search_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most played tracks matching each request's text by title, artist or album."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.search_tracks(read_history(spark, data_dir), requests, k)


SEARCH_TRACKS_SQL = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY scrobbles DESC, track_id) AS position,
       c.*
FROM (SELECT request_id, concat('%', lower(trim(search_text, ' ')), '%') AS pattern
      FROM search_requests)
JOIN ({ALL_TRACKS_SQL}) c
  ON lower(track) LIKE pattern OR lower(artist) LIKE pattern OR lower(album) LIKE pattern
QUALIFY position <= 10
"""


def search_facets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Sum the plays in each request's results by title, artist and album, for the facet grid."""
    return search.search_facets(search_tracks(spark, data_dir, k))


SEARCH_FACETS_SQL = f"""
SELECT request_id, dimension, value, sum(scrobbles)::BIGINT AS scrobbles
FROM (UNPIVOT ({SEARCH_TRACKS_SQL}) ON track, artist, album INTO NAME dimension VALUE value)
GROUP BY ALL
"""


def select_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played track matching each request's facet filters."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.select_tracks(read_history(spark, data_dir), requests)


SELECT_TRACK_SQL = f"""
SELECT DISTINCT ON (request_id) request_id, c.*
FROM search_requests JOIN ({ALL_TRACKS_SQL}) c
  ON (pick_track IS NULL OR pick_track = track) AND (pick_artist IS NULL OR pick_artist = artist)
 AND (pick_album IS NULL OR pick_album = album)
ORDER BY scrobbles DESC, track_id
"""


def _materialize_selection(
    spark: SparkSession, data_dir: str
) -> tuple[History, DataFrame]:
    """Return a snapshot of the tables and the selected track for each request.

    The selection is materialized so that Spark's optimizer knows how small it is.
    """
    history = read_history(spark, data_dir)
    requests = read_table(spark, data_dir, "search_requests")
    return history, materialize(search.select_tracks(history, requests))


def selected_track_details(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the page header details for each request's selected track."""
    history, selected = _materialize_selection(spark, data_dir)
    track_details = details.track_details(history.of_tracks(selected), as_of)
    return search.selected_track_details(selected, track_details)


SELECTED_TRACK_DETAILS_SQL = f"""
SELECT s.* EXCLUDE (scrobbles), d.scrobbles, first_scrobble, last_scrobble, scrobbles_last_month,
       pct_global_plays
FROM ({SELECT_TRACK_SQL}) s LEFT JOIN ({TRACK_DETAILS_SQL}) d ON d.id = s.track_id
"""


def selected_track_rank(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the four-week and six-month chart ranks of each request's selected track."""
    ranks = charts.period_ranks(read_history(spark, data_dir), as_of)
    return search.selected_track_rank(select_track(spark, data_dir), ranks)


SELECTED_TRACK_RANK_SQL = f"""
WITH {TRACK_STANDINGS}
SELECT request_id, period, track_id, play_count, prev_play_count, rank, prev_rank, rank_delta
FROM ({SELECT_TRACK_SQL}) JOIN standings USING (track_id)
"""


def selected_track_page(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one track page row per request: ranks, daily history, album and similar tracks."""
    history, selected = _materialize_selection(spark, data_dir)
    return track_page.assemble_request_pages(
        selected, track_page.build_page_tables(history, selected, as_of)
    )


SELECTED_TRACK_PAGE_SQL = f"""
WITH {TRACK_STANDINGS}, {_TITLED}, days AS (
    SELECT track_id, day, count(*) AS n FROM plays WHERE day IS NOT NULL GROUP BY ALL
), histories AS (
    SELECT track_id, list(day ORDER BY day DESC) AS dates, list(n ORDER BY day DESC) AS day_plays
    FROM days GROUP BY track_id
), albums AS (
    SELECT artist_id, album, list(track_id ORDER BY scrobbles DESC, track, track_id)[:10] AS leaders
    FROM titled WHERE scrobbles > 0 GROUP BY artist_id, album
), songs AS (
    SELECT base_title, list(track_id ORDER BY track_id) AS versions FROM titled GROUP BY base_title
)
SELECT request_id, t.track_id, t.scrobbles,
       (SELECT rank FROM standings WHERE track_id = t.track_id AND period = '4w') AS rank_4w,
       (SELECT rank FROM standings WHERE track_id = t.track_id AND period = '6m') AS rank_6m,
       coalesce(dates, []) AS history_days, coalesce(day_plays, []) AS history_plays,
       coalesce(leaders, []) AS album_ids,
       [other FOR other IN versions IF other <> t.track_id] AS similar_ids
FROM (SELECT request_id, track_id FROM ({SELECT_TRACK_SQL})) JOIN titled t USING (track_id)
JOIN songs USING (base_title)
LEFT JOIN albums USING (artist_id, album) LEFT JOIN histories USING (track_id)
"""


def track_daily_history(
    spark: SparkSession, data_dir: str, track_id: int | None = None
) -> DataFrame:
    """Count each track's plays per day, with a running total."""
    return details.track_daily_history(read_history(spark, data_dir), track_id)


TRACK_DAILY_HISTORY_SQL = f"""
WITH {PLAYS_CTE}
SELECT DISTINCT track_id, day, track, count(*) OVER (PARTITION BY track_id, day) AS scrobbles,
       count(*) OVER (PARTITION BY track_id ORDER BY day) AS accum_scrobbles
FROM plays WHERE track IS NOT NULL AND day IS NOT NULL
"""


def track_hours_of_day(
    spark: SparkSession, data_dir: str, track_id: int | None = None
) -> DataFrame:
    """Count each track's plays by hour of the day."""
    return details.track_hours_of_day(read_history(spark, data_dir), track_id)


TRACK_HOURS_OF_DAY_SQL = f"""
WITH {PLAYS_CTE}
SELECT track_id, hour(ts_local) AS hour, count(*) AS plays
FROM plays WHERE track IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""


def dense_hour_profile(
    spark: SparkSession, data_dir: str, track_id: int | None = None
) -> DataFrame:
    """Return each played track's zero-filled play counts for all 24 hours, for its polar chart."""
    return timeline.dense_hour_profile(
        track_hours_of_day(spark, data_dir, track_id), ["track_id"]
    )


DENSE_HOUR_PROFILE_SQL = f"""
WITH sparse AS ({TRACK_HOURS_OF_DAY_SQL})
SELECT track_id, hour, coalesce(plays, 0) AS plays
FROM (SELECT track_id, unnest(range(24)) AS hour FROM (SELECT DISTINCT track_id FROM sparse))
LEFT JOIN sparse USING (track_id, hour)
"""


def track_day_of_week(
    spark: SparkSession, data_dir: str, track_id: int | None = None
) -> DataFrame:
    """Count each track's plays by day of the week."""
    return details.track_day_of_week(read_history(spark, data_dir), track_id)


TRACK_DAY_OF_WEEK_SQL = f"""
WITH {PLAYS_CTE}
SELECT track_id, isodow(day) AS day_number, dayname(day) AS day_of_week, count(*) AS plays
FROM plays WHERE track IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""


def album_summary(
    spark: SparkSession,
    data_dir: str,
    track_id: int | None = None,
    scope: str = "album",
) -> DataFrame:
    """Return the top ten tracks per album, with each track's share of the album's plays."""
    return details.album_summary(read_history(spark, data_dir), track_id, scope)


ALBUM_SUMMARY_SQL = f"""
WITH {CATALOG_CTE}
SELECT artist_id, album, track_id, track, scrobbles AS plays,
       (sum(scrobbles) OVER same_album)::BIGINT AS total_album_plays,
       plays / total_album_plays AS pct_of_album
FROM catalog WHERE artist_id IS NOT NULL AND album IS NOT NULL AND scrobbles > 0
WINDOW same_album AS (PARTITION BY artist_id, album)
QUALIFY row_number() OVER (same_album ORDER BY scrobbles DESC, track, track_id) <= 10
"""


def publish_track_pages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the data for every track page and return the page records."""
    history = read_history(spark, data_dir)
    return publish.publish_track_pages(history, create_publication(spark), as_of)[
        "pages"
    ]


PUBLISH_TRACK_PAGES_SQL = f"""
WITH {PLAYS_CTE}, {CATALOG_CTE}, profiles AS (
    SELECT track_id, histogram(hour(ts_local)) AS by_hour, histogram(isodow(day)) AS by_weekday
    FROM plays GROUP BY track_id
)
SELECT track_id AS id, concat('tracks/', track_id) AS link, track, artist, album, scrobbles,
       [coalesce(by_hour[h], 0)::BIGINT FOR h IN range(24)] AS hour_plays,
       [coalesce(by_weekday[d], 0)::BIGINT FOR d IN range(1, 8)] AS weekday_plays,
       CASE WHEN artist_id IS NOT NULL AND album IS NOT NULL
            THEN scrobbles / nullif(sum(scrobbles) OVER (PARTITION BY artist_id, album), 0)
       END AS pct_of_album
FROM catalog LEFT JOIN profiles USING (track_id)
"""


def similar_tracks(
    spark: SparkSession, data_dir: str, k: int = 20, track_id: int | None = None
) -> DataFrame:
    """Find other versions, by any artist, of the `k` most played tracks or of a given track."""
    history = read_history(spark, data_dir)
    if track_id is None:
        seed_tracks = catalog.most_played_tracks(history, k)
    else:
        seed_tracks = catalog.track_attributes(history.of_track(track_id))
    return versions.similar_tracks(history.tracks, seed_tracks)


SIMILAR_TRACKS_SQL = f"""
WITH {_TITLED}, seeds AS (SELECT * FROM titled ORDER BY scrobbles DESC, track_id LIMIT 20)
SELECT seeds.track_id AS seed_id, other.track_id AS id, other.track,
       concat('/tracks/', other.track_id) AS track_url
FROM seeds JOIN titled other USING (base_title) WHERE other.track_id <> seeds.track_id
"""


def base_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's base title and the number of other tracks that share it."""
    return versions.base_title_groups(read_table(spark, data_dir, "tracks"))


BASE_TITLE_GROUPS_SQL = f"""
WITH {_TITLED}
SELECT track_id AS id, track, base_title,
       count(*) OVER (PARTITION BY base_title) - 1 AS similar_count
FROM titled
"""


def song_counts_across_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per song across an artist's live, remastered and other versions of a title."""
    return versions.song_counts_across_versions(read_history(spark, data_dir))


SONG_COUNTS_ACROSS_VERSIONS_SQL = f"""
WITH {_TITLED}
SELECT artist, base_title, count(*) AS versions, sum(t.scrobbles)::BIGINT AS scrobbles,
       first(track_id ORDER BY t.scrobbles DESC, track_id) AS top_track_id,
       first(track ORDER BY t.scrobbles DESC, track_id) AS top_track
FROM titled t WHERE artist IS NOT NULL GROUP BY artist, base_title
"""


def release_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the editions of each artist's albums, linked transitively by shared track titles."""
    return versions.release_families(read_table(spark, data_dir, "tracks"))
