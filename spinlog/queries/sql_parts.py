"""SQL expressions and CTEs shared by the DuckDB queries."""

LOCAL_AS_OF = "TIMESTAMP '2025-08-31 16:00:00'"
UTC_AS_OF = "TIMESTAMP '2025-08-31 12:00:00'"

IN_SELECTED_YEARS = "year(ts_local) IN (2023, 2024)"

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"


def local_time(uts: str) -> str:
    return f"make_timestamp(({uts} + 14400) * 1000000)"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$', '', 'g')"


def base_title(expr: str) -> str:
    before_parentheses = rf"regexp_replace({expr}, '(?s)[\t-\r ]*\(.*\).*', '')"
    return rf"trim(regexp_split_to_array({before_parentheses}, '[\t-\r ]+-')[1], ' ')"


def json_name(expr: str, *paths: str) -> str:
    """Build SQL that extracts the first non-empty string or number at the given JSON paths."""
    scalar_types = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    candidates = (
        f"CASE WHEN json_type({expr}, '{path}') IN {scalar_types} "
        f"THEN nullif(json_extract_string({expr}, '{path}'), '') END"
        for path in paths
    )
    return f"coalesce({', '.join(candidates)})"


def parse_integer(
    expr: str, pattern: str = "[+-]?[0-9]+", dtype: str = "BIGINT"
) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {dtype}) END"


# All plays, left-joined to their track and artist.
PLAYS_CTE = f"""
plays AS (
    SELECT s.*, {local_time("s.uts")} AS ts_local, ts_local::DATE AS day,
           t.name AS track, t.album_name AS album, t.duration_ms, t.global_playcount,
           a.id AS artist_id, a.name AS artist
    FROM scrobbles s
    LEFT JOIN tracks t ON t.id = s.track_id
    LEFT JOIN artists a ON a.id = t.artist_id
)"""

# All tracks with their play count, left-joined to their artist.
CATALOG_CTE = """
catalog AS (
    SELECT t.id AS track_id, t.name AS track, t.artist_id, a.name AS artist,
           t.album_name AS album, t.duration_ms,
           (SELECT count(*) FROM scrobbles s WHERE s.track_id = t.id) AS scrobbles
    FROM tracks t LEFT JOIN artists a ON a.id = t.artist_id
)"""

# Stored tracks and plays, keyed by artist and track name.
STORED_CTE = """
stored_tracks AS (
    SELECT a.name AS artist, t.name AS track, t.id AS track_id
    FROM tracks t JOIN artists a ON a.id = t.artist_id
), track_index AS (
    SELECT artist, track, min(track_id) AS track_id FROM stored_tracks GROUP BY ALL
), stored_plays AS (
    SELECT artist, track, uts FROM scrobbles JOIN stored_tracks USING (track_id)
)"""

# Responses with their status, items with their rejection reason (if any), and the valid plays.
_ARTIST = json_name("item", "$.artist.name", '$.artist."#text"', "$.artist")
_TRACK = json_name("item", "$.name", '$."#text"')
_ALBUM = json_name("item", '$.album."#text"', "$.album.title", "$.album")
_UTS = parse_integer("coalesce(json_extract_string(item, '$.date.uts'), '0')")
FETCHED_CTE = f"""
documents AS (
    SELECT DISTINCT page_id, username, CASE WHEN json_valid(body) THEN body END AS doc
    FROM play_pages
), responses AS (
    SELECT *,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN json_exists(doc, '$.error') THEN 'error'
                WHEN json_type(doc, '$.recenttracks') IS DISTINCT FROM 'OBJECT' THEN 'no_history'
                ELSE 'ok' END AS status,
           CASE WHEN status <> 'ok' THEN []
                WHEN json_type(doc, '$.recenttracks.track') = 'OBJECT'
                THEN [json_extract(doc, '$.recenttracks.track')]
                ELSE json_extract(doc, '$.recenttracks.track[*]') END AS entries
    FROM documents
), items AS (
    SELECT page_id, pos,
           nullif({strip_whitespace(_ARTIST)}, '') AS artist,
           nullif({strip_whitespace(_TRACK)}, '') AS track,
           nullif({strip_whitespace(_ALBUM)}, '') AS album,
           {_UTS} AS uts,
           coalesce(json_extract(item, '$.loved')::VARCHAR = '"1"', false) AS is_loved,
           CASE WHEN json_extract(item, '$."@attr".nowplaying')::VARCHAR = '"true"'
                THEN 'now_playing'
                WHEN artist IS NULL THEN 'no_artist'
                WHEN track IS NULL THEN 'no_track'
                WHEN uts IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT page_id, generate_subscripts(entries, 1) - 1 AS pos, unnest(entries) AS item
          FROM responses)
), fetched AS (
    SELECT * EXCLUDE (reason) FROM items WHERE reason IS NULL
)"""

# Metadata from the first lookup response for each requested track.
_LOOKUP_ALBUM = json_name("doc", "$.track.album.title", '$.track.album."#text"')
_DURATION = parse_integer("json_extract_string(doc, '$.track.duration')", "[0-9]+")
_PLAYCOUNT = parse_integer("json_extract_string(doc, '$.track.playcount')", "[0-9]+")
LOOKUP_FIELDS = f"""
{_LOOKUP_ALBUM} AS album,
coalesce({_DURATION}, 0) AS duration_ms, coalesce({_PLAYCOUNT}, 0) AS global_playcount"""
TRACK_INFO_CTE = f"""
first_responses AS (
    SELECT DISTINCT ON (artist, track) artist, track, lookup_id,
           CASE WHEN NOT json_valid(response) THEN NULL
                WHEN NOT json_exists(response, '$.error') THEN response END AS doc
    FROM track_lookups ORDER BY lookup_id
), track_info AS (
    SELECT artist, track, {LOOKUP_FIELDS} FROM first_responses
)"""

# Parsed duration fixes (null if invalid), and the latest valid fix per track missing a duration.
_DURATION_PART = parse_integer(strip_whitespace("piece"), dtype="HUGEINT")
FIXES_CTE = f"""
fix_totals AS (
    SELECT DISTINCT *, [{_DURATION_PART} FOR piece IN string_split(duration_text, ':')] AS n,
           CASE len(n) WHEN 1 THEN n[1]
                       WHEN 2 THEN 60000 * n[1] + 1000 * n[2]
                       WHEN 3 THEN 3600000 * n[1] + 60000 * n[2] + 1000 * n[3] END AS total
    FROM duration_fixes
), fixes AS (
    SELECT seq, track_id, duration_text,
           CASE WHEN total BETWEEN 1 AND 2147483647 THEN total::BIGINT END AS parsed_ms
    FROM fix_totals
), winning_fixes AS (
    SELECT DISTINCT ON (track_id) track_id, seq AS fix_seq, parsed_ms AS fixed_ms
    FROM fixes JOIN tracks ON id = track_id
    WHERE parsed_ms IS NOT NULL AND coalesce(duration_ms, 0) = 0
    ORDER BY seq DESC
)"""
