"""Declared schemas of the stored tables and landed inputs. Input schemas are never inferred."""

ARTISTS = "id bigint, name string"

TRACKS = """
    id bigint, artist_id bigint, name string, album_name string,
    duration_ms bigint, global_playcount bigint
"""

SCROBBLES = "id bigint, track_id bigint, uts bigint, is_loved boolean"

PLAY_PAGES = "page_id bigint, username string, fetched_at timestamp, body string"

STAGED_PLAYS = """
    seq bigint, username string, artist string, track string, album string,
    uts bigint, is_loved boolean
"""

TRACK_LOOKUPS = """
    lookup_id bigint, artist string, track string, fetched_at timestamp, response string
"""

DURATION_FIXES = "seq bigint, track_id bigint, duration_text string"

EXPORT_FILES = "file_id bigint, username string, file_name string, body string"

SEARCH_REQUESTS = """
    request_id bigint, search_text string, pick_track string, pick_artist string, pick_album string
"""

# The 23 fields of a playback record in a streaming service's history export, in file order.
EXPORT_RECORD = """
    ts timestamp, platform string, ms_played bigint, conn_country string, ip_addr string,
    master_metadata_track_name string, master_metadata_album_artist_name string,
    master_metadata_album_album_name string, spotify_track_uri string,
    episode_name string, episode_show_name string, spotify_episode_uri string,
    audiobook_title string, audiobook_uri string,
    audiobook_chapter_uri string, audiobook_chapter_title string,
    reason_start string, reason_end string, shuffle boolean, skipped boolean,
    offline boolean, offline_timestamp bigint, incognito_mode boolean
"""

SCHEMAS_BY_TABLE = {
    "artists": ARTISTS,
    "tracks": TRACKS,
    "scrobbles": SCROBBLES,
    "play_pages": PLAY_PAGES,
    "staged_plays": STAGED_PLAYS,
    "track_lookups": TRACK_LOOKUPS,
    "duration_fixes": DURATION_FIXES,
    "export_files": EXPORT_FILES,
    "search_requests": SEARCH_REQUESTS,
}
