"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import unicodedata
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spinlog.sources import files, schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

FETCHED_AT = datetime(2025, 9, 11, tzinfo=timezone.utc)

# Disable auto-broadcast joins and partition coalescing so small tables get large-data plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def utc(text):
    """Convert an ISO timestamp in UTC to epoch seconds."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def local(text):
    """Convert an ISO timestamp in local time (UTC+4) to epoch seconds."""
    return utc(text) - 14_400


def write_file(path, table, rows):
    columns = [column.split() for column in schemas.SCHEMAS_BY_TABLE[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows_by_table):
    """Write every table to `folder` as Parquet. Unspecified tables are written empty."""
    assert rows_by_table.keys() <= schemas.SCHEMAS_BY_TABLE.keys()
    for table in schemas.SCHEMAS_BY_TABLE:
        write_file(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.create_function("nfkc", _nfkc, ["VARCHAR"], "VARCHAR")
        for table in schemas.SCHEMAS_BY_TABLE:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query))


def _nfkc(text):
    return unicodedata.normalize("NFKC", text)


def rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    if columns:
        result = result.select(list(columns))
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def assert_matches_sql(result, data_dir, query):
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert rows(result) == rows(expected)


def track(
    track_id,
    artist_id=1,
    name=None,
    album=None,
    duration_ms=None,
    global_playcount=None,
):
    name = f"Track {track_id}" if name is None else name
    return track_id, artist_id, name, album, duration_ms, global_playcount


def plays(*tracks_and_times):
    """Build `scrobbles` rows from (track_id, uts) pairs."""
    return [
        (n, track_id, uts, False)
        for n, (track_id, uts) in enumerate(tracks_and_times, 1)
    ]


def staged(seq, artist, title, uts, album=None, loved=False, listener="ada"):
    return seq, listener, artist, title, album, uts, loved


def history_item(artist, title, uts, album="", **other_fields):
    """Build a play record in the history API's response format."""
    fields = {"artist": {"#text": artist}, "name": title, "album": {"#text": album}}
    return {**fields, "date": {"uts": str(uts)}, **other_fields}


def response(page_id, body):
    return page_id, "ada", FETCHED_AT, body


def page(page_id, items):
    recent_tracks = {"track": items, "@attr": {"page": "1", "totalPages": "2"}}
    return response(page_id, json.dumps({"recenttracks": recent_tracks}))


def lookup(lookup_id, artist, title, payload):
    body = json.dumps({"track": payload}) if isinstance(payload, dict) else payload
    return lookup_id, artist, title, FETCHED_AT, body


def playback(artist, title, end_uts, ms_played, **other_fields):
    """Build a history export record for a playback ending at `end_uts` (epoch seconds)."""
    return {
        "ts": f"{datetime.fromtimestamp(end_uts, timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "ms_played": ms_played,
        "master_metadata_album_artist_name": artist,
        "master_metadata_track_name": title,
        **other_fields,
    }


def export_file(file_id, records, listener="ada"):
    body = json.dumps(records, indent=2) if isinstance(records, list) else records
    return file_id, listener, "history.json", body


def snapshot_warehouse(warehouse):
    """Return all artist, track and scrobble rows, including their ids."""
    history = warehouse.history()
    scrobbles = rows(history.scrobbles, "id", "track_id", "uts", "is_loved")
    return rows(history.artists), rows(history.tracks), scrobbles


def named_plays(warehouse):
    """Return stored plays with names resolved, checking id uniqueness and referential integrity."""
    artists, tracks, scrobbles = tables = snapshot_warehouse(warehouse)
    assert all(len({row[0] for row in table}) == len(table) for table in tables)
    artist_names = dict(artists)
    names = {row[0]: (artist_names[row[1]], row[2]) for row in tracks}
    return sorted(
        (*names[track_id], uts, loved) for _, track_id, uts, loved in scrobbles
    )


def fail_at_commit(monkeypatch, path_substring, occurrence=1, committed=False):
    """Inject one failure just before or after a matching folder's commit marker is written."""
    original_create = files.create_text
    match_counter = count(1)

    def create_or_fail(spark, path, text=""):
        should_fail = path_substring in path and next(match_counter) == occurrence
        if committed or not should_fail:
            original_create(spark, path, text)
        if should_fail:
            raise Stop(path)

    monkeypatch.setattr(files, "create_text", create_or_fail)
