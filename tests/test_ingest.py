from datetime import date, datetime
from pathlib import Path

import pytest

from spinlog.operators.loading import staged_batch
from spinlog.plans import exports, ingest
from spinlog.plans.refresh import refresh
from spinlog.sources.sinks import Publication
from tests.support import (
    Stop,
    snapshot_warehouse,
    export_file,
    history_item,
    local,
    lookup,
    named_plays,
    page,
    playback,
    plays,
    response,
    rows,
    staged,
    fail_at_commit,
    track,
)

STORED = {
    "artists": [(7, "North")],
    "tracks": [track(40, 7, "Tide", "Coast", 0, 5)],
    "scrobbles": plays((40, 100), (40, 200)),
}
STORED_PLAYS = [("North", "Tide", 100, False), ("North", "Tide", 200, False)]


@pytest.fixture
def landed(table_of):
    page1_items = [
        history_item("North", "Tide", 200, "Other", loved="1"),
        history_item("North", "Dune", 200),
        history_item("north", "Tide", 300, loved="1"),
        history_item("Late", "Arrival", 150),
        history_item("", "Nameless", 400),
    ]
    page2_items = [
        history_item("north", "Tide", 300, "First"),
        history_item("north", "Tide", 310, "Second"),
    ]
    # The HTML body is synthetic and simulates a gateway error response.
    pages = [
        page(2, page2_items),
        page(1, page1_items),
        page(1, page1_items),
        response(3, "<html>502</html>"),
    ]
    payload = {"album": {"title": "Sand"}, "duration": "1000", "playcount": "9"}
    lookups = [lookup(1, "North", "Dune", payload), lookup(2, "North", "Tide", payload)]
    return table_of("play_pages", pages), table_of("track_lookups", lookups)


def test_incremental_load_starts_at_high_water_mark(warehouse_of, landed):
    warehouse = warehouse_of(**STORED)
    before = snapshot_warehouse(warehouse)
    result = ingest.ingest(warehouse, *landed)

    assert result.counts() == {
        "artists": {"attempted": 2, "inserted": 1},
        "tracks": {"attempted": 3, "inserted": 2},
        "scrobbles": {"attempted": 5, "inserted": 3},
    }
    assert named_plays(warehouse) == [
        ("North", "Dune", 200, False),
        *STORED_PLAYS,
        ("north", "Tide", 300, True),
        ("north", "Tide", 310, False),
    ]
    metadata = rows(result.tracks.rows.drop("id", "artist_id"))
    assert metadata == [("Dune", "Sand", 1_000, 9), ("Tide", "First", 0, 0)]
    after = snapshot_warehouse(warehouse)
    assert all(set(old) < set(new) for old, new in zip(before, after))

    assert ingest.ingest(warehouse, *landed).scrobbles.inserted == 0
    assert snapshot_warehouse(warehouse) == after
    quarantined = rows(warehouse.rejected_fetches.read().drop("content"))
    assert quarantined == [(1, 4, "no_artist"), (3, None, "unreadable")]
    assert warehouse.rejected_fetches.piece_count() == 1


def test_load_recovers_from_failure_at_each_table_commit(
    warehouse_of, landed, monkeypatch
):
    uninterrupted = warehouse_of()
    interrupted = warehouse_of()
    ingest.ingest(uninterrupted, *landed)
    for table in ("/artists/", "/tracks/", "/scrobbles/"):
        fail_at_commit(monkeypatch, table)
        with pytest.raises(Stop):
            ingest.ingest(interrupted, *landed)
        assert named_plays(interrupted) == []
    ingest.ingest(interrupted, *landed)
    assert len(named_plays(interrupted)) == 5
    assert snapshot_warehouse(interrupted) == snapshot_warehouse(uninterrupted)


def test_empty_batch_is_noop(warehouse_of, table_of):
    warehouse = warehouse_of(**STORED)
    result = ingest.ingest(warehouse, table_of("play_pages", [page(1, [])]))
    assert (result.scrobbles.attempted, result.scrobbles.inserted) == (0, 0)
    assert not list(Path(warehouse.root).rglob("_COMPLETE"))


def test_explicit_bounds_are_inclusive_and_preserve_high_water_mark(
    warehouse_of, landed
):
    warehouse = warehouse_of(**STORED)
    ingest.ingest(warehouse, *landed, from_ts=150, to_ts=150)
    assert named_plays(warehouse) == [("Late", "Arrival", 150, False), *STORED_PLAYS]
    assert rows(warehouse.artists.read(), "name") == [("Late",), ("North",)]
    assert warehouse.high_water_mark() == 200


def test_backfill_reports_every_month_in_range(warehouse_of, table_of):
    from_ts = local("2024-01-15")
    to_ts = local("2024-03-01")
    warehouse = warehouse_of(
        **STORED | {"scrobbles": plays((40, from_ts), (40, to_ts + 1))}
    )
    items = [
        history_item("North", "Tide", uts)
        for uts in (from_ts - 1, from_ts, to_ts, to_ts)
    ]
    report_df = ingest.backfill(
        warehouse, table_of("play_pages", [page(1, items)]), None, from_ts, to_ts
    )
    assert rows(report_df) == [
        (date(2024, 1, 1), 1, 1, 0, 1),
        (date(2024, 2, 1), 0, 0, 0, 0),
        (date(2024, 3, 1), 0, 2, 1, 1),
    ]


def test_overlapping_batches_are_deduplicated_and_assigned_unique_ids(
    warehouse_of, table_of
):
    records = [
        staged(n, f"Artist {n % 7}", f"Track {n % 11}", n // 2) for n in range(300)
    ]
    warehouse = warehouse_of()
    for batch in (records[:40], records[20:], records):
        result = ingest.load_plays(
            warehouse, staged_batch(table_of("staged_plays", batch))
        )
    assert [insert.inserted for insert in result] == [0, 0, 0]
    assert named_plays(warehouse) == sorted(
        (a, t, uts, False) for _, _, a, t, _, uts, _ in records
    )


def test_each_insert_is_independent_and_idempotent(warehouse_of, table_of):
    warehouse = warehouse_of(**STORED)
    records = [staged(1, "North", "Tide", 0), staged(2, "North", "Tide", 0, loved=True)]
    batch = staged_batch(
        table_of("staged_plays", [*records, staged(3, "South", "Dune", 5)])
    )
    inserts = [ingest.insert_scrobbles(warehouse, batch) for _ in range(2)]
    assert [(insert.attempted, insert.inserted) for insert in inserts] == [
        (2, 1),
        (2, 0),
    ]
    assert [ingest.insert_tracks(warehouse, batch).count() for _ in range(2)] == [1, 0]
    assert ingest.insert_artists(warehouse, batch).count() == 0
    assert named_plays(warehouse) == [("North", "Tide", 0, False), *STORED_PLAYS]


def test_refresh_preserves_published_models_when_load_fails(
    warehouse_of, landed, monkeypatch
):
    warehouse = warehouse_of(**STORED)
    models = Publication(warehouse.spark, f"{warehouse.root}-models")
    pages_df, lookups_df = landed
    as_of = datetime(1970, 1, 2)

    refresh(warehouse, pages_df.limit(0), lookups_df, models, as_of)
    fail_at_commit(monkeypatch, "/scrobbles/")
    with pytest.raises(Stop):
        refresh(warehouse, pages_df, lookups_df, models, as_of)
    row_counts = {
        "artists": 1,
        "tracks": 1,
        "scrobbles": 2,
        "track_details": 1,
        "track_ranks": 1,
    }
    assert {name: model.count() for name, model in models.read().items()} == row_counts

    refresh(warehouse, pages_df, lookups_df, models, as_of)
    row_counts = {
        "artists": 2,
        "tracks": 3,
        "scrobbles": 5,
        "track_details": 3,
        "track_ranks": 3,
    }
    assert {name: model.count() for name, model in models.read().items()} == row_counts


def test_export_plays_are_deduplicated_against_stored_plays_within_a_minute(
    warehouse_of, table_of
):
    warehouse = warehouse_of(**STORED)
    start_times = [39, 40, 260, 261, 262]
    records = [playback("North", "Tide", start + 5, 5_999) for start in start_times]
    records += [
        playback("South", "Dune", 101, 1_000, master_metadata_album_album_name="Sand")
    ]
    records += [
        playback("East", "Skip", 500, 9, skipped=True),
        playback("East", "Zero", 500, 0),
    ]
    files_df = table_of(
        "export_files", [export_file(1, records), export_file(2, records, "bo")]
    )

    result = exports.merge_export_plays(warehouse, files_df)
    inserted = [("North", "Tide", uts, False) for uts in (39, 261, 262)]
    assert named_plays(warehouse) == sorted(
        [*STORED_PLAYS, *inserted, ("South", "Dune", 100, False)]
    )
    assert rows(result.tracks.rows, "name", "album_name") == [("Dune", "Sand")]
    assert exports.merge_export_plays(warehouse, files_df).scrobbles.inserted == 0


def test_malformed_exports_are_quarantined_once(warehouse_of, table_of):
    warehouse = warehouse_of()
    valid = export_file(1, [playback("North", "Tide", 10, 5)])
    # The truncated JSON body is synthetic test data.
    files_df = table_of(
        "export_files", [valid, valid, export_file(2, "[{"), export_file(3, None)]
    )
    for _ in range(2):
        exports.load_exports(warehouse, files_df)
    assert rows(warehouse.playbacks.read(), "file_id", "pos", "ms_played") == [
        (1, 0, 5)
    ]
    quarantined = rows(warehouse.rejected_exports.read(), "file_id", "reason", "body")
    assert quarantined == [(2, "not_a_json_array", "[{"), (3, "empty", None)]
