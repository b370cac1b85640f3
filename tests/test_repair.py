from collections import defaultdict

import pytest
from spinlog.plans import repair
from tests.support import Stop, snapshot_warehouse, plays, rows, fail_at_commit, track

STORED = {
    "artists": [(1, "Much Played"), (2, "Many Tracks")],
    "tracks": [
        track(1, 1, duration_ms=0),
        track(2, 1),
        track(3, 1, duration_ms=5_000),
        *(track(track_id, 2) for track_id in (4, 5, 6)),
    ],
    "scrobbles": plays((1, 10), (2, 10), (2, None), (4, 10)),
}


@pytest.fixture
def fixes(table_of):
    records = [
        (1, "1:00"),
        (1, "2:00"),
        (1, "soon"),
        (2, "3:00"),
        (3, "4:00"),
        (4, "5:00"),
    ]
    records += [(5, "skip"), (99, "6:00")]
    return table_of(
        "duration_fixes", [(seq, *record) for seq, record in enumerate(records)] * 2
    )


def stored_durations(warehouse):
    return [
        duration for _, duration in rows(warehouse.tracks.read(), "id", "duration_ms")
    ]


def test_applying_fixes_is_atomic_and_idempotent(warehouse_of, fixes, monkeypatch):
    warehouse = warehouse_of(**STORED)
    fail_at_commit(monkeypatch, "/tracks/")
    with pytest.raises(Stop):
        repair.apply_duration_fixes(warehouse, fixes)
    assert stored_durations(warehouse) == [0, None, 5_000, None, None, None]

    unapplied_counts = dict.fromkeys(
        ["superseded", "invalid", "has_duration", "skipped", "unknown_track"], 1
    )
    assert repair.apply_duration_fixes(warehouse, fixes) == {
        "applied": 3,
        **unapplied_counts,
    }
    assert stored_durations(warehouse) == [120_000, 180_000, 5_000, 300_000, None, None]

    snapshot = snapshot_warehouse(warehouse)
    assert "applied" not in repair.apply_duration_fixes(warehouse, fixes)
    assert snapshot_warehouse(warehouse) == snapshot
    rejected = rows(warehouse.rejected_fixes.read(), "seq", "reason")
    assert rejected == [(2, "invalid"), (6, "skipped"), (7, "unknown_track")]


def test_repair_run_updates_only_selected_tracks(warehouse_of, fixes):
    warehouse = warehouse_of(**STORED)
    by_plays = repair.repair_artist(warehouse, fixes, limit=1)
    assert rows(by_plays.tracks) == [(2, "Much Played", 1, "Track 2", 2, 180_000)]
    assert stored_durations(warehouse) == [0, 180_000, 5_000, None, None, None]

    repair.repair_artist(warehouse, fixes, rank_by="tracks")
    assert stored_durations(warehouse) == [0, 180_000, 5_000, 300_000, None, None]

    by_artist = repair.repair_artist(warehouse, fixes, artist="Much Played")
    assert rows(by_artist.tracks, "id", "duration_ms") == [(1, 120_000)]
    assert rows(by_artist.invalid_answers, "track_id", "duration_text") == [(1, "soon")]


def reference_repair_schedule(tracks_missing_duration, limit):
    remaining = defaultdict(list)
    for artist, track_id, name, count in tracks_missing_duration:
        remaining[artist].append((-count, name, track_id))

    def priority_key(artist):
        return (
            sum(neg_count for neg_count, _, _ in remaining[artist]),
            -len(remaining[artist]),
            artist,
        )

    run = 0
    while any(remaining.values()):
        run, artist = run + 1, min(remaining, key=priority_key)
        queue = sorted(remaining[artist])
        remaining[artist] = queue[limit:]
        for position, (neg_count, _, track_id) in enumerate(queue[:limit], 1):
            yield track_id, artist, -neg_count, run, position
