from datetime import datetime

import pytest

from spinlog.operators.duplicates import duplicate_artists
from spinlog.plans.maintenance import backfill_metadata, merge_duplicate_artists
from spinlog.plans.refresh import refresh
from spinlog.sources.sinks import Publication, Table, vacuum_all
from tests.support import (
    Stop,
    snapshot_warehouse,
    lookup,
    named_plays,
    plays,
    rows,
    staged,
    fail_at_commit,
    track,
)

# Artist 2 has the most plays, but merging the two "Wave" tracks first reassigns them to artist 1.
DUPLICATE_ARTIST_TABLES = {
    "artists": [(1, "djtide"), (2, "DJ Tide"), (3, "DJ-Tide")],
    "tracks": [
        track(1, 1, "Wave"),
        track(2, 2, "Wave"),
        track(3, 1, "Dune"),
        track(4, 3, "Wave"),
    ],
    "scrobbles": plays((2, 5), (2, 6), (2, 7), (1, 5), (3, 5)),
}


def test_artist_matching_ignores_case_whitespace_and_unicode_form(history_of):
    names = ["DJ Tide", "\uff24\uff2a\u3000tide\t", "DJ Tid\u00e9", "dj tide\u0301"]
    duplicates_df = duplicate_artists(
        history_of(artists=enumerate([*names, "DJ-Tide", "", " "]))
    )
    assert rows(duplicates_df, "id", "main_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (5, 5),
        (6, 5),
    ]


def test_merge_resumes_original_plan_after_failure_at_each_table(
    warehouse_of, monkeypatch
):
    warehouse = warehouse_of(**DUPLICATE_ARTIST_TABLES)
    for table in ("tracks", "artists"):
        fail_at_commit(monkeypatch, f"-warehouse/{table}/")
        with pytest.raises(Stop):
            merge_duplicate_artists(warehouse)
        assert len(named_plays(warehouse)) == 4
    merge_duplicate_artists(warehouse)
    snapshot = snapshot_warehouse(warehouse)
    assert snapshot == (
        [(2, "DJ Tide"), (3, "DJ-Tide")],
        [track(1, 2, "Wave"), track(3, 2, "Dune"), track(4, 3, "Wave")],
        [(1, 1, 5, False), (2, 1, 6, False), (3, 1, 7, False), (5, 3, 5, False)],
    )
    id_mappings = [
        rows(table.read(), "id", "kept_id") for table in warehouse.merged.values()
    ]
    assert id_mappings == [[(1, 2)], [(2, 1)], [(4, 1)]]
    assert (
        not any(merge_duplicate_artists(warehouse).values())
        and snapshot_warehouse(warehouse) == snapshot
    )


def test_backfill_fills_missing_fields_with_latest_values_idempotently(
    warehouse_of, table_of
):
    warehouse = warehouse_of(
        artists=[(1, "North")], tracks=[track(1, 1, "Tide", None, 0, 7)]
    )
    responses = [
        {"album": {"title": "Old"}, "duration": "1"},
        {"duration": 2, "playcount": 9},
        None,
    ]
    lookup_rows = [
        lookup(n, "North", "Tide", response) for n, response in enumerate(responses)
    ]
    lookups_df = table_of("track_lookups", lookup_rows)
    assert [backfill_metadata(warehouse, lookups_df).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert rows(warehouse.tracks.read()) == [track(1, 1, "Tide", "Old", 2, 7)]


def test_compaction_that_changes_data_is_rejected(warehouse_of, monkeypatch):
    artists = warehouse_of(**DUPLICATE_ARTIST_TABLES).artists
    original_write = Table._write_files

    def write_corrupted(table, df, path):
        original_write(table, df.replace("djtide", "other"), path)

    monkeypatch.setattr(Table, "_write_files", write_corrupted)
    with pytest.raises(RuntimeError, match="isn't used"):
        artists.compact()
    assert rows(artists.read()) == DUPLICATE_ARTIST_TABLES["artists"]


def test_vacuum_retires_only_superseded_versions_and_preserves_source(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(**DUPLICATE_ARTIST_TABLES)
    source_files = {file: file.read_bytes() for file in (tmp_path / "data-0").iterdir()}
    warehouse.artists.upsert(warehouse.artists.read())
    warehouse.artists.compact()
    models = Publication(spark, f"{tmp_path}/models")
    for _ in range(2):
        models.replace({"artists": warehouse.artists.read()})

    assert (
        len(vacuum_all(spark, str(tmp_path))) == 2
        and vacuum_all(spark, str(tmp_path)) == []
    )
    retired_versions = sorted(
        marker.parent.name for marker in tmp_path.rglob("_RETIRED")
    )
    assert retired_versions == [
        "version=0000000001-replace",
        "version=0000000001-upsert",
    ]
    assert (
        rows(models.read()["artists"])
        == rows(warehouse.artists.read())
        == DUPLICATE_ARTIST_TABLES["artists"]
    )
    assert all(file.read_bytes() == content for file, content in source_files.items())


def test_refresh_without_new_plays_rebuilds_models_and_skips_repair(
    spark, warehouse_of, table_of
):
    warehouse = warehouse_of(**DUPLICATE_ARTIST_TABLES)
    old_plays_df = table_of("staged_plays", [staged(1, "DJ Tide", "Wave", 1)])
    fixes_df = table_of("duration_fixes", [(1, 2, "1:00")])
    models = Publication(spark, f"{warehouse.root}-models")
    result = refresh(
        warehouse, old_plays_df, None, models, datetime(1970, 1, 2), fixes_df
    )
    assert (
        result.repair is None
        and rows(result.models["tracks"]) == DUPLICATE_ARTIST_TABLES["tracks"]
    )
