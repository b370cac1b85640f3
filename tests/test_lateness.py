"""A load deduplicates late-arriving plays against only the stored plays they could match."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrameWriter

from spinlog.functions.clock import DAY, TimeRange
from spinlog.history import filter_by_time_ranges
from spinlog.operators import lateness
from spinlog.operators.lateness import late_slices, find_duplicate_candidates
from spinlog.operators.loading import PLAY_KEY, staged_batch, filter_new_plays
from spinlog.plans.ingest import load_plays
from spinlog.sources.scratch import materialize
from tests.support import plays, rows, staged, track

STORED = [(track_id, day * DAY + 5) for day in range(1_000) for track_id in (1, 2)]
LATEST = 999 * DAY + 5


@pytest.fixture
def plays_of(table_of):
    return lambda pairs: table_of("scrobbles", plays(*pairs))


def test_plays_newer_than_latest_stored_have_no_duplicate_candidates(plays_of):
    batch = plays_of([(1, LATEST + 1), (1, LATEST + DAY)])
    assert late_slices(batch, LATEST) == late_slices(batch, None) == []
    assert (
        rows(
            find_duplicate_candidates(
                plays_of(STORED), batch, PLAY_KEY, [], materialize
            )
        )
        == []
    )


def test_late_slice_excludes_days_without_late_plays(plays_of):
    late_plays = [(1, day * DAY + 5) for day in range(0, 1_000, 10)]
    stored = plays_of(STORED)
    batch = plays_of([*late_plays, (1, LATEST + 9)])
    (late_slice,) = late_slices(batch, LATEST)
    assert late_slice.of(stored).count() == 2 * len(late_plays)
    assert (
        rows(
            find_duplicate_candidates(
                stored, batch, PLAY_KEY, [late_slice], materialize
            ),
            *PLAY_KEY,
        )
        == late_plays
    )


def test_stored_plays_are_not_shuffled(plays_of, as_if_large):
    batch = plays_of(STORED[::7])
    candidates = find_duplicate_candidates(
        plays_of(STORED), batch, PLAY_KEY, late_slices(batch, LATEST), None
    )
    assert (
        "hashpartitioning"
        not in candidates._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("tolerance", [0, 10])
def test_removes_all_duplicates_across_slices(plays_of, monkeypatch, tolerance):
    monkeypatch.setattr(lateness, "PLAYS_PER_SLICE", 10)
    batch = [
        (1, day * DAY + offset)
        for day in (0, 7, 500, 999)
        for offset in (-6, -5, 5, 15, 16)
    ]
    batch += [(2, 30 * DAY + second) for second in range(20)] + [(1, -(2**50)), (3, 5)]
    stored = [*STORED, (1, -(2**50))]
    slices = late_slices(plays_of(batch), LATEST, tolerance)
    assert len(slices) > 2 and max(late_slice.plays for late_slice in slices) == 20

    new_plays = filter_new_plays(
        plays_of(batch), plays_of(stored), slices, materialize, tolerance
    )
    offsets = range(-tolerance, tolerance + 1)
    duplicate_keys = {
        (track_id, uts + offset) for track_id, uts in stored for offset in offsets
    }
    assert rows(new_plays, *PLAY_KEY) == sorted(set(batch) - duplicate_keys)


def test_many_time_ranges_produce_a_shallow_predicate_tree(warehouse_of):
    stored = warehouse_of(scrobbles=plays(*STORED)).scrobbles.read()
    days = range(0, 960, 60)
    filtered = filter_by_time_ranges(
        stored, *(TimeRange(day * DAY, day * DAY + 9) for day in days)
    )
    (condition,) = re.findall(
        "Filter .*", filtered._jdf.queryExecution().optimizedPlan().toString()
    )
    assert max(accumulate({"(": 1, ")": -1}.get(char, 0) for char in condition)) < len(
        days
    )
    assert condition.count("year(") == 2
    assert rows(filtered, *PLAY_KEY) == [
        (n, day * DAY + 5) for n in (1, 2) for day in days
    ]


@pytest.mark.parametrize(
    "spans",
    [
        [],
        [TimeRange(last=5), TimeRange(first=900 * DAY)],
        [TimeRange(-(2**51), -(2**49)), TimeRange(2**49, 2**51)],
        [TimeRange(0, 999 * DAY), TimeRange(400 * DAY, 401 * DAY)],
    ],
)
def test_year_partition_pruning_keeps_all_matching_plays(warehouse_of, spans):
    timestamps = [-(2**50), 5, 400 * DAY, 998 * DAY, 2**50]
    table = warehouse_of(
        scrobbles=plays(*((1, uts) for uts in [*timestamps, None]))
    ).scrobbles
    table.append(table.read())
    bounds = [
        (-(2**63) if lo is None else lo, 2**63 if hi is None else hi)
        for lo, hi in spans
    ]
    expected = [
        (uts,) for uts in timestamps if any(lo <= uts <= hi for lo, hi in bounds)
    ]
    assert rows(filter_by_time_ranges(table.read(), *spans), "uts") == sorted(
        2 * expected
    )


def test_load_resolves_track_ids_once_for_all_slices(
    warehouse_of, table_of, monkeypatch
):
    catalog = {"artists": [(1, "North")], "tracks": [track(1, 1, "Tide")]}
    warehouse = warehouse_of(**catalog, scrobbles=plays(*STORED))
    timestamps = [day * DAY + second for day in range(3) for second in (5, 6)]
    batch = table_of(
        "staged_plays", [staged(uts, "North", "Tide", uts) for uts in timestamps]
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(lateness, "PLAYS_PER_SLICE", 2)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    load = load_plays(warehouse, staged_batch(batch))
    assert len(re.findall(r"Join Inner, \(\(artist#", "".join(plans))) == 1
    assert rows(load.scrobbles.rows, *PLAY_KEY) == [
        (1, day * DAY + 6) for day in range(3)
    ]
