"""Check that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random
import time
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from spinlog.queries import streams
from spinlog.queries.common import AS_OF
from spinlog.sources.data_folder import read_history, read_table
from spinlog.sources.inputs import stream_landed
from spinlog.sources.sinks import Publication
from spinlog.streaming.plays import stream_listening_sessions, stream_new_plays
from spinlog.streaming.runner import replay_table, run_available_now
from spinlog.streaming.totals import (
    stream_daily_listening,
    stream_track_totals,
    stream_trailing_artist_plays,
)
from spinlog.streaming.warehouse import stream_duration_fixes, stream_refresh
from tests.support import (
    assert_matches_sql,
    history_item,
    named_plays,
    page,
    plays,
    rows,
    staged,
    fail_at_commit,
    track,
    write_file,
)


@pytest.fixture
def land(spark, tmp_path):
    """Write each batch to a landing file and return a stream of one file per micro-batch."""
    file_ids = count()

    def write_batches(table, *batches):
        for batch in batches:
            write_file(tmp_path / "landing" / f"{next(file_ids)}.parquet", table, batch)
        return stream_landed(spark, f"{tmp_path}/landing", table, bytes_per_batch=1)

    return write_batches


@pytest.fixture
def shuffled(spark, odd_dir, land):
    """Stream an edge-case table's rows in random order across three micro-batches."""

    def create_stream(table):
        records = rows(read_table(spark, odd_dir, table))
        random.Random(3).shuffle(records)
        return land(table, *(records[start::3] for start in range(3)))

    return create_stream


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture
def stopped_and_resumed(monkeypatch):
    """Fail a job during its second micro-batch, after it writes to a path, then restart it."""

    def run_with_restart(job, failure_path):
        fail_at_commit(monkeypatch, failure_path, occurrence=2, committed=True)
        with pytest.raises(StreamingQueryException, match="Stop"):
            job()
        return job()

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (stream_daily_listening, "scrobbles", streams.STREAM_DAILY_LISTENING_SQL),
        (
            stream_trailing_artist_plays,
            "scrobbles",
            streams.STREAM_TRAILING_ARTIST_PLAYS_SQL,
        ),
        (stream_new_plays, "staged_plays", streams.STREAM_NEW_PLAYS_SQL),
    ],
    ids=["daily", "trailing", "new_plays"],
)
def test_streams_using_catalogue_match_sql_after_restart(
    spark, odd_dir, shuffled, out, stopped_and_resumed, job, table, statement
):
    history = read_history(spark, odd_dir)
    stream_df = shuffled(table)
    result_df = stopped_and_resumed(lambda: job(history, stream_df, out), out)
    assert_matches_sql(result_df, odd_dir, statement)


def test_track_totals_match_sql_after_restart(
    odd_dir, shuffled, out, stopped_and_resumed
):
    stream_df = shuffled("scrobbles")
    result_df = stopped_and_resumed(lambda: stream_track_totals(stream_df, out), out)
    assert_matches_sql(result_df, odd_dir, streams.STREAM_TRACK_TOTALS_SQL)


@pytest.mark.parametrize("stopped_after", ["/plays/", "/sessions/"])
def test_sessions_match_sql_after_restart(
    odd_dir, shuffled, out, stopped_and_resumed, stopped_after
):
    stream_df = shuffled("staged_plays")
    result_df = stopped_and_resumed(
        lambda: stream_listening_sessions(stream_df, out), stopped_after
    )
    assert_matches_sql(result_df, odd_dir, streams.STREAM_LISTENING_SESSIONS_SQL)


def test_late_play_merges_two_sessions(land, out):
    initial_plays = [
        staged(n, "North", "Tide", uts) for n, uts in enumerate([100, 3_700, 5_501])
    ]
    sessions_df = stream_listening_sessions(land("staged_plays", initial_plays), out)
    assert rows(sessions_df, "start_uts") == [(100,), (3_700,), (5_501,)]
    late_plays = [staged(8, "North", "Tide", 1_900), staged(9, "North", "Tide", 100)]
    merged_df = stream_listening_sessions(land("staged_plays", late_plays), out)
    assert rows(merged_df) == [("ada", 100, 3_700, 3), ("ada", 5_501, 5_501, 1)]


def test_refresh_ingests_late_plays_and_recovers_from_failure(
    spark, warehouse_of, land, out, stopped_and_resumed
):
    tide_track = track(1, 1, "Tide")
    warehouse = warehouse_of(
        artists=[(1, "North")], tracks=[tide_track], scrobbles=plays((1, 500))
    )
    first_page = page(
        1,
        [
            history_item("North", "Tide", 600),
            history_item("North", "Tide", 500),
            history_item("", "x", 1),
        ],
    )
    stream_df = land(
        "play_pages",
        [first_page],
        [first_page, page(2, [history_item("South", "Dune", 5)])],
    )
    models = stopped_and_resumed(
        lambda: stream_refresh(
            warehouse, stream_df, None, Publication(spark, out), AS_OF
        ),
        "/scrobbles/",
    )
    assert [play[:3] for play in named_plays(warehouse)] == [
        ("North", "Tide", 500),
        ("North", "Tide", 600),
        ("South", "Dune", 5),
    ]
    assert rows(models["track_details"], "name", "scrobbles") == [
        ("Dune", 1),
        ("Tide", 2),
    ]
    assert rows(warehouse.rejected_fetches.read(), "page_id", "pos") == [(1, 2)]


def test_file_with_old_modification_time_is_counted_once(land, out, tmp_path):
    stream_track_totals(land("scrobbles", plays((1, 5))), out)
    stream_df = land("scrobbles", plays((1, 6), (2, 7)))
    one_year_ago = time.time() - 365 * 86_400
    os.utime(tmp_path / "landing" / "1.parquet", (one_year_ago, one_year_ago))
    for _ in range(2):
        assert rows(stream_track_totals(stream_df, out), "track_id", "scrobbles") == [
            (1, 2),
            (2, 1),
        ]


def test_replay_emits_each_row_once_across_batches(spark, odd_dir, out):
    batches = []
    stream_df = replay_table(spark, odd_dir, "staged_plays")
    run_available_now(
        stream_df, out, lambda batch_df, _: batches.append(rows(batch_df, "seq"))
    )
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == rows(
        read_table(spark, odd_dir, "staged_plays"), "seq"
    )


@pytest.mark.parametrize(
    ("bytes_per_batch", "expected"), [(2**30, [2] * 3), (None, [1] * 6)]
)
def test_small_files_are_replayed_in_place_in_bounded_batches(
    spark, tmp_path, out, bytes_per_batch, expected
):
    for n in range(6):
        write_file(
            tmp_path / "artists.parquet" / f"{n}.parquet", "artists", [(n, "North")]
        )
    max_bytes = (
        bytes_per_batch or (tmp_path / "artists.parquet" / "0.parquet").stat().st_size
    )
    stream_df = replay_table(spark, str(tmp_path), "artists", bytes_per_batch=max_bytes)
    paths_df = stream_df.select("_metadata.file_path")
    row_counts = []
    in_place_df = paths_df.filter(paths_df.file_path.contains(str(tmp_path)))
    run_available_now(
        in_place_df, out, lambda batch_df, _: row_counts.append(batch_df.count())
    )
    assert row_counts == expected
