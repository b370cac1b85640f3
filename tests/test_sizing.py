"""Memory-intensive stages scale their partition count with the input to keep task size bounded."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from spinlog.functions.clock import DAY
from spinlog.operators import constraints, details, sizing
from spinlog.plans import publish
from spinlog.queries.common import AS_OF
from spinlog.sources.sinks import Publication
from tests.support import plays, rows, track

# Track 1 has half of the plays, all on one day. Every other track has one play a day for 20 days.
PLAYS = [(1, second) for second in range(2_000)]
PLAYS += [(track_id, day * DAY) for track_id in range(2, 102) for day in range(20)]


@pytest.fixture
def history(history_of, as_if_large, configure, monkeypatch):
    """A history whose plays are scanned by a single task but exceed the per-task size limit."""
    configure("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr(sizing, "LARGEST_TASK_BYTES", 3_000)
    tracks = [track(track_id) for track_id in range(1, 102)]
    return history_of(artists=[(1, "North")], tracks=tracks, scrobbles=plays(*PLAYS))


def first_shuffle_of_plays(df):
    """Return the plan fragment from each scrobbles scan up to and including its first shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = re.finditer(r"FileScan .*/scrobbles\.parquet", plan)
    return [plan[: scan.start()].rpartition("Exchange")[2] for scan in scans]


def test_partition_count_scales_with_table_size(spark):
    small, large = (
        sizing.estimate_partition_count(spark.range(size)) for size in (10**8, 10**9)
    )
    assert large == pytest.approx(10 * small, rel=0.05)


def test_unknown_size_falls_back_to_session_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "7")
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    assert sizing.estimate_partition_count(unknown_size_df) == 7


def test_play_model_sort_is_distributed_across_tasks(spark, history, tmp_path):
    models = publish.materialize_models(
        history, Publication(spark, f"{tmp_path}/out"), AS_OF
    )
    output_files = tmp_path.glob("out/*/scrobbles/*/*.parquet")
    assert (
        max(pq.read_metadata(file).num_rows for file in output_files) < len(PLAYS) / 8
    )
    assert rows(models["scrobbles"], "track_id", "ts_utc") == PLAYS


@pytest.mark.parametrize(
    "report",
    [
        details.track_daily_history,
        details.track_hours_of_day,
        details.track_day_of_week,
    ],
)
def test_plays_are_repartitioned_before_aggregating_by_period(history, report):
    (stage,) = first_shuffle_of_plays(report(history))
    assert "Aggregate" not in stage
    assert (
        f", {sizing.estimate_partition_count(history.scrobbles)}), REPARTITION_BY_NUM"
        in stage
    )


def test_daily_counts_are_merged_across_input_partitions(history):
    doubled = replace(history, scrobbles=history.scrobbles.unionAll(history.scrobbles))
    daily_counts = rows(
        details.track_daily_history(doubled), "track_id", "scrobbles", "accum_scrobbles"
    )
    other_track_counts = [
        (track_id, 2, 2 * day) for track_id in range(2, 102) for day in range(1, 21)
    ]
    assert daily_counts == [(1, 4_000, 4_000), *other_track_counts]


def test_constraint_check_repartitions_keys_before_aggregating(history):
    stages = first_shuffle_of_plays(constraints.check_constraints(history))
    repartition_marker = (
        f", {sizing.estimate_partition_count(history.scrobbles)}), REPARTITION_BY_NUM"
    )
    assert [
        repartition_marker in stage and "Aggregate" not in stage for stage in stages
    ] == [True, True]


def test_constraint_check_counts_duplicates_and_nulls_across_partitions(history_of):
    original = history_of(
        tracks=[track(1)], scrobbles=plays((1, 5), (1, None), (None, 5), (8, 5))
    )
    doubled = replace(
        original, scrobbles=original.scrobbles.unionAll(original.scrobbles)
    )
    audit = constraints.check_constraints(doubled).filter("table_name = 'scrobbles'")
    assert dict(rows(audit, "rule", "violations")) == {
        "id_null": 0,
        "id_repeated": 4,
        "key_repeated": 2,
        "parent_null": 2,
        "parent_unknown": 2,
        "uts_null": 2,
    }
