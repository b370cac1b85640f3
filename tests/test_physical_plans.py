"""Tests for the physical plan properties that the reports rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from spinlog.functions.clock import Clock
from spinlog.operators import catalog
from spinlog.queries import exports, fetched, models, overview, tracks
from spinlog.sources.data_folder import read_history


@pytest.fixture
def plan_of(spark, small_dir, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")
    return lambda query, **options: physical_plan(query(spark, small_dir, **options))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(table, plan):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


def test_year_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    (scan,) = find_table_scans("scrobbles", plan_of(overview.top_artists))
    assert f"GreaterThanOrEqual(uts,{Clock().year_span(2023).first})" in scan
    assert scan.endswith("ReadSchema: struct<track_id:bigint,uts:bigint>")


@pytest.mark.parametrize(
    "query",
    [
        models.track_ranks,
        models.artist_ranks,
        models.track_details,
        tracks.album_summary,
        overview.scrobble_facts,
    ],
)
def test_plays_are_scanned_once(plan_of, query):
    assert len(find_table_scans("scrobbles", plan_of(query))) == 1


@pytest.mark.parametrize(
    "query", [models.track_ranks, models.artist_ranks, tracks.all_tracks]
)
def test_ranking_does_not_shuffle_catalog_to_a_single_partition(plan_of, query):
    exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan_of(query))
    assert all("keys=[], functions=[partial_sum" in node for node in exchange_inputs)


@pytest.mark.parametrize(
    "query", [overview.scrobble_facts, overview.weekly_trend, tracks.base_title_groups]
)
def test_tables_above_the_threshold_are_not_broadcast(plan_of, query):
    broadcast_inputs = re.findall(r"- BroadcastExchange.*\n(.*)", plan_of(query))
    assert all("AS _salts" in node for node in broadcast_inputs)


@pytest.mark.parametrize(
    "query",
    [
        overview.total_time,
        overview.daily_listen_time,
        overview.avg_daily_time,
        overview.weekly_trend,
        overview.artist_listening_streaks,
    ],
)
def test_time_reports_aggregate_plays_in_one_scan_before_joining(spark, plan_of, query):
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    jobs_before = get_job_count()
    plan = plan_of(query)
    assert get_job_count() == jobs_before
    (scan,) = find_table_scans("scrobbles", plan)
    first_stage = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Join" not in first_stage


@pytest.mark.parametrize(
    "query",
    [models.materialize_models, overview.publish_overview, tracks.publish_track_pages],
)
def test_publishing_scans_plays_only_twice(
    spark, small_dir, configure, monkeypatch, query
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    scans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        scans.extend(find_table_scans("scrobbles", physical_plan(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    query(spark, small_dir)
    assert len(scans) == 2


@pytest.mark.parametrize(
    ("query", "options"),
    [(tracks.selected_track_details, {}), (tracks.album_summary, {"track_id": 1})],
)
def test_lookups_semi_join_plays_before_aggregating(plan_of, query, options):
    plan = plan_of(query, **options)
    (scan,) = find_table_scans("scrobbles", plan)
    assert "LeftSemi" in plan[: plan.index(scan)].rpartition("partial_count")[2]


def test_single_catalog_page_sorts_only_nearby_tracks(spark, small_dir, monkeypatch):
    history = read_history(spark, small_dir)
    original_numbered = catalog.numbered
    row_counts = []
    all_rows = catalog.catalog_pages(history, page_size=5).collect()

    def spy_numbered(df, *args):
        row_counts.append(df.count())
        return original_numbered(df, *args)

    monkeypatch.setattr(catalog, "numbered", spy_numbered)
    for page in (2, 40, 9_999):
        page_rows = catalog.catalog_pages(history, page_size=5, page=page).collect()
        assert sorted(page_rows) == sorted(row for row in all_rows if row.page == page)
    assert max(row_counts) < len(all_rows) / 3


@pytest.mark.parametrize(
    "query",
    [
        tracks.album_summary,
        tracks.search_tracks,
        overview.yearly_top_lists,
    ],
)
def test_top_k_limit_is_applied_before_the_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        fetched.read_play_pages,
        fetched.clean_page_plays,
        fetched.normalize_track_info,
        exports.export_listening_summary,
    ],
)
def test_filters_and_projections_do_not_reparse_json(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    document_parses, item_parses = (
        plan.count(f"StructField({name},") for name in ("flawed", "uts")
    )
    assert (document_parses, item_parses) == (1, int(query is fetched.clean_page_plays))
