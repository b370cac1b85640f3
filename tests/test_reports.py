"""Example-based report tests, including arguments that the named queries leave at defaults."""

import random
from datetime import date, datetime
from itertools import product

import pytest

from spinlog import Clock
from spinlog.operators import (
    catalog,
    charts,
    constraints,
    details,
    rankings,
    search,
    summaries,
    timeline,
    track_page,
    versions,
)
from spinlog.operators.plays import SHORTLIST_FACTOR, recent_scrobbles
from spinlog.plans import publish
from spinlog.sources.data_folder import read_history
from spinlog.sources.sinks import Publication
from tests.support import local, plays, rows, track, utc

AS_OF = datetime(2024, 6, 30, 12)
NOW = utc("2024-06-30 12:00")
WEEK = 7 * 86_400
ARTISTS = [(1, "North"), (2, "South")]


@pytest.fixture
def history(history_of):
    """A history with two tracks titled "Home", a third on North's album, and one with no plays."""
    in_2023 = local("2023-12-31 23:59:59")
    in_2024 = local("2024-01-01")
    return history_of(
        artists=[*ARTISTS, (3, "Silent")],
        tracks=[
            track(1, 1, "Home", "Coast", 60_000, 1_000),
            track(2, 2, "Home", "Coast", None, 0),
            track(3, 1, "Home (Live)", "Coast", 0),
            track(4, 2, "It's 100%"),
        ],
        scrobbles=plays(
            *((1, in_2023 - n) for n in range(3)),
            (2, in_2023),
            (2, in_2024),
            (3, in_2024 + WEEK),
        ),
    )


def test_same_title_tracks_are_grouped_in_rankings_but_not_in_catalog(history):
    assert rows(rankings.play_counts(history, "track")) == [
        ("Home", 5),
        ("Home (Live)", 1),
    ]
    catalog_rows = rows(catalog.all_tracks(history), "track_id", "scrobbles")
    assert catalog_rows == [(1, 3), (2, 2), (3, 1), (4, 0)]


def test_reports_apply_year_filter_and_limit(history):
    assert rows(rankings.top_list(history, "artist", [2024], k=1)) == [(1, "North", 1)]
    assert rows(rankings.top_list(history, "artist")) == [
        (1, "North", 4),
        (2, "South", 2),
    ]
    assert rows(rankings.top_list(history, "album", years=[])) == []
    assert rows(timeline.daily_scrobbles(history, [2023])) == [(date(2023, 12, 31), 4)]
    hours = rows(timeline.daily_listen_time(history, [2024]))
    assert hours == [(date(2024, 1, 1), None), (date(2024, 1, 8), 0.0)]
    assert rows(summaries.peak_day(history, [2024])) == [(date(2024, 1, 1), 1)]


def test_summary_defaults_to_all_years_and_skips_days_without_plays(history):
    expected = (6, 2, 3.0, 2.0, 0.025, date(2023, 12, 31), 4)
    assert rows(summaries.selected_years_summary(history)) == [expected]
    assert rows(summaries.total_artists(history)) == [(3,)]


def test_utc_offset_determines_local_date(spark, folder_of):
    data_dir = folder_of(scrobbles=plays((1, utc("2024-01-01 02:00"))))
    history = read_history(spark, data_dir, Clock(-5 * 3_600))
    assert rows(timeline.daily_scrobbles(history, [2023])) == [(date(2023, 12, 31), 1)]


def test_weekly_moving_average_skips_weeks_without_plays(history_of):
    counts = {0: 2, 1: 4, 4: 9}
    timestamps = [
        local("2024-01-01") + week * WEEK + n
        for week in counts
        for n in range(counts[week])
    ]
    history = history_of(
        tracks=[track(1)], scrobbles=plays(*((1, uts) for uts in timestamps))
    )
    assert rows(timeline.weekly_trend(history), "plays") == [(3.0,), (5.0,), (6.5,)]


def test_empty_hour_is_zero_in_profile_and_one_in_labeled_table(history):
    assert rows(timeline.hours_of_day(history))[:2] == [(0, 2), (1, 0)]
    assert rows(timeline.hour_of_day_labeled(history))[:2] == [
        (0, "12 AM", 2),
        (1, "1 AM", 1),
    ]


def test_recent_scrobbles_skips_any_number_of_orphaned_plays(history_of):
    orphaned_plays = [(99, 1_000 + n) for n in range(2 * SHORTLIST_FACTOR)]
    scrobbles = plays((1, None), (1, 5), (1, 9_000), *orphaned_plays)
    history = history_of(artists=ARTISTS, tracks=[track(1)], scrobbles=scrobbles)
    assert rows(recent_scrobbles(history, k=2), "id") == [(2,), (3,)]


def test_chart_ranks_ties_and_all_six_statuses(history_of):
    current = {1: 5, 2: 5, 3: 3, 4: 1}
    previous = {1: 9, 2: 2, 3: 4, 5: 4}
    events = [
        (t, NOW - 4 * WEEK + n) for t, count in current.items() for n in range(count)
    ]
    events += [
        (t, NOW - 8 * WEEK + n) for t, count in previous.items() for n in range(count)
    ]
    events += [(6, NOW - 8 * WEEK - 1), (7, NOW + 1), *[(99, NOW)] * 20]
    history = history_of(tracks=map(track, range(1, 8)), scrobbles=plays(*events))
    ranks = charts.track_ranks(history, AS_OF)
    columns = [
        "rank_4w",
        "prev_rank_4w",
        "rank_delta_4w",
        "play_pct_delta_4w",
        "rank_status_4w",
    ]
    assert rows(ranks, "id", *columns) == [
        (1, 1, 1, 0, -4 / 9, "unchanged"),
        (2, 1, 4, 3, 1.5, "improved"),
        (3, 3, 2, -1, -0.25, "declined"),
        (4, 4, None, None, None, "new entry"),
        (5, None, 2, None, -1.0, "dropped out"),
        (6, None, None, None, None, "not ranked"),
    ]
    assert rows(charts.track_rank_lookup(ranks, 3), "id", "rank_4w") == [(3, 3)]


def test_details_and_recent_activity_use_the_as_of_time(history):
    model = details.track_details(history, AS_OF)
    assert rows(model, "id", "pct_global_plays") == [(1, 0.003), (2, None), (3, None)]
    activity = details.recent_activity(history, datetime(2024, 1, 7, 20), track_id=2)
    assert rows(activity) == [(2, 2, "week", datetime(2024, 1, 1), 1)]


@pytest.mark.parametrize(
    "report",
    [
        details.track_daily_history,
        details.track_hours_of_day,
        details.track_day_of_week,
    ],
)
def test_single_track_report_matches_filtered_full_report(history, report):
    assert (
        rows(report(history, 2))
        == [row for row in rows(report(history)) if row[0] == 2]
        != []
    )


def test_album_shares_in_both_scopes(history):
    columns = ("track_id", "total_album_plays", "pct_of_album")
    assert rows(details.album_summary(history, 1), *columns) == [
        (1, 4, 0.75),
        (3, 4, 0.25),
    ]
    assert rows(details.album_summary(history, 1, "track"), *columns) == [(1, 3, 1.0)]
    assert rows(details.album_summary(history, k=1), *columns) == [
        (1, 4, 0.75),
        (2, 2, 1.0),
    ]
    assert rows(details.album_summary(history, 4)) == []


def test_catalog_returns_requested_page(history):
    page = catalog.catalog_pages(history, page_size=3, page=2)
    assert rows(page, "page", "position", "track_id") == [(2, 1, 4)]


@pytest.mark.parametrize(
    "call",
    [
        lambda history: catalog.catalog_pages(history, page_size=0),
        lambda history: details.album_summary(history, scope="artist"),
        lambda history: rankings.play_counts(history, "genre"),
    ],
)
def test_invalid_arguments_raise_value_error(history, call):
    with pytest.raises(ValueError):
        call(history)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (None, [1, 2, 3]),
        (" H_ME%VE ", [3]),
        ("it's", [4]),
        ("south", [2, 4]),
        ("\\", []),
    ],
)
def test_search_with_single_term(history, text, found):
    results = rows(search.search(history, text, k=3), "position", "track_id")
    assert results == list(enumerate(found, 1))


def reference_contains(text, pattern):
    ends = set(range(len(text) + 1))
    for char in pattern:
        if char == "%":
            ends = set(range(min(ends, default=len(text) + 1), len(text) + 1))
        else:
            ends = {
                end + 1 for end in ends if end < len(text) and char in ("_", text[end])
            }
    return bool(ends)


def test_random_search_terms_match_reference_implementation(history_of, table_of):
    rng = random.Random(1)
    alphabet = "aab%%_\\.$(\n\U0001f319"
    titles = ["".join(rng.choices(alphabet, k=8)) for _ in range(40)]
    terms = ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(600)]
    tracks = [track(n, 1, title) for n, title in enumerate(titles)]
    requests = table_of(
        "search_requests", [(*pair, None, None, None) for pair in enumerate(terms)]
    )
    results = search.search_tracks(
        history_of(artists=[(1, "")], tracks=tracks), requests, k=40
    )
    pairs = product(range(len(terms)), range(len(titles)))
    expected = [
        (term_id, n)
        for term_id, n in pairs
        if reference_contains(titles[n], terms[term_id])
    ]
    assert rows(results, "request_id", "track_id") == expected


def test_many_wildcards_avoid_catastrophic_backtracking(history_of):
    tracks = [track(1, 1, "#" + "e" * 2_000), track(2, 1, "e" * 2_000 + "#")]
    results = search.search(history_of(artists=ARTISTS, tracks=tracks), "e%" * 10 + "#")
    assert rows(results, "track_id") == [(2,)]


def test_selects_single_track_by_facets(history):
    assert rows(search.select_track(history, track="Home"), "track_id") == [(1,)]
    assert rows(
        search.select_track(history, artist="South", album="Coast"), "track_id"
    ) == [(2,)]
    assert rows(search.select_track(history, track="home")) == []


def test_similar_tracks_accepts_any_seed_table(history, table_of):
    seeds = table_of("scrobbles", plays((3, 1), (3, 2), (4, 1), (99, 1), (None, 1)))
    similar = rows(versions.similar_tracks(history.tracks, seeds))
    assert similar == [(3, 1, "Home", "/tracks/1"), (3, 2, "Home", "/tracks/2")]


def test_constraint_check_counts_every_violation_type(history_of):
    history = history_of(
        artists=[(1, "A"), (1, "A"), (1, None), (None, None)],
        tracks=[
            track(1, 1, "T"),
            track(2, 1, "T"),
            track(3, None, "T"),
            track(4, 9, "T"),
        ],
        scrobbles=plays(
            (1, 5), (1, 5), (1, None), (1, None), (None, 5), (8, 5), (8, 6)
        ),
    )
    violations = constraints.check_constraints(history).filter("violations > 0")
    assert rows(violations) == [
        ("artists", "id_null", "error", 1),
        ("artists", "id_repeated", "error", 2),
        ("artists", "key_repeated", "error", 1),
        ("artists", "name_null", "error", 2),
        ("scrobbles", "key_repeated", "error", 1),
        ("scrobbles", "parent_null", "warning", 1),
        ("scrobbles", "parent_unknown", "error", 2),
        ("scrobbles", "uts_null", "warning", 2),
        ("tracks", "key_repeated", "error", 1),
        ("tracks", "parent_null", "warning", 1),
        ("tracks", "parent_unknown", "error", 1),
    ]


def test_published_overview_replaces_previous_version_and_matches_reports(
    spark, history, odd_dir, tmp_path
):
    publication = Publication(spark, f"{tmp_path}/overview")
    publish.publish_overview(history, publication)
    history = read_history(spark, odd_dir)
    publish.publish_overview(history, publication)
    published = publication.read()
    series = ["daily_scrobbles", "daily_listen_time", "weekly_trend", "hours_of_day"]
    expected = {
        name: getattr(timeline, name)(history) for name in [*series, "available_years"]
    }
    expected |= {
        f"top_{dim}s": rankings.top_list(history, dim) for dim in rankings.DIMENSIONS
    }
    assert published.keys() == {"headline", *expected}
    for name, report in expected.items():
        assert rows(published[name]) == rows(report), name


def test_reads_single_track_from_published_pages(spark, history, tmp_path, configure):
    publication = Publication(spark, f"{tmp_path}/tracks")
    # The as-of time is far enough past the last play that the chart table is empty.
    publish.publish_track_pages(history, publication, datetime(2030, 1, 1))
    configure("spark.sql.shuffle.partitions", "3")
    page = publish.read_track_page(publication, 2)
    assert rows(page["pages"], "link", "weekday_plays") == [
        ("tracks/2", (1, 0, 0, 0, 0, 0, 1))
    ]
    assert rows(page["details"], "artist", "scrobbles") == [("South", 2)]
    assert rows(page["daily_history"], "accum_scrobbles") == [(1,), (2,)]
    assert rows(page["ranks"]) == []


def test_year_selection_is_served_from_published_summaries(spark, odd_dir, tmp_path):
    history = read_history(spark, odd_dir)
    publication = Publication(spark, f"{tmp_path}/years")
    publish.publish_year_selector(history, publication)
    actual = publish.read_year_selection(publication, [2025, 1970, 1999])
    years = [1970, 2025]
    expected = {
        "summary": summaries.selected_years_summary(history, years),
        **{
            f"top_{dim}s": rankings.top_list(history, dim, years)
            for dim in rankings.DIMENSIONS
        },
        "daily_scrobbles": timeline.daily_scrobbles(history, years),
        "daily_listen_time": timeline.daily_listen_time(history, years),
    }
    for name, report in expected.items():
        assert rows(actual[name]) == rows(report), name
        assert all(str(tmp_path) in file for file in actual[name].inputFiles())
    all_years_summary = summaries.selected_years_summary(history.dated())
    assert rows(publish.read_year_selection(publication)["summary"]) == rows(
        all_years_summary
    )


def test_overview_can_include_selected_years(spark, history, tmp_path):
    published = publish.publish_overview(
        history, Publication(spark, str(tmp_path / "out")), [2024]
    )
    assert rows(published["selected_top_artists"]) == [(1, "North", 1), (2, "South", 1)]
    assert rows(published["selected_summary"], "total_scrobbles", "total_artists") == [
        (2, 2)
    ]
    assert rows(published["headline"], "total_scrobbles") == [(6,)]


def test_play_model_is_partitioned_by_local_year(spark, history, tmp_path):
    publish.materialize_models(
        history, Publication(spark, str(tmp_path / "out")), AS_OF
    )
    years = sorted(folder.name for folder in tmp_path.glob("out/*/scrobbles/*=*"))
    assert years == ["listen_year=2023", "listen_year=2024"]


def test_track_page_includes_all_sections(history):
    page = track_page.build_track_page(history, AS_OF, track="Home (Live)")
    assert rows(page["details"], "track_id", "artist", "scrobbles") == [(3, "North", 1)]
    assert rows(page["ranks"], "rank_6m", "rank_status_4w") == [(3, "not ranked")]
    assert rows(page["daily_history"], "day", "accum_scrobbles") == [
        (date(2024, 1, 8), 1)
    ]
    assert rows(page["hours"]) == [(3, 0, 1)] and rows(page["weekdays"]) == [
        (3, 1, "Monday", 1)
    ]
    album = [(1, "Home", 3, 0.75), (3, "Home (Live)", 1, 0.25)]
    assert rows(page["album"], "id", "track", "plays", "pct_of_album") == album
    assert rows(page["similar"], "track", "track_url") == [
        ("Home", f"/tracks/{n}") for n in (1, 2)
    ]
