"""Tests for parsing landed API responses and exports. All malformed bodies are synthetic."""

import json
from datetime import datetime

import pytest

from spinlog.operators import exports, pages
from spinlog.operators.lookups import normalize_track_info
from tests.support import export_file, history_item, lookup, page, response, rows


def test_extracts_fields_from_all_json_variants(table_of):
    items = [
        {"name": "Tide", "artist": {"#text": "North"}, "@attr": {"nowplaying": "true"}},
        {
            **history_item("", " Tide\u00a0", 10, "Coast"),
            "artist": {"name": "North"},
            "loved": "1",
        },
        {
            "#text": "Dune",
            "artist": "South",
            "album": "",
            "date": {"uts": 20},
            "loved": 1,
        },
        {
            "name": 1979,
            "artist": {"name": "", "#text": "East"},
            "album": {"title": "Mid"},
        },
        {
            "name": "true",
            "artist": '{"name": "x"}',
            "album": "[a]",
            "@attr": {"nowplaying": True},
        },
    ]
    validated = pages.validate_pages(table_of("play_pages", [page(1, items)] * 2))
    assert rows(pages.get_valid_plays(validated)) == [
        (1, 1, "North", "Tide", "Coast", 10, True),
        (1, 2, "South", "Dune", None, 20, False),
        (1, 3, "East", "1979", "Mid", 0, False),
        (1, 4, '{"name": "x"}', "true", "[a]", 0, False),
    ]


def test_rejected_items_keep_payload_and_first_rejection_reason(table_of):
    reasons_and_items = [
        ("now_playing", {"@attr": {"nowplaying": "true"}}),
        ("no_artist", {"name": "Tide", "artist": {"name": " ", "#text": "North"}}),
        ("no_artist", {"name": "Tide", "artist": {"mbid": "1"}}),
        ("no_artist", "[Tide]"),
        ("no_artist", json.dumps(history_item("North", "Tide", 10))),
        ("no_artist", [history_item("North", "Tide", 10)]),
        ("no_artist", "5"),
        ("no_artist", 5),
        ("no_artist", None),
        ("no_track", history_item("North", "\t", "n/a")),
        ("bad_time", history_item("North", "Tide", "")),
        ("bad_time", history_item("North", "Tide", "10.5")),
    ]
    raw_pages = table_of(
        "play_pages", [page(1, [entry for _, entry in reasons_and_items])]
    )
    rejected = rows(pages.get_rejected_records(pages.validate_pages(raw_pages)))
    assert [
        (reason, json.loads(text)) for _, _, reason, text in rejected
    ] == reasons_and_items


def test_response_statuses(table_of):
    valid_page = page(1, history_item("North", "Tide", 10))
    bodies = [
        None,
        valid_page[-1][:-1],
        valid_page[-1] + "<html>",
        "[]",
        '{"error": 8, ' + valid_page[-1][1:],
        "{}",
    ]
    raw_pages = table_of(
        "play_pages", [valid_page, page(2, []), *map(response, range(3, 9), bodies)]
    )
    statuses = ["unreadable"] * 4 + ["error", "no_history"]
    assert rows(pages.read_play_pages(raw_pages).drop("username")) == [
        (1, "ok", 1, 2, 1),
        (2, "ok", 1, 2, 0),
        *(
            (page_id, status, None, None, 0)
            for page_id, status in enumerate(statuses, 3)
        ),
    ]
    quarantined = list(zip(range(3, 9), [None] * 6, statuses, bodies))
    assert (
        rows(pages.get_rejected_records(pages.validate_pages(raw_pages))) == quarantined
    )


@pytest.mark.parametrize(
    "flaw", ["tru", "'single'", "NaN", '"a\tb"', '"\\x"', "01", "[1,]", ""]
)
def test_any_json_syntax_error_makes_the_whole_body_unreadable(table_of, flaw):
    body = page(
        1,
        [
            history_item("North", "Tide", 10, unread="@"),
            history_item("North", "Dune", 20),
        ],
    )[-1]
    body = body.replace('"@"', flaw)
    raw_pages = table_of("play_pages", [response(1, body)])
    assert rows(pages.read_play_pages(raw_pages), "status") == [("unreadable",)]
    files = table_of("export_files", [export_file(1, f"[{body}]")])
    assert rows(exports.parse_export_records(files)) == []


@pytest.mark.parametrize(
    "frame", ['@], "x": [1', '@, {}], "x": [1', '1], "values": [@', "@, @"]
)
def test_rejects_json_with_unmatched_brackets_or_multiple_roots(table_of, frame):
    body = frame.replace("@", page(1, [history_item("North", "Tide", 10)])[-1])
    raw_pages = table_of("play_pages", [response(1, body)])
    assert rows(pages.read_play_pages(raw_pages), "status") == [("unreadable",)]
    lookup_body = frame.replace("@", '{"track": {"duration": "5"}}')
    lookups = table_of("track_lookups", [lookup(1, "North", "Tide", lookup_body)])
    assert rows(normalize_track_info(lookups), "duration_ms") == [(0,)]
    files = table_of(
        "export_files", [export_file(1, frame.replace("@", '[{"ms_played": 5}]'))]
    )
    assert rows(exports.parse_export_records(files)) == []
    assert rows(exports.unreadable_files(files), "reason") == [("not_a_json_array",)]


def test_duplicate_json_key_uses_last_value_and_escapes_are_decoded(table_of):
    entry = '{"name": "Old", "name": "Sj\\u00f6 \\ud83c\\udf19", "artist": "Дюна"}'
    raw_pages = table_of(
        "play_pages", [response(1, f' {{"recenttracks": {{"track": {entry}}}}}\n')]
    )
    plays = pages.get_valid_plays(pages.validate_pages(raw_pages))
    assert rows(plays, "artist", "track") == [("Дюна", "Sjö \U0001f319")]


def test_uses_first_lookup_per_track_even_if_it_failed(table_of):
    valid_info = {
        "album": {"title": "", "#text": " Coast "},
        "duration": 215_000,
        "playcount": "007",
    }
    lookups = [
        lookup(2, "North", "Dune", valid_info),
        lookup(1, "North", "Dune", None),
        lookup(3, "North", "Tide", valid_info),
        lookup(4, "North", "Tide", {"duration": "1"}),
        lookup(
            5, "North", "Wave", {"album": "Bare", "duration": "+5", "playcount": "3.5"}
        ),
        lookup(6, "North", "Wind", json.dumps({"track": valid_info, "error": 6})),
    ]
    assert rows(
        normalize_track_info(table_of("track_lookups", lookups)).drop("artist")
    ) == [
        ("Dune", None, 0, 0),
        ("Tide", " Coast ", 215_000, 7),
        ("Wave", None, 0, 0),
        ("Wind", None, 0, 0),
    ]


def test_export_records_preserve_their_array_positions(table_of):
    records = [
        {"ts": "2024-03-01T08:15:00Z", "ms_played": 5, "unknown": 1},
        "{}",
        {"ts": "2024-03-01T08:15+04:00", "ms_played": {"wrong": "type"}},
        {"ts": "2024-03-01T08:15:00.5"},
        {"ts": "12:00:00"},
        {"ts": "20240301T081500Z"},
        {"ts": "2024-03-01T08:15:00,5Z"},
        {"ts": "20240301T0815-0130"},
    ]
    files = map(export_file, [1, 2, 3], [records, json.dumps(records)[:-1], "{}"])
    parsed = exports.parse_export_records(table_of("export_files", files))
    assert rows(parsed, "file_id", "pos", "ts", "ms_played") == [
        (1, 0, datetime(2024, 3, 1, 8, 15), 5),
        (1, 2, datetime(2024, 3, 1, 4, 15), None),
        (1, 3, datetime(2024, 3, 1, 8, 15, 0, 500_000), None),
        (1, 4, None, None),
        (1, 5, datetime(2024, 3, 1, 8, 15), None),
        (1, 6, datetime(2024, 3, 1, 8, 15, 0, 500_000), None),
        (1, 7, datetime(2024, 3, 1, 9, 45), None),
    ]
