"""Fuzz-test JSON parsing against Python's parser, using mutated and corrupted synthetic input."""

import json
import random
import re

import pytest

from spinlog.operators import exports, pages
from tests.support import export_file, history_item, playback, response, rows

FUZZ_VALUES = [
    None,
    True,
    0,
    1,
    2.5,
    "",
    " ",
    "1",
    "true",
    "{",
    '{"name": "x"}',
    "[é]",
    [],
    {},
]
FUZZ_VALUES += [
    ["x"],
    [{"name": "x"}],
    {"name": "ö"},
    {"#text": {"name": "x"}},
    {"uts": 7},
]


def mutate_structure(rng, value):
    if rng.random() < 0.06:
        return rng.choice(FUZZ_VALUES)
    if isinstance(value, dict):
        keys = rng.sample(list(value), len(value))
        return {
            key: mutate_structure(rng, value[key])
            for key in keys
            if rng.random() > 0.05
        }
    return (
        [mutate_structure(rng, element) for element in value]
        if isinstance(value, list)
        else value
    )


def corrupt_json(rng, value):
    text = json.dumps(mutate_structure(rng, value), ensure_ascii=rng.random() < 0.5)
    offset = rng.randrange(len(text) + 1)
    corrupted = (
        text[:offset]
        + rng.choice(["", *"{}[],:\"'x\\"])
        + text[offset + rng.randrange(2) :]
    )
    return rng.choice([text] * 5 + [corrupted, corrupted, text[:offset]])


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def first_name(entry, *paths):
    values = (get_nested(entry, *path.split(".")) for path in paths)
    names = [
        str(value)
        for value in values
        if type(value) in (str, int, float) and value != ""
    ]
    return names[0].strip() if names else ""


def expected_rows(page_id, body):
    document = try_parse_json(body)
    if (
        not isinstance(get_nested(document, "recenttracks"), dict)
        or "error" in document
    ):
        yield page_id, None, body
        return
    entries = get_nested(document, "recenttracks", "track")
    for pos, entry in enumerate(
        {list: entries, dict: [entries]}.get(type(entries), [])
    ):
        artist = first_name(entry, "artist.name", "artist.#text", "artist")
        title = first_name(entry, "name", "#text")
        album = first_name(entry, "album.#text", "album.title", "album") or None
        uts = (
            "0"
            if get_nested(entry, "date", "uts") is None
            else str(get_nested(entry, "date", "uts"))
        )
        is_playing = get_nested(entry, "@attr", "nowplaying") == "true"
        if artist and title and re.fullmatch("[+-]?[0-9]+", uts) and not is_playing:
            yield page_id, pos, artist, title, album, int(uts), entry.get(
                "loved"
            ) == "1"
        else:
            yield page_id, pos, entry


@pytest.fixture
def rng():
    return random.Random(5)


def test_response_parsing_matches_python_json(table_of, rng):
    now_playing = {"@attr": {"nowplaying": "true"}}
    items = [
        history_item("Sjö", " Tide", 10, "Coast", loved="1"),
        history_item("North", "Dune", 20, **now_playing),
    ]
    bodies = [
        corrupt_json(rng, {"recenttracks": {"track": items * 2}}) for _ in range(3_000)
    ]
    validated_df = pages.validate_pages(
        table_of("play_pages", map(response, range(3_000), bodies))
    )
    rejected = [
        (page_id, pos, content if pos is None else json.loads(content))
        for page_id, pos, _, content in rows(pages.get_rejected_records(validated_df))
    ]
    expected = [row for n, body in enumerate(bodies) for row in expected_rows(n, body)]
    assert rows(pages.get_valid_plays(validated_df)) == [
        row for row in expected if len(row) > 3
    ]
    assert rejected == [row for row in expected if len(row) == 3]


def test_export_parsing_matches_python_json(table_of, rng):
    records = [playback("Sjö", "Tide", 10, 5, skipped=False, platform="phone")] * 3
    bodies = [corrupt_json(rng, records) for _ in range(3_000)]
    files_df = table_of("export_files", map(export_file, range(3_000), bodies))

    def get_typed_field(record, key, expected_type):
        return record.get(key) if type(record.get(key)) is expected_type else None

    arrays = {
        n: try_parse_json(body)
        for n, body in enumerate(bodies)
        if isinstance(try_parse_json(body), list)
    }
    assert rows(
        exports.parse_export_records(files_df), "file_id", "pos", "ms_played", "skipped"
    ) == [
        (
            file_id,
            pos,
            get_typed_field(record, "ms_played", int),
            get_typed_field(record, "skipped", bool),
        )
        for file_id, array in arrays.items()
        for pos, record in enumerate(array)
        if isinstance(record, dict)
    ]
    malformed = rows(exports.unreadable_files(files_df), "file_id")
    assert malformed == [(n,) for n in range(3_000) if n not in arrays]
