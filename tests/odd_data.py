"""Generate small tables of edge-case rows. All names and malformed payloads are synthetic."""

import json
import random

from tests.support import (
    export_file,
    history_item,
    local,
    lookup,
    page,
    playback,
    response,
    staged,
    track,
    utc,
)

# Two artists share a name; others differ only in case, padding or Unicode form.
ARTISTS = [
    "North",
    "north",
    "North",
    "Sjö",
    "Sjo\u0308",
    "Дюна",
    "ラク",
    "\U0001f319",
    "\uff21",
]
TITLES = [
    *(
        "Tide",
        "Tide (Live)",
        "Tide (Live) x",
        "Tide - Edit",
        "Tide-B",
        "Tide (open",
        "tide",
    ),
    *(
        "Tide\t- Demo",
        "Tide\u00a0- Demo",
        "Tide (a\nb)",
        " Tide ",
        ":) (x",
        "(Intro)",
        "(Outro)",
    ),
    *(
        "Home",
        "Home (2020) - Mix",
        "100% Pure",
        "a_v2",
        "back\\slash",
        "it's",
        '"Q"',
        "[bonus]",
    ),
    "Long " * 300,
]
ALBUMS = [None, "", "Coast", "Coast ", "Coast (Deluxe)", "Demos", "Singles"]
DURATIONS = [None, None, 0, 0, 215, -5, 180_000, 180_000, 240_001, 3_600_000]
FIX_TEXTS = [
    *(
        "3:35",
        "1:02:03",
        "210",
        "1:75",
        "4:-30",
        "+3:05",
        " 3 : 20 ",
        "\u00a02:45\u3000",
        "007",
    ),
    *(
        "2147483647",
        "2147483648",
        "35791:23",
        "35791:24",
        "9" * 24,
        "0",
        "0:00",
        "-5",
        "1.5",
    ),
    *(
        None,
        "",
        " \t",
        "skip",
        " Skip ",
        "S",
        "q",
        "done",
        "3:",
        ":",
        "1:2:3:4",
        "\u0663:30",
    ),
]

# Timestamps at and around every reporting window boundary.
BOUNDARIES = [
    *(
        utc(f"{day} 12:00")
        for day in ("2025-08-31", "2025-08-24", "2025-08-03", "2025-07-31")
    ),
    *(
        utc(f"{day} 12:00")
        for day in ("2025-07-06", "2025-05-31", "2025-02-28", "2024-08-31")
    ),
    *(
        local(day)
        for day in (
            "2023-01-01",
            "2024-01-01",
            "2024-03-01",
            "2025-01-01",
            "2025-08-04",
        )
    ),
]
LATEST = utc("2025-09-10 00:00")


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    artists = list(enumerate([*ARTISTS, "Never Played"], 1))
    artist_ids = [None, 99, 1, 1, 1, *range(1, len(ARTISTS) + 1)]
    tracks = [
        track(
            n,
            *map(
                rng.choice, (artist_ids, TITLES, ALBUMS, DURATIONS, [None, 0, 7, 2**40])
            ),
        )
        for n in range(-2, 120)
    ]
    tracks += [track(200, 1, "Hit", "Coast", 0), track(201, 3, "Hit", None, 1_000)]
    track_ids = [None, 999, *(row[0] for row in tracks[20:])] + [200] * 40 + [201] * 10
    scrobbles = [
        (
            n * 3,
            rng.choice(track_ids),
            _random_timestamp(rng),
            rng.choice([None, False, True]),
        )
        for n in range(1_200)
    ]
    scrobbles += [
        (5_000, 200, LATEST, True),
        (5_001, 200, LATEST, None),
        (5_002, None, None, None),
    ]

    artist_names = dict(artists)
    names_by_track = {
        row[0]: (artist_names[row[1]], row[2])
        for row in tracks
        if row[1] in artist_names
    }
    existing_plays = [
        (*names_by_track[t], uts)
        for _, t, uts, _ in scrobbles
        if t in names_by_track and uts is not None
    ]
    artist_title_pairs = [
        *names_by_track.values(),
        ("NORTH", "Tide"),
        ("North", "Fresh"),
        ("New", "Fresh"),
        ("311", "7"),
    ]

    def generate_play():
        if rng.random() < 0.25:
            return rng.choice(existing_plays)
        new_timestamp = LATEST + rng.choice(
            [0, 1_800, 1_801, 3_600, 86_400 * 25]
        ) * rng.randrange(4)
        return (
            *rng.choice(
                artist_title_pairs[-12:] if rng.random() < 0.5 else artist_title_pairs
            ),
            _random_timestamp(rng, new_timestamp) or 0,
        )

    return {
        "artists": artists,
        "tracks": tracks,
        "scrobbles": scrobbles,
        "play_pages": _with_duplicates(rng, _generate_pages(rng, generate_play)),
        "staged_plays": _with_duplicates(
            rng, _generate_staged_plays(rng, generate_play)
        ),
        "track_lookups": _with_duplicates(rng, _lookups(rng, artist_title_pairs)),
        "duration_fixes": _with_duplicates(
            rng,
            [(n * 2, rng.choice(track_ids), rng.choice(FIX_TEXTS)) for n in range(400)],
        ),
        "export_files": _with_duplicates(rng, _generate_exports(rng, generate_play)),
        "search_requests": _generate_requests(rng),
    }


def _random_timestamp(rng, *preferred_timestamps):
    near_boundary = rng.choice(BOUNDARIES) + rng.choice([-1, 0, 1])
    recent = LATEST - rng.randrange(1, 70) * 86_400 - rng.randrange(20) * 3_600
    old_or_null = rng.choice([None, 0, -1, local("2021-06-01")])
    return rng.choice(
        [
            near_boundary,
            near_boundary,
            recent,
            recent,
            recent,
            old_or_null,
            *preferred_timestamps * 8,
        ]
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_staged_plays(rng, generate_play):
    return [
        staged(
            n * 5,
            *generate_play(),
            *map(rng.choice, (ALBUMS, [True, False], ["ada", "bo", "Bo"])),
        )
        for n in range(500)
    ]


def _generate_pages(rng, generate_play):
    def generate_item():
        artist, title, uts = generate_play()
        base_item = history_item(
            artist,
            title,
            uts,
            rng.choice(ALBUMS),
            loved=rng.choice(["0", "1", 1, True]),
        )
        overrides = [
            {
                "artist": rng.choice(
                    [artist, {"name": f"\t{artist}\u00a0"}, None, {}, [], 311]
                )
            },
            {
                "artist": {
                    "name": rng.choice(["", " ", None, {"a": 1}]),
                    "#text": artist,
                }
            },
            {
                "name": rng.choice(["", "\u2003", None, 7, "true", True, "[x]"]),
                "#text": title,
            },
            {"album": rng.choice(["Bare", " ", None])},
            {"album": {"#text": rng.choice([None, "", " "]), "title": "Title"}},
            {
                "date": rng.choice(
                    [None, {}, "today", {"uts": uts}, {"uts": ""}, {"uts": "1.5"}]
                )
            },
            {"date": {"uts": rng.choice(["n/a", 1.5, "9" * 20, "12\n", True])}},
            {
                "@attr": rng.choice(
                    [{"nowplaying": flag} for flag in ("true", True, "false")]
                )
            },
        ]
        return {**base_item, **rng.choice([{}] * 7 + overrides)}

    valid_pages = [
        page(100 + n, [generate_item() for _ in range(rng.randrange(25))])
        for n in range(40)
    ]
    valid_body = page(0, [history_item("Lost", "Play", LATEST + 5)])[-1]
    edge_case_bodies = [
        *(
            None,
            "",
            "<html>502</html>",
            valid_body[:-1],
            valid_body + "}",
            valid_body + valid_body,
            f"[{valid_body}]",
            "7",
        ),
        '{"error": null, ' + valid_body[1:],
        '{"status": "ok"}',
        '{"recenttracks": []}',
        '{"recenttracks": {"track": "none", "@attr": {"page": 3, "totalPages": "x"}}}',
    ]
    mixed_type_page = page(
        98, [None, 5, "text", [], history_item("New", "Last", LATEST + 9)]
    )
    single_item_page = page(99, history_item("New", "Lone", LATEST))
    return [
        *valid_pages,
        mixed_type_page,
        single_item_page,
        *(response(n, body) for n, body in enumerate(edge_case_bodies)),
    ]


def _lookups(rng, artist_title_pairs):
    numbers = [
        "215000",
        215_000,
        "007",
        "+5",
        " 5",
        "-1",
        "3.5",
        7.0,
        "",
        None,
        "9" * 19,
        2**40,
    ]
    albums = [
        None,
        "Bare",
        {"title": " Padded "},
        {"title": "", "#text": "Text"},
        {"title": ""},
    ]

    def generate_response():
        duration, playcount = rng.choices(numbers, k=2)
        track_info = {"name": "Respelled", "album": rng.choice(albums)}
        track_info |= {"duration": duration, "playcount": playcount}
        error_body = json.dumps({"track": track_info, "error": 6})
        invalid_bodies = [None, "<html>", '{"track": {', '{"track": 5}', error_body]
        return track_info if rng.random() < 0.75 else rng.choice(invalid_bodies)

    return [
        lookup(n, *rng.choice(artist_title_pairs[-60:]), generate_response())
        for n in range(150)
    ]


def _generate_exports(rng, generate_play):
    def generate_record():
        artist, title, uts = generate_play()
        ms_played = rng.choice([None, 0, 999, 1_000, 180_500, 200_000, 240_001])
        offset = rng.choice([-61, -60, -7, 0, 60, 61]) + (ms_played or 0) // 1_000
        fields = {
            "reason_start": rng.choice([None, "trackdone", "fwdbtn"]),
            "reason_end": rng.choice(["trackdone", "trackdone", "endplay"]),
            "skipped": rng.choice([None, False, False, True]),
            "shuffle": rng.choice([False, True]),
            "platform": rng.choice([None, "phone"]),
        }
        null_track_name = {"master_metadata_track_name": None}
        overrides = [
            {"ts": rng.choice(["", None, "soon", "2024-02-30T00:00:00Z"])},
            {"ts": rng.choice(["2024-12-31T23:30:00.25+02:00", "2024-12-31T20:00:00"])},
            {**null_track_name, "episode_name": "Pilot", "episode_show_name": "Talk"},
            {**null_track_name, "audiobook_title": rng.choice([None, "Saga"])},
            {"master_metadata_album_artist_name": "", "unknown_field": {"a": [1]}},
        ]
        base_record = playback(artist, title, max(uts + offset, 1), ms_played, **fields)
        return {**base_record, **rng.choice([{}] * 15 + overrides)}

    files = [
        [generate_record() for _ in range(rng.randrange(1, 40))] for _ in range(20)
    ]
    files += [
        files[0],
        files[1] + files[1],
        [None, 5, "text", [], generate_record()],
        [],
    ]
    valid_body = json.dumps(files[2])
    files += [None, "", valid_body[:-20], valid_body + "]", json.dumps(files[3][0])]
    return [
        export_file(n, body, rng.choice(["ada", "bo"])) for n, body in enumerate(files)
    ]


def _generate_requests(rng):
    search_terms = [
        None,
        "",
        " ",
        "%",
        "LIVE",
        " tide ",
        "\ttide",
        "TI_E",
        "100%",
        "_v2",
        "\\",
        "k\\s",
    ]
    search_terms += [
        "it's",
        '"',
        ".*",
        "[bonus]",
        "t%e%live",
        "Ö",
        "o\u0308",
        "ДЮН",
        "ラク",
        "a_b",
    ]
    search_terms += ["\U0001f319", "de north", "no such thing"]
    filter_options = (
        [None, None, "Hit", "Tide", "tide"],
        [None, None, "North", "ラク"],
        [None, "Coast", ""],
    )
    return [
        (n, term, *map(rng.choice, filter_options))
        for n, term in enumerate(search_terms)
    ]
