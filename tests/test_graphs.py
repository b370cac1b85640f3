"""Test graph and sequence jobs against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from spinlog.learning.neighbours import similar_tracks_by_listening
from spinlog.operators import graphs, sessions, versions
from spinlog.queries.streams import STREAM_LISTENING_SESSIONS_SQL
from spinlog.sources.data_folder import read_table
from tests.support import assert_matches_sql, rows, staged, track


def reference_release_families(tracks_df):
    titles = dict(rows(versions.base_title_groups(tracks_df), "id", "base_title"))
    unvisited = {
        row[0]: row[1:] for row in rows(tracks_df, "id", "artist_id", "album_name")
    }
    albums = {track_id: album for track_id, (_, album) in unvisited.items()}
    while unvisited:
        component = [min(unvisited)]
        artist, _ = unvisited.pop(component[0])
        for member in component:
            for candidate, (candidate_artist, album) in list(unvisited.items()):
                is_linked = (
                    titles[candidate] == titles[member]
                    or None is not album == albums[member]
                )
                if artist is not None and candidate_artist == artist and is_linked:
                    component.append(candidate)
                    del unvisited[candidate]
        album_count = len({albums[member] for member in component} - {None})
        yield from (
            (member, component[0], len(component), album_count) for member in component
        )


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_release_families_match_reference(spark, request, folder):
    tracks_df = read_table(spark, request.getfixturevalue(folder), "tracks")
    assert rows(versions.release_families(tracks_df)) == sorted(
        reference_release_families(tracks_df)
    )


def test_long_album_chain_forms_one_connected_component(table_of, as_if_large):
    ids = random.Random(1).sample(range(600), 600)
    chain = [
        track(ids[n], 1, f"Song {(n + 1) // 2} ({n})", f"Album {n // 2}")
        for n in range(600)
    ]
    families_df = versions.release_families(table_of("tracks", chain))
    assert rows(families_df) == [(track_id, 0, 600, 300) for track_id in range(600)]


def successive_plays(staged_df, reach):
    """Return each (artist, track) play and same-listener pairs within `reach` plays and 1800 s."""
    plays = sorted(
        {row for row in rows(staged_df, *sessions.LISTENER_PLAY) if row[1] > 0}
    )
    pairs = [
        (play[2:], successor[2:])
        for index, play in enumerate(plays)
        for successor in plays[index + 1 : index + 1 + reach]
        if successor[0] == play[0] and successor[1] - play[1] <= 1_800
    ]
    return [play[2:] for play in plays], pairs


def reference_flow_rank(staged_df):
    plays, pairs = successive_plays(staged_df, reach=1)
    edges = [
        (source[0], target[0]) for source, target in pairs if source[0] != target[0]
    ]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    artists = sorted({artist for artist, _ in plays})
    scores = dict.fromkeys(artists, 1 / len(artists))
    for _ in range(20):
        dangling_mass = sum(
            score for artist, score in scores.items() if not out_degree[artist]
        )
        contributions = dict.fromkeys(artists, dangling_mass / len(artists))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            artist: 0.15 / len(artists) + 0.85 * contributions[artist]
            for artist in artists
        }
    return [(a, in_degree[a], pytest.approx(scores[a], rel=1e-11)) for a in artists]


def test_flow_rank_with_dangling_nodes_sharded_hubs_and_chunked_listeners(
    spark, odd_dir, table_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 2)
    monkeypatch.setattr(sessions, "PLAYS_PER_STRETCH", 7)
    events = [("North", 1), ("Dead End", 1_801), ("Alone", 3_602), ("Undated", 0)]
    extra = [
        staged(-n, name, "x", uts, listener="cy")
        for n, (name, uts) in enumerate(events, 1)
    ]
    staged_df = table_of(
        "staged_plays", rows(read_table(spark, odd_dir, "staged_plays")) + extra
    )
    assert rows(sessions.artist_flow_rank(staged_df)) == reference_flow_rank(staged_df)


def test_flow_rank_on_sample_plays(spark, small_dir):
    staged_df = read_table(spark, small_dir, "staged_plays")
    ranks = rows(sessions.artist_flow_rank(staged_df))
    assert ranks == reference_flow_rank(staged_df)
    assert sum(score for _, _, score in ranks) == pytest.approx(1)


def test_batch_sessionization_matches_sql(spark, odd_dir):
    sessions_df = sessions.listening_sessions(
        read_table(spark, odd_dir, "staged_plays")
    )
    assert_matches_sql(sessions_df, odd_dir, STREAM_LISTENING_SESSIONS_SQL)


def test_similar_tracks_match_reference(spark, odd_dir, as_if_large, monkeypatch):
    monkeypatch.setattr(sessions, "PLAYS_PER_STRETCH", 2)
    staged_df = read_table(spark, odd_dir, "staged_plays")
    plays, pairs = successive_plays(staged_df, reach=3)
    play_counts = Counter(plays)
    candidates = defaultdict(list)
    for (source, target), n in Counter(pairs + [pair[::-1] for pair in pairs]).items():
        if source != target:
            similarity = (
                n
                / (6 * math.sqrt(play_counts[source] * play_counts[target]))
                * n
                / (n + 2)
            )
            candidates[source].append((-similarity, target, n))
    expected = [
        (*source, rank, *target, n, -neg_similarity)
        for source in sorted(candidates)
        for rank, (neg_similarity, target, n) in enumerate(
            sorted(candidates[source])[:10], 1
        )
    ]
    assert rows(similar_tracks_by_listening(staged_df)) == expected


def test_similar_tracks_rank_same_playlist_above_globally_popular_track(table_of):
    rng, plays = random.Random(2), []
    for session in range(300):
        playlist = [
            (f"Playlist {session % 10}", f"Song {n}") for n in rng.sample(range(5), 5)
        ]
        for index, names in enumerate([*playlist[:2], ("Star", "Hit"), *playlist[2:]]):
            plays.append(staged(len(plays), *names, 1 + session * 10_000 + index * 200))
    similar_df = similar_tracks_by_listening(table_of("staged_plays", plays), k=3)
    pairs = rows(similar_df.filter("artist <> 'Star'"), "artist", "similar_artist")
    assert len(pairs) == 150 and all(artist == similar for artist, similar in pairs)


def test_similar_tracks_beat_popularity_baseline_on_holdout_sessions(table_of):
    rng = random.Random(3)
    albums = [
        [(f"Artist {artist}", f"Song {n}") for n in range(8)] for artist in range(30)
    ]
    tracks = sum(albums, [])
    session_tracks = [
        [*rng.sample(rng.choice(albums), 5), rng.choice(tracks)] for _ in range(500)
    ]
    train_plays = [
        (*session_tracks[n][k], 1 + n * 10_000 + k * 200)
        for n in range(400)
        for k in range(6)
    ]
    train_df = table_of(
        "staged_plays", [staged(seq, *play) for seq, play in enumerate(train_plays)]
    )
    similar_df = similar_tracks_by_listening(train_df)
    neighbours = set(
        rows(similar_df, "artist", "track", "similar_artist", "similar_track")
    )
    most_played = dict(Counter(play[:2] for play in train_plays).most_common(10))
    transitions = [
        pair for session in session_tracks[400:] for pair in pairwise(session)
    ]
    hits = sum(source + target in neighbours for source, target in transitions)
    assert (
        hits
        > 0.7 * len(transitions)
        > 5 * sum(target in most_played for _, target in transitions)
    )
