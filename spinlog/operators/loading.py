"""Compute the rows that an incremental load of a batch of plays inserts into the stored tables.

A batch has `artist`, `track`, `album`, `uts`, `is_loved` and a unique `arrival` that defines
ingestion order. Names are matched exactly, and loads are insert-only: stored rows aren't updated.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    raise_error,
    row_number,
    struct,
    try_add,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from spinlog.history import History
from spinlog.operators.catalog import tracks_with_artists
from spinlog.operators.joins import lookup_join, prefilter_by_keys, materialize_lookup
from spinlog.operators.lateness import LateSlice, late_slices, find_duplicate_candidates
from spinlog.operators.lookups import normalize_track_info
from spinlog.operators.pages import PLAY_COLUMNS
from spinlog.sources.scratch import Save, materialize

NAMES = ["artist", "track"]
PLAY_KEY = ["track_id", "uts"]

# Number of hash buckets for surrogate ids. Buckets have independent, interleaved id sequences.
ID_LANES = 65_536


def staged_batch(staged: DataFrame) -> DataFrame:
    """Convert staged plays to a batch, deduplicating redelivered rows."""
    return staged.select(*PLAY_COLUMNS, col("seq").alias("arrival")).distinct()


def fetched_batch(plays: DataFrame) -> DataFrame:
    """Convert the accepted plays from landed pages to a batch."""
    return plays.select(*PLAY_COLUMNS, struct("page_id", "pos").alias("arrival"))


def batch_tracks(batch: DataFrame) -> DataFrame:
    """Aggregate a batch by artist and track into `plays` and the earliest non-empty `album`."""
    album_arrival = when(col("album") != "", col("arrival"))
    return batch.groupBy(NAMES).agg(
        min_by("album", album_arrival).alias("album"), count("*").alias("plays")
    )


def first_seen_album(staged: DataFrame) -> DataFrame:
    """Return each track's first non-empty staged album, the fallback when its lookup has none."""
    with_album = staged.filter(col("album") != "").withColumnRenamed("seq", "arrival")
    return batch_tracks(with_album).drop("plays")


def track_keys(history: History) -> DataFrame:
    """Return each stored `track_id` with its natural key, the `artist` and `track` names."""
    return tracks_with_artists(history).select("track_id", *NAMES)


def track_index(history: History) -> DataFrame:
    """Map each artist and track name pair to its lowest `track_id` and row count (`copies`)."""
    by_names = track_keys(history).groupBy(NAMES)
    return by_names.agg(F.min("track_id").alias("track_id"), count("*").alias("copies"))


def build_batch_track_index(history: History, batch: DataFrame) -> DataFrame:
    """Build a `track_index` that covers the track titles in a batch."""
    titles = batch.select(col("track").alias("name"))
    return track_index(
        replace(history, tracks=prefilter_by_keys(history.tracks, titles))
    )


def match_tracks(history: History, batch: DataFrame) -> DataFrame:
    """Left join `batch_tracks` to the `track_index`. Index columns are null for new tracks."""
    return batch_tracks(batch).join(
        build_batch_track_index(history, batch), NAMES, "left"
    )


def new_artists(artists: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the `name` of each artist in the batch that isn't already stored."""
    names = batch.select(col("artist").alias("name")).distinct()
    return names.join(artists, "name", "left_anti")


def new_tracks(track_matches: DataFrame) -> DataFrame:
    """Return the names and first album of the tracks left unmatched by `match_tracks`."""
    return track_matches.filter(isnull("track_id")).select(*NAMES, "album")


def known_tracks(track_matches: DataFrame) -> DataFrame:
    """Return the `track_index` entries matched by `match_tracks`."""
    return track_matches.filter(isnotnull("track_id")).select(
        *NAMES, "track_id", "copies"
    )


def enrich_tracks(tracks: DataFrame, lookups: DataFrame | None) -> DataFrame:
    """Enrich `new_tracks` with lookup metadata, defaulting to the batch's album and zeros."""
    if lookups is None:
        null_long = lit(None).cast("long")
        enriched = tracks.withColumns(
            {
                "album_name": col("album"),
                "duration_ms": null_long,
                "global_playcount": null_long,
            }
        )
    else:
        filtered_lookups = prefilter_by_keys(lookups, tracks.select(NAMES))
        track_info = normalize_track_info(filtered_lookups).withColumnRenamed(
            "album", "album_name"
        )
        enriched = tracks.join(track_info, NAMES, "left")
    return enriched.select(
        *NAMES,
        coalesce("album_name", "album").alias("album_name"),
        zeroifnull("duration_ms").alias("duration_ms"),
        zeroifnull("global_playcount").alias("global_playcount"),
    )


def resolve_artist_ids(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Replace each new track's `artist` with the lowest `artist_id` stored under that name."""
    by_name = artists.groupBy(col("name").alias("artist"))
    artist_ids = by_name.agg(F.min("id").alias("artist_id"))
    return lookup_join(tracks, artist_ids, "artist", spread_by="track").drop("artist")


def resolve_track_ids(batch: DataFrame, index: DataFrame) -> DataFrame:
    """Replace a batch's names with ids from a `track_index`, dropping plays of unknown tracks."""
    resolved = lookup_join(batch, index.drop("copies"), NAMES, spread_by="arrival")
    return resolved.select(*PLAY_KEY, "is_loved", "arrival")


def deduplicate_plays(resolved: DataFrame) -> DataFrame:
    """Deduplicate resolved plays on `PLAY_KEY`, keeping `is_loved` from the earliest arrival."""
    return resolved.groupBy(PLAY_KEY).agg(
        min_by("is_loved", "arrival").alias("is_loved")
    )


def stored_plays(history: History, index: DataFrame) -> DataFrame:
    """Return stored plays that have a track and timestamp, remapped to `track_index` ids.

    Tracks with the same artist and title map to one id. Usually none exist and the join is skipped.
    """
    plays = history.scrobbles.filter(isnotnull("track_id") & isnotnull("uts"))
    duplicate_keys = index.filter(col("copies") > 1).withColumnRenamed(
        "track_id", "indexed_id"
    )
    if duplicate_keys.isEmpty():
        return plays
    id_mapping = lookup_join(
        track_keys(history), duplicate_keys, NAMES, spread_by="track_id"
    )
    id_mapping = materialize_lookup(id_mapping.select("track_id", "indexed_id"))
    plays = lookup_join(plays, id_mapping, "track_id", "left", spread_by="id")
    return plays.withColumn("track_id", coalesce("indexed_id", "track_id")).drop(
        "indexed_id"
    )


def high_water_mark(scrobbles: DataFrame) -> DataFrame:
    """Return a single row with the latest stored `uts`, which is null if there are no plays."""
    return scrobbles.agg(F.max("uts").alias("uts"))


def anti_join_stored(
    rows: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    slices: Sequence[LateSlice],
    save: Save,
) -> DataFrame:
    """Anti join plays against a much larger stored table, scanning only their `late_slices`."""
    return rows.join(
        find_duplicate_candidates(stored, rows, key, slices, save),
        list(key),
        "left_anti",
    )


def filter_new_plays(
    plays: DataFrame,
    stored: DataFrame,
    slices: Sequence[LateSlice],
    save: Save,
    tolerance_seconds: int = 0,
) -> DataFrame:
    """Return plays with no stored play of the same track within `tolerance_seconds`.

    Timestamps are bucketed by the width of the tolerance window, so a window spans at most two
    adjacent buckets. Checking the min and max stored timestamp of each bucket is enough to find a
    match, which avoids a many-to-many range join however often a track is played.
    """
    if not tolerance_seconds:
        return anti_join_stored(plays, stored, PLAY_KEY, slices, save)

    def to_bucket(uts: Column) -> Column:
        return floor(uts / (2 * tolerance_seconds + 1))

    bounds = (col("uts") - tolerance_seconds, col("uts") + tolerance_seconds)
    bucketed_plays = plays.withColumn("slot", explode(array(*map(to_bucket, bounds))))
    bucketed_stored = stored.withColumn("slot", to_bucket(col("uts")))
    bucket_stats = (
        find_duplicate_candidates(
            bucketed_stored, bucketed_plays, ["track_id", "slot"], slices, save
        )
        .groupBy(col("track_id").alias("stored_id"), "slot")
        .agg(F.min("uts").alias("first"), F.max("uts").alias("last"))
    )
    is_within_tolerance = col("first").between(*bounds) | col("last").between(*bounds)
    is_match = (col("track_id") == col("stored_id")) & is_within_tolerance
    for bound in bounds:
        plays = plays.join(
            bucket_stats, is_match & (to_bucket(bound) == col("slot")), "left_anti"
        )
    return plays


def assign_surrogate_ids(
    rows: DataFrame, key: Sequence[str], latest_rows: DataFrame
) -> DataFrame:
    """Assign rows with unique keys a surrogate `id` above any in the table's `latest_rows`.

    The ids have gaps but, unlike hashes, can't collide. They are assigned in a single pass and are
    deterministic for the same keys, so task retries and reruns produce the same ids.
    """
    max_id = zeroifnull(latest_rows.agg(F.max("id")).scalar())
    bucketed = rows.withColumn("_lane", pmod(xxhash64(*key), lit(ID_LANES)))
    row_index = (
        row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("long") - 1
    )
    new_id = try_add(max_id, 1 + row_index * ID_LANES + col("_lane"))
    checked_id = coalesce(
        new_id, raise_error("There are no ids left above the stored ones.")
    )
    return bucketed.select(checked_id.alias("id"), *rows.columns)


def classify_staged_plays(history: History, staged: DataFrame) -> DataFrame:
    """Classify how a load would treat each staged play: "repeat", "stored", "late" or "new".

    A late play is older than the high-water mark, so only a backfill or a stream would add it.
    """
    index = materialize_lookup(build_batch_track_index(history, staged))
    first_arrivals = materialize_lookup(
        staged.groupBy(*NAMES, "uts").agg(F.min("seq").alias("seq"))
    )
    resolved = lookup_join(first_arrivals, index, NAMES, spread_by="seq")
    max_stored_uts = high_water_mark(history.scrobbles).first().uts
    slices = late_slices(first_arrivals, max_stored_uts)
    plays = stored_plays(history, index)
    candidates = find_duplicate_candidates(
        plays, resolved, PLAY_KEY, slices, materialize
    )
    already_stored = resolved.join(candidates, PLAY_KEY, "left_semi")
    plays = (
        staged.select("seq")
        .distinct()
        .join(
            first_arrivals.select("seq", col("uts").alias("first_uts")), "seq", "left"
        )
        .join(already_stored.select("seq", lit(True).alias("is_stored")), "seq", "left")
        .withColumn("mark", lit(max_stored_uts).cast("long"))
    )
    status = (
        when(isnull("first_uts"), "repeat")
        .when(col("is_stored"), "stored")
        .when(col("first_uts") < col("mark"), "late")
        .otherwise("new")
    )
    seconds_late = when(status == "late", try_subtract("mark", "first_uts"))
    return plays.select(
        "seq", status.alias("verdict"), seconds_late.alias("seconds_late")
    )
