"""Warehouse maintenance queries: artist deduplication, metadata backfill and compaction."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from spinlog.operators import duplicates, loading
from spinlog.plans import ingest, maintenance, repair
from spinlog.queries.common import copy_warehouse
from spinlog.queries.sql_parts import (
    CATALOG_CTE,
    FIXES_CTE,
    LOOKUP_FIELDS,
    WHITESPACE_PATTERN,
    STORED_CTE,
)
from spinlog.sources.data_folder import read_history, read_table

# Artists with their play counts and the canonical artist for their normalized name. DuckDB lacks
# NFKC normalization, so the caller must register an `nfkc` function.
_SPELLED = f"""
{CATALOG_CTE}, spelled AS (
    SELECT id, name, regexp_replace(lower(nfkc(name)), '{WHITESPACE_PATTERN}', '', 'g') AS spelling,
           (SELECT coalesce(sum(scrobbles), 0) FROM catalog WHERE artist_id = id)::BIGINT AS plays
    FROM artists
), grouped AS (
    SELECT id, name, plays AS scrobbles, first(id) OVER (alike ORDER BY plays DESC, id) AS main_id,
           count(*) OVER alike AS group_artists, (sum(plays) OVER alike)::BIGINT AS group_scrobbles
    FROM spelled WINDOW alike AS (PARTITION BY spelling)
)"""


def duplicate_artist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists whose names differ only in case, whitespace or Unicode form.

    The result includes their play counts.
    """
    return duplicates.duplicate_artists(read_history(spark, data_dir))


DUPLICATE_ARTIST_CANDIDATES_SQL = (
    f"WITH {_SPELLED} SELECT * FROM grouped WHERE group_artists > 1"
)


def merge_duplicate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate artists in a copy of the warehouse and return the remaining tracks."""
    warehouse = copy_warehouse(spark, data_dir)
    before = warehouse.tracks.read().select(
        "id", col("artist_id").alias("artist_before")
    )
    maintenance.merge_duplicate_artists(warehouse)
    merge_counts = (
        warehouse.merged["tracks"]
        .read()
        .groupBy("kept_id")
        .count()
        .toDF("id", "absorbed")
    )
    play_counts = (
        warehouse.scrobbles.read().groupBy("track_id").count().toDF("id", "plays")
    )
    tracks = warehouse.tracks.read().join(before, "id").join(merge_counts, "id", "left")
    return tracks.join(play_counts, "id", "left").select(
        "id",
        "artist_id",
        "name",
        (~col("artist_id").eqNullSafe(col("artist_before"))).alias("moved"),
        (zeroifnull("absorbed") + 1).alias("merged_tracks"),
        zeroifnull("plays").alias("scrobbles"),
    )


MERGE_DUPLICATE_ARTISTS_SQL = f"""
WITH {_SPELLED}, mapped AS (
    SELECT t.id, t.name, t.artist_id, coalesce(main_id, t.artist_id) AS new_artist_id,
           if(main_id IS NULL, t.id, min(t.id) OVER (PARTITION BY main_id, t.name)) AS kept_id
    FROM tracks t LEFT JOIN grouped ON grouped.id = t.artist_id
), counted AS (
    SELECT kept_id AS id, count(DISTINCT mapped.id) AS merged_tracks,
           count(DISTINCT uts) + count(s.id) - count(uts) AS scrobbles
    FROM mapped LEFT JOIN scrobbles s ON track_id = mapped.id GROUP BY kept_id
)
SELECT id, new_artist_id AS artist_id, name,
       new_artist_id IS DISTINCT FROM mapped.artist_id AS moved, merged_tracks, scrobbles
FROM mapped JOIN counted USING (id)
"""


def backfill_track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the track table with missing metadata backfilled from the lookups."""
    warehouse = copy_warehouse(spark, data_dir)
    before = warehouse.tracks.read().select(
        "id", struct(*maintenance.MISSING_VALUES).alias("before")
    )
    maintenance.backfill_metadata(
        warehouse, read_table(spark, data_dir, "track_lookups")
    )
    after = warehouse.tracks.read()
    change_flags = (
        ~col(name).eqNullSafe(col("before")[name])
        for name in maintenance.MISSING_VALUES
    )
    filled_count = sum(flag.cast("long") for flag in change_flags).alias("filled")
    return after.join(before, "id").select(*after.columns, filled_count)


BACKFILL_TRACK_METADATA_SQL = f"""
WITH answers AS (
    SELECT artist, track, lookup_id, {LOOKUP_FIELDS}
    FROM (SELECT *, CASE WHEN NOT json_valid(response) THEN NULL
                         WHEN NOT json_exists(response, '$.error') THEN response END AS doc
          FROM track_lookups)
), offers AS (
    SELECT artist, track, arg_max(album, lookup_id) FILTER (album IS NOT NULL) AS album,
           arg_max(duration_ms, lookup_id) FILTER (duration_ms > 0) AS ms,
           arg_max(global_playcount, lookup_id) FILTER (global_playcount > 0) AS playcount
    FROM answers GROUP BY artist, track
), found AS (
    SELECT t.*, if(album_name IS NULL, album, NULL) AS new_album,
           if(coalesce(duration_ms, 0) = 0, ms, NULL) AS new_ms,
           if(coalesce(global_playcount, 0) = 0, playcount, NULL) AS new_playcount
    FROM tracks t LEFT JOIN artists a ON a.id = artist_id
    LEFT JOIN offers ON artist = a.name AND track = t.name
)
SELECT id, artist_id, name, coalesce(new_album, album_name) AS album_name,
       coalesce(new_ms, duration_ms) AS duration_ms,
       coalesce(new_playcount, global_playcount) AS global_playcount,
       (new_album IS NOT NULL)::BIGINT + (new_ms IS NOT NULL)::BIGINT
           + (new_playcount IS NOT NULL)::BIGINT AS filled
FROM found
"""


def compact_warehouse(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Load staged plays in batches, apply duration fixes and compact; return per-table stats."""
    warehouse = copy_warehouse(spark, data_dir)
    existing_ids = warehouse.tracks.read().select("id")
    tables = ("staged_plays", "track_lookups", "duration_fixes")
    staged, lookups, fixes = (read_table(spark, data_dir, table) for table in tables)
    for bucket in range(loads):
        batch = loading.staged_batch(
            staged.filter(pmod(F.hash("seq"), lit(loads)) == bucket)
        )
        ingest.load_plays(warehouse, batch, lookups)
    added_ids = (
        warehouse.tracks.read().select("id").subtract(existing_ids).toDF("track_id")
    )
    repair.apply_duration_fixes(
        warehouse, fixes.join(added_ids, "track_id", "left_anti")
    )

    before = {
        name: (table.read(), table.piece_count())
        for name, table in warehouse.star().items()
    }
    warehouse.compact()
    after = warehouse.history()
    control_totals = {
        "artists": after.artists.agg(F.sum(length("name"))),
        "tracks": after.tracks.join(existing_ids, "id").agg(F.sum("duration_ms")),
        "scrobbles": after.scrobbles.agg(F.sum("uts")),
    }
    table_stats = (
        df.agg(count("*").alias("rows_before")).select(
            lit(name).alias("table_name"),
            "rows_before",
            getattr(after, name).agg(count("*")).scalar().alias("rows_after"),
            lit(folder_count).cast("long").alias("folders_before"),
            lit(warehouse.star()[name].piece_count())
            .cast("long")
            .alias("folders_after"),
            coalesce(control_totals[name].scalar(), lit(0)).alias("control_total"),
        )
        for name, (df, folder_count) in before.items()
    )
    return reduce(DataFrame.unionByName, table_stats)


COMPACTED_TOTALS_SQL = f"""
WITH {STORED_CTE}, {FIXES_CTE}, loaded(table_name, amount) AS (
    SELECT 'artists', length(name) FROM artists
    UNION ALL SELECT 'artists', length(artist)
              FROM (SELECT artist FROM staged_plays EXCEPT SELECT name FROM artists)
    UNION ALL SELECT 'tracks', coalesce(fixed_ms, duration_ms)
              FROM tracks LEFT JOIN winning_fixes ON id = track_id
    UNION ALL SELECT 'tracks', 0
              FROM (SELECT artist, track FROM staged_plays
                    EXCEPT SELECT artist, track FROM track_index)
    UNION ALL SELECT 'scrobbles', uts FROM scrobbles
    UNION ALL SELECT 'scrobbles', uts
              FROM (SELECT artist, track, uts FROM staged_plays EXCEPT FROM stored_plays)
)
SELECT table_name, count(*) AS rows_before, count(*) AS rows_after, 1::BIGINT AS folders_after,
       coalesce(sum(amount), 0)::BIGINT AS control_total
FROM loaded GROUP BY table_name
"""
