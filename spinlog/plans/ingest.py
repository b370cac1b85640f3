"""Load plays into the warehouse.

A load appends artists, then tracks, then plays, and each append is atomic. An interrupted load
therefore leaves no orphaned rows, and a rerun inserts exactly the rows that are still missing.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull

from spinlog.functions.clock import TimeRange
from spinlog.operators import loading, pages
from spinlog.operators.lateness import late_slices
from spinlog.operators.timeline import monthly_counts
from spinlog.sources.scratch import materialize, working_tables
from spinlog.sources.sinks import Table
from spinlog.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InsertResult:
    """The number of rows an insert attempted, and the new rows as written to the table."""

    attempted: int
    rows: DataFrame

    @cached_property
    def inserted(self) -> int:
        return self.rows.count()


class LoadResult(NamedTuple):
    artists: InsertResult
    tracks: InsertResult
    scrobbles: InsertResult

    def counts(self) -> dict[str, dict[str, int]]:
        return {
            table: {"attempted": result.attempted, "inserted": result.inserted}
            for table, result in self._asdict().items()
        }


def ingest(
    warehouse: Warehouse,
    landed_pages: DataFrame,
    lookups: DataFrame | None = None,
    from_ts: int | None = None,
    to_ts: int | None = None,
) -> LoadResult:
    """Load plays from landed history responses, and quarantine invalid records.

    Only plays from `from_ts` to `to_ts` inclusive are loaded, and a bound of 0 means unbounded.
    `from_ts` defaults to the high-water mark (the latest stored play), so older plays need a
    backfill with explicit bounds.
    """
    start_ts = warehouse.high_water_mark() if from_ts is None else (from_ts or None)
    with _stage_fetched_batch(
        warehouse, landed_pages, TimeRange(start_ts, to_ts or None)
    ) as batch:
        return _load_materialized_batch(warehouse, batch, lookups)


def ingest_staged(
    warehouse: Warehouse, staged: DataFrame, lookups: DataFrame | None = None
) -> LoadResult:
    """Incrementally load flat, staged plays at or after the high-water mark."""
    recent = staged.filter(TimeRange(first=warehouse.high_water_mark()).holds())
    return load_plays(warehouse, loading.staged_batch(recent), lookups)


def backfill(
    warehouse: Warehouse,
    landed_pages: DataFrame,
    lookups: DataFrame | None,
    from_ts: int,
    to_ts: int,
) -> DataFrame:
    """Load a historical time range, and return a reconciliation report by local month.

    The report has the play counts `stored_before`, `attempted`, `inserted` and `stored_after`.
    """
    if from_ts > to_ts:
        raise ValueError(f"The range from {from_ts} to {to_ts} is empty.")
    span = TimeRange(from_ts, to_ts)
    snapshot = warehouse.history().during(span)
    with _stage_fetched_batch(warehouse, landed_pages, span) as batch:
        load_result = _load_materialized_batch(warehouse, batch, lookups)
        plays = {
            "stored_before": snapshot.scrobbles,
            "attempted": batch,
            "inserted": load_result.scrobbles.rows,
            "stored_after": warehouse.history().during(span).scrobbles,
        }
        return materialize(monthly_counts(plays, span, warehouse.clock))


def load_plays(
    warehouse: Warehouse,
    batch: DataFrame,
    lookups: DataFrame | None = None,
    tolerance_seconds: int = 0,
) -> LoadResult:
    """Insert a batch's new artists, enriched tracks and plays, including late-arriving plays.

    A play is a duplicate if its track has a stored play within `tolerance_seconds` of it.
    """
    with working_tables(warehouse.spark) as save:
        return _load_materialized_batch(
            warehouse, save(batch), lookups, tolerance_seconds
        )


def insert_artists(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Insert a batch's new artists, and return them."""
    new_artists = loading.new_artists(warehouse.artists.read(), batch)
    return _append(warehouse.artists, new_artists, ["name"])


def insert_tracks(
    warehouse: Warehouse, batch: DataFrame, lookups: DataFrame | None = None
) -> DataFrame:
    """Insert and return a batch's new tracks, inserting any missing artists first."""
    with working_tables(warehouse.spark) as save:
        new_tracks = save(
            loading.new_tracks(loading.match_tracks(warehouse.history(), batch))
        )
        insert_artists(warehouse, new_tracks)
        return _append_tracks(warehouse, new_tracks, lookups)


def insert_scrobbles(warehouse: Warehouse, batch: DataFrame) -> InsertResult:
    """Insert the plays whose (track id, timestamp) key is new, without inserting any tracks.

    Plays whose names match no stored track are dropped, and don't count as attempted.
    """
    history = warehouse.history()
    with working_tables(warehouse.spark) as save:
        resolved = save(
            loading.resolve_track_ids(
                batch, loading.build_batch_track_index(history, batch)
            )
        )
        late_ranges = late_slices(resolved, warehouse.high_water_mark())
        new_plays = loading.filter_new_plays(
            loading.deduplicate_plays(resolved), history.scrobbles, late_ranges, save
        )
        return _append_plays(warehouse, new_plays, resolved.count())


@contextmanager
def _stage_fetched_batch(
    warehouse: Warehouse, landed_pages: DataFrame, span: TimeRange
) -> Iterator[DataFrame]:
    """Parse the responses once, quarantine new rejects, and yield the valid plays within `span`."""
    with working_tables(warehouse.spark) as save:
        validated = save(
            pages.validate_pages(landed_pages).filter(
                isnotnull("reason") | span.holds()
            )
        )
        warehouse.rejected_fetches.append_unseen(pages.get_rejected_records(validated))
        yield loading.fetched_batch(pages.get_valid_plays(validated))


def _load_materialized_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    lookups: DataFrame | None,
    tolerance_seconds: int = 0,
) -> LoadResult:
    """Load a batch that is already materialized and therefore cheap to read repeatedly."""
    if batch.isEmpty():
        log.info("No plays to load")
        tables = (warehouse.artists, warehouse.tracks, warehouse.scrobbles)
        return LoadResult(*(InsertResult(0, table.no_rows()) for table in tables))

    snapshot = warehouse.history()
    with working_tables(warehouse.spark) as save:
        # Match against the catalogue once. All later steps use only the tracks in the batch.
        matched = save(loading.match_tracks(snapshot, batch))
        counts = matched.agg(
            count_distinct("artist").alias("artists"),
            count("*").alias("tracks"),
            count("track_id").alias("known_tracks"),
            F.sum("plays").alias("plays"),
        ).first()
        known_tracks = track_index = loading.known_tracks(matched)
        if counts.known_tracks == counts.tracks:
            artists, tracks = warehouse.artists.no_rows(), warehouse.tracks.no_rows()
        else:
            new_tracks = loading.new_tracks(matched)
            artists = insert_artists(warehouse, new_tracks)
            tracks = _append_tracks(warehouse, new_tracks, lookups)
            inserted = replace(
                snapshot, artists=warehouse.artists.read(), tracks=tracks
            )
            track_index = known_tracks.drop("copies").unionByName(
                loading.track_keys(inserted)
            )

        new_plays = loading.deduplicate_plays(
            loading.resolve_track_ids(batch, track_index)
        )
        if late_ranges := late_slices(
            batch, warehouse.high_water_mark(), tolerance_seconds
        ):
            stored = loading.stored_plays(snapshot, known_tracks)
            # Every slice reads the resolved plays, so materialize them to run the track join once.
            new_plays = loading.filter_new_plays(
                save(new_plays), stored, late_ranges, save, tolerance_seconds
            )
        plays = _append_plays(warehouse, new_plays, counts.plays)
    return LoadResult(
        InsertResult(counts.artists, artists),
        InsertResult(counts.tracks, tracks),
        plays,
    )


def _append_tracks(
    warehouse: Warehouse, new_tracks: DataFrame, lookups: DataFrame | None
) -> DataFrame:
    enriched = loading.enrich_tracks(new_tracks, lookups)
    resolved = loading.resolve_artist_ids(warehouse.artists.read(), enriched)
    return _append(
        warehouse.tracks,
        resolved.withColumnRenamed("track", "name"),
        ["artist_id", "name"],
    )


def _append_plays(
    warehouse: Warehouse, new_plays: DataFrame, attempted: int
) -> InsertResult:
    result = InsertResult(
        attempted, _append(warehouse.scrobbles, new_plays, loading.PLAY_KEY)
    )
    log.info("Plays attempted: %d, inserted: %d", result.attempted, result.inserted)
    return result


def _append(table: Table, df: DataFrame, natural_key: list[str]) -> DataFrame:
    # Ids increase with every append, so the latest append contains the table's maximum id.
    return table.append(
        loading.assign_surrogate_ids(df, natural_key, table.last_inserted())
    )
