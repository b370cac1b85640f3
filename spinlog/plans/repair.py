"""Apply manual duration fixes to the track table. Only these and maintenance jobs update tracks."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinlog.operators import missing_durations
from spinlog.operators.fixes import apply_track_fixes, rejected_fixes, review_fixes
from spinlog.operators.joins import lookup_join
from spinlog.sources.scratch import materialize, working_tables
from spinlog.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RepairResult(NamedTuple):
    """The tracks in a repair run with their current durations, and any invalid fixes for them."""

    tracks: DataFrame
    invalid_answers: DataFrame


def apply_duration_fixes(warehouse: Warehouse, fixes: DataFrame) -> dict[str, int]:
    """Merge fixes into the full track table, and return the number of fixes per outcome.

    The table is replaced atomically, and only if a fix applies. Rejected fixes are quarantined.
    """
    tracks = warehouse.tracks.read()
    with working_tables(warehouse.spark) as save:
        reviewed = save(review_fixes(tracks, fixes))
        outcome_counts = dict(reviewed.groupBy("outcome").count().collect())
        warehouse.rejected_fixes.upsert(rejected_fixes(reviewed))
        if "applied" in outcome_counts:
            applied = reviewed.filter(col("outcome") == "applied")
            warehouse.tracks.replace(apply_track_fixes(tracks, applied))
    log.info("Outcomes of the duration fixes: %s", outcome_counts)
    return outcome_counts


def repair_artist(
    warehouse: Warehouse,
    fixes: DataFrame,
    artist: str | None = None,
    rank_by: str = "plays",
    limit: int = missing_durations.TRACKS_PER_REPAIR,
) -> RepairResult:
    """Apply fixes only to one artist's most played tracks with a missing duration.

    `artist` defaults to the one with the most "plays" or "tracks" of unknown duration, depending
    on `rank_by`.
    """
    history = warehouse.history()
    missing = missing_durations.missing_tracks(history)
    candidates = materialize(
        missing_durations.next_repair(missing, artist, rank_by, limit)
    )
    tracks = history.tracks.join(candidates, "id", "left_semi")
    candidate_ids = candidates.select(col("id").alias("track_id"))
    matched_fixes = lookup_join(
        fixes, candidate_ids, "track_id", "left_semi", spread_by="seq"
    )

    rejected = warehouse.rejected_fixes.upsert(
        rejected_fixes(review_fixes(tracks, matched_fixes))
    )
    invalid = rejected.filter(col("reason") == "invalid")
    fixed = warehouse.tracks.upsert(
        apply_track_fixes(tracks, matched_fixes).filter("was_fixed")
    )
    log.info("Tracks repaired: %d, invalid answers: %d", fixed.count(), invalid.count())
    return RepairResult(
        candidates.join(warehouse.tracks.read().select("id", "duration_ms"), "id"),
        invalid,
    )
