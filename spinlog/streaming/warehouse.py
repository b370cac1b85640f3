"""Streaming jobs that write to the warehouse and keep all their state in its tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from spinlog.functions.durations import is_duration_missing
from spinlog.operators.fixes import rejected_fixes, review_fixes, get_latest_valid_fixes
from spinlog.plans.ingest import ingest
from spinlog.plans.publish import materialize_models
from spinlog.sources.sinks import Publication, Table
from spinlog.sources.warehouse import Warehouse
from spinlog.streaming.runner import run_available_now


def stream_refresh(
    warehouse: Warehouse,
    pages: DataFrame,
    lookups: DataFrame | None,
    models: Publication,
    as_of: datetime,
) -> dict[str, DataFrame]:
    """Ingest the history responses that arrived since the last run, then rebuild the models.

    Progress is tracked by file rather than by event time, so plays of any age are ingested.
    Replaying a batch after a restart is idempotent, because stored plays are skipped.
    """

    def ingest_batch(batch: DataFrame, _batch_id: int) -> None:
        ingest(warehouse, batch, lookups, from_ts=0)

    run_available_now(pages, warehouse.root, ingest_batch)
    return materialize_models(warehouse.history(), models, as_of)


def stream_duration_fixes(warehouse: Warehouse, fixes: DataFrame) -> DataFrame:
    """Apply incoming duration fixes to the tracks table and return the active fixes.

    The table of active fixes distinguishes durations set by a fix, which a fix with a higher `seq`
    can override, from durations that were already known.
    """
    active_fixes = Table(
        warehouse.spark,
        f"{warehouse.root}/fixes_in_force",
        "id bigint, fix_seq bigint, fixed_ms bigint",
        key=["id"],
    )

    def apply_fixes(batch: DataFrame, batch_id: int) -> None:
        tracks = warehouse.tracks.read()
        warehouse.rejected_fixes.upsert(rejected_fixes(review_fixes(tracks, batch)))
        previous = active_fixes.read().select("id", col("fix_seq").alias("earlier_seq"))
        candidates = (
            get_latest_valid_fixes(batch)
            .join(tracks, "id")
            .join(previous, "id", "left")
        )
        should_apply = coalesce(
            col("fix_seq") > col("earlier_seq"), is_duration_missing()
        )
        # Commit the accepted fixes first so that a replayed batch writes the same durations.
        accepted = active_fixes.upsert(candidates.filter(should_apply), batch_id)
        updated_tracks = tracks.join(accepted, "id").withColumn(
            "duration_ms", col("fixed_ms")
        )
        warehouse.tracks.upsert(updated_tracks)

    run_available_now(fixes, active_fixes.root, apply_fixes)
    return active_fixes.read()
