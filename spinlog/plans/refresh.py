"""End-to-end refresh: load new plays, repair durations, then rebuild the models."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinlog.plans.ingest import LoadResult, ingest, ingest_staged
from spinlog.plans.publish import materialize_models
from spinlog.plans.repair import RepairResult, repair_artist
from spinlog.sources.sinks import Publication
from spinlog.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    load: LoadResult
    repair: RepairResult | None
    models: dict[str, DataFrame]


def refresh(
    warehouse: Warehouse,
    landed: DataFrame,
    lookups: DataFrame | None,
    output: Publication,
    as_of: datetime,
    fixes: DataFrame | None = None,
) -> RefreshResult:
    """Incrementally load history responses or staged plays, then rebuild the models once.

    If `fixes` is given and any play was fetched, `repair_artist` runs once before the rebuild. The
    fixes were entered before the load, so they are never applied to newly inserted tracks.

    The models are rebuilt even without new data, since their periods are relative to `as_of`.
    If the load fails, the error is re-raised and the previous models stay published.
    """
    try:
        load_result = (ingest if "body" in landed.columns else ingest_staged)(
            warehouse, landed, lookups
        )
    except Exception:
        log.error(
            "The load into %s failed, so nothing was repaired or rebuilt",
            warehouse.root,
        )
        raise
    repair_result = None
    if fixes is not None and load_result.scrobbles.attempted:
        new_track_ids = load_result.tracks.rows.select(col("id").alias("track_id"))
        repair_result = repair_artist(
            warehouse, fixes.join(new_track_ids, "track_id", "left_anti")
        )
    return RefreshResult(
        load_result,
        repair_result,
        materialize_models(warehouse.history(), output, as_of),
    )
