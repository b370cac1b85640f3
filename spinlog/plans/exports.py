"""Load uploaded history exports into the warehouse."""

from pyspark.sql import DataFrame

from spinlog.operators.exports import (
    export_batch,
    parse_export_records,
    unreadable_files,
)
from spinlog.plans.ingest import LoadResult, load_plays
from spinlog.sources.warehouse import Warehouse

# Maximum clock skew between an export and the history service.
CLOCK_TOLERANCE_SECONDS = 60


def load_exports(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append the records from new export files to `playbacks`, and return them.

    A file that isn't one complete JSON array yields no records and is quarantined in full.
    """

    def get_unloaded_files() -> DataFrame:
        loaded_ids = warehouse.playbacks.read().select("file_id").distinct()
        return files.dropDuplicates(["file_id"]).join(
            loaded_ids, "file_id", "left_anti"
        )

    inserted = warehouse.playbacks.append(parse_export_records(get_unloaded_files()))
    # Only the few files that yielded no records are parsed a second time.
    warehouse.rejected_exports.upsert(unreadable_files(get_unloaded_files()))
    return inserted


def merge_export_plays(
    warehouse: Warehouse, files: DataFrame, lookups: DataFrame | None = None
) -> LoadResult:
    """Load plays from exports, deduplicating them against those already stored."""
    return load_plays(warehouse, export_batch(files), lookups, CLOCK_TOLERANCE_SECONDS)
