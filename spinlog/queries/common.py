"""Default parameters and output locations for the named queries."""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from spinlog.functions.clock import Clock
from spinlog.sources.scratch import scratch_folder
from spinlog.sources.sinks import Publication
from spinlog.sources.warehouse import Warehouse

# Use fixed timestamps instead of the current time to keep query results deterministic.
AS_OF = datetime(2025, 8, 31, 12, tzinfo=timezone.utc)
AS_OF_AFTER_LOAD = datetime(2025, 10, 31, 12, tzinfo=timezone.utc)

SELECTED_YEARS = (2023, 2024)
BACKFILL_RANGE = Clock().year_span(2024)


def copy_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.copy_of(spark, data_dir, scratch_folder(spark, "warehouse"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_publication(spark: SparkSession) -> Publication:
    return Publication(spark, scratch_folder(spark, "published"))
