"""Read tables by name from a data directory.

The directory either contains a `<table>.parquet` for each table or is the root of a warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, raise_error

from spinlog.functions.clock import Clock
from spinlog.history import History
from spinlog.sources import files, schemas
from spinlog.sources.inputs import read_landed, table_path
from spinlog.sources.warehouse import Warehouse

STAR_TABLES = ("artists", "tracks", "scrobbles")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if table in STAR_TABLES and Warehouse.exists(spark, data_dir):
        return getattr(read_history(spark, data_dir), table)
    return read_landed(spark, table_path(data_dir, table), table)


def read_history(spark: SparkSession, data_dir: str, clock: Clock = Clock()) -> History:
    """Read the three star schema tables. A missing table fails only the reports that read it."""
    if Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir, clock).history()
    return History(
        *(_read_with_deferred_error(spark, data_dir, table) for table in STAR_TABLES),
        clock,
    )


def _read_with_deferred_error(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    path = table_path(data_dir, table)
    if files.exists(spark, path):
        return read_landed(spark, path, table)
    error_expr = raise_error(f"There is no table at {path}")
    typed_error_expr = error_expr.cast(
        f"array<struct<{schemas.SCHEMAS_BY_TABLE[table]}>>"
    )
    return spark.range(1).select(inline(typed_error_expr))
