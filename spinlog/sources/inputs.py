"""Batch and streaming readers for input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    ltrim,
    split,
    substr,
    when,
    xxhash64,
)

from spinlog.sources import files, schemas

BYTES_PER_BATCH = 16 * 2**30

# By default, Spark silently skips files much older than the newest one, such as restored files.
MAX_FILE_AGE = "36500d"

JSON_FILE_GLOB = "*.[jJ][sS][oO][nN]"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_landed(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON Lines or CSV files using the table's declared schema."""
    return _configure_reader(spark.read, table, file_format).load(path)


def stream_landed(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files from a landing directory using the table's declared schema.

    Files are read regardless of age. Each micro-batch includes as many whole files as fit in
    `bytes_per_batch`, and at least one.
    """
    reader = _configure_reader(spark.readStream, table, file_format)
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE
    ).load(path)


def read_export_folder(
    spark: SparkSession, path: str, username: str | None = None
) -> DataFrame:
    """Recursively read each `.json` file (case-insensitive) under `path` as an `export_files` row.

    `file_id` is a hash of the file's path and content, so it is stable across runs. `username`
    defaults to the name of each file's parent directory.

    Spark skips empty files, as well as files and subdirectories whose names start with "_" or ".".
    Skipped files are added from a directory listing, with a null `body` and the reason in `unread`.
    """
    binary_files = spark.read.load(
        path, "binaryFile", pathGlobFilter=JSON_FILE_GLOB, recursiveFileLookup=True
    )
    decoded_files = binary_files.select(
        xxhash64("_metadata.file_path", "content").alias("file_id"),
        "path",
        ltrim(col("content").cast("string"), lit("\N{BYTE ORDER MARK}")).alias("body"),
    )
    listed_paths = files.find_recursive(spark, path, JSON_FILE_GLOB)
    relative_path = substr("path", lit(len(files.qualify_path(spark, path)) + 1))
    skip_reason = when(relative_path.rlike("/[_.]"), "hidden_name").otherwise("empty")
    skipped_files = (
        spark.createDataFrame(
            [(file_path,) for file_path in listed_paths], "path string"
        )
        .join(binary_files.select("path"), "path", "left_anti")
        .select(xxhash64("path").alias("file_id"), "path", skip_reason.alias("unread"))
    )
    path_parts = split("path", "/")
    return decoded_files.unionByName(skipped_files, allowMissingColumns=True).select(
        "file_id",
        (lit(username) if username else element_at(path_parts, -2)).alias("username"),
        element_at(path_parts, -1).alias("file_name"),
        "body",
        "unread",
    )


def _configure_reader(reader, table: str, file_format: str):
    reader = reader.format(file_format).schema(schemas.SCHEMAS_BY_TABLE[table])
    if file_format == "csv":
        reader = reader.options(
            header=True, enforceSchema=False, multiLine=True, escape='"'
        )
    # Fail fast: a record with a malformed envelope has no sequence number to quarantine it by.
    return reader.option("mode", "FAILFAST")
