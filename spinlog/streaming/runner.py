"""Helpers to run a streaming query over available files and to replay a table as a stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.sources.inputs import (
    BYTES_PER_BATCH,
    read_landed,
    stream_landed,
    table_path,
)
from spinlog.sources.scratch import scratch_folder


def run_available_now(
    stream: DataFrame,
    output_root: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call `write_batch` on each micro-batch of data that arrived since the last run, then return.

    On restart, an interrupted batch is replayed with the same id. The checkpoint is stored inside
    the output folder so that the two are always reset together. No job sets a watermark, because
    late plays must never be dropped.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    min_batches: int = 3,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of a stored table, unchanged, in micro-batches of bounded size.

    The file source can't split a file across batches. If any file exceeds the batch size, the
    table is first copied to smaller files in a single scan.
    """
    path = table_path(data_dir, table_name)
    sizes = (
        spark.read.load(path, "binaryFile")
        .agg(F.sum("length"), F.max("length"))
        .first()
    )
    total_bytes, max_file_bytes = (size or 1 for size in sizes)
    batch_bytes = min(math.ceil(total_bytes / min_batches), bytes_per_batch)
    if max_file_bytes > batch_bytes:
        rows = read_landed(spark, path, table_name)
        path = scratch_folder(spark, "replay")
        rows_per_file = math.ceil(rows.count() * batch_bytes / total_bytes)
        rows.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            path
        )
    return stream_landed(spark, path, table_name, bytes_per_batch=batch_bytes)
