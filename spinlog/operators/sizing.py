"""Scale the partition count with table size to keep per-task memory bounded.

Spark sizes scans and shuffles by compressed bytes, which can put over ten million plays in a task.
A sort or high-cardinality aggregation needs roughly twenty times the compressed size in memory.
"""

from pyspark.sql import DataFrame

from spinlog.operators.joins import estimated_bytes

# Target and maximum on-disk bytes per task. The target is about half a million plays.
USUAL_TASK_BYTES = 4 * 2**20
LARGEST_TASK_BYTES = 16 * 2**20

# Spark's size estimate exceeds this for data of unknown size or a join of large tables.
LARGEST_CREDIBLE_BYTES = 2**42


def estimate_partition_count(table: DataFrame) -> int:
    """Estimate how many partitions a table needs before a memory-intensive step.

    The result exceeds `spark.sql.shuffle.partitions` only if partitions would otherwise be too big.
    """
    spark = table.sparkSession
    size_bytes = estimated_bytes(table)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if size_bytes > LARGEST_CREDIBLE_BYTES:
        return shuffle_partitions
    target_partitions = max(
        size_bytes // USUAL_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return max(
        min(target_partitions, shuffle_partitions), size_bytes // LARGEST_TASK_BYTES + 1
    )
