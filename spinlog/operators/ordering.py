"""Ranks, row numbers and running totals that avoid sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from spinlog.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with a 1-based `position` as the first column."""
    position = row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position`.

    For `k` up to 1,000, Spark applies the limit in each task before the shuffle, so skewed groups
    are not a problem.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("position", position).filter(col("position") <= k)
    return top_rows.withColumn("position", col("position").cast("long"))


def rank_distinct_counts(
    rows: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Rank each positive count in its group: `rank` is 1 plus the rows with a larger count.

    Ranking the distinct counts instead of the rows keeps the sort small. Counts that sum to n
    have fewer than sqrt(2n) distinct values, so a trillion plays give under 1.5 million.
    """
    ties = (
        rows.filter(col(count_col) > 0)
        .groupBy(*keys, count_col)
        .agg(count("*").alias("ties"))
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*keys).orderBy(desc(count_col))
    )
    return ties.select(
        *keys, count_col, (running_count - col("ties") + 1).alias("rank")
    )


def numbered(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add consecutive 1-based row numbers as column `name`. `order` must have no ties.

    Each task numbers one range partition, offset by the row count of the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_row").alias("last")
    )
    running_count = F.sum("size").over(Window.orderBy("_slice"))
    partition_offsets = sizes.select(
        "_slice", (running_count - col("last")).alias("_shift")
    )
    return partitioned.join(broadcast(partition_offsets), "_slice").select(
        *rows.columns, (col("_row") + col("_shift")).alias(name)
    )


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute running totals of `measures` within each group. `order` must have no ties.

    Each measure `x` adds the columns `x_so_far` (the running total including the current row) and
    `x_in_all` (the group total). Rows are range-partitioned evenly, so a large group is spread
    across many tasks, each of which adds the group's subtotals from other partitions.
    """
    partitioned = materialize(
        rows.withColumns({f"_{name}": measure for name, measure in measures.items()})
        .repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
    )
    window = Window.partitionBy("_slice", *keys)
    running_window = window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = []
    for name in measures:
        local_sum = F.sum(f"_{name}")
        totals += [
            (local_sum.over(running_window) + zeroifnull(f"_{name}_before")).alias(
                f"{name}_so_far"
            ),
            (local_sum.over(window) + zeroifnull(f"_{name}_elsewhere")).alias(
                f"{name}_in_all"
            ),
        ]
    offsets = broadcast(_get_cross_partition_offsets(partitioned, keys, list(measures)))
    keyed = partitioned.withColumn("_piece", struct("_slice", *keys))
    return keyed.join(offsets, "_piece", "left").select(*rows.columns, *totals)


def _get_cross_partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], names: list[str]
) -> DataFrame:
    """Return offsets for groups that span a partition boundary (at most two per partition)."""
    subtotals = partitioned.groupBy("_slice", *keys).agg(
        *(F.sum(f"_{n}").alias(f"_{n}") for n in names)
    )
    window = Window.partitionBy(*keys)
    columns = [
        struct("_slice", *keys).alias("_piece"),
        count("*").over(window).alias("_pieces"),
    ]
    for name in names:
        subtotal = col(f"_{name}")
        columns += [
            (F.sum(subtotal).over(window.orderBy("_slice")) - subtotal).alias(
                f"_{name}_before"
            ),
            (F.sum(subtotal).over(window) - subtotal).alias(f"_{name}_elsewhere"),
        ]
    return subtotals.select(columns).filter(col("_pieces") > 1).drop("_pieces")


def lower_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `size` and exact `median`, the lower middle value for even sizes."""
    histogram = rows.groupBy(*keys, value_col).count()
    totals = running_totals(histogram, keys, [value_col], {"rows": col("count")})
    median_rank = ceil(col("rows_in_all") / 2)
    is_median = median_rank.between(
        col("rows_so_far") - col("count") + 1, col("rows_so_far")
    )
    return totals.filter(is_median).select(
        *keys, col("rows_in_all").alias("size"), col(value_col).alias("median")
    )
