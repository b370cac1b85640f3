"""Checks for unique-key, not-null and foreign-key constraints, which Parquet doesn't enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from spinlog.history import History
from spinlog.operators.sizing import estimate_partition_count

# The schema allows violations of these rules, but reports exclude the affected rows.
WARNING_RULES = ("parent_null", "uts_null")


def check_constraints(history: History) -> DataFrame:
    """Return one row per table and rule, with its `severity` and number of `violations`."""
    artists = history.artists
    tracks = history.tracks
    scrobbles = history.scrobbles
    checks = [
        ("artists", _check_id(artists)),
        ("tracks", _check_id(tracks)),
        ("scrobbles", _check_id(scrobbles)),
        (
            "artists",
            _sum_violations(_count_by_key(artists, ["name"]), _key_rules(["name"])),
        ),
        ("tracks", _check_key_and_parent(tracks, "artist_id", "name", artists)),
        ("scrobbles", _check_key_and_parent(scrobbles, "track_id", "uts", tracks)),
    ]
    results = reduce(
        DataFrame.unionByName,
        (df.withColumn("table_name", lit(name)) for name, df in checks),
    )
    severity = when(col("rule").isin(*WARNING_RULES), "warning").otherwise("error")
    return results.select(
        "table_name", "rule", severity.alias("severity"), "violations"
    )


def _check_id(table: DataFrame) -> DataFrame:
    rules = {"id_null": _null_count("id"), "id_repeated": _duplicate_count(["id"])}
    return _sum_violations(_count_by_key(table, ["id"]), rules)


def _check_key_and_parent(
    table: DataFrame, foreign_key: str, local_key: str, parent_table: DataFrame
) -> DataFrame:
    """Check the composite key (`foreign_key`, `local_key`) and its parent reference in one scan."""
    rules = {
        **_key_rules([foreign_key, local_key]),
        "parent_null": _null_count(foreign_key),
    }
    subtotals = [F.sum(expr).alias(rule) for rule, expr in rules.items()]
    by_parent = _count_by_key(table, [foreign_key, local_key]).groupBy(foreign_key)
    id_counts = _count_by_key(parent_table.filter(isnotnull("id")), ["id"])
    parent_keys = id_counts.select(
        col("id").alias(foreign_key), lit(True).alias("known")
    )
    joined = by_parent.agg(F.sum("count").alias("rows"), *subtotals).join(
        parent_keys, foreign_key, "left"
    )
    orphan_count = when(isnotnull(foreign_key) & isnull("known"), col("rows"))
    return _sum_violations(
        joined, {**{rule: col(rule) for rule in rules}, "parent_unknown": orphan_count}
    )


def _count_by_key(table: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count rows per key. Keys with nulls may be skewed, so they are salted into several groups.

    Keys are nearly unique, so map-side aggregation would hold a task's entire input in memory.
    Rows are repartitioned into partitions of bounded size first.
    """
    keys = table.select(
        *key_cols,
        when(~_is_key_non_null(key_cols), spark_partition_id()).alias("_part"),
    )
    return (
        keys.repartition(estimate_partition_count(table), *keys.columns)
        .groupBy(keys.columns)
        .count()
    )


def _sum_violations(groups: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    totals = groups.agg(
        *(zeroifnull(F.sum(expr)).alias(rule) for rule, expr in rules.items())
    )
    return totals.unpivot([], list(rules), "rule", "violations")


def _is_key_non_null(key_cols: Sequence[str]) -> Column:
    return reduce(lambda acc, column: acc & isnotnull(column), key_cols, lit(True))


# The expressions below count the violations in a group of `count` rows that share a key.


def _key_rules(key_cols: Sequence[str]) -> dict[str, Column]:
    return {
        "key_repeated": _duplicate_count(key_cols),
        f"{key_cols[-1]}_null": _null_count(key_cols[-1]),
    }


def _null_count(column: str) -> Column:
    return when(isnull(column), col("count"))


def _duplicate_count(key_cols: Sequence[str]) -> Column:
    return when(_is_key_non_null(key_cols), col("count") - 1)
