"""Skew-handling operators return the same results as their standard Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    nullif,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from spinlog.operators import joins, loading, ordering
from tests.support import rows


@pytest.fixture
def skewed(spark):
    """A DataFrame with key 0 in half of the rows, a null key in a tenth, and duplicate values."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 197)
    return spark.range(4_000).select(
        "id", key.alias("key"), (F.hash("id") % 20).alias("value")
    )


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup = spark.range(150).select(
        (col("id") % 100).alias("key"), col("id").alias("found")
    )
    salted = joins.lookup_join(skewed, lookup, "key", how, spread_by="id")
    assert rows(salted) == rows(skewed.join(lookup, "key", how))


def test_salted_join_handles_mixed_int_and_bigint_keys(spark, skewed, as_if_large):
    lookup = spark.range(100).select(col("id").cast("int").alias("key"))
    salted = joins.lookup_join(skewed, lookup, "key", spread_by="id")
    assert rows(salted) == rows(skewed.join(lookup, "key"))


def test_skewed_key_is_distributed_across_partitions(skewed, as_if_large):
    lookup = skewed.groupBy("key").count()
    assert max_partition_share(skewed.join(lookup, "key")) > 0.55
    assert (
        max_partition_share(joins.lookup_join(skewed, lookup, "key", spread_by="id"))
        < 0.4
    )


def test_all_skewed_keys_get_proportional_salt_counts(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "1000")
    key = when(col("id") < 12_000, col("id") % 1_200).otherwise(-1)
    skewed_keys = joins.find_skewed_keys(
        spark.range(18_000).withColumn("key", key), ["key"], spread_by="id"
    )
    configure("spark.sql.shuffle.partitions", "4")
    assert rows(skewed_keys.groupBy("_salts").count()) == [(3, 1_200), (1_334, 1)]


def test_join_that_may_fan_out_is_not_broadcastable(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    small = spark.range(500).select((col("id") % 2).alias("key"))
    assert joins.fits_broadcast(small) and not joins.fits_broadcast(
        small.join(small, "key")
    )


def test_distributed_row_numbers_match_global_window(skewed, as_if_large):
    order = [desc("value"), "id"]
    expected = skewed.withColumn("n", row_number().over(Window.orderBy(*order)))
    assert rows(ordering.numbered(skewed, order, "n")) == rows(expected)


def test_distributed_running_totals_match_per_group_window(skewed, as_if_large):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", *(F.sum("value").over(w) for w in (window.orderBy("id"), window))
    )
    totals = ordering.running_totals(skewed, ["key"], ["id"], {"value": col("value")})
    assert rows(totals) == rows(expected)


def test_null_key_running_totals_carry_across_partitions(skewed, as_if_large):
    null_skewed = skewed.withColumn("key", nullif(col("key"), lit(0)))
    totals = ordering.running_totals(null_skewed, ["key"], ["id"], {"n": lit(1)})
    null_count = null_skewed.filter("key IS NULL").count()
    expected = [(n + 1, null_count) for n in range(null_count)]
    assert rows(totals.filter("key IS NULL"), "n_so_far", "n_in_all") == expected


def test_lower_medians(skewed, as_if_large):
    groups = skewed.groupBy("key").agg(sort_array(collect_list("value")))
    expected = [(key, len(v), v[(len(v) - 1) // 2]) for key, v in rows(groups)]
    assert rows(ordering.lower_median(skewed, ["key"], "value")) == expected


def test_rank_distinct_counts_matches_window_rank(skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    expected = skewed.filter("value > 0").select("key", "value", rank).distinct()
    assert rows(ordering.rank_distinct_counts(skewed, ["key"], "value")) == rows(
        expected
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(loading, "ID_LANES", 16)
    keys = spark.range(1_000).toDF("key")
    stored = spark.range(-5, 51)
    ids = rows(loading.assign_surrogate_ids(keys, ["key"], stored))
    assert len({new_id for new_id, _ in ids}) == 1_000 and ids[0][0] > 50
    assert (
        rows(loading.assign_surrogate_ids(keys.repartition(7), ["key"], stored)) == ids
    )
