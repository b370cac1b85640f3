"""Approximate aggregates that shuffle a small mergeable sketch per group instead of its keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
)

from spinlog.history import History
from spinlog.operators.catalog import tracks_with_artists, plays_per_track

# 2^14 HyperLogLog registers give a standard error of 0.8%, so 5% is six standard deviations.
HLL_REGISTER_BITS = 14

# A frequent-items sketch of this size has a count error below 0.04% of its input rows.
TRACKED_ITEMS = 10_000

# The quantile summary's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Sketches are first merged in groups of this many scan tasks, so no single task receives them all.
TASKS_PER_MERGE = 1_000


def approx_active_catalog(history: History) -> DataFrame:
    """Return exact plays and approximate distinct artists and tracks per month, year and overall.

    Plays are scanned once to build monthly sketches, which are then rolled up into longer periods.
    """
    counts = plays_per_track(history.dated(), history.clock.month().alias("month"))
    enriched = counts.join(
        tracks_with_artists(history).select("track_id", "artist_id"), "track_id"
    )
    partial_sketches = enriched.groupBy("month", _task_group()).agg(
        F.sum("scrobbles").alias("plays"),
        hll_sketch_agg("artist_id", HLL_REGISTER_BITS).alias("artists"),
        hll_sketch_agg("track_id", HLL_REGISTER_BITS).alias("tracks"),
    )
    merge_aggs = [
        F.sum("plays").alias("plays"),
        hll_union_agg("artists").alias("artists"),
        hll_union_agg("tracks").alias("tracks"),
    ]
    iso_date = col("month").cast("string")
    period_keys = array(
        substring(iso_date, 1, 7), substring(iso_date, 1, 4), lit("all")
    )
    monthly = partial_sketches.groupBy("month").agg(*merge_aggs)
    rollup = (
        monthly.withColumn("period", explode(period_keys))
        .groupBy("period")
        .agg(*merge_aggs)
    )
    return rollup.select(
        "period",
        "plays",
        hll_sketch_estimate("artists").alias("approx_artists"),
        hll_sketch_estimate("tracks").alias("approx_tracks"),
    )


def approx_heavy_tracks(history: History, min_share: float = 0.0025) -> DataFrame:
    """Return tracks with more than `min_share` of a year's plays, to within 0.04% of that total."""
    max_candidates = min(math.ceil(2 / min_share), TRACKED_ITEMS)
    sketch = expr(f"approx_top_k_accumulate(track_id, {TRACKED_ITEMS})").alias("sketch")
    merge_sql = f"approx_top_k_combine(sketch, {TRACKED_ITEMS})"
    top_items = expr(f"approx_top_k_estimate({merge_sql}, {max_candidates})").alias(
        "frequent"
    )
    yearly = (
        _track_plays_by_year(history)
        .groupBy("year", _task_group())
        .agg(count("*").alias("plays"), sketch)
        .groupBy("year")
        .agg(F.sum("plays").alias("year_plays"), top_items)
    )
    tracks = yearly.select("*", inline("frequent").alias("track_id", "approx_plays"))
    heavy_hitters = tracks.filter(col("approx_plays") > min_share * col("year_plays"))
    return heavy_hitters.select("year", "track_id", "year_plays", "approx_plays")


def approx_play_count_quantiles(
    history: History, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate play count percentiles over each year's played tracks, within 0.1% rank error."""
    counts = _track_plays_by_year(history).groupBy("year", "track_id").count()
    fractions = [percentile / 100 for percentile in percentiles]
    yearly = counts.groupBy("year").agg(
        count("*").alias("played_tracks"),
        percentile_approx("count", fractions, QUANTILE_ACCURACY).alias("levels"),
    )
    pairs = arrays_zip(lit(list(percentiles)).cast("array<bigint>"), "levels")
    quantiles = yearly.select("*", inline(pairs).alias("percentile", "approx_plays"))
    return quantiles.select("year", "percentile", "played_tracks", "approx_plays")


def _task_group() -> Column:
    return floor(spark_partition_id() / TASKS_PER_MERGE).alias("task_group")


def _track_plays_by_year(history: History) -> DataFrame:
    plays = history.timed().scrobbles.dropna(subset="track_id")
    return plays.select(history.clock.year().alias("year"), "track_id")
