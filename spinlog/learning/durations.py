"""Impute missing track durations from known ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    length,
    ln,
    lower,
    ltrim,
    percentile,
    rint,
    substring,
    trim,
    when,
    zeroifnull,
)

from spinlog.functions.durations import is_duration_missing
from spinlog.functions.text import base_title
from spinlog.learning.evaluation import FitResult, evaluate_losses
from spinlog.operators.joins import lookup_join
from spinlog.sources.scratch import materialize

# Tracks with a known duration and an id divisible by this are held out for evaluation.
HOLDOUT_MODULUS = 5

BASELINE_GROUP = ("artist_id",)

# (grouping columns, prior weight) pairs, fitted in order. The prior weight is the training sample
# count at which a group's measured effect is shrunk by half.
EFFECTS = (
    (BASELINE_GROUP, 0.5),
    (("version_note",), 10),
    (("base_title",), 10),
    (("artist_id", "base_title"), 4),
)


def impute_durations(tracks: DataFrame) -> FitResult:
    """Predict durations for the "missing" and "holdout" tracks, without updating the warehouse.

    The log-duration estimate starts at the global median. It is then adjusted by the median
    residual per artist, version suffix (such as "(live)"), title, and artist-title pair. Medians
    are robust to durations entered in the wrong unit.

    The error is the mean absolute log ratio, and the baseline is the artist's median duration.
    """
    has_duration = col("duration_ms") > 0
    split = (
        when(is_duration_missing(), "missing")
        .when(has_duration & (col("id") % HOLDOUT_MODULUS == 0), "holdout")
        .when(has_duration, "train")
    )
    title_suffix = substring(ltrim("name"), length("base_title") + 1, length("name"))
    df = tracks.withColumns(
        {"role": split, "base_title": base_title(col("name"))}
    ).select(
        "id",
        "role",
        "duration_ms",
        "artist_id",
        "base_title",
        lower(trim(title_suffix)).alias("version_note"),
        when(col("role") == "train", ln("duration_ms")).alias("target"),
    )
    global_median = (
        _compute_group_medians(df, [], col("target")).select("median").scalar()
    )
    df = df.withColumn("estimate", global_median)
    for group_cols, prior_weight in EFFECTS:
        offsets = _compute_group_medians(
            df, group_cols, col("target") - col("estimate")
        )
        df = lookup_join(df, offsets, group_cols, "left", spread_by="id")
        if group_cols == BASELINE_GROUP:
            df = df.withColumn("baseline", col("estimate") + zeroifnull("median"))
        correction = col("median") * col("known") / (col("known") + prior_weight)
        df = df.withColumn("estimate", col("estimate") + zeroifnull(correction))
        df = materialize(df.drop("median", "known"))

    losses = (
        F.abs(col(pred_col) - ln("duration_ms"))
        for pred_col in ("estimate", "baseline")
    )
    metrics = evaluate_losses(
        "Track lengths", df.filter(col("role") == "holdout"), *losses
    )
    predictions = df.filter(col("role") != "train").select(
        "id", "role", "duration_ms", exp("estimate").alias("predicted_ms")
    )
    return FitResult(predictions, metrics)


def _compute_group_medians(
    df: DataFrame, group_cols: Sequence[str], log_value: Column
) -> DataFrame:
    """Return each group's `median` value and sample count (`known`) over the training rows.

    Values are first binned in 0.1% steps, which reduces a group of any size to a few thousand rows.
    """
    binned = df.select(*group_cols, rint(log_value * 1_000).alias("step")).dropna()
    histogram = binned.groupBy(*group_cols, "step").count()
    return histogram.groupBy(*group_cols).agg(
        (percentile("step", 0.5, col("count")) / 1_000).alias("median"),
        F.sum("count").alias("known"),
    )
