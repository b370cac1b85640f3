"""Manual track duration fixes. A missing duration is filled from the track's latest valid fix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by, when, zeroifnull

from spinlog.functions.durations import (
    MS_PER_HOUR,
    is_skip_answer,
    is_duration_missing,
    total_ms,
    typed_duration_ms,
)
from spinlog.history import History
from spinlog.operators.catalog import plays_per_track
from spinlog.operators.joins import lookup_join

# Outcomes caused by a problem with the fix itself, so reapplying it gives the same result.
REJECTED_OUTCOMES = ("skipped", "invalid", "unknown_track")


def get_latest_valid_fixes(fixes: DataFrame) -> DataFrame:
    """Return `fix_seq` and `fixed_ms` of the valid fix with the highest `seq` per track `id`."""
    valid_seq = when(isnotnull("parsed_ms"), col("seq"))
    by_track = _with_parsed_duration(fixes).groupBy(col("track_id").alias("id"))
    latest_fixes = by_track.agg(
        F.max(valid_seq).alias("fix_seq"),
        max_by("parsed_ms", valid_seq).alias("fixed_ms"),
    )
    return latest_fixes.filter(isnotnull("fix_seq"))


def apply_track_fixes(tracks: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fill missing track durations from the fixes, adding `was_fixed` and `duration_before`."""
    was_fixed = is_duration_missing() & isnotnull("fixed_ms")
    updates = {
        "duration_ms": when(was_fixed, col("fixed_ms")).otherwise(col("duration_ms")),
        "was_fixed": was_fixed,
        "duration_before": col("duration_ms"),
    }
    merged = tracks.join(get_latest_valid_fixes(fixes), "id", "left").withColumns(
        updates
    )
    return merged.drop("fix_seq", "fixed_ms")


def review_fixes(tracks: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return each distinct fix with its `parsed_ms` and the `outcome` a merge would produce."""
    targets = tracks.join(get_latest_valid_fixes(fixes), "id").select(
        col("id").alias("track_id"), "fix_seq", is_duration_missing().alias("is_open")
    )
    parsed = _with_parsed_duration(fixes.distinct())
    outcome = (
        when(is_skip_answer(col("duration_text")), "skipped")
        .when(isnull("parsed_ms"), "invalid")
        .when(isnull("is_open"), "unknown_track")
        .when(~col("is_open"), "has_duration")
        .when(col("seq") < col("fix_seq"), "superseded")
        .otherwise("applied")
    )
    reviewed_fixes = lookup_join(parsed, targets, "track_id", "left", spread_by="seq")
    return reviewed_fixes.select(*parsed.columns, outcome.alias("outcome"))


def rejected_fixes(reviewed_fixes: DataFrame) -> DataFrame:
    """Return the rows of `review_fixes` that can never be applied, with the rejection `reason`."""
    rejected = reviewed_fixes.filter(col("outcome").isin(*REJECTED_OUTCOMES))
    return rejected.withColumnRenamed("outcome", "reason").drop("parsed_ms")


def fix_impact(history: History, fixes: DataFrame) -> DataFrame:
    """Compare monthly listening hours and plays missing a duration before and after the fixes."""
    durations = apply_track_fixes(history.tracks, fixes).select(
        col("id").alias("track_id"), "duration_before", "duration_ms"
    )
    play_counts = plays_per_track(history.dated(), history.clock.month().alias("month"))
    by_month = play_counts.join(durations, "track_id").groupBy("month")
    return by_month.agg(
        F.sum("scrobbles").alias("plays"),
        _count_plays_missing_duration("duration_before").alias("missing_before"),
        _count_plays_missing_duration("duration_ms").alias("missing_after"),
        _total_hours("duration_before").alias("hours_before"),
        _total_hours("duration_ms").alias("hours_after"),
    )


def _with_parsed_duration(fixes: DataFrame) -> DataFrame:
    return fixes.withColumn("parsed_ms", typed_duration_ms(col("duration_text")))


def _count_plays_missing_duration(duration_col: str) -> Column:
    return F.sum(when(is_duration_missing(duration_col), col("scrobbles")).otherwise(0))


def _total_hours(duration_col: str) -> Column:
    return zeroifnull(total_ms(duration_col, col("scrobbles"))) / MS_PER_HOUR
