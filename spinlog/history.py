"""The star schema used by the reports, and its filters."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import MAXYEAR, MINYEAR, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from spinlog.functions.clock import UTC_CLOCK, Clock, TimeRange
from spinlog.functions.periods import epoch_seconds

YEAR_PARTITION = "utc_year"


@dataclass(frozen=True)
class History:
    """Plays (`scrobbles`) that reference `tracks`, which reference `artists`, and the local clock.

    Only ids are assumed unique. Foreign keys may be null or orphaned, and names may be duplicated.
    """

    artists: DataFrame
    tracks: DataFrame
    scrobbles: DataFrame
    clock: Clock = Clock()

    def during(self, *time_ranges: TimeRange) -> History:
        """Filter to plays in any of the time ranges."""
        return replace(
            self, scrobbles=filter_by_time_ranges(self.scrobbles, *time_ranges)
        )

    def dated(self) -> History:
        """Filter to plays with a valid date. Plays ingested without one count as 1970-01-01."""
        return self.during(self.clock.calendar)

    def timed(self) -> History:
        """Filter to plays with a known timestamp, excluding the placeholder 0."""
        return self.during(TimeRange(1, self.clock.calendar.last))

    def until(self, as_of: datetime) -> History:
        return self.during(TimeRange(last=epoch_seconds(as_of)))

    def in_years(self, years: Iterable[int] | None) -> History:
        """Filter to plays in the given local years. None keeps all, including null timestamps."""
        return self if years is None else self.during(*map(self.clock.year_span, years))

    def of_track(self, track_id: int | None) -> History:
        """Filter to one track and its plays. None keeps all tracks."""
        if track_id is None:
            return self
        return replace(
            self,
            tracks=self.tracks.filter(col("id") == track_id),
            scrobbles=self.scrobbles.filter(col("track_id") == track_id),
        )

    def of_tracks(self, selected_tracks: DataFrame) -> History:
        """Filter tracks and plays to the `track_id` values in `selected_tracks`."""
        track_ids = selected_tracks.select("track_id")
        return replace(
            self,
            tracks=self.tracks.join(track_ids.toDF("id"), "id", "left_semi"),
            scrobbles=self.scrobbles.join(track_ids, "track_id", "left_semi"),
        )


def filter_by_time_ranges(plays: DataFrame, *time_ranges: TimeRange) -> DataFrame:
    """Filter to rows whose `uts` is in any of the ranges.

    Filtering on the stored column lets Parquet skip row groups through predicate pushdown. Tables
    partitioned by year also get a year predicate for partition pruning.
    """
    plays = plays.filter(_any_of(time_range.holds() for time_range in time_ranges))
    if YEAR_PARTITION in plays.columns:
        in_range = (
            col(YEAR_PARTITION).between(*years) for years in _year_ranges(time_ranges)
        )
        plays = plays.filter(coalesce(_any_of(in_range), lit(True)))
    return plays


def _year_ranges(time_ranges: Iterable[TimeRange]) -> list[tuple[int, int]]:
    """Return the UTC years that the time ranges overlap, merged into (first, last) intervals.

    Merging minimizes the bounds, since unpartitioned files recompute a row's year for each one.
    """
    merged = []
    for first, last in sorted(
        (_year(start) or MINYEAR, _year(end) or MAXYEAR) for start, end in time_ranges
    ):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(merged[-1][1], last)
        else:
            merged.append((first, last))
    return merged


def _year(uts: int | None) -> int | None:
    if uts is None or not UTC_CLOCK.calendar.first <= uts <= UTC_CLOCK.calendar.last:
        return None
    return (datetime(1970, 1, 1) + timedelta(seconds=uts)).year


def _any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR as a balanced tree to keep the Parquet filter shallow."""
    predicates = list(conditions) or [lit(False)]
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
