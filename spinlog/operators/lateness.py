"""Find stored plays that a batch may duplicate, without shuffling the full history.

Plays after the high-water mark can't match a stored play. The rest are grouped into slices of whole
days. Each slice reads only its own days and broadcasts its key hashes to filter the scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

from spinlog.functions.clock import DAY, UTC_CLOCK, TimeRange
from spinlog.history import filter_by_time_ranges
from spinlog.sources.scratch import Save

# Maximum plays per slice, which bounds the number of 64-bit hashes it broadcasts.
PLAYS_PER_SLICE = 2_000_000

# Maximum time ranges pushed down to Parquet per slice. An exact day filter is applied afterwards.
RANGES_PER_SCAN = 16

# Clamp out-of-range timestamps to the calendar's first or last day to bound the number of days.
_FIRST_DAY, _LAST_DAY = (bound // DAY for bound in UTC_CLOCK.calendar)
_DAY_OF_PLAY = f"least(greatest(floor(uts / {DAY}), {_FIRST_DAY}), {_LAST_DAY})"


@dataclass
class LateSlice:
    """A subset of a batch's days, with one time range to scan per day and a total play count."""

    spans: list[TimeRange] = field(default_factory=list)
    plays: int = 0

    def of(self, plays: DataFrame) -> DataFrame:
        """Filter `plays` to the days in this slice."""
        days = {
            day
            for first, last in self.spans
            for day in range(_epoch_day(first), _epoch_day(last) + 1)
        }
        day_filter = expr(
            f"{_DAY_OF_PLAY} IN ({', '.join(f'{day}L' for day in sorted(days))})"
        )
        return filter_by_time_ranges(plays, *self._ranges()).filter(day_filter)

    def _ranges(self) -> list[TimeRange]:
        """Merge the spans into scan ranges, splitting only at the largest gaps that exceed a day."""
        spans = self.spans
        gaps = {i: spans[i].first - spans[i - 1].last for i in range(1, len(spans))}
        largest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[
            : RANGES_PER_SCAN - 1
        ]
        starts = [0, *sorted(i for i in largest_gap_indices if gaps[i] > DAY)]
        return [
            TimeRange(spans[i].first, spans[j - 1].last)
            for i, j in zip(starts, [*starts[1:], 0])
        ]


def late_slices(
    batch: DataFrame, max_stored_uts: int | None, margin: int = 0
) -> list[LateSlice]:
    """Group into slices the days whose plays could be within `margin` seconds of a stored play."""
    if max_stored_uts is None:
        return []
    late_plays = batch.filter(col("uts") <= min(max_stored_uts + margin, 2**63 - 1))
    daily_stats = late_plays.groupBy(expr(_DAY_OF_PLAY)).agg(
        F.min("uts"), F.max("uts"), count("*")
    )
    slices = []
    for _, min_uts, max_uts, play_count in sorted(daily_stats.collect()):
        if not slices or slices[-1].plays + play_count > PLAYS_PER_SLICE:
            slices.append(LateSlice())
        slices[-1].spans.append(TimeRange(min_uts - margin, max_uts + margin))
        slices[-1].plays += play_count
    return slices


def find_duplicate_candidates(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    slices: Sequence[LateSlice],
    save: Save,
) -> DataFrame:
    """Return stored plays on the slices' days that match a batch key, with rare false positives.

    If the batch exceeds `PLAYS_PER_SLICE` on a single day, the key filter is skipped for that day.
    The batch is then a large share of the day, so shuffling both costs about as much as the batch.
    """
    key_hash = xxhash64(*key)

    def scan_slice(day_slice: LateSlice) -> DataFrame:
        if day_slice.plays > PLAYS_PER_SLICE:
            return day_slice.of(stored)
        plays = batch.filter(
            col("uts").between(day_slice.spans[0].first, day_slice.spans[-1].last)
        )
        hashes = broadcast(plays.select(key_hash.alias("_hash")))
        return day_slice.of(stored).join(hashes, key_hash == col("_hash"), "left_semi")

    # Materialize all but the last slice so only one broadcast is in memory at a time.
    candidates = [
        *(save(scan_slice(s)) for s in slices[:-1]),
        *map(scan_slice, slices[-1:]),
    ]
    return reduce(DataFrame.unionByName, candidates) if candidates else stored.limit(0)


def _epoch_day(uts: int) -> int:
    return min(max(uts // DAY, _FIRST_DAY), _LAST_DAY)
