"""Trailing reporting periods relative to an as-of time.

The as-of time replaces the current time to make reports reproducible. Naive datetimes are UTC.
"""

import calendar
import math
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from spinlog.functions.clock import Clock, TimeRange


class ChartPeriods(NamedTuple):
    """A chart's current and previous reporting periods."""

    current: TimeRange
    previous: TimeRange


def epoch_seconds(dt: datetime) -> int:
    return math.floor(_to_timezone(dt, timezone.utc).timestamp())


def months_before(dt: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the end of a shorter month."""
    year, month = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return dt.replace(year=year, month=month + 1, day=min(dt.day, last_day))


def recent_period_starts(as_of: datetime, clock: Clock) -> dict[str, int]:
    """Return the start of each "recent plays" period, shortest first. Months use local time."""
    local_as_of = _to_timezone(as_of, clock.zone)
    starts = {
        "week": local_as_of - timedelta(days=7),
        "month": months_before(local_as_of, 1),
        "quarter": months_before(local_as_of, 3),
        "half_year": months_before(local_as_of, 6),
        "year": months_before(local_as_of, 12),
    }
    return {period: epoch_seconds(start) for period, start in starts.items()}


def chart_periods(as_of: datetime) -> dict[str, ChartPeriods]:
    """Return the periods for the four-week and six-month charts. Months use UTC."""
    end = _to_timezone(as_of, timezone.utc)

    def build_periods(previous_start: datetime, start: datetime) -> ChartPeriods:
        return ChartPeriods(
            current=TimeRange(epoch_seconds(start), epoch_seconds(end)),
            previous=TimeRange(epoch_seconds(previous_start), epoch_seconds(start) - 1),
        )

    return {
        "4w": build_periods(end - timedelta(weeks=8), end - timedelta(weeks=4)),
        "6m": build_periods(months_before(end, 12), months_before(end, 6)),
    }


def _to_timezone(dt: datetime, tz: timezone) -> datetime:
    return (dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)).astimezone(tz)
