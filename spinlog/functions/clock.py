"""Extract calendar fields from epoch seconds at a fixed UTC offset.

Fields are computed arithmetically from the epoch value, so results don't depend on the session
time zone or locale. Null timestamps and timestamps outside the years 1 to 9999 yield null.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    pmod,
    trunc,
    when,
)

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 in epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


class TimeRange(NamedTuple):
    """An inclusive range of epoch seconds. None leaves that side unbounded."""

    first: int | None = None
    last: int | None = None

    def holds(self, uts: Column | str = "uts") -> Column:
        """Return whether a timestamp is in the range. False for null timestamps."""
        uts = _column(uts)
        in_range = uts.isNotNull()
        if self.first is not None:
            in_range &= uts >= self.first
        if self.last is not None:
            in_range &= uts <= self.last
        return in_range


@dataclass(frozen=True)
class Clock:
    """Converts epoch seconds to the listener's local time. Methods default to the `uts` column."""

    utc_offset_seconds: int = 4 * HOUR

    @property
    def zone(self) -> timezone:
        return timezone(timedelta(seconds=self.utc_offset_seconds))

    @property
    def calendar(self) -> TimeRange:
        """The range of epoch seconds that map to a valid local date."""
        offset = self.utc_offset_seconds
        return TimeRange(_MIN_EPOCH_SECONDS - offset, _MAX_EPOCH_SECONDS - offset)

    def year_span(self, year: int) -> TimeRange:
        start = datetime(year, 1, 1, tzinfo=self.zone)
        end = datetime(year, 12, 31, 23, 59, 59, tzinfo=self.zone)
        return TimeRange(int(start.timestamp()), int(end.timestamp()))

    def time(self, uts: Column | str = "uts") -> Column:
        """Return the local time as a TIMESTAMP_NTZ."""
        epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return epoch + self._seconds(uts).cast("interval second")

    def day(self, uts: Column | str = "uts") -> Column:
        return date_from_unix_date(self._days(uts))

    def week(self, uts: Column | str = "uts") -> Column:
        """Truncate to the Monday of the week."""
        return trunc(self.day(uts), "week")

    def month(self, uts: Column | str = "uts") -> Column:
        """Truncate to the first day of the month."""
        return trunc(self.day(uts), "month")

    def year(self, uts: Column | str = "uts") -> Column:
        return F.year(self.day(uts)).cast("long")

    def hour(self, uts: Column | str = "uts") -> Column:
        return floor(pmod(self._seconds(uts), lit(DAY)) / HOUR)

    def weekday(self, uts: Column | str = "uts") -> Column:
        """Return the ISO weekday (Monday = 1, Sunday = 7). Epoch day 0 was a Thursday."""
        return (pmod(self._days(uts) + 3, lit(7)) + 1).cast("long")

    def _seconds(self, uts: Column | str) -> Column:
        uts = _column(uts).cast("long")
        return when(uts.between(*self.calendar), uts + self.utc_offset_seconds)

    def _days(self, uts: Column | str) -> Column:
        return floor(self._seconds(uts) / DAY).cast("int")


UTC_CLOCK = Clock(0)


def weekday_name(weekday: Column | str) -> Column:
    """Return the English name of an ISO weekday (Monday = 1)."""
    return get(lit(list(WEEKDAY_NAMES)), _column(weekday).cast("int") - 1)


def hour_label(hour: Column | str) -> Column:
    """Format an hour from 0 to 23 as a 12-hour label, "12 AM" to "11 PM"."""
    hour = _column(hour)
    return concat_ws(" ", (hour + 11) % 12 + 1, when(hour < 12, "AM").otherwise("PM"))


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
