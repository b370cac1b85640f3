"""Track durations: units, missing-value checks and parsing of manually entered values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    lit,
    lower,
    split,
    try_add,
    try_multiply,
    when,
)

from spinlog.functions.text import strip, whole_number

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

MAX_DURATION_MS = 2**31 - 1

# Manual entries that leave a track unchanged.
SKIP_ANSWERS = ("", "s", "skip")

# Wide enough to sum duration components exactly, even when they exceed 64 bits.
_WIDE_INTEGER = "decimal(38, 0)"


def is_duration_missing(duration_col: str = "duration_ms") -> Column:
    """Return whether a duration is missing (stored as null or 0)."""
    return col(duration_col).isNull() | (col(duration_col) == 0)


def total_ms(duration_col: str, weight: Column | int = 1) -> Column:
    """Sum weighted durations as a double, which avoids overflow and is exact to 285,000 years."""
    return F.sum(col(duration_col).cast("double") * weight)


def typed_duration_ms(text: Column) -> Column:
    """Parse a duration such as "3:35", "1:02:03" or "215000" to milliseconds; null if invalid.

    Components may be padded, signed or above 59, as long as the total is 1 to `MAX_DURATION_MS`.
    """
    parts = split(text, ":")
    num_parts = array_size(parts)
    ms_per_unit = when(num_parts == 1, 1).when(num_parts <= 3, MS_PER_SECOND)

    def accumulate_part(acc: Column, part: Column) -> Column:
        value = whole_number(strip(part), dtype=_WIDE_INTEGER)
        return try_add(try_multiply(acc, lit(60)), value)

    def to_valid_ms(total: Column) -> Column:
        duration_ms = try_multiply(total, ms_per_unit)
        return when(duration_ms.between(1, MAX_DURATION_MS), duration_ms).cast("long")

    return aggregate(parts, lit(0).cast(_WIDE_INTEGER), accumulate_part, to_valid_ms)


def is_skip_answer(text: Column) -> Column:
    return text.isNull() | lower(strip(text)).isin(*SKIP_ANSWERS)
