"""Wall-clock time arithmetic and parsing.

`date_trunc`, `unix_seconds` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. This module uses interval arithmetic instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Log sample timestamps: year first, separated by `-` or `/`, fields not always zero-padded.
LOG_TIME_PATTERN = (
    r"\A *(?!0000)\d{4}[-/]\d\d?[-/]\d\d?(?:[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d+)?)?)? *\z"
)

# Event bounds: an ISO 8601 date with an optional time of day and no time zone.
ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?\z"
)


def to_naive_datetime(value: str | date) -> datetime:
    """Convert an ISO string, date or datetime to a naive datetime, rejecting values with a time zone."""
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    if parsed.tzinfo is not None:
        raise ValueError(f"{value} has a time zone, but all times are plant wall clock")
    return parsed


def wall_clock(value: str | date) -> Column:
    """Return `to_naive_datetime(value)` as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_datetime(value).isoformat(' ')}'")


def slot_number(ts: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time slot containing `ts`. `width` must be a whole number of seconds."""
    return F.floor(
        (ts - wall_clock(datetime.min)).cast("long") / int(width.total_seconds())
    )


def slot_start(slot_index: Column, width: timedelta) -> Column:
    return wall_clock(datetime.min) + F.lit(width) * slot_index


def overlapping_slots(start: Column, end: Column, width: timedelta) -> Column:
    """Return the indices of the slots that overlap [start, end). `end` must be after `start`."""
    return F.sequence(slot_number(start, width), slot_number(end - F.lit(TICK), width))


def floor_time(ts: Column, width: timedelta) -> Column:
    return slot_start(slot_number(ts, width), width)


def to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def descending_time_key(ts: Column) -> Column:
    """Return a sort key that orders by `ts` descending, for use inside a struct."""
    return wall_clock(datetime.min) - ts


def parse_log_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a log's sample timestamp; null if invalid. `pattern` is a Spark datetime pattern for other formats."""
    if pattern is not None:
        return _parse_by_pattern(F.trim(text), pattern)
    return F.when(
        text.rlike(LOG_TIME_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )


def parse_iso_time(text: Column) -> Column:
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _parse_by_pattern(text: Column, pattern: str) -> Column:
    """Parse to TIMESTAMP_NTZ. `try_to_timestamp` yields an instant, so parse as UTC and offset from the epoch."""
    instant = F.try_to_timestamp(F.concat(text, F.lit("|Z")), F.lit(f"{pattern}|X"))
    return wall_clock("1970-01-01") + F.lit(TICK) * F.unix_micros(instant)
