"""Column expressions for parsing metadata from log file paths.

`TKY#101211124000000_Cond.csv` was started by machine 101 of plant TKY on 21 November 2024 at
00:00:00 and contains readings from sensors of type `Cond`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log file name format: plant, machine, start time as DDMMYYhhmmss, sensor type.
LOG_NAME_PATTERN = r"^([A-Z]+)#([0-9]+)([0-9]{12})_([^.]+)"

# POSIX pivot year: two-digit years at or above this value map to the 1900s.
FIRST_YEAR_OF_1900S = "69"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def has_suffix(path: Column, suffix: str) -> Column:
    """Check whether the path ends with `suffix`, ignoring case. `suffix` must be lowercase."""
    return F.lower(F.right(path, F.lit(len(suffix)))) == suffix


def pattern_list(name_patterns: Sequence[str]) -> Column:
    if isinstance(name_patterns, str):
        raise TypeError("name_patterns must be a list of texts, not one text")
    return F.lit(list(name_patterns)).cast("array<string>")


def contains_any(name: Column, patterns: Column) -> Column:
    """Check whether `name` contains any of the case-sensitive substrings in the `patterns` array."""
    return F.exists(patterns, lambda pattern: name.contains(pattern))


def file_set_prefix(path: Column) -> Column:
    """Return the part of the base name before the first underscore, identifying a machine and start time."""
    return F.substring_index(base_name(path), "_", 1)


def is_log_name(path: Column) -> Column:
    return base_name(path).rlike(LOG_NAME_PATTERN)


def parse_start_time(path: Column) -> Column:
    """Parse the start time from the file name; null if the name does not match or the timestamp is invalid."""
    raw_timestamp = F.regexp_extract(base_name(path), LOG_NAME_PATTERN, 3)
    century = _century(F.substring(raw_timestamp, 5, 2))
    year_first = F.regexp_replace(
        raw_timestamp, "(..)(..)(..)(..)(..)(..)", "$3-$2-$1 $4:$5:$6"
    )
    return F.concat(century, year_first).try_cast("timestamp_ntz")


def parse_date_hour(path: Column) -> Column:
    """Parse the date and hour from the file name as a DDMMYYhh integer; -1 if the name does not match."""
    return F.coalesce(
        F.substring(
            F.regexp_extract(base_name(path), LOG_NAME_PATTERN, 3), 1, 8
        ).try_cast("int"),
        F.lit(-1),
    )


def parse_name_fields(path: Column) -> dict[str, Column]:
    """Parse `plant_code`, `machine_no`, `sensor_type` and `start_time` from a valid log file name."""
    name = base_name(path)
    return {
        "plant_code": F.regexp_extract(name, LOG_NAME_PATTERN, 1),
        "machine_no": F.regexp_extract(name, LOG_NAME_PATTERN, 2),
        "sensor_type": F.regexp_extract(name, LOG_NAME_PATTERN, 4),
        "start_time": parse_start_time(path),
    }


def extract_machine_and_date(path: Column) -> dict[str, Column]:
    """Extract `plant_code`, `machine_no` and `file_date` from a file name known to contain a start time.

    Uses substrings instead of a regex, so it is cheap enough to run for every reading.
    """
    prefix = file_set_prefix(path)
    digits = F.substring_index(prefix, "#", -1)
    day, month, year = (F.substring(digits, start, 2) for start in (-12, -10, -8))
    return {
        "plant_code": F.substring_index(prefix, "#", 1),
        "machine_no": F.left(digits, F.length(digits) - 12),
        "file_date": F.concat_ws(
            "-", F.concat(_century(year), year), month, day
        ).try_cast("date"),
    }


def _century(year: Column) -> Column:
    return F.when(year >= FIRST_YEAR_OF_1900S, "19").otherwise("20")
