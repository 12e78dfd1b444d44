"""Column expressions for parsing stored string values as numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would accept `3d` and `0x1p3`, reject `1_000`, and be slow on non-numeric strings.
_DIGITS = r"\d++(?:_\d++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
DECIMAL_NUMBER = rf"\A\s*+[+-]?{_DECIMAL}\s*+\z"
INFINITY = r"(?i)\A\s*+[+-]?inf(?:inity)?\s*+\z"
NOT_A_NUMBER = r"(?i)\A\s*+[+-]?nan\s*+\z"

# Fast path: nearly all values use this format, which is cheaper to match and too short to overflow.
PLAIN_NUMBER = r"\A-?[0-9]{1,300}+(?:\.[0-9]*+)?\z"


def to_number(value: Column) -> Column:
    """Parse a string as a double, including infinities and NaN; null if it is not numeric."""
    is_castable = value.rlike(DECIMAL_NUMBER) | value.rlike(INFINITY)
    return (
        _parse_plain_number(value)
        .when(is_castable, _cast_to_double(value))
        .when(value.rlike(NOT_A_NUMBER), float("nan"))
    )


def to_finite_number(value: Column) -> Column:
    """Like `to_number`, but null for infinities, NaN and numbers too large for a double."""
    number = _cast_to_double(value)
    return _parse_plain_number(value).when(
        value.rlike(DECIMAL_NUMBER) & is_finite(number), number
    )


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < float("inf")


def sample_stddev(number: Column) -> Column:
    """Compute a group's sample standard deviation: null for a single value, exactly 0 if all values are equal."""
    return F.when(
        F.count(number) > 1,
        F.when(has_variation(number), F.stddev_samp(number)).otherwise(0.0),
    )


def has_variation(number: Column | str) -> Column:
    """Check whether a group's values differ, comparing min and max to avoid floating-point error."""
    return F.min(number) < F.max(number)


def _parse_plain_number(value: Column) -> Column:
    return F.when(value.rlike(PLAIN_NUMBER), value.try_cast("double"))


def _cast_to_double(value: Column) -> Column:
    return F.replace(value, F.lit("_")).try_cast("double")
