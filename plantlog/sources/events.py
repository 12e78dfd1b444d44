"""Event windows: the named time intervals for which logs are loaded."""

from collections.abc import Iterable, Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.operators.requests import EVENT_FIELDS, validate_events
from plantlog.schemas import TIME

Events = DataFrame | Iterable[Mapping[str, str | date]]


class InvalidEventError(ValueError):
    """Raised when an event is missing a field or has a time that is not a timezone-naive ISO timestamp."""


def event_windows(spark: SparkSession, events: Events) -> DataFrame:
    """Validate events and return typed windows (`seq`, `event`, `description`, `start_time`, `end_time`).

    `events` is a DataFrame with all five columns, or a list of mappings with the last four, in which
    case `seq` is assigned by position. Times are ISO strings or naive datetimes. Event names need not
    be unique. Raises `InvalidEventError` for the first invalid event.
    """
    if not isinstance(events, DataFrame):
        rows = [
            {"seq": seq, **{name: _as_text(event.get(name)) for name in EVENT_FIELDS}}
            for seq, event in enumerate(events)
        ]
        schema = pa.schema(
            {"seq": pa.int64(), **dict.fromkeys(EVENT_FIELDS, pa.string())}
        )
        events = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    validated_df = validate_events(events)
    invalid = validated_df.filter(F.size("bad_fields") > 0).orderBy("seq").first()
    if invalid is not None:
        raise InvalidEventError(
            f"event {invalid.seq} ({invalid.event!r}) has a missing or bad {', '.join(invalid.bad_fields)}"
        )
    is_typed = all(
        events.schema[name].dataType == TIME for name in ("start_time", "end_time")
    )
    return (events if is_typed else validated_df).select("seq", *EVENT_FIELDS)


def _as_text(value: object) -> str | None:
    if isinstance(value, date):
        return value.isoformat()
    return value if isinstance(value, str) else None
