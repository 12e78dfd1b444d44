"""Table schemas and key columns. All timestamps are in plant local time, without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXTS = ArrayType(TEXT)
TIME = TimestampNTZType()
LONG = LongType()
DOUBLE = DoubleType()


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


MACHINE_KEY = ("plant_code", "machine_no")
SENSOR_KEY = (*MACHINE_KEY, "parameter_name", "unit")
FILE_KEY = ("source_file", "source_zip")

SENSORS = schema_of(**dict.fromkeys(SENSOR_KEY, TEXT))

# Raw file contents, one row per file; `file_path` is relative to the root directory.
LOG_FILES = schema_of(file_path=TEXT, modified_at=TIME, file_bytes=BinaryType())

# One row per log cell. `value` is a string to preserve states and error codes.
# The last four columns are derived from the `source_file` name.
READINGS = schema_of(
    ts=TIME,
    parameter_id=TEXT,
    parameter_name=TEXT,
    unit=TEXT,
    value=TEXT,
    source_file=TEXT,
    sensor_type=TEXT,
    plant_code=TEXT,
    machine_no=TEXT,
    file_date=DateType(),
)

# Tracks which file was loaded for which event, with the event window at load time.
LEDGER = schema_of(
    source_file=TEXT, source_zip=TEXT, event=TEXT, start_time=TIME, end_time=TIME
)

# Pending ledger entries, applied in `mark_no` order.
MARKS = StructType([StructField("mark_no", LONG), *LEDGER])

# Inputs that could not be loaded; `stage` is archive, name, read, decode or parse.
REJECTS = schema_of(source_file=TEXT, source_zip=TEXT, stage=TEXT, reason=TEXT)

# Named intervals that apply to every machine; `seq` is the position in the event list.
EVENT_WINDOWS = schema_of(
    seq=LONG, event=TEXT, description=TEXT, start_time=TIME, end_time=TIME
)

# Arguments of queued extract calls.
EXTRACT_REQUESTS = schema_of(
    request_id=LONG,
    plant_code=TEXT,
    machine_no=TEXT,
    start_time=TIME,
    end_time=TIME,
    event=TEXT,
    sensor_names=TEXTS,
    row_limit=IntegerType(),
)

# Settings of queued ingest runs, not yet validated.
INGEST_REQUESTS = schema_of(
    run_id=LONG,
    target_folder=TEXT,
    name_patterns=TEXTS,
    text_encoding=TEXT,
    run_label=TEXT,
    event_list=ArrayType(
        schema_of(event=TEXT, description=TEXT, start_time=TEXT, end_time=TEXT)
    ),
)
