"""Parse wide-format log text into long-format readings, in the JVM and without a shuffle.

A log has three header records (parameter id, name, unit) and the sample time in column 0. Headers
and cells are stored as arrays, so all files share one schema and a new sensor only adds rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions import csv_text
from plantlog.functions.names import parse_name_fields
from plantlog.functions.times import parse_log_time
from plantlog.schemas import FILE_KEY, MACHINE_KEY, READINGS

HEADER_FIELDS = ("parameter_id", "parameter_name", "unit")

# Lineage columns that link a reading to its source file.
ORIGIN_COLUMNS = (*FILE_KEY, "sensor_type", *MACHINE_KEY, "file_date")

# Label for an empty header cell, formatted with its column and header record index to keep blank ids distinct.
BLANK_HEADER = "Unnamed: %d_level_%d"

# Loggers write this as the name and unit of an unused channel.
PLACEHOLDER = "-"


def clean_texts(contents: DataFrame) -> DataFrame:
    """Replace decoded `content` with `line_count` and `clean_text` (LF line endings, no trailing commas)."""
    text = F.col("content")
    return (
        contents.withColumn("content", csv_text.normalize_line_ends(text))
        .withColumns(
            {
                "line_count": csv_text.count_lines(text),
                "clean_text": csv_text.strip_trailing_delimiters(text),
            }
        )
        .drop("content")
    )


def parse_logs(contents: DataFrame, timestamp_format: str | None = None) -> DataFrame:
    """Parse each decoded file into one row with `ORIGIN_COLUMNS`, `columns`, data `records` and their `times`.

    Also adds `reading_count` and `may_repeat`, which is false if the file cannot contain duplicate
    readings. A malformed file is rejected entirely: like a file that failed upstream, it has a `stage`
    and a `reason` but no columns or records.
    """
    records = F.col("records")
    header_rows = len(HEADER_FIELDS)
    raw_logs = clean_texts(contents).select(
        *FILE_KEY,
        "stage",
        "reason",
        csv_text.split_records(F.col("clean_text")).alias("records"),
    )
    validated = raw_logs.withColumn(
        "widths", F.transform(records, csv_text.count_cells)
    ).withColumn(
        "reason", F.coalesce("reason", _structure_error(records, F.col("widths")))
    )
    is_valid = F.isnull("reason")
    header_cells = (
        csv_text.split_cells(F.get(records, row)).alias(name)
        for row, name in enumerate(HEADER_FIELDS)
    )
    with_headers = validated.select(
        *FILE_KEY,
        F.coalesce("stage", F.when(~is_valid, "parse")).alias("stage"),
        "reason",
        F.when(
            is_valid, F.transform(F.arrays_zip(*header_cells), _fill_blank_headers)
        ).alias("columns"),
        F.when(is_valid, F.slice(records, header_rows + 1, F.size(records))).alias(
            "records"
        ),
    )
    name_fields = parse_name_fields(F.col("source_file"))
    enriched = with_headers.withColumns(
        {
            **{name: name_fields[name] for name in ("sensor_type", *MACHINE_KEY)},
            "file_date": name_fields["start_time"].cast("date"),
            "columns": _classify_columns(F.col("columns")),
            "times": F.transform(
                F.transform(records, csv_text.first_cell),
                lambda cell: parse_log_time(csv_text.unquote(cell), timestamp_format),
            ),
        }
    )
    headers = F.transform(kept_columns(), lambda column: column.dropFields("column_no"))
    return enriched.withColumns(
        {
            "reading_count": F.coalesce(
                F.array_size(records).cast("long") * F.array_size(headers), F.lit(0)
            ),
            "may_repeat": _has_duplicates(F.col("times")) | _has_duplicates(headers),
        }
    )


def kept_columns() -> Column:
    """Return the columns of a parsed log that are unpivoted into readings."""
    return F.filter("columns", lambda column: column["status"] == "kept")


def explode_header_columns(logs: DataFrame) -> DataFrame:
    """Return one row per column of each parsed log. `status` is time, duplicate, placeholder or kept."""
    return logs.select(*FILE_KEY, F.inline(_unless_rejected("columns")))


def explode_data_rows(logs: DataFrame) -> DataFrame:
    """Return one row per data record, with its `cells` as strings, null-padded to the header width."""
    rows = logs.withColumn("width", F.size("columns")).select(
        *FILE_KEY,
        "width",
        F.posexplode(_unless_rejected("records")).alias("position", "record"),
    )
    with_cells = rows.withColumn(
        "cells", F.transform(csv_text.split_cells(F.col("record")), csv_text.cell_value)
    )
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.col("width") - F.size("cells")
    )
    row_no = F.col("position").cast("long") + 1
    return with_cells.select(
        *FILE_KEY, row_no.alias("row_no"), F.concat("cells", padding).alias("cells")
    )


def split_logs(logs: DataFrame, records_per_chunk: int = 32) -> DataFrame:
    """Split parsed logs into similarly sized chunks, so a large log can be unpivoted in parallel."""
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("records"), F.lit(1)), F.lit(records_per_chunk)
    )

    def slice_chunk(start: Column) -> Column:
        return F.struct(
            *(
                F.slice(name, start, records_per_chunk).alias(name)
                for name in ("records", "times")
            )
        )

    return logs.select(
        *ORIGIN_COLUMNS, "columns", F.inline(F.transform(chunk_starts, slice_chunk))
    )


def unpivot_readings(logs: DataFrame) -> DataFrame:
    """Unpivot to one reading per data record and kept column, with `source_zip` after the `READINGS` columns.

    Missing values and unparseable timestamps become null; their rows are retained.
    """
    records = logs.withColumn("columns", kept_columns()).select(
        *ORIGIN_COLUMNS,
        "columns",
        F.inline(F.arrays_zip("times", "records")).alias("ts", "record"),
    )
    cells = records.withColumn("cells", csv_text.split_cells(F.col("record"))).select(
        *ORIGIN_COLUMNS, "ts", "cells", F.inline(_unless_rejected("columns"))
    )
    value = csv_text.cell_value(F.get("cells", F.col("column_no")))
    return cells.withColumn("value", value).select(*READINGS.names, "source_zip")


def _unless_rejected(column_name: str) -> Column:
    """Wrap an array column so Spark does not infer a filter below the explode, which would re-parse each file."""
    return F.when(F.isnotnull(column_name), F.col(column_name))


def _has_duplicates(array: Column) -> Column:
    return F.array_size(F.array_distinct(array)) < F.array_size(array)


def _structure_error(records: Column, widths: Column) -> Column:
    header_rows = len(HEADER_FIELDS)
    header_width = F.get(widths, 0)
    return (
        F.when(
            csv_text.has_unclosed_quote(F.try_element_at(records, F.lit(-1))),
            "a quote is never closed",
        )
        .when(F.size(records) < header_rows, "fewer than three header records")
        .when(
            F.size(F.array_distinct(F.slice(widths, 1, header_rows))) > 1,
            "header records differ in width",
        )
        .when(
            F.array_max(widths) > header_width, "a data record is wider than the header"
        )
    )


def _fill_blank_headers(cells: Column, column_no: Column) -> Column:
    def fill_cell(row: int, name: str) -> Column:
        label = F.format_string(BLANK_HEADER, column_no, F.lit(row))
        return (
            F.when(cells[name].isin("", '""'), label)
            .otherwise(csv_text.unquote(cells[name]))
            .alias(name)
        )

    return F.struct(*(fill_cell(row, name) for row, name in enumerate(HEADER_FIELDS)))


def _classify_columns(header: Column) -> Column:
    """Trim and classify each header column. Duplicates are detected before trimming, placeholders after."""

    def classify(column: Column, column_no: Column) -> Column:
        trimmed = {
            name: csv_text.strip_whitespace(column[name]) for name in HEADER_FIELDS
        }
        status = (
            F.when(column_no == 0, "time")
            .when(F.array_position(header, column) <= column_no, "duplicate")
            .when(
                (trimmed["parameter_name"] == PLACEHOLDER)
                & (trimmed["unit"] == PLACEHOLDER),
                "placeholder",
            )
            .otherwise("kept")
        )
        fields = (field.alias(name) for name, field in trimmed.items())
        return F.struct(column_no.alias("column_no"), *fields, status.alias("status"))

    return F.transform(header, classify)
