"""Column expressions for parsing CSV text.

`spark.read.csv` expects one header row and one schema for all files, while these logs have three
header rows and columns that differ from file to file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that are parsed as null.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Line endings other than LF.
LINE_ENDS = (
    "\r\n",
    "\r",
    "\v",
    "\f",
    "\x1c",
    "\x1d",
    "\x1e",
    "\x85",
    "\u2028",
    "\u2029",
)

_TRAILING_COMMAS = r",(?<!,,),*+(?=\n|\z)"
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells or records.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?[^,\n]*+'
_CLOSED_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
_RECORD = rf"(?<![^\n])(?=[ \t]*+[^\n]){_CELL}(?:,{_CELL})*+"


def normalize_line_ends(text: Column) -> Column:
    """Convert all line endings to LF. Ten literal replacements take half the time of one regex."""
    line_feed = F.lit("\n")
    for line_end in LINE_ENDS:
        text = F.replace(text, F.lit(line_end), line_feed)
    return text


def count_lines(text: Column) -> Column:
    """Count the lines in LF-normalized text. A trailing newline does not add a line."""
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return (
        newline_count + F.when((text == "") | text.endswith("\n"), 0).otherwise(1)
    ).cast("long")


def strip_trailing_delimiters(text: Column) -> Column:
    """Remove the trailing commas that loggers pad each line with, and the final newline."""
    return F.regexp_replace(text, rf"{_TRAILING_COMMAS}|\n\z", "")


def split_records(text: Column) -> Column:
    """Split text into non-blank records. Quoted cells may span lines; an unclosed quote consumes the remaining text."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(" \t")) != ""
    )
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD), 0)
    ).otherwise(lines)


def has_unclosed_quote(record: Column) -> Column:
    return ~record.rlike(rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z")


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), quote_aware).otherwise(F.split(record, ","))


def first_cell(record: Column) -> Column:
    quote_aware = F.regexp_extract(record, _CELL, 0)
    return F.when(record.startswith('"'), quote_aware).otherwise(
        F.substring_index(record, ",", 1)
    )


def count_cells(record: Column) -> Column:
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(split_cells(record))).otherwise(
        comma_count + 1
    )


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell if it starts with a quote. Text after the closing quote is kept as is."""
    pattern = f'(?s)\\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def cell_value(cell: Column) -> Column:
    """Return the unquoted, untrimmed text of a data cell, or null for a missing-value marker."""
    text = unquote(cell)
    return F.when(~text.isin(*MISSING_VALUES), text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs and ideographic spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")
