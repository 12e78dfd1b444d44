"""Tests for parsing file names, timestamps, numbers and CSV text. All inputs, including malformed ones, are synthetic."""

from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantlog.functions.names import parse_name_fields
from plantlog.functions.numbers import to_finite_number, to_number
from plantlog.functions.times import HOUR, floor_time, parse_log_time, wall_clock
from plantlog.operators.parsing import (
    clean_texts,
    explode_data_rows,
    explode_header_columns,
    parse_logs,
    split_logs,
    unpivot_readings,
)
from plantlog.schemas import REJECTS, TEXT, schema_of
from tests.support import brute_force
from tests.support.tables import assert_same_rows, make_df, collect_rows

# Each Hypothesis example is a batch of strings, because Spark's per-job overhead far exceeds the per-row cost.
large_batch_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def text_batches(*tokens, longest):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=longest).map("".join),
        min_size=150,
        max_size=150,
    )


def apply(spark, column_fn, texts):
    df = make_df(spark, schema_of(text=TEXT), [{"text": text} for text in texts])
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(F.col("text")).alias("result")))
    ]


def make_content_df(spark, texts):
    rows = [
        {"source_file": str(index), "content": text} for index, text in enumerate(texts)
    ]
    return make_df(spark, schema_of(REJECTS, content=TEXT), rows).repartition(1)


def test_parses_fields_from_file_name(spark):
    (fields,) = apply(
        spark,
        lambda path: F.struct(
            *(value.alias(name) for name, value in parse_name_fields(path).items())
        ),
        ["a_b/AB#007010224133000_Vib_X.v2.CSV"],
    )
    assert list(fields.values()) == ["AB", "007", "Vib_X", datetime(2024, 2, 1, 13, 30)]


def test_parses_start_time_from_file_name(spark):
    cases = {
        "AB#1010169000000_Tmp.csv": datetime(1969, 1, 1),
        "AB#1311268235959_Tmp": datetime(2068, 12, 31, 23, 59, 59),
        "AB#1100324023000_Tmp.csv": datetime(2024, 3, 10, 2, 30),
        "AB#1310224000000_Tmp.csv": None,
        "AB#1010124000060_Tmp.csv": None,
        "AB#1010124240000_Tmp.csv": None,
        "AB#211124000000_Tmp.csv": None,
        "ab#1211124000000_Tmp.csv": None,
        "AB#1211124000000_.csv": None,
        "AB#１211124000000_Tmp.csv": None,
    }
    assert apply(
        spark, lambda path: parse_name_fields(path)["start_time"], cases
    ) == list(cases.values())


def test_parses_log_timestamps(spark):
    cases = {
        " 2024/3/10 2:5 ": datetime(2024, 3, 10, 2, 5),
        "2024-01-02T03:04:05.1234569": datetime(2024, 1, 2, 3, 4, 5, 123456),
        "2024/01/02": datetime(2024, 1, 2),
        **dict.fromkeys(
            [
                None,
                "",
                "2024",
                "2024-01",
                "12:30",
                "2024-02-30",
                "2024-01-02 03",
                "2024-01-02 03:04Z",
            ]
        ),
    }
    assert apply(spark, parse_log_time, cases) == list(cases.values())


def test_parse_log_time_with_pattern_ignores_session_time_zone(spark):
    texts = [
        "10.03.2024 02:30",
        "31.02.2024 00:00",
        "10.03.2024 02:30:15",
        "1.3.2024 2:30",
        "soon",
        None,
    ]
    parsed = apply(spark, lambda text: parse_log_time(text, "dd.MM.yyyy HH:mm"), texts)
    assert parsed == [datetime(2024, 3, 10, 2, 30)] + [None] * 5


def test_floor_time_ignores_session_time_zone(spark):
    floored = apply(
        spark,
        lambda text: floor_time(parse_log_time(text), HOUR),
        ["2024-03-10 02:59", "1969-12-31 23:59"],
    )
    assert floored == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_wall_clock_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        wall_clock(datetime(2024, 1, 1, tzinfo=timezone.utc))


@large_batch_settings
@given(
    text_batches(*"0159._+-eE \t\n,dfx１", "999", "inf", "Infinity", "NaN", longest=4)
)
def test_number_parsing_matches_python(spark, texts):
    texts = [
        *texts,
        None,
        "9" * 400,
        "1_" * 20_000 + "1",
        "-nan",
        "1\n",
        "-0",
        "7.",
        "\x001",
        "1\xa0",
    ]
    expected = [brute_force.parse_number(text) for text in texts]
    assert repr(apply(spark, to_number, texts)) == repr(expected)
    expected_finite = [
        value if value is not None and abs(value) < float("inf") else None
        for value in expected
    ]
    assert apply(spark, to_finite_number, texts) == expected_finite


@large_batch_settings
@given(
    text_batches(
        *'",\n\r \ta-　\x85',
        '""',
        "NA",
        ",x\n",
        "t,a\n,b\n,c\n",
        't,"a",a\n,-,-\n,-,-\r\n',
        longest=10,
    )
)
def test_csv_parsing_matches_reference_parser(spark, texts):
    keys = [
        {"source_file": str(index), "source_zip": None} for index in range(len(texts))
    ]
    reference_logs = list(zip(keys, map(brute_force.parse_text, texts)))
    source_df = make_content_df(spark, texts)
    expected_cleaned = [
        {**key, "line_count": len(log.lines), "clean_text": "\n".join(log.lines)}
        for key, log in reference_logs
    ]
    assert_same_rows(clean_texts(source_df).drop("stage", "reason"), expected_cleaned)
    logs_df = parse_logs(source_df).checkpoint()
    assert_same_rows(
        logs_df.select("source_file", "stage"),
        [{**key, "stage": log.stage} for key, log in reference_logs],
    )
    assert_same_rows(
        explode_header_columns(logs_df),
        [{**key, **column} for key, log in reference_logs for column in log.columns],
    )
    expected_rows = [
        {**key, "row_no": n, "cells": cells}
        for key, log in reference_logs
        for n, cells in enumerate(log.rows, 1)
    ]
    assert_same_rows(explode_data_rows(logs_df), expected_rows)


def test_large_cells_records_and_files_are_not_truncated(spark):
    long_cell = 'a "quoted", long\nmemo ' * 20_000
    escaped_cell = long_cell.replace('"', '""')
    wide_csv = "\n".join(
        ",".join(f'"{row}{column}"' for column in range(3000)) for row in "inuv"
    )
    long_csv = "t,a\nt,a\nt,a\n" + "2024-01-01,1\n" * 50_000
    logs_df = parse_logs(
        make_content_df(
            spark, [f't,a\nt,a\nt,a\n2024-01-01,"{escaped_cell}"', wide_csv, long_csv]
        )
    ).checkpoint()
    stats_df = (
        unpivot_readings(split_logs(logs_df))
        .groupBy("source_file")
        .agg(F.count("*"), F.max("value"))
    )
    assert sorted(map(tuple, stats_df.collect())) == [
        ("0", 1, long_cell),
        ("1", 2999, "v999"),
        ("2", 50_000, "1"),
    ]
