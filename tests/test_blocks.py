"""Tests that time blocks limit the rows per task without changing query results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from plantlog.analytics import blocks
from plantlog.analytics.points import MAX_GAP, select_timestamped_values
from plantlog.queries import series
from plantlog.queries.sql import get_query_sql
from plantlog.schemas import READINGS, SENSOR_KEY
from tests.support.builders import at, make_reading
from tests.support.tables import assert_same_rows, make_df

SEQUENTIAL_QUERIES = [
    "align_sensors_asof",
    "daily_energy_use",
    "interpolate_missing",
    "rolling_outliers",
    "run_state_intervals",
    "sampling_gaps",
    "stuck_sensors",
    "temperature_excursions",
    "time_weighted_averages",
]


@pytest.mark.parametrize("name", SEQUENTIAL_QUERIES)
@pytest.mark.parametrize(
    "setting",
    [("BLOCK", timedelta(minutes=13)), ("ROWS_PER_BLOCK", 9)],
    ids=["short", "crowded"],
)
def test_results_are_independent_of_block_size(
    spark, awkward, monkeypatch, name, setting
):
    monkeypatch.setattr(blocks, *setting)
    assert_same_rows(
        getattr(series, name)(spark, awkward.folder), awkward.run(get_query_sql(name))
    )


def test_block_size_is_bounded_for_high_sample_rates_and_duplicate_timestamps(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    high_rate_rows = [make_reading(at(n / 100), n) for n in range(3000)]
    duplicate_ts_rows = [make_reading(at(0), n, machine="8") for n in range(3000)]
    values_df = select_timestamped_values(
        make_df(spark, READINGS, high_rate_rows + duplicate_ts_rows)
    )
    blocks_df = blocks.assign_time_blocks(
        values_df, SENSOR_KEY, before=MAX_GAP, after=MAX_GAP, depth=5
    )
    assert (
        blocks_df.groupBy("block", *SENSOR_KEY).count().agg(F.max("count")).first()[0]
        <= 100 + 2 * 5
    )
    assert blocks_df.filter("is_own").count() == len(high_rate_rows) + 1


@pytest.mark.parametrize("burst_starts", [[100], [10, 310], [0, 1, 359]])
def test_short_bursts_in_sparse_series_are_split_into_blocks(
    spark, monkeypatch, burst_starts
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 1000)
    rates = [500, 1_000_000, 30_000]
    burst_rows = [
        make_reading(at(start + n / rate), n)
        for start, rate in zip(burst_starts, rates)
        for n in range(10_000)
    ]
    sparse_rows = [make_reading(at(minute), 0) for minute in range(0, 360, 30)]
    blocks_df = blocks.assign_time_blocks(
        select_timestamped_values(make_df(spark, READINGS, burst_rows + sparse_rows)),
        SENSOR_KEY,
    )
    assert (
        blocks_df.groupBy("block").count().agg(F.max("count")).first()[0]
        < 2 * blocks.ROWS_PER_BLOCK
    )
