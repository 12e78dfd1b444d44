"""Tests of approximate, sampling and model queries against exact NumPy computations."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime
from operator import itemgetter

import numpy as np
import pytest

from plantlog.analytics.models import (
    ANOMALY_FEATURES,
    STATE_FEATURES,
    TEMPERATURE_FEATURES,
)
from plantlog.analytics.peers import PROFILE_SCALES, RUN
from plantlog.queries import models
from plantlog.schemas import MACHINE_KEY, SENSOR_KEY
from tests.support import exact
from tests.support.brute_force import group_by
from tests.support.tables import assert_same_rows, parametrize_job_result, collect_rows

TRAINING_END = datetime.fromisoformat(models.TRAINING_END)


def get_non_null_samples(tables, columns):
    return tables.select(
        "SELECT * FROM machine_points WHERE "
        + " AND ".join(f"{col} IS NOT NULL" for col in columns)
    )


def split(samples):
    periods = group_by(samples, lambda sample: sample["ts"] < TRAINING_END)
    return periods[True], periods[False]


@parametrize_job_result("approx_sensor_quantiles")
def test_quantiles_are_within_rank_tolerance(result, tables):
    key = itemgetter("plant_code", "parameter_name", "unit")
    groups = group_by(
        tables.select("SELECT * FROM readings WHERE number IS NOT NULL"), key
    )
    actual = collect_rows(result)
    assert sorted(map(key, actual)) == sorted(groups)
    for row in actual:
        values = sorted(reading["number"] for reading in groups[key(row)])
        assert row["number_count"] == len(values)
        for column, quantile in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            lower_rank = bisect_left(values, row[column])
            upper_rank = bisect_right(values, row[column])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(values) + 1
            assert upper_rank >= (quantile - 0.002) * len(values) - 1


@parametrize_job_result("approx_store_cardinalities")
def test_cardinalities_are_within_five_percent(result, tables):
    key = itemgetter("plant_code", "file_month")
    expected_rows = tables.run("""
        SELECT plant_code, date_trunc('month', file_date)::DATE AS file_month, count(*) AS reading_count,
            count(DISTINCT source_file) AS approx_files, count(DISTINCT (machine_no, ts)) AS approx_wide_rows
        FROM stored_readings GROUP BY plant_code, ROLLUP (file_month)""")
    actual_by_key = group_by(collect_rows(result), key)
    assert len(actual_by_key) == len(expected_rows)
    for expected in expected_rows:
        (row,) = actual_by_key[key(expected)]
        assert row["reading_count"] == expected["reading_count"]
        for column in ("approx_files", "approx_wide_rows"):
            assert row[column] == pytest.approx(expected[column], rel=0.05, abs=2)


@parametrize_job_result("sample_sensor_readings")
def test_sample_is_stratified_and_unbiased(result, tables):
    reading_key = itemgetter("ts", "parameter_id", "value", "source_file")
    readings_by_sensor = group_by(
        tables.rows("stored_readings"), itemgetter(*SENSOR_KEY)
    )
    sample = collect_rows(result)
    sample_by_sensor = group_by(sample, itemgetter(*SENSOR_KEY))
    first_half_bias = 0
    assert set(sample_by_sensor) == set(readings_by_sensor)
    for sensor, rows in readings_by_sensor.items():
        keys = set(map(reading_key, sample_by_sensor[sensor]))
        assert sorted(row["draw_no"] for row in sample_by_sensor[sensor]) == list(
            range(1, min(20, len(rows)) + 1)
        )
        assert {row["sensor_rows"] for row in sample_by_sensor[sensor]} == {len(rows)}
        assert len(keys) == len(sample_by_sensor[sensor]) and keys <= set(
            map(reading_key, rows)
        )
        first_half = sorted(rows, key=lambda row: row["ts"] or datetime.max)[
            : len(rows) // 2
        ]
        first_half_bias += len(keys & set(map(reading_key, first_half))) - len(
            keys
        ) * len(first_half) / len(rows)
    assert abs(first_half_bias) <= 2.5 * math.sqrt(len(sample))


@parametrize_job_result("clipped_baselines")
def test_clipped_baselines(result, tables):
    sensors = group_by(
        tables.select("SELECT * FROM sensor_points"), itemgetter(*SENSOR_KEY)
    )
    expected = [
        {**points[0], **exact.clip([point["number"] for point in points])}
        for points in sensors.values()
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("similar_event_runs")
def test_similar_runs_are_nearest_neighbors(result, tables):
    mean_template = "avg(number) FILTER (parameter_name = '{0}') / {1} AS {0}"
    mean_exprs = (
        mean_template.format(name, scale) for name, scale in PROFILE_SCALES.items()
    )
    runs = tables.select(
        f"SELECT {', '.join([*RUN, *mean_exprs])} FROM readings JOIN load_ledger USING (source_file) GROUP BY ALL"
    )
    complete_runs = [run for run in runs if None not in run.values()]
    exact.assert_nearest_neighbors(
        collect_rows(result), complete_runs, list(PROFILE_SCALES)
    )


@parametrize_job_result("operating_modes")
def test_operating_modes_form_valid_clusters(result, tables):
    assert_same_rows(
        result.drop("mode_no"),
        get_non_null_samples(tables, ["shaft_speed", "motor_load"]),
    )
    exact.assert_valid_mode_clusters(collect_rows(result))


@parametrize_job_result("bearing_temp_model")
def test_temperature_model_matches_least_squares_fit(result, tables):
    train, test = split(
        get_non_null_samples(tables, [*TEMPERATURE_FEATURES, "bearing_temp"])
    )
    x_train, x_test = (
        np.c_[exact.matrix(rows, TEMPERATURE_FEATURES), np.ones(len(rows))]
        for rows in (train, test)
    )
    weights = np.linalg.lstsq(x_train, [sample["bearing_temp"] for sample in train])[0]
    expected = [
        {**sample, "predicted_temp": value}
        for sample, value in zip(test, (x_test @ weights).tolist())
    ]
    assert_same_rows(result, expected, tolerance=1e-6)


@parametrize_job_result("run_state_classifier")
def test_predicted_states_match_nearest_centroid(result, tables):
    samples = tables.select("""
        SELECT * FROM machine_points LEFT JOIN (
            SELECT plant_code, machine_no, ts, min(value) AS logged_state FROM readings
            WHERE parameter_name = 'run_state' AND value IN ('STOP', 'IDLE', 'RUN')
            GROUP BY ALL HAVING count(DISTINCT value) = 1
        ) USING (plant_code, machine_no, ts)
        WHERE vib_rms IS NOT NULL AND bearing_temp IS NOT NULL""")
    train, test = split(samples)
    labeled_train = [sample for sample in train if sample["logged_state"]]
    scale = exact.matrix(labeled_train, STATE_FEATURES).std(axis=0)
    by_state = group_by(labeled_train, itemgetter("logged_state"))
    centroids = {
        state: exact.matrix(rows, STATE_FEATURES).mean(axis=0) / scale
        for state, rows in by_state.items()
    }
    expected = [
        {
            **sample,
            "predicted_state": min(
                centroids, key=lambda state: math.dist(point, centroids[state])
            ),
        }
        for sample, point in zip(test, exact.matrix(test, STATE_FEATURES) / scale)
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("multivariate_anomalies")
def test_anomaly_scores(result, tables):
    samples_by_machine = group_by(
        get_non_null_samples(tables, ANOMALY_FEATURES), itemgetter(*MACHINE_KEY)
    )
    expected = [
        {**sample, "anomaly_score": score, "sample_count": len(samples)}
        for samples in samples_by_machine.values()
        if len(samples) >= 30
        for sample, score in zip(
            samples, exact.squared_mahalanobis(exact.matrix(samples, ANOMALY_FEATURES))
        )
    ]
    assert_same_rows(result, expected)


@parametrize_job_result("sensor_change_points")
def test_segments_cover_each_series_without_gaps_or_overlaps(result, tables):
    points_by_sensor = group_by(
        tables.select("SELECT * FROM sensor_points"), itemgetter(*SENSOR_KEY)
    )
    segments_by_sensor = group_by(collect_rows(result), itemgetter(*SENSOR_KEY))
    assert set(segments_by_sensor) == set(points_by_sensor)
    for sensor, points in points_by_sensor.items():
        points = sorted(points, key=itemgetter("ts"))
        for segment in sorted(segments_by_sensor[sensor], key=itemgetter("segment_no")):
            segment_points, points = (
                points[: segment["point_count"]],
                points[segment["point_count"] :],
            )
            values = np.array([point["number"] for point in segment_points])
            assert (segment["start_ts"], segment["end_ts"]) == (
                segment_points[0]["ts"],
                segment_points[-1]["ts"],
            )
            assert segment["mean_value"] == pytest.approx(values.mean(), abs=1e-9)
            assert segment["stddev_value"] == pytest.approx(values.std(), abs=1e-9)
            assert (segment["change"] is None) == (segment["segment_no"] == 1)
        assert not points


@parametrize_job_result("remaining_life_forecast")
def test_every_monitored_machine_gets_one_consistent_forecast(result, tables):
    monitored_machines = tables.select("""
        SELECT DISTINCT plant_code, machine_no FROM readings
        WHERE parameter_name IN ('vib_rms', 'bearing_temp') AND number IS NOT NULL
            AND abs(ts::DATE - file_date) <= 1""")
    assert_same_rows(result.select(*MACHINE_KEY), monitored_machines)
    for row in collect_rows(result):
        assert (row["service_date"] is not None) == (
            row["status"] in ("due", "wearing")
        )
        if row["service_date"]:
            assert (
                0 <= row["earliest_days"] <= row["remaining_days"] <= row["latest_days"]
            )
