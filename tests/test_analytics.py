"""Tests of analytics on synthetic series with known ground truth, and of code paths only large data would reach."""

import random
from datetime import timedelta

import numpy as np
import pytest

from plantlog.analytics import (
    change_points,
    clocks,
    correlations,
    identity,
    models,
    modes,
    outliers,
    peers,
    wear,
)
from plantlog.queries import series
from plantlog.queries.dataset import Dataset
from plantlog.queries.sql import get_query_sql
from plantlog.schemas import DOUBLE, READINGS, TEXT, schema_of
from tests.support import exact
from tests.support.builders import NOON, at, make_reading
from tests.support.tables import assert_same_rows, make_df, collect_rows


def make_readings_at(ts, machine="007", **sensor_values):
    return [
        make_reading(ts, value, name, machine, file_date=ts.date())
        for name, value in sensor_values.items()
    ]


def make_time_series_df(spark, step=1, **sensors):
    rows = (
        make_reading(at(step * n), value, name)
        for name, values in sensors.items()
        for n, value in enumerate(values)
    )
    return make_df(spark, READINGS, rows)


def test_rolling_windows_span_arrow_batches(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_same_rows(
        series.rolling_outliers(session, awkward.folder),
        awkward.run(get_query_sql("rolling_outliers")),
    )


def test_correlations_match_sql_when_machine_spans_partitions(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(correlations, "TIMES_PER_MATRIX", 8)
    result = correlations.sensor_correlations(
        Dataset(spark, awkward.folder).readings(), points_per_part=200
    )
    assert_same_rows(result, awkward.run(get_query_sql("sensor_correlations")))


def test_clipping_stops_on_constant_series_or_after_ten_iterations(spark):
    sensors = {
        "one": [3.0],
        "flat": [0.1] * 30,
        "spike": [0.1] * 30 + [50.0],
        "endless": [float(n % 7) for n in range(200)]
        + [10.0**power for power in range(2, 16)],
    }
    result = outliers.clipped_baselines(make_time_series_df(spark, **sensors))
    expected = [
        {**make_reading(None, None, name), **exact.clip(values)}
        for name, values in sensors.items()
    ]
    assert expected[-1]["rounds"] == 10
    assert_same_rows(result, expected)


def test_clipping_keeps_points_exactly_at_threshold(spark):
    # With 17 equal points plus one a step above and one a step below, three standard deviations equal that step.
    sensors = {
        f"s{tenths}": [tenths / 10] * 17 + [(tenths - 1) / 10, (tenths + 1) / 10]
        for tenths in range(700, 740)
    }
    baselines_df = outliers.clipped_baselines(
        make_time_series_df(spark, **sensors, beyond=[72.4] * 18 + [72.3, 72.5])
    )
    actual = {
        row.parameter_name: (row.kept_count, row.rounds)
        for row in baselines_df.collect()
    }
    assert actual == {**dict.fromkeys(sensors, (19, 0)), "beyond": (18, 1)}


def test_modes_converge_exactly_when_initial_bins_nearly_match(spark, tmp_path):
    map_args = "'shaft_speed', id % 4 * 1000 + 20 * rand(1) - 10, 'motor_load', id % 4 * 25 + 2 * rand(2) - 1"
    readings_df = spark.range(200_000).selectExpr(
        "'AB' AS plant_code",
        "'007' AS machine_no",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS ts",
        f"map({map_args}) AS numbers",
    )
    readings_df = readings_df.selectExpr(
        "*", "explode(CAST(numbers AS MAP<STRING, STRING>)) AS (parameter_name, value)"
    )
    modes_df = modes.operating_modes(readings_df, str(tmp_path)).selectExpr(
        "mode_no", "int(round(shaft_speed / 1000))"
    )
    assert sorted(modes_df.distinct().collect()) == [(1, 0), (2, 1), (3, 2), (4, 3)]


def test_outlier_timestamp_does_not_shift_other_rows(spark):
    correct = [
        make_reading(at(minute), 0, machine="1")
        for minute in (-180, *range(0, 120, 10))
    ]
    shifted = [
        make_reading(at(minute + 540), 0, machine="2", repaired_ts=at(minute))
        for minute in range(0, 120, 10)
    ]
    repaired_df = clocks.repaired_times(
        make_df(
            spark, READINGS, [*correct, *shifted, make_reading(at(300), 0, machine="2")]
        )
    )
    assert_same_rows(repaired_df.drop("fault"), shifted)


def test_repairs_timestamps_from_shifted_and_reset_clocks(spark):
    hour = timedelta(hours=1)
    since_2000 = NOON - NOON.replace(year=2000)
    # Clock offset of each synthetic logger at each of its twelve samples.
    clock_offsets = {
        "1": [0 * hour] * 12,
        "2": [-9 * hour] * 12,
        "3": [hour] * 12,
        "4": [0 * hour] * 7 + [-since_2000] * 5,
        "5": [-since_2000] * 12,
        "6": [-hour] * 3 + [-since_2000] * 9,
    }
    rows = [
        make_reading(at(10 * n) + offset, n, machine=machine, repaired_ts=at(10 * n))
        for machine, offsets in clock_offsets.items()
        for n, offset in enumerate(offsets)
    ]
    unrepairable = [
        make_reading(NOON.replace(year=year), 0, machine="7") for year in (1999, 2000)
    ]
    invalid_rows = [
        make_reading(None, 0, machine="2"),
        make_reading(at(-9e6), 0, source_file="undated.csv"),
        *unrepairable,
    ]
    repaired_df = clocks.repaired_times(make_df(spark, READINGS, rows + invalid_rows))
    assert_same_rows(
        repaired_df.drop("fault"),
        [row for row in rows if row["ts"] != row["repaired_ts"]],
    )


def test_identity_groups_resolve_long_shuffled_chain(spark):
    ids = random.Random(3).sample([f"{n:03d}" for n in range(120)], 120)
    rows = [
        make_reading(None, 1, f"name {n + step}", parameter_id=key)
        for n, key in enumerate(ids)
        for step in (0, 1)
    ]
    rows += [make_reading(None, 1, "-", parameter_id=key) for key in ("x", "name 1")]
    rows += [make_reading(None, 1, "name 1", machine="8", parameter_id="005")]
    groups_df = (
        identity.identity_groups(make_df(spark, READINGS, rows))
        .select("group_id", "group_size")
        .distinct()
    )
    assert sorted(groups_df.collect()) == [
        ("000", 240),
        ("005", 1),
        ("name 1", 1),
        ("x", 1),
    ]


def test_nearest_peers_with_dense_clusters_duplicates_and_outliers(spark):
    rng = np.random.default_rng(5)
    feature_cols = list("wxyz")
    scattered = rng.normal(size=(150, 4))
    dense_cluster = 1 + rng.normal(size=(100, 4)) * 1e-4
    vectors_by_event = {
        "mixed": np.vstack(
            [scattered, dense_cluster, np.zeros((60, 4)), [[1e12, 0, -5, 0]]]
        ),
        "lattice": rng.integers(-2, 3, size=(80, 4)) / 2,
        "pair": np.array([[0.5, 0, 0, 0], [-700, 0, 0, 0]]),
        "alone": np.ones((1, 4)),
    }
    runs = [
        {
            "event": name,
            "plant_code": "AB",
            "machine_no": str(machine_no),
            **dict(zip(feature_cols, vector)),
        }
        for name, vectors in vectors_by_event.items()
        for machine_no, vector in enumerate(vectors.tolist())
    ]
    schema = schema_of(
        **dict.fromkeys(peers.RUN, TEXT), **dict.fromkeys(feature_cols, DOUBLE)
    )
    exact.assert_nearest_neighbors(
        collect_rows(
            peers.nearest_peers(make_df(spark, schema, runs), feature_cols, 3)
        ),
        runs,
        feature_cols,
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [(0.1, 0.1)] * 9,
        [(0, 0)] * 50 + [(1, 1), (2, 2)],
        [(0, 0)] * 90 + [(10, 1), (11, 5), (500, 2), (501, 9)],
        [(1500, load) for load in range(40)],
    ],
    ids=["all equal", "three distinct", "mostly standing", "constant speed"],
)
def test_operating_modes_handle_degenerate_inputs(spark, tmp_path, pairs):
    rows = [
        row
        for n, (speed, load) in enumerate(pairs)
        for row in make_readings_at(at(n), shaft_speed=speed, motor_load=load)
    ]
    exact.assert_valid_mode_clusters(
        collect_rows(
            modes.operating_modes(make_df(spark, READINGS, rows), str(tmp_path))
        )
    )
    assert sum(
        row.sample_count for row in spark.read.parquet(f"{tmp_path}/modes").collect()
    ) == len(pairs)


def test_models_handle_empty_and_single_sample_training_sets(spark, tmp_path):
    features = {"shaft_speed": 1, "motor_load": 2, "ambient_temp": 3, "vib_rms": 4}
    rows = make_readings_at(at(0), **features, bearing_temp=50, run_state="RUN")
    readings_df = make_df(
        spark,
        READINGS,
        rows
        + make_readings_at(at(9), "8", **features, bearing_temp=70, run_state="STOP"),
    )
    assert models.expected_temperatures(readings_df, at(0), f"{tmp_path}/a").isEmpty()
    assert models.inferred_states(readings_df, at(0), f"{tmp_path}/b").isEmpty()
    assert models.expected_temperatures(
        readings_df, at(5), f"{tmp_path}/c"
    ).first().predicted_temp == pytest.approx(50)
    assert spark.read.parquet(
        f"{tmp_path}/c/errors"
    ).first().root_mean_squared_error == pytest.approx(20)
    assert (
        models.inferred_states(readings_df, at(5), f"{tmp_path}/d")
        .first()
        .predicted_state
        == "RUN"
    )
    assert spark.read.parquet(f"{tmp_path}/d/confusion").collect() == [
        ("STOP", "RUN", 1)
    ]


def test_detects_injected_change_points_without_splitting_stationary_series(spark):
    noise = np.random.default_rng(8).normal(size=(4, 300))
    spiked = noise[3].copy()
    spiked[150] = 40
    sensors = {
        "recalibrated": noise[0] + np.repeat([50, 56, 50], 100),
        "loose": noise[1] * np.repeat([1, 6], 150),
        "steady": noise[2] + 1e6,
        "spiked": spiked,
        "constant": [0.1] * 300,
        "text": ["ERR"] * 300,
    }
    actual = {}
    for row in (
        change_points.sensor_segments(make_time_series_df(spark, step=10, **sensors))
        .orderBy("segment_no")
        .collect()
    ):
        actual.setdefault(row.parameter_name, []).append(
            ((row.start_ts - NOON) / timedelta(minutes=10), row.change)
        )
    assert actual == {
        "recalibrated": [
            (0, None),
            (pytest.approx(100, abs=2), "level"),
            (pytest.approx(200, abs=2), "level"),
        ],
        "loose": [(0, None), (pytest.approx(150, abs=5), "spread")],
        "steady": [(0, None)],
        "spiked": [(0, None)],
        "constant": [(0, None)],
    }


def test_spread_ratio_is_null_after_constant_segment(spark):
    valve_df = make_time_series_df(
        spark, step=10 / 3, valve=[0.1] * 333 + [50.0, 51.0] * 150
    )
    constant, varying = (
        change_points.sensor_segments(valve_df).sort("start_ts").collect()
    )
    assert (constant.mean_value, constant.stddev_value, varying.spread_ratio) == (
        0.1,
        0.0,
        None,
    )


def test_meter_is_segmented_at_rate_changes_not_rollovers(spark):
    consumption = np.repeat([5.0, 12.0], 150) + np.random.default_rng(4).normal(
        scale=0.3, size=300
    )
    meter_df = make_time_series_df(
        spark, step=10, energy_total=np.cumsum(consumption) % 1000
    )
    slow, fast = change_points.sensor_segments(meter_df).sort("start_ts").collect()
    assert (slow.hourly_rate, fast.hourly_rate) == pytest.approx((30, 72), rel=0.02)
    assert (fast.change, fast.start_ts) == ("rate", at(1500))


def test_forecast_extrapolates_to_true_service_date(spark):
    rng, rows = random.Random(2), []
    # Per machine: daily vibration increase, daily temperature increase and number of days recorded.
    machines = {
        "shaking": (0.01, 0, 100),
        "heating": (0, 0.2, 100),
        "worn": (0.04, 0, 100),
        "sound": (0, 0, 100),
    }
    for machine, (vib_slope, temp_slope, days) in {
        **machines,
        "new": (0.01, 0, 4),
    }.items():
        for day in range(0, days, 3):
            for hour, speed in enumerate([0, 1000, 3000, 2000]):
                ambient = 10 + day / 5
                rows += make_readings_at(
                    at(60 * (24 * day + hour)),
                    machine,
                    shaft_speed=speed,
                    ambient_temp=ambient,
                    vib_rms=speed / 1000 + vib_slope * day + rng.gauss(0, 0.05),
                    bearing_temp=ambient
                    + 15
                    + speed / 100
                    + temp_slope * day
                    + rng.gauss(0, 0.5),
                )
    rows.append(make_reading(at(-9e6), 99, "vib_rms", "sound"))
    forecast = {
        row.machine_no: row
        for row in wear.service_forecast(make_df(spark, READINGS, rows)).collect()
    }
    expected_statuses = {
        "shaking": "wearing",
        "heating": "wearing",
        "worn": "due",
        "sound": "stable",
        "new": "unknown",
    }
    assert {
        machine: row.status for machine, row in forecast.items()
    } == expected_statuses
    for machine, signal, expected_day in (
        ("shaking", "vib_rms", 250),
        ("heating", "bearing_temp", 150),
    ):
        assert forecast[machine].signal == signal
        assert (forecast[machine].service_date - NOON.date()).days == pytest.approx(
            expected_day, rel=0.04
        )


def test_forecast_is_independent_of_partitioning(spark):
    rng = random.Random(6)
    minutes = [1440 * day + minute for day in range(0, 36, 3) for minute in range(60)]
    rows = [
        row
        for minute in minutes
        for row in make_readings_at(
            at(minute), shaft_speed=900, vib_rms=rng.uniform(1, 4)
        )
    ]
    partitioned_session = spark.newSession()
    partitioned_session.conf.set("spark.sql.shuffle.partitions", "13")
    partitioned_session.conf.set("spark.sql.adaptive.enabled", "false")
    assert_same_rows(
        *(
            wear.service_forecast(make_df(session, READINGS, rows))
            for session in (spark, partitioned_session)
        )
    )
