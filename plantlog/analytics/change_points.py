"""Change point detection: segment each sensor's history at shifts in mean or variance."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.analytics.points import MAX_GAP, partition_points_by_block
from plantlog.functions.numbers import has_variation
from plantlog.functions.times import HOUR, slot_number
from plantlog.schemas import DOUBLE, LONG, SENSOR_KEY, SENSORS, TIME, schema_of
from plantlog.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A series is treated as a cumulative counter if it has at least this many increases per decrease.
MIN_INCREASES_PER_DECREASE = 15

_SEGMENT_SCHEMA = schema_of(
    SENSORS,
    start_ts=TIME,
    end_ts=TIME,
    point_count=LONG,
    mean_value=DOUBLE,
    stddev_value=DOUBLE,
    hourly_rate=DOUBLE,
)


def sensor_segments(
    readings: DataFrame,
    resolution: timedelta = timedelta(minutes=10),
    min_slots: int = 5,
    penalty: float = 6.0,
) -> DataFrame:
    """Return one row per stationary segment. Every `start_ts` after a sensor's first is a change point.

    Points are first aggregated into moments per `resolution` slot, so the search input is bounded by
    the time range and detection is independent of sample rate. Segments have at least `min_slots`
    non-empty slots; a higher `penalty` yields fewer segments.

    `level_shift` and `spread_ratio` compare a segment with the previous one, and `change` labels the
    dominant effect. Cumulative counters have no stable level, so they are segmented on `hourly_rate`
    and their `change` is "rate". `hourly_rate` is null for other sensors.
    """

    def segment_sensor(slots: pa.Table) -> pa.Table:
        return _detect_segments(slots.sort_by("start_ts"), min_slots, penalty)

    slots = partition_points_by_block(readings).groupBy(
        *SENSOR_KEY, slot_number(F.col("ts"), resolution).alias("slot")
    )
    moments = slots.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("size"),
        F.when(has_variation("number"), F.avg("number"))
        .otherwise(F.min("number"))
        .alias("mean"),
        F.when(has_variation("number"), F.var_pop("number"))
        .otherwise(0.0)
        .alias("variance"),
    )
    segments = moments.groupBy(*SENSOR_KEY).applyInArrow(
        segment_sensor, _SEGMENT_SCHEMA
    )

    sensor_window = Window.partitionBy(*SENSOR_KEY).orderBy("start_ts")
    stddev = F.col("stddev_value")
    previous_stddev = F.lag("stddev_value").over(sensor_window)
    level_shift = F.col("mean_value") - F.lag("mean_value").over(sensor_window)
    is_level_change = F.abs(level_shift) >= F.abs(stddev - previous_stddev)
    change_type = (
        F.when(F.isnotnull("hourly_rate"), "rate")
        .when(is_level_change, "level")
        .otherwise("spread")
    )
    return segments.select(
        *SENSOR_KEY,
        F.row_number().over(sensor_window).alias("segment_no"),
        *_SEGMENT_SCHEMA.names[len(SENSOR_KEY) :],
        level_shift.alias("level_shift"),
        F.try_divide(stddev, previous_stddev).alias("spread_ratio"),
        F.when(level_shift.isNotNull(), change_type).alias("change"),
    )


def _detect_segments(slots: pa.Table, min_slots: int, penalty: float) -> pa.Table:
    size, mean, variance = (
        slots[name].to_numpy() for name in ("size", "mean", "variance")
    )
    rates = _compute_counter_rates(
        mean, slots["start_ts"].to_numpy(), slots["end_ts"].to_numpy()
    )
    signal_moments = (
        (mean, variance) if rates is None else (rates, np.zeros_like(rates))
    )
    boundaries = _find_segment_boundaries(
        *_suppress_spikes(*signal_moments), min_slots, penalty * np.log(len(mean))
    )

    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    count = np.add.reduceat(size, starts)
    # Subtract each segment's first slot mean so a constant segment has exactly zero variance.
    offsets = mean - np.repeat(mean[starts], lengths)
    mean_offset = np.add.reduceat(size * offsets, starts) / count
    sum_squares = np.add.reduceat(
        size * (variance + np.square(offsets - np.repeat(mean_offset, lengths))), starts
    )
    first_slots = slots.take(starts)
    columns = {
        **{name: first_slots[name] for name in (*SENSOR_KEY, "start_ts")},
        "end_ts": slots["end_ts"].take(boundaries[1:] - 1),
        "point_count": count,
        "mean_value": mean[starts] + mean_offset,
        "stddev_value": np.sqrt(sum_squares / count),
    }
    hourly_rate = (
        pa.nulls(len(starts), pa.float64())
        if rates is None
        else np.add.reduceat(rates, starts) / lengths
    )
    return pa.table({**columns, "hourly_rate": hourly_rate})


def _compute_counter_rates(
    mean: np.ndarray, start_ts: np.ndarray, end_ts: np.ndarray
) -> np.ndarray | None:
    """Return a counter's hourly rate per slot, interpolated over gaps and rollovers, or None for non-counters."""
    deltas = np.diff(mean)
    is_contiguous = start_ts[1:] - end_ts[:-1] <= np.timedelta64(MAX_GAP)
    if np.sum(is_contiguous & (deltas > 0)) < MIN_INCREASES_PER_DECREASE * max(
        np.sum(is_contiguous & (deltas < 0)), 1
    ):
        return None
    hours = np.diff(start_ts + (end_ts - start_ts) / 2) / np.timedelta64(HOUR)
    valid_indices = np.flatnonzero(is_contiguous & (deltas >= 0))
    return np.interp(
        np.arange(len(mean)),
        valid_indices + 1,
        deltas[valid_indices] / hours[valid_indices],
    )


def _suppress_spikes(
    mean: np.ndarray, variance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Smooth slots that deviate over 4x as much as any nearby slot, so isolated spikes aren't change points."""
    rolling_median = np.sort(sliding_window_view(np.pad(mean, 2, "reflect"), 5))[:, 2]
    squared_deviations = sliding_window_view(
        np.pad(np.square(mean - rolling_median) + variance, 4), 9
    )
    neighbour_max = np.maximum(
        squared_deviations[:, :4].max(axis=1), squared_deviations[:, 5:].max(axis=1)
    )
    is_spike = squared_deviations[:, 4] > 16 * neighbour_max
    return np.where(is_spike, rolling_median, mean), np.where(
        is_spike, neighbour_max, variance
    )


def _find_segment_boundaries(
    mean: np.ndarray, variance: np.ndarray, min_slots: int, min_gain: float
) -> np.ndarray:
    """Run binary segmentation under a normal model with unknown mean and variance (Scott and Knott, 1974)."""
    boundaries = [0, len(mean)]
    stack = [(0, len(mean))]
    # Floor the variance based on sensor resolution so a few equal values aren't treated as zero variance.
    steps = np.concatenate([np.abs(np.diff(mean)), np.sqrt(variance)])
    steps = steps[steps > 1e-9 * np.abs(np.concatenate([mean[1:], mean]))]
    variance_floor = np.square(steps.min()) / 12 if len(steps) else np.inf
    while stack and np.isfinite(variance_floor):
        start, end = stack.pop()
        if end - start < 2 * min_slots:
            continue
        prefix_costs = _prefix_costs(
            mean[start:end], variance[start:end], variance_floor
        )
        suffix_costs = _prefix_costs(
            mean[start:end][::-1], variance[start:end][::-1], variance_floor
        )[::-1]
        candidate_splits = np.arange(min_slots, end - start - min_slots + 1)
        gains = (
            prefix_costs[-1]
            - prefix_costs[candidate_splits - 1]
            - suffix_costs[candidate_splits]
        )
        if gains.max() > min_gain:
            best_split = start + candidate_splits[gains.argmax()]
            boundaries.append(best_split)
            stack += [(start, best_split), (best_split, end)]
    return np.sort(boundaries)


def _prefix_costs(
    mean: np.ndarray, variance: np.ndarray, variance_floor: float
) -> np.ndarray:
    """Return twice the negative log-likelihood of each prefix as one segment, up to a constant per slot."""
    offsets = mean - mean[0]
    lengths = np.arange(1, len(mean) + 1)
    pooled_variance = np.cumsum(variance + np.square(offsets)) / lengths - np.square(
        np.cumsum(offsets) / lengths
    )
    return lengths * np.log(np.maximum(pooled_variance, 0) + variance_floor)
