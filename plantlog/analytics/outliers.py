"""Sensor outlier detection with rolling z-scores and sigma-clipped baselines."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from plantlog.analytics.points import partition_points_by_block, sensor_points
from plantlog.schemas import DOUBLE, SENSOR_KEY, SENSORS, TIME, schema_of
from plantlog.scratch import materialize
from plantlog.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Quantized values can fall exactly on the clipping threshold. This tolerance stops rounding errors from removing them.
THRESHOLD_EPSILON = 1e-9

_OUTLIER_SCHEMA = schema_of(
    SENSORS,
    ts=TIME,
    value_numeric=DOUBLE,
    history_count=IntegerType(),
    history_mean=DOUBLE,
    z_score=DOUBLE,
)
_BASELINE_COLUMNS = (
    "point_count",
    "kept_count",
    "rounds",
    "baseline_mean",
    "baseline_stddev",
)


def rolling_outliers(
    readings: DataFrame,
    threshold: float = 4.000001,
    history_points: int = 30,
    history_span: timedelta = timedelta(hours=2),
    min_history: int = 8,
) -> DataFrame:
    """Return points more than `threshold` standard deviations from their sensor's trailing mean.

    The default is just above 4 so that quantized values with a z-score of exactly 4 are not flagged.
    Uses NumPy because Spark's sliding window frames re-aggregate for every row, which is ten times slower here.
    """
    points = partition_points_by_block(
        readings, before=history_span, depth=history_points
    )
    detector = _RollingOutlierDetector(
        threshold, history_points, history_span, min_history
    )
    return points.sortWithinPartitions("block", *SENSOR_KEY, "ts").mapInArrow(
        detector, _OUTLIER_SCHEMA
    )


@dataclass(frozen=True)
class _RollingOutlierDetector:
    """Detects outliers in sorted Arrow batches, buffering the last `history_points` rows between batches."""

    threshold: float
    history_points: int
    history_span: timedelta
    min_history: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history_buffer = []
        for batch in batches:
            points = pa.concat_batches([*history_buffer, batch])
            yield self._outliers(points, first=len(points) - len(batch))
            history_buffer = [points[-self.history_points :]]

    def _outliers(self, points: pa.RecordBatch, first: int) -> pa.RecordBatch:
        ts, values, is_own = (
            np.asarray(points[name]) for name in ("ts", "number", "is_own")
        )
        key_changed = reduce(
            pc.or_,
            (
                pc.not_equal(points[key][1:], points[key][:-1])
                for key in ("block", *SENSOR_KEY)
            ),
        )
        block_start = np.maximum.accumulate(
            np.arange(len(points)) * np.r_[False, key_changed]
        )

        row_idx = first + np.flatnonzero(is_own[first:])
        cutoff_ts = ts[row_idx] - np.timedelta64(self.history_span)
        history_idx = row_idx - np.arange(1, self.history_points + 1)[:, None]
        in_window = (history_idx >= block_start[row_idx]) & (
            ts.take(history_idx, mode="clip") >= cutoff_ts
        )
        history = values.take(history_idx, mode="clip")
        history_count = in_window.sum(axis=0)
        # Subtract the latest history value so that a constant history has a standard deviation of exactly zero.
        offsets = np.where(in_window, history - history[0], 0.0)
        with np.errstate(all="ignore"):
            mean_offset = offsets.sum(axis=0) / history_count
            stddev = np.sqrt(
                np.square((offsets - mean_offset) * in_window).sum(axis=0)
                / (history_count - 1)
            )
            z_score = (values[row_idx] - history[0] - mean_offset) / stddev
        is_outlier = (
            (history_count >= self.min_history)
            & (stddev > 0)
            & (np.abs(z_score) > self.threshold)
        )
        outliers = points.take(row_idx[is_outlier]).select(
            [*SENSOR_KEY, "ts", "number"]
        )
        stats = (history_count.astype(np.int32), history[0] + mean_offset, z_score)
        return pa.record_batch(
            [*outliers.columns, *(stat[is_outlier] for stat in stats)],
            names=_OUTLIER_SCHEMA.names,
        )


def clipped_baselines(
    readings: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterative sigma clipping at `sigmas`.

    `rounds` counts the passes that removed points; points exactly on the threshold are kept. Readings
    are aggregated once into a histogram, which is small because sensor resolution is limited. A sensor's
    remaining values always form an interval, so only its bounds are carried between passes.
    """
    histogram = materialize(
        sensor_points(readings).groupBy(*SENSOR_KEY, "number").count(), "histogram"
    )
    max_deviation = sigmas * (1 + THRESHOLD_EPSILON) * F.col("baseline_stddev")
    low = F.col("baseline_mean") - max_deviation
    high = F.col("baseline_mean") + max_deviation
    has_outliers = (F.col("least") < F.col("greatest")) & (
        (F.col("least") < low) | (F.col("greatest") > high)
    )

    remaining = histogram.withColumn("point_count", F.lit(None).cast("long"))
    finished = []
    for iteration in range(max_passes + 1):
        progress_cols = {
            "rounds": F.lit(iteration),
            "goes_on": has_outliers & F.lit(iteration < max_passes),
        }
        state = materialize(
            _weighted_moments(remaining).withColumns(progress_cols), "bounds"
        )
        finished.append(state.filter("NOT goes_on"))
        bounds = state.filter("goes_on").select(
            *SENSOR_KEY,
            "point_count",
            F.greatest("least", low).alias("low"),
            F.least("greatest", high).alias("high")
        )
        if bounds.isEmpty():
            break
        remaining = histogram.join(bounds, list(SENSOR_KEY)).filter(
            "number BETWEEN low AND high"
        )
    return reduce(DataFrame.unionByName, finished).select(
        *SENSOR_KEY, *_BASELINE_COLUMNS
    )


def _weighted_moments(histogram: DataFrame) -> DataFrame:
    """Compute each sensor's count-weighted mean and standard deviation.

    Spark's numerically stable variance does not support weights, so values with the same count are
    aggregated first and the groups are then pooled.
    """
    size = F.col("size")
    mean = F.col("mean")
    varies = F.min("least") < F.max("greatest")
    group_stats = histogram.groupBy(*SENSOR_KEY, "point_count", "count").agg(
        F.sum("count").alias("size"),
        F.avg("number").alias("mean"),
        F.var_pop("number").alias("variance"),
        F.min("number").alias("least"),
        F.max("number").alias("greatest"),
    )
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    pooled = group_stats.withColumn(
        "centre",
        F.sum(size * mean).over(sensor_window) / F.sum(size).over(sensor_window),
    )
    sum_of_squares = F.sum(size * (F.col("variance") + (mean - F.col("centre")) ** 2))
    return pooled.groupBy(*SENSOR_KEY).agg(
        F.coalesce(F.max("point_count"), F.sum(size)).alias("point_count"),
        F.sum(size).alias("kept_count"),
        F.when(varies, F.max("centre"))
        .otherwise(F.min("least"))
        .alias("baseline_mean"),
        F.when(varies, F.sqrt(sum_of_squares / (F.sum(size) - 1)))
        .when(F.sum(size) > 1, 0.0)
        .alias("baseline_stddev"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
