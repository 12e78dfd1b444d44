"""Pairwise correlations between the sensors of each machine.

A self-join on timestamp would emit every sensor pair at every timestamp. Instead, each machine's
timestamps are hashed into buckets of bounded size, a task reduces each bucket to partial moments
per pair, and Spark merges the moments (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plantlog.analytics.points import sensor_points
from plantlog.operators.lookups import materialize_for_join
from plantlog.schemas import MACHINE_KEY
from plantlog.session import pickle_module_by_value

pickle_module_by_value(__name__)

POINTS_PER_PART = 250_000
TIMES_PER_MATRIX = 4096

SENSOR_PAIR_KEYS = (*MACHINE_KEY, "name_a", "unit_a", "name_b", "unit_b")
_MOMENT_COLUMNS = (
    "size",
    "products",
    *(f"{stat}_{side}" for side in "ab" for stat in ("mean", "squares", "low", "high")),
)
_MOMENTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(SENSOR_PAIR_KEYS, pa.string()),
        **dict.fromkeys(_MOMENT_COLUMNS, pa.float64()),
    }
)


def sensor_correlations(
    readings: DataFrame, min_shared: int = 10, points_per_part: int = POINTS_PER_PART
) -> DataFrame:
    """Compute the Pearson correlation for each pair of a machine's sensors over their shared timestamps.

    The correlation is null if either sensor is constant over those timestamps.
    """
    bucket_counts = readings.groupBy(*MACHINE_KEY).agg(
        F.ceil(F.count("*") / points_per_part).alias("parts")
    )
    points = sensor_points(readings).join(
        materialize_for_join(bucket_counts), list(MACHINE_KEY)
    )
    bucketed_points = points.withColumn("part", F.pmod(F.xxhash64("ts"), "parts"))
    partial_moments = bucketed_points.groupBy(*MACHINE_KEY, "part").applyInArrow(
        _compute_partial_moments, from_arrow_schema(_MOMENTS_SCHEMA)
    )

    sample_size = F.col("size")
    pair_window = Window.partitionBy(*SENSOR_PAIR_KEYS)
    moments_with_shifts = partial_moments.withColumns(
        {
            f"shift_{side}": F.col(mean_col)
            - F.sum(sample_size * F.col(mean_col)).over(pair_window)
            / F.sum(sample_size).over(pair_window)
            for side, mean_col in (("a", "mean_a"), ("b", "mean_b"))
        }
    )

    def merge_moments(moment_col: str, left_side: str, right_side: str) -> Column:
        return F.sum(
            F.col(moment_col)
            + sample_size * F.col(f"shift_{left_side}") * F.col(f"shift_{right_side}")
        )

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    denominator = F.sqrt(merge_moments("squares_a", "a", "a")) * F.sqrt(
        merge_moments("squares_b", "b", "b")
    )
    correlation = F.when(
        both_vary, F.try_divide(merge_moments("products", "a", "b"), denominator)
    )
    pair_correlations = moments_with_shifts.groupBy(*SENSOR_PAIR_KEYS).agg(
        F.sum(sample_size).cast("long").alias("shared_count"),
        correlation.alias("correlation"),
    )
    return pair_correlations.where(F.col("shared_count") >= min_shared)


def _compute_partial_moments(points: pa.Table) -> pa.Table:
    names, units = (
        points[column].combine_chunks().dictionary_encode()
        for column in ("parameter_name", "unit")
    )
    sensor_codes = _ordinal_encode(names) * len(units.dictionary) + _ordinal_encode(
        units
    )
    _, first_row_indices, sensor_indices = np.unique(
        sensor_codes, return_index=True, return_inverse=True
    )
    _, time_indices = np.unique(points["ts"].to_numpy(), return_inverse=True)

    moment_blocks = [np.empty((2 + len(_MOMENT_COLUMNS), 0))]
    for batch_sensors, matrix in _iter_sensor_matrices(
        time_indices, sensor_indices, points["number"].to_numpy()
    ):
        for column in range(len(batch_sensors) - 1):
            paired_columns, moments = _compute_pairwise_moments(matrix, column)
            moment_blocks.append(
                np.vstack(
                    [
                        np.full(len(paired_columns), batch_sensors[column]),
                        batch_sensors[paired_columns],
                        *moments,
                    ]
                )
            )
    sensor_indices_a, sensor_indices_b, *moments = np.hstack(moment_blocks)
    rows_a, rows_b = (
        points.take(first_row_indices[indices.astype(int)])
        for indices in (sensor_indices_a, sensor_indices_b)
    )
    key_columns = [
        rows_a["plant_code"],
        rows_a["machine_no"],
        rows_a["parameter_name"],
        rows_a["unit"],
        rows_b["parameter_name"],
        rows_b["unit"],
    ]
    return pa.table([*key_columns, *moments], schema=_MOMENTS_SCHEMA)


def _ordinal_encode(strings: pa.DictionaryArray) -> np.ndarray:
    """Encode strings as integers that preserve their sort order."""
    _, ranks = np.unique(
        strings.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
    )
    return ranks[strings.indices.to_numpy()]


def _iter_sensor_matrices(
    times: np.ndarray, sensors: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (sensor index per column, time-by-sensor matrix) for each batch of timestamps, with NaN for missing values."""
    batch_ids, row_indices = np.divmod(times, TIMES_PER_MATRIX)
    for batch_id in range(batch_ids.max() + 1):
        batch_mask = batch_ids == batch_id
        batch_sensors, column_indices = np.unique(
            sensors[batch_mask], return_inverse=True
        )
        matrix = np.full(
            (row_indices[batch_mask].max() + 1, len(batch_sensors)), np.nan
        )
        matrix[row_indices[batch_mask], column_indices] = values[batch_mask]
        yield batch_sensors, matrix


def _compute_pairwise_moments(
    matrix: np.ndarray, column: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute moments between `column` and each later column that shares a timestamp with it.

    Each pair is mean-centred over its shared timestamps, so outliers at other timestamps do not reduce precision.
    """
    observed_rows = matrix[~np.isnan(matrix[:, column]), column:]
    paired_offsets = 1 + np.flatnonzero(~np.isnan(observed_rows[:, 1:]).all(axis=0))
    values_b = observed_rows[:, paired_offsets]
    values_a = np.where(np.isnan(values_b), np.nan, observed_rows[:, :1])
    sample_size = np.count_nonzero(~np.isnan(values_b), axis=0)
    sensor_stats, centred = [], []
    for values in (values_a, values_b):
        mean = np.nansum(values, axis=0) / sample_size
        centred.append(np.where(np.isnan(values), 0.0, values - mean))
        sensor_stats += [
            mean,
            np.square(centred[-1]).sum(axis=0),
            np.fmin.reduce(values),
            np.fmax.reduce(values),
        ]
    return column + paired_offsets, [
        sample_size,
        (centred[0] * centred[1]).sum(axis=0),
        *sensor_stats,
    ]
