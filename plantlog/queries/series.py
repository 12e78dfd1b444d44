"""Time-series analysis of the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from plantlog.analytics import (
    change_points,
    correlations,
    episodes,
    event_stats,
    outliers,
    resampling,
)
from plantlog.queries.dataset import Dataset


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three times a logger's typical sampling interval."""
    return episodes.sampling_gaps(Dataset(spark, data_dir).readings())


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported the same non-zero value for at least six consecutive samples."""
    return episodes.stuck_sensors(Dataset(spark, data_dir).readings())


def run_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's stop, idle and run intervals."""
    return episodes.run_state_intervals(Dataset(spark, data_dir).readings())


def machine_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily running, idle and stopped time and start count, for scheduling service."""
    return episodes.daily_utilization(Dataset(spark, data_dir).readings())


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals that start when a bearing exceeds 80 degrees and end when it falls below 75."""
    data = Dataset(spark, data_dir)
    return episodes.temperature_excursions(data.readings(), data.windows())


def event_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor per event, with its baseline from the preceding hour."""
    data = Dataset(spark, data_dir)
    return event_stats.sensor_summary(data.readings(), data.windows())


def event_fleet_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's typical curve and envelope per sensor and event."""
    data = Dataset(spark, data_dir)
    return event_stats.fleet_curves(data.readings(), data.windows())


def top_vibration_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five machines by vibration in each event's data."""
    data = Dataset(spark, data_dir)
    return event_stats.top_machines(data.readings(), data.ledger())


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all sensors to a common ten-minute grid using forward fill."""
    return resampling.resample(Dataset(spark, data_dir).readings())


def time_weighted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages, weighting each value by its duration."""
    return resampling.time_weighted_averages(Dataset(spark, data_dir).readings())


def align_sensors_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each vibration sample to its machine's latest speed and bearing temperature."""
    ts_col_by_sensor = {"shaft_speed": "speed_ts", "bearing_temp": "temp_ts"}
    return resampling.align_asof(
        Dataset(spark, data_dir).readings(), "vib_rms", ts_col_by_sensor
    )


def interpolate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing or malformed samples from their neighbours in time."""
    return resampling.interpolate_missing(Dataset(spark, data_dir).readings())


def daily_energy_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's logged energy use per day, accounting for meter rollover."""
    return resampling.daily_meter_use(Dataset(spark, data_dir).readings())


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to a rolling window of each sensor's recent samples."""
    return outliers.rolling_outliers(Dataset(spark, data_dir).readings())


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread, excluding outliers."""
    return outliers.clipped_baselines(Dataset(spark, data_dir).readings())


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the sensors of each machine."""
    return correlations.sensor_correlations(Dataset(spark, data_dir).readings())


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's time series at change points in level or spread."""
    return change_points.sensor_segments(Dataset(spark, data_dir).readings())
