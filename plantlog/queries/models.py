"""Models trained on the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from plantlog.analytics import models, modes, peers, wear
from plantlog.queries.dataset import Dataset

RECORDING_START = "2024-01-01"
TRAINING_END = "2024-09-01"


def similar_event_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three machines with the most similar behaviour to each machine in an event."""
    data = Dataset(spark, data_dir)
    return peers.similar_runs(data.readings(), data.ledger())


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each speed and load sample to one of the fleet's four operating modes."""
    data = Dataset(spark, data_dir)
    return modes.operating_modes(data.readings(), data.new_folder("modes"))


def bearing_temp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured and predicted bearing temperatures from `TRAINING_END` onward."""
    data = Dataset(spark, data_dir)
    return models.expected_temperatures(
        data.readings(), TRAINING_END, data.new_folder("temperature")
    )


def run_state_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each machine's run state from `TRAINING_END` onward using vibration and bearing temperature."""
    data = Dataset(spark, data_dir)
    return models.inferred_states(
        data.readings(), TRAINING_END, data.new_folder("states")
    )


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-machine anomaly scores for each combination of speed, load, vibration and temperature."""
    data = Dataset(spark, data_dir)
    return models.anomaly_scores(data.readings(), data.new_folder("anomalies"))


def vibration_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's vibration trend, controlling for speed."""
    return wear.vibration_trend(Dataset(spark, data_dir).readings(), RECORDING_START)


def remaining_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each machine's bearing will need service."""
    return wear.service_forecast(Dataset(spark, data_dir).readings())
