"""Models of normal machine behaviour. Each job saves its model to an output directory and scores with the saved model."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.analytics.episodes import RUN_STATES
from plantlog.analytics.points import pivot_machine_points, machine_samples
from plantlog.functions.numbers import has_variation
from plantlog.functions.times import wall_clock
from plantlog.schemas import MACHINE_KEY
from plantlog.scratch import materialize
from plantlog.sources.outputs import write_table

TEMPERATURE_FEATURES = ("shaft_speed", "motor_load", "ambient_temp")
STATE_FEATURES = ("vib_rms", "bearing_temp")
ANOMALY_FEATURES = ("shaft_speed", "motor_load", "vib_rms", "bearing_temp")


def fit_temperature_model(samples: DataFrame, model_path: str) -> None:
    """Fit and save a linear regression of `bearing_temp` on speed, load and ambient temperature."""
    regression = LinearRegression(
        labelCol="bearing_temp", predictionCol="predicted_temp"
    )
    regression.fit(_with_features(samples)).save(model_path)


def predict_temperature(samples: DataFrame, model_path: str) -> DataFrame:
    return (
        LinearRegressionModel.load(model_path)
        .transform(_with_features(samples))
        .drop("features")
    )


def expected_temperatures(
    readings: DataFrame, split_at: str | date, output_dir: str
) -> DataFrame:
    """Train on samples before `split_at` and return the remaining test samples with `predicted_temp`.

    Writes the `model` and its test-set `errors` to `output_dir`. If the training set is empty, no
    model is saved and the result is empty.
    """
    samples = materialize(
        machine_samples(readings, [*TEMPERATURE_FEATURES, "bearing_temp"]), "samples"
    )
    train_df, test_df = _train_test_split(samples, split_at)
    columns = [*MACHINE_KEY, "ts", "bearing_temp", "predicted_temp"]
    if train_df.isEmpty():
        return train_df.withColumn("predicted_temp", F.col("bearing_temp")).select(
            columns
        )
    fit_temperature_model(train_df, f"{output_dir}/model")
    predictions = predict_temperature(test_df, f"{output_dir}/model").select(columns)
    residual = F.col("bearing_temp") - F.col("predicted_temp")
    metrics = predictions.agg(
        F.count("*").alias("sample_count"),
        F.sqrt(F.avg(residual * residual)).alias("root_mean_squared_error"),
        F.avg(F.abs(residual)).alias("mean_absolute_error"),
        F.avg(residual).alias("mean_error"),
    )
    write_table(metrics, f"{output_dir}/errors")
    return predictions


def state_samples(readings: DataFrame) -> DataFrame:
    """Return vibration and bearing temperature per machine and timestamp, with `logged_state` if unambiguous."""
    states = F.lit(list(RUN_STATES))
    is_state = (F.col("parameter_name") == "run_state") & F.col("value").isin(
        *RUN_STATES
    )
    state_code = F.when(is_state, F.array_position(states, F.col("value")).cast("int"))
    logged_state = F.when(
        F.min(state_code) == F.max(state_code), F.element_at(states, F.min(state_code))
    ).alias("logged_state")
    points = pivot_machine_points(
        readings, [*STATE_FEATURES, "run_state"], logged_state
    )
    return points.drop("run_state").dropna(subset=list(STATE_FEATURES))


def fit_state_model(labelled_samples: DataFrame, model_path: str) -> None:
    """Fit and save a nearest-centroid classifier: one centroid per state, plus a null-state row for feature scaling."""
    means = (F.avg(name).alias(name) for name in STATE_FEATURES)
    stddevs = (
        F.when(has_variation(name), F.stddev_pop(name)).alias(f"{name}_spread")
        for name in STATE_FEATURES
    )
    write_table(
        labelled_samples.rollup("logged_state").agg(*means, *stddevs), model_path
    )


def predict_state(samples: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_state`. Return no rows if the model's training set was empty."""
    model = {
        row.logged_state: row
        for row in samples.sparkSession.read.parquet(model_path).take(
            len(RUN_STATES) + 1
        )
    }
    global_stats = model.pop(None, None)
    if not model:
        return samples.withColumn("predicted_state", F.lit(None).cast("string")).limit(
            0
        )
    stddevs = {
        name: global_stats[f"{name}_spread"]
        for name in STATE_FEATURES
        if global_stats[f"{name}_spread"]
    }

    def score_state(state: str) -> Column:
        offsets = (
            (F.col(name) - model[state][name]) / stddev
            for name, stddev in stddevs.items()
        )
        return F.struct(
            sum((offset * offset for offset in offsets), F.lit(0.0)),
            F.lit(state).alias("state"),
        )

    return samples.withColumn(
        "predicted_state", F.array_min(F.array(*map(score_state, model)))["state"]
    )


def inferred_states(
    readings: DataFrame, split_at: str | date, output_dir: str
) -> DataFrame:
    """Train on labelled samples before `split_at` and return all samples from then on with `predicted_state`.

    Writes the `model` and the `confusion` matrix of logged versus predicted states to `output_dir`.
    """
    train_df, test_df = _train_test_split(
        materialize(state_samples(readings), "samples"), split_at
    )
    fit_state_model(train_df.filter(F.isnotnull("logged_state")), f"{output_dir}/model")
    predictions = predict_state(test_df, f"{output_dir}/model").select(
        *MACHINE_KEY, "ts", "logged_state", "predicted_state"
    )
    confusion_matrix = predictions.groupBy("logged_state", "predicted_state").agg(
        F.count("*").alias("sample_count")
    )
    write_table(confusion_matrix, f"{output_dir}/confusion")
    return predictions


def anomaly_scores(
    readings: DataFrame,
    output_dir: str,
    features: Sequence[str] = ANOMALY_FEATURES,
    min_samples: int = 30,
    ridge: float = 0.001,
) -> DataFrame:
    """Score each sample by its squared Mahalanobis distance from its machine's mean.

    Writes a per-machine `model`: `means`, `deviations`, the correlation `matrix` with `ridge` added
    to its diagonal, and its `inverse`. Both matrices are stored in row-major order.
    """
    samples = materialize(machine_samples(readings, features), "samples")
    n_features = len(features)
    stddevs = {
        name: F.when(has_variation(name), F.stddev_pop(name)).otherwise(0.0)
        for name in features
    }

    def compute_correlation(feature_a: str, feature_b: str) -> Column:
        correlation = F.try_divide(
            F.covar_pop(*sorted((feature_a, feature_b))),
            stddevs[feature_a] * stddevs[feature_b],
        )
        return F.coalesce(correlation, F.lit(0.0)) + (
            ridge if feature_a == feature_b else 0.0
        )

    @F.arrow_udf("array<double>")
    def invert(matrices: pa.Array) -> pa.Array:
        inverses = np.linalg.inv(
            matrices.flatten().to_numpy().reshape(-1, n_features, n_features)
        )
        return pa.array(
            list(inverses.reshape(-1, n_features * n_features)), pa.list_(pa.float64())
        )

    machine_stats = samples.groupBy(*MACHINE_KEY).agg(
        F.count("*").alias("sample_count"),
        F.array(*map(F.avg, features)).alias("means"),
        F.array(*stddevs.values()).alias("deviations"),
        F.array(
            *(
                compute_correlation(feature_a, feature_b)
                for feature_a in features
                for feature_b in features
            )
        ).alias("matrix"),
    )
    machine_stats = machine_stats.filter(
        F.col("sample_count") >= min_samples
    ).withColumn("inverse", invert("matrix"))
    model = write_table(machine_stats, f"{output_dir}/model")

    z_scores = {
        f"z_{index}": F.coalesce(
            F.try_divide(
                F.col(name) - F.col("means")[index], F.col("deviations")[index]
            ),
            F.lit(0.0),
        )
        for index, name in enumerate(features)
    }
    score_expr = " + ".join(
        f"z_{a} * inverse[{a * n_features + b}] * z_{b}"
        for a in range(n_features)
        for b in range(n_features)
    )
    standardized = samples.join(model, list(MACHINE_KEY)).withColumns(z_scores)
    return standardized.select(
        *MACHINE_KEY, "ts", F.expr(score_expr).alias("anomaly_score"), "sample_count"
    )


def _with_features(samples: DataFrame) -> DataFrame:
    return samples.withColumn(
        "features", array_to_vector(F.array(*TEMPERATURE_FEATURES))
    )


def _train_test_split(
    samples: DataFrame, split_at: str | date
) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("ts") < wall_clock(split_at)
    return samples.filter(is_train), samples.filter(~is_train)
