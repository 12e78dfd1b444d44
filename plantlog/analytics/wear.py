"""Estimate bearing wear rates and forecast service dates."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlog.analytics.points import machine_samples, select_timestamped_values
from plantlog.functions.numbers import has_variation
from plantlog.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    slot_number,
    to_seconds,
    wall_clock,
)
from plantlog.schemas import MACHINE_KEY

# Minimum time span, in days, required to fit a trend.
MIN_DAYS = 7

# Above this squared correlation, the effects of time and speed cannot be separated.
MAX_COLLINEARITY = 0.99

# Thresholds at which a bearing is due for service, in mm/s and degrees Celsius.
SERVICE_LIMITS = {"vib_rms": 4.5, "bearing_temp": 90.0}

# Bearing temperatures are normalized to this ambient temperature so that seasonal warming is not mistaken for wear.
STANDARD_AMBIENT = 25.0

# Below this speed, in rpm, a machine is considered stopped.
MIN_RUNNING_SPEED = 100.0

# From most to least urgent.
STATUSES = ("due", "wearing", "stable", "unknown")


def vibration_trend(
    readings: DataFrame, since: str | date, min_samples: int = 30
) -> DataFrame:
    """Fit `vib_rms = intercept + per_day * days + per_rpm * shaft_speed` per machine by least squares.

    Days are measured from `since`; earlier samples come from clock resets and are excluded. The fit
    needs only covariances, so it takes a single aggregation regardless of the sample count.
    """
    samples = machine_samples(
        readings.filter(F.col("ts") >= wall_clock(since)), ["vib_rms", "shaft_speed"]
    )
    per_day, per_rpm = _regression_slopes("vib_rms")
    intercept = (
        F.avg("vib_rms") - per_day * F.avg("days") - per_rpm * F.avg("shaft_speed")
    )
    is_valid_fit = (
        (F.count("*") >= min_samples)
        & (F.max("ts") - F.min("ts") >= F.lit(MIN_DAYS * DAY))
        & _is_well_conditioned()
    )
    fits = (
        samples.withColumn("days", _days_since(since))
        .groupBy(*MACHINE_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            intercept.alias("intercept"),
            per_day.alias("per_day"),
            per_rpm.alias("per_rpm"),
            is_valid_fit.alias("is_sound"),
        )
    )
    return fits.filter("is_sound").drop("is_sound")


def service_forecast(
    readings: DataFrame,
    limits: Mapping[str, float] = SERVICE_LIMITS,
    horizon_days: int = 3650,
    min_hours: int = 8,
) -> DataFrame:
    """Forecast when each machine's vibration or bearing temperature trend will reach its service limit.

    Each `signal` is regressed on time and speed over the machine's running hours, and the most urgent
    signal is returned. `level` is the fitted value at `last_seen` and mean speed. `status` is one of:

    - due: the level has reached the limit;
    - wearing: the slope exceeds two standard errors and the limit is reached within the horizon, after
      `remaining_days`; `earliest_days` and `latest_days` use the slope plus and minus two standard errors;
    - stable: a trend was fitted, but neither of the above applies;
    - unknown: there is too little history to fit a trend.

    Readings more than a day from their `file_date` are treated as clock errors and excluded.
    """
    level = F.col("level")
    limit = F.col("service_limit")
    per_day = F.col("per_day")
    margin = 2 * F.col("slope_error")
    is_wearing = (per_day > margin) & (limit - level <= per_day * horizon_days)
    status = (
        F.when(level >= limit, "due")
        .when(is_wearing, "wearing")
        .when(per_day.isNotNull(), "stable")
    )

    def days_to_limit(slope: Column) -> Column:
        return F.when(level >= limit, 0.0).when(is_wearing, (limit - level) / slope)

    forecasts = _fit_trends(_running_hours(readings, limits), min_hours).withColumns(
        {
            "status": status.otherwise("unknown"),
            "remaining_days": days_to_limit(per_day),
            "earliest_days": days_to_limit(per_day + margin),
            "latest_days": days_to_limit(per_day - margin),
            "service_date": F.date_add(
                F.col("last_seen").cast("date"),
                F.ceil(days_to_limit(per_day)).cast("int"),
            ),
        }
    )
    urgency = F.array_position(F.lit(list(STATUSES)), F.col("status"))
    urgency_window = Window.partitionBy(*MACHINE_KEY).orderBy(
        urgency, "service_date", F.desc(level / limit), "signal"
    )
    ranked = forecasts.withColumn("place", F.row_number().over(urgency_window))
    return ranked.filter(F.col("place") == 1).drop("place", "slope_error")


def _hourly_medians(readings: DataFrame, parameter_names: Sequence[str]) -> DataFrame:
    """Compute hourly medians of per-minute means, so that spikes and the sample rate do not bias the fit.

    Pre-aggregating by minute limits each median to sixty values.
    """
    name, ts = F.col("parameter_name"), F.col("ts")
    is_valid_ts = F.abs(F.date_diff(ts.cast("date"), "file_date")) <= 1
    means = (
        F.avg(F.when(name == sensor, F.col("number"))).alias(sensor)
        for sensor in parameter_names
    )
    return (
        select_timestamped_values(
            readings.filter(is_valid_ts & name.isin(*parameter_names))
        )
        .groupBy(*MACHINE_KEY, slot_number(ts, MINUTE).alias("minute"))
        .agg(F.max(ts).alias("ts"), *means)
        .groupBy(*MACHINE_KEY, slot_number(ts, HOUR).alias("hour"))
        .agg(
            F.max(ts).alias("ts"),
            *(F.median(sensor).alias(sensor) for sensor in parameter_names)
        )
    )


def _running_hours(readings: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Build the regression input, with one row per machine, signal and hour."""
    hourly = _hourly_medians(readings, [*limits, "shaft_speed", "ambient_temp"])
    if "bearing_temp" in limits:
        ambient_offset = F.coalesce(
            F.col("ambient_temp") - STANDARD_AMBIENT, F.lit(0.0)
        )
        hourly = hourly.withColumn(
            "bearing_temp", F.col("bearing_temp") - ambient_offset
        )
    signals = (
        F.struct(
            F.lit(name).alias("signal"),
            F.lit(float(limit)).alias("service_limit"),
            F.col(name).alias("number"),
        )
        for name, limit in limits.items()
    )
    unpivoted = hourly.select(
        *MACHINE_KEY, "ts", "shaft_speed", F.inline(F.array(*signals))
    ).filter(F.isnotnull("number"))
    # Null out non-running hours instead of dropping them, so that a machine that never ran is still reported.
    is_running = F.col("shaft_speed") >= MIN_RUNNING_SPEED
    regression_cols = {
        "days": _days_since("2000-01-01"),
        "shaft_speed": F.col("shaft_speed"),
        "number": F.col("number"),
    }
    return unpivoted.withColumns(
        {name: F.when(is_running, value) for name, value in regression_cols.items()}
    )


def _fit_trends(hourly: DataFrame, min_hours: int) -> DataFrame:
    """Regress each signal on time and speed, or on time alone if speed is constant or collinear with time."""
    hour_count = F.count("number")
    var_days = F.var_pop("days")
    joint_per_day, joint_per_rpm = _regression_slopes("number")
    per_day = F.when(_is_well_conditioned(), joint_per_day).otherwise(
        F.try_divide(F.covar_pop("days", "number"), var_days)
    )
    per_rpm = F.when(_is_well_conditioned(), joint_per_rpm).otherwise(0.0)
    explained_var = per_day * F.covar_pop("days", "number") + per_rpm * F.covar_pop(
        "shaft_speed", "number"
    )
    shared_var = F.try_divide(
        F.pow(F.covar_pop("days", "shaft_speed"), 2), F.var_pop("shaft_speed")
    )
    residual_var_days = var_days - F.when(_is_well_conditioned(), shared_var).otherwise(
        0.0
    )
    slope_var = F.try_divide(
        F.greatest(F.var_pop("number") - explained_var, F.lit(0.0)),
        (hour_count - 3) * residual_var_days,
    )
    trend = F.when(
        (hour_count >= min_hours) & (F.max("days") - F.min("days") >= MIN_DAYS), per_day
    )
    days_from_mean = F.max(_days_since("2000-01-01")) - F.avg("days")
    return hourly.groupBy(*MACHINE_KEY, "signal", "service_limit").agg(
        hour_count.alias("running_hours"),
        F.max("ts").alias("last_seen"),
        (F.avg("number") + F.coalesce(trend * days_from_mean, F.lit(0.0))).alias(
            "level"
        ),
        trend.alias("per_day"),
        F.sqrt(slope_var).alias("slope_error"),
    )


def _days_since(since: str | date) -> Column:
    return to_seconds(F.col("ts") - wall_clock(since)) / DAY.total_seconds()


def _is_well_conditioned() -> Column:
    covariance = F.covar_pop("days", "shaft_speed")
    return has_variation("shaft_speed") & (
        covariance * covariance
        < MAX_COLLINEARITY * F.var_pop("days") * F.var_pop("shaft_speed")
    )


def _regression_slopes(target_col: str) -> tuple[Column, Column]:
    """Return aggregate expressions that solve the normal equations for the `days` and `shaft_speed` coefficients."""
    var_days = F.var_pop("days")
    var_speed = F.var_pop("shaft_speed")
    cov_days_speed = F.covar_pop("days", "shaft_speed")
    cov_days_target = F.covar_pop("days", target_col)
    cov_speed_target = F.covar_pop("shaft_speed", target_col)
    determinant = var_days * var_speed - cov_days_speed * cov_days_speed
    return (
        F.try_divide(
            cov_days_target * var_speed - cov_speed_target * cov_days_speed, determinant
        ),
        F.try_divide(
            cov_speed_target * var_days - cov_days_target * cov_days_speed, determinant
        ),
    )
