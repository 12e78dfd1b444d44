"""Data profiling for a store: sensor metadata, data quality, value ranges, counts and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.analytics.blocks import cumulative_frame
from plantlog.functions.numbers import is_finite, to_finite_number, to_number
from plantlog.operators.selection import METADATA_COLUMNS
from plantlog.schemas import FILE_KEY, MACHINE_KEY, SENSOR_KEY

# Sensors with this unit hold text by design.
TEXT_UNIT = "-"

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8 percent.
SKETCH_BITS = 14


def sensor_dictionary(readings: DataFrame) -> DataFrame:
    """List each distinct parameter name, ID and unit in the fleet with its counts, time range and sensor types."""
    per_logger = readings.groupBy(*METADATA_COLUMNS, *MACHINE_KEY, "sensor_type").agg(
        F.count("*").alias("size"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_logger.groupBy(*METADATA_COLUMNS).agg(
        F.count_distinct(*MACHINE_KEY).alias("machine_count"),
        F.sum("size").alias("reading_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sort_array(F.collect_set("sensor_type")).alias("sensor_types"),
    )


def header_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each parameter ID's name and unit from the most frequent header per day."""
    parameter_key = [*MACHINE_KEY, "parameter_id"]
    header = F.struct("parameter_name", "unit")
    daily_headers = (
        readings.groupBy(*parameter_key, "file_date", "parameter_name", "unit")
        .count()
        .groupBy(*parameter_key, "file_date")
        .agg(F.min_by(header, F.struct(-F.col("count"), header)).alias("header"))
    )
    date_window = Window.partitionBy(*parameter_key).orderBy("file_date")
    versions = (
        daily_headers.withColumn(
            "is_new", ~F.col("header").eqNullSafe(F.lag("header").over(date_window))
        )
        .withColumn(
            "version_no",
            F.count_if("is_new").over(cumulative_frame(date_window)).cast("int"),
        )
        .groupBy(*parameter_key, "version_no", "header")
        .agg(F.min("file_date").alias("valid_from"), F.count("*").alias("day_count"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*parameter_key).orderBy("version_no")
    )
    return versions.select(
        *parameter_key,
        "version_no",
        "header.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "day_count",
    )


def value_quality(readings: DataFrame) -> DataFrame:
    """Count null, finite, non-finite and text values per sensor name, with machine, plant and fleet rollups."""
    group_cols = [*MACHINE_KEY, "parameter_name"]
    number = F.col("number")
    metrics = {
        "reading_count": F.lit(True),
        "null_values": F.isnull("value"),
        "finite_values": is_finite(number),
        "special_values": ~is_finite(number),
        "text_values": F.isnotnull("value") & number.isNull(),
        "null_times": F.isnull("ts"),
    }
    # Pre-aggregate by sensor so that the rollup does not duplicate every reading once per grouping set.
    sensor_counts = (
        readings.withColumn("number", to_number(F.col("value")))
        .groupBy(*group_cols)
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items())
        )
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics]
    grain = F.get(F.lit(["sensor", "machine", "plant"]), F.bit_count(F.grouping_id()))
    subtotals = sensor_counts.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(grain.alias("grain"), *totals)
    # Unlike a grouping set, a global aggregate returns a row even when the store is empty.
    fleet_total = sensor_counts.agg(F.lit("fleet").alias("grain"), *totals)
    return subtotals.unionByName(fleet_total, allowMissingColumns=True).select(
        "grain", *group_cols, *metrics
    )


def daily_inventory(readings: DataFrame) -> DataFrame:
    """Compute counts per machine and file date for reconciling a store before and after a rewrite."""
    return readings.groupBy(*MACHINE_KEY, "file_date").agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("source_file").alias("source_count"),
        F.count_if(F.isnull("ts")).alias("null_times"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("value_chars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def file_inventory(readings: DataFrame) -> DataFrame:
    """Summarize the readings from each converted file. `readings` must still have the `source_zip` column."""
    return readings.groupBy(*FILE_KEY).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("parameter_id").alias("parameter_count"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def sensor_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per plant, parameter and unit, within 0.05 percent rank error."""
    quantiles = F.percentile_approx("number", [0.01, 0.5, 0.99], accuracy=2000)
    return (
        readings.withColumn("number", to_finite_number(F.col("value")))
        .groupBy("plant_code", "parameter_name", "unit")
        .agg(
            F.count("number").alias("number_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p01", "p50", "p99"))
            ),
        )
        .filter(F.col("number_count") > 0)
    )


def store_cardinalities(readings: DataFrame) -> DataFrame:
    """Estimate distinct file and wide-row counts per plant and month; a null `file_month` marks the plant total."""
    wide_row_hash = F.xxhash64("machine_no", "ts")
    monthly_sketches = readings.groupBy(
        "plant_code", F.trunc("file_date", "month").alias("file_month")
    ).agg(
        F.count("*").alias("size"),
        F.hll_sketch_agg(F.xxhash64("source_file"), SKETCH_BITS).alias("files"),
        F.hll_sketch_agg(wide_row_hash, SKETCH_BITS).alias("wide_rows"),
    )
    return monthly_sketches.groupingSets(
        [["plant_code", "file_month"], ["plant_code"]], "plant_code", "file_month"
    ).agg(
        F.sum("size").alias("reading_count"),
        F.hll_sketch_estimate(F.hll_union_agg("files")).alias("approx_files"),
        F.hll_sketch_estimate(F.hll_union_agg("wide_rows")).alias("approx_wide_rows"),
    )


def frequent_error_texts(readings: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each plant's `top_k` most frequent strings logged in place of a numeric measurement.

    Despite its name, `approx_count` is exact: counts are partially aggregated before the shuffle, so no sketch is needed.
    """
    is_error = (
        F.isnotnull("value")
        & (F.col("unit") != TEXT_UNIT)
        & to_finite_number(F.col("value")).isNull()
    )
    error_counts = (
        readings.filter(is_error)
        .groupBy("plant_code", "value")
        .agg(F.count("*").alias("approx_count"))
    )
    totals = error_counts.groupBy("plant_code").agg(
        F.sum("approx_count").alias("text_count")
    )
    rank = F.row_number().over(
        Window.partitionBy("plant_code").orderBy(F.desc("approx_count"), "value")
    )
    top_errors = error_counts.select(
        "plant_code", rank.alias("place"), "value", "approx_count"
    ).filter(F.col("place") <= top_k)
    return top_errors.join(totals, "plant_code")


def sample_per_sensor(
    readings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample `sample_size` raw readings per sensor by taking the rows with the smallest hashes.

    The sample is deterministic for a given input and seed. Each task keeps only its local top
    `sample_size` rows per sensor, so a high-volume sensor is never shuffled in full.
    """
    reading_cols = ["ts", "parameter_id", "value", "source_file"]
    hashed = readings.select(
        *SENSOR_KEY,
        *reading_cols,
        F.xxhash64(F.lit(seed), *SENSOR_KEY, *reading_cols).alias("lot"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*SENSOR_KEY).orderBy("lot", *reading_cols)
    )
    sampled = hashed.select(*SENSOR_KEY, rank.alias("draw_no"), *reading_cols).filter(
        F.col("draw_no") <= sample_size
    )
    return sampled.join(
        readings.groupBy(*SENSOR_KEY).agg(F.count("*").alias("sensor_rows")),
        list(SENSOR_KEY),
    )
