"""Gaps-and-islands detection: find runs of consecutive points per block, then merge them across blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantlog.analytics.blocks import preceding_frame, block_window, cumulative_frame
from plantlog.analytics.points import MAX_GAP


def find_runs(
    points: DataFrame,
    series_key: Sequence[str],
    label: Column,
    *,
    opens: Column | None = None,
    peak: Column | None = None,
    min_points: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive points that share a `label` and are at most `MAX_GAP` apart.

    `points` must already be assigned to time blocks. A run starts at its first point where `opens` is true.
    Each output row has the series key, `label`, `first_ts`, `last_ts`, `point_count` and the maximum `peak`.
    With the default `min_points` it also has `following`, a struct of the next point's `ts` and `label`.
    """
    window = block_window(series_key)
    labelled = points.select(
        *series_key,
        "block",
        "ts",
        label.alias("label"),
        (F.col("ts") if opens is None else F.when(opens, F.col("ts"))).alias(
            "opens_at"
        ),
        (F.lit(0) if peak is None else peak).alias("peak"),
    )
    flagged = labelled.withColumns(
        {
            "continues": _continues_run("ts", "ts", window),
            "stands_alone": (F.lag("label").over(window) != F.col("label"))
            & (F.lead("label").over(window) != F.col("label")),
        }
    )
    if min_points > 1:
        flagged = flagged.filter("stands_alone IS NOT TRUE")
    partial_runs = (
        flagged.withColumn("piece_ts", _run_start("ts", window))
        .withColumn(
            "is_open",
            F.max("opens_at").over(cumulative_frame(window)) >= F.col("piece_ts"),
        )
        .groupBy(*series_key, "block", "piece_ts", "label")
        .agg(
            F.min("opens_at").alias("opens_at"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("size"),
            F.count_if("is_open").alias("open_size"),
            F.max("peak").alias("peak"),
        )
    )
    runs = _merge_partial_runs(partial_runs, series_key, min_points).filter(
        F.col("point_count") >= min_points
    )
    return runs if min_points == 1 else runs.drop("following")


def _merge_partial_runs(
    partial_runs: DataFrame, series_key: Sequence[str], min_points: int
) -> DataFrame:
    """Merge runs that were split at block boundaries.

    Only a block's first and last partial runs can cross a boundary, so only those are shuffled into
    a single window partition per series (null `lane`).
    """
    first_point = F.struct(F.col("piece_ts").alias("ts"), "label")
    per_block_window = Window.partitionBy("block", *series_key).orderBy("piece_ts")
    merge_window = Window.partitionBy(*series_key, "lane").orderBy("piece_ts")
    already_started = F.max("opens_at").over(preceding_frame(merge_window)) >= F.col(
        "run_ts"
    )
    return (
        partial_runs.withColumns(
            {
                "is_first": F.row_number().over(per_block_window) == 1,
                "following": F.lead(first_point).over(per_block_window),
            }
        )
        .withColumn(
            "lane",
            F.when(~F.col("is_first") & F.isnotnull("following"), F.col("block")),
        )
        .filter(F.isnull("lane") | (F.col("open_size") >= min_points))
        .withColumns(
            {
                "continues": F.col("is_first")
                & _continues_run("piece_ts", "last_ts", merge_window),
                "following": F.coalesce(
                    "following", F.lead(first_point).over(merge_window)
                ),
            }
        )
        .withColumn("run_ts", _run_start("piece_ts", merge_window))
        .withColumn(
            "counted",
            F.when(already_started, F.col("size")).otherwise(F.col("open_size")),
        )
        .groupBy(*series_key, "lane", "run_ts", "label")
        .agg(
            F.min("opens_at").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("counted").alias("point_count"),
            F.max("peak").alias("peak"),
            F.max_by("following", "piece_ts").alias("following"),
        )
        .drop("lane", "run_ts")
    )


def _continues_run(start_col: str, end_col: str, window: WindowSpec) -> Column:
    within_max_gap = F.col(start_col) - F.lag(end_col).over(window) <= F.lit(MAX_GAP)
    return F.col("label").eqNullSafe(F.lag("label").over(window)) & within_max_gap


def _run_start(start_col: str, window: WindowSpec) -> Column:
    return F.max(F.when(~F.col("continues"), F.col(start_col))).over(
        cumulative_frame(window)
    )
