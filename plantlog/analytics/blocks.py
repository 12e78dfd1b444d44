"""Partition time series into blocks so window functions don't sort an entire series in one task.

A block is a fixed six-hour interval. Skewed blocks, where a machine's sample rate produces too many
rows, are split into parts. Context from outside a block is either replicated into it
(`assign_time_blocks`) or added afterwards from each block's boundary rows (`with_previous_timestamp`).
Blocks only affect partitioning, never the results.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantlog.functions.times import slot_number
from plantlog.operators.crowding import find_skewed_periods, split_by_time
from plantlog.schemas import MACHINE_KEY

BLOCK = timedelta(hours=6)

# Blocks that exceed this row count for one machine are split into parts of roughly this size.
ROWS_PER_BLOCK = 200_000

ZERO_DURATION = timedelta(0)

_MACHINE_BLOCK_KEYS = [*MACHINE_KEY, "block"]


def assign_time_blocks(
    df: DataFrame,
    series_keys: Sequence[str],
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
    depth: int = 1,
) -> DataFrame:
    """Assign each (`series_keys`, `ts`, `number`) row a `block` sized for one task. Block ids increase with time.

    Neighbouring values are replicated into each block so every row can access the nearest `depth`
    values of its series within `before` and `after`. Filter on `is_own` afterwards to drop the replicas.
    """
    block_rows = _explode_to_overlapping_blocks(
        df.select(*series_keys, "ts", "number"), before, after
    )
    skewed_blocks = find_skewed_periods(block_rows, _MACHINE_BLOCK_KEYS, ROWS_PER_BLOCK)
    if skewed_blocks.isEmpty():
        return block_rows

    # Splitting by time can't separate rows with the same timestamp (a stuck clock), so pre-aggregate them.
    split_rows = split_by_time(
        block_rows, skewed_blocks, _MACHINE_BLOCK_KEYS, ROWS_PER_BLOCK
    )
    by_timestamp = split_rows.groupBy(
        *series_keys, "block", "part", "parts", "ts", "is_own"
    )
    parts = points = by_timestamp.agg(F.max("number").alias("number"))
    for overlap, step in ((before, 1), (after, -1)):
        if overlap:
            parts = parts.unionByName(
                _replicate_boundary_points(points, series_keys, depth, step)
            )
    unsplit_rows = block_rows.join(
        skewed_blocks, _MACHINE_BLOCK_KEYS, "left_anti"
    ).withColumn("part", F.lit(0))
    block_id = F.shiftleft("block", 32) + F.col("part")
    return (
        unsplit_rows.unionByName(parts.drop("parts"))
        .withColumn("block", block_id)
        .select(block_rows.columns)
    )


def block_window(series_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("block", *series_keys).orderBy("ts")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def max_per_timestamp(block_rows: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the row with the largest `number`.

    The result is partitioned and sorted for `block_window`, so later windows need no extra shuffle or sort.
    """
    next_ts = F.lead("ts").over(block_window(series_keys).orderBy("ts", "number"))
    return (
        block_rows.withColumn("next_ts", next_ts)
        .filter("next_ts IS DISTINCT FROM ts")
        .drop("next_ts")
    )


def with_previous_timestamp(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return each distinct `ts` of a series except the first, with its `previous_ts` regardless of gap size."""
    blocks = (
        assign_time_blocks(df.withColumn("number", F.lit(0)), series_keys)
        .select(*series_keys, "block", "ts")
        .distinct()
    )
    within_block = blocks.select(
        *series_keys,
        "ts",
        F.lag("ts").over(block_window(series_keys)).alias("previous_ts"),
    )
    block_bounds = blocks.groupBy(*series_keys, "block").agg(
        F.min("ts").alias("ts"), F.max("ts").alias("last_ts")
    )
    previous_block_end = F.lag("last_ts").over(
        Window.partitionBy(*series_keys).orderBy("block")
    )
    across_blocks = block_bounds.select(
        *series_keys, "ts", previous_block_end.alias("previous_ts")
    )
    return within_block.unionByName(across_blocks).filter(F.isnotnull("previous_ts"))


def _explode_to_overlapping_blocks(
    df: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    ts = F.col("ts")
    if not before and not after:
        return df.withColumns({"block": slot_number(ts, BLOCK), "is_own": F.lit(True)})
    block_ids = F.sequence(
        slot_number(ts - F.lit(after), BLOCK), slot_number(ts + F.lit(before), BLOCK)
    )
    return df.withColumn("block", F.explode(block_ids)).withColumn(
        "is_own", F.col("block") == slot_number(ts, BLOCK)
    )


def _replicate_boundary_points(
    points: DataFrame, series_keys: Sequence[str], depth: int, step: int
) -> DataFrame:
    """Return replicas of the `depth` values preceding (`step` 1) or following (`step` -1) each part.

    Only values at a part boundary are candidates. Each is propagated to successive parts until
    `depth` closer values supersede it.
    """
    forward_order, reverse_order = (
        (F.asc("ts"), F.desc("ts")) if step > 0 else (F.desc("ts"), F.asc("ts"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*series_keys, "block", "part").orderBy(reverse_order)
    )
    boundary_points = (
        points.filter(F.isnotnull("number"))
        .withColumn("place", rank)
        .filter(F.col("place") <= depth)
    )

    superseding_part = F.lead("part", depth).over(
        Window.partitionBy(*series_keys, "block").orderBy(forward_order)
    )
    final_part = F.col("parts") - 1 if step > 0 else F.lit(0)
    to_replicate = boundary_points.withColumn(
        "farthest", F.coalesce(superseding_part, final_part)
    ).filter("farthest != part")
    replicas = to_replicate.withColumn(
        "part", F.explode(F.sequence(F.col("part") + step, "farthest"))
    )
    return replicas.withColumn("is_own", F.lit(False)).select(points.columns)
