"""Earliest-deadline-first scheduling of unit-length jobs, without iterating over the slots.

Jobs are ranked by priority. The set of slots used by the top k jobs depends neither on the other jobs
nor on their relative order: a slot is used whenever one of them is pending. Running sums of releases and
slots can therefore allocate the slots to bands of ranks. Each band is split recursively until it holds
one job and one slot. For n jobs this takes O(n log n) work, in window partitions of bounded size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlog.llm.corpus import materialize_table
from plantlog.llm.ordering import ROWS_PER_STRETCH, exclusive_running_sum

PARTS_PER_BAND = 16

# Split point p represents the first p parts (sub-bands) of a band.
_SPLIT_POINTS = range(1, PARTS_PER_BAND)


def assign_slots_by_deadline(jobs: DataFrame, tiebreaker: str) -> DataFrame:
    """Add a `slot` column, assigning each slot from 0 to the pending job with the smallest (deadline, `tiebreaker`).

    That pair must be unique. A job is pending from its `release` slot onward. No slot may be idle, so at
    least t jobs must be released before slot t.
    """
    ranked_jobs = materialize_table(
        _with_global_rank(jobs, ["deadline", tiebreaker]), "ranked"
    )
    num_jobs, width = ranked_jobs.count(), 1
    while width < num_jobs:
        width *= PARTS_PER_BAND
    slots = ranked_jobs.select(
        F.col("rank").alias("slot"), F.lit(0).cast("long").alias("band")
    )
    while width > 1:
        slots = _split_bands(ranked_jobs, slots, width)
        width //= PARTS_PER_BAND
    return ranked_jobs.join(slots.withColumnRenamed("band", "rank"), "rank").select(
        *jobs.columns, "slot"
    )


def _with_global_rank(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add a zero-based global `rank`. Rows are numbered per range partition; only the counts go to a single task."""
    partitioned = materialize_table(
        df.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    sizes = partitioned.groupBy("range").agg(F.count("*").alias("size"))
    offsets = sizes.select(
        "range", exclusive_running_sum("size", Window.orderBy("range")).alias("start")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("range").orderBy(*order_cols)) - 1
    )
    return partitioned.join(offsets, "range").select(
        *df.columns, (F.col("start") + local_rank).alias("rank")
    )


def _split_bands(ranked_jobs: DataFrame, slots: DataFrame, width: int) -> DataFrame:
    """Refine (slot, band) assignments from bands of `width` ranks to their sub-bands.

    A split point's balance is the running count of its released jobs minus that of the band's slots. When
    the balance reaches a new minimum, none of its jobs is pending, so it is idle for that slot. A slot
    with p idle split points is assigned to sub-band p.
    """
    part_expr = f"rank % {width} DIV {width // PARTS_PER_BAND} AS part"
    events = ranked_jobs.selectExpr(
        "release AS slot", f"rank DIV {width} AS band", part_expr
    )
    events = events.unionByName(slots, allowMissingColumns=True)
    slot_count = F.count_if(F.col("part").isNull())
    deltas = [
        (F.count_if(F.col("part") < split) - slot_count).alias(f"step{split}")
        for split in _SPLIT_POINTS
    ]
    needs_chunking = width > ROWS_PER_STRETCH
    events = events if needs_chunking else events.repartition("band")
    times = events.groupBy("band", "slot").agg(slot_count.alias("offered"), *deltas)
    times = times.withColumn(
        "stretch",
        F.expr(f"slot DIV {ROWS_PER_STRETCH}") if needs_chunking else F.lit(0),
    )

    window = Window.partitionBy("band", "stretch").orderBy("slot")
    running_frame, preceding_frame = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    times = times.withColumns(
        {
            f"balance{split}": F.sum(f"step{split}").over(running_frame)
            for split in _SPLIT_POINTS
        }
    )
    if needs_chunking:
        times = materialize_table(times, "balances")
        times = times.join(_compute_backlog(times), ["band", "stretch"])
    else:
        times = times.withColumns(
            {f"waiting{split}": F.lit(0) for split in _SPLIT_POINTS}
        )
    minima = {
        split: F.least(
            F.min(f"balance{split}").over(preceding_frame), -F.col(f"waiting{split}")
        )
        for split in _SPLIT_POINTS
    }
    sub_band = sum(
        (F.col(f"balance{split}") < minimum).cast("int")
        for split, minimum in minima.items()
    )
    times = times.select(
        "slot", "offered", (F.col("band") * PARTS_PER_BAND + sub_band).alias("band")
    )
    return times.filter("offered = 1").drop("offered")


def _compute_backlog(times: DataFrame) -> DataFrame:
    """Count each split point's pending jobs at the start of every stretch (chunk of slots) in a band."""
    totals = times.groupBy("band", "stretch").agg(
        *(F.sum(f"step{split}").alias(f"step{split}") for split in _SPLIT_POINTS),
        *(F.min(f"balance{split}").alias(f"low{split}") for split in _SPLIT_POINTS),
    )
    window = Window.partitionBy("band").orderBy("stretch")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns(
        {
            f"start{split}": exclusive_running_sum(f"step{split}", window)
            for split in _SPLIT_POINTS
        }
    )
    minima = {
        split: F.least(
            F.min(F.col(f"start{split}") + F.col(f"low{split}")).over(preceding_frame),
            F.lit(0),
        )
        for split in _SPLIT_POINTS
    }
    backlog_cols = [
        (F.col(f"start{split}") - minimum).alias(f"waiting{split}")
        for split, minimum in minima.items()
    ]
    return totals.select("band", "stretch", *backlog_cols)
