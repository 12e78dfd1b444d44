"""Interleave sources to match target weights using proportionate-fair scheduling (Baruah et al., 1996).

Weights are integer shares: a source with share a out of a total P has weight w = a / P. Its block j
(zero-based) is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is
assigned to the released block with the earliest deadline. After any t slots, every source's block count
differs from w * t by less than one. The schedule repeats every P slots, so all slots can be derived
from the first period. This module uses only built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.llm.corpus import deduplicate_by_id, materialize_table
from plantlog.llm.deadlines import assign_slots_by_deadline
from plantlog.llm.ordering import ROWS_PER_STRETCH, shuffled_running_total
from plantlog.session import task_count


def compute_damped_shares(
    docs: DataFrame, exponent: float = 0.5, *, block_size: int = 1
) -> DataFrame:
    """Compute (source, quota, share) targets that prevent large sources from dominating the mixture.

    A source of at most average size gets all its documents as its quota. Above that, the quota grows
    only with size ** exponent. A share is the number of blocks of `block_size` documents needed for the
    quota, so one schedule period holds exactly the quotas of all sources, for any number of sources.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1.")
    source_sizes = (
        deduplicate_by_id(docs)
        .groupBy(_source_column())
        .agg(F.count("*").alias("size"))
    )
    source_sizes = materialize_table(source_sizes, "source-sizes")
    size = F.col("size")
    avg_size = source_sizes.agg(F.avg(size)).scalar()
    quotas = source_sizes.select(
        "source",
        F.least(size, F.ceil(avg_size * (size / avg_size) ** exponent)).alias("quota"),
    )
    return materialize_table(
        quotas.withColumn(
            "share", F.expr(f"(quota + {block_size - 1}) DIV {block_size}")
        ),
        "shares",
    )


def mix_sources(
    docs: DataFrame,
    shares: DataFrame,
    block_size: int = 1,
    size: Column | None = None,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Schedule (doc_id, source) rows according to the (source, share) targets.

    Returns per document: doc_id, source, weight, block, place (offset in the block), release, deadline, slot
    and selected. The mixture is the selected rows ordered by (slot, place, doc_id). Its length is `slots`,
    and an exhausted source leaves its slots empty; by default it ends just before the first empty slot.
    If the targets have a `quota` column, it caps the number of documents selected from each source.

    Each source is shuffled using `seed` and split into blocks of `block_size` documents. If `size` is given,
    such as a token count, `block_size` is in that unit and a document belongs to the block in which it
    starts; a null or negative size counts as 0. Deadline ties are broken by source sort order. A null
    source is treated as a regular source, and duplicate targets are summed. Sources without a positive
    share have no slot and are not selected. Rows with a null id are dropped, the rest are deduplicated
    by id, other columns are ignored, and empty input returns no rows.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1.")
    doc_size = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(0))
    targets = materialize_table(_build_targets(shares), "targets")
    turns = materialize_table(_schedule_first_period(targets), "turns")
    docs = deduplicate_by_id(docs).select(
        "doc_id", _source_column(), doc_size.alias("amount"), _queue_key()
    )
    docs = materialize_table(docs, "queued")
    shuffle_args = "queue", ["doc_id"], docs.count(), seed
    ranked_docs = shuffled_running_total(docs, *shuffle_args).withColumn(
        "rank", F.col("before")
    )
    if size is not None and "quota" in shares.columns:
        running_counts = shuffled_running_total(
            docs.withColumn("amount", F.lit(1)), *shuffle_args
        )
        ranked_docs = ranked_docs.drop("rank").join(
            running_counts.selectExpr("doc_id", "before AS rank"), "doc_id"
        )
    in_quota = F.col("quota").isNull() | (F.col("rank") < F.col("quota"))
    end_slot = (
        _first_empty_slot(docs, targets, turns, block_size)
        if slots is None
        else F.lit(slots)
    )
    return (
        ranked_docs.withColumn("block", F.expr(f"before DIV {block_size}"))
        .transform(_assign_block_slots, targets, turns)
        .select(
            "doc_id",
            "source",
            F.coalesce(F.col("share") / F.col("period"), F.lit(0.0)).alias("weight"),
            "block",
            (F.col("before") % block_size).alias("place"),
            _release_slot(F.col("block"), F.col("share")).alias("release"),
            _deadline_slot(F.col("block"), F.col("share")).alias("deadline"),
            "slot",
            F.coalesce(in_quota & (F.col("slot") < end_slot), F.lit(False)).alias(
                "selected"
            ),
        )
    )


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of `docs` selected by a `mix_sources` schedule, in schedule order and with their original columns."""
    packed_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    selected_slots = schedule.filter("selected").select("doc_id", "slot", "place")
    return (
        packed_docs.join(selected_slots, "doc_id")
        .orderBy("slot", "place", "doc_id")
        .select("row.*")
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _queue_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), _source_column()), F.lit("")).alias("queue")


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _periods_to_slots(n_periods: Column) -> Column:
    """Convert periods to slots. Uses a decimal because both factors grow with the corpus and the product may overflow a long."""
    return n_periods.cast("decimal(19, 0)") * F.col("period")


def _release_slot(block: Column, share: Column) -> Column:
    return _div(_periods_to_slots(block), share)


def _deadline_slot(block: Column, share: Column) -> Column:
    return _div(_periods_to_slots(block + 1) + share - 1, share)


def _build_targets(shares: DataFrame) -> DataFrame:
    """Return (queue, share, quota, period) for each source with a positive share. A null quota means no limit."""
    quota = F.col("quota") if "quota" in shares.columns else F.lit(None)
    agg_exprs = F.sum(F.col("share").cast("long")).alias("share"), F.sum(
        quota.cast("long")
    ).alias("quota")
    positive_shares = shares.groupBy(_queue_key()).agg(*agg_exprs).filter("share > 0")
    return positive_shares.withColumn(
        "period", positive_shares.agg(F.sum("share")).scalar()
    )


def _schedule_first_period(targets: DataFrame) -> DataFrame:
    """Return (queue, turn, slot) for each block in the first period. Large shares are exploded in chunks."""
    share = F.col("share")
    chunk_start = F.col("first")
    turn = F.col("turn")
    chunks = targets.withColumn(
        "first", F.explode(F.sequence(F.lit(0), share - 1, F.lit(ROWS_PER_STRETCH)))
    )
    turns = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + ROWS_PER_STRETCH, share) - 1)
    )
    blocks = chunks.repartition(
        task_count(targets.sparkSession), "queue", "first"
    ).withColumn("turn", turns)
    slot_bounds = _release_slot(turn, share).alias("release"), _deadline_slot(
        turn, share
    ).alias("deadline")
    return assign_slots_by_deadline(
        blocks.select("queue", "turn", *slot_bounds), "queue"
    )


def _assign_block_slots(
    blocks: DataFrame, targets: DataFrame, turns: DataFrame
) -> DataFrame:
    """Add share, quota, period and slot to (queue, block) rows. These columns are null for sources without a target."""
    return (
        blocks.join(targets, "queue", "left")
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(turns, ["queue", "turn"], "left")
        .withColumn("slot", F.expr("block DIV share * period + slot"))
    )


def _first_empty_slot(
    docs: DataFrame, targets: DataFrame, turns: DataFrame, block_size: int
) -> Column:
    block_counts = docs.groupBy("queue").agg(
        F.expr(f"(sum(amount) + {block_size - 1}) DIV {block_size}").alias("block")
    )
    first_missing_blocks = (
        targets.select("queue").join(block_counts, "queue", "left").fillna({"block": 0})
    )
    return F.lit(
        _assign_block_slots(first_missing_blocks, targets, turns)
        .agg(F.min("slot"))
        .first()[0]
    )
