"""Helpers for joining a per-key aggregate back to rows with skewed keys.

Adaptive query execution (AQE) only splits a skewed key if both sides of the join read directly from a
shuffle. An aggregate grouped by the join key does not: Spark reuses its partitioning, so all rows for
the hot key end up in one task. `with_shuffle_boundary` and `materialize_for_join` prevent this, and
`prefilter_by_keys` drops unmatched rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.scratch import materialize

# Maximum number of numeric rows in a broadcast filter, regardless of input size.
FILTER_ROWS = 1 << 19


def with_shuffle_boundary(df: DataFrame) -> DataFrame:
    """Add a shuffle boundary after `df`. Use when the other side of the join is cheap to shuffle."""
    return df.hint("rebalance")


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize `df` before joining it to the readings.

    With accurate size statistics, Spark broadcasts a small table before it starts shuffling the readings.
    A large table is shuffled, with skewed keys split.
    """
    return materialize(df, "lookup")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return all rows of `df` whose key is in `keys_df`, plus a few false positives, without shuffling `df`.

    Uses a single-hash Bloom filter of bounded size. Key types must match on both sides.
    With `how` set to `left_anti`, the exact complement is returned.
    """
    key_hash = F.xxhash64(*key_cols)
    word_index = F.pmod(key_hash, F.lit(FILTER_ROWS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        F.bit_get("sieve_bits", bit_index) == 1
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)
