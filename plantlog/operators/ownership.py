"""Assign each parameter in a file set to a single owner file.

The same parameter often appears in several logs of a set. Its owner is the first file with rows for it,
ordered by `source_file` and then `source_zip` (unarchived files first). Rows with that parameter id are
dropped from the other files. Owners are computed by aggregation, so a set with many copies is never
collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlog.operators.catalog import with_prefix
from plantlog.operators.parsing import kept_columns
from plantlog.schemas import FILE_KEY

PARAMETER_KEY = ["prefix", "parameter_id"]


def keep_owned_readings(readings: DataFrame) -> DataFrame:
    """Filter long-format `readings` to each parameter's owner file, adding `prefix` as the first column."""
    prefixed = with_prefix(readings)
    owners = prefixed.groupBy(*PARAMETER_KEY).agg(
        F.min("source_file").alias("source_file")
    )
    return prefixed.join(owners, ["source_file", "parameter_id"], "left_semi").select(
        prefixed.columns
    )


def assign_parameter_owners(
    logs: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the `owned_ids` of each `owner` in the parsed `logs`, based only on their headers.

    If `stored` already has a parameter from another file in the set, a log cannot own it, even if
    that log sorts first. `is_stored` flags owners that may already have readings in the store.
    """
    log_parameters = logs.filter(F.col("reading_count") > 0).select(
        "source_file",
        F.explode(kept_columns()["parameter_id"]).alias("parameter_id"),
        F.struct(*FILE_KEY).alias("owner"),
        F.lit(False).alias("is_stored"),
    )
    candidates = with_prefix(log_parameters)
    if stored is not None:
        existing = with_prefix(stored.select("source_file", "parameter_id").distinct())
        existing = existing.join(with_prefix(logs), "prefix", "left_semi").withColumn(
            "is_stored", F.lit(True)
        )
        candidates = (
            candidates.unionByName(existing, allowMissingColumns=True)
            .groupBy(*PARAMETER_KEY, "source_file")
            .agg(F.min("owner").alias("owner"), F.max("is_stored").alias("is_stored"))
        )
    # An existing owner takes precedence. If it is not in `logs`, or there are several, no log gets the parameter.
    preferred_owner = F.min(F.struct(~F.col("is_stored"), "owner"))["owner"]
    return (
        candidates.groupBy(*PARAMETER_KEY)
        .agg(preferred_owner.alias("owner"), F.count_if("is_stored").alias("holders"))
        .filter(F.isnotnull("owner") & (F.col("holders") <= 1))
        .groupBy("owner")
        .agg(
            F.collect_list("parameter_id").alias("owned_ids"),
            (F.max("holders") > 0).alias("is_stored"),
        )
    )


def keep_owned_columns(logs: DataFrame, owners: DataFrame) -> DataFrame:
    """Prune columns owned by other files from the parsed `logs`, so they are never unpivoted."""
    owned_columns = F.filter(
        "columns", lambda column: F.array_contains("owned_ids", column["parameter_id"])
    )
    owner_logs = logs.withColumn("owner", F.struct(*FILE_KEY)).join(owners, "owner")
    return owner_logs.withColumn("columns", owned_columns).drop("owner", "owned_ids")
