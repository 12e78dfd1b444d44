"""Run a batch of extract requests in a single job.

Joining requests to readings on the machine key would pair each request with every row of a high-volume
machine, only to keep the first few. Instead, readings for the requested machines and time ranges are
counted per time slot. These counts prune each request, first by week and then by hour, to the few slots
that contain its first `row_limit` readings, and only those slots are joined. Event and sensor filters
are also resolved on the counts, so readings that no request needs are dropped before any shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlog.functions.times import HOUR, slot_number
from plantlog.operators.crowding import split_by_time
from plantlog.operators.lookups import (
    FILTER_ROWS,
    materialize_for_join,
    prefilter_by_keys,
    with_shuffle_boundary,
)
from plantlog.operators.selection import (
    DEFAULT_LIMIT,
    METADATA_COLUMNS,
    READING_ORDER,
    ROWS_PER_SORT,
    reading_order,
    with_numeric_value,
)
from plantlog.schemas import MACHINE_KEY
from plantlog.scratch import materialize
from plantlog.session import tasks_to_fit_memory

# A slot is one hour of one machine's readings, split into equal parts if it exceeds this row count.
# Like the constants below, this only affects performance, never the result.
ROWS_PER_SLOT = 4000

# A slot that still exceeds the target size by this factor is split again, using additional sort columns.
SLOT_OVERFLOW_FACTOR = 8

# Fan-out of the slot search: each step examines periods this many times shorter than the previous step.
ZOOM = 64

HOURS_PER_WEEK = 7 * 24

# With at most this many requested machines, push down an IN filter so the scan skips other machines' files.
MACHINES_PER_FILTER = 100

# Null timestamps sort last, so they share a sentinel hour after all real ones.
_NULL_TS_HOUR = 2**62

_HOUR_KEY = [*MACHINE_KEY, "hour"]
_SLOT_KEY = [*_HOUR_KEY, "part"]
_SELECTOR_KEY = ["event", "choice"]
_SERIES_KEY = ["source_file", "parameter_name"]
_PIECE_KEY = ["request_id", "piece"]


def run_extract_requests(
    requests: DataFrame,
    readings: DataFrame,
    ledger: DataFrame,
    rows_per_slot: int = ROWS_PER_SLOT,
) -> DataFrame:
    """Return the first `row_limit` readings for each request in time order, numbered by `row_no`.

    `requests` has a `request_id` and the arguments of a single extract: the machine key, and optional
    `start_time`, `end_time`, `event`, `sensor_names` and `row_limit`.
    """
    requests = _with_defaults(requests)
    readings = _with_hours(_prefilter_readings(readings, requests))
    files = _compute_file_stats(readings, _get_events_by_file(ledger, requests))
    hours = _slot_sizes(files).select(
        *_HOUR_KEY, F.ceil(F.col("size") / rows_per_slot).alias("parts")
    )
    skewed = materialize_for_join(hours.filter(F.col("parts") > 1))
    max_limit_subquery = requests.agg(F.max("row_limit")).scalar()
    num_skewed_hours, max_limit = (
        skewed.agg(F.count("*")).withColumn("longest", max_limit_subquery).first()
    )
    max_parts = 1
    if num_skewed_hours:
        readings, files, max_parts = _split_skewed_hours(
            readings, files, skewed, rows_per_slot
        )

    choices = _explode_sensor_choices(requests)
    counts = _count_by_selector(files, choices)
    slots = _find_required_hours(choices, counts)
    if max_parts > 1:
        refined = _find_required_slots(
            slots.join(skewed, list(MACHINE_KEY), "left_semi"),
            choices,
            counts,
            max_parts,
        )
        slots = slots.join(skewed, list(MACHINE_KEY), "left_anti").unionByName(refined)
    request_slots = requests.join(slots.drop(*MACHINE_KEY), "request_id")
    targets = materialize(
        _find_requested_series(
            request_slots, prefilter_by_keys(files, slots, _SLOT_KEY)
        ),
        "targets",
    )

    matches = _join_matching_readings(targets, readings)
    tasks = tasks_to_fit_memory(
        readings.sparkSession, targets.agg(F.sum("size")).first()[0] or 0
    )
    numbered = (
        _number_rows_by_request
        if (max_limit or 0) <= ROWS_PER_SORT
        else _number_rows_by_slot
    )(matches, tasks)
    results = with_numeric_value(numbered.filter(F.col("row_no") <= F.col("row_limit")))
    return results.select(
        "request_id",
        "row_no",
        "ts",
        "parameter_id",
        "parameter_name",
        "unit",
        "value_numeric",
    )


def get_result_metadata(results: DataFrame) -> DataFrame:
    """Return each result's distinct (parameter name, id, unit) entries, numbered in that sort order."""
    entry_no = F.row_number().over(
        Window.partitionBy("request_id").orderBy(*METADATA_COLUMNS)
    )
    entries = results.select("request_id", *METADATA_COLUMNS).distinct()
    return entries.select("request_id", entry_no.alias("entry_no"), *METADATA_COLUMNS)


def find_pivot_conflicts(results: DataFrame) -> DataFrame:
    """Return the first duplicate (`ts`, `parameter_name`) of each result that cannot be pivoted."""
    results, tasks = _split_large_results(results)
    cell_counts = (
        results.repartition(tasks, *_PIECE_KEY)
        .groupBy(*_PIECE_KEY, "ts", "parameter_name")
        .count()
    )
    duplicates = cell_counts.filter(F.col("count") > 1)
    first_conflicts = duplicates.groupBy("request_id").agg(
        F.min(F.struct("ts", "parameter_name")).alias("cell")
    )
    return first_conflicts.select("request_id", "cell.*")


def pivot_results(results: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Pivot results to one row per request and timestamp.

    Requests in `conflicts` are excluded; any other pivot conflict raises an error. Columns vary by
    request, so they are returned as the parallel arrays `sensor_names` and `sensor_values`.
    Sensor names are joined to each `piece` of a result, so the readings are shuffled only once.
    """
    results, tasks = _split_large_results(results)
    names = (
        results.select(*_PIECE_KEY, "parameter_name")
        .distinct()
        .groupBy("request_id")
        .agg(
            F.sort_array(F.collect_set("parameter_name")).alias("sensor_names"),
            F.collect_set("piece").alias("piece"),
        )
    )
    if conflicts is not None:
        names = names.join(conflicts, "request_id", "left_anti")
    cells = F.collect_list(F.struct("parameter_name", "value_numeric")).alias("cells")
    grouped = (
        results.repartition(tasks, *_PIECE_KEY).groupBy(*_PIECE_KEY, "ts").agg(cells)
    )
    joined = grouped.join(names.withColumn("piece", F.explode("piece")), _PIECE_KEY)
    # The outer `transform` builds the map once per row instead of once per sensor name.
    values = F.transform(
        F.array(F.map_from_entries("cells")),
        lambda value_map: F.transform(
            "sensor_names", lambda name: F.try_element_at(value_map, name)
        ),
    )
    return joined.select(
        "request_id", "ts", "sensor_names", values[0].alias("sensor_values")
    )


def _split_large_results(results: DataFrame) -> tuple[DataFrame, int]:
    """Return `results` salted with a `piece` hashed from `ts`, and the task count needed to fit them in memory."""
    sizes = results.groupBy("request_id").count()
    total_rows, max_rows = sizes.agg(F.sum("count"), F.max("count")).first()
    salt = F.pmod(F.xxhash64("ts"), F.lit(math.ceil((max_rows or 1) / ROWS_PER_SORT)))
    return results.withColumn("piece", salt), tasks_to_fit_memory(
        results.sparkSession, total_rows or 0
    )


def _with_defaults(requests: DataFrame) -> DataFrame:
    """Apply defaults: a null event becomes "" so it works as a join key, and an empty sensor list becomes null."""
    return requests.withColumns(
        {
            "event": F.coalesce("event", F.lit("")),
            "sensor_names": F.when(
                F.size("sensor_names") > 0, F.array_distinct("sensor_names")
            ),
            "row_limit": F.coalesce("row_limit", F.lit(DEFAULT_LIMIT)),
        }
    ).filter(F.col("row_limit") > 0)


def _prefilter_readings(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a superset of each requested machine's readings between its earliest start and latest end.

    Machines in the same hash bucket share their time bounds, which limits the size of the broadcast filter.
    """
    machines = requests.select(*MACHINE_KEY).distinct().take(MACHINES_PER_FILTER + 1)
    if len(machines) <= MACHINES_PER_FILTER:
        for name in MACHINE_KEY:
            readings = readings.filter(
                F.col(name).isin({machine[name] for machine in machines})
            )
    bounds = (
        F.when(F.bool_and(F.isnotnull(name)), agg_fn(name)).alias(name)
        for name, agg_fn in (("start_time", F.min), ("end_time", F.max))
    )
    bucket = F.pmod(F.xxhash64(*MACHINE_KEY), F.lit(FILTER_ROWS))
    bucket_bounds = F.broadcast(
        materialize_for_join(requests.groupBy(bucket.alias("envelope")).agg(*bounds))
    )
    return readings.join(
        bucket_bounds,
        (bucket == F.col("envelope")) & _in_bounds("ts", "ts"),
        "left_semi",
    )


def _explode_sensor_choices(requests: DataFrame) -> DataFrame:
    """Explode requests to one row per sensor, as a single-name `choice` array. An empty array means all sensors."""
    sensor_choices = F.transform("sensor_names", lambda name: F.array(name))
    return requests.withColumn(
        "choice", F.explode(F.coalesce(sensor_choices, F.array(F.array())))
    )


def _with_hours(readings: DataFrame) -> DataFrame:
    hour = F.coalesce(slot_number(F.col("ts"), HOUR), F.lit(_NULL_TS_HOUR))
    return readings.withColumns({"hour": hour, "part": _default_part()})


def _week() -> Column:
    return F.floor(F.col("hour") / HOURS_PER_WEEK)


def _default_part() -> Column:
    """Return the `part` value for a period that is not split."""
    return F.lit(0).cast("long")


def _get_events_by_file(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Collect the requested `events` of each file that has any, plus the empty event, which matches every file."""
    requested = ledger.filter(F.col("event") != "").join(
        materialize_for_join(requests.select("event").distinct()), "event", "left_semi"
    )
    return requested.groupBy("source_file").agg(
        F.array_append(F.collect_set("event"), "").alias("events")
    )


def _compute_file_stats(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per slot and file, with its `events` and each sensor's row count and time range in `series`."""
    series = readings.groupBy(*_SLOT_KEY, *_SERIES_KEY).agg(
        F.count("*").alias("size"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    stats = F.collect_list(
        F.struct("parameter_name", "size", "first_ts", "last_ts")
    ).alias("series")
    files = (
        _repartition_by_block(series)
        .groupBy("block", *_SLOT_KEY, "source_file")
        .agg(F.sum("size").alias("readings"), stats)
    )
    files = files.drop("block").join(
        with_shuffle_boundary(events), "source_file", "left"
    )
    return materialize(
        files.withColumn("events", F.coalesce("events", F.array(F.lit("")))), "files"
    )


def _repartition_by_block(counts: DataFrame) -> DataFrame:
    """Repartition `counts` by `block` of adjacent slots. Sorted, clustered rows compress much better."""
    block = F.xxhash64(*MACHINE_KEY, _week(), F.floor(F.col("part") / ZOOM))
    return (
        counts.sortWithinPartitions(*_SLOT_KEY, "source_file")
        .withColumn("block", block)
        .repartition("block")
    )


def _slot_sizes(files: DataFrame) -> DataFrame:
    return files.groupBy(*_SLOT_KEY).agg(F.sum("readings").alias("size"))


def _split_skewed_hours(
    readings: DataFrame, files: DataFrame, skewed: DataFrame, rows_per_slot: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return `readings` and `files` with skewed hours split into parts, and an upper bound on parts per hour.

    Only readings in `skewed` hours are joined to the split points and recounted.
    """
    events = (
        files.join(skewed, _HOUR_KEY, "left_semi")
        .select("source_file", "events")
        .dropDuplicates(["source_file"])
    )
    split_df = split_by_time(
        prefilter_by_keys(readings, skewed, _HOUR_KEY),
        skewed,
        _HOUR_KEY,
        rows_per_slot,
        "left",
    )
    split_stats = _compute_file_stats(split_df.filter(F.isnotnull("parts")), events)
    last_part, max_size = (
        _slot_sizes(split_stats)
        .agg(F.zeroifnull(F.max("part")), F.zeroifnull(F.max("size")))
        .first()
    )
    num_pieces = 1
    if max_size > SLOT_OVERFLOW_FACTOR * rows_per_slot:
        num_pieces = math.ceil(max_size / rows_per_slot)
        split_df = _split_by_sort_key(split_df, split_stats, rows_per_slot, num_pieces)
        split_stats = _compute_file_stats(split_df.filter(F.isnotnull("parts")), events)
    return (
        prefilter_by_keys(readings, skewed, _HOUR_KEY, "left_anti").unionByName(
            split_df.select(readings.columns)
        ),
        files.join(skewed, _HOUR_KEY, "left_anti").unionByName(split_stats),
        (last_part + 1) * num_pieces,
    )


def _split_by_sort_key(
    readings: DataFrame, files: DataFrame, rows_per_slot: int, num_pieces: int
) -> DataFrame:
    """Split oversized slots by sort key, since rows with identical or null timestamps cannot be split by time."""
    readings = readings.withColumn(
        "sort_key", F.struct("ts", "parameter_name", "parameter_id", "source_file")
    )
    oversized = materialize_for_join(
        _slot_sizes(files)
        .filter(F.col("size") > SLOT_OVERFLOW_FACTOR * rows_per_slot)
        .select(_SLOT_KEY)
    )
    sizes = (
        prefilter_by_keys(readings, oversized, _HOUR_KEY)
        .join(oversized, _SLOT_KEY, "left_semi")
        .groupBy(*_SLOT_KEY, "sort_key")
        .count()
    )
    preceding = (
        Window.partitionBy(*_SLOT_KEY)
        .orderBy("sort_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    piece = F.floor(F.zeroifnull(F.sum("count").over(preceding)) / rows_per_slot)
    splits = materialize_for_join(
        sizes.select(*_SLOT_KEY, "sort_key", piece.alias("piece"))
    )
    offset = F.col("part") * num_pieces
    return readings.join(splits, [*_SLOT_KEY, "sort_key"], "left").withColumn(
        "part", offset + F.zeroifnull("piece")
    )


def _count_by_selector(files: DataFrame, choices: DataFrame) -> DataFrame:
    """Count readings per slot for each (event, sensor) requested for its machine, including wildcards.

    A request joins to one count per slot and listed sensor, regardless of how many files and rows the
    slot has. The files are shuffled before they are exploded by event and sensor.
    """
    exploded = (
        _repartition_by_block(files)
        .withColumn("event", F.explode("events"))
        .select("block", *_SLOT_KEY, "event", F.inline("series"))
        .withColumn("choice", F.explode(F.array(F.array("parameter_name"), F.array())))
    )
    requested = prefilter_by_keys(exploded, choices, [*MACHINE_KEY, *_SELECTOR_KEY])
    return materialize(_sum_counts(requested, "block").drop("block"), "tallies")


def _sum_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    return counts.groupBy(*extra_keys, *_SLOT_KEY, *_SELECTOR_KEY).agg(
        F.sum("size").alias("size"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _find_required_hours(choices: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each request's non-empty hours, up to the one where it is guaranteed to reach its row limit.

    Weeks are pruned first to avoid joining a request to every hour of its machine.
    """
    hours = counts.withColumn("part", _default_part())
    weeks = _up_to_limit(
        choices.join(
            _sum_counts(hours.withColumn("hour", _week())),
            [*MACHINE_KEY, *_SELECTOR_KEY],
        )
    )
    required_groups = materialize_for_join(weeks).selectExpr(
        "request_id", "hour AS group"
    )
    return _prune_groups(required_groups, choices, hours.withColumn("group", _week()))


def _find_required_slots(
    hours: DataFrame, choices: DataFrame, counts: DataFrame, max_parts: int
) -> DataFrame:
    """Return the required slots within `hours`.

    Groups of `ZOOM` slots are pruned first to avoid joining a request to every slot of a skewed hour.
    """
    if max_parts == 1:
        return hours
    group = F.floor(F.col("part") / ZOOM)
    coarse_slots = _find_required_slots(
        hours, choices, counts.withColumn("part", group), math.ceil(max_parts / ZOOM)
    )
    required_groups = coarse_slots.selectExpr("request_id", "hour", "part AS group")
    return _prune_groups(required_groups, choices, counts.withColumn("group", group))


def _prune_groups(
    groups: DataFrame, choices: DataFrame, counts: DataFrame
) -> DataFrame:
    """Run one pruning step. Only counts whose `group` a request still needs are shuffled, and only once."""
    requested = choices.join(groups, "request_id")
    join_key = [*MACHINE_KEY, *_SELECTOR_KEY, *groups.columns[1:]]
    slot_counts = _sum_counts(
        prefilter_by_keys(counts, requested, join_key).repartition(*join_key), "group"
    )
    return materialize_for_join(_up_to_limit(requested.join(slot_counts, join_key)))


def _up_to_limit(met: DataFrame) -> DataFrame:
    """Return the slots that may contain a request's first `row_limit` readings. `met` is requests joined to counts."""
    guaranteed_rows = F.when(
        _in_bounds(at_least="first_ts", at_most="last_ts"), F.col("size")
    ).otherwise(0)
    preceding = (
        Window.partitionBy("request_id")
        .orderBy("hour", "part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        met.filter(_in_bounds(at_least="last_ts", at_most="first_ts"))
        .groupBy("request_id", "row_limit", *_SLOT_KEY)
        .agg(F.sum(guaranteed_rows).alias("certain"))
        .withColumn("reached", F.coalesce(F.sum("certain").over(preceding), F.lit(0)))
        .filter(F.col("reached") < F.col("row_limit"))
        .select("request_id", *_SLOT_KEY)
    )


def _in_bounds(at_least: str, at_most: str) -> Column:
    return F.expr(
        f"(start_time IS NULL OR {at_least} >= start_time) AND (end_time IS NULL OR {at_most} <= end_time)"
    )


def _find_requested_series(request_slots: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per requested file and sensor in each slot.

    This keeps a request for a low-frequency sensor from being joined to a high-frequency sensor's readings.
    """
    is_requested = F.isnull("sensor_names") | F.array_contains(
        "sensor_names", F.col("parameter_name")
    )
    return (
        request_slots.join(files, _SLOT_KEY)
        .filter(F.array_contains("events", F.col("event")))
        .select("*", F.inline("series"))
        .filter(is_requested & _in_bounds(at_least="last_ts", at_most="first_ts"))
        .select(
            "request_id",
            "row_limit",
            "start_time",
            "end_time",
            *_SLOT_KEY,
            *_SERIES_KEY,
            "size",
        )
    )


def _join_matching_readings(targets: DataFrame, readings: DataFrame) -> DataFrame:
    return (
        prefilter_by_keys(readings, targets, ["hour", "part", *_SERIES_KEY])
        .join(targets, [*_SLOT_KEY, *_SERIES_KEY])
        .filter(_in_bounds("ts", "ts"))
        .select("request_id", "row_limit", "hour", "part", *READING_ORDER)
    )


def _number_rows_by_request(matches: DataFrame, tasks: int) -> DataFrame:
    row_no = F.row_number().over(
        Window.partitionBy("request_id").orderBy(*reading_order())
    )
    return matches.repartition(tasks, "request_id").withColumn(
        "row_no", row_no.cast("long")
    )


def _number_rows_by_slot(matches: DataFrame, tasks: int) -> DataFrame:
    """Number rows per slot and offset by the preceding slots' sizes, to avoid sorting a request in a single task."""
    key = ["request_id", "hour", "part"]
    slot_row_no = F.row_number().over(
        Window.partitionBy(*key).orderBy(*reading_order())
    )
    numbered = matches.repartition(tasks, *key).withColumn("place", slot_row_no)
    ranked = materialize(
        numbered.filter(F.col("place") <= F.col("row_limit")), "matches"
    )
    window = (
        Window.partitionBy("request_id")
        .orderBy("hour", "part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        ranked.groupBy(*key)
        .count()
        .select(*key, (F.sum("count").over(window) - F.col("count")).alias("offset"))
    )
    return ranked.join(offsets, key).withColumn(
        "row_no", F.col("offset") + F.col("place")
    )
