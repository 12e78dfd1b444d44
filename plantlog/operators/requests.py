"""Validate queued, user-entered ingest requests and count the files they would process."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.functions.times import parse_iso_time
from plantlog.operators.catalog import matches_patterns
from plantlog.operators.ledger import join_overlapping_events
from plantlog.operators.lookups import materialize_for_join
from plantlog.schemas import FILE_KEY

EVENT_FIELDS = ("event", "description", "start_time", "end_time")
SETTINGS = (
    "target_folder",
    "name_patterns",
    "text_encoding",
    "run_label",
    "event_list",
)

# Requests that share this key match the same catalog files.
SCOPE_KEY = ["target_folder", "name_patterns"]

# Within a scope, files that share this key are treated identically by every request.
_FILE_GROUP_KEY = ["start_time", "end_time", "marks"]


def validate_events(events: DataFrame) -> DataFrame:
    """Parse the timestamps of each event row and list its missing or unparseable fields in `bad_fields`."""
    validated = events.withColumn("checked", _validate_event(F.struct(*EVENT_FIELDS)))
    return validated.select(
        *(name for name in events.columns if name not in EVENT_FIELDS), "checked.*"
    )


def check_event_lists(requests: DataFrame) -> DataFrame:
    """Return one validated row per `event_list` entry. `list_ok` is true if the entire list is valid."""
    entries = requests.withColumn("list_ok", _is_event_list_valid()).select(
        "run_id", "list_ok", F.posexplode("event_list").alias("seq", "entry")
    )
    validated = entries.withColumn("entry", _validate_event(F.col("entry")))
    return validated.select("run_id", "seq", "entry.*", "list_ok")


def count_request_files(
    requests: DataFrame, catalog: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count, per request, the matching logs, those that overlap its events and those it would read.

    `catalog` must be unfiltered, since each request has its own patterns. A request with a
    missing setting or an invalid event is not `accepted` and has null counts.
    """
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in SETTINGS))
    validated = requests.withColumn(
        "accepted",
        is_complete & F.forall("name_patterns", F.isnotnull) & _is_event_list_valid(),
    )
    valid_requests = validated.filter("accepted")

    # Scheduled requests are queued repeatedly, so deduplicate them to compute their counts only once.
    dedup_key = [*SCOPE_KEY, "event_list"]
    unique_requests = valid_requests.groupBy(*dedup_key).agg(
        F.min("run_id").alias("seq")
    )
    entries = unique_requests.select("seq", *SCOPE_KEY, F.inline("event_list"))
    windows = entries.withColumns(
        {name: parse_iso_time(F.col(name)) for name in ("start_time", "end_time")}
    )
    file_groups = _count_file_groups(
        _files_in_scope(valid_requests.select(*SCOPE_KEY).distinct(), catalog),
        windows,
        ledger,
    )
    scope_counts = file_groups.groupBy(*SCOPE_KEY).agg(
        F.sum("files").alias("catalog_files")
    )

    def covers_event(mark: Column) -> Column:
        contains_window = (mark["start_time"] <= F.col("event_start")) & (
            mark["end_time"] >= F.col("event_end")
        )
        return (mark["event"] == F.col("event")) & contains_window

    is_pending = ~F.coalesce(F.exists("marks", covers_event), F.lit(False))
    overlap_counts = (
        join_overlapping_events(file_groups, windows, on=SCOPE_KEY)
        .groupBy("seq", *_FILE_GROUP_KEY, "files")
        .agg(F.max(F.when(is_pending, F.col("files"))).alias("pending"))
        .groupBy("seq")
        .agg(
            F.sum("files").alias("overlapping_count"),
            F.sum("pending").alias("pending_count"),
        )
    )

    with_counts = validated.join(scope_counts, SCOPE_KEY, "left").join(
        unique_requests.join(overlap_counts, "seq"), dedup_key, "left"
    )
    count_columns = (
        F.when(F.col("accepted"), F.coalesce(name, F.lit(0))).alias(name)
        for name in ("catalog_files", "overlapping_count", "pending_count")
    )
    return with_counts.select("run_id", "accepted", *count_columns)


def _count_file_groups(
    files: DataFrame, windows: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count `files` by scope, time range and ledger marks for the requested events.

    Requests are joined to these groups, so a fleet with synchronized loggers costs the same as one machine.
    """
    marks = F.sort_array(
        F.collect_list(F.struct("event", "start_time", "end_time"))
    ).alias("marks")
    file_marks = (
        ledger.join(windows, "event", "left_semi").groupBy("source_file").agg(marks)
    )
    return materialize_for_join(
        files.join(file_marks, "source_file", "left")
        .groupBy(*SCOPE_KEY, *_FILE_GROUP_KEY)
        .agg(F.count("*").alias("files"))
    )


def _files_in_scope(scopes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match files to scopes. Exploding each file's ancestor folders turns the prefix match into an equi-join."""
    path = F.coalesce("source_zip", "source_file")
    depths = F.sequence(F.lit(1), F.size(F.split(path, "/")) - 1)
    folders = F.when(
        path.contains("/"),
        F.transform(depths, lambda depth: _leading_folders(path, depth)),
    )
    files_by_folder = catalog.select(
        *FILE_KEY, "start_time", "end_time", F.explode(folders).alias("target_folder")
    )
    return files_by_folder.join(scopes, "target_folder").filter(
        matches_patterns(F.col("name_patterns"))
    )


def _leading_folders(path: Column, depth: Column) -> Column:
    return F.call_function("substring_index", path, F.lit("/"), depth)


def _validate_event(entry: Column) -> Column:
    fields = {
        "event": entry["event"],
        "description": entry["description"],
        "start_time": parse_iso_time(entry["start_time"].cast("string")),
        "end_time": parse_iso_time(entry["end_time"].cast("string")),
    }
    bad_fields = F.filter(
        F.array(*(F.when(value.isNull(), name) for name, value in fields.items())),
        F.isnotnull,
    )
    return F.struct(
        *(value.alias(name) for name, value in fields.items()),
        bad_fields.alias("bad_fields"),
    )


def _is_event_list_valid() -> Column:
    return F.forall(
        "event_list", lambda entry: F.size(_validate_event(entry)["bad_fields"]) == 0
    )
