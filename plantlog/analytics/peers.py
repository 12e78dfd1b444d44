"""Nearest-neighbour search for machines that behaved similarly during an event, without a cross join.

Profiles are indexed in a multi-level grid whose cell width doubles at each level. The finest cell in
which a run has at least k neighbours bounds the distance to its k-th nearest peer, and only cells
within that radius are searched. A cell can hold only a few runs that had too few neighbours at the next
finer level, so the number of comparisons is linear in the number of runs, however they are clustered.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlog.functions.numbers import is_finite, to_finite_number
from plantlog.operators.ledger import tag_events
from plantlog.operators.lookups import with_shuffle_boundary
from plantlog.schemas import MACHINE_KEY
from plantlog.scratch import materialize

# Feature scales: the difference in each sensor's mean that equals one unit of distance.
PROFILE_SCALES = {
    "shaft_speed": 1000.0,
    "motor_load": 30.0,
    "bearing_temp": 15.0,
    "vib_rms": 1.0,
}

# Runs in the same cell of width 2**-22 differ by less than 5e-7, so they are interchangeable as peers.
FINEST_LEVEL = -22

RUN = ["event", *MACHINE_KEY]


def run_profiles(
    readings: DataFrame, ledger: DataFrame, scales: Mapping[str, float]
) -> DataFrame:
    """Compute each sensor's scaled mean per event and machine, using the files loaded for that event."""
    per_file = (
        readings.filter(F.col("parameter_name").isin(*scales))
        .withColumn("number", to_finite_number(F.col("value")))
        .groupBy("source_file", *MACHINE_KEY, "parameter_name")
        .agg(F.sum("number").alias("total"), F.count("number").alias("size"))
    )

    def scaled_mean(name: str) -> Column:
        total, count = (
            F.sum(F.when(F.col("parameter_name") == name, F.col(column)))
            for column in ("total", "size")
        )
        return F.when(
            is_finite(total), F.try_divide(total, count) / scales[name]
        ).alias(name)

    return (
        tag_events(per_file, ledger, "inner")
        .groupBy(*RUN)
        .agg(*map(scaled_mean, scales))
        .dropna()
    )


def similar_runs(readings: DataFrame, ledger: DataFrame, top_k: int = 3) -> DataFrame:
    """Find the `top_k` other machines with the most similar profiles for each event and machine."""
    profiles = materialize(run_profiles(readings, ledger, PROFILE_SCALES), "profiles")
    return nearest_peers(profiles, list(PROFILE_SCALES), top_k)


def nearest_peers(profiles: DataFrame, axes: list[str], top_k: int) -> DataFrame:
    """Find each machine's `top_k` nearest neighbours in the same event, by Euclidean distance over `axes`."""
    finest_cell_window = Window.partitionBy(
        "event", *(_grid_cell(F.col(axis), F.lit(FINEST_LEVEL)) for axis in axes)
    )
    ranked_in_cell = profiles.withColumn(
        "twin_no", F.row_number().over(finest_cell_window.orderBy(*MACHINE_KEY))
    )
    candidates = ranked_in_cell.filter(F.col("twin_no") <= top_k + 1)
    queries = materialize(_with_search_radius(profiles, axes, top_k), "searches")

    cell_cols = [f"cell_{axis}" for axis in axes]
    level, radius = F.col("level"), F.col("radius")
    probes = queries
    for axis, cell_col in zip(axes, cell_cols):
        probe_cells = (
            _grid_cell(F.col(axis) + radius * direction, level)
            for direction in (-1, 0, 1)
        )
        probes = probes.withColumn(
            cell_col, F.explode(F.array_distinct(F.array(*probe_cells)))
        )
    peers = candidates.join(
        queries.select("event", "level").distinct(), "event"
    ).select(
        "event",
        "level",
        *(
            _grid_cell(F.col(axis), level).alias(cell_col)
            for axis, cell_col in zip(axes, cell_cols)
        ),
        F.struct(*MACHINE_KEY, *axes).alias("peer"),
    )

    is_other_machine = (F.col("plant_code") != F.col("peer.plant_code")) | (
        F.col("machine_no") != F.col("peer.machine_no")
    )
    distance = _euclidean_norm([F.col(axis) - F.col("peer")[axis] for axis in axes])
    matches = probes.join(peers, ["event", "level", *cell_cols]).filter(
        is_other_machine & (distance <= radius)
    )
    peer_distances = matches.select(
        *RUN,
        F.col("peer.plant_code").alias("peer_plant"),
        F.col("peer.machine_no").alias("peer_machine"),
        distance.alias("distance"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*RUN).orderBy("distance", "peer_plant", "peer_machine")
    )
    ranked = peer_distances.select(
        *RUN, rank.alias("place"), "peer_plant", "peer_machine", "distance"
    )
    return ranked.filter(F.col("place") <= top_k)


def _with_search_radius(profiles: DataFrame, axes: list[str], top_k: int) -> DataFrame:
    """Add a `radius` guaranteed to contain a run's nearest peers, and the finest `level` with cells wider than it."""
    extent = F.greatest(*(F.max(F.abs(axis)) for axis in axes), F.lit(1.0))
    # At the top level all runs of the event share one cell.
    top_levels = profiles.groupBy("event").agg(
        (F.ceil(F.log2(extent)) + 2).alias("top")
    )
    indexed = (
        profiles.join(with_shuffle_boundary(top_levels), "event")
        .withColumn(
            "level", F.explode(F.sequence(F.lit(FINEST_LEVEL).cast("long"), "top"))
        )
        .withColumns(
            {f"cell_{axis}": _grid_cell(F.col(axis), F.col("level")) for axis in axes}
        )
    )
    cell_key = ["event", "top", "level", *(f"cell_{axis}" for axis in axes)]
    bounding_boxes = indexed.groupBy(*cell_key).agg(
        F.count("*").alias("size"),
        *(F.min(axis).alias(f"low_{axis}") for axis in axes),
        *(F.max(axis).alias(f"high_{axis}") for axis in axes),
    )
    eligible_cells = bounding_boxes.filter(
        (F.col("size") > top_k) | (F.col("level") == F.col("top"))
    )
    max_corner_distance = _euclidean_norm(
        [
            F.greatest(
                F.col(axis) - F.col(f"low_{axis}"), F.col(f"high_{axis}") - F.col(axis)
            )
            for axis in axes
        ]
    )
    # Pad the radius to allow for floating-point error at the search boundary.
    radius = F.min(max_corner_distance) * (1 + 1e-9) + 2.0**FINEST_LEVEL
    queries = (
        indexed.join(with_shuffle_boundary(eligible_cells), cell_key)
        .groupBy(*RUN, *axes)
        .agg(radius.alias("radius"))
    )
    return queries.withColumn("level", F.floor(F.log2("radius")) + 1)


def _grid_cell(coordinate: Column, level: Column) -> Column:
    """Return the cell index at `level`. Adding zero normalizes -0.0, which `array_distinct` treats as distinct from 0.0."""
    return F.rint(coordinate / F.pow(2.0, level)) + 0.0


def _euclidean_norm(offsets: list[Column]) -> Column:
    return F.sqrt(sum(offset * offset for offset in offsets))
