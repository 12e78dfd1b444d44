"""Cluster the fleet's samples into operating modes with k-means on speed and load.

MLlib's KMeans does not accept initial centres, and its random initialization depends on the
partitioning. This implementation starts from equal-frequency speed bands and can only improve on
them. Each iteration is a single aggregation that returns one row per mode. It runs on the distinct
(speed, load) pairs, which are far fewer than the samples because sensor resolution is limited.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plantlog.analytics.points import machine_samples
from plantlog.functions.numbers import has_variation
from plantlog.scratch import materialize
from plantlog.sources.outputs import write_table

FEATURES = ("shaft_speed", "motor_load")

Centre = tuple[float, float]


def operating_modes(
    readings: DataFrame, output_dir: str, mode_count: int = 4, tolerance: float = 0.002
) -> DataFrame:
    """Return every sample with its `mode_no` and write the `modes` summary table.

    Modes are numbered by ascending mean speed. Both features are scaled by their standard deviation.
    Iteration stops once the fraction of samples closer to another mode's centre than to their own is
    at most `tolerance`. Each iteration lowers the sum of squared distances, which guarantees convergence.
    """
    samples = materialize(machine_samples(readings, FEATURES), "samples")
    stddevs = samples.agg(
        *(F.when(has_variation(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_cols = {
        axis: F.col(name) / stddev if stddev else F.lit(0.0)
        for axis, name, stddev in zip("xy", FEATURES, stddevs)
    }
    scaled = samples.withColumns(scaled_cols)
    pair_counts = materialize(samples.groupBy(*FEATURES).count(), "pairs").withColumns(
        scaled_cols
    )

    assignment = _assign_speed_bands(scaled, mode_count)
    clusters = _summarize_clusters(pair_counts, assignment, assignment)
    for iteration in count() if clusters else ():
        centres = [(cluster.x, cluster.y) for cluster in clusters]
        new_centres = (
            _pick_new_centre(pair_counts, assignment, centres, clusters)
            if len(centres) < mode_count
            else []
        )
        next_assignment = _nearest_centre(centres + new_centres)
        next_clusters = _summarize_clusters(
            pair_counts, next_assignment, _renumber_clusters(assignment, clusters)
        )
        converged = sum(row.moved for row in next_clusters) <= tolerance * sum(
            row.size for row in next_clusters
        )
        # Never stop on the initial bands: they use approximate quantiles, and even a few misassigned samples may be far off.
        if converged and iteration and not new_centres:
            break
        assignment, clusters = next_assignment, next_clusters

    by_speed = sorted(clusters, key=lambda cluster: (cluster.x, cluster.y))
    assigned = scaled.select(
        *samples.columns,
        _renumber_clusters(assignment, by_speed).cast("int").alias("mode_no"),
    )
    centres = (F.avg(name).alias(name) for name in FEATURES)
    write_table(
        assigned.groupBy("mode_no").agg(*centres, F.count("*").alias("sample_count")),
        f"{output_dir}/modes",
    )
    return assigned


def _assign_speed_bands(scaled: DataFrame, band_count: int) -> Column:
    """Bucket samples into equal-frequency speed bands, breaking ties by load."""
    sort_key = F.col("x") + F.col("y") * 1e-9
    probabilities = [band / band_count for band in range(1, band_count)]
    splits = scaled.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 1e-4
    )
    return sum(
        ((sort_key > split).cast("long") for split in splits), F.lit(0).cast("long")
    )


def _summarize_clusters(
    pair_counts: DataFrame, assignment: Column, previous_assignment: Column
) -> list[Row]:
    """Collect the centre, size and number of newly assigned samples of each non-empty cluster."""
    weight = F.col("count")
    return sorted(
        pair_counts.withColumns(
            {"cluster": assignment, "previous": previous_assignment}
        )
        .groupBy("cluster")
        .agg(
            *(
                (F.sum(weight * F.col(axis)) / F.sum(weight)).alias(axis)
                for axis in "xy"
            ),
            F.sum(weight).alias("size"),
            F.sum(
                F.when(F.col("cluster") != F.col("previous"), weight).otherwise(0)
            ).alias("moved"),
            (has_variation("x") | has_variation("y")).alias("divisible"),
        )
        .collect()
    )


def _pick_new_centre(
    pair_counts: DataFrame,
    assignment: Column,
    centres: list[Centre],
    clusters: list[Row],
) -> list[Centre]:
    """Pick the sample farthest from its nearest centre, or return [] if no cluster has distinct samples to split."""
    splittable_ids = [cluster.cluster for cluster in clusters if cluster.divisible]
    if not splittable_ids:
        return []
    farthest = F.max(F.struct(F.array_min(_squared_distances(centres)), "x", "y"))
    sample = (
        pair_counts.filter(assignment.isin(splittable_ids)).agg(farthest).first()[0]
    )
    return [(sample.x, sample.y)]


def _nearest_centre(centres: list[Centre]) -> Column:
    distances = _squared_distances(centres)
    return F.array_position(distances, F.array_min(distances))


def _squared_distances(centres: list[Centre]) -> Column:
    offsets = ((F.col("x") - x, F.col("y") - y) for x, y in centres)
    return F.array(*(dx * dx + dy * dy for dx, dy in offsets))


def _renumber_clusters(assignment: Column, clusters: list[Row]) -> Column:
    """Map each sample's cluster ID to its 1-based position in `clusters`."""
    return F.array_position(
        F.lit([cluster.cluster for cluster in clusters]).cast("array<long>"), assignment
    )
