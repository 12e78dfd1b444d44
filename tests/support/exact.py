"""Single-machine reference implementations of the statistical jobs."""

import math
from operator import itemgetter

import numpy as np
import pytest

from tests.support.brute_force import group_by


def matrix(rows: list[dict], columns) -> np.ndarray:
    return np.array(
        [[row[column] for column in columns] for row in rows], dtype=float
    ).reshape(-1, len(columns))


def standardize(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def clip(values: list[float]) -> dict:
    retained = values
    for iteration in range(11):
        mean = (
            math.fsum(retained) / len(retained)
            if min(retained) < max(retained)
            else retained[0]
        )
        stddev = (
            math.sqrt(
                math.fsum((x - mean) ** 2 for x in retained) / (len(retained) - 1)
            )
            if retained[1:]
            else None
        )
        inliers = [x for x in retained if abs(x - mean) <= 3 * (stddev or 0)]
        if len(inliers) == len(retained) or iteration == 10:
            break
        retained = inliers
    counts = {
        "point_count": len(values),
        "kept_count": len(retained),
        "rounds": iteration,
    }
    return {**counts, "baseline_mean": mean, "baseline_stddev": stddev}


def squared_mahalanobis(values: np.ndarray) -> list[float]:
    z_scores = standardize(values)
    covariance = z_scores.T @ z_scores / len(z_scores) + 0.001 * np.eye(
        z_scores.shape[1]
    )
    return (z_scores * np.linalg.solve(covariance, z_scores.T).T).sum(axis=1).tolist()


def assert_nearest_neighbors(
    result: list[dict], runs: list[dict], feature_cols: list[str]
) -> None:
    run_key = itemgetter("event", "plant_code", "machine_no")
    get_vector = itemgetter(*feature_cols)
    neighbors_by_run = group_by(sorted(result, key=itemgetter("place")), run_key)
    assert set(neighbors_by_run) <= set(map(run_key, runs))
    for event_runs in group_by(runs, itemgetter("event")).values():
        for run in event_runs:
            others = (other for other in event_runs if other is not run)
            exact_distances = {
                run_key(other)[1:]: math.dist(get_vector(run), get_vector(other))
                for other in others
            }
            rows = neighbors_by_run[run_key(run)]
            peers = [(row["peer_plant"], row["peer_machine"]) for row in rows]
            distances = [row["distance"] for row in rows]
            assert [row["place"] for row in rows] == list(range(1, len(set(peers)) + 1))
            assert distances == pytest.approx(
                [exact_distances[peer] for peer in peers], rel=1e-12, abs=1e-9
            )
            assert distances == pytest.approx(
                sorted(exact_distances.values())[:3], rel=1e-12, abs=1e-6
            )


def assert_valid_mode_clusters(samples: list[dict]) -> None:
    """Check for up to four converged, speed-ordered clusters that fit at least as well as equal-size speed bins."""
    features = matrix(samples, ["shaft_speed", "motor_load"])
    points = standardize(features)
    modes = np.array([sample["mode_no"] for sample in samples])
    distinct_count = len(np.unique(features, axis=0))
    assert sorted(set(modes)) == list(range(1, min(4, distinct_count) + 1))
    assert len(np.unique(np.c_[features, modes], axis=0)) == distinct_count
    centroids = np.array(
        [points[modes == mode].mean(axis=0) for mode in sorted(set(modes))]
    )
    assert np.all(np.diff(centroids[:, 0]) >= -1e-12)
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == modes) >= 0.99
    speed_bins = np.array_split(
        points[np.lexsort(features.T[::-1])], min(4, len(points))
    )
    baseline_cost = sum(
        np.square(speed_bin - speed_bin.mean(axis=0)).sum() for speed_bin in speed_bins
    )
    assert (
        squared_distances[np.arange(len(modes)), modes - 1].sum()
        <= baseline_cost + 1e-9
    )
