"""K-means clustering of incidents into risk profiles.

Lloyd's algorithm runs on all points, with one aggregation per pass. It is initialised from the best
of many trials on a fixed-size 2D histogram, so it usually converges in three passes and avoids the
poor local optima of a single random initialisation. MLlib's `KMeans` does not accept initial
centres, and would need dozens of passes for each restart and each profile count.
"""

import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aftermath.functions.aggregates import stable_mean
from aftermath.model.impact_space import build_impact_points
from aftermath.model.splits import SEED
from aftermath.operators.dashboard import incident_count
from aftermath.plans.staging import cached
from aftermath.schemas import LOSS, PROFILE_ID, USERS

PROFILE_COUNT = 4

Centres = Sequence[tuple[float, float]]

# The histogram spans +/-4 standard deviations and clips outliers: at most 129 x 129 cells.
_CELLS_PER_DEVIATION = 16
_EDGE_CELL = 64

_TRIALS = 12
_MAX_PASSES = 100

# Convergence tolerance: the maximum fraction of points that are closer to another cluster's mean.
_SETTLED_SHARE = 0.005


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and a summary of each non-empty cluster, in centre order."""

    centres: Centres
    clusters: list[Row]

    @property
    def point_count(self) -> int:
        return sum(cluster.incident_count for cluster in self.clusters)


def fit_profiles(
    incidents: DataFrame, profile_count: int = PROFILE_COUNT
) -> tuple[DataFrame, list[Row]]:
    """Return incidents with a known impact, labelled with `risk_profile_id`, and profile summaries.

    Ids start at 0 in ascending order of mean loss, and the summaries follow the same order.
    """
    points, _ = build_impact_points(incidents)
    clustering = fit_clusterings(points, [profile_count])[profile_count]
    by_loss = sorted(
        clustering.clusters, key=lambda cluster: (cluster.mean_loss, cluster.mean_y)
    )
    centre_order = F.lit([cluster.centre_no for cluster in by_loss]).cast("array<int>")
    profile_id = F.array_position(centre_order, _nearest_centre(clustering.centres)) - 1
    return points.select(*incidents.columns, profile_id.alias(PROFILE_ID)), by_loss


def sweep_profile_counts(
    incidents: DataFrame, k_values: Iterable[int] = range(2, 7)
) -> DataFrame:
    """Return each cluster's centre, size and sum of squared distances for several values of k."""
    points, _ = build_impact_points(incidents)
    clusterings = fit_clusterings(points, k_values)
    centres = {k: sorted(clustering.centres) for k, clustering in clusterings.items()}
    coordinates = F.lit(
        [list(map(list, centre_set)) for centre_set in centres.values()]
    )
    by_k = F.map_from_arrays(
        F.lit(list(centres)), coordinates.cast("array<array<array<double>>>")
    )
    centre = by_k[F.col("profile_count")][F.col("centre_no")]
    point_count = max(clustering.point_count for clustering in clusterings.values())
    return _summarize_clusters(
        _assign_clusters(points, *item) for item in centres.items()
    ).select(
        "profile_count",
        "centre_no",
        centre[0].alias("centre_loss"),
        centre[1].alias("centre_users"),
        "incident_count",
        "squared_distance",
        F.lit(point_count).cast("long").alias("total_count"),
    )


def fit_clusterings(
    points: DataFrame, k_values: Iterable[int]
) -> dict[int, Clustering]:
    """Run k-means for each value of k. All runs iterate together over one cached DataFrame.

    The returned centres are means over the full data, never the initial centres. They are the
    latest for which another pass confirmed that nearly every point is closest to its cluster mean.
    """
    with cached(points.select("x", "y", LOSS, USERS)) as cached_points:
        cells = _histogram(cached_points)
        pending = {k: _starting_centres(cells, k) for k in k_values}
        clusterings: dict[int, Clustering] = {}
        previous: dict[int, Centres] = {}
        for iteration in range(_MAX_PASSES):
            assignments = [
                _assign_clusters(cached_points, k, centres, previous.get(k, ()))
                for k, centres in pending.items()
            ]
            summaries = sorted(_summarize_clusters(assignments).collect())
            for k, centres in list(pending.items()):
                clusters = [row for row in summaries if row.profile_count == k]
                clustering = Clustering(centres, clusters)
                reassigned = sum(cluster.moved for cluster in clusters)
                converged = (
                    k in previous
                    and reassigned <= _SETTLED_SHARE * clustering.point_count
                )
                if converged and iteration > 1:
                    del pending[k]
                    continue
                clusterings[k] = clustering
                pending[k] = _next_centres(clusters, k)
                # Reassignments can only be counted while the centre indices are stable.
                if len(pending[k]) == len(clustering.clusters) == len(centres):
                    previous[k] = centres
                else:
                    previous.pop(k, None)
            if not pending:
                return clusterings
    warnings.warn(
        f"k-means did not settle in {_MAX_PASSES} passes for k in {sorted(pending)}."
    )
    return clusterings


def _squared_distances(centres: Centres) -> Column:
    """Return the squared distance to each centre. Uses SQL text as it is rebuilt on every pass."""
    terms = [f"(x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D)" for x, y in centres]
    return F.expr(f"CAST(array({', '.join(terms)}) AS ARRAY<DOUBLE>)")


def _nearest_centre(centres: Centres) -> Column:
    """Return the index of the nearest centre, breaking ties by lowest index."""
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _assign_clusters(
    points: DataFrame, count: int, centres: Centres, previous: Centres = ()
) -> DataFrame:
    """Assign each point to its nearest centre, flagging changes from the `previous` centres."""
    nearest = _nearest_centre(centres)
    return points.withColumns(
        {
            "profile_count": F.lit(count),
            "centre_no": nearest,
            "distance": F.array_min(_squared_distances(centres)),
            "has_moved": nearest != _nearest_centre(previous),
        }
    )


def _summarize_clusters(assignments: Iterable[DataFrame]) -> DataFrame:
    """Aggregate the assignments to one row per profile count and non-empty cluster."""
    return (
        reduce(DataFrame.union, assignments)
        .groupBy("profile_count", "centre_no")
        .agg(
            incident_count(),
            F.count_if("has_moved").alias("moved"),
            F.sum("distance").alias("squared_distance"),
            stable_mean("x").alias("mean_x"),
            stable_mean("y").alias("mean_y"),
            stable_mean(LOSS).alias("mean_loss"),
            F.avg(USERS).alias("mean_users"),
            F.max("x").alias("max_x"),
            F.max("y").alias("max_y"),
        )
    )


def _next_centres(clusters: Sequence[Row], count: int) -> Centres:
    """Return the cluster means, splitting the highest-cost clusters if there are too few."""
    extra_centres = [
        (c.max_x, c.mean_y) if c.max_x > c.mean_x else (c.mean_x, c.max_y)
        for c in sorted(clusters, key=lambda cluster: -cluster.squared_distance)
        if c.max_x > c.mean_x or c.max_y > c.mean_y
    ]
    return ([(cluster.mean_x, cluster.mean_y) for cluster in clusters] + extra_centres)[
        :count
    ]


def _histogram(points: DataFrame) -> np.ndarray:
    """Return the mean x, mean y and point count of each non-empty grid cell."""

    def cell_index(axis: str) -> Column:
        index = F.floor(F.col(axis) * _CELLS_PER_DEVIATION)
        return F.least(F.greatest(index, F.lit(-_EDGE_CELL)), F.lit(_EDGE_CELL))

    cells = points.groupBy(cell_index("x"), cell_index("y")).agg(
        F.avg("x"), F.avg("y"), F.count("*")
    )
    return np.array([row[2:] for row in sorted(cells.collect())]).reshape(-1, 3)


def _starting_centres(cells: np.ndarray, count: int) -> Centres:
    if len(cells) <= count:
        return [(x, y) for x, y, _ in cells.tolist()]
    rng = np.random.default_rng(SEED)
    trials = [
        _cluster_cells(cells[:, :2], cells[:, 2], count, rng) for _ in range(_TRIALS)
    ]
    return min(trials)[1]


def _cluster_cells(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, Centres]:
    """Run one weighted k-means++ trial on the histogram and return its cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (points[:, 0] - centres[:, :1]) ** 2 + (
            points[:, 1] - centres[:, 1:]
        ) ** 2

    centres, sampling_weights = np.empty((0, 2)), weights
    while len(centres) < count and sampling_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=0)

    cost = np.inf
    for _ in range(_MAX_PASSES):
        distance_matrix = squared_distances(centres)
        cost, previous_cost = weights @ distance_matrix.min(axis=0), cost
        if cost >= previous_cost * (1 - 1e-5):
            break
        nearest = distance_matrix.argmin(axis=0)
        for index in np.unique(nearest):
            members = nearest == index
            centres[index] = weights[members] @ points[members] / weights[members].sum()
    return cost, [(x, y) for x, y in centres.tolist()]
