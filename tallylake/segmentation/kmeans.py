"""Fit k-means models for multiple values of k in shared passes over the data.

Ten restarts of Spark ML's k-means for each of six values of k would scan the customer data about a thousand times.
Instead, a fixed-size weighted sample (a lightweight coreset: Bachem, Lucic and Krause, KDD 2018) is used only to
generate initial centres. Several distinct initializations per k are then refined with Lloyd's algorithm on the full
dataset, and the lowest-cost fit is selected. Each pass over the data updates all of these models together.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.functions.sql import literal, named_columns
from tallylake.segmentation.scaling import Scaler
from tallylake.session import task_count
from tallylake.storage import materialize

logger = logging.getLogger(__name__)

CORESET_SIZE = 4096
RESTARTS = 20
COMPETING_STARTS = 5
DRAWS_PER_CENTRE = 3
MAX_PASSES = 300

# A restart stops and is evaluated once its relative cost improvement per iteration falls below this threshold.
RESTART_GAIN = 5e-4

# A fit has converged when no centre coordinate moves by more than this, in scaled units.
TOLERANCE = 1e-5
SWEEP_TOLERANCE = 1e-2


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a 2D NumPy array."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * other_points.T)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    distances += np.einsum("ij,ij->i", other_points, other_points)
    return np.maximum(distances, 0, out=distances)


def squared_distance_sql(centre: Sequence[float]) -> str:
    """Return a SQL expression for the squared distance from the ``point`` column to a fixed centre."""
    return " + ".join(
        f"pow(point[{axis}] - {literal(float(value))}, 2)"
        for axis, value in enumerate(centre)
    )


@dataclass(frozen=True)
class WeightedPoints:
    """Deduplicated, scaled feature vectors, materialized as ``point``, ``weight`` (customer count) and ``draw``.

    ``draw`` is uniform in [0, 1) and depends only on the seed and the features, so sampling with it is deterministic
    regardless of partitioning.
    """

    rows: DataFrame
    distinct: int
    customers: int
    mean: tuple[float, ...]
    total_squares: float
    seed: int

    @classmethod
    def of(cls, features_df: DataFrame, scaler: Scaler, seed: int) -> WeightedPoints:
        draw_sql = (
            f"pmod(xxhash64({seed}, {', '.join(scaler.features)}), {2**53}) / {2**53}"
        )
        distinct_df = (
            features_df.fillna(0, list(scaler.features))
            .groupBy(*scaler.features)
            .count()
        )
        rows = materialize(
            distinct_df.select(
                *named_columns(point=scaler.point(), weight="count", draw=draw_sql)
            )
        )
        axes = range(len(scaler.features))
        stats = rows.agg(
            *named_columns(
                points="count(*)",
                customers="sum(weight)",
                mean=f"array({', '.join(f'sum(weight * point[{axis}]) / sum(weight)' for axis in axes)})",
                squares=f"sum(weight * ({squared_distance_sql([0.0 for _ in axes])}))",
            )
        ).first()
        if not stats.points:
            return cls(rows, 0, 0, (), 0.0, seed)
        total_squares = stats.squares - stats.customers * sum(
            value**2 for value in stats.mean
        )
        return cls(
            rows, stats.points, stats.customers, tuple(stats.mean), total_squares, seed
        )

    def sample(self, probability_sql: str) -> DataFrame:
        """Sample each point with the given probability, capped at 1, and divide ``weight`` by that probability."""
        capped_sql = f"least({probability_sql}, 1D)"
        return self.rows.where(f"draw < {capped_sql}").select(
            "point", "draw", *named_columns(weight=f"weight / {capped_sql}")
        )


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres, customer counts per cluster and the within-cluster sum of squares (WCSS).

    ``converged`` is false if the centres were still moving after ``MAX_PASSES``.
    """

    centres: np.ndarray
    sizes: tuple[int, ...]
    wcss: float
    converged: bool = False

    @property
    def k(self) -> int:
        return len(self.centres)


def fit_kmeans(
    points: WeightedPoints, k_values: Iterable[int], tolerance: float = TOLERANCE
) -> list[KMeansFit]:
    """Return one fit per k, with centres in ascending lexicographic order."""
    k_values = list(k_values)
    if not k_values:
        return []
    if max(k_values) > points.distinct:
        raise ValueError(
            f"{points.distinct} distinct feature rows cannot form {max(k_values)} clusters"
        )
    variance_share_sql = f"weight * ({squared_distance_sql(points.mean)}) / {literal(points.total_squares or 1.0)}"
    importance_sql = f"(1 / {points.distinct} + weight / {points.customers} + {variance_share_sql}) / 3"
    coreset = (
        points.sample(f"{CORESET_SIZE} * {importance_sql}").toArrow().sort_by("draw")
    )
    sample = to_matrix(coreset["point"])
    weights = coreset["weight"].to_numpy()
    initial_centres = [
        init
        for k in k_values
        for init in _proposals(
            sample, weights, k, np.random.default_rng([points.seed, k])
        )
    ]
    with _cached(points.rows):
        candidates = _run_lloyd_iterations(
            points, initial_centres, max(tolerance, SWEEP_TOLERANCE)
        )
        best_fits = [
            min(
                (fit for fit in candidates if fit.k == k),
                key=lambda fit: _round_cost(fit.wcss),
            )
            for k in k_values
        ]
        if tolerance < SWEEP_TOLERANCE:
            best_fits = _run_lloyd_iterations(
                points, [fit.centres for fit in best_fits], tolerance
            )
    return _report_fits(best_fits)


def refine_centres(
    points: WeightedPoints,
    initial_centres: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm on all points from each set of initial centres."""
    with _cached(points.rows):
        return _report_fits(_run_lloyd_iterations(points, initial_centres, tolerance))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _round_cost(cost: float) -> float:
    """Round off floating-point differences caused by summation order, so that reruns select the same fit."""
    return float(f"{cost:.9e}")


def _report_fits(fits: list[KMeansFit]) -> list[KMeansFit]:
    for fit in fits:
        if not fit.converged:
            logger.warning(
                "K-means with k = %d had not converged after %d passes",
                fit.k,
                MAX_PASSES,
            )
    return fits


def _run_lloyd_iterations(
    points: WeightedPoints, initial_centres: Sequence[np.ndarray], tolerance: float
) -> list[KMeansFit]:
    active = dict(enumerate(initial_centres))
    fits = {}
    for _ in range(MAX_PASSES):
        for (model_id, centres), sums in zip(
            list(active.items()),
            _aggregate_cluster_sums(points.rows, list(active.values())),
        ):
            order = np.lexsort(centres.T[::-1])
            fits[model_id] = KMeansFit(
                centres[order],
                tuple(int(size) for size in sums[order, 0]),
                float(sums[:, 1].sum()),
            )
            active[model_id] = _update_centres(sums, centres)
            if not sums[:, 0].all():
                active[model_id][sums[:, 0].argmin()] = _find_farthest_point(
                    points.rows, centres
                )
            elif np.abs(active[model_id] - centres).max() <= tolerance:
                fits[model_id] = replace(fits[model_id], converged=True)
                del active[model_id]
        if not active:
            break
    return [fits[model_id] for model_id in range(len(initial_centres))]


def _compute_weighted_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and its weighted sums of squared distances and of each coordinate."""
    distances = squared_distances(points, centres)
    labels = distances.argmin(axis=1)
    terms = (1, distances[np.arange(len(points)), labels], *points.T)
    return np.stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms], axis=1
    )


def _update_centres(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.divide(
        sums[:, 2:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )


def _aggregate_cluster_sums(
    rows: DataFrame, model_centres: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate cluster sums for all models in one pass. The task count is bounded and each task emits one small row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            batch_points, weights = (
                to_matrix(batch["point"]),
                batch["weight"].to_numpy(),
            )
            sums = np.concatenate(
                [
                    _compute_weighted_sums(batch_points, weights, centres)
                    for centres in model_centres
                ]
            )
            total = sums if total is None else total + sums
        if total is not None:
            yield pa.record_batch({"sums": [total.ravel()]})

    coalesced_df = rows.select("point", "weight").coalesce(
        task_count(rows.sparkSession)
    )
    total = to_matrix(
        coalesced_df.mapInArrow(sum_partition, "sums array<double>").toArrow()["sums"]
    ).sum(axis=0)
    offsets = np.cumsum([len(centres) for centres in model_centres])
    return np.split(total.reshape(offsets[-1], -1), offsets[:-1])


def _find_farthest_point(rows: DataFrame, centres: np.ndarray) -> list[float]:
    """Return the point farthest from its nearest centre, used to reinitialize an empty cluster."""
    distance_sql = f"array_min(array({', '.join(map(squared_distance_sql, centres))}))"
    return (
        rows.agg(*named_columns(point=f"max(struct({distance_sql}, point)).point"))
        .first()
        .point
    )


def _proposals(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the best distinct initializations from greedy k-means++ (best of several draws per centre) on the coreset."""

    def run_restart() -> tuple[float, np.ndarray]:
        centre_indices = []
        min_distances = np.full(len(sample), np.inf)
        sampling_weights = weights
        for num_draws in [1] + [DRAWS_PER_CENTRE] * (k - 1):
            candidates = np.searchsorted(
                sampling_weights.cumsum(),
                rng.random(num_draws) * sampling_weights.sum(),
            ).clip(max=len(sample) - 1)
            distances = np.minimum(
                min_distances, squared_distances(sample[candidates], sample)
            )
            best = (distances @ weights).argmin()
            centre_indices = [*centre_indices, candidates[best]]
            min_distances = distances[best]
            sampling_weights = weights * distances[best]
        return refine_on_coreset(sample[centre_indices], RESTART_GAIN)

    def refine_on_coreset(
        centres: np.ndarray, min_improvement: float
    ) -> tuple[float, np.ndarray]:
        cost = np.inf
        while True:
            sums = _compute_weighted_sums(sample, weights, centres)
            cost, previous_cost = sums[:, 1].sum(), cost
            if cost >= previous_cost * (1 - min_improvement):
                return cost, centres
            centres = _update_centres(sums, centres)

    centres_by_cost: dict[float, np.ndarray] = {}
    for _, centres in sorted(
        (run_restart() for _ in range(RESTARTS)), key=lambda result: result[0]
    ):
        cost, centres = refine_on_coreset(centres, 0)
        centres_by_cost.setdefault(_round_cost(cost), centres)
        if len(centres_by_cost) == COMPETING_STARTS:
            break
    return list(centres_by_cost.values())
