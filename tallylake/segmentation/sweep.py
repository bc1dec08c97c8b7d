"""Select the number of clusters by sweeping over k."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake.segmentation.kmeans import (
    SWEEP_TOLERANCE,
    KMeansFit,
    WeightedPoints,
    fit_kmeans,
)
from tallylake.segmentation.silhouette import estimate_mean_silhouettes
from tallylake.session import create_local_df

K_RANGE = range(2, 8)


@dataclass(frozen=True)
class Candidate:
    fit: KMeansFit
    silhouette: float
    calinski_harabasz: float


def sweep_k(
    points: WeightedPoints, k_values: Iterable[int] = K_RANGE
) -> list[Candidate]:
    """Fit and score each k that is below the number of distinct points, in ascending order."""

    def calinski_harabasz(fit: KMeansFit) -> float:
        between = (points.total_squares - fit.wcss) / (fit.k - 1)
        within = fit.wcss / (points.customers - fit.k)
        return between / within if within else float("inf")

    fits = fit_kmeans(
        points, sorted(k for k in k_values if k < points.distinct), SWEEP_TOLERANCE
    )
    return [
        Candidate(fit, score, calinski_harabasz(fit))
        for fit, score in zip(fits, estimate_mean_silhouettes(points, fits))
    ]


def best_by_silhouette(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the highest silhouette score. Ties go to the first, which is the smallest k in a sweep."""
    return max(candidates, key=lambda candidate: candidate.silhouette)


def build_sweep_report(
    spark: SparkSession, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return the scores for each k, flagging the k that each selection method recommends.

    The elbow is the last of the three consecutive k values with the largest second difference in WCSS.
    """
    fits = [candidate.fit for candidate in candidates]
    second_diffs = {
        last.k: first.wcss - 2 * middle.wcss + last.wcss
        for first, middle, last in zip(fits, fits[1:], fits[2:])
    }
    rows = [
        (
            candidate.fit.k,
            candidate.fit.wcss,
            candidate.silhouette,
            candidate.calinski_harabasz,
            candidate is best_by_silhouette(candidates),
            candidate is max(candidates, key=lambda other: other.calinski_harabasz),
            candidate.fit.k
            == max(second_diffs, key=second_diffs.get, default=fits[0].k),
        )
        for candidate in candidates
    ]
    schema = """
        k int, wcss double, silhouette double, calinski_harabasz double,
        best_silhouette boolean, best_calinski boolean, is_elbow boolean"""
    return create_local_df(spark, rows, schema)
