"""Estimate the mean Euclidean silhouette score in time linear in the number of customers.

The exact mean requires all pairwise distances, and Spark ML offers only a squared Euclidean variant. This module scores
a fixed-size random sample of points (probes) exactly, against all customers. Scores lie between -1 and 1, so the
standard error of their mean is below 1 / sqrt(probes), even for heavy-tailed features.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.functions.numbers import safe_divide
from tallylake.functions.sql import named_columns
from tallylake.operators.relational import union_all
from tallylake.segmentation.kmeans import (
    KMeansFit,
    WeightedPoints,
    to_matrix,
    squared_distances,
)
from tallylake.storage import materialize

PROBES = 6000
PROBES_PER_CLUSTER = 1500

# All probes in a pass are sent to every task, so larger samples are split across multiple passes.
PROBES_PER_PASS = 200_000

_POINTS_PER_TASK = 1_000_000
_DISTANCES_PER_BATCH = 250_000

# Maps a record batch to cluster labels, with one column per clustering.
Labeller = Callable[[pa.RecordBatch], np.ndarray]


def quality_label(silhouette: str) -> str:
    return f"""
        CASE
            WHEN {silhouette} < 0.3D THEN 'Poor' WHEN {silhouette} < 0.5D THEN 'Fair'
            WHEN {silhouette} < 0.7D THEN 'Good' WHEN {silhouette} >= 0.7D THEN 'Excellent'
        END"""


def compute_probe_silhouettes(
    members_df: DataFrame, probes_df: DataFrame, labeller: Labeller
) -> DataFrame:
    """Return ``clustering``, ``cluster_id``, ``weight`` and ``silhouette`` for each probe and clustering.

    Both DataFrames need ``point`` and ``weight``, the number of customers that the point or probe represents.
    """
    sample = probes_df.limit(PROBES_PER_PASS + 1).toArrow()
    if sample.num_rows <= PROBES_PER_PASS:
        return _compute_sample_silhouettes(
            members_df, sample.combine_chunks(), labeller
        )
    num_passes = math.ceil(probes_df.count() / PROBES_PER_PASS)
    bucketed_df = materialize(
        probes_df.select(
            "*",
            *named_columns(
                turn=f"pmod(xxhash64(monotonically_increasing_id()), {num_passes})"
            ),
        )
    )
    return union_all(
        materialize(
            _compute_sample_silhouettes(
                members_df,
                bucketed_df.where(f"turn = {bucket}").toArrow().combine_chunks(),
                labeller,
            )
        )
        for bucket in range(num_passes)
    )


def _compute_sample_silhouettes(
    members_df: DataFrame, sample: pa.Table, labeller: Labeller
) -> DataFrame:
    def sum_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, sums = to_matrix(sample["point"]), {}
        chunk_size = max(_DISTANCES_PER_BATCH // len(probes), 1)
        for batch in batches:
            points, labels, weights = (
                to_matrix(batch["point"]),
                labeller(batch),
                batch["weight"].to_numpy(),
            )
            cluster_keys = [
                (clustering, cluster_id)
                for clustering, ids in enumerate(labels.T)
                for cluster_id in np.unique(ids)
            ]
            cluster_weights = np.stack(
                [
                    weights * (labels[:, clustering] == cluster_id)
                    for clustering, cluster_id in cluster_keys
                ]
            ).astype(float)
            distance_sums = sum(
                cluster_weights[:, start : start + chunk_size]
                @ np.sqrt(squared_distances(points[start : start + chunk_size], probes))
                for start in range(0, len(points), chunk_size)
            )
            for cluster, row in zip(
                cluster_keys,
                np.column_stack([cluster_weights.sum(axis=1), distance_sums]),
            ):
                sums[cluster] = sums.get(cluster, 0) + row
        probe_labels = labeller(sample)
        for (clustering, cluster), row in sums.items():
            yield pa.record_batch(
                {
                    "clustering": np.full(len(probes), clustering),
                    "probe": np.arange(len(probes)),
                    "cluster_id": probe_labels[:, clustering].astype(np.int32),
                    "weight": sample["weight"].to_numpy(),
                    "other_id": np.full(len(probes), cluster, np.int32),
                    "members": np.full(len(probes), row[0]),
                    "distance": row[1:],
                }
            )

    schema = """
        clustering bigint, probe bigint, cluster_id int, weight double, other_id int, members double, distance double"""
    probe_keys = ["clustering", "probe", "cluster_id", "weight"]
    parallelism = members_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = members_df.repartition(
        max(parallelism, members_df.count() // _POINTS_PER_TASK)
    )
    return (
        (partitioned_df if sample.num_rows else partitioned_df.limit(0))
        .mapInArrow(sum_distances, schema)
        .repartition("probe")
        .groupBy(*probe_keys, "other_id")
        .agg(
            *named_columns(
                mean="try_divide(sum(distance), sum(members) - INT(other_id = cluster_id))"
            )
        )
        .groupBy(*probe_keys)
        .agg(
            *named_columns(
                a="max(if(other_id = cluster_id, mean, NULL))",
                b="min(if(other_id = cluster_id, NULL, mean))",
            )
        )
        .select(
            "clustering",
            "cluster_id",
            "weight",
            *named_columns(silhouette=safe_divide("b - a", "greatest(a, b)")),
        )
    )


def estimate_mean_silhouettes(
    points: WeightedPoints, fits: Sequence[KMeansFit]
) -> list[float]:
    """Estimate the mean silhouette score of each fit. All fits share the same probes, so distances are computed once."""
    if not fits:
        return []
    model_centres = [fit.centres for fit in fits]

    def assign_clusters(batch: pa.RecordBatch) -> np.ndarray:
        batch_points = to_matrix(batch["point"])
        return np.stack(
            [
                squared_distances(batch_points, centres).argmin(axis=1)
                for centres in model_centres
            ],
            axis=1,
        )

    scores_df = compute_probe_silhouettes(
        points.rows,
        points.sample(f"{PROBES} * weight / {points.customers}"),
        assign_clusters,
    )
    means = dict(
        scores_df.groupBy("clustering")
        .agg(*named_columns(mean="sum(weight * silhouette) / sum(weight)"))
        .collect()
    )
    return [means[index] for index in range(len(fits))]
