"""End-to-end segmentation pipeline, from the customer summary to labelled customers, reports and a saved model."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.segmentation import personas
from tallylake.segmentation.features import (
    BUSINESS_FEATURES,
    STRATEGIES,
    all_features,
    own_features,
    select_features,
)
from tallylake.segmentation.kmeans import WeightedPoints, refine_centres
from tallylake.segmentation.model import SEED, SegmentationModel
from tallylake.segmentation.scaling import Scaler
from tallylake.segmentation.sweep import (
    K_RANGE,
    best_by_silhouette,
    sweep_k,
    build_sweep_report,
)
from tallylake.storage import materialize, write_json, write_table
from tallylake.warehouse.summary import SummarySnapshot


@dataclass(frozen=True)
class SegmentationSettings:
    """Pipeline settings. ``snapshot`` defaults to the summary's latest date; ``k_min`` and ``k_max`` are inclusive."""

    snapshot: date | None = None
    min_transactions: int = 1
    strategy: str = "business"
    k_min: int = K_RANGE[0]
    k_max: int = K_RANGE[-1]
    seed: int = SEED

    def __post_init__(self) -> None:
        checks = {
            "the snapshot must be a date": self.snapshot is None
            or isinstance(self.snapshot, date),
            "the minimum of transactions cannot be negative": self.min_transactions
            >= 0,
            f"the feature strategy must be one of {', '.join(STRATEGIES)}": self.strategy
            in STRATEGIES,
            "the range of k must start at 2 or more and not be empty": 2
            <= self.k_min
            <= self.k_max,
            "the seed must be between 0 and 2**32 - 1": 0 <= self.seed < 2**32,
        }
        if errors := [message for message, passed in checks.items() if not passed]:
            raise ValueError("Invalid segmentation settings: " + "; ".join(errors))


def get_snapshot_features(
    snapshot: SummarySnapshot, with_top_materials: bool = False
) -> DataFrame:
    """Compute and materialize the features of every customer in a summary snapshot."""
    build_features = all_features if with_top_materials else own_features
    return materialize(build_features(snapshot.by_material(), snapshot.rows))


def score_snapshot(
    summary_df: DataFrame, model_dir: str, snapshot_date: date | None = None
) -> DataFrame:
    """Return the features, cluster and persona of a snapshot's customers, using a saved model without refitting."""
    model = SegmentationModel.load(summary_df.sparkSession, model_dir)
    needs_top_materials = not set(model.scaler.features) <= set(BUSINESS_FEATURES)
    return model.score(
        get_snapshot_features(
            SummarySnapshot.load(summary_df, snapshot_date), needs_top_materials
        )
    )


def segment(
    summary_df: DataFrame,
    output_dir: str,
    settings: SegmentationSettings = SegmentationSettings(),
) -> DataFrame:
    """Cluster customers, selecting k by silhouette score, and return each customer's features, cluster and persona.

    Writes the ``customer_segments`` table, the model, ``results.json`` and ``executive_summary.json`` to ``output_dir``.
    """
    spark = summary_df.sparkSession
    snapshot = SummarySnapshot.load(
        summary_df, settings.snapshot, settings.min_transactions
    )
    features_df = get_snapshot_features(
        snapshot, with_top_materials=settings.strategy != "business"
    )
    selected_features = select_features(features_df, settings.strategy)
    if not selected_features:
        raise ValueError("No feature varies enough to cluster on")
    scaler = Scaler.standard(features_df, selected_features)
    points = WeightedPoints.of(features_df, scaler, settings.seed)

    candidates = sweep_k(points, range(settings.k_min, settings.k_max + 1))
    if not candidates:
        raise ValueError(
            f"{points.distinct} customers with distinct features are too few to try k = {settings.k_min}"
        )
    best = best_by_silhouette(candidates)
    (fit,) = refine_centres(points, [best.fit.centres])

    model = SegmentationModel(
        scaler, fit.centres.tolist(), snapshot=snapshot.snapshot.isoformat()
    )
    clusters = personas.name_clusters(model.score(features_df)).collect()
    model = replace(
        model, personas={cluster.cluster_id: cluster.persona for cluster in clusters}
    )
    model.save(spark, output_dir)
    metadata_columns = [
        lit(snapshot.snapshot).alias("snapshot_date"),
        lit(fit.k).alias("k"),
    ]
    labelled_df = model.score(features_df).select(
        *features_df.columns, *metadata_columns, "cluster_id", "persona"
    )
    segments_df = write_table(labelled_df, output_dir, "customer_segments")

    overview = {
        "snapshot": snapshot.snapshot,
        "customers": points.customers,
        "materials": len(snapshot.materials),
    }
    model_summary = dict(
        features=selected_features,
        k=fit.k,
        wcss=fit.wcss,
        converged=fit.converged,
        silhouette=best.silhouette,
    )
    results = {
        "settings": asdict(settings),
        "data": overview,
        "k_sweep": [
            row.asDict() for row in build_sweep_report(spark, candidates).collect()
        ],
        "model": model_summary,
        "clusters": [cluster.asDict() for cluster in clusters],
    }
    write_json(spark, f"{output_dir}/results.json", results)
    findings = {
        "data": overview,
        "model": model_summary,
        "personas": personas.executive_summary(personas.kpis(segments_df)),
    }
    write_json(spark, f"{output_dir}/executive_summary.json", findings)
    return segments_df
