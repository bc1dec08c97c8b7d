"""Segmentation jobs for a data folder. If ``output`` is omitted, jobs write to a new folder under the shared folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallylake.functions.sql import named_columns
from tallylake.segmentation import backfill, clusters, features, personas
from tallylake.segmentation.features import BUSINESS_FEATURES, FEATURES
from tallylake.segmentation.kmeans import WeightedPoints, fit_kmeans
from tallylake.segmentation.model import SEED, SegmentationModel, fit_named_clusters
from tallylake.segmentation.regression import fit_least_squares
from tallylake.segmentation.run import SegmentationSettings, segment
from tallylake.segmentation.scaling import Scaler, apply_scalers
from tallylake.segmentation.sweep import sweep_k, build_sweep_report
from tallylake.session import create_local_df
from tallylake.sources.tables import CUSTOMERS, read_table
from tallylake.storage import materialize, new_folder_path, write_json, write_table
from tallylake.warehouse import persona_history, summary
from tallylake.warehouse.build import summary_as_of
from tallylake.warehouse.inputs import (
    get_or_build_warehouse,
    read_assignments,
    read_measures,
)
from tallylake.warehouse.jobs import marts_customer_summary
from tallylake.warehouse.marts import FACT_GRAIN, aggregate_measures
from tallylake.warehouse.persona_history import PERSONA_BY_CLUSTER
from tallylake.warehouse.views import DEFAULT_RULES

PRIOR_YEAR_SETTINGS = SegmentationSettings(
    snapshot=date(2023, 12, 1), min_transactions=3, k_max=8
)


def _load_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_features_as_of(
        None, read_measures(spark, data_dir), read_table(spark, data_dir, CUSTOMERS)
    )


def _build_features_as_of(
    snapshot: date | None, measures: DataFrame, customers: DataFrame
) -> DataFrame:
    return features.own_features(
        summary.compute_material_metrics(measures, snapshot), customers
    )


def _load_current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.get_current_members(
        _load_customer_features(spark, data_dir),
        read_table(spark, data_dir, "cluster_history"),
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's volume, frequency, variety, concentration, FOC ratio and top-material features."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return features.all_features(
        summary.compute_material_metrics(read_measures(spark, data_dir)), customers
    )


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every customer feature."""
    return features.describe(materialize(customer_features(spark, data_dir)))


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features the business, statistical and hybrid strategies select for clustering."""
    return features.build_selection_report(customer_features(spark, data_dir))


def feature_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply standard and robust scaling to every feature; save the scaler parameters to ``scalers.json`` for reuse."""
    features_df = materialize(customer_features(spark, data_dir))
    standard = Scaler.standard(features_df, FEATURES)
    robust = Scaler.robust(features_df, FEATURES)
    scalers = {"standard": asdict(standard), "robust": asdict(robust)}
    write_json(
        spark, f"{output or new_folder_path(spark, 'scaling')}/scalers.json", scalers
    )
    return apply_scalers(features_df, standard, robust)


def kmeans_k_sweep(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Fit k-means for k from 2 to 7 and report the best k by silhouette, elbow method and Calinski-Harabasz score."""
    features_df = materialize(
        _load_customer_features(spark, data_dir).select(*BUSINESS_FEATURES)
    )
    return build_sweep_report(
        spark,
        sweep_k(
            WeightedPoints.of(
                features_df, Scaler.standard(features_df, BUSINESS_FEATURES), seed
            )
        ),
    )


def kmeans_hybrid_fit(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Fit k-means on the hybrid feature set with robust scaling, and return the scaled and unscaled centroids."""
    features_df = materialize(customer_features(spark, data_dir))
    scaler = Scaler.robust(features_df, features.select_features(features_df, "hybrid"))
    (fit,) = fit_kmeans(WeightedPoints.of(features_df, scaler, seed), [k])
    centroid_rows = [
        (cluster_id, *coordinate, fit.sizes[cluster_id], fit.wcss)
        for cluster_id, centroid in enumerate(fit.centres.tolist())
        for coordinate in zip(scaler.features, centroid, scaler.unscaled(centroid))
    ]
    schema = "cluster_id int, feature string, scaled_centre double, centre double, customer_count bigint, wcss double"
    return create_local_df(spark, centroid_rows, schema)


def regression_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression for quantity sold. The quality gate passes if R-squared exceeds 0.5."""
    predictors = ["total_sold_transactions", "active_materials_count", "foc_ratio"]
    fit = fit_least_squares(
        _load_customer_features(spark, data_dir), "total_sold_quantity", predictors
    )
    schema = """
        training_rows bigint, intercept double, coef_transactions double, coef_materials double,
        coef_foc_ratio double, r2 double, status string"""
    return create_local_df(
        spark,
        [(fit.training_rows, fit.intercept, *fit.coefficients, fit.r2, fit.status)],
        schema,
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current cluster's size, unscaled centroid and mean distance to the centroid."""
    return clusters.profile_clusters(_load_current_members(spark, data_dir))


def cluster_feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current clusters on each business feature, with performance labels and bands."""
    return clusters.rank_clusters(_load_current_members(spark, data_dir))


def silhouette_estimate(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate the Euclidean silhouette scores of the current clusters and label the overall clustering quality."""
    return clusters.estimate_silhouettes(_load_current_members(spark, data_dir), seed)


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster separation metrics for each historical period using point-in-time features."""
    members = clusters.get_members_by_period(
        read_measures(spark, data_dir),
        read_table(spark, data_dir, CUSTOMERS),
        read_assignments(spark, data_dir),
    )
    return clusters.compute_separation_by_period(members)


def persona_assignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign personas to the current clusters; also write ``persona_profiles`` with description, strategy and size."""
    output = output or new_folder_path(spark, "personas")
    cluster_personas = write_table(
        personas.name_clusters(_load_current_members(spark, data_dir)),
        output,
        "cluster_personas",
    )
    write_table(personas.profile_personas(cluster_personas), output, "persona_profiles")
    return cluster_personas


def persona_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the current clusters to personas and return each persona's description, strategy, clusters and size."""
    return personas.profile_personas(
        personas.name_clusters(_load_current_members(spark, data_dir))
    )


def _compute_current_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_assignments = persona_history.get_latest_per_customer(
        read_table(spark, data_dir, "cluster_history"), "cluster_id"
    )
    customers = _load_customer_features(spark, data_dir).join(
        latest_assignments, "customer_id", "left"
    )
    return personas.kpis(
        customers.select("*", *named_columns(persona=persona_history.persona_name()))
    )


def persona_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write business KPIs per current persona and an executive summary with a finding and recommendation for each."""
    output = output or new_folder_path(spark, "personas")
    kpis = write_table(_compute_current_kpis(spark, data_dir), output, "persona_kpis")
    write_json(
        spark,
        f"{output}/executive_summary.json",
        {"personas": personas.executive_summary(kpis)},
    )
    return kpis


def persona_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current personas on every KPI to provide the data for the comparison chart."""
    return personas.build_scorecard(_compute_current_kpis(spark, data_dir))


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SegmentationSettings = SegmentationSettings(),
) -> DataFrame:
    """Run the full pipeline: build features, select k, fit k-means, assign personas, and save the reports and model."""
    customer_summary = marts_customer_summary(
        spark, data_dir, snapshot=settings.snapshot or DEFAULT_RULES.last_month
    )
    segments = segment(
        customer_summary, output or new_folder_path(spark, "segmentation"), settings
    )
    return segments.select(
        "customer_id", *BUSINESS_FEATURES, "k", "cluster_id", "persona"
    )


def segment_past_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SegmentationSettings = PRIOR_YEAR_SETTINGS,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Segment active customers as of a past snapshot date, using the built warehouse."""
    snapshot = settings.snapshot or DEFAULT_RULES.last_month
    customer_summary = materialize(
        summary_as_of(get_or_build_warehouse(spark, data_dir, warehouse_root), snapshot)
    )
    segments = segment(
        customer_summary, output or new_folder_path(spark, "segmentation"), settings
    )
    return segments.select(
        "customer_id", "snapshot_date", *BUSINESS_FEATURES, "k", "cluster_id", "persona"
    )


def backfill_persona_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill monthly customer personas with a model fitted on current data; also save the model and persona changes."""
    output = output or new_folder_path(spark, "backfill")
    facts = materialize(aggregate_measures(read_measures(spark, data_dir), *FACT_GRAIN))
    customers = read_table(spark, data_dir, CUSTOMERS)
    model = fit_named_clusters(
        materialize(
            _build_features_as_of(None, facts, customers).select(*BUSINESS_FEATURES)
        )
    )
    model.save(spark, output)
    scored = backfill.score_history(
        backfill.build_monthly_features(facts, customers),
        model,
        DEFAULT_RULES.last_period,
    )
    history = write_table(scored, output, "persona_history")
    write_table(
        backfill.find_persona_changes(history), output, "persona_status_changes"
    )
    return history


def segment_with_manual_personas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    mapping: Mapping[int, str] = PERSONA_BY_CLUSTER,
) -> DataFrame:
    """Segment with a user-supplied k and persona mapping; write ``customer_personas`` and return KPIs per persona."""
    features_df = materialize(_load_customer_features(spark, data_dir))
    scored = (
        fit_named_clusters(features_df, k, mapping)
        .score(features_df)
        .select(*features_df.columns, "cluster_id", "persona")
    )
    return personas.kpis(
        write_table(scored, output, "customer_personas"), cluster_id="min(cluster_id)"
    ).selectExpr(
        "persona",
        "cluster_id",
        "sort_order",
        "customer_count",
        "total_quantity AS total_sales_volume",
        "avg_quantity",
        "avg_foc_ratio",
        "avg_transactions",
        "pct_sales",
        "pct_customers",
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_through: date = date(2023, 12, 1),
) -> DataFrame:
    """Fit and save a model on an earlier snapshot, then load it and score current customers without refitting."""
    output = output or new_folder_path(spark, "model")
    cutoff = trained_through.year * 100 + trained_through.month
    binned_measures = read_measures(spark, data_dir).withColumn(
        "period_key", expr(f"{cutoff} + INT(period_key > {cutoff})")
    )
    measures = materialize(aggregate_measures(binned_measures, *FACT_GRAIN))
    customers = read_table(spark, data_dir, CUSTOMERS)
    training_df = materialize(
        _build_features_as_of(trained_through, measures, customers).select(
            *BUSINESS_FEATURES
        )
    )
    fit_named_clusters(training_df).save(spark, output)
    scored = SegmentationModel.load(spark, output).score(
        _build_features_as_of(None, measures, customers)
    )
    scaled_columns = named_columns(
        scaled_quantity="point[0]",
        scaled_foc_ratio="point[1]",
        scaled_transactions="point[2]",
    )
    return scored.select(
        "customer_id", *scaled_columns, "cluster_id", "centre", "distance", "persona"
    )
