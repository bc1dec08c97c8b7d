"""Compare fitted model results with brute-force NumPy reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest

from tallylake.segmentation import jobs
from tallylake.segmentation.clusters import estimate_silhouettes
from tallylake.segmentation.features import BUSINESS_FEATURES
from tallylake.segmentation.kmeans import (
    CORESET_SIZE,
    WeightedPoints,
    fit_kmeans,
    refine_centres,
)
from tallylake.segmentation.model import SegmentationModel, fit_named_clusters
from tallylake.segmentation.personas import name_clusters
from tallylake.segmentation.regression import fit_least_squares
from tallylake.segmentation.run import SegmentationSettings
from tallylake.segmentation.scaling import Scaler
from tallylake.segmentation.silhouette import PROBES
from tallylake.segmentation.sweep import sweep_k, build_sweep_report
from tallylake.session import run_in_parallel, create_local_df
from tallylake.storage import materialize, read_json
from tests.support import as_dicts, assert_same_rows, expected, get_test_data_dir

MEMBER_SCHEMA = """
    customer_id bigint, cluster_id int, total_sold_quantity double, foc_ratio double, total_sold_transactions double"""


def members(spark, values, labels=None):
    labels = np.zeros(len(values), int) if labels is None else labels
    rows = [
        (customer_id, int(label), *map(float, row))
        for customer_id, (label, row) in enumerate(zip(labels, values))
    ]
    return materialize(create_local_df(spark, rows, MEMBER_SCHEMA))


def as_points(df):
    return WeightedPoints.of(df, Scaler.standard(df, BUSINESS_FEATURES), 42)


def columns(rows, names=BUSINESS_FEATURES):
    return np.array([[row[name] or 0 for name in names] for row in rows], float)


def standardize(values):
    return (values - values.mean(axis=0)) / np.where(
        values.std(axis=0) > 0, values.std(axis=0), 1
    )


def squares(points, centres):
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def means(points, labels):
    return np.stack(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def reference_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(5), []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            distances = squares(points, centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    points[rng.choice(len(points), p=distances / distances.sum())],
                ]
            )
        while not np.array_equal(
            centres,
            new_centres := means(points, squares(points, centres).argmin(axis=1)),
        ):
            centres = new_centres
        costs.append(squares(points, centres).min(axis=1).sum())
    return min(costs)


def exact_silhouettes(points, labels):
    is_member = labels[:, None] == np.unique(labels)
    distance_sums = np.vstack(
        [
            np.sqrt(squares(block, points)) @ is_member
            for block in np.array_split(points, 50)
        ]
    )
    own_cluster_size = is_member @ is_member.sum(axis=0)
    a = distance_sums[is_member] / np.maximum(own_cluster_size - 1, 1)
    b = np.where(is_member, np.inf, distance_sums / is_member.sum(axis=0)).min(axis=1)
    return np.where(
        own_cluster_size > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
    )


def assert_good_clustering(points, labels):
    centres = means(points, labels)
    assert (squares(points, centres).argmin(axis=1) == labels).all()
    assert squares(points, centres).min(axis=1).sum() <= 1.1 * reference_kmeans_cost(
        points, len(centres)
    )


def reference_personas(values, labels):
    ids, sizes = np.unique(labels, return_counts=True)
    value_rank, foc_rank, freq_rank = (
        np.argsort(np.argsort(-means(values, labels), 0, stable=True), 0) + 1
    ).T
    champion_scores = 8 - value_rank - freq_rank + foc_rank
    loyalist_scores = 8 - value_rank - freq_rank + sizes
    running_best = [
        i
        for i in range(len(ids))
        if champion_scores[i] > max([-1, *champion_scores[:i]])
    ]
    candidates = [
        i for i in range(len(ids)) if i not in running_best and loyalist_scores[i] >= 0
    ]
    fallbacks = [
        i for i in range(len(ids)) if i != running_best[-1] and foc_rank[i] != 1
    ]
    loyalist = max(
        candidates,
        key=lambda i: loyalist_scores[i],
        default=min(fallbacks, default=None),
    )
    personas = {running_best[-1]: "Champions", loyalist: "Loyalists"}
    return {
        int(cluster): personas.get(i, "Potentials") for i, cluster in enumerate(ids)
    }


@pytest.fixture(scope="module")
def heavy_tailed():
    """Generate customer features exceeding every sample size, with about a third identical and a few large outliers."""
    rng = np.random.default_rng(0)
    size = rng.lognormal(0, 1.3, 9000)
    values = np.column_stack(
        [size * rng.lognormal(3, 0.6, 9000), rng.beta(1, 5, 9000), np.ceil(size * 5)]
    )
    assert len(values) > max(CORESET_SIZE, PROBES)
    return np.vstack([values, np.zeros((4000, 3))])


def test_sweep_cost_and_scores_are_close_to_reference(spark, heavy_tailed):
    points = standardize(heavy_tailed)
    for candidate in sweep_k(as_points(members(spark, heavy_tailed)), [2, 6]):
        distances = squares(points, candidate.fit.centres)
        k = candidate.fit.k
        wcss = distances.min(axis=1).sum()
        assert candidate.fit.wcss == pytest.approx(wcss)
        assert wcss <= 1.1 * reference_kmeans_cost(points, k)
        assert candidate.calinski_harabasz == pytest.approx(
            (points.size / wcss - 1) * (len(points) - k) / (k - 1)
        )
        assert (
            abs(
                candidate.silhouette
                - exact_silhouettes(points, distances.argmin(axis=1)).mean()
            )
            < 0.02
        )


def test_kmeans_finds_small_outlier_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(2)
    values = np.vstack(
        [rng.normal(0, 1, (15 * CORESET_SIZE, 3)), rng.normal(150, 1, (6, 3))]
    )
    (fit,) = fit_kmeans(as_points(members(spark, values)), [2])
    assert fit.converged and sorted(fit.sizes) == [6, 15 * CORESET_SIZE]


def test_best_initialization_is_selected_on_full_dataset(spark, monkeypatch):
    corners = np.array([[x, x, z] for x in (0, 1) for z in (0, 1)], float)
    poor_init = np.array([[0, 0, -1.0], [0, 0, 1]])
    good_init = np.array([[-1.0, -1, 0], [1, 1, 0]])
    monkeypatch.setattr(
        "tallylake.segmentation.kmeans._proposals", lambda *_: [poor_init, good_init]
    )
    assert fit_kmeans(as_points(members(spark, corners)), [2])[0].wcss == pytest.approx(
        4
    )


def test_non_convergence_is_flagged_and_logged(
    spark, heavy_tailed, monkeypatch, caplog
):
    monkeypatch.setattr("tallylake.segmentation.kmeans.MAX_PASSES", 1)
    (fit,) = refine_centres(as_points(members(spark, heavy_tailed)), [np.eye(3)])
    assert not fit.converged and "had not converged" in caplog.text


def test_multi_pass_silhouette_matches_single_pass(spark, heavy_tailed, monkeypatch):
    df = members(spark, heavy_tailed[:1200], np.arange(1200) % 400)
    baseline = as_dicts(
        estimate_silhouettes(df).selectExpr(
            "cluster_id", "round(silhouette, 4) AS silhouette"
        )
    )
    monkeypatch.setattr("tallylake.segmentation.silhouette.PROBES_PER_PASS", 500)
    assert_same_rows(
        estimate_silhouettes(df).selectExpr(
            "cluster_id", "round(silhouette, 4) AS silhouette"
        ),
        baseline,
    )


def test_fit_does_not_depend_on_row_order(spark, heavy_tailed):
    first, second = (
        fit_kmeans(as_points(members(spark, rows)), [3])[0]
        for rows in (heavy_tailed, heavy_tailed[::-1])
    )
    assert first.sizes == second.sizes
    assert first.centres == pytest.approx(second.centres)


def test_silhouettes_of_overlapping_and_tiny_clusters(spark, heavy_tailed):
    rng = np.random.default_rng(1)
    labels = (heavy_tailed[:, 1] + rng.normal(0, 0.2, len(heavy_tailed)) > 0.3).astype(
        int
    )
    labels[:40], labels[40] = 7, -3
    exact = exact_silhouettes(standardize(heavy_tailed), labels)
    actual = estimate_silhouettes(members(spark, heavy_tailed, labels)).collect()
    assert {row.cluster_id: row.customer_count for row in actual} == dict(
        zip(*np.unique(labels, return_counts=True))
    )
    for row in actual:
        assert abs(row.silhouette - exact[labels == row.cluster_id].mean()) < 0.05
        assert abs(row.overall_silhouette - exact.mean()) < 0.02
        assert row.quality == "Poor"


def test_silhouette_is_exact_for_small_dataset(spark, awkward_dir):
    rows = expected("cluster_members", awkward_dir)
    labels = np.array([row["cluster_id"] for row in rows])
    exact = exact_silhouettes(standardize(columns(rows)), labels)
    actual = dict(
        jobs.silhouette_estimate(spark, awkward_dir)
        .select("cluster_id", "silhouette")
        .collect()
    )
    assert actual == pytest.approx(
        {label: exact[labels == label].mean() for label in set(labels)}, abs=1e-6
    )


def test_silhouette_is_null_for_single_cluster_and_zero_for_identical_points(spark):
    assert tuple(estimate_silhouettes(members(spark, np.eye(3))).first()) == (
        0,
        3,
        None,
        None,
        None,
    )
    estimates = estimate_silhouettes(
        members(spark, np.full((4, 3), 0.1), [0, 0, 1, 1])
    ).collect()
    assert [row.silhouette for row in estimates] == [0, 0]


def test_cluster_count_is_limited_by_distinct_points(spark):
    points = as_points(members(spark, np.repeat(np.eye(4, 3), [1, 2, 3, 50], axis=0)))
    report = build_sweep_report(spark, sweep_k(points)).collect()
    assert [(row.k, row.is_elbow) for row in report] == [(2, True), (3, False)]
    assert sorted(fit_kmeans(points, [4])[0].sizes) == [1, 2, 3, 50]
    assert (
        min(refine_centres(points, [np.array([[0.0, 0, 0], [900, 900, 900]])])[0].sizes)
        > 0
    )
    with pytest.raises(ValueError, match="cannot form 5 clusters"):
        fit_kmeans(points, [5])


def test_sweep_report_flags(spark):
    report = (
        jobs.kmeans_k_sweep(spark, get_test_data_dir("sf0.01"))
        .toPandas()
        .set_index("k")
        .sort_index()
    )
    points = standardize(
        columns(expected("customer_features", get_test_data_dir("sf0.01")))
    )
    assert all(
        report.wcss[k] <= 1.1 * reference_kmeans_cost(points, k) for k in range(2, 8)
    )
    assert list(report.index[report.best_silhouette]) == [report.silhouette.idxmax()]
    assert list(report.index[report.best_calinski]) == [
        report.calinski_harabasz.idxmax()
    ]
    assert list(report.index[report.is_elbow]) == [report.wcss.diff().diff().idxmax()]


def test_segmentation_end_to_end(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    segments_df = jobs.segment_customers(spark, data_dir, str(tmp_path))
    features_df = segments_df.select("customer_id", *BUSINESS_FEATURES)
    expected_rows = [
        {name: row[name] for name in features_df.columns}
        for row in expected("customer_features", data_dir)
    ]
    assert_same_rows(features_df, expected_rows)

    rows = as_dicts(segments_df)
    labels = np.array([row["cluster_id"] for row in rows])
    assert_good_clustering(standardize(columns(rows)), labels)
    assert {row["cluster_id"]: row["persona"] for row in rows} == reference_personas(
        columns(rows), labels
    )
    best = max(
        read_json(spark, f"{tmp_path}/results.json")["k_sweep"],
        key=lambda entry: entry["silhouette"],
    )
    assert {row["k"] for row in rows} == {best["k"]} == {labels.max() + 1}
    summaries = read_json(spark, f"{tmp_path}/executive_summary.json")["personas"]
    assert sum(summary["kpis"]["customer_count"] for summary in summaries) == len(rows)
    rescored_df = SegmentationModel.load(spark, str(tmp_path)).score(
        segments_df.drop("cluster_id", "persona")
    )
    assert_same_rows(rescored_df.select(*segments_df.columns), rows)


def features_as_of(facts, period):
    """Compute the business features from one customer's fact rows up to and including the given month."""
    sold, foc, transactions = Counter(), Counter(), 0
    for fact in (fact for fact in facts if fact["period_key"] <= period):
        sold[fact["material_id"]] += fact["sold_quantity"]
        foc[fact["material_id"]] += fact["foc_quantity"]
        transactions += fact["sold_transactions"]
    weighted_sum = sum(
        quantity * foc[material] / (quantity + foc[material])
        for material, quantity in sold.items()
    )
    return [sold.total(), weighted_sum / max(sold.total(), 1), transactions]


@pytest.fixture(scope="module")
def facts_by_customer():
    facts = defaultdict(list)
    for fact in expected("fct_transactions", get_test_data_dir("sf0.001")):
        if fact["known_customer"]:
            facts[fact["customer_id"]].append(fact)
    return facts


def test_past_snapshot_is_segmented_on_point_in_time_features(spark, facts_by_customer):
    rows = as_dicts(
        jobs.segment_past_snapshot(spark, get_test_data_dir("sf0.001")).orderBy(
            "customer_id"
        )
    )
    snapshot = {
        customer: features_as_of(facts, 202312)
        for customer, facts in sorted(facts_by_customer.items())
    }
    active = {
        customer: features
        for customer, features in snapshot.items()
        if features[2] >= 3
    }
    assert [(row["customer_id"], row["snapshot_date"]) for row in rows] == [
        (key, date(2023, 12, 1)) for key in active
    ]
    assert columns(rows) == pytest.approx(np.array(list(active.values())))
    labels = np.array([row["cluster_id"] for row in rows])
    assert_good_clustering(standardize(columns(rows)), labels)
    assert {row["cluster_id"]: row["persona"] for row in rows} == reference_personas(
        columns(rows), labels
    )


def test_backfill_scores_every_month_with_same_model(
    spark, facts_by_customer, tmp_path
):
    history_df = jobs.backfill_persona_history(
        spark, get_test_data_dir("sf0.001"), str(tmp_path)
    )
    model = SegmentationModel.load(spark, str(tmp_path))
    expected_rows = []
    for customer, facts in facts_by_customer.items():
        persona, first_period = None, min(fact["period_key"] for fact in facts)
        for period in (
            period for period in range(first_period, 202413) if 1 <= period % 100 <= 12
        ):
            features = features_as_of(facts, period)
            old_persona = persona
            point = (np.array(features) - model.scaler.centres) / model.scaler.divisors
            cluster = (
                int(np.linalg.norm(model.centres - point, axis=1).argmin())
                if features[2]
                else None
            )
            persona = model.personas.get(cluster, "Not Active")
            centre = dict(enumerate(model.centres)).get(cluster)
            expected_rows.append(
                dict(
                    zip(
                        history_df.columns,
                        (
                            customer,
                            period,
                            *features,
                            cluster,
                            centre,
                            persona,
                            old_persona,
                        ),
                    )
                )
            )
    assert_same_rows(history_df, expected_rows)
    changes_df = spark.read.parquet(f"{tmp_path}/persona_status_changes.parquet")
    assert changes_df.count() == sum(
        row["persona"] != row["old_persona"] for row in expected_rows
    )


def test_manual_personas_are_numbered_by_volume(spark, tmp_path):
    kpis = jobs.segment_with_manual_personas(
        spark, get_test_data_dir("sf0.01"), str(tmp_path)
    ).toPandas()
    by_volume = kpis.sort_values("avg_quantity")[
        ["persona", "cluster_id", "sort_order"]
    ]
    assert by_volume.values.tolist() == [
        ["Potentials", 1, 3],
        ["Loyalists", 0, 2],
        ["Champions", 2, 1],
    ]
    assert [kpis.pct_sales.sum(), kpis.pct_customers.sum()] == pytest.approx([100, 100])
    rows = as_dicts(spark.read.parquet(f"{tmp_path}/customer_personas.parquet"))
    assert kpis.total_sales_volume.sum() == sum(
        row["total_sold_quantity"] for row in rows
    )
    assert_good_clustering(
        standardize(columns(rows)), np.array([row["cluster_id"] for row in rows])
    )


def test_scoring_uses_saved_scaler(spark, awkward_dir, tmp_path):
    scored = {
        row.customer_id: row
        for row in jobs.score_with_saved_model(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    model = SegmentationModel.load(spark, str(tmp_path))
    current_rows = expected("customer_features", awkward_dir)
    facts = [
        row
        for row in expected("fct_transactions", awkward_dir)
        if row["known_customer"]
    ]
    training_sold_quantity = sum(
        row["sold_quantity"] for row in facts if row["period_key"] <= 202312
    )
    assert model.scaler.centres[0] == pytest.approx(
        training_sold_quantity / len(current_rows)
    )
    for customer, point in zip(
        current_rows,
        (columns(current_rows) - model.scaler.centres) / model.scaler.divisors,
    ):
        row, distances = scored[customer["customer_id"]], np.linalg.norm(
            model.centres - point, axis=1
        )
        assert [
            row.scaled_quantity,
            row.scaled_foc_ratio,
            row.scaled_transactions,
        ] == pytest.approx(point)
        assert (row.cluster_id, row.distance) == (
            distances.argmin(),
            pytest.approx(distances.min()),
        )
        assert (row.centre, row.persona) == (
            model.centres[row.cluster_id],
            model.personas[row.cluster_id],
        )


def test_hybrid_fit(spark):
    data_dir = get_test_data_dir("sf0.01")
    actual = (
        jobs.kmeans_hybrid_fit(spark, data_dir)
        .toPandas()
        .pivot(index="cluster_id", columns="feature")
    )
    names = list(actual["centre"].columns)
    assert set(names) == {
        row["feature"]
        for row in expected("feature_selection", data_dir)
        if row["hybrid_position"]
    }
    values = columns(expected("customer_features", data_dir), names)
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], axis=0)
    points = (values - median) / np.where(q3 > q1, q3 - q1, 1)
    distances = squares(points, actual["scaled_centre"].to_numpy())
    assert_good_clustering(points, distances.argmin(axis=1))
    assert actual["centre"].to_numpy() == pytest.approx(
        means(values, distances.argmin(axis=1))
    )
    assert list(actual["customer_count"].iloc[:, 0]) == list(
        np.bincount(distances.argmin(axis=1))
    )
    assert actual["wcss"].to_numpy() == pytest.approx(distances.min(axis=1).sum())


def test_persona_rules_on_random_clusterings(spark):
    def check_personas(seed):
        rng = Random(seed)
        labels = np.array([rng.randint(0, seed % 9) for _ in range(12)])
        values = np.array(
            [[rng.randint(0, 2) for _ in range(3)] for _ in labels], float
        )
        personas_df = name_clusters(members(spark, values, labels)).select(
            "cluster_id", "persona"
        )
        assert dict(personas_df.collect()) == reference_personas(values, labels)

    run_in_parallel(spark, check_personas, range(36))


def test_current_clusters_get_personas_and_profiles(spark, awkward_dir, tmp_path):
    rows = expected("cluster_members", awkward_dir)
    expected_personas = reference_personas(
        columns(rows), np.array([row["cluster_id"] for row in rows])
    )
    personas_df = jobs.persona_assignment(spark, awkward_dir, str(tmp_path))
    assert (
        dict(personas_df.select("cluster_id", "persona").collect()) == expected_personas
    )
    profiles = as_dicts(jobs.persona_profiles(spark, awkward_dir))
    assert {
        cluster: row["persona"] for row in profiles for cluster in row["cluster_ids"]
    } == expected_personas
    assert sum(row["customer_count"] for row in profiles) == len(rows)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/persona_profiles.parquet"), profiles
    )


def test_regression_matches_numpy(spark, awkward_dir):
    names = [
        "total_sold_transactions",
        "active_materials_count",
        "foc_ratio",
        "total_sold_quantity",
    ]
    values = columns(expected("customer_features", awkward_dir), names)
    solution, (residual,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(values)), values[:, :3]]), values[:, 3]
    )
    r2 = 1 - residual / values[:, 3].var() / len(values)
    assert list(jobs.regression_gate(spark, awkward_dir).first()) == pytest.approx(
        [len(values), *solution, r2, "PASS"]
    )


def test_regression_with_collinear_and_constant_columns(spark):
    df = spark.range(9).selectExpr(
        "id AS a", "2 * id AS b", "0.1D AS c", "3 * id + 1 AS y"
    )
    fit = fit_least_squares(df, "y", ["a", "b", "c"])
    assert (
        fit.r2,
        fit.intercept,
        fit.coefficients[0] + 2 * fit.coefficients[1],
    ) == pytest.approx((1, 1, 3))
    constant_fit = fit_least_squares(df, "c", ["a"])
    assert (constant_fit.r2, constant_fit.status) == (None, "WARN")


def test_invalid_settings_and_missing_models_raise(spark, tmp_path):
    for kwargs in (
        {"k_min": 1},
        {"k_max": 1},
        {"strategy": "x"},
        {"min_transactions": -1},
        {"seed": -1},
        {"snapshot": 1},
    ):
        with pytest.raises(ValueError, match="Invalid segmentation settings"):
            SegmentationSettings(**kwargs)
    with pytest.raises(ValueError, match="names the clusters"):
        fit_named_clusters(spark.range(1), k=2)
    with pytest.raises(FileNotFoundError, match="No segmentation model"):
        SegmentationModel.load(spark, str(tmp_path))
