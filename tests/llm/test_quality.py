import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm.quality import (
    SHARPNESS,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tallylake.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    physical_plan,
    generate_words,
    generate_sentence,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def generate_text(seed):
    """Generate synthetic text, intentionally low quality for every fourth seed."""
    words = generate_words(seed, 40 + seed % 200)
    low_quality_texts = [
        "$$$ ".join(words),
        " ".join(words[:1] * len(words)),
        "!! ".join(words).upper(),
    ]
    return " ".join(words) if seed % 4 else low_quality_texts[seed % 3]


ROWS = [(seed, generate_text(seed)) for seed in range(600)]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def fit(spark, partitions=3, **options):
    labels_df = labels(spark, [(seed, int(seed % 4 > 0)) for seed in range(400)])
    return fit_quality_model(documents(spark, ROWS, partitions), labels_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_drops_low_quality_held_out_documents(spark, model):
    filtered_df = drop_low_quality(documents(spark, ROWS[400:]), model)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (seed,) for seed in range(400, 600) if seed % 4
    ]


def test_knn_scores_match_brute_force(spark):
    noisy_labels_df = labels(
        spark, [(seed, seed * seed % 7 % 2) for seed in range(400)]
    )
    model = fit_quality_model(documents(spark, ROWS), noisy_labels_df, neighbours=5)
    scores = dict(
        collect_sorted_tuples(
            score_quality(documents(spark, ROWS[400:]), model), "doc_id", "score"
        )
    )
    for seed, text in ROWS[400:]:
        similarities = model.examples.astype(float) @ model.embed(pa.array([text]))[0]
        nearest = np.argsort(-similarities)
        if similarities[nearest[4]] - similarities[nearest[5]] > 1e-5:
            expected = np.average(
                model.labels[nearest[:5]],
                weights=similarities[nearest[:5]] ** SHARPNESS,
            )
            assert scores.pop(seed) == pytest.approx(expected, abs=1e-5)
    assert len(scores) < 10


def test_training_examples_are_capped_and_independent_of_partitioning(spark):
    model_a = fit(spark, 2, max_examples=50)
    model_b = fit(spark, 5, max_examples=50)
    assert len(model_a.labels) == 50 and np.array_equal(
        model_a.examples, model_b.examples
    )


def test_scoring_is_single_pass_without_shuffle(spark, model):
    plan = physical_plan(
        drop_low_quality(spark.range(9).selectExpr("string(id) AS text"), model)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_edge_case_rows(spark, model):
    noisy_suffix_text = (
        f"{generate_sentence(1, 2000)} {'$$$ '.join(generate_words(2, 200_000))}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(401)),
        (3, generate_text(401)),
        (4, noisy_suffix_text),
        (None, generate_text(401)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_quality(docs, model), "doc_id", "score"
        )
    ]
    assert 0 <= scores[0] <= 1
    assert scores[1:] == pytest.approx([scores[0], 1, 1, 0, 1], abs=1e-6)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_conflicting_columns_preserved(filtered_df)


def test_conflicting_null_and_unmatched_labels(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, "tie"), (1, "tie"), (2, "tie"), (3, None), (4, "x"), (None, "y")],
        )
    )
    labels_df = labels(
        spark, [(1, 1), (1, 0), (2, 1), (3, 0), (4, None), (None, 1), (99, 1)]
    )
    model = fit_quality_model(docs, with_conflicting_columns(labels_df), neighbours=1)
    assert model.labels.tolist() == [0.5, 1, 0]
    assert score_quality(
        docs.where("doc_id = 2"), model
    ).first().score == pytest.approx(0.75)


def test_empty_tables(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
    untrained_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert collect_sorted_tuples(
        score_quality(documents(spark, ROWS[:2]), untrained_model), "score"
    ) == [(0.5,), (0.5,)]
