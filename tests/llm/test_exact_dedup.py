import random
from collections import Counter

import pyarrow as pa
import pytest

from tallylake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
    text_digest,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_sentence,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SKEWED_ROWS = [
    (doc_id, "hot" if doc_id % 3 == 1 else f"text {doc_id % 200}")
    for doc_id in range(600)
]
LONG_TEXT = generate_sentence(1, 200_000)
EDGE_CASE_ROWS = [
    (5, "a \t\n b"),
    (3, "a b"),
    (3, "a b"),
    (None, "a  b"),
    (4, " a b"),
    (6, "A b"),
    (7, "a\u00a0b"),
    (9, None),
    (8, ""),
    (None, "nameless"),
    (10, LONG_TEXT + " x"),
    (11, LONG_TEXT + " y"),
]


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(0)
    digests = [b"%d" % int(rng.paretovariate(0.6)) for _ in range(5000)]
    batches = [
        pa.record_batch({"digest": digests[start : start + 170]})
        for start in range(0, 5000, 170)
    ]
    summary = {
        row["digest"]: row["count"]
        for batch in misra_gries(batches, 9)
        for row in batch.to_pylist()
    }
    assert 0 < len(summary) <= 9
    assert all(
        count - 500 <= summary.get(digest, 0) <= count
        for digest, count in Counter(digests).items()
    )


def test_heavy_hitters_include_only_frequent_digests(spark):
    digests = documents(spark, SKEWED_ROWS).select(
        "doc_id", text_digest().alias("digest")
    )
    assert collect_sorted_tuples(
        find_heavy_hitters(digests, heavy_ratio=10), "keep_id", "group_size"
    ) == [(1, 200)]


@pytest.mark.parametrize("heavy_ratio", [1, 10, 10_000])
def test_results_are_independent_of_heavy_hitter_threshold(spark, heavy_ratio):
    group_sizes = Counter(text for _, text in SKEWED_ROWS)
    min_id_by_text = {text: doc_id for doc_id, text in reversed(SKEWED_ROWS)}
    expected = [
        (
            doc_id,
            min_id_by_text[text],
            group_sizes[text],
            doc_id == min_id_by_text[text],
        )
        for doc_id, text in SKEWED_ROWS
    ]
    docs = documents(spark, SKEWED_ROWS)
    assert (
        collect_sorted_tuples(mark_exact_duplicates(docs, heavy_ratio).drop("digest"))
        == expected
    )
    assert collect_sorted_tuples(
        drop_exact_duplicates(docs, heavy_ratio), "doc_id"
    ) == [(doc_id,) for doc_id in sorted(min_id_by_text.values())]


@pytest.mark.parametrize("heavy_ratio", [1, 10_000])
def test_handles_edge_case_rows(spark, heavy_ratio):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_tuples(
        mark_exact_duplicates(docs, heavy_ratio).drop("digest")
    ) == [
        (3, 3, 4, True),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 3, 4, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, 10, 1, True),
        (11, 11, 1, True),
        (None, 3, 4, False),
        (None, None, 1, True),
    ]
    deduplicated_docs = drop_exact_duplicates(docs, heavy_ratio)
    assert deduplicated_docs.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_docs, "doc_id")
    ] == [3, 4, 6, 7, 8, 10, 11, None]
    assert_conflicting_columns_preserved(deduplicated_docs)


def test_handles_empty_table(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
