"""Validate corpus queries on the test datasets against reference SQL, brute-force results or held-out labels."""

import os
import re
import zlib
from collections import Counter
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallylake.llm import crosscheck, queries
from tests.llm.corpus import physical_plan, collect_sorted_tuples
from tests.llm.test_jaccard_join import reference_jaccard_clusters
from tests.support import assert_same_rows, get_test_data_dir, run_duckdb

CROSSCHECK_CASES = [
    (queries.archived_pages, crosscheck.ARCHIVED_PAGES_SQL),
    (queries.exact_duplicates, crosscheck.EXACT_DUPLICATES_SQL),
    (queries.deduplicated_lines, crosscheck.DEDUPLICATED_LINES_SQL),
    (queries.benchmark_contamination, crosscheck.BENCHMARK_CONTAMINATION_SQL),
]
NATIVE_QUERIES = [
    queries.sharded_documents,
    queries.deduplicated_lines,
    queries.mixed_sources,
    queries.benchmark_contamination,
]


def stored(scale, table, *columns):
    values = pq.read_table(f"{get_test_data_dir(scale)}/{table}.parquet").to_pydict()
    return sorted(zip(*(values[column] for column in columns)))


@pytest.mark.parametrize(
    "query, sql",
    CROSSCHECK_CASES,
    ids=[query.__name__ for query, _ in CROSSCHECK_CASES],
)
def test_query_matches_reference_sql(spark, query, sql):
    assert_same_rows(
        query(spark, get_test_data_dir("sf0.01")),
        run_duckdb(sql, get_test_data_dir("sf0.01")),
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop",
        physical_plan(query(spark, get_test_data_dir("sf0.001"))),
    )


def test_page_texts_match_html_body_words(spark):
    texts = dict(
        collect_sorted_tuples(
            queries.page_texts(spark, get_test_data_dir("sf0.01")), "page_id", "text"
        )
    )
    for page_id, html in stored("sf0.01", "pages", "page_id", "html"):
        body = unescape(re.sub("<[^>]*>", " ", html.partition("<body>")[2]))
        assert re.findall(r"\w+", texts[page_id]) == re.findall(r"\w+", body)


def test_near_duplicate_classes(spark):
    expected = reference_jaccard_clusters(
        stored("sf0.001", "documents", "doc_id", "text")
    )
    assert any(degree for _, _, degree in expected)
    assert (
        collect_sorted_tuples(
            queries.near_duplicate_classes(spark, get_test_data_dir("sf0.001"))
        )
        == expected
    )


def test_quality_on_held_out_labels(spark):
    labels = dict(stored("sf0.01", "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, get_test_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )
    train_size = sum(zlib.crc32(b"%d" % doc_id) % 5 > 0 for doc_id in labels)
    assert (
        len(queries.production_quality_model(spark, get_test_data_dir("sf0.01")).labels)
        == train_size
    )


def test_encoded_documents(spark):
    doc_ids, texts = zip(*stored("sf0.01", "documents", "doc_id", "text"))
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_sorted_tuples(
        queries.encoded_documents(spark, get_test_data_dir("sf0.01"))
    ) == list(expected)


def test_mixed_sources(spark):
    rows = queries.mixed_sources(spark, get_test_data_dir("sf0.01")).collect()
    sizes = [
        (doc_id, len(text.encode().split()))
        for doc_id, text in stored("sf0.01", "documents", "doc_id", "text")
    ]
    assert sorted((row.doc_id, row.size) for row in rows) == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size for _, size in sizes))
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
