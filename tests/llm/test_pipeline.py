from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tallylake.storage import read_latest_metadata, materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    generate_sentence,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BENCHMARK_PASSAGE = generate_sentence(5000, 30)
CLEAN_DOCS = [
    (doc_id, generate_sentence(doc_id, 100), "abc"[doc_id % 3]) for doc_id in range(90)
]
# Synthetic low-quality, duplicate and contaminated documents that the stages should remove.
LOW_QUALITY_DOCS = [
    (doc_id, "$$$ ".join(generate_words(doc_id, 100)), "a")
    for doc_id in range(100, 160)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "b"),
    (201, f"{CLEAN_DOCS[1][1]} and more", "b"),
]
CONTAMINATED_DOCS = [(300, f"{generate_sentence(300, 70)} {BENCHMARK_PASSAGE}", "c")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [
        {"doc_id": row[0], "quality": int(row in CLEAN_DOCS)}
        for row in CLEAN_DOCS[:50] + LOW_QUALITY_DOCS[:40]
    ]
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_PASSAGE]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def run_stages(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        yield docs


def test_each_stage_produces_expected_documents(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_df, deduplicated_df, decontaminated_df, mixed_df, sharded_df = run_stages(
        spark, docs, data_dir
    )
    assert [
        collect_sorted_tuples(filtered_df),
        collect_sorted_tuples(deduplicated_df),
        collect_sorted_tuples(decontaminated_df),
    ] == [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    assert Counter(source for _, _, source in collect_sorted_tuples(mixed_df)) == {
        "a": 60,
        "b": 50,
        "c": 25,
    }
    assert collect_sorted_tuples(
        sharded_df.drop("slot", "shard")
    ) == collect_sorted_tuples(mixed_df)
    corpus_pipeline.main([data_dir, f"{tmp_path}/shards"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards")
    ) == collect_sorted_tuples(sharded_df)


def test_fails_fast_when_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        corpus_pipeline.main([f"{tmp_path}/no data", str(tmp_path)])


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    calls = []

    def first_ten(spark, docs, sf_dir):
        calls.append("first_ten")
        return docs.where("doc_id < 10")

    def fails_once(spark, docs, sf_dir):
        calls.append("fails_once")
        if len(calls) == 2:
            raise OSError("made-up outage")
        return docs.withColumn("shard", col("doc_id") % 2)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first_ten", first_ten), ("fails_once", fails_once)],
    )
    argv = [data_dir, f"{tmp_path}/shards", "--work-dir", f"{tmp_path}/work"]
    with pytest.raises(OSError, match="outage"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["first_ten", "fails_once", "fails_once"]
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/shards").drop("shard"))
        == CLEAN_DOCS[:10]
    )
    assert [
        stage["rows"]
        for stage in read_latest_metadata(spark, f"{tmp_path}/work/progress")[
            "stages"
        ].values()
    ] == [10, 10]
    with pytest.raises(ValueError, match="holds the work on"):
        corpus_pipeline.run_with_checkpoints(
            spark, f"{tmp_path}/other data", f"{tmp_path}/work"
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_edge_case_rows_and_empty_tables(spark, data_dir, name, stage):
    rows = [
        *CLEAN_DOCS[:9],
        CLEAN_DOCS[0],
        (None, generate_sentence(400, 100), None),
        (401, None),
        (402, ""),
        (403, generate_sentence(403, 100_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumns(
        {"Epoch": lit(-1), "shard": lit(-1)}
    )
    result_df = materialize(stage(spark, docs, data_dir))
    assert_conflicting_columns_preserved(result_df)
    if name == "sharding":
        assert result_df.columns == [*docs.columns, "slot"] and result_df.where(
            "shard >= 0"
        ).count() == len(rows)
    else:
        assert result_df.columns == docs.columns and set(
            collect_sorted_tuples(result_df)
        ) <= set(collect_sorted_tuples(docs))
    assert stage(spark, docs.limit(0), data_dir).collect() == []
