"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which it may read the labels
or the benchmark. Every stage except the last preserves the input columns.

    spark-submit corpus_pipeline.py <data directory> <new output directory> [--work-dir <directory>]
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
)
from tallylake.llm.frames import materialize_result, unique_column_name
from tallylake.llm.jaccard_join import drop_near_duplicates
from tallylake.llm.quality import drop_low_quality
from tallylake.llm.queries import SHARDS, production_mixture, production_quality_model
from tallylake.llm.sharding import assign_shards, repartition_by_shard
from tallylake.session import build_session
from tallylake.sources.tables import read_table
from tallylake.storage import (
    qualify_path,
    add_note,
    exists,
    read_latest_metadata,
    scratch_space,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    return drop_low_quality(docs, production_quality_model(spark, sf_dir))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate texts, repeated rows and texts with no words. Keep rows with a null ID."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text. Documents with no words are kept."""
    return remove_contaminated_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source weights. Null counts as its own source."""
    temp_names = {
        name: unique_column_name(docs, name)
        for name in docs.columns
        if name.lower() in ("epoch", "shard")
    }
    mixed_df = production_mixture(docs.withColumnsRenamed(temp_names)).rows.drop(
        "epoch", "shard"
    )
    return mixed_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot`` and ``shard`` and repartition by shard. Rows with the same ID, including null, share a shard."""
    return repartition_by_shard(assign_shards(docs, SHARDS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Text is never truncated, extra columns are preserved, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``work_dir`` so a later call resumes after the last completed stage.

    A stage is complete once its directory and row count are recorded under ``progress``; output from a failed attempt
    is never read. The input must not change between calls. Checkpoints for a different data directory are rejected.
    """
    progress_path = f"{work_dir}/progress"
    source_path = qualify_path(spark, sf_dir)
    progress = read_latest_metadata(spark, progress_path) or {
        "data_dir": source_path,
        "stages": {},
    }
    if progress["data_dir"] != source_path:
        raise ValueError(f"{work_dir} holds the work on {progress['data_dir']}")
    docs = read_table(spark, sf_dir, "documents")
    completed_stages = progress["stages"]
    for name, stage in STAGES:
        if name not in completed_stages:
            folder = f"{name}-{uuid.uuid4().hex}"
            result = materialize_result(
                spark, partial(stage, spark, docs, sf_dir), f"{work_dir}/{folder}"
            )
            completed_stages[name] = {"folder": folder, "rows": result.count()}
            add_note(spark, progress_path, progress)
        docs = spark.read.parquet(f"{work_dir}/{completed_stages[name]['folder']}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the shards and clean up intermediate data outside the work directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into sharded training data."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's result; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    if exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    with scratch_space(spark):
        sharded_df = (
            run_with_checkpoints(spark, args.data_dir, args.work_dir)
            if args.work_dir
            else run(spark, args.data_dir)
        )
        # The last stage already repartitioned by shard, so the write needs no extra shuffle.
        sharded_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
