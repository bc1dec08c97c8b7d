"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    crc32,
    length,
    lit,
    lower,
    min_by,
    sha2,
    size,
)

from tallylake.llm.decontamination import find_contamination
from tallylake.llm.exact_dedup import mark_exact_duplicates
from tallylake.llm.frames import broadcast_if_small, text_or_empty
from tallylake.llm.html_text import extract_text
from tallylake.llm.jaccard_join import jaccard_classes
from tallylake.llm.line_dedup import drop_repeated_lines
from tallylake.llm.mixing import Mixture, mix_sources, assign_cyclic_weights
from tallylake.llm.quality import (
    MIN_QUALITY_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tallylake.llm.sharding import assign_shards
from tallylake.llm.token_files import read_token_files, write_token_files
from tallylake.llm.warc import read_archives, write_archives
from tallylake.operators.skew import join_null_safe
from tallylake.session import repartition_to_cores
from tallylake.sources.tables import read_table
from tallylake.storage import new_folder_path

FOLDS = 5
SHARDS = 64

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def is_held_out() -> Column:
    """Flag the one in five documents held out from training to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def production_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def production_mixture(docs: DataFrame) -> Mixture:
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(
        repartition_to_cores(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    folder = output or new_folder_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_classes(
        repartition_to_cores(read_table(spark, data_dir, "documents"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = repartition_to_cores(read_table(spark, data_dir, "documents"))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored_df = score_quality(docs, production_quality_model(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the canonical document and the size of its exact-duplicate group."""
    marked_df = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its lookup table slot and assigned shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS)


def encoded_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and return each document's offset and checksum."""
    folder = output or new_folder_path(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer_file, END_ID
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return total and dropped line counts and a hash of the remaining text."""
    deduped_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    mixture = production_mixture(read_table(spark, data_dir, "documents"))
    usage_df = mixture.rows.groupBy("doc_id", "source").agg(
        size(collect_set("epoch")).alias("epochs"),
        min_by("shard", "epoch").alias("first_shard"),
    )
    doc_stats_df = join_null_safe(mixture.sizes, usage_df, ["doc_id", "source"], "left")
    sampled_words = (col("size") * coalesce("epochs", lit(0))).alias("taken")
    return join_null_safe(
        doc_stats_df, broadcast_if_small(mixture.sources), ["source"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "first_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a summary of the matched items and a contamination flag."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
