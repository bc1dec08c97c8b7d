"""Two exact optimizations that avoid quadratic all-pairs comparison in oversized trie nodes.

A node becomes oversized for one of two reasons. If its texts merely share a passage, prefix filtering (Chaudhuri,
Ganti and Kaushik, 2006) regroups them by their rarest shingles without missing any similar pair. If they are
near-duplicates of one text, those close to the consensus shingle set form a clique and are counted without comparison.

Both take work proportional to ``shingle_sets``, a materialized table of each such text's ``id`` and shingle ``hashes``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, explode, row_number, size

from tallylake.llm.batches import bounded_slices
from tallylake.llm.frames import broadcast_if_small
from tallylake.llm.shingles import EncodedWords, shingle_hashes
from tallylake.storage import materialize

# Conservative margin on the bounds, so that floating-point rounding never decides whether a pair matches.
FLOAT_TOLERANCE = 1e-6


def build_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute and materialize the shingle ``hashes`` for a DataFrame of ``id`` and ``text``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                words = EncodedWords.of(batch["text"][row_slice])
                shingle_sets = [
                    hashes.view(np.int64)
                    for hashes in shingle_hashes(words, words.hashes(), shingle_size)
                ]
                yield pa.record_batch(
                    {"id": batch["id"][row_slice], "hashes": shingle_sets}
                )

    return materialize(
        texts.mapInArrow(hash_batches, "id bigint, hashes array<bigint>")
    )


def _explode_shingles(shingle_sets: DataFrame, *columns: str) -> DataFrame:
    return shingle_sets.select(
        "id", *columns, size("hashes").alias("size"), explode("hashes").alias("shingle")
    )


def select_prefix_shingles(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``id`` and ``shingle`` rows such that every similar pair of texts shares at least one shingle.

    A text shares at least a ``threshold`` fraction of its shingles with each match, so under any fixed ordering the
    first shared shingle falls in both prefixes. Shingles unique to one text come first and can be omitted.
    """
    shingles = _explode_shingles(shingle_sets)
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "shingle")
    return (
        shingles.join(broadcast_if_small(shared_shingles), "shingle")
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") >= threshold * col("size") - FLOAT_TOLERANCE)
        .select("id", "shingle")
    )


def find_cliques(
    shingle_sets: DataFrame, families: DataFrame, threshold: float
) -> DataFrame:
    """Return ``id`` and ``clique`` for pairwise similar texts, given a materialized table of ``id`` and ``family``.

    A family's consensus set is the n shingles found in a majority of its texts. Two texts missing r and r' of them,
    with a and a' extra shingles, have an intersection of at least n - r - r' and a union of at most n + a + a'. They
    therefore meet the Jaccard threshold t if each satisfies r + t * a <= (1 - t) * n / 2.
    """
    sizes = families.groupBy("family").agg(count("*").alias("texts")).where("texts > 2")
    shingles = _explode_shingles(
        materialize(shingle_sets.join(families.join(sizes, "family"), "id")),
        "family",
        "texts",
    )
    consensus = materialize(
        shingles.groupBy("family", "texts", "shingle")
        .count()
        .where("2 * count > texts")
    )
    n_missing = col("norm") - col("normal")
    n_extra = col("size") - col("normal")
    return (
        shingles.join(broadcast_if_small(consensus), ["family", "shingle"], "semi")
        .groupBy("id", "family", "size")
        .agg(count("*").alias("normal"))
        .join(consensus.groupBy("family").agg(count("*").alias("norm")), "family")
        .where(
            n_missing + threshold * n_extra
            <= (1 - threshold) * col("norm") / 2 - FLOAT_TOLERANCE
        )
        .select("id", col("family").alias("clique"))
    )
