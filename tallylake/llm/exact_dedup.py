"""Skew-aware exact deduplication that handles heavy hitters separately, before the shuffle.

Misra-Gries summaries identify candidate heavy-hitter digests. The candidates are counted exactly and the id to keep
for each heavy hitter is broadcast, so their duplicates are resolved map-side. Only the remaining digests are
shuffled, and none of them accounts for more than ``1 / heavy_ratio`` of the rows.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null is treated as
empty, and texts are hashed in full regardless of length. The smallest ``doc_id`` is kept; a null id is kept only if
the group has no non-null id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from tallylake.llm.frames import text_or_empty, unique_column_name
from tallylake.llm.sieve import split_by_bloom_filter
from tallylake.storage import materialize

HEAVY_HITTER_RATIO = 10_000


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the normalised text."""
    return unhex(sha2(regexp_replace(text_or_empty(), r"\s+", " "), 256))


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise n digests in at most ``counters`` counts, each underestimated by at most n / (counters + 1)."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        incoming = pa.table(
            [batch["digest"].cast(pa.binary()), np.ones(len(batch), np.int64)],
            summary.column_names,
        )
        combined = pa.concat_tables([summary, incoming])
        merged = combined.group_by("digest", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], counts], summary.column_names).filter(
            counts > 0
        )
    yield from summary.to_batches()


def find_heavy_hitters(
    digests: DataFrame, heavy_ratio: int = HEAVY_HITTER_RATIO
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for duplicated digests in over ``1 / heavy_ratio`` of rows.

    With ``2 * heavy_ratio`` counters, a heavy hitter's estimated count exceeds half the threshold. There are therefore
    fewer than ``2 * heavy_ratio`` candidates and ``heavy_ratio`` heavy hitters, and both are safe to broadcast.
    """
    if heavy_ratio < 1:
        raise ValueError("heavy_ratio must be at least 1")
    threshold = digests.count() / heavy_ratio
    candidates = (
        digests.select("digest")
        .mapInArrow(
            partial(misra_gries, counters=2 * heavy_ratio),
            "digest binary, count bigint",
        )
        .groupBy("digest")
        .agg(F.sum("count").alias("at_least"))
        .where(col("at_least") > max(threshold / 2, 1))
    )
    return materialize(
        digests.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .where(col("group_size") > threshold)
    )


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", text_digest().alias("digest")))


def _mark_duplicate_digests(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    lookup = broadcast(heavy_hitters)
    digest_window = Window.partitionBy("digest")
    unskewed = digests.join(lookup, "digest", "anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return (
        digests.join(lookup, "digest")
        .unionByName(unskewed)
        .select("doc_id", "keep_id", "group_size", is_kept, "digest")
    )


def mark_exact_duplicates(
    docs: DataFrame, heavy_ratio: int = HEAVY_HITTER_RATIO
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row, ignoring other columns.

    ``kept`` is true when ``doc_id`` equals ``keep_id``, so identical rows are all counted and get the same result.
    Empty input returns no rows.
    """
    digests = _materialize_digests(docs)
    return _mark_duplicate_digests(digests, find_heavy_hitters(digests, heavy_ratio))


def drop_exact_duplicates(
    docs: DataFrame, heavy_ratio: int = HEAVY_HITTER_RATIO
) -> DataFrame:
    """Return exactly one row per distinct text, with all columns, even if the retained row is itself duplicated.

    A Bloom filter on the ids in duplicate groups lets the other rows skip rehashing and the shuffle.
    """
    digest_col, lookup_col, rank_col = (
        unique_column_name(docs, stem) for stem in ("digest", "winner", "rank")
    )
    digests = _materialize_digests(docs)
    heavy_hitters = find_heavy_hitters(digests, heavy_ratio)
    duplicate_ids = materialize(
        _mark_duplicate_digests(digests, heavy_hitters)
        .where("group_size > 1")
        .select("doc_id")
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs,
        duplicate_ids,
        {"doc_id": col("doc_id")},
        unique_column_name(docs, "sieve"),
    )
    lookup = broadcast(heavy_hitters.select(struct("*").alias(lookup_col)))
    row_number = F.row_number().over(
        Window.partitionBy(digest_col).orderBy(asc_nulls_last("doc_id"))
    )
    return (
        candidates.withColumn(digest_col, text_digest())
        .join(lookup, col(digest_col) == col(lookup_col)["digest"], "left")
        .where(
            col(lookup_col).isNull()
            | col("doc_id").eqNullSafe(col(lookup_col)["keep_id"])
        )
        .withColumn(rank_col, row_number)
        .where(col(rank_col) == 1)
        .drop(digest_col, lookup_col, rank_col)
        .union(unique_docs)
    )
