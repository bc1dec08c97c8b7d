"""Detect benchmark contamination in training documents and remove the affected spans or documents.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is an n-gram of
``window_size`` words from a benchmark item, or the entire item if it is shorter. Window hashes are broadcast and joined
to every position of every document, and each match is verified word by word. Detection does not shuffle document text.

Null and empty texts have no words, in both documents and items. An item with a null ID still produces matches but is
not listed in ``item_ids``. A document with a null ID is processed normally. An empty benchmark produces no matches, and
an empty corpus produces no rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm.frames import (
    ascii_lower,
    left_join_as_struct,
    text_or_empty,
    unique_column_name,
)
from tallylake.storage import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Benchmarks above this size are split into chunks, and the corpus is scanned once per chunk.
BROADCAST_BYTES = 128 * 2**20

# A hash of the first few words filters out most positions, regardless of window length.
PREFIX_WORDS = 4

# Long documents are scanned in overlapping segments to avoid copying the full text into every per-word row.
SEGMENT_WORDS = 512

# Listed individually because Java's regex engine uses a lookup table for single characters but tests ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


def _extract_words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(f"[^{_SEPARATORS}]+"), 0
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct ``window`` in the items (``item_id``, ``text``) with its source ``item_ids`` as strings."""
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_size))
    return (
        benchmark.select(col("item_id").cast("string"), _extract_words().alias("words"))
        .where(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _explode_word_positions(docs: DataFrame, window_size: int) -> DataFrame:
    """Explode documents into one row per word, located at ``index`` in a ``segment`` that starts at ``offset``.

    A document with no words still produces one row.
    """
    offsets = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(SEGMENT_WORDS))

    def build_segment(offset: Column) -> Column:
        words = F.slice("words", offset + 1, SEGMENT_WORDS + window_size - 1)
        return struct(offset.alias("offset"), words.alias("segment"))

    last_index = greatest(least(size("segment"), lit(SEGMENT_WORDS)) - 1, lit(0))
    return (
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            _extract_words().alias("words"),
        )
        .withColumn("n_words", size("words").cast("long"))
        .select(
            "doc_id", "text_hash", "n_words", inline(transform(offsets, build_segment))
        )
        .withColumn("index", explode(sequence(lit(0), last_index)))
    )


def _match_windows(
    positions: DataFrame, windows: DataFrame, prefix_length: int
) -> DataFrame:
    """Find all occurrences of the windows. Each document's first position is always kept, even without a match."""

    def hash_prefix(words_col: str, start: Column) -> Column:
        return xxhash64(*(get(words_col, start + i) for i in range(prefix_length)))

    prefixes = windows.groupBy(hash_prefix("window", lit(0)).alias("opening")).agg(
        collect_set(size("window")).alias("lengths")
    )
    hashed_windows = windows.withColumn("window_hash", xxhash64("window"))
    start = col("offset") + col("index")
    candidate = F.slice("segment", col("index") + 1, col("length"))
    is_match = coalesce(col("window") == candidate, lit(False))
    return (
        positions.join(
            broadcast(prefixes),
            hash_prefix("segment", col("index")) == col("opening"),
            "left",
        )
        .where(col("lengths").isNotNull() | (start == 0))
        .withColumn("length", explode_outer("lengths"))
        .join(
            broadcast(hashed_windows), xxhash64(candidate) == col("window_hash"), "left"
        )
        .where(is_match | (start == 0))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            when(
                is_match,
                struct(start.alias("start"), (start + col("length")).alias("stop")),
            ).alias("hit"),
            when(is_match, col("item_ids")).alias("item_ids"),
        )
    )


def _merge_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into ``[start, stop)`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``. ``spans``
    are zero-based ``[start, stop)`` ranges of matched words. A document is contaminated if it has matches covering at
    least ``threshold_percent`` of its words. Duplicate rows produce one output row; other input columns are ignored.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_size))
    strings = concat("window", "item_ids")
    row_bytes = 64 + 16 * size(strings) + octet_length(array_join(strings, ""))
    min_length, total_bytes = windows.agg(
        F.min(size("window")), F.sum(row_bytes)
    ).first()
    n_chunks = math.ceil((total_bytes or 1) / broadcast_bytes)
    positions = _explode_word_positions(docs, window_size)
    prefix_length = min(min_length or 1, PREFIX_WORDS)
    chunk_hits = [
        _match_windows(
            positions,
            windows.where(pmod(F.hash("window"), lit(n_chunks)) == chunk_id),
            prefix_length,
        )
        for chunk_id in range(n_chunks)
    ]
    hits = (
        chunk_hits[0]
        if n_chunks == 1
        else reduce(DataFrame.union, map(materialize, chunk_hits))
    )

    def union_arrays(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(arrays)))

    hit_positions = transform(
        collect_set("hit"), lambda hit: sequence(hit["start"], hit["stop"] - 1)
    )
    n_hit = size("covered").cast("long")
    return (
        hits.groupBy("doc_id", "text_hash", "n_words")
        .agg(
            union_arrays(hit_positions).alias("covered"),
            union_arrays(collect_set("item_ids")).alias("item_ids"),
        )
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            n_hit.alias("n_hit"),
            _merge_spans(col("covered")).alias("spans"),
            "item_ids",
            ((n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _join_findings(
    docs: DataFrame, findings: DataFrame, entry_count: Column | None = None
) -> tuple[DataFrame, str]:
    return left_join_as_struct(
        docs,
        materialize(findings),
        {"doc_id": col("doc_id"), "text_hash": xxhash64("text")},
        entry_count,
    )


def remove_contaminated_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents flagged as contaminated by ``find_contamination``, leaving other rows unchanged."""
    joined, finding_col = _join_findings(
        docs, findings.where("contaminated").select("doc_id", "text_hash")
    )
    return joined.where(col(finding_col).isNull()).drop(finding_col)


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators, preserving all rows and the remaining text."""
    hit_spans = findings.where("n_hit > 0").select("doc_id", "text_hash", "spans")
    joined, finding_col = _join_findings(docs, hit_spans, size("spans"))
    tokens_col = unique_column_name(joined, "pieces")
    spans = col(finding_col)["spans"]
    tokens = regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    clean_segments = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], size(tokens_col)),
        lambda start, stop: F.slice(tokens_col, start + 1, stop - start),
    )
    cleaned = concat(
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        array_join(flatten(clean_segments), ""),
    )
    return (
        joined.withColumn(tokens_col, when(spans.isNotNull(), tokens))
        .withColumn("text", when(spans.isNull(), col("text")).otherwise(cleaned))
        .drop(finding_col, tokens_col)
    )
