"""Cross-document line deduplication, using hashes to detect duplicates and bitmaps to record which lines to keep.

Texts are split on line feeds; null and empty texts count as one empty line. A line's key is the line with ASCII
whitespace trimmed and A to Z lowercased. For each key, the document with the minimum id keeps all its occurrences,
and they are dropped from every other document. Keys shorter than ``min_length`` code points are always kept.

Rows that share an id are one document and are not deduplicated against each other. Rows with a null id keep their
lines and do not affect other rows. Texts may have any length, and empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    btrim,
    coalesce,
    col,
    expr,
    first,
    flatten,
    getbit,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    try_element_at,
    unhex,
    when,
)

from tallylake.llm.frames import (
    WHITE_SPACE,
    ascii_lower,
    left_join_as_struct,
    text_or_empty,
    unique_column_name,
)
from tallylake.storage import materialize

MIN_KEY_LENGTH = 10
HASH_BYTES = 16
WORD_BITS = 64
ALL_KEPT = -1


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    keys = transform(_lines(), lambda line: btrim(line, lit(WHITE_SPACE)))

    def hash_key(key: Column) -> Column:
        return when(
            length(key) >= min_length,
            unhex(sha2(ascii_lower(key), 256)).substr(1, HASH_BYTES),
        )

    return (
        docs.where(col("doc_id").isNotNull())
        .select("doc_id", F.hash("text").alias("text_hash"), "text")
        .select(
            "doc_id",
            "text_hash",
            posexplode(transform(keys, hash_key)).alias("position", "line_hash"),
        )
        .where(col("line_hash").isNotNull())
    )


def _mark_first(occurrences: DataFrame, *partition_cols: str) -> DataFrame:
    """Range-partition by ``partition_cols`` and set ``is_first`` on the rows with each group's minimum ``doc_id``."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_first = col("doc_id") == first("doc_id").over(window)
    return occurrences.repartitionByRange(*partition_cols).withColumn(
        "is_first", is_first
    )


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep_bitmap`` for documents that have lines to drop.

    Bit ``i % 64`` of word ``i // 64`` is set if line ``i`` is kept. The bitmap maps word indices to words and omits
    words in which every line is kept. ``text_hash`` identifies the text that the bitmap was computed for.

    A line may occur in most documents. To avoid skew, occurrences are first salted by document id, and only the first
    document in each salt bucket enters the second pass. Using as many buckets as partitions keeps tasks balanced.
    """
    num_salt_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    occurrences = materialize(_occurrences(docs, min_length))
    salted = occurrences.withColumn(
        "stripe", pmod(F.hash("doc_id"), lit(num_salt_buckets))
    )
    first_pass = materialize(_mark_first(salted, "line_hash", "stripe").drop("stripe"))
    second_pass = _mark_first(first_pass.where("is_first"), "line_hash")
    return materialize(
        first_pass.unionByName(second_pass)
        .where("NOT is_first")
        .groupBy("doc_id", "text_hash", expr(f"INT(position DIV {WORD_BITS}) AS word"))
        .agg(expr(f"bit_or(shiftleft(1L, position % {WORD_BITS})) AS dropped"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sum(bit_count("dropped")).alias("n_dropped"),
            expr(
                "map_from_entries(sort_array(collect_list(struct(word, ~dropped)))) AS keep_bitmap"
            ),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to its kept lines and add the original ``n_lines`` and ``n_dropped``. Null stays null."""
    join_keys = {"doc_id": col("doc_id"), "text_hash": F.hash("text")}
    joined, match_col = left_join_as_struct(
        docs, bitmaps, join_keys, size("keep_bitmap")
    )
    lines_col = unique_column_name(joined, "lines")
    bitmap = col(match_col)["keep_bitmap"]

    def filter_lines(word: Column, word_index: Column) -> Column:
        chunk = F.slice(lines_col, word_index * WORD_BITS + 1, WORD_BITS)
        return F.filter(chunk, lambda _, bit: getbit(word, bit) == 1)

    word_indices = sequence(lit(0), ((size(lines_col) - 1) / WORD_BITS).cast("int"))
    words = transform(
        word_indices,
        lambda index: coalesce(try_element_at(bitmap, index), lit(ALL_KEPT)),
    )
    filtered_text = array_join(flatten(transform(words, filter_lines)), "\n")
    columns = {
        "text": when(bitmap.isNull(), col("text")).otherwise(filtered_text),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(col(match_col)["n_dropped"], lit(0)),
    }
    return (
        joined.withColumn(lines_col, _lines())
        .withColumns(columns)
        .drop(match_col, lines_col)
    )


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Deduplicate lines across documents by computing and applying the keep bitmaps."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_length))
