"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.session import create_local_df

# Column names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = [
    *"_note _Digest _winner _rank _lines _pieces _score _slot _shard digest id block node position words".split(),
    *"keep_id text_hash size label bytes payload copy original a.b".split(),
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds produce sequences with no phrases in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulmnrstüé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_sentence(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` rows. ``source`` defaults to ``"web"``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return create_local_df(
        spark, padded_rows, "doc_id bigint, text string, source string"
    ).repartition(partitions)


def pages(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_local_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in df.collect()
    } == {("mine",) * len(CONFLICTING_COLUMNS)}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_nulls_last(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls last."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
