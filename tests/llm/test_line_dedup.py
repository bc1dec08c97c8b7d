import random

import pytest

from tallylake.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_nulls_last,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import TINY_BLOCKS, settings

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sort_nulls_last(rows):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("overrides", [{}, TINY_BLOCKS])
def test_line_dedup_matches_brute_force(spark, overrides):
    rng = random.Random(0)
    common_lines = [
        "",
        "short",
        "Shared footer",
        " shared FOOTER\r",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "😀" * 9,
        "😀" * 10,
    ]

    def generate_line():
        return (
            rng.choice(common_lines)
            if rng.random() < 0.4
            else f"line number {rng.randrange(3000)}"
        )

    rows = [
        (
            doc_id,
            "\n".join(generate_line() for _ in range(rng.choice([1, 5, 64, 65, 200]))),
        )
        for doc_id in range(80)
    ]
    with settings(spark, overrides):
        assert collect_sorted_tuples(
            drop_repeated_lines(documents(spark, rows)), *RESULT_COLUMNS
        ) == list(reference_line_dedup(rows))


def test_stores_only_bitmap_words_with_dropped_lines(spark):
    lines = [f"a line of its own {i}" for i in range(200)]
    lines[1] = lines[191] = "a repeated line"
    bitmaps_df = keep_bitmaps(
        documents(spark, [(1, "a repeated line"), (2, "\n".join(lines))])
    )
    assert [
        (row.doc_id, row.n_dropped, row.keep_bitmap) for row in bitmaps_df.collect()
    ] == [(2, 2, {0: ~2, 2: 2**63 - 1})]


def test_edge_case_rows(spark):
    common_line = "the common line"
    long_text = "\n".join(f"one of very many {i}" for i in range(50_000))
    rows = [
        (1, f"{common_line}\n{common_line}"),
        (2, f"{common_line}\nx\n"),
        (2, f"{common_line}\nx\n"),
        (2, f"y\n{common_line}"),
        (3, None),
        (4, ""),
        (5, common_line),
        (6, f"{long_text}\n{common_line}"),
        (None, common_line),
    ]
    deduplicated_df = drop_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_tuples(deduplicated_df, *RESULT_COLUMNS) == [
        (1, f"{common_line}\n{common_line}", 2, 0),
        (2, "x\n", 3, 1),
        (2, "x\n", 3, 1),
        (2, "y", 2, 1),
        (3, None, 1, 0),
        (4, "", 1, 0),
        (5, "", 1, 1),
        (6, long_text, 50_001, 1),
        (None, common_line, 1, 0),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
