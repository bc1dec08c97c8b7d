import random
import re

import pytest

from tallylake.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tallylake.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_sentence,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import TINY_BLOCKS, settings

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def reference_decontamination(rows, items):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(item_text)) for item_id, item_text in items
        ):
            for ngram in (
                item_words[start : start + 13]
                for start in range(max(len(item_words) - 12, bool(item_words)))
            ):
                for start in (
                    start
                    for start in range(len(words))
                    if words[start : start + len(ngram)] == ngram
                ):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(str(item_id))
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), 0 < len(words) <= 20 * len(matched_positions)


@pytest.mark.parametrize(
    "lengths, options",
    [((13, 14, 30), {}), ((0, 1, 3, 12, 20), {"broadcast_bytes": 4000})],
)
def test_matches_brute_force_reference(spark, lengths, options):
    rng = random.Random(1)
    items = [
        (index + 8, generate_sentence(index, lengths[index % len(lengths)]))
        for index in range(10)
    ]
    items.append((100, items[-1][1]))

    def generate_text(seed):
        passage_words = rng.choice(items)[1].split()[rng.randrange(3) :]
        prefix = generate_sentence(seed, rng.choice([0, 30, 500, 505, 511, 512, 1020]))
        passage = rng.choice([" ", ", ", "_"]).join(passage_words)
        return f"{prefix} {passage}. {generate_sentence(-seed, rng.choice([0, 9]))}"

    rows = [
        (seed, generate_text(seed).title() if seed % 5 == 0 else generate_text(seed))
        for seed in range(100, 170)
    ]
    expected = list(reference_decontamination(rows, items))
    assert {row[-1] for row in expected if row[2]} == {True, False}
    assert (
        collect_sorted_tuples(
            find_contamination(
                documents(spark, rows), benchmark(spark, items), **options
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_contamination_threshold_is_five_percent_inclusive(spark):
    rows = [(1, "leak " + "x " * 19), (2, "leak " + "x " * 20)]
    findings = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, "Leak!")])
    )
    assert collect_sorted_tuples(findings, "doc_id", "contaminated") == [
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize("overrides", [{}, TINY_BLOCKS])
def test_handles_edge_case_rows(spark, overrides):
    long_text = generate_sentence(5, 200_000)
    items = benchmark(
        spark,
        [(1, "red fox"), (1, "red fox"), (None, "fox jumps"), (2, None), (3, "?!")],
    )
    rows = [
        (1, " A RED, fox jumps;\nhigh. Red fox"),
        (2, None),
        (3, ""),
        (4, "red fox"),
        (4, "red fox"),
        (4, "another text"),
        (5, f"{long_text} red fox end"),
        (None, "fox jumps"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    findings = find_contamination(docs, with_conflicting_columns(items))
    assert collect_sorted_tuples(findings, *RESULT_COLUMNS) == [
        (1, 7, 5, ["1"], True),
        (2, 0, 0, [], False),
        (3, 0, 0, [], False),
        (4, 2, 0, [], False),
        (4, 2, 2, ["1"], True),
        (5, 200_003, 2, ["1"], False),
        (None, 2, 2, [], True),
    ]
    assert findings.where("doc_id = 1").first().spans == [(1, 4), (5, 7)]
    with settings(spark, overrides):
        filtered_docs = remove_contaminated_documents(docs, findings)
        redacted_docs = remove_contaminated_spans(docs, findings)
    assert filtered_docs.columns == redacted_docs.columns == docs.columns
    assert collect_sorted_tuples(filtered_docs, "doc_id", "text") == [
        rows[1],
        rows[2],
        rows[5],
        rows[6],
    ]
    texts = [text for _, text in collect_sorted_tuples(redacted_docs, "doc_id", "text")]
    assert texts == [
        " A high. ",
        None,
        "",
        "",
        "",
        "another text",
        f"{long_text} end",
        "",
    ]
    assert_conflicting_columns_preserved(redacted_docs)


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    items = benchmark(spark, [(1, "words")])
    assert collect_sorted_tuples(
        find_contamination(docs, benchmark(spark, [])), *RESULT_COLUMNS
    ) == [(1, 2, 0, [], False)]
    empty_docs = documents(spark, [])
    assert (
        remove_contaminated_spans(
            empty_docs, find_contamination(empty_docs, items)
        ).collect()
        == []
    )
