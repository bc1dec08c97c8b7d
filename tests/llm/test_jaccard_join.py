import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import jaccard_join
from tallylake.llm.components import connected_components
from tallylake.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from tallylake.llm.lsh_forest import DIGIT_DTYPE, LshForestConfig, compute_signatures
from tallylake.llm.shingles import count_shared_shingles
from tallylake.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    generate_sentence,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import TINY_BLOCKS, settings


def get_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_jaccard_clusters(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            degrees[left] += 1
            degrees[right] += 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def generate_near_duplicates():
    """Generate (doc_id, text) rows covering several near-duplicate patterns.

    Includes many variants of one text above and below the similarity threshold, exact duplicates,
    a transitive chain, texts with a shared passage, pairs and singletons.
    """
    rng = random.Random(0)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        return " ".join(words)

    texts = [
        apply_random_edits(generate_words(1, 200), rng.randrange(6)) for _ in range(150)
    ]
    texts += [generate_sentence(2, 60)] * 100 + [
        apply_random_edits(generate_words(2, 60), 1)
    ]
    texts += [
        " ".join(generate_words(3, 600)[start : start + 104])
        for start in range(0, 480, 10)
    ]
    texts += [
        f"{generate_sentence(4, 70)} {generate_sentence(seed, 15)}"
        for seed in range(10, 60)
    ]
    texts += [
        apply_random_edits(generate_words(seed, 100), edits)
        for seed in range(100, 160)
        for edits in (0, 2)
    ]
    texts += [generate_sentence(seed, seed % 9) for seed in range(200, 240)]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "block_texts, overrides",
    [
        (256, {}),
        (7, TINY_BLOCKS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}),
        (1, {}),
    ],
)
def test_clusters_match_brute_force(spark, block_texts, overrides):
    rows = generate_near_duplicates()
    with settings(spark, overrides):
        assert collect_sorted_tuples(
            jaccard_classes(documents(spark, rows), block_texts=block_texts)
        ) == reference_jaccard_clusters(rows)


def test_oversized_buckets_skip_pairwise_text_comparison(spark, monkeypatch):
    def verify_spy(candidates_df, forest):
        visit_counts.append(sum(len(row.visits) for row in candidates_df.collect()))
        return original_verify(candidates_df, forest)

    visit_counts = []
    original_verify = jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", verify_spy)
    near_duplicates = [
        (n, f"{generate_sentence(1, 100)} visitor {n}") for n in range(2000)
    ]
    shared_passage_rows = [
        (n, f"{generate_sentence(2, 70)} {generate_sentence(n // 2, 30 + n % 2)}")
        for n in range(2000, 6000)
    ]
    actual = collect_sorted_tuples(
        jaccard_classes(
            documents(spark, near_duplicates + shared_passage_rows), block_texts=4
        )
    )
    assert actual == [
        (n, 0, 1999) if n < 2000 else (n, n - n % 2, 1) for n in range(6000)
    ]
    assert visit_counts[0] < 5 * len(shared_passage_rows)


@pytest.mark.parametrize("crowd_blocks", [jaccard_join.CROWD_BLOCKS, 0])
def test_finds_all_pairs_at_exact_threshold(spark, monkeypatch, crowd_blocks):
    monkeypatch.setattr(jaccard_join, "CROWD_BLOCKS", crowd_blocks)
    sizes = {0: 24, 1: 20}
    rows = [
        (2 * seed + side, " ".join(generate_words(seed, 24)[:size]))
        for seed in range(3000)
        for side, size in sizes.items()
    ]
    assert collect_sorted_tuples(jaccard_classes(documents(spark, rows))) == [
        (doc_id, doc_id - doc_id % 2, 1) for doc_id in range(6000)
    ]


def test_shared_shingle_counts_are_exact():
    texts = [
        "a b c d e f a b c d e",
        "A  b c d\ne",
        "a b",
        "a b c",
        "",
        " ",
        generate_sentence(1, 50),
        generate_sentence(1, 70),
    ]
    expected = [
        [len(get_shingles(left) & get_shingles(right)) for right in texts]
        for left in texts
    ]
    assert count_shared_shingles(pa.array(texts), 5).tolist() == expected


def test_prefix_collision_rates_match_theoretical_probability(spark):
    rows = [
        (2 * seed + side, " ".join(generate_words(seed, 54)[: 54 - 10 * side]))
        for seed in range(500)
        for side in (0, 1)
    ]
    signatures = (
        compute_signatures(documents(spark, rows), LshForestConfig())
        .orderBy("doc_id")
        .collect()
    )
    digits = np.array(
        [np.frombuffer(row.signature, DIGIT_DTYPE) for row in signatures]
    ).reshape(500, 2, -1, LshForestConfig().depth)
    collision_rates = np.cumprod(digits[:, 0] == digits[:, 1], axis=2).mean(axis=(0, 1))
    assert collision_rates == pytest.approx(0.8 ** np.arange(1, 9), abs=0.015)


def test_prefix_depth_adapts_to_similarity_distribution():
    config = LshForestConfig()
    assert config.needed_depth({0.99: 100_000}, 8) == 8
    assert config.needed_depth({0.99: 100_000, 0.8: 200}, 8) == 7
    assert (
        config.needed_depth({0.8: 1000}, 8)
        == config.needed_depth({}, 8)
        == config.shortest_prefix
        == 5
    )
    with pytest.raises(ValueError):
        LshForestConfig(threshold=0.1, trees=2)


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(nodes, nodes[1:]),
        *((2999, leaf) for leaf in range(2900, 3000)),
    ]
    actual = collect_sorted_tuples(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    )
    assert actual == [
        (n, root)
        for root, size in ((0, 201), (1000, 200), (2900, 100))
        for n in range(root + 1, root + size)
    ]


def test_edge_case_rows(spark):
    long_text = generate_sentence(7, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two words more"),
        (7, long_text),
        (8, f"{long_text} end"),
        (9, f"{long_text} {generate_sentence(8, 50_000)}"),
        (None, "two words"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_tuples(jaccard_classes(docs)) == [
        *[(1, 1, 2), (2, 1, 2), (3, 1, 2)],
        *[(4, 4, 2), (4, 4, 2), (5, 4, 2), (6, 6, 0)],
        *[(7, 7, 1), (8, 7, 1), (9, 9, 0)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [1, 4, 6, 7, 9, None]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
