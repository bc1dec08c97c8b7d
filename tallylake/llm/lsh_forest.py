"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted labels.

In each tree, a text's label is a sequence of MinHash digits. The sorted labels form the leaves of a prefix trie: a
node is a contiguous range of leaves, and a leaf's longest match is with an adjacent leaf. Two texts with Jaccard
similarity s share a prefix of d digits in at least one tree with probability 1 - (1 - s^d)^trees, so shorter prefixes
give higher recall.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lpad,
    sequence,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tallylake.llm.batches import bounded_slices, utf8_bytes
from tallylake.llm.shingles import HASH_MULTIPLIER, EncodedWords, shingle_hashes

DIGIT_DTYPE = np.dtype(">u2")
TREE_BYTES = 1
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity settings, target recall and dimensions of the LSH forest."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.999999
    trees: int = 36
    depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError("threshold must be in (0, 1] and target_recall in (0, 1)")
        if (
            min(self.shingle_words, self.depth, self.trees) < 1
            or self.trees > 256**TREE_BYTES
        ):
            raise ValueError(
                f"Shingles and labels must not be empty, and there are 1 to {256**TREE_BYTES} trees"
            )
        if self.chance(self.threshold, 1) < self.target_recall:
            raise ValueError("Too few trees for this threshold and recall")

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts share a prefix of ``depth`` digits in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The greatest depth that reaches the target recall even if every link is exactly at the threshold."""
        return max(
            d
            for d in range(1, self.depth + 1)
            if self.chance(self.threshold, d) >= self.target_recall
        )

    def needed_depth(
        self, link_counts: Mapping[float, int], searched_depth: int
    ) -> int:
        """Return the longest prefix length, up to ``searched_depth``, that is expected to reach the target recall.

        ``link_counts`` maps each similarity to the number of links found at ``searched_depth``. Each link is weighted
        by the inverse of its detection probability, and one extra link is assumed exactly at the threshold.
        """
        observed = [
            (self.threshold, 1),
            *((max(sim, self.threshold), count) for sim, count in link_counts.items()),
        ]
        estimated = [
            (sim, count / max(self.chance(sim, searched_depth), 1e-12))
            for sim, count in observed
        ]
        target_links = self.target_recall * sum(count for _, count in estimated)
        for depth in range(searched_depth, self.shortest_prefix, -1):
            if (
                sum(count * self.chance(sim, depth) for sim, count in estimated)
                >= target_links
            ):
                return depth
        return self.shortest_prefix


def _minhash_signature(hashes: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature of a set of shingle hashes.

    Each odd multiplier permutes the odd 32-bit integers, and each digit is a hash of the minimum product.
    """
    odd_hashes = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), SHINGLES_PER_STEP):
        np.minimum(
            minima,
            (odd_hashes[start : start + SHINGLES_PER_STEP, None] * multipliers).min(
                axis=0
            ),
            out=minima,
        )
    return (
        (minima * HASH_MULTIPLIER >> np.uint64(64 - 8 * DIGIT_DTYPE.itemsize))
        .astype(DIGIT_DTYPE)
        .tobytes()
    )


def compute_signatures(texts: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return each text's ``doc_id``, shingle set ``digest``, shingle count (``shingles``) and MinHash ``signature``."""
    digits = range(forest.trees * forest.depth)
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"%d" % digit, forest.seed) | 1 for digit in digits],
        np.uint32,
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"]):
                words = EncodedWords.of(batch["text"][chunk])
                shingle_sets = shingle_hashes(
                    words, words.hashes(), forest.shingle_words
                )
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "shingles": [len(hashes) for hashes in shingle_sets],
                    "signature": [
                        _minhash_signature(hashes, multipliers)
                        for hashes in shingle_sets
                    ],
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, digest binary, shingles bigint, signature binary",
    )


def find_candidate_leaves(signatures: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Sort the tries and return ``id`` and ``path`` of the leaves that share at least the shortest prefix with another.

    ``path`` holds the hashes of a leaf's ancestor nodes, from that prefix down to its longest match; a hash collision
    only causes extra comparisons. Equal labels are range-partitioned by id, so a very large node is spread across many
    tasks. A leaf at a batch boundary has a neighbour outside the batch, so it is treated as a full match.
    """
    label_bytes = forest.depth * DIGIT_DTYPE.itemsize
    min_depth = forest.shortest_prefix

    def match_adjacent_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = utf8_bytes(batch["label"])[0].reshape(
                len(batch), TREE_BYTES + label_bytes
            )
            mismatches = np.pad(
                labels[1:] != labels[:-1], ((0, 0), (0, 1)), constant_values=True
            )
            prefix_lengths = np.pad(
                (mismatches.argmax(axis=1) - TREE_BYTES) // DIGIT_DTYPE.itemsize,
                1,
                constant_values=forest.depth,
            )
            match_depths = np.maximum(prefix_lengths[1:], prefix_lengths[:-1]).astype(
                np.int32
            )
            yield batch.append_column("matched", pa.array(match_depths)).filter(
                match_depths >= min_depth
            )

    def hash_prefix(depth: Column) -> Column:
        return xxhash64(
            substring("label", 1, TREE_BYTES + DIGIT_DTYPE.itemsize * depth)
        )

    tree_prefix = unhex(lpad(F.hex("tree"), 2 * TREE_BYTES, "0"))
    return (
        signatures.withColumn("tree", explode(sequence(lit(0), lit(forest.trees - 1))))
        .select(
            "id",
            concat(
                tree_prefix,
                substring("signature", col("tree") * label_bytes + 1, label_bytes),
            ).alias("label"),
        )
        .repartitionByRange("label", "id")
        .sortWithinPartitions("label")
        .mapInArrow(match_adjacent_labels, "id bigint, label binary, matched int")
        .select(
            "id",
            transform(sequence(lit(min_depth), "matched"), hash_prefix).alias("path"),
        )
    )
