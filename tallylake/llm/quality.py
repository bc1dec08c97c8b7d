"""Document quality scoring by weighted k-nearest-neighbour voting in a latent semantic space.

Texts are converted to TF-IDF vectors, and a truncated SVD of the labelled examples' vectors defines the latent space.
The examples are broadcast. Each task multiplies its document vectors by all example vectors, one block at a time, so
the cosine similarities and neighbours are exact and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tallylake.llm.batches import bounded_slices, utf8_bytes
from tallylake.llm.frames import unique_column_name, valid_text
from tallylake.llm.quality_terms import TERM_FAMILY_SLICES, TERMS, term_frequencies

MAX_EXAMPLES = 8192
DIMENSIONS = 64
NEIGHBOURS = 15
MIN_QUALITY_SCORE = 0.3

# Votes are weighted by cosine similarity raised to this power, so that a few close examples of a rare kind outweigh
# many distant ones.
SHARPNESS = 16

POWER_ITERATIONS = 4
BLOCK_ROW_BYTES = 4096


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _tf_idf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply IDF weights and L2-normalize each term family, so that families with more terms do not dominate."""
    tf_idf = frequencies * idf
    for family in TERM_FAMILY_SLICES:
        tf_idf[:, family] = _normalize_rows(tf_idf[:, family])
    return tf_idf


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * dimensions), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions].T


@dataclass(frozen=True)
class QualityModel:
    """A k-nearest-neighbour quality model.

    ``axes`` projects TF-IDF vectors into the latent space. ``examples`` holds the training examples as unit vectors in
    that space, and ``labels`` holds their labels.
    """

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(_tf_idf(term_frequencies(texts), self.idf) @ self.axes)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of the k nearest examples, including all ties at rank k."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        neighbour_indices = np.flatnonzero(
            similarities >= np.partition(similarities, kth, axis=1)[:, kth, None]
        )
        doc_indices, example_indices = np.divmod(neighbour_indices, len(self.labels))
        weights = (
            np.maximum(similarities.ravel()[neighbour_indices], 0).astype(np.float64)
            ** SHARPNESS
        )
        weight_sums = np.bincount(doc_indices, weights, len(vectors))
        votes = np.bincount(
            doc_indices, weights * self.labels[example_indices], len(vectors)
        )
        return np.divide(
            votes,
            weight_sums,
            out=np.full(len(vectors), self.labels.mean()),
            where=weight_sums > 0,
        )


def _serialize_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in bounded_slices(batch["text"], row_bytes=BLOCK_ROW_BYTES):
            terms = [
                row.tobytes()
                for row in term_frequencies(batch["text"][chunk]).astype(np.float16)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "label": batch["label"][chunk],
                    "terms": terms,
                }
            )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the corresponding document texts.

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds the data collected and broadcast.
    Labels that are null or match no document are ignored, and multiple labels for one document are averaged.
    With no examples, every score is 0.5.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("max_examples, dimensions and neighbours must be at least 1")
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select(col("doc_id").cast("long"), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", valid_text())
        .mapInArrow(
            _serialize_term_frequencies, "doc_id bigint, label double, terms binary"
        )
        .groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    frequencies = (
        utf8_bytes(examples["terms"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, TERMS)
    )
    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0)),
        dtype=np.float32,
    )
    tf_idf = _tf_idf(frequencies, idf)
    axes = _top_singular_vectors(tf_idf, dimensions)
    return QualityModel(
        idf,
        axes,
        _normalize_rows(tf_idf @ axes),
        examples["label"].to_numpy(),
        neighbours,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1 to every row. A higher score means label 1 is more likely.

    The score depends only on the full text, so duplicate rows get the same score. Null is scored as empty text, and a
    text that is not similar to any example gets the examples' mean label. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def neighbour_vote(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        scores = np.zeros(len(texts))
        for chunk in bounded_slices(texts, row_bytes=BLOCK_ROW_BYTES):
            scores[chunk] = local_model.vote(local_model.embed(texts[chunk]))
        return pa.array(scores)

    return docs.withColumn(output_col, neighbour_vote(valid_text()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .where(col(score_col) >= min_score)
        .drop(score_col)
    )
