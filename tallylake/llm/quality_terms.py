"""Feature extraction for quality scoring. Terms are computed from the full text and use no other input.

There are three term families: hashed words, character-class trigrams, and binned length and repetition metrics.
None requires a vocabulary, so they work for any language with word separators.
"""

from __future__ import annotations

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from tallylake.llm.batches import utf8_bytes
from tallylake.llm.shingles import EncodedWords, shingle_hashes

# ASCII character classes. Two additional classes cover the remaining ASCII characters and all non-ASCII bytes.
CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "'\"()-",
)
CLASSES = len(CHARACTER_CLASSES) + 2

MEASURES = 5
BANDS = 16
BAND_REACH = 4
PHRASE_WORDS = 3

WORD_TERMS = 1024
SHAPE_TERMS = CLASSES**3
TERMS = WORD_TERMS + SHAPE_TERMS + MEASURES * BANDS
TERM_FAMILY_SLICES = tuple(
    slice(*bounds)
    for bounds in pairwise((0, WORD_TERMS, WORD_TERMS + SHAPE_TERMS, TERMS))
)


def _byte_classes() -> bytes:
    table = bytearray([CLASSES - 2] * 128 + [CLASSES - 1] * 128)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        for byte in characters.encode():
            table[byte] = class_id
    return bytes(table)


_BYTE_CLASSES = _byte_classes()


def _shape_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8).astype(
        np.uint16
    )
    trigrams = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
    trigrams_by_text = (
        trigrams[start : max(start, stop - 2)] for start, stop in pairwise(offsets)
    )
    return np.stack(
        [
            np.bincount(text_trigrams, minlength=SHAPE_TERMS)
            for text_trigrams in trigrams_by_text
        ]
    )


def _encode_bands(shares: np.ndarray) -> np.ndarray:
    """Soft-bin each value in [0, 1] across nearby bands, so that similar values share terms."""
    distances = np.abs(np.clip(shares, 0, 1)[:, None] * (BANDS - 1) - np.arange(BANDS))
    return np.maximum(1 - distances / BAND_REACH, 0)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a vector of ``TERMS`` square-root-scaled term frequencies for each non-null text."""
    words = EncodedWords.of(texts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    flat_indices = text_indices * WORD_TERMS + (hashes % np.uint64(WORD_TERMS)).astype(
        np.int64
    )
    repeat_text_indices = text_indices[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    word_counts = np.bincount(flat_indices, minlength=len(texts) * WORD_TERMS).reshape(
        -1, WORD_TERMS
    )
    data, offsets = utf8_bytes(texts)

    def compute_distinct_ratio(width: int) -> np.ndarray:
        return np.array(
            [len(shingles) for shingles in shingle_hashes(words, hashes, width)]
        ) / words.shingle_counts(width)

    metrics = (
        np.log2(words.counts) / (BANDS - 1),
        np.diff(offsets) / words.counts / (BANDS - 1),
        compute_distinct_ratio(1),
        compute_distinct_ratio(PHRASE_WORDS),
        np.bincount(repeat_text_indices, minlength=len(texts)) / words.counts,
    )
    return np.sqrt(
        np.hstack(
            [word_counts, _shape_counts(data, offsets), *map(_encode_bands, metrics)],
            dtype=np.float32,
        )
    )
