"""Word tokenization and shingling for batches of texts.

Texts are lowercased and split on whitespace. A text shorter than the shingle width counts as a single shingle, so
every text has at least one, and all texts with no words share the same shingle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallylake.llm.batches import concat_ranges, start_offsets

# The odd integer nearest to 2 ** 64 / golden ratio. Multiplying by it mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class EncodedWords:
    """Flattened, dictionary-encoded words: ``codes`` index ``vocabulary``, and ``counts`` holds words per text."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(pc.utf8_lower(texts))
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            np.diff(word_lists.offsets.to_numpy()).astype(np.int64),
            encoded.dictionary,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]

    def shingle_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.counts - width + 1, 1)

    def windows(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a sliding window view of per-word ``values``, zero-padded between texts, and the shingle indices."""
        starts = start_offsets(self.counts + width - 1)
        padded = np.zeros(len(values) + len(self.counts) * (width - 1), values.dtype)
        padded[concat_ranges(starts, self.counts)] = values
        return np.lib.stride_tricks.sliding_window_view(padded, width), concat_ranges(
            starts, self.shingle_counts(width)
        )


def shingle_hashes(
    words: EncodedWords, word_hashes: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    windows, shingle_indices = words.windows(word_hashes, width)
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes = (hashes ^ hashes >> np.uint64(32) ^ column) * HASH_MULTIPLIER
    return [
        _distinct(part)
        for part in np.split(
            hashes[shingle_indices], np.cumsum(words.shingle_counts(width))[:-1]
        )
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]


def count_shared_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts. The matrix diagonal holds each text's own count.

    Shingles are compared exactly, by their words rather than their hashes.
    """
    words = EncodedWords.of(texts)
    windows, shingle_indices = words.windows(words.codes + 1, width)
    shingles = np.ascontiguousarray(windows[shingle_indices])
    keys = pa.Array.from_buffers(
        pa.binary(width * shingles.itemsize),
        len(shingles),
        [None, pa.py_buffer(shingles)],
    )
    shingle_ids = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    text_ids = np.repeat(np.arange(len(texts)), words.shingle_counts(width))
    shingle_ids, text_ids = np.divmod(
        _distinct(shingle_ids * len(texts) + text_ids), len(texts)
    )
    set_sizes = np.bincount(text_ids)

    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    text_ids = text_ids[shared_mask]
    shared_counts = np.zeros((len(texts), len(texts)), np.int32)
    num_shared = int(is_shared.sum())
    chunk_size = max(MATRIX_CELLS // len(texts), 1)
    for chunk_start in range(0, num_shared, chunk_size):
        low, high = np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        incidence = np.zeros(
            (len(texts), min(chunk_size, num_shared - chunk_start)), np.float32
        )
        incidence[text_ids[low:high], columns[low:high] - chunk_start] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(shared_counts, set_sizes)
    return shared_counts
