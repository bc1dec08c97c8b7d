"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20


def bounded_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, row_bytes: int = 256
) -> Iterator[slice]:
    """Cut texts into runs of about ``slice_bytes``, a row costing ``row_bytes`` besides its text.

    This bounds a task's working arrays whatever the batch size. No text is cut.
    """
    if not len(texts):
        return
    runs = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + row_bytes)
        // slice_bytes
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, end to end, and the offset of each, followed by the total."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The groups of a partition that is sorted by a key, one at a time."""

    def runs() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for value, run in groupby(batch[key].to_pylist()):
                length = sum(1 for _ in run)
                yield value, batch.slice(start, length)
                start += length

    for _, parts in groupby(runs(), lambda run: run[0]):
        yield pa.concat_batches([part for _, part in parts])
